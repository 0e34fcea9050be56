"""Scanning versions of texts for secrets, each distinct content once per rule version.

Contents are addressed by their SHA-256. A ledger, a Parquet table that only
grows, holds which rules have seen a content and what they found, so a run
reads just the contents and rules that are new, and findings reach every path
that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents, scratch_folder

_FINDING = "struct<kind:string,start:int,end:int,secret:int>"
LEDGER_SCHEMA = f"content string, rules array<string>, findings array<{_FINDING}>"


@dataclass(frozen=True)
class SecretRule:
    """An expression whose ``group`` is the secret, which has at least ``least`` characters.

    Raise ``version`` with every change; contents are then scanned anew for
    this rule alone.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = SecretRule(
    "assign",
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    least=12,
    group=2,
)
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]+", least=18)
HEX = SecretRule("hex", r"[0-9a-f]{16,}", least=16)
BASIC = (ASSIGN, ACCESS, HEX)
RULES = (
    *BASIC,
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+", least=60),
    # It begins a run of its characters, so a long run is read once, not from every place in it.
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40, version=2),
    SecretRule("bot_token", r"\b(?:ghp|gho|ghs|xoxb|xoxp)[_-][A-Za-z0-9-]+", least=24),
)


def content_key(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_text(text: str, rules: list[SecretRule]) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret) by start, then in the rules' order."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end(), m.start(rule.group)))
    return [(kind, start, end, secret) for start, _, kind, end, secret in sorted(found)]


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES, text: str = "text") -> DataFrame:
    """Scan what the ledger at ``ledger`` has not seen, append it, and return the whole ledger.

    ``docs`` needs ``doc_id`` and the text column. Contents are told apart by
    their keys before any text moves, and one row of each new content is
    scanned.
    """
    spark = docs.sparkSession
    seen = read_ledger(spark, ledger).groupBy("content").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
    path = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    versions = docs.select(path.alias("path"), F.col(f"`{text}`").alias("text"))
    versions = versions.withColumn("content", content_key(F.col("text")))
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    new = versions.groupBy("content").agg(F.min("path").alias("path")).join(seen, "content", "left")
    new = new.select("content", "path", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
    unseen = versions.join(new.filter(F.size("rules") > 0), ["content", "path"]).select("content", "rules", "text")
    by_key = {rule.key: rule for rule in rules}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finding = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int32())])
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 500):
                keys, texts = batch.column(1).slice(at, 500).to_pylist(), batch.column(2).slice(at, 500).to_pylist()
                for some, value in zip(keys, texts):
                    hits = scan_text(value or "", [by_key[k] for k in some])
                    found.append([dict(zip(("kind", "start", "end", "secret"), hit)) for hit in hits])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(finding))], names=["content", "rules", "findings"]
            )

    unseen.mapInArrow(scanned, LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if it has not been started."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    started = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if started else spark.createDataFrame([], LEDGER_SCHEMA)


def findings_by_content(ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """What the given rule versions found: ``content`` and ``secrets``, only contents with any.

    Findings are (kind, start, end, secret) in code points, by start and then in
    the rules' order.
    """
    hits = ledger.select("content", "rules", F.explode("findings").alias("f"))
    current = [F.col("f.kind") == rule.kind for rule in rules]
    scanned = [F.array_contains("rules", rule.key) for rule in rules]
    rank = F.coalesce(*(F.when(kind & by, n) for n, (kind, by) in enumerate(zip(current, scanned))))
    ranked = F.struct("f.start", rank.alias("rank"), "f")
    return (
        hits.filter(rank.isNotNull())
        .groupBy("content")
        .agg(F.array_sort(F.collect_set(ranked)).alias("ranked"))
        .select("content", F.transform("ranked", lambda r: r["f"]).alias("secrets"))
    )


def with_findings(
    docs: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES, text: str = "text", out: str = "secrets"
) -> DataFrame:
    """The documents with what was found in their contents in the new column ``out``.

    Texts without secrets, and null ones, get an empty array. Repeated rows
    stay repeated, and a column already named ``out`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != out]
    rows = docs.select(content_key(F.col(f"`{text}`")).alias("content"), F.struct(*kept).alias("row"))
    found = rows.join(findings_by_content(ledger, rules), "content", "left")
    return found.select("row.*", F.coalesce("secrets", F.array().cast(f"array<{_FINDING}>")).alias(out))


def redacted(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones are replaced together."""

    def step(done: Column, s: Column) -> Column:
        inside = s["end"] <= done["at"]
        kept = F.when(s["secret"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, s["secret"] - done["at"]), F.lit(mark)))
        return F.struct(
            F.when(inside, done["text"]).otherwise(F.concat(done["text"], F.coalesce(kept, F.lit("")))).alias("text"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    by_secret = F.array_sort(F.transform(secrets, lambda s: F.struct(s["secret"].alias("secret"), s["end"].alias("end"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(by_secret, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets: counts per basic kind, a digest of the basic spans, and all spans."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    ledger = update_ledger(docs, scratch_folder(spark, "secret-ledger"))
    keys = docs.select("doc_id", content_key(F.col("text")).alias("content"))
    found = keys.join(findings_by_content(ledger), "content", "left")
    found = found.select("doc_id", F.coalesce("secrets", F.array().cast(f"array<{_FINDING}>")).alias("secrets"))

    def written(kinds: tuple[SecretRule, ...]) -> Column:
        names = [k.kind for k in kinds]
        spans = F.filter("secrets", lambda s: s["kind"].isin(names))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(rule: SecretRule) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    return found.select("doc_id", *map(count, BASIC), F.sha2(written(BASIC), 256).alias("base_sha256"), written(RULES).alias("spans"))
