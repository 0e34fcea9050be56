"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents that go on, with the columns they came with; the last one
returns token ids. ``run`` writes every stage's result as Parquet and gives the
next one what it reads back, so a lost executor costs a stage's task and not
the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import byte_bpe, contamination, near_duplicates, quality, secret_ledger
from fleetwatch.llm.tables import benchmark, documents, labels, scratch_folder


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects.

    With too few trusted texts to learn from there is no classifier, and all documents stay.
    """
    model = quality.fit_quality(docs, labels(spark, data_dir))
    if not model.fitted:
        return docs
    scored = quality.score_quality(docs, model, out="__score")
    return scored.filter(F.col("__score") >= quality.GOOD_ENOUGH).select(*_columns(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Of several rows with that id, one stays. Documents without an id stay.
    """
    found = near_duplicates.near_duplicates(docs)
    kept = docs.join(found.filter(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*_columns(docs))
    named = found.filter("doc_id is not null")
    if named.groupBy("doc_id").count().filter("count > 1").head(1):
        return kept.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.filter("doc_id is null"))
    return kept


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also one with other values in it.

    Documents without an id are told apart by their text.
    """
    by_text = F.concat(F.lit("text "), F.sha2(F.col("text").cast("binary"), 256))
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("string"), by_text))
    found = contamination.contaminated(keyed.select(F.col("__key").alias("doc_id"), "text"), benchmark(spark, data_dir))
    held = found.select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(held, "__key", "left_anti").select(*_columns(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    ledger = secret_ledger.update_ledger(docs, scratch_folder(spark, "secret-ledger"))
    found = secret_ledger.with_findings(docs, ledger, out="__secrets")
    text = secret_ledger.redacted(F.col("text"), F.col("__secrets"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.size("__secrets") > 0
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*_columns(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document: ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``token_ids``."""
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), byte_bpe.read_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = scratch_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
