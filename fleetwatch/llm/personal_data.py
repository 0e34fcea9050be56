"""Finding personal data in texts with DataFrame functions alone.

Each kind has a regular expression that proposes spans, a test that confirms
them (the Luhn sum of card numbers, the mod-97 sum of bank accounts, the range
of address parts, the number of digits) and words that make a span likelier
when they stand near it. Spans scoring at least ``THRESHOLD`` are returned.

The expressions use possessive quantifiers and start only where a longer match
cannot, so their time stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents

THRESHOLD = 0.5
NEAR = 40
CONTEXT_BONUS = 0.2


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``always`` kinds are returned whatever words stand near."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    always: bool = False


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _any(value: Column) -> Column:
    return F.lit(True)


def _address_parts(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")


def _phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _mod_97(value: Column) -> Column:
    """Country and check digits go to the end, letters count 10 to 35, and the number leaves 1."""
    plain = F.translate(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.split(turned, "(?!^)(?!$)"),
        F.lit(0),
        lambda sum_, c: F.when(c <= "9", (sum_ * 10 + F.ascii(c) - 48) % 97).otherwise((sum_ * 100 + F.ascii(c) - 55) % 97),
    )
    return rest == 1


EMAIL = Kind(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _any,
    0.9,
    "mail|contact|write",
    always=True,
)
IP = Kind(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    _address_parts,
    0.7,
    r"\bip\b|address|host|server",
    always=True,
)
CARD = Kind(
    "card",
    r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    lambda value: F.call_function("luhn_check", _digits(value)),
    0.8,
    "card|visa|credit|debit|pay",
    always=True,
)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, 0.7, "phone|call|tel|fax|mobile", always=True)
BANK_ACCOUNT = Kind(
    "iban",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3}+)?+)(?![A-Za-z0-9])",
    _mod_97,
    0.8,
    "iban|account|bank",
)
SOCIAL_SECURITY = Kind(
    "ssn",
    r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    _any,
    0.4,
    r"\bssn\b|social security|tax",
)
KINDS = (EMAIL, IP, CARD, PHONE, BANK_ACCOUNT, SOCIAL_SECURITY)

_SPAN = "array<struct<kind:string,start:int,end:int,score:double,always:boolean>>"


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind in order, as code point offsets.

    The texts between the matches give the matches' places: each starts where
    everything before it ends. The pieces are bound to a lambda's argument so
    that they are made once per text, and only for texts with a match.
    """
    pieces = F.struct(
        F.split(text, kind.pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
    )

    def placed(p: Column) -> Column:
        around = F.arrays_zip(
            p["found"].alias("value"),
            F.slice(p["between"], 1, F.size(p["found"])).alias("before"),
            F.slice(p["between"], 2, F.size(p["found"])).alias("after"),
        )
        start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPAN).alias("spans"))

        def add(so_far: Column, match: Column) -> Column:
            begins = so_far["end"] + F.length(match["before"])
            ends = begins + F.length(match["value"])
            near = F.lower(F.concat(F.right(match["before"], F.lit(NEAR)), F.lit(" "), F.left(match["after"], F.lit(NEAR))))
            score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            span = F.struct(
                F.lit(kind.name).alias("kind"),
                begins.alias("start"),
                ends.alias("end"),
                F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
                F.lit(kind.always).alias("always"),
            )
            stays = kind.confirms(match["value"]) & (F.lit(kind.always) | (score >= THRESHOLD))
            spans = F.when(stays, F.concat(so_far["spans"], F.array(span).cast(_SPAN))).otherwise(so_far["spans"])
            return F.struct(ends.alias("end"), spans.alias("spans"))

        return F.aggregate(around, start, add, lambda done: done["spans"])

    return F.when(text.rlike(kind.pattern), F.transform(F.array(pieces), placed)[0]).otherwise(F.array().cast(_SPAN))


def find_personal_data(
    docs: DataFrame, text: str = "text", out: str = "personal_data", kinds: tuple[Kind, ...] = KINDS
) -> DataFrame:
    """The rows with a new column ``out``: an array of (kind, start, end, score, always).

    Offsets count code points, ends are exclusive, and spans are ordered by
    kind as listed, then by start. A null text counts as empty and gives an
    empty array. Rows are independent, so repeated ones come out repeated. A
    column that already has the name ``out`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumn(out, F.concat(*(_spans(whole, kind) for kind in kinds)))


def _written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data: counts per kind, a digest of the basic spans, all spans and their scores."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    # The spans are made in a column of their own and held in an array of one, so no later column makes them anew.
    found = find_personal_data(docs).select("doc_id", F.explode(F.array("personal_data")).alias("spans"))
    basic = F.filter("spans", lambda s: s["always"])

    def count(kind: Kind) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in (EMAIL, IP, CARD, PHONE)),
        F.sha2(_written(basic), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: s["score"].cast("string")), ",").alias("scores"),
    )
