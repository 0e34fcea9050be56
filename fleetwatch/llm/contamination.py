"""Finding benchmark items in training text, also with other numbers, names and units.

Texts become templates: numbers, names and units after a number turn into typed
slots that keep their values aside. A capitalised word at the start of a sentence
may be a name or not, so windows that hold one are compared both ways. Documents and items
that share windows of the template are matched by an equi-join. Along one
alignment of document and item, each value of the item stands for one value of
the document, as it does in a question asked anew with other values. Windows
with another value there do not count, unless they match word for word.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import benchmark, documents

WINDOW = 5
LEAST_SHARE = 0.8
# So many windows of an item in a row (20 words) count as a quotation, however long the item is.
LONG_RUN = 16
# A window matches with other values only if it has so many words besides them: any numbers look like any others.
OWN_WORDS = 2
# An item with one other word is found by so many windows in a row at least (10 words).
ONE_WORD_LEAST = 6
# Items are sent to every task up to this many windows (some 100 MB); beyond it both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000

# Words that count as units behind a number.
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|miles|mile|mg|g|kg|tons|pounds|ounces|ml|l|liters|gallons|"
    "seconds|minutes|hours|days|weeks|months|years|dollars|cents|euros|percent|degrees|watts|volts|kmh|mph|am|pm"
)

_NAME = r"\p{Lu}(?<=[\p{Ll}\p{Nd},;]\x20\p{Lu})\p{Ll}[\p{L}\p{M}]*+"
_START = r"\p{Lu}(?<![\p{L}\p{M}\p{N}]\p{Lu})\p{Ll}[\p{L}\p{M}]*+"
# What lies between two words, in texts without digits and in those with.
_GAP = r"[^\p{L}\p{M}\p{N}⟨⟩⟪⟫]++"
_GAP_OR_POINT = r"(?:[^\p{L}\p{M}\p{N}⟨⟩⟪⟫.,]|[.,](?![0-9])|(?<![0-9])[.,])++"
_NUMBER = r"(?<![^\x20])[0-9][0-9.,]*+(?=[\p{L}\p{M}]*+(?![^\x20]))"
_WINDOW = rf"(?<![^\x20])(?=([^\x20]++(?:\x20[^\x20]++){{{WINDOW - 1}}}))[^\x20]++"
_UNIT = rf"(?<=[0-9]⟩)\x20?({UNITS})(?![^\x20])"
_SLOT = r"⟨(.)([^⟩]*)⟩"


def with_slots(text: Column) -> Column:
    """The text in small letters, one space between words, and slots written ``⟨kind value⟩`` without the space.

    A capitalised word that may only start a sentence is written ``⟪word⟫``.
    """
    plain = F.translate(text, "⟨⟩⟪⟫", "    ")
    plain = F.regexp_replace(F.regexp_replace(plain, _NAME, "⟨n$0⟩"), _START, "⟪$0⟫")
    numbered = F.regexp_replace(F.lower(F.regexp_replace(plain, _GAP_OR_POINT, " ")), _NUMBER, "⟨0$0⟩")
    numbered = F.regexp_replace(numbered, _UNIT, " ⟨u$1⟩")
    return F.when(text.rlike("[0-9]"), numbered).otherwise(F.lower(F.regexp_replace(plain, _GAP, " ")))


def _windows(rows: DataFrame, key: str, at: str, values: str) -> DataFrame:
    """Every window of a text with slots: its template, its place, and the values of its slots.

    A window with sentence starts comes twice: with them as plain words, and as names.
    """
    found = rows.select(key, F.posexplode(F.regexp_extract_all("text", F.lit(_WINDOW), F.lit(1))).alias(at, "window"))
    word = F.replace(F.replace("window", F.lit("⟪")), F.lit("⟫"))
    name = F.replace(F.replace("window", F.lit("⟪"), F.lit("⟨n")), F.lit("⟫"), F.lit("⟩"))
    either = F.when(F.col("window").contains("⟪"), F.array(word, name)).otherwise(F.array("window"))
    found = found.select(key, at, F.explode(either).alias("window"))
    slots = F.col("window").contains("⟨")
    return found.select(
        key,
        at,
        F.when(slots, F.regexp_replace("window", _SLOT, "⟨$1⟩")).otherwise(F.col("window")).alias("template"),
        F.when(slots, F.col("window")).alias(values),
    )


def _without_unsure_names(text: Column) -> Column:
    """An item's text with slots, in which a word that starts a sentence may be a name only if it is one elsewhere."""
    starts = F.array_distinct(F.regexp_extract_all(text, F.lit("⟪([^⟫]*)⟫"), F.lit(1)))
    names = F.regexp_extract_all(text, F.lit("⟨n([^⟩]*)⟩"), F.lit(1))
    return F.aggregate(
        F.array_except(starts, names), text, lambda t, w: F.replace(t, F.concat(F.lit("⟪"), w, F.lit("⟫")), w)
    )


def _slot_values(window: Column) -> Column:
    return F.regexp_extract_all(window, F.lit(_SLOT), F.lit(2))


def _consistent(windows: Column) -> Column:
    """The windows of one alignment in which each asked value has the given value most frequent for it.

    Of equally frequent ones the unchanged value is taken. Windows without changed values stay in any case, and
    those with fewer than ``OWN_WORDS`` words besides their values only then.
    """
    pairs = F.flatten(F.transform(windows, lambda w: w["pairs"]))

    def counted(pairs: Column) -> Column:
        return F.transform(
            F.array_distinct(pairs),
            lambda v: F.struct(
                F.size(F.filter(pairs, lambda p: p == v)).alias("n"), (v["asked"] == v["given"]).alias("same"), v["given"].alias("given"), v["asked"].alias("asked")
            ),
        )

    def taken(counts: Column) -> Column:
        best = F.transform(counts, lambda c: F.array_max(F.filter(counts, lambda o: o["asked"] == c["asked"])))
        return F.transform(F.array_distinct(best), lambda b: F.struct(b["asked"].alias("asked"), b["given"].alias("given")))

    def held(values: Column) -> Column:
        def fits(w: Column) -> Column:
            worded = F.size(w["pairs"]) <= WINDOW - OWN_WORDS
            return F.forall(w["pairs"], lambda p: p["asked"] == p["given"]) | (worded & (F.size(F.array_except(w["pairs"], values)) == 0))

        return F.filter(windows, fits)

    # An array of one element gives a value a name, so that it is worked out once and not for each element.
    once = F.transform(F.transform(F.array(pairs), counted), taken)
    return F.flatten(F.transform(once, held))


def contaminated(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``share`` and ``changed``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A pair is returned if the document
    holds at least ``least_share`` of the item's windows. Whatever the share, it
    is also returned if one place of the document holds ``LONG_RUN`` of them in
    a row. So it is if a single other word takes away the windows that are missing there:
    up to ``WINDOW``, and no more than half. The item then has to go on to its end
    behind that word, and ``ONE_WORD_LEAST`` windows have to be there. ``changed`` tells
    whether any value differs in the windows that count. Texts with fewer words than a window, and null
    ones, match nothing. Rows with the same id count as one document or item.
    """
    # Without capitals an item has no names, just as its copies in capitals or small letters.
    items = items.select("item_id", F.explode(F.array("text", F.lower("text"))).alias("text"))
    items = items.select("item_id", _without_unsure_names(with_slots(F.col("text"))).alias("text"))
    wanted = _windows(items, "item_id", "item_at", "item_window").distinct()
    sizes = wanted.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    marked = docs.select("doc_id", with_slots(F.col("text")).alias("text"))
    hits = _windows(marked, "doc_id", "doc_at", "doc_window").join(wanted, "template")

    pairs = F.arrays_zip(_slot_values(F.col("item_window")).alias("asked"), _slot_values(F.col("doc_window")).alias("given"))
    pairs = F.when(F.col("item_window").isNotNull(), pairs).otherwise(F.array().cast("array<struct<asked:string,given:string>>"))
    along = hits.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct(F.col("item_at").alias("place"), pairs.alias("pairs"))).alias("windows")
    )
    held = along.select("doc_id", "item_id", _consistent(F.col("windows")).alias("held"))
    held = held.withColumn("places", F.array_sort(F.array_distinct("held.place"))).join(sizes, "item_id")
    ends = F.arrays_zip(F.col("places").alias("first"), F.slice("places", LONG_RUN, F.size("places") + 1).alias("last"))
    run = F.exists(ends, lambda e: F.coalesce(e["last"] - e["first"] == LONG_RUN - 1, F.lit(False)))
    together, missing = F.size("places"), F.col("windows") - F.size("places")
    goes_on = F.array_max("places") == F.col("windows") - 1
    one_word = goes_on & (missing <= WINDOW) & (missing <= together) & (together >= ONE_WORD_LEAST)
    each = held.select("doc_id", "item_id", "windows", (run | one_word).alias("long"), F.explode("held").alias("window"))
    changed = F.exists("window.pairs", lambda v: v["asked"] != v["given"])
    found = each.groupBy("doc_id", "item_id", "windows").agg(
        F.countDistinct("window.place").alias("held"), F.max(changed).alias("changed"), F.max("long").alias("long")
    )
    share = F.col("held") / F.col("windows")
    return found.where((share >= least_share) | F.col("long")).select("doc_id", "item_id", share.alias("share"), "changed")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that holds an item of the stored benchmark."""
    return contaminated(documents(spark, data_dir), benchmark(spark, data_dir))
