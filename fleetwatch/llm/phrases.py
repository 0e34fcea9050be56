"""Phrases of two and three words that occur together more often than their parts would suggest.

Words get numbers, and a phrase is its word numbers packed into one 63-bit key.
Tasks count these keys in compact filters (:mod:`fleetwatch.llm.counting_filter`),
which are merged shard by shard. No count is estimated and none is left out:
phrases with words beyond the numbered ones are counted under their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm import counting_filter
from fleetwatch.llm.counting_filter import CountingFilter
from fleetwatch.llm.tables import documents, scratch_folder, stored
from fleetwatch.llm.word_hashes import text_bytes

LEAST_COUNT = 10
# A phrase goes if a longer one around it has at least this share (in per cent) of its occurrences.
COVERED_PERCENT = 50
BEST_PHRASES = 2000
SCORE_SCALE = 1_000_000

# The most frequent words are numbered and sent to every task; three numbers fit into a key.
WORD_BITS = 21
NUMBERED_WORDS = 2**WORD_BITS - 1
LONGEST_NUMBERED = 64
# Words of the corpus for each shard of the filters, which bounds what a task merges at once.
WORDS_PER_SHARD = 1_000_000
MOST_SHARD_BITS = 17

_WINDOW = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IS_WORD = ~_IS_BREAK
_IS_WORD[[*b" \t"]] = False

_FILTER_SCHEMA = "shard int, quotient_bits int, fills binary, remainders binary, counters binary, large_counts binary"


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes in windows of bounded size, and where texts start in them.

    Windows end between texts or behind a character that ends a piece, so no phrase
    is cut. Only a single piece longer than a window makes it longer.
    """
    raw, offsets = text_bytes(texts)
    at = 0
    while at < len(raw):
        upto = min(at + _WINDOW, len(raw))
        if upto < len(raw):
            breaks = np.flatnonzero(_IS_BREAK[raw[at:upto]])[-1:] + at + 1
            starts = offsets[(offsets > at) & (offsets <= upto)][-1:]
            later = offsets[np.searchsorted(offsets, upto)]
            upto = int(max([*breaks, *starts], default=later))
        yield raw[at:upto], offsets[(offsets > at) & (offsets < upto)] - at
        at = upto


def split_words(raw: np.ndarray, text_starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a window in order, A-Z as a-z, and the number of the piece each lies in."""
    inside = _IS_WORD[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[text_starts] = inside[text_starts]
    ends[text_starts - 1] = inside[text_starts - 1]
    starts = np.flatnonzero(begins)
    bounds = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(np.flatnonzero(ends) + 1 - starts, out=bounds[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw[inside]]))
    pieces = np.cumsum(_IS_BREAK[raw], dtype=np.int32)[starts] + np.searchsorted(text_starts, starts, side="right")
    return words, pieces


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, words and piece numbers of every window of the batches' texts."""
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            for raw, starts in _windows(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                yield (lang, *split_words(raw, starts))


def _counted(lang: str, values: pa.Array, sizes: int) -> pa.RecordBatch:
    counted = values.value_counts()
    found, counts = counted.field(0), counted.field(1)
    same = [pa.array([v] * len(found), t) for v, t in ((lang, pa.string()), (sizes, pa.int32()))]
    return pa.RecordBatch.from_arrays([same[0], found, same[1], counts], names=["lang", "phrase", "words", "n"])


_COUNT_SCHEMA = "lang string, phrase string, words int, n long"


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``phrase``, ``words`` (1) and ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _ in _by_language(batches):
            yield _counted(lang, words, 1)

    return _summed(texts.mapInArrow(counted, _COUNT_SCHEMA))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


class Numbering:
    """Numbers from 1 on for the most frequent words of each language; 0 stands for all others."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
        self.langs = table["lang"].to_numpy()
        self.words = table["phrase"].cast(pa.string())
        first = {lang: int(i) for lang, i in zip(*np.unique(self.langs, return_index=True))} if len(self.langs) else {}
        bounds = [*sorted(first.values()), len(self.langs)]
        self.spans = {lang: (at, bounds[bounds.index(at) + 1]) for lang, at in first.items()}

    def numbers(self, lang: str, words: pa.Array) -> np.ndarray:
        at, upto = self.spans.get(lang, (0, 0))
        found = pc.index_in(words, value_set=self.words.slice(at, upto - at).combine_chunks())
        return pc.add(pc.fill_null(found, -at - 1), at + 1).to_numpy().astype(np.uint64)


def _next_to(pieces: np.ndarray, distance: int) -> np.ndarray:
    """Whether each word lies in one piece with the word so many places later."""
    return pieces[:-distance] == pieces[distance:] if len(pieces) > distance else np.zeros(0, dtype=bool)


def phrase_keys(numbers: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The keys of all phrases of two and three numbered words."""
    shift = [np.uint64(2 * WORD_BITS), np.uint64(WORD_BITS)]
    two = np.flatnonzero(_next_to(pieces, 1) & (numbers[:-1] > 0) & (numbers[1:] > 0))
    pairs = (numbers[two] << shift[0]) | (numbers[two + 1] << shift[1])
    three = np.flatnonzero(_next_to(pieces, 2) & (numbers[:-2] > 0) & (numbers[1:-1] > 0) & (numbers[2:] > 0))
    triples = (numbers[three] << shift[0]) | (numbers[three + 1] << shift[1]) | numbers[three + 2]
    return np.concatenate([pairs, triples])


def numbered_phrases(texts: DataFrame, numbering: Numbering, shard_bits: int, least_count: int) -> DataFrame:
    """Phrases of numbered words with at least ``least_count`` occurrences."""
    shared = texts.sparkSession.sparkContext.broadcast(numbering)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, pieces in _by_language(batches):
            filters = counting_filter.count_keys(phrase_keys(shared.value.numbers(lang, words), pieces), shard_bits)
            columns = list(zip(*filters))
            if columns:
                kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=CountingFilter._fields)

    def merge(shard: pa.Table) -> pa.Table:
        filters = (CountingFilter(*row) for row in zip(*(shard[name].to_pylist() for name in CountingFilter._fields)))
        keys, counts = counting_filter.merge(filters, shard_bits)
        keys, counts = counting_filter.restore(keys[counts >= least_count]), counts[counts >= least_count]
        places = [(keys >> np.uint64(bits * WORD_BITS)) & np.uint64(NUMBERED_WORDS) for bits in (2, 1, 0)]
        numbering = shared.value
        words = [numbering.words.take(pa.array(p.astype(np.int64) - 1, mask=p == 0)) for p in places]
        phrases = pc.binary_join_element_wise(*words, " ", null_handling="skip")
        langs = pa.array(numbering.langs[places[0].astype(np.int64) - 1], pa.string())
        return pa.table({"lang": langs, "phrase": phrases, "words": pa.array(2 + (places[2] > 0), pa.int32()), "n": counts})

    return texts.mapInArrow(count, _FILTER_SCHEMA).groupBy("shard").applyInArrow(merge, _COUNT_SCHEMA)


def other_phrases(texts: DataFrame, numbering: Numbering, least_count: int) -> DataFrame:
    """Phrases with at least one word that has no number, counted under their text."""
    shared = texts.sparkSession.sparkContext.broadcast(numbering)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, pieces in _by_language(batches):
            unnumbered = shared.value.numbers(lang, words) == 0
            for size in (2, 3):
                wanted = _next_to(pieces, size - 1)
                upto = len(wanted)
                wanted &= np.logical_or.reduce([unnumbered[i : i + upto] for i in range(size)])
                at = np.flatnonzero(wanted)
                yield _counted(lang, pc.binary_join_element_wise(*(words.take(pa.array(at + i)) for i in range(size)), " "), size)

    return _summed(texts.mapInArrow(counted, _COUNT_SCHEMA)).where(F.col("n") >= least_count)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def _part(first: int | Column, size: Column) -> Column:
    """Some of the words ``w`` as a phrase."""
    return F.array_join(F.slice("w", first, size), " ")


def scored_phrases(phrases: DataFrame, words: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The score of each phrase at the cut that explains it best, without phrases that longer ones cover.

    Both tables hold ``lang``, ``phrase``, ``words`` and ``n``. The result has ``lang``, ``phrase``, ``a``
    (occurrences), ``l`` and ``r`` (those of the parts before and behind the cut) and ``score``.
    """
    split = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = split.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("w")).alias("right"))
    parts = words.select("lang", "phrase", "n").unionByName(phrases.select("lang", "phrase", "n"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    products = cuts.withColumn("_up", SCORE_SCALE * _exact("a") * _exact("a")).withColumn("_down", _exact("l") * _exact("r"))
    scored = products.withColumn("score", F.expr("_up div _down"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = split.where("words = 3").select("lang", "a", F.explode(F.array(_part(1, F.lit(2)), _part(2, F.lit(2)))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    )
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_per_language(scored: DataFrame, best: int = BEST_PHRASES) -> DataFrame:
    """The first phrases of each language with their ``rank``, by score, occurrences and text.

    Each language is cut down in 64 parts first, so none is sorted in one task as a whole.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = scored.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order)))
    few = few.where(F.col("rank") <= best).drop("_part", "rank")
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= best)


def collocations(
    docs: DataFrame,
    folder: str,
    least_count: int = LEAST_COUNT,
    best: int = BEST_PHRASES,
    numbered_words: int = NUMBERED_WORDS,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. A null language
    counts as ``und``, a null text as empty. Words are told apart without regard to
    the case of A-Z, and a phrase lies between two of ``. , ; : ! ?`` and line ends. A
    phrase of ``a`` occurrences (``least_count`` at least) whose parts occur ``l``
    and ``r`` times scores ``a * a / (l * r)`` in millionths, at the cut where that is
    least. ``n`` is the number of words in the language. Repeated documents count each
    time. Intermediate tables are written to ``folder``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(word_counts(texts), f"{folder}/words")
    frequent = counts.where(F.col("n") >= least_count)
    short = frequent.where(F.octet_length("phrase") <= LONGEST_NUMBERED)
    numbered = short.orderBy(F.desc("n"), "lang", "phrase").limit(numbered_words).select("lang", "phrase").toArrow()
    numbering = Numbering(numbered)
    total = counts.agg(F.sum("n")).first()[0] or 0
    shard_bits = min(MOST_SHARD_BITS, (total // words_per_shard).bit_length())

    phrases = numbered_phrases(texts, numbering, shard_bits, least_count)
    if frequent.count() > len(numbered):
        phrases = phrases.unionByName(other_phrases(texts, numbering, least_count))
    phrases = stored(phrases, f"{folder}/phrases")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    found = best_per_language(scored_phrases(phrases, frequent), best).join(totals, "lang")
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all stored documents."""
    return collocations(documents(spark, data_dir), scratch_folder(spark, "phrases"))
