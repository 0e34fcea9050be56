"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents, held_out

UNKNOWN = "und"
BUCKETS = 1 << 15
SMOOTHING = 0.1
_BLOCK = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(i).isalpha() for i in range(0x110000)], points, np.uint32(0)).astype(np.uint32)


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row of the text, bucket) for every run of two and of three characters with a letter.

    Letters are lower-cased; everything else counts as a space, also a text's edges.
    """
    lowered = [(t or "").lower() for t in texts]
    spaced = "  " + "   ".join(lowered) + "   "
    codes = _letters()[np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    row_ends = np.cumsum([len(t) + 3 for t in lowered])
    for at in range(0, len(codes) - 2, _BLOCK):
        c = codes[at : at + _BLOCK + 2].astype(np.uint64)
        rows = np.searchsorted(row_ends, np.arange(at, at + len(c) - 2), side="right")
        two = c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
        three = (two ^ (two >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + c[2:] * np.uint64(0x165667B19E3779F9)
        any_two = (c[:-2] | c[1:-1]) > 0
        any_three = any_two | (c[2:] > 0)
        yield rows[any_two], (two[any_two] >> np.uint64(49)).astype(np.int64)
        yield rows[any_three], (three[any_three] >> np.uint64(49)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of every bucket in every language, and of the languages themselves."""

    languages: list[str]
    buckets: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        n, k = len(texts), len(self.languages)
        if not k:
            return [UNKNOWN] * n, np.zeros(n)
        sums, seen = np.zeros((k, n)), np.zeros(n)
        for rows, buckets in ngram_buckets(texts):
            seen += np.bincount(rows, minlength=n)[:n]
            for i in range(k):
                sums[i] += np.bincount(rows, weights=self.buckets[i][buckets], minlength=n)[:n]
        sums += self.priors[:, None]
        best = np.argmax(sums, axis=0)
        chance = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best, seen)]
        return names, np.where(seen > 0, chance, 0.0)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count n-grams per language over all texts with a known ``lang`` outside the held-out fold.

    Tasks count into one table per language and pass on its filled cells, so
    what is shuffled is bounded by tasks and languages. ``lang`` is taken for a
    small set of codes.
    """
    known = docs.select("text", "lang").filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                texts = batch.column(0).slice(at, 200).to_pylist()
                langs, which = np.unique(np.array(batch.column(1).slice(at, 200).to_pylist()), return_inverse=True)
                found = np.zeros((len(langs), BUCKETS + 1), dtype=np.int64)
                for rows, buckets in ngram_buckets(texts):
                    cells = which[np.minimum(rows, len(texts) - 1)] * (BUCKETS + 1) + buckets
                    found += np.bincount(cells, minlength=found.size).reshape(found.shape)
                found[:, BUCKETS] = np.bincount(which)
                for lang, cells in zip(langs.tolist(), found):
                    totals[lang] = totals.get(lang, 0) + cells
        for lang, cells in totals.items():
            filled = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(filled), pa.string()), pa.array(filled, pa.int32()), pa.array(cells[filled], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    sums = known.mapInArrow(counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["lang"].unique())
    cells = np.zeros((len(languages), BUCKETS + 1))
    cells[[languages.index(x) for x in table["lang"]], table["bucket"].astype(int)] = table["n"]
    smoothed = cells[:, :BUCKETS] + SMOOTHING
    texts = cells[:, BUCKETS]
    return LanguageModel(
        languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), np.log(texts / max(texts.sum(), 1))
    )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with new columns ``lang_pred`` and ``score``.

    A null text or one without letters gets ``und`` and 0. Predictions depend
    on the text alone. Columns that already have these names are replaced, and
    repeated rows come out repeated.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                names, chances = shared.value.predict(part.column(kept.index(text)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                    names=[*kept, "lang_pred", "score"],
                )

    return rows.mapInArrow(predicted, rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language as its text alone tells it."""
    docs = documents(spark, data_dir)
    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return identify(rows, fit_languages(docs)).select("doc_id", "held_out", "lang_pred", "score")
