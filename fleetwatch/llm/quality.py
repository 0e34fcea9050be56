"""Text quality learned from trusted good documents and unlabelled web text.

Only documents marked good are trusted; everything else is a mixture of good
and bad in an unknown order. The classifier minimises the non-negative
unbiased risk of that setting (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017): with the share ``prior`` of good text, the
risk of calling bad text good follows from unlabelled and good text together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents, held_out, labels
from fleetwatch.llm.word_hashes import text_bytes, word_hashes

GOOD_ENOUGH = 0.3
TRUSTED_LIMIT = 8_000
UNLABELLED_LIMIT = 16_000
# The smallest samples to learn from; with fewer, every text gets the prior.
FEWEST = 10

_PAIRS = 256
_CLASSES = 40
N_FEATURES = _CLASSES + _PAIRS + 3


def _character_classes() -> np.ndarray:
    """A class for each byte: small letters and parts of longer characters, capitals, digits, white space, and each sign by itself."""
    classes = np.zeros(256, dtype=np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[signs] = 5 + np.arange(len(signs))
    classes[65:91], classes[48:58], classes[32], classes[9:14] = 1, 2, 3, 4
    return classes


_CLASS = _character_classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes and of neighbouring pairs, repeated words, and length."""
    raw, offsets = text_bytes(texts)
    n = len(texts)
    sizes = np.diff(offsets)
    counts = np.zeros((n, _CLASSES + _PAIRS))
    block = 1 << 20
    for at in range(0, len(raw), block):
        classes = _CLASS[raw[at : at + block + 1]]
        pairs = (classes[:-1] * 67 + classes[1:] * 7) % _PAIRS
        classes = classes[:block]
        first, last = np.searchsorted(offsets, [at, at + len(classes) - 1], side="right") - 1
        bounds = np.clip(offsets[first : last + 2] - at, 0, len(classes))
        row = np.repeat(np.arange(last - first + 1), np.diff(bounds))
        width = last - first + 1
        counts[first : last + 1, :_CLASSES] += np.bincount(row * _CLASSES + classes, minlength=width * _CLASSES).reshape(width, -1)
        inside = np.ones(len(pairs), dtype=bool)
        ends = offsets[first + 1 : last + 2] - 1 - at
        inside[ends[(ends >= 0) & (ends < len(pairs))]] = False
        cells = (row[: len(pairs)] * _PAIRS + pairs)[inside]
        counts[first : last + 1, _CLASSES:] += np.bincount(cells, minlength=width * _PAIRS).reshape(width, -1)
    words, begins = word_hashes(texts)
    n_words = np.maximum(np.diff(begins), 1)
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]]) if len(words) else np.zeros(2)
    repeated = again[np.maximum(begins[1:] - 1, 0)] - again[np.minimum(begins[:-1], max(len(words) - 1, 0))]
    repeated = np.maximum(repeated, 0)  # without words, the pair around the text's place would count as -1
    distinct = [len(np.unique(words[a:b])) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
    rest = np.column_stack([repeated / n_words, np.array(distinct).reshape(n) / n_words, np.log1p(sizes) / 10])
    return np.hstack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), rest]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def fitted(self) -> bool:
        """Whether there was enough text to learn from; if not, every text gets the prior."""
        return bool(self.weights.any())

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_trusted_and_unlabelled(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3
) -> QualityModel:
    """Minimise the non-negative risk by gradient steps with momentum and scaling (Adam).

    While the estimated risk on bad text is below zero, which only overfitting
    can bring about, steps go uphill on it.
    """
    n = unlabelled.shape[1]
    if min(len(trusted), len(unlabelled)) < FEWEST:
        odds = np.log(prior / (1 - prior))
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(n), float(odds))
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-2
    good = np.column_stack([(trusted - mean) / scale, np.ones(len(trusted))]).astype(np.float32)
    any_ = np.column_stack([(unlabelled - mean) / scale, np.ones(len(unlabelled))]).astype(np.float32)
    weights = np.zeros(n + 1)
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        on_good, on_any = (good @ weights.astype(np.float32)), (any_ @ weights.astype(np.float32))
        p_good, p_any = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_any))
        bad_risk = np.logaddexp(0, on_any).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = any_.T @ p_any / len(any_) - prior * (good.T @ p_good) / len(good)
        as_good = prior * (good.T @ (p_good - 1)) / len(good)
        gradient = as_good + bad if bad_risk >= 0 else -bad
        gradient[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]))


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from trusted texts alone.

    One half of both samples teaches a ranking. In the other half, the unlabelled texts above a score hold at
    least the prior times the trusted share above it, and little more where bad texts are rare. So the lowest
    ratio of the two shares, each taken with its sampling error, tells the prior.
    """
    if min(len(trusted), len(unlabelled)) < 2 * FEWEST:
        return 0.5
    ranking = fit_trusted_and_unlabelled(trusted[::2], unlabelled[::2], 0.5)
    good, any_ = np.sort(ranking.scores(trusted[1::2])), np.sort(ranking.scores(unlabelled[1::2]))
    share_good = 1 - np.arange(len(good)) / len(good)
    share_any = 1 - np.searchsorted(any_, good) / len(any_)
    error = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(any_) ** -0.5)
    best = np.argmin((share_any + error) / share_good)
    return float(np.clip(share_any[best] / share_good[best], 0.01, 0.99))


def _features_of(docs: DataFrame, ids: DataFrame, limit: int) -> np.ndarray:
    """Features of the documents with at most ``limit`` given ids, collected."""
    some = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct()
    texts = docs.join(F.broadcast(some), "doc_id").select("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                values = text_features(batch.column(0).slice(at, 500))
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in values], pa.binary())], names=["v"])

    found = texts.mapInArrow(rows, "v binary").limit(limit).collect()
    return np.array([np.frombuffer(r.v, dtype=np.float32) for r in found]).reshape(len(found), N_FEATURES)


def fit_quality(
    docs: DataFrame,
    marks: DataFrame,
    trusted_limit: int = TRUSTED_LIMIT,
    unlabelled_limit: int = UNLABELLED_LIMIT,
) -> QualityModel:
    """Learn from documents outside the held-out fold.

    ``marks`` (``doc_id``, ``quality``) tells which documents are trusted and,
    by its share of good ones, the class prior. Where it names good documents only,
    the prior is estimated (see :func:`estimated_prior`). At most ``trusted_limit``
    trusted and ``unlabelled_limit`` other documents are used, chosen by a hash
    of their ids. Without marks or documents the model gives every text the
    same score.
    """
    docs = docs.select("doc_id", "text").filter(~held_out(F.col("doc_id")))
    marks = marks.select("doc_id", "quality").filter(~held_out(F.col("doc_id"))).filter("quality is not null")
    good, n = marks.agg(F.count(F.when(F.col("quality") == 1, 1)), F.count("*")).first()
    prior = (good + 1) / (n + 2)
    trusted = _features_of(docs, marks.filter("quality = 1").select("doc_id"), trusted_limit)
    unlabelled = _features_of(docs, docs.select("doc_id"), unlabelled_limit)
    if good and good == n:
        prior = estimated_prior(trusted, unlabelled)
    return fit_trusted_and_unlabelled(trusted, unlabelled, prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """The documents with the probability that their text is good in the new column ``out``.

    The score depends on the text alone. A null text counts as empty. Repeated
    rows come out repeated, and a column already named ``out`` is replaced.
    """
    kept = [c for c in docs.columns if c != out]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = shared.value.scores(text_features(part.column(kept.index(text))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.float64())], names=[*kept, out])

    return rows.mapInArrow(scored, rows.withColumn(out, F.lit(0.0)).schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    model = fit_quality(docs, labels(spark, data_dir))
    scored = score_quality(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))
