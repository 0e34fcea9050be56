"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Vectors are searched through an inverted multi-index. Each half of a vector belongs
to one of a few centres, and a pair of centres forms a cell. For a query, a centre
and the radius of its halves bound the part of the inner product that lies in that
half. Cells are visited by the sum of both bounds, highest first, until no cell
left can hold a better row. Results are therefore exact, however well the centres fit.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import scratch_folder, stored
from fleetwatch.tables import read_table

POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these shares (in per cent) of the positive's.
WINDOW = (50, 95)
# Components are compared as whole numbers of this fraction.
SCALE = 256

CENTRES = 8
SAMPLE = 16_384
# Vectors indexed together in a task, and tasks at most and least.
INDEXED_TOGETHER = 65_536
ROWS_PER_TASK = 16_384
MOST_TASKS = 4_096
# Anchors searched for in one pass over the index; they are sent to every task.
ANCHOR_BYTES = 32 << 20


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector as whole numbers, of all rows that can be compared."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    complete = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    one = complete.groupBy("vec_id").agg(F.max(F.struct("label", whole.alias("vector"))).alias("row"))
    return one.select(F.col("vec_id").cast("long"), F.col("row.label").cast("long").alias("label"), "row.vector")


def fit_centres(vectors: np.ndarray, centres: int = CENTRES, rounds: int = 8) -> np.ndarray:
    """Centres of vectors by k-means, starting from evenly spaced ones."""
    if not len(vectors):
        return vectors
    found = vectors[np.linspace(0, len(vectors) - 1, min(centres, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(vectors, found)
        for i in np.unique(nearest):
            found[i] = vectors[nearest == i].mean(axis=0)
    return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * (vectors @ centres.T), axis=1)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == size).all():
        return values.reshape(-1, size)
    matrix = np.zeros((len(lengths), size), dtype=np.int64)
    matrix[np.arange(size) < lengths[:, None]] = values
    return matrix


def _exact_type(longest: float) -> type:
    """The quickest number type in which inner products of vectors up to this length are exact."""
    return np.float32 if longest**2 < 2**24 else np.float64 if longest**2 < 2**53 else np.int64


@dataclass
class MultiIndex:
    """Vectors of one part of the table, ordered by cell."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: tuple[np.ndarray, np.ndarray], number: type) -> MultiIndex:
        half = vectors.shape[1] // 2
        codes, radii = [], []
        for part, found in zip((vectors[:, :half], vectors[:, half:]), centres):
            part = part.astype(np.float64)
            code = _nearest(part, found)
            radius = np.full(len(found), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(part - found[code], axis=1))
            codes.append(code)
            radii.append(radius)
        cell = codes[0] * len(centres[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        bounds = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1))
        return cls(ids[order], labels[order], vectors[order].astype(number), bounds, centres, tuple(radii))

    def half_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and centre, the greatest inner product that a half near the centre can have."""
        half = queries.shape[1] // 2
        found = []
        for part, centres, radii in zip((queries[:, :half], queries[:, half:]), self.centres, self.radii):
            part = part.astype(np.float64)
            length = np.linalg.norm(part, axis=1)[:, None]
            # The margin covers rounding; centres without vectors stay at minus infinity.
            limit = part @ centres.T + np.where(length > 0, length * radii, np.where(radii >= 0, 0.0, -np.inf))
            found.append(limit + 1e-9 * np.abs(np.where(np.isfinite(limit), limit, 0)) + 1e-6 * length + 1e-3)
        return found[0], found[1]

    def visit(self, first: np.ndarray, second: np.ndarray, least: Callable[[], float]) -> Iterator[slice]:
        """The rows of one cell after the other, by falling bound, as long as it reaches ``least()``."""
        order = np.argsort(-first), np.argsort(-second)
        first, second = first[order[0]].tolist(), second[order[1]].tolist()
        width = len(second)
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if -bound < least() or bound == np.inf:
                return
            cell = order[0][i] * width + order[1][j]
            if self.bounds[cell] < self.bounds[cell + 1]:
                yield slice(self.bounds[cell], self.bounds[cell + 1])
            if j + 1 < width:
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class Nearest:
    """The best rows found so far within a range of scores: higher scores first, then smaller ids."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.found: list[tuple[int, int]] = []

    @property
    def least(self) -> float:
        """The score that a row needs at least to enter."""
        return -self.found[-1][0] if len(self.found) == self.size else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        if fits.any():
            scores, ids = scores[fits].astype(np.int64), ids[fits]
            best = np.lexsort((ids, -scores))[: self.size]
            self.found = sorted([*self.found, *zip((-scores[best]).tolist(), ids[best].tolist())])[: self.size]


def _search(index: MultiIndex, anchors: dict[str, np.ndarray], wanted: list[list[Nearest]], same_label: bool) -> None:
    """Add the rows of an index to what is wanted for each anchor, from its own label or from the others."""
    first, second = index.half_bounds(anchors["vectors"])
    queries = anchors["vectors"].astype(index.vectors.dtype)
    for i, lists in enumerate(wanted):
        if not lists:
            continue
        highest = max(w.high for w in lists)

        def least() -> float:
            return min(w.least for w in lists)

        for cell in index.visit(first[i], second[i], least):
            scores = index.vectors[cell] @ queries[i]
            near = np.flatnonzero((scores >= least()) & (scores <= highest))
            ids, labels = index.ids[cell][near], index.labels[cell][near]
            fits = (labels == anchors["labels"][i]) == same_label
            fits &= ids != anchors["ids"][i]
            if fits.any():
                for nearest in lists:
                    nearest.add(scores[near][fits], ids[fits])


@dataclass
class VectorTable:
    """A stored table of whole vectors and what is needed to index any part of it."""

    rows: DataFrame
    size: int
    longest: float
    centres: tuple[np.ndarray, np.ndarray]

    @classmethod
    def store(cls, rows: DataFrame, folder: str, centres: int = CENTRES) -> VectorTable:
        """Write the vectors and fit the centres of both halves on some ``SAMPLE`` rows of them."""
        rows = stored(whole_vectors(rows), f"{folder}/vectors")
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, size, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        size = size or 0
        tasks = min(MOST_TASKS, -(-count // ROWS_PER_TASK))
        if tasks > 1:
            rows = stored(rows.repartition(tasks), f"{folder}/dealt")
        elif tasks:
            rows = rows.coalesce(1)
        few = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))) < SAMPLE).limit(2 * SAMPLE).select("vector").toArrow()
        sample = _matrix(few["vector"].combine_chunks(), size).astype(np.float64)
        halves = sample[:, : size // 2], sample[:, size // 2 :]
        return cls(rows, size, (longest or 0.0) ** 0.5, tuple(fit_centres(half, centres) for half in halves))

    def search(self, anchors: dict[str, np.ndarray], windows: list[list[tuple[int, float, float]]], same_label: bool) -> DataFrame:
        """For each anchor's windows (size, lowest and highest score), the best rows of each task.

        Returns ``anchor_id``, ``window`` (its place in the anchor's list), ``found_id`` and ``score``.
        """
        size, centres, number = self.size, self.centres, _exact_type(self.longest)
        shared = self.rows.sparkSession.sparkContext.broadcast((anchors, windows))

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            held, count = [], 0
            for batch in batches:
                held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), size)))
                count += batch.num_rows
                if count >= INDEXED_TOGETHER:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held, count = [], 0
            if count:
                yield tuple(map(np.concatenate, zip(*held)))

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors, windows = shared.value
            wanted = [[Nearest(*window) for window in each] for each in windows]
            for ids, labels, vectors in parts(batches):
                _search(MultiIndex.build(ids, labels, vectors, centres, number), anchors, wanted, same_label)
            for at in range(0, len(wanted), 4_096):
                found = [
                    (anchor, place, found_id, -negated)
                    for anchor, each in zip(anchors["ids"][at : at + 4_096].tolist(), wanted[at : at + 4_096])
                    for place, nearest in enumerate(each)
                    for negated, found_id in nearest.found
                ]
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "window", "found_id", "score"])

        return self.rows.mapInArrow(searched, "anchor_id long, window int, found_id long, score long")


def _best(found: DataFrame, size: int) -> DataFrame:
    """The best rows over all tasks for each anchor and window, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    folder: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored, and
    ``is_anchor`` may use ``vec_id`` and ``label``. Scores are inner products of the
    vectors as whole multiples of 1/256. An anchor's positives are the closest rows of
    its label, ties by smaller id. For each, the closest rows of other labels are returned
    whose score lies within ``window`` (per cent of the positive's). Columns: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part. Of rows with one id, that of the greatest label and vector counts. A shorter
    vector counts as ending in zeros. Anchors are taken in blocks of ``anchor_bytes``,
    each in two passes over the table stored in ``folder``.
    """
    table = VectorTable.store(rows, folder)
    anchors = table.rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() * max(table.size, 1) * 8 // anchor_bytes))
    parts = []
    for block in range(blocks):
        here = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if not len(here):
            continue
        given = {
            "ids": here["vec_id"].to_numpy(),
            "labels": here["label"].to_numpy(),
            "vectors": _matrix(here["vector"].combine_chunks(), table.size),
        }
        near = _best(table.search(given, [[(positives, -np.inf, np.inf)]] * len(here), same_label=True), positives)
        near = stored(near.select("anchor_id", F.col("rank").alias("window"), "found_id", "score"), f"{folder}/positives-{block}")

        ranges: dict[int, list] = {anchor: [] for anchor in given["ids"].tolist()}
        for anchor, score in zip(*(c.to_pylist() for c in near.orderBy("anchor_id", "window").select("anchor_id", "score").toArrow().columns)):
            ranges[anchor].append((negatives, -(-window[0] * score // 100), window[1] * score // 100))
        found = _best(table.search(given, list(ranges.values()), same_label=False), negatives)
        named = near.select("anchor_id", F.col("window") - 1, F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
        named = named.toDF("anchor_id", "window", "positive_id", "positive_score")
        stored(found.join(named, ["anchor_id", "window"]), f"{folder}/negatives-{block}")
        parts.append(f"{folder}/negatives-{block}")
    schema = "anchor_id long, positive_id long, rank int, found_id long, positive_score long, score long"
    session = rows.sparkSession
    result = session.read.schema(schema).parquet(*parts) if parts else session.createDataFrame([], schema)
    return result.withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"})


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """vec_id, embedding, label."""
    return read_table(spark, data_dir, "embeddings")


def sampled_anchor_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth id."""
    return hard_negatives(rows, F.col("vec_id") % 50 == 0, scratch_folder(rows.sparkSession, "hard-negatives"))
