"""Exact top-k search with BM25 over shards of an inverted index.

Collection-wide statistics are counted first, so every shard scores alike and
the best of all shards are the best of all documents. A shard is a run of
documents indexed in memory. Many queries are scored against it at once:
frequent terms by one product of two dense matrices in single precision, rare
ones through their postings. Only documents whose rough score may reach the
k-th best found so far are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents
from fleetwatch.llm.word_hashes import word_hashes

K1, B = 1.2, 0.75
SHARD = 2048
FREQUENT_TERMS = 512
# Queries that are sent to the tasks at once; more take further passes.
QUERY_BLOCK = 16384
# Queries, and terms of theirs, that are scored together.
GROUP, GROUP_TERMS = 256, 1 << 17
_PLACES = 6
# Rough scores sum up to FREQUENT_TERMS positive numbers in single precision, which errs by less than this share.
_ROUGH = 1e-4


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's distinct terms, how often it holds them, and its length in words."""
    words, first = word_hashes(texts)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        terms, times = np.unique(words[begin:end], return_counts=True)
        yield terms, times, end - begin


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all runs that start at ``begins``, end to end."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Queries:
    """A block of queries over a common vocabulary, with the collection's statistics."""

    ids: np.ndarray
    vocabulary: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    holders: np.ndarray | None = None
    weights: np.ndarray | None = None
    mean_length: float = 1.0

    def weigh(self, n_docs: int) -> None:
        self.weights = np.log1p((n_docs - self.holders + 0.5) / (self.holders + 0.5))
        frequent = np.argsort(-self.holders, kind="stable")[:FREQUENT_TERMS]
        self.column = np.full(len(self.vocabulary), -1)
        self.column[frequent] = np.arange(len(frequent))

    def groups(self) -> Iterator[tuple[int, int]]:
        """First and last query, the latter excluded, of those scored together."""
        begin = 0
        while begin < len(self.ids):
            fit = int(np.searchsorted(self.starts, self.starts[begin] + GROUP_TERMS, side="right")) - 1
            end = min(max(fit, begin + 1), begin + GROUP, len(self.ids))
            yield begin, end
            begin = end


def _read_queries(rows: list) -> Queries:
    sets = [np.frombuffer(r.terms, dtype=np.uint64) for r in rows]
    vocabulary, at = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_inverse=True)
    return Queries(np.array([r.doc_id for r in rows]), vocabulary, np.cumsum([0, *map(len, sets)]), at.astype(np.int32))


def _postings(vocabulary: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts and terms of the vocabulary that they hold, by text, how often they do, and all texts' lengths in words."""
    found, times, lengths = zip(*_terms(texts))
    docs, terms, times = np.repeat(np.arange(len(found)), [*map(len, found)]), np.concatenate(found), np.concatenate(times)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    there = vocabulary[at] == terms
    return docs[there], at[there], times[there], np.array(lengths)


class _Best:
    """The best ``k`` documents of every query so far, best first; a score of 0 marks a free place."""

    def __init__(self, queries: int, k: int):
        self.scores, self.ids = np.zeros((queries, k)), np.zeros((queries, k), dtype=np.int64)

    def merge(self, begin: int, end: int, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add documents found for the queries from ``begin`` to ``end``, which ``query`` counts from 0."""
        known = np.nonzero(self.scores[begin:end])
        query = np.concatenate([known[0], query])
        scores = np.concatenate([self.scores[begin:end][known], scores])
        ids = np.concatenate([self.ids[begin:end][known], ids])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.scores.shape[1]
        query, place, order = query[top] + begin, place[top], order[top]
        self.scores[query, place], self.ids[query, place] = scores[order], ids[order]


class _Shard:
    """An inverted index of some documents for the terms of a block of queries."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, queries: Queries):
        self.ids = ids
        docs, terms, tf, lengths = _postings(queries.vocabulary, texts)
        norm = K1 * (1 - B + B * lengths / queries.mean_length)
        weights = queries.weights[terms] * tf * (K1 + 1) / (tf + norm[docs])
        column = queries.column[terms]
        often = column >= 0
        self.frequent = np.zeros((len(ids), min(FREQUENT_TERMS, len(queries.vocabulary))))
        self.frequent[docs[often], column[often]] = weights[often]
        self.rough = self.frequent.T.astype(np.float32)
        order = np.argsort(terms[~often], kind="stable")
        self.docs, self.weights = docs[~often][order], weights[~often][order]
        self.starts = np.searchsorted(terms[~often][order], np.arange(len(queries.vocabulary) + 1))

    def search(self, queries: Queries, best: _Best) -> None:
        """Merge this shard's documents into the best ones of every query."""
        n, k = len(self.ids), best.scores.shape[1]
        for begin, end in queries.groups():
            terms = queries.terms[queries.starts[begin] : queries.starts[end]]
            query = np.repeat(np.arange(end - begin), np.diff(queries.starts[begin : end + 1]))
            column = queries.column[terms]
            often = column >= 0
            asked = np.zeros((end - begin, len(self.rough)), dtype=np.float32)
            asked[query[often], column[often]] = 1
            held = self.starts[terms + 1] - self.starts[terms]
            spots = _runs(self.starts[terms], held)
            cells = np.repeat(query, held) * n + self.docs[spots]
            rare = np.bincount(cells, weights=self.weights[spots], minlength=(end - begin) * n).reshape(-1, n)
            rough = asked @ self.rough + rare.astype(np.float32)
            rough[queries.ids[begin:end, None] == self.ids] = 0
            least = best.scores[begin:end, -1]
            if n > k and not least.all():
                least = np.maximum(least, np.partition(rough, n - k, axis=1)[:, n - k] * (1 - _ROUGH))
            query, doc = np.nonzero((rough > 0) & (rough >= (least * (1 - _ROUGH) - 10.0**-_PLACES)[:, None]))
            for at in range(0, len(query), SHARD):
                q, d = query[at : at + SHARD], doc[at : at + SHARD]
                full = np.round(rare[q, d] + np.einsum("ij,ij->i", self.frequent[d], asked[q]), _PLACES)
                some = full > 0
                best.merge(begin, end, q[some], full[some], self.ids[d[some]])


def _count_holders(docs: DataFrame, queries: Queries) -> int:
    """Fill in how many documents hold each query term and how long documents are; return their number."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        holders, n, words = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                _, terms, _, lengths = _postings(vocabulary, batch.column(1).slice(at, SHARD))
                holders += np.bincount(terms, minlength=len(vocabulary))
                n, words = n + len(lengths), words + int(lengths.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *held.tolist()], pa.int64()), pa.array([n, words, *holders[held].tolist()], pa.int64())],
            names=["term", "n"],
        )

    sums = docs.mapInArrow(rows, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(sums["term"], sums["n"]))
    n, words = counts.pop(-2, 0), counts.pop(-1, 0)
    queries.holders = np.zeros(len(queries.vocabulary))
    queries.holders[list(counts)] = list(counts.values())
    queries.mean_length = max(words / max(n, 1), 1.0)
    queries.weigh(n)
    return n


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = _Best(len(asked.ids), k)
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                _Shard(part.column(0).to_numpy(), part.column(1), asked).search(asked, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked.ids[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
            names=["query_id", "doc_id", "score"],
        )

    return docs.mapInArrow(rows, "query_id long, doc_id long, score double")


def top_documents(docs: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each document chosen as a query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    A query's terms are its distinct words, A-Z in small letters; the query
    itself is not among its results. Equal scores are ranked by ``doc_id``, and
    documents that share no term are left out, so a blank query has no results.
    Rows without a ``doc_id`` are ignored. Rows that share one are documents of
    their own, and equal queries give equal results once.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [terms.tobytes() for terms, _, _ in _terms(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "terms"])

    asked = docs.filter(is_query)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    results = None
    for number in range(blocks):
        found = asked.filter(block == number).mapInArrow(rows, "doc_id long, terms binary").distinct().collect()
        queries = _read_queries([r for r in found if r.terms])
        if not len(queries.ids):
            continue
        _count_holders(docs, queries)
        part = _search(docs, queries, k)
        results = part if results is None else results.union(part)
    if results is None:
        return docs.limit(0).selectExpr("doc_id as query_id", "0 as rank", "doc_id", "0d as score")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = results.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth document, the ten others that share most with it."""
    return top_documents(documents(spark, data_dir), F.col("doc_id") % 100 == 0)
