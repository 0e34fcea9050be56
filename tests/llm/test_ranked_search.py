"""Top-k results against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetwatch.llm import ranked_search as rs
from fleetwatch.llm.tables import documents
from tests.conftest import data_dir

LOWER = {i: i + 32 for i in range(65, 91)}


def expected(rows, asked, k=10):
    words = [(i, Counter(re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)))) for i, t in rows]
    holders = Counter(w for _, c in words for w in c)
    mean = sum(sum(c.values()) for _, c in words) / len(words)
    weight = {w: math.log1p((len(words) - n + 0.5) / (n + 0.5)) for w, n in holders.items()}
    for q, terms in ((i, c) for i, c in words if i in asked):
        scores = []
        for i, c in words:
            norm = rs.K1 * (1 - rs.B + rs.B * sum(c.values()) / mean)
            score = sum(weight[w] * c[w] * (rs.K1 + 1) / (c[w] + norm) for w in terms.keys() & c.keys())
            if score and i != q:
                scores.append((-round(score, 6), i))
        yield q, sorted(scores)[:k]


def check(found, rows, asked):
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((-r.score, r.doc_id))
    for q, want in expected(rows, asked):
        have = got.pop(q, [])
        assert len(have) == len(want)
        assert all(abs(a[0] - b[0]) < 1e-5 for a, b in zip(have, want))
        assert sum(a[1] == b[1] for a, b in zip(have, want)) >= len(want) - 2  # rounding may swap equals
    assert not got


def test_stored_documents(spark, monkeypatch):
    rows = [(r.doc_id, r.text) for r in documents(spark, data_dir("sf0.01")).collect()]
    asked = {i for i, _ in rows if i % 100 == 0}
    check(rs.similar_documents(spark, data_dir("sf0.01")), rows, asked)
    monkeypatch.setattr(rs, "QUERY_BLOCK", 3)
    check(rs.similar_documents(spark, data_dir("sf0.01")), rows, asked)


def test_odd_tables(spark):
    """Null ids and texts, repeated rows, columns with names used inside, ties, and no rows."""
    schema = "doc_id long, text string, score string, rank int"
    rows = [(1, "a b", "", 0), (1, "a b", "", 0), (2, "A c", "", 0), (3, "a c", "", 0), (4, None, "", 0), (None, "a", "", 0), (5, "d", "", 0)]
    docs = spark.createDataFrame(rows, schema)
    got = [(r.query_id, r["rank"], r.doc_id) for r in rs.top_documents(docs, F.col("doc_id") != 3, k=2).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1)]
    assert rs.top_documents(docs.limit(0), F.lit(True)).count() == 0


def test_queries_are_scored_together(spark, monkeypatch):
    """Groups of queries, frequent terms and shards of any size give the results of single ones, also with many ties."""
    words = "ash bay cod dew elm fig gum hop ivy jay".split()
    rows = [(i, " ".join(words[(i * j + i // 7) % 10] for j in range(1 + i % 6))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    asked = {i for i, _ in rows if i % 3 == 0}
    for group, terms, frequent, shard in ((256, 1 << 17, 512, 2048), (7, 5, 3, 11), (1, 1, 1, 64)):
        for name, value in {"GROUP": group, "GROUP_TERMS": terms, "FREQUENT_TERMS": frequent, "SHARD": shard}.items():
            monkeypatch.setattr(rs, name, value)
        check(rs.top_documents(docs, F.col("doc_id") % 3 == 0), rows, asked)


def test_a_shard_is_searched_for_all_queries_at_once(monkeypatch):
    """The number of steps for a shard grows with the groups of queries, not with the queries."""
    texts = pa.array([f"w{i % 50} w{i % 7} x" for i in range(400)])
    sets = [terms.tobytes() for terms, _, _ in rs._terms(texts)]
    queries = rs._read_queries([Row(doc_id=i, terms=t) for i, t in enumerate(sets)])
    queries.holders = np.ones(len(queries.vocabulary))
    queries.weigh(400)
    steps, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a, **b: steps.append(1) or bincount(*a, **b))
    rs._Shard(np.arange(400), texts, queries).search(queries, rs._Best(400, 10))
    assert len(steps) == 2
