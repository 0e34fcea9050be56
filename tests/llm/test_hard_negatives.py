"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import hard_negatives
from tests.conftest import data_dir


def plain_negatives(rows, step):
    """Scores of all pairs, sorted."""
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(x)) for x in vector])
            usable[vec_id] = max(usable.get(vec_id, row), row)
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != anchor)
        for positive_score, positive, _ in [s for s in scored if s[2] == label][:5]:
            p = -positive_score
            fits = [(i, -s) for s, i, l in scored if l != label and 50 * p <= -100 * s <= 95 * p][:3]
            found |= {(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1)}
    return found


def _found(df):
    return {(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in df.collect()}


@pytest.mark.parametrize("scale, together", [(0.1, 65_536), (40.0, 100), (1e6, 70)])
def test_negatives_equal_all_pairs(spark, scratch_dir, monkeypatch, scale, together):
    monkeypatch.setattr(hard_negatives, "INDEXED_TOGETHER", together)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", 150)
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(6, 7))
    vectors = (scale * (groups[rng.integers(0, 6, 400)] + 0.4 * rng.normal(size=(400, 7)))).astype(np.float32)
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")] * 7, 1), (403, [float("inf")] * 7, 2), (404, vectors[0].tolist(), None)]
    rows += [(None, vectors[0].tolist(), 1), (410, [], 1), (415, [0.5 * scale], 2), (0, vectors[9].tolist(), 3), rows[5], rows[5]]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as vector", "1 as score")
    found = hard_negatives.hard_negatives(given.repartition(4), F.col("vec_id") % 5 == 0, f"{scratch_dir}/n", anchor_bytes=2_000)
    expected = plain_negatives(rows, 5)
    assert _found(found) == expected and len(expected) > 300
    assert found.count() == len(expected)


def test_stored_vectors_and_none(spark, scratch_dir):
    rows = hard_negatives.embeddings(spark, data_dir("odd"))
    expected = plain_negatives([(r.vec_id, r.embedding, r.label) for r in rows.collect()], 50)
    assert _found(hard_negatives.sampled_anchor_negatives(rows)) == expected and expected
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True), f"{scratch_dir}/none").count() == 0


def test_near_cells_end_the_search():
    """Of well separated groups, only the cells around the query are visited."""
    rng = np.random.default_rng(1)
    groups = np.sign(rng.normal(size=(8, 16))) * 100
    vectors = (groups[rng.integers(0, 8, 2_000)] + rng.normal(size=(2_000, 16))).round().astype(np.int64)
    centres = tuple(hard_negatives.fit_centres(h.astype(float)) for h in (vectors[:, :8], vectors[:, 8:]))
    ids = np.arange(2_000)
    index = hard_negatives.MultiIndex.build(ids, ids * 0, vectors, centres, np.float64)
    first, second = index.half_bounds(vectors[:1])
    nearest = hard_negatives.Nearest(5)
    visited = 0
    for cell in index.visit(first[0], second[0], lambda: nearest.least):
        nearest.add(index.vectors[cell] @ vectors[0].astype(float), index.ids[cell])
        visited += cell.stop - cell.start
    scores = vectors @ vectors[0]
    assert [i for _, i in nearest.found] == np.lexsort((ids, -scores))[:5].tolist()
    assert visited < 1_000
