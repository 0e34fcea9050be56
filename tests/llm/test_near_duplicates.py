"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import near_duplicates as nd
from fleetwatch.llm.tables import documents
from tests.conftest import data_dir

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def expected(rows, k, percent=80):
    """doc_id -> (set size, smallest reachable id), comparing pairs that share any shingle."""
    sets = {i: shingles(t, k) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            shared = len(s & sets[j])
            if 100 * shared >= percent * (len(s) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def check(spark, rows, k):
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=k).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, k)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len(got) == len(rows)


def test_components_of_edited_copies_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one TWO"), (905, "one"), (906, "é É"), (907, "É É")]
    for group in range(12):
        base = [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(rng.choice([5, 9, 30, 120, 400]))]
        rows.append((group * 50, " ".join(base)))
        for copy in range(1, rng.choice([2, 6, 30])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = "x" + str(rng.randrange(10**6))
            rows.append((group * 50 + copy, " ".join(words)))
    check(spark, rows, 4)
    check(spark, rows, 5)


def test_chains_lead_to_the_smallest_document(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(100 - i, " ".join(words[8 * i : 8 * i + 100])) for i in range(30)]
    check(spark, rows, 4)


def test_stored_documents_give_the_components_of_all_pairs(spark):
    rows = [(r.doc_id, r.text) for r in documents(spark, data_dir("sf0.01")).collect()]
    got = nd.near_duplicate_components(spark, data_dir("sf0.01")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 4)


def test_odd_tables(spark):
    """Repeated and null ids, extra columns with names used inside, and no rows."""
    text = " ".join(f"w{i}" for i in range(20))
    schema = "doc_id long, text string, digest int, component string, id int"
    rows = [(5, text, 1, "a", 1), (5, text, 1, "a", 1), (5, "another text of six words", 2, "b", 2), (3, "another text of six words", 0, "", 0), (None, text, 0, "", 0)]
    got = nd.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5
    assert {r.component_id for r in got if r.doc_id is not None} == {3}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert nd.near_duplicates(spark.createDataFrame([], schema)).filter(F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_signatures_of_equal_sets_agree(size):
    import numpy as np

    s = np.unique(nd.mix(np.arange(size, dtype=np.uint64)))
    assert (nd.signature(s) == nd.signature(s.copy())).all()
    assert set(nd.signature(s).tolist()) <= set(s.tolist())
