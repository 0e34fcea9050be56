"""Phrase mining against plain counting, and the filters it counts with."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetwatch.llm import counting_filter, phrases
from fleetwatch.llm.tables import documents
from tests.conftest import data_dir

_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_collocations(docs, least, best):
    """All phrases of each language, counted and scored one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    covered, found = set(), {}
    for (lang, words), a in counts.items():
        if a >= least and len(words) == 3:
            covered |= {(lang, p) for p in (words[:2], words[1:]) if 100 * a >= 50 * counts[lang, p]}
    for (lang, words), a in counts.items():
        if a >= least and len(words) > 1 and (lang, words) not in covered:
            cuts = [(k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, l, r in cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    rows = set()
    for lang, values in found.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(values)[:best], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


@pytest.mark.parametrize("shard_bits", [0, 3, 11])
def test_filters_read_back_and_merge(shard_bits):
    rng = np.random.default_rng(shard_bits)
    keys = np.concatenate([rng.integers(0, 2**63, 5_000), np.full(700, 5), [0, 2**63 - 1], rng.integers(0, 50, 900)]).astype(np.uint64)
    assert np.array_equal(counting_filter.restore(counting_filter.permute(keys)), keys)
    by_shard = {}
    for part in np.array_split(rng.permutation(keys), 7):
        for packed in counting_filter.count_keys(part, shard_bits):
            by_shard.setdefault(packed.shard, []).append(packed)
    found = {}
    for filters in by_shard.values():
        merged, counts = counting_filter.merge(filters, shard_bits)
        assert np.all(merged[1:] > merged[:-1])
        found |= dict(zip(counting_filter.restore(merged).tolist(), counts.tolist()))
    assert found == Counter(keys.tolist())
    assert list(counting_filter.count_keys(keys[:0], shard_bits)) == []


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("numbered", [phrases.NUMBERED_WORDS, 20, 0])
def test_phrases_equal_plain_counts(spark, scratch_dir, monkeypatch, numbered):
    monkeypatch.setattr(phrases, "_WINDOW", 200)
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "é", "THE", "x" * 90, " ", "a\x00b", "ÄÖ"]
    marks = [" ", " ", " ", "  ", "\t", ".", ", ", "\n", "\r\n", "?!", "\x0b"]
    docs = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(90)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), (None, None), ("fr", " . "), ("en", "long words " * 2_000)]
    given = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase").repartition(6)
    found = phrases.collocations(given, f"{scratch_dir}/phrases", least_count=4, best=60, numbered_words=numbered, words_per_shard=500)
    assert _rows(found) == plain_collocations(docs, 4, 60)


def test_stored_documents_and_no_documents(spark, scratch_dir):
    docs = documents(spark, data_dir("odd"))
    found = phrases.document_phrases(spark, data_dir("odd"))
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], phrases.LEAST_COUNT, phrases.BEST_PHRASES)
    assert _rows(found) == expected and expected
    assert phrases.collocations(docs.limit(0), f"{scratch_dir}/none").count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    schema = "lang string, phrase string, words int, n long"
    a, l, r = 9_000_000_000_001, 9_000_000_000_007, 9_100_000_000_003
    pair = spark.createDataFrame([("en", "a b", 2, a)], schema)
    words = spark.createDataFrame([("en", "a", 1, l), ("en", "b", 1, r)], schema)
    assert phrases.scored_phrases(pair, words).first().score == 1_000_000 * a * a // (l * r)
