"""The quality classifier on held-out documents and on odd tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetwatch.llm import quality
from fleetwatch.llm.tables import labels
from tests.conftest import data_dir


def test_held_out_documents(spark):
    scores = quality.quality_scores(spark, data_dir("sf0.1")).join(labels(spark, data_dir("sf0.1")), "doc_id")
    rows = scores.filter("held_out").select("score", "predicted", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    auc = (good[:, None] > bad[None, :]).mean()
    right = np.mean([r.predicted == r.quality for r in rows])
    print("AUC", auc, "right", right, "good kept", (good >= 0.3).mean(), "bad kept", (bad >= 0.3).mean())
    assert auc > 0.97 and right > 0.95 and (good >= 0.3).mean() > 0.98


def test_features_do_not_depend_on_neighbours_or_blocks():
    texts = ["The cat. The cat.", "", "a b b b c", None, "X" * 5, "word $$$ " * 200_000, "last"]
    together = quality.text_features(pa.array(texts))
    for text, row in zip(texts, together):
        alone = quality.text_features(pa.array([text], pa.string()))[0]
        assert np.abs(alone - row).max() < 0.02
    assert np.isfinite(together).all()


def test_an_empty_text_scores_alike_everywhere():
    between = quality.text_features(pa.array(["a b", "", "b c"]))[1]
    assert (between == quality.text_features(pa.array([""]))[0]).all()


def test_the_prior_is_estimated_from_trusted_and_unlabelled_texts():
    rng = np.random.default_rng(2)
    for prior in (0.2, 0.5, 0.8):
        trusted = rng.normal(1.5, 1, (4000, 5))
        unlabelled = np.where(rng.random((8000, 1)) < prior, rng.normal(1.5, 1, (8000, 5)), rng.normal(-1.5, 1, (8000, 5)))
        assert abs(quality.estimated_prior(trusted, unlabelled) - prior) < 0.08
    assert quality.estimated_prior(trusted[:3], unlabelled) == 0.5


def test_odd_tables(spark):
    """Null texts, null and repeated ids, a column named like the result, no labels and no rows."""
    schema = "doc_id long, text string, score string"
    rows = [(1, None, "x"), (None, "", "x"), (None, "", "x"), (2, "word", None)]
    docs = spark.createDataFrame(rows, schema)
    none = spark.createDataFrame([], "doc_id long, quality int, score int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, none))
    assert [r.score for r in scored.collect()] == [0.5] * 4
    empty = spark.createDataFrame([], schema)
    assert quality.score_quality(empty, quality.fit_quality(empty, none)).count() == 0
