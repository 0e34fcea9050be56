"""Language identification on held-out documents and on odd tables."""

from __future__ import annotations

from fleetwatch.llm import language_id
from fleetwatch.llm.tables import documents
from tests.conftest import data_dir


def test_held_out_documents(spark):
    found = language_id.predicted_languages(spark, data_dir("sf0.1"))
    rows = found.join(documents(spark, data_dir("sf0.1")).select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_a_text_is_judged_by_itself():
    import numpy as np

    texts = ["ab", None, "", "Cd é", "x" * 600_000]
    alone = [np.sort(np.concatenate([b for r, b in language_id.ngram_buckets([t])])) for t in texts]
    together = [[] for _ in texts]
    for rows, buckets in language_id.ngram_buckets(texts):
        for i in range(len(texts)):
            together[i].append(buckets[rows == i])
    for a, t in zip(alone, together):
        assert (a == np.sort(np.concatenate(t))).all()


def test_odd_tables(spark):
    """Null and letterless texts, repeated rows, columns named like the result, no languages and no rows."""
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, t, lang, "x") for i in range(1, 30) for t, lang in (("the and of", "en"), ("der die und", "de"), ("12 !", None), (None, "en"))]
    docs = spark.createDataFrame(rows, schema)
    got = language_id.identify(docs, language_id.fit_languages(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.lang_pred == {"the and of": "en", "der die und": "de"}.get(r.text, "und")
    none = spark.createDataFrame([], schema)
    model = language_id.fit_languages(none)
    assert language_id.identify(none, model).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}
