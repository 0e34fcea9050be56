"""The corpus pipeline on stored and on odd documents."""

from __future__ import annotations

import corpus_pipeline
from fleetwatch.llm import byte_bpe, near_duplicates, secret_ledger
from fleetwatch.llm.tables import benchmark, documents, labels
from tests.conftest import data_dir


def test_stages_act_on_what_they_are_given(spark):
    folder = data_dir("sf0.01")
    docs = documents(spark, folder).cache()
    marks = {r.doc_id: r.quality for r in labels(spark, folder).collect()}
    good = corpus_pipeline.keep_good_text(spark, docs, folder).cache()
    left = {r.doc_id for r in good.select("doc_id").collect()}
    assert good.columns == docs.columns
    assert sum(i in left for i, q in marks.items() if q == 1) / sum(q == 1 for q in marks.values()) > 0.97
    assert sum(i in left for i, q in marks.items() if q == 0) / sum(q == 0 for q in marks.values()) < 0.2

    single = corpus_pipeline.keep_one_of_each(spark, good, folder).cache()
    assert single.count() == near_duplicates.near_duplicates(good).select("component_id").distinct().count()
    assert near_duplicates.near_duplicates(single).filter("not kept").count() == 0

    clean = corpus_pipeline.drop_benchmark_text(spark, single, folder).cache()
    assert 0 < single.count() - clean.count() < 0.1 * single.count()
    safe = corpus_pipeline.redact_secrets(spark, clean, folder).cache()
    assert safe.count() == clean.count() and safe.schema == clean.schema
    assert not any(secret_ledger.scan_text(r.text, list(secret_ledger.RULES)) for r in safe.collect())
    tokens = corpus_pipeline.encode_tokens(spark, safe, folder).collect()
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.read_vocabulary().splitlines()))
    texts = {r.doc_id: r.text for r in safe.collect()}
    assert {r.doc_id: bpe.decode(r.token_ids) for r in tokens} == texts


def test_few_trusted_texts_drop_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"A plain text with the number {i}.") for i in range(60)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i < 5)) for i in range(40)], "doc_id long, quality int")
    monkeypatch.setattr(corpus_pipeline, "labels", lambda *_: marks)
    assert corpus_pipeline.keep_good_text(spark, docs, "").count() == 60


def test_benchmark_text_without_an_id(spark):
    folder = data_dir("sf0.01")
    item = benchmark(spark, folder).first().text
    docs = spark.createDataFrame([(None, item), (None, "Nothing of the kind."), (None, None), (1, item), (2, "Nor here.")], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_text(spark, docs, folder).collect()
    assert sorted(str(r.text) for r in left) == ["None", "Nor here.", "Nothing of the kind."]


def test_odd_documents(spark):
    """Nulls everywhere, repeated rows, extra columns with names used inside, and no rows."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int, content string"
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "en", "a", 90, "k", 1, "c"), (1, text, "en", "a", 90, "k", 1, "c"), (2, text, None, None, None, None, None, None),
            (None, None, None, None, None, None, None, None), (3, None, "en", "a", 0, "k", 1, "c"), (4, "", "en", "a", 0, "k", 1, "c")]
    folder = data_dir("sf0.001")
    for docs, ids in ((spark.createDataFrame(rows, schema), ["1", "3", "4", "None"]), (spark.createDataFrame([], schema), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        assert sorted(str(r.doc_id) for r in corpus_pipeline.encode_tokens(spark, docs, folder).collect()) == ids
