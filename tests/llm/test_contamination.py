"""Benchmark items hidden in documents: as they are, asked anew, and only in part."""

from __future__ import annotations

import re

from fleetwatch.llm import contamination as ct
from fleetwatch.llm.tables import benchmark, documents
from tests.conftest import data_dir

ITEM = "On Monday the farmer told Anna that 12 boxes hold 3.5 kg of apples each, and Anna sold 12 boxes. How much did she sell?"


def matches(spark, texts, items=(ITEM,)):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in ct.contaminated(docs, wanted).collect()}


def test_values_may_change_but_consistently(spark):
    anew = ITEM.replace("12", "40").replace("3.5 kg", "2 pounds").replace("Anna", "Omar")
    mixed = ITEM.replace("Anna that 12", "Omar that 40").replace("3.5", "7")
    texts = ["Before. " + ITEM + " After it.", "x " + anew, mixed, ITEM[:60], "Nothing of the kind is said in here at all.", anew.upper() + " " + anew + " " + ITEM, None, "", ITEM.upper()]
    assert matches(spark, texts) == {(0, 0): False, (1, 0): True, (5, 0): True, (8, 0): False}


def test_names_that_begin_sentences_and_joined_units(spark):
    """The items are made up for the test."""
    items = ("Anna has 12 boxes. Anna gives 3 to Omar. How many boxes does Anna have?", "The runs of 5km start at 3pm on each dry day of the year.")
    anew = (items[0].replace("Anna", "Lena"), items[1].replace("5km", "7 miles").replace("3pm", "9am"))
    joined = "Since Lena has 12 boxes, and Lena gives 3 to Omar, how many boxes does Lena have?"
    assert matches(spark, [*items, *anew, "Well. " + anew[0], items[0].replace("How", "how"), joined], items) == {
        (0, 0): False, (1, 1): False, (2, 0): True, (3, 1): True, (4, 0): True, (5, 0): False, (6, 0): True,
    }


def test_one_deviating_value_costs_only_its_windows(spark):
    """The items are made up for the test: one holds 12 twice, in the other two quantities happen to be equal."""
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(50)]
    words[10] = words[30] = "12"
    second = [*words[:30], "13", *words[31:]]
    anew = [*words[:10], "40", *words[11:30], "7", *words[31:]]
    docs = spark.createDataFrame(list(enumerate(" ".join(w) for w in (words, second, anew))), "doc_id long, text string")
    items = spark.createDataFrame([(0, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (round(r.share * 46), r.changed) for r in ct.contaminated(docs, items).collect()}
    assert found == {0: (46, False), 1: (41, False), 2: (41, True)}


def test_one_other_word_and_long_quotations(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    short, long = " ".join(words[:15]), " ".join(words)
    texts = [short.replace(words[at], "other") for at in (0, 3, 7, 14)] + [" ".join(words[30:50]), " ".join(words[30:49]), short.replace(words[4], "other").replace(words[10], "other")]
    assert matches(spark, texts, (short, long)) == {(0, 0): False, (1, 0): False, (2, 0): False, (3, 0): False, (4, 1): False}


def test_ordinary_sentences_match_nothing(spark):
    """Items and sentences are made up for the test: they share common words, or numbers and nothing else."""
    items = ("The first eight primes are 2 3 5 7 11 13 17 19.", "What is the capital of France?", "Which of these is a prime number?")
    clean = ["Monthly sales were 812 640 777 901 455 318 220 119 units", "He asked what is the capital of a firm worth", "Which of these is a prime reason for concern", "Paris is the capital of France", "2 3 5 8 13 21 34 55 89"]
    assert matches(spark, clean, items) == {}
    anew = ["What is the capital of Norway?", "So: the first eight primes are 2 3 5 7 11 13 17 19", items[2].lower()]
    assert matches(spark, anew, items) == {(0, 1): True, (1, 0): False, (2, 2): False}


def test_stored_documents(spark):
    """Against a search for the items' word runs."""
    docs = {r.doc_id: " ".join(re.findall(r"\w+", (r.text or "").lower())) for r in documents(spark, data_dir("sf0.1")).collect()}
    items = {r.item_id: " ".join(re.findall(r"\w+", r.text.lower())) for r in benchmark(spark, data_dir("sf0.1")).collect()}
    want = {(d, i) for i, item in items.items() for d, text in docs.items() if item in text}
    rows = ct.benchmark_matches(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len(want) > 100
    assert {(r.doc_id, r.item_id) for r in rows} == want


def test_long_and_odd_texts(spark):
    """Long runs of signs and digits, repeated rows and ids, extra columns, and no rows."""
    long = "." * 50_000 + "1," * 50_000 + " A" * 50_000 + " " + ITEM
    assert matches(spark, [long, "a b"], (ITEM, "a b", "")) == {(0, 0): False}
    schema = "doc_id long, text string, template int, windows string"
    docs = spark.createDataFrame([(1, ITEM, 1, "x"), (1, ITEM, 1, "x"), (None, ITEM, 2, "y")], schema)
    items = spark.createDataFrame([(7, ITEM, 1), (7, ITEM, 2), (8, None, 3)], "item_id long, text string, share int")
    assert sorted(str(r.doc_id) for r in ct.contaminated(docs, items).collect()) == ["1", "None"]
    assert ct.contaminated(docs.limit(0), items).count() == 0
    assert ct.contaminated(docs, items.limit(0)).count() == 0
