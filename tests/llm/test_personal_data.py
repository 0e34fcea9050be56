"""Personal data spans against a plain regular-expression scan. All addresses and numbers here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from fleetwatch.llm import personal_data as pd_
from fleetwatch.llm.tables import documents
from tests.conftest import data_dir

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def n_digits(value):
    return sum(c.isdigit() for c in value)


def basic_spans(text):
    found = [("email", m) for m in EMAIL.finditer(text)]
    found += [("ip", m) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in CARD.finditer(text) if 16 <= n_digits(m[0]) <= 19 and luhn(m[0])]
    found += [("phone", m) for m in PHONE.finditer(text) if 8 <= n_digits(m[0]) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def spans_of(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = pd_.find_personal_data(docs).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in r.personal_data] for r in rows]


def test_basic_spans_equal_a_plain_scan(spark):
    rng = random.Random(5)
    parts = ["a.b@c.de", "@", "x", ".", "12.3.4.5", "300.1.1.1", "+49 (30) 1234-567", "4111 1111 1111 1111", "4111-1111-1111-1112",
             " ", "-", "\n", "é", "😀", "0", "77", "+1", "(", ")", "%", "_", "me@host", "me@a.b.c_d@e.fg", "..", "5555555555554444"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    texts += ["", "9" * 20000, "1 " * 20000, "a" * 50000 + "@b", "😀 a@b.co", "1.2.3.4.5.6.7.8", "0001.2.3.255", "000000.0.0.0"]
    for text, got in zip(texts, spans_of(spark, texts)):
        assert [s for s in got if s[0] not in ("iban", "ssn")] == basic_spans(text), text[:200]


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "GB82WEST12345698765432.", "ref 123-45-6789", "SSN: 123-45-6789"]
    assert spans_of(spark, texts) == [[("iban", 0, 27)], [], [("iban", 0, 22)], [], [("ssn", 5, 16)]]


def test_stored_documents(spark):
    rows = pd_.personal_data_spans(spark, data_dir("sf0.01")).collect()
    texts = {r.doc_id: r.text or "" for r in documents(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        want = basic_spans(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == x for k, _, _ in want) for x in ("email", "ip", "card", "phone"))


def test_odd_tables(spark):
    """Null texts, repeated rows, a column named like the result, and no rows."""
    schema = "doc_id long, text string, personal_data string, spans int"
    rows = [(1, None, "x", 1), (None, "a@b.co", None, None), (None, "a@b.co", None, None)]
    got = pd_.find_personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted(len(r.personal_data) for r in got) == [0, 1, 1]
    assert pd_.find_personal_data(spark.createDataFrame([], schema)).count() == 0
