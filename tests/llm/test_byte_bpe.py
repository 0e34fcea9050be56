"""Byte-level BPE against the reference library for rank files, and round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetwatch.llm import byte_bpe
from fleetwatch.llm.tables import documents
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def bpe(vocabulary):
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(vocabulary.splitlines()))


@pytest.fixture(scope="module")
def expected(vocabulary):
    ranks = byte_bpe.read_ranks(vocabulary.splitlines())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_of_random_texts(bpe, expected):
    rng = random.Random(2)
    alphabets = ["ab", "aaae", " \n", "  ", "éa", "0123", "=-.,", "字漢", "\x1c\x85 ", "\t  ", "'st", "😀a", "́e"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(25))) for _ in range(20_000)]
    texts += ["", "<|endoftext|>", "a" * 20_000, " " * 20_000, "it's  we'll 'S"]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids == expected.encode_ordinary(text), text[:99]
        assert bpe.decode_bytes(ids) == text.encode()


def test_offsets_cover_the_characters_of_each_token(bpe):
    text = "a 😀 naïve 字"
    encoded = bpe.encode_with_offsets(text)
    for i, (start, end) in zip(encoded.ids, encoded.offsets):
        assert bpe.bytes_of[i] in text[start:end].encode()
    assert bpe.decode(encoded.ids) == text
    split = bpe.encode_with_offsets("😀").ids
    assert len(split) > 1 and "�" in bpe.decode(split[:1])


def test_stored_documents(spark, expected):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in documents(spark, data_dir("odd")).collect()}
    rows = byte_bpe.token_digests(spark, data_dir("odd")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = expected.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_columns_of_odd_tables(spark, vocabulary):
    """Null texts, repeated rows, a column named like the result, and no rows."""
    schema = "doc_id long, text string, token_ids string"
    rows = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (None, "a b", "y")], schema)
    encoded = byte_bpe.encode(rows, vocabulary)
    assert sorted(len(r.token_ids) for r in encoded.collect()) == [0, 2, 2]
    decoded = byte_bpe.decode(encoded.drop("text"), vocabulary)
    assert sorted(r.text for r in decoded.collect()) == ["", "a b", "a b"]
    assert byte_bpe.encode(rows.filter(F.lit(False)), vocabulary).count() == 0
