"""Byte-level BPE: encoding texts to token ids and decoding ids to the texts' bytes.

The vocabulary is a rank file: one token per line, its bytes in base64 and its
rank, which is also its id. Tokens are written with one character per byte, so
a token may hold part of a character; decoding joins the bytes before it reads
them as text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# How a text is cut before merging: contractions, words, numbers and other signs with one space before, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between two visible characters always starts a new piece of the
# split pattern, so texts can be cut there and equal parts encoded once.
_PART = re.compile(r"(?<=\S)(?= \S)")
_UNEVEN_SPACE = re.compile(r"^ | $| \s|\s ")
_SIGNS = ".,;:!?$%&*#|)"
_REMEMBERED_PARTS = 400_000
_LONGEST_REMEMBERED = 40


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@dataclass(frozen=True)
class Encoded:
    """Token ids of one text, and the character span (start, end) that each token covers."""

    ids: list[int]
    offsets: list[tuple[int, int]]


class ByteBpe:
    """An encoder and decoder for one rank vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        characters = byte_characters()
        written = {token: "".join(characters[b] for b in token) for token in ranks}
        merges = []
        for token, rank in ranks.items():
            halves = ((token[:i], token[i:]) for i in range(1, len(token)))
            pairs = sorted((ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks)
            merges += [(rank, n, written[a], written[b]) for n, (_, _, a, b) in enumerate(pairs)]
        merges.sort(key=lambda m: m[:2])
        vocabulary = {written[token]: rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(
            models.BPE(vocab=vocabulary, merges=[m[2:] for m in merges], ignore_merges=True)
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        byte_of = {character: b for b, character in enumerate(characters)}
        self.bytes_of = {rank: bytes(byte_of[c] for c in token) for token, rank in vocabulary.items()}
        self.written = dict(enumerate(characters))
        self.signs: dict[str, tuple[int, ...]] = {}
        self.remembered: dict[str, tuple[int, ...]] = {}

    def encode_with_offsets(self, text: str) -> Encoded:
        """Tokens with their character spans; tokens that share a character share its span."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return Encoded(e.ids, e.offsets)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; parts between spaces that recur are encoded once."""
        cut = [self._parts(text) for text in texts]
        missing = set().union(*cut).difference(self.remembered)
        if len(self.remembered) > _REMEMBERED_PARTS:
            self.remembered.clear()
            self.signs.clear()
            missing = set().union(*cut)
        self.remembered.update((part, self._ids(part)) for part in missing)
        known = self.remembered.__getitem__
        ids = [[*chain.from_iterable(map(known, parts))] for parts in cut]
        for part in missing:
            if len(part) > _LONGEST_REMEMBERED:
                del self.remembered[part]
        return ids

    @staticmethod
    def _parts(text: str) -> list[str]:
        """The text cut at its single spaces, which belong to the part behind them and are left out.

        The first part has no space before it; to tell it from the others, it gets one here.
        """
        if _UNEVEN_SPACE.search(text):
            first, *rest = _PART.split(text)
            return [" " + first, *(part[1:] for part in rest)]
        first, *rest = text.split(" ")
        return [" " + first, *rest]

    def _ids(self, part: str) -> tuple[int, ...]:
        """The ids of one part; a word and the signs behind it are pieces of their own."""
        word = part.rstrip(_SIGNS)
        if word.isalpha() and part[0] != " ":
            ids = self._piece(" " + word)
            if len(word) == len(part):
                return ids
            signs = part[len(word) :]
            if signs not in self.signs:
                self.signs[signs] = self._piece(signs)
            return ids + self.signs[signs]
        text = part[1:] if part[:1] == " " else " " + part
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return tuple(token.id for piece, _ in pieces for token in self.tokenizer.model.tokenize(piece))

    def _piece(self, piece: str) -> tuple[int, ...]:
        written = piece.encode().decode("latin-1").translate(self.written)
        return tuple([token.id for token in self.tokenizer.model.tokenize(written)])

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids; a character cut off at either end becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def shared_encoder(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder for all tasks of a Python worker."""
    return ByteBpe(read_ranks(vocabulary.splitlines()), pattern)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in the folder TOKENIZER_DIR names.

    It is read once where the job is set up and sent to the tasks, as other
    machines may not have it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, vocabulary: bytes, text: str = "text", out: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """The documents with their token ids in the new column ``out``.

    A null text counts as empty and has no tokens. Every row is encoded by
    itself, so repeated rows and keys come out as they went in. A column that
    already has the name ``out`` is replaced.
    """
    kept = [c for c in docs.columns if c != out]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = rows.withColumn(out, F.lit(None).cast("array<int>")).schema
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(shared.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(kept.index(text)).to_pylist()]
                ids = pa.array(bpe.encode(texts), type=pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*kept, out])

    return rows.mapInArrow(encoded, schema)


def decode(
    rows: DataFrame, vocabulary: bytes, ids: str = "token_ids", out: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """The rows with the text of their token ids in the new column ``out``; null ids give an empty text.

    A character that is cut off at either end becomes U+FFFD. A column that
    already has the name ``out`` is replaced.
    """
    kept = [c for c in rows.columns if c != out]
    tokens = rows.select(*(F.col(f"`{c}`") for c in kept))
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(shared.value, pattern)
        for batch in batches:
            texts = [bpe.decode(i or []) for i in batch.column(kept.index(ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, out])

    return tokens.mapInArrow(decoded, tokens.withColumn(out, F.lit(None).cast("string")).schema)


def round_trip(docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per document: token count, a digest of its ids, and a digest of the bytes the ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(shared.value, pattern)
        decimal = {i: str(i) for i in bpe.bytes_of}
        for batch in batches:
            counts, id_digests, byte_digests = [], [], []
            for at in range(0, batch.num_rows, 256):
                for ids in bpe.encode([t or "" for t in batch.column(1).slice(at, 256).to_pylist()]):
                    counts.append(len(ids))
                    joined = ",".join(map(decimal.__getitem__, ids))
                    id_digests.append(hashlib.sha256(joined.encode()).hexdigest())
                    byte_digests.append(hashlib.sha256(bpe.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(byte_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, schema)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual vocabulary and decoded again."""
    return round_trip(documents(spark, data_dir), read_vocabulary())
