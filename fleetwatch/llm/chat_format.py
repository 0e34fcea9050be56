"""Chat conversations as token ids with a loss mask, put together token by token.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and texts are
encoded by themselves, and the three marks are ids that the vocabulary does not
use, so no text can produce one. Marks that stand in a text are also escaped there:
``<|`` becomes ``<\\|``, and ``<\\|`` one backslash more. The formatted text thus reads
back without doubt as well.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.byte_bpe import ByteBpe, shared_encoder

MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLES = ("assistant",)
# Conversations put together at a time, which bounds a task's memory.
_SLICE = 128

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without any ``<|``."""
    return _OPENING.sub(r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    """The text as it was before :func:`escape`."""
    return _ESCAPED_OPENING.sub(r"<\1|", text) if "<\\" in text else text


def mark_ids(bpe: ByteBpe) -> tuple[int, int, int]:
    """The ids of the marks: the first three behind the vocabulary."""
    free = max(bpe.bytes_of) + 1
    return free, free + 1, free + 2


def assemble(bpe: ByteBpe, turns: list[tuple[str, str]], learned_roles: Collection[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all turns end to end, whether each is learned, and where each turn starts (one more entry than turns).

    Segment lengths, summed up from the left, give every segment its place. The
    mask is the running sum of a step up where a learned text starts and a step
    down where it ends.
    """
    parts = [bpe.encode([escape(role) for role, _ in turns]), bpe.encode([escape(text) for _, text in turns])]
    lengths = np.ones((len(turns), 5), dtype=np.int64)
    lengths[:, 1], lengths[:, 3] = ([len(ids) for ids in part] for part in parts)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    places = bounds[:-1].reshape(-1, 5)

    ids = np.empty(bounds[-1], dtype=np.int32)
    content = np.ones(len(ids), dtype=bool)
    for column, mark in zip((0, 2, 4), mark_ids(bpe)):
        ids[places[:, column]] = mark
        content[places[:, column]] = False
    ids[content] = np.fromiter(chain.from_iterable(chain.from_iterable(zip(*parts))), dtype=np.int32, count=int(content.sum()))

    learned = np.array([role in learned_roles for role, _ in turns], dtype=bool)
    steps = np.zeros(len(ids) + 1, dtype=np.int32)
    np.add.at(steps, places[learned, 3], 1)
    np.add.at(steps, places[learned, 4], -1)
    return ids, np.cumsum(steps)[:-1] > 0, bounds[::5]


def format_conversations(turns: DataFrame, vocabulary: bytes, learned_roles: Collection[str] = LEARNED_ROLES) -> DataFrame:
    """One row per conversation: ``conv_id``, ``token_ids`` and ``loss_mask``, true for the tokens to learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns follow each other by ``turn``, nulls first, and those with the same
    number by role and text; repeated rows are turns of their own. Null roles and
    texts count as empty. Turns without a ``conv_id`` form one conversation. The mask
    covers the texts of ``learned_roles`` and no marks. As a conversation is one row,
    it has to fit into a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rows = whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                roles, texts = part.column(1), part.column(2)
                flat = list(zip(roles.flatten().to_pylist(), texts.flatten().to_pylist()))
                ids, mask, starts = assemble(bpe, flat, learned_roles)
                firsts = np.concatenate([[0], np.cumsum(roles.value_lengths().to_numpy(zero_copy_only=False))])
                offsets = pa.array(starts[firsts], pa.int32())
                columns = [part.column(0), *(pa.ListArray.from_arrays(offsets, pa.array(a)) for a in (ids, mask))]
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "token_ids", "loss_mask"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(formatted, f"conv_id {kind}, token_ids array<int>, loss_mask array<boolean>")


def read_conversation(bpe: ByteBpe, ids: np.ndarray, mask: np.ndarray) -> tuple[list[dict[str, str]], str, str]:
    """The turns that token ids hold, the text under the mask, and the formatted text."""
    start, between, end = mark_ids(bpe)
    written = dict(zip((start, between, end), MARKS))
    marks = np.flatnonzero(ids >= start)
    pieces, kept, formatted = [], [], []
    for at, upto in zip(marks, [*marks[1:], len(ids)]):
        text = bpe.decode(ids[at + 1 : upto].tolist())
        pieces.append((int(ids[at]), unescape(text)))
        formatted += [written[int(ids[at])], text]
        under = mask[at + 1 : upto]
        if under.any():
            kept.append(unescape(bpe.decode(ids[at + 1 : upto][under].tolist())))
    roles = [text for mark, text in pieces if mark == start]
    texts = [text for mark, text in pieces if mark == between]
    return [{"role": r, "text": t} for r, t in zip(roles, texts, strict=True)], "".join(kept), "".join(formatted)


def read_back(formatted: DataFrame, vocabulary: bytes) -> DataFrame:
    """What formatted conversations say: ``conv_id``, ``turns`` (role, text), ``loss_text`` and ``formatted_text``."""
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(shared.value)
        kinds = [pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.string()]
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                found = [
                    read_conversation(bpe, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                    for ids, mask in zip(part.column(1), part.column(2))
                ]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["conv_id", "turns", "loss_text", "formatted_text"])

    rows = formatted.select("conv_id", "token_ids", "loss_mask")
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted_text string"
    return rows.mapInArrow(read, schema)


def conversation_digests(turns: DataFrame, vocabulary: bytes) -> DataFrame:
    """Formats all conversations, reads them back, and gives lengths and digests of what is found there."""
    found = read_back(format_conversations(turns, vocabulary), vocabulary)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted_text").cast("long").alias("formatted_chars"),
    )
