"""Chat formatting: conversations as one text each, with the parts to train on.

A turn is written as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Inside roles and texts, every ``<|``
gets a backslash between its two characters, and one more if it has some already, so no text can
open or close a turn and the original comes back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.llm.common import one_array, utf8_buffer, whole_groups

START, END = "<|im_start|>", "<|im_end|>"
_CONSTANTS = np.frombuffer(f"{START}\n{END}\n".encode(), np.uint8)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)
_ESCAPED = re.compile(r"<(\\*)\\\|")
_ROLE_ESCAPES = re.compile(r"\\([\\n])")
_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))

# Bytes copied with one index array; bounds the memory that the indices take.
_BLOCK = 1 << 20


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _unescape_role(role: str) -> str:
    return _ROLE_ESCAPES.sub(lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray) -> None:
    """Copy the segments of ``pool`` one after another into ``out``."""
    ends = np.cumsum(lengths)
    first = 0
    while first < len(starts):
        done = int(ends[first] - lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, done + _BLOCK, side="right")))
        if last == first + 1:
            out[done : ends[first]] = pool[starts[first] : starts[first] + lengths[first]]
        else:
            n = lengths[first:last]
            shift = starts[first:last] - (ends[first:last] - n)
            index = np.repeat(shift, n) + np.arange(done, int(ends[last - 1]))
            out[done : int(ends[last - 1])] = pool[index]
        first = last


def _assemble(turns: pa.Table) -> pa.RecordBatch:
    """One row per conversation from the turns of whole conversations."""
    roles, role_at = utf8_buffer(turns.column("role"))
    texts, text_at = utf8_buffer(turns.column("text"))
    n = turns.num_rows
    head, tail = len(START), len(END) + 1
    pool = np.concatenate([_CONSTANTS, roles, texts])
    starts, lengths = np.zeros((n, 5), np.int64), np.zeros((n, 5), np.int64)
    for k, (start, length) in enumerate(
        [
            (0, head),
            (len(_CONSTANTS) + role_at[:-1], np.diff(role_at)),
            (head, 1),
            (len(_CONSTANTS) + len(roles) + text_at[:-1], np.diff(text_at)),
            (head + 1, tail),
        ]
    ):
        starts[:, k], lengths[:, k] = start, length
    begins = np.concatenate([[0], np.cumsum(lengths.ravel())])
    buffer = pa.allocate_buffer(int(begins[-1]))
    gather(pool, starts.ravel(), lengths.ravel(), np.frombuffer(buffer, np.uint8))

    ids = one_array(turns.column("conv_id"))
    code = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    row_at = np.concatenate([begins[first * 5], [begins[-1]]])
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(row_at.astype(np.int32)), buffer)

    conversation = np.repeat(np.arange(len(first)), np.diff(np.concatenate([first, [n]])))
    trained = np.flatnonzero(turns.column("trained").to_numpy())
    spans = pa.StructArray.from_arrays(
        [
            pa.array(begins[trained * 5 + 3] - row_at[conversation[trained]], pa.int64()),
            pa.array(lengths[trained, 3], pa.int64()),
        ],
        ["start", "length"],
    )
    at = np.searchsorted(conversation[trained], np.arange(len(first) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted, pa.ListArray.from_arrays(pa.array(at), spans)],
        ["conv_id", "formatted", "loss_spans"],
    )


def _pieces(turns: pa.Table, most: int = 16 << 20) -> Iterator[pa.Table]:
    """Cut between conversations so that a piece holds about ``most`` bytes, or one conversation."""
    size = np.diff(utf8_buffer(turns.column("text"))[1]) + 64
    code = one_array(turns.column("conv_id")).dictionary_encode(null_encoding="encode").indices.to_numpy()
    total, begin = np.cumsum(size), 0
    for cut in [*np.flatnonzero(code[1:] != code[:-1]) + 1, len(code)]:
        if cut == len(code) or total[cut - 1] - (total[begin - 1] if begin else 0) >= most:
            yield turns.slice(begin, cut - begin)
            begin = cut


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in whole_groups(batches, "conv_id"):
        for piece in _pieces(turns):
            yield _assemble(piece)


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format the turns (``conv_id, turn, role, text``) of each conversation into one text.

    Returns ``conv_id, formatted, loss_spans``: the spans are byte offsets and byte lengths, in
    ``formatted``, of the texts of ``trained_role``, without any marker. Turns stand in the order of
    ``turn``, turns without a number first, and equal numbers by role, then text; a repeated row is
    written again. A null role or text is an empty one, and turns without ``conv_id`` are one
    conversation. An empty table gives no rows.
    """
    empty = F.lit("")
    rows = turns.select(
        "conv_id",
        "turn",
        _escape_role(F.coalesce("role", empty)).alias("role"),
        escape(F.coalesce("text", empty)).alias("text"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = T.StructType(
        [
            T.StructField("conv_id", turns.schema["conv_id"].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("loss_spans", _SPAN),
        ]
    )
    return ordered.drop("turn").mapInArrow(_format, schema)


_READ = T.StructType(
    [
        T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
        T.StructField("loss_text", T.StringType()),
    ]
)


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Returns ``conv_id, formatted, turns, loss_text``: the turns' original roles and texts, and the
    original texts under the loss spans joined without anything between them.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                turns, losses = [], []
                for text, spans in zip(rows.column("formatted").to_pylist(), rows.column("loss_spans").to_pylist()):
                    raw = text.encode()
                    turns.append([{"role": _unescape_role(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(text)])
                    losses.append("".join(unescape(raw[s["start"] : s["start"] + s["length"]].decode()) for s in spans))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("conv_id"),
                        rows.column("formatted"),
                        pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        pa.array(losses, pa.string()),
                    ],
                    ["conv_id", "formatted", "turns", "loss_text"],
                )

    schema = T.StructType([chats.schema["conv_id"], chats.schema["formatted"], *_READ.fields])
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(read, schema)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and summarise what was read, to compare it with the source.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, newline, text, newline of every turn),
    ``loss_chars, loss_sha256`` (over the text to train on) and ``formatted_chars``.
    """
    read = read_chats(format_chats(turns))
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
