"""Token files: the ids of whole documents in compressed binary shards, and their reader.

A shard holds documents in order. Its ids are cut into blocks of 1024. A block keeps its least id and,
for every id, the difference to it at a fixed width. The width is the narrowest at which at least 95 %
of the block's differences fit; the others stand in exception lists, position and value. An index of
block starts lets a reader decode any range of ids on its own.

All numbers but the first four are little-endian::

    8 bytes    b"TOKENS01"
    4 int64    partition, number within it, documents, ids; big-endian
    int64 []   ids of each document
    uint8 []   whether each document has a doc_id, then
    int64 []   the doc_ids
    int64 []   start of each block within the blocks' bytes, and their end
    blocks     uint32 least id, uint8 width, uint16 number of exceptions, differences packed as 32 columns,
               uint16 positions and uint32 differences of the exceptions
    1 byte     a newline, which ends every shard
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.tokens import encoded_slices, ids_crc32

MAGIC = b"TOKENS01"
BLOCK = 1024
FITTING = 0.95
_HEAD_BYTES = 40
_BLOCK_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def _head() -> struct.Struct:
    return struct.Struct(">8s4q")


def _steps(width: int) -> list[tuple[int, int, int]]:
    """For each of 32 rows of differences, the packed row where it begins and its bit there."""
    return [(k, k * width >> 5, k * width & 31) for k in range(32)]


def _pack(rest: np.ndarray, width: int) -> np.ndarray:
    """Pack blocks of 32 rows and 32 columns; in each column, the rows' bits follow one another."""
    out = np.zeros((len(rest), width, 32), np.uint32)
    for row, at, bit in _steps(width) if width else []:
        out[:, at] |= rest[:, row] << np.uint32(bit)
        if bit + width > 32:
            out[:, at + 1] |= rest[:, row] >> np.uint32(32 - bit)
    return out


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(packed), 32, 32), np.uint32)
    for row, at, bit in _steps(width) if width else []:
        out[:, row] = packed[:, at] >> np.uint32(bit)
        if bit + width > 32:
            out[:, row] |= packed[:, at + 1] << np.uint32(32 - bit)
    return out & np.uint32((1 << width) - 1)


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The starts of all blocks, with their end, and the blocks' bytes."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return np.zeros(1, np.int64), b""
    padded = np.concatenate([ids, np.full(count * BLOCK - len(ids), ids[-1], np.uint32)]).reshape(count, BLOCK)
    heads = np.zeros(count, _BLOCK_HEAD)
    heads["least"] = padded.min(axis=1)
    rest = padded - heads["least"][:, None]
    bound = np.partition(rest, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    widths = np.ceil(np.log2(bound.astype(np.float64) + 1)).astype(np.uint8)
    heads["width"] = widths
    limits = ((np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)[:, None]
    over = rest > limits
    heads["exceptions"] = over.sum(axis=1)
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        rows = _pack((rest[which] & limits[which]).reshape(-1, 32, 32), width)
        for block, row in zip(which.tolist(), rows):
            packed[block] = row.tobytes()
    row, position = np.nonzero(over)
    cuts = np.searchsorted(row, np.arange(count + 1)).tolist()
    positions, values = position.astype("<u2").tobytes(), rest[over].astype("<u4").tobytes()
    blocks = [
        heads[k].tobytes() + packed[k] + positions[2 * a : 2 * b] + values[4 * a : 4 * b]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype(np.int64), b"".join(blocks)


def unpack_blocks(starts: np.ndarray, data: bytes | memoryview, total: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks ``first`` to ``last`` (exclusive; all by default) of ``total`` ids."""
    at = starts[first : len(starts) - 1 if last is None else last].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)
    size = _BLOCK_HEAD.itemsize
    heads = np.ascontiguousarray(raw[at[:, None] + np.arange(size)]).view(_BLOCK_HEAD)[:, 0]
    out = np.empty((len(at), BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        which = np.flatnonzero(heads["width"] == width)
        packed = b"".join([raw[a : a + 128 * width].tobytes() for a in (at[which] + size).tolist()])
        out[which] = _unpack(np.frombuffer(packed, "<u4").reshape(len(which), width, 32), width).reshape(-1, BLOCK)
    for k in np.flatnonzero(heads["exceptions"]).tolist():
        count, begin = int(heads["exceptions"][k]), int(at[k]) + size + 128 * int(heads["width"][k])
        out[k, np.frombuffer(data, "<u2", count, begin)] = np.frombuffer(data, "<u4", count, begin + 2 * count)
    out += heads["least"][:, None]
    return out.reshape(-1)[: total - first * BLOCK]


def _shard(partition: int, number: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> pa.RecordBatch:
    starts, blocks = pack_blocks(ids)
    parts = [
        _head().pack(MAGIC, partition, number, len(doc_ids), len(ids)),
        np.array(lengths, "<i8").tobytes(),
        np.array([d is not None for d in doc_ids], np.uint8).tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        starts.astype("<i8").tobytes(),
        blocks,
    ]
    return pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["shard"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, shard_bytes: int = 8 << 20) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order into ``folder``, a new one.

    Documents without ``doc_id`` come first, equal ids by text. A null or empty text is ``end_id``
    alone. A shard is closed at about ``shard_bytes`` of ids, so a worker holds no more than that and
    one document. An empty table gives no shards.
    """

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        for rows, ids, cuts in encoded_slices(batches, tokenizer_file, end_id):
            names, first = rows.column("doc_id").to_pylist(), 0
            while first < len(names):
                room = cuts[first] + max(shard_bytes // 4 - size, 1)
                last = max(first + 1, int(np.searchsorted(cuts, room, side="right")) - 1)
                doc_ids += names[first:last]
                lengths += np.diff(cuts[first : last + 1]).tolist()
                held.append(ids[cuts[first] : cuts[last]])
                size += len(held[-1])
                first = last
                if first < len(names) or size >= shard_bytes // 4:
                    yield _shard(partition, number, doc_ids, lengths, np.concatenate(held))
                    number, size, doc_ids, lengths, held = number + 1, 0, [], [], []
        if held:
            yield _shard(partition, number, doc_ids, lengths, np.concatenate(held))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
    # The text writer puts out a row's bytes as they are and ends them with a newline.
    rows.write.option("maxRecordsPerFile", 1).text(folder)


def _reader(bases: dict[tuple[int, int], int]):
    """Decode whole shards, given how many ids stand before each."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("content"):
                data = shard.as_buffer()
                _, partition, number, documents, total = _head().unpack_from(data)
                at = _HEAD_BYTES
                lengths = np.frombuffer(data, "<i8", documents, at)
                known = np.frombuffer(data, np.uint8, documents, at + 8 * documents).astype(bool)
                doc_ids = np.frombuffer(data, "<i8", documents, at + 9 * documents)
                at += 17 * documents
                starts = np.frombuffer(data, "<i8", -(-total // BLOCK) + 1, at)
                ids = unpack_blocks(starts, memoryview(data)[at + 8 * len(starts) :], total).view(np.int32)
                ends = np.cumsum(lengths)
                for first in range(0, documents, 1000):
                    some = slice(first, first + 1000)
                    begin = int(ends[first] - lengths[first])
                    cuts = np.concatenate([[0], np.cumsum(lengths[some])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[some], mask=~known[some]),
                            pa.array(ends[some] - lengths[some] + bases[partition, number]),
                            pa.array(lengths[some]),
                            pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids[begin : begin + int(cuts[-1])])),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files: ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)

    def number(at: int) -> Column:
        return F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("long")

    # One row per shard: less than Spark's own listing of the files holds.
    heads = files.select(number(9), number(17), number(33)).collect()
    bases, before = {}, 0
    for partition, shard, total in sorted(map(tuple, heads)):
        bases[partition, shard] = before
        before += total
    return files.select("content").mapInArrow(_reader(bases), "doc_id long, start long, n_tokens long, ids array<int>")


def token_file_digests(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write token files, read them back and return each document's place and checksum.

    Returns ``doc_id, start, n_tokens, ids_crc32``.
    """
    write_token_files(docs, folder, tokenizer_file, end_id)
    read = read_token_files(docs.sparkSession, folder)
    return read.select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
