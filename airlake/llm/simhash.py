"""SimHash near-duplicates: documents whose fingerprints differ in few bits, and what they link up to.

Fingerprints that differ in at most ``d`` bits agree in at least ``b - d`` of any ``b`` blocks of their
bits. Every choice of so many blocks gives a bucket key, so each linked pair meets in a bucket. In a
bucket, fingerprints are sorted by Gray rank, which brings similar ones together, and a tree is put over
them: a node holds the bits that all fingerprints below it share and its parent does not hold already. A
search adds up differences from the roots down and leaves a whole group once they exceed the bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.llm.common import DOC_KEY, one_array, same_key, stored, whole_groups, with_doc_key
from airlake.operators.components import connected_components

SEED = 42
_FAN = 8
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are counted at once.
_CHUNK = 1 << 16
# Different fingerprints that a bucket holds on average, before copies and near copies, at most.
_BUCKET = 4096


def simhash(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of a text: each bit is set if over half of the shingles' hashes have it."""
    from xxhash import xxh64_digest

    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    counts, total = np.zeros(64, np.int64), len(parts) - size + 1
    for at in range(0, total, _CHUNK):
        spans = zip(starts[at : min(at + _CHUNK, total)].tolist(), ends[at + size - 1 : at + _CHUNK + size - 1].tolist())
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``docs`` (any columns and ``text``) with ``text`` replaced by its fingerprint, ``bits long``."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), words) for t in batch.column("text")], np.uint64).view(np.int64)
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(bits)], [*rest, "bits"])

    fields = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(add, T.StructType([*fields, T.StructField("bits", T.LongType())]))


def _gray_rank(values: np.ndarray) -> np.ndarray:
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members one label, the lesser; labels always name a member that names itself."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def _levels(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the roots down, each node's shared bits that its parent lacks: mask and pattern."""
    masks, patterns = [np.full(len(values), _ALL)], [values]
    while len(masks[-1]) > _FAN:
        at = np.arange(0, len(masks[-1]), _FAN)
        first = np.repeat(patterns[-1][at], np.diff([*at, len(masks[-1])]))
        masks.append(np.bitwise_and.reduceat(masks[-1] & ~(patterns[-1] ^ first), at))
        patterns.append(patterns[-1][at])
    for k in range(len(masks) - 1):
        masks[k] = masks[k] & ~np.repeat(masks[k + 1], _FAN)[: len(masks[k])]
    return [(m, p & m) for m, p in zip(masks[::-1], patterns[::-1])]


def link_close(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For different fingerprints, the index of one that each is linked to, directly or through others.

    Searches start few at a time: once similar fingerprints have one label, nodes that hold only that
    label are left at once, so a large group of near copies isn't compared pair by pair.
    """
    order = np.argsort(_gray_rank(values), kind="stable")
    sorted_values, n = values[order], len(values)
    labels = np.arange(n)
    near = np.flatnonzero(np.bitwise_count(sorted_values[1:] ^ sorted_values[:-1]) <= max_bits)
    _merge(labels, near, near + 1)
    levels = _levels(sorted_values)
    begin, size = 0, 16
    while begin < n:
        queries = np.arange(begin, min(n, begin + size))
        spans = [(labels, labels)]
        for _ in levels[1:]:
            low, high = spans[-1]
            at = np.arange(0, len(low), _FAN)
            spans.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))
        spans = spans[::-1]
        roots = len(levels[0][0])
        q, node = np.repeat(queries, roots), np.tile(np.arange(roots), len(queries))
        apart = np.zeros(len(q), np.uint8)
        for depth, (masks, patterns) in enumerate(levels):
            if depth:
                q, apart = np.repeat(q, _FAN), np.repeat(apart, _FAN)
                node = (node[:, None] * _FAN + np.arange(_FAN)).ravel()
                there = node < len(masks)
                q, apart, node = q[there], apart[there], node[there]
            low, high = spans[depth]
            own = labels[q]
            fresh = (low[node] != own) | (high[node] != own)
            q, apart, node = q[fresh], apart[fresh], node[fresh]
            apart = apart + np.bitwise_count((sorted_values[q] & masks[node]) ^ patterns[node])
            close = apart <= max_bits
            q, apart, node = q[close], apart[close], node[close]
        _merge(labels, q, node)
        begin, size = begin + size, min(size * 2, 1024)
    out = np.empty(n, np.int64)
    out[order] = order[labels]
    return out


def block_choices(count: int, max_bits: int) -> list[int]:
    """Masks of the block choices to bucket by; more and narrower blocks for more fingerprints."""
    blocks = max_bits + 1
    while count >> (64 * (blocks - max_bits) // blocks) > _BUCKET and comb(blocks + 1, max_bits) <= 500:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that join the different fingerprints ``bits`` as all pairs within the bound would."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "bucket"):
            bucket = one_array(rows.column("bucket")).to_numpy()
            bits = one_array(rows.column("bits")).to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    group = np.unique(bits[a:b])
                    to = link_close(group, max_bits)
                    tied = np.flatnonzero(to != np.arange(len(group)))
                    found.append((group[tied].view(np.int64), group[to[tied]].view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    masks = block_choices(distinct.count(), max_bits)
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(masks)))
    buckets = distinct.select("bits", F.explode(keys).alias("bucket"))
    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")


def _linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """``bits, component`` of every different fingerprint that is linked to another one."""
    links = close_links(prints.select("bits").distinct(), max_bits)
    return connected_components(links, stored).select(F.col("node").alias("bits"), "component")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint whole texts and find the documents that near copies link together.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``: 16 hexadecimal digits, and
    the least ``doc_id`` reachable over fingerprints at most ``max_bits`` apart, the row's own included.
    Texts without words have the fingerprint zero. Rows without ``doc_id`` take part, and
    ``component_id`` is null if no row of theirs has one.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), words))
    linked = _linked(prints, max_bits)
    least = prints.groupBy("bits").agg(F.min("doc_id").alias("least")).join(linked, "bits", "left")
    least = least.select("bits", "least", F.coalesce("component", "bits").alias("component"))
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = least.join(named, "component").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(by_print, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the least ``doc_id``.

    Documents without ``doc_id`` come last, equal ids go by a hash of the text, and of repeated rows
    one stays. All columns of ``docs`` are kept.
    """
    keyed = with_doc_key(docs)
    prints = stored(fingerprints(keyed.select(*DOC_KEY, "text"), words))
    linked = _linked(prints, max_bits)
    first = F.min(F.struct(F.col(DOC_KEY[0]).isNull().alias("last"), *DOC_KEY)).alias("first")
    least = prints.groupBy("bits").agg(first).join(linked, "bits", "left")
    kept = least.groupBy(F.coalesce("component", "bits")).agg(F.min("first").alias("first")).select("first.*").drop("last")
    return keyed.join(kept, same_key(keyed, kept, DOC_KEY), "left_semi").dropDuplicates(DOC_KEY).select(*docs.columns)
