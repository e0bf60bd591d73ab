"""Packing documents into fixed windows of tokens, each filled with texts on the same matter.

Whole windows are cut from long documents first. What is left of every document goes into a sharded
inverted index with BM25 weights over the terms of the whole document. Texts are dealt to shards by content:
a tree, grown on a sample, splits them between unlike groups until a part fits a shard. The first unused text
of a shard opens a window; the texts that the index ranks nearest to it fill the room. The last of them is cut where the window ends, and its rest opens the
next window, so no window but a shard's last has room left. That one is cut into lengths of powers of two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import bytes_column, numbers, one_array, small_batches, stored
from airlake.llm.tokens import encoded_slices, id_type, ids_column, piece_crc32

_K1, _B = 1.2, 0.75

# Numbers that stand for a text's content when it is dealt to a shard.
_DIMENSIONS = 128
# Texts per shard, and at most in all, from which the tree of shards is grown on Spark's driver.
_SAMPLE, _MOST_SAMPLED = 100, 100_000
# Whole windows that go back to Spark at a time.
_LISTED = 1000


def _parts(window: int, tokenizer_file: str, end_id: int, kind: type):
    """Each document's whole windows and its rest, with the ids; the rest has the whole document's terms and their counts.

    Ids and terms are the bytes of numbers of type ``kind``, counts those of 32-bit ones: Spark moves them as they are.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, cuts in encoded_slices(batches, tokenizer_file, end_id):
            lengths = np.diff(cuts)
            counts = -(-lengths // window)
            owner = np.repeat(np.arange(len(lengths)), counts)
            starts = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
            places = np.append(cuts[owner] + starts, len(ids))
            left = np.repeat(lengths % window > 0, lengths)
            terms, times = np.unique((np.repeat(np.arange(len(lengths)), lengths) * (1 << 32) + ids)[left], return_counts=True)
            last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
            ends = np.append(0, np.cumsum(np.where(last, np.bincount(terms >> 32, minlength=len(lengths))[owner], 0)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(owner)), pa.array(starts), pa.array(lengths[owner]), piece_crc32(ids, places), pa.array(np.diff(places)), bytes_column(ids.astype(kind), places), bytes_column((terms & 0xFFFFFFFF).astype(kind), ends), bytes_column(times.astype(np.uint32), ends)],
                ["doc_id", "start", "doc_tokens", "ids_crc32", "tokens", "ids", "terms", "times"],
            )

    return cut


def _document_counts(kind: type):
    """How many texts hold each token, summed up for all texts that one task reads."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(numbers(batch.column("terms"), kind)[0], minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["token", "texts"])

    return count


def _listed(kind: type):
    """``ids`` as lists of numbers instead of bytes, some rows at a time, so that a task's memory does not follow the size of Spark's batches."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _LISTED):
                rows = batch.slice(begin, _LISTED)
                values, cuts = numbers(rows.column("ids"), kind)
                yield rows.set_column(rows.schema.get_field_index("ids"), "ids", ids_column(values.astype(np.uint32), cuts))

    return convert


@cache
def _directions(tokens: int) -> np.ndarray:
    """A random direction for each token, drawn once in a worker process."""
    return np.random.default_rng(0).standard_normal((tokens, _DIMENSIONS), np.float32)


def _contents(terms: pa.Array, times: pa.Array, weights: np.ndarray, kind: type) -> np.ndarray:
    """A direction for each text: the weighted sum of its terms' random ones, so texts that share telling terms lie close."""
    directions = _directions(len(weights))
    out = np.zeros((len(terms), _DIMENSIONS), np.float32)
    for begin in range(0, len(terms), 10_000):
        (values, at), (counts, _) = numbers(terms.slice(begin, 10_000), kind), numbers(times.slice(begin, 10_000), np.uint32)
        score = (weights[values] ** 2 * counts / (counts + _K1)).astype(np.float32)
        for k, (low, high) in enumerate(zip(at.tolist(), at[1:].tolist()), begin):
            np.matmul(score[low:high], directions.take(values[low:high], axis=0), out=out[k])
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    # A little noise parts large groups of equal texts, too.
    return out + 1e-4 * np.random.default_rng(1).standard_normal(out.shape, np.float32)


class Shards:
    """A tree that deals texts to shards by content, grown so that no shard's share of ``tokens`` is above ``most``."""

    def __init__(self, contents: np.ndarray, tokens: np.ndarray, most: float):
        self.count = 0
        directions, bounds, below = [], [], []
        waiting = [(np.arange(len(contents)), -1)]
        while waiting:
            texts, above = waiting.pop()
            if above >= 0:
                below[above].append(len(below))
            if len(texts) < 2 or tokens[texts].sum() <= most:
                # A leaf leads to itself, and its bound tells the shard.
                directions.append(np.zeros(_DIMENSIONS, np.float32))
                bounds.append(self.count)
                below.append([len(below)] * 2)
                self.count += 1
                continue
            centred = contents[texts] - contents[texts].mean(axis=0)
            widest = centred[np.argmax(np.einsum("ij,ij->i", centred, centred))]
            for _ in range(8):
                widest = centred.T @ (centred @ widest)
                widest /= max(np.linalg.norm(widest), 1e-30)
            along = contents[texts] @ widest
            order = np.argsort(along)
            # Cut at the widest gap in the middle half, which runs between groups where there are some.
            low = len(texts) // 4
            cut = low + int(np.argmax(np.diff(along[order][low : len(texts) - low]))) + 1 if len(texts) > 3 else len(texts) // 2
            waiting += [(texts[order[cut:]], len(below)), (texts[order[:cut]], len(below))]
            directions.append(widest)
            bounds.append((along[order[cut - 1]] + along[order[cut]]) / 2)
            below.append([])
        self.directions, self.bounds, self.below = np.array(directions), np.array(bounds), np.array(below)

    def of(self, contents: np.ndarray) -> np.ndarray:
        node = np.zeros(len(contents), np.int64)
        while True:
            side = np.einsum("ij,ij->i", contents, self.directions[node]) > self.bounds[node]
            following = self.below[node, side.astype(np.int64)]
            if np.array_equal(following, node):
                return self.bounds[node].astype(np.int64)
            node = following


class Index:
    """Inverted BM25 index over the texts of one shard, from each text's terms, their counts and its length."""

    def __init__(self, terms: np.ndarray, times: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, weights: np.ndarray, mean: float, query_terms: int):
        self.doc, self.term = np.repeat(np.arange(len(lengths)), np.diff(offsets)), terms
        scale = _K1 * (1 - _B + _B * lengths / mean)
        self.score = (weights[terms] * times * (_K1 + 1) / (times + scale[self.doc])).astype(np.float32)
        self.at = offsets
        order = np.argsort(self.term, kind="stable")
        self.posted_doc, self.posted_score = self.doc[order], self.score[order]
        self.begin = np.searchsorted(self.term[order], np.arange(len(weights) + 1))
        self.query_terms = query_terms

    def scores(self, text: int) -> np.ndarray:
        """How near each text is to one of them, by the terms that mark that one most."""
        a, b = self.at[text], self.at[text + 1]
        terms = self.term[a:b]
        if len(terms) > self.query_terms:
            terms = terms[np.argpartition(self.score[a:b], -self.query_terms)[-self.query_terms :]]
        spans = [slice(self.begin[t], self.begin[t + 1]) for t in terms]
        docs = np.concatenate([self.posted_doc[s] for s in spans])
        return np.bincount(docs, np.concatenate([self.posted_score[s] for s in spans]), len(self.at) - 1)


def fill_windows(index: Index, lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (text, start, length) that use every id of every text once."""
    unused = np.ones(len(lengths), bool)
    sequences: list[list[tuple[int, int, int]]] = []
    following, rest, begun = 0, None, 0
    while True:
        if rest is None:
            while following < len(lengths) and not unused[following]:
                following += 1
            if following == len(lengths):
                break
            rest, begun = following, 0
            unused[rest] = False
        seed, room, pieces = rest, window, []
        scores = None
        while rest is not None:
            length = min(room, int(lengths[rest]) - begun)
            pieces.append((rest, begun, length))
            room -= length
            if begun + length < lengths[rest]:
                begun += length
                break
            rest, begun = None, 0
            if not room:
                break
            if scores is None:
                scores = np.where(unused, index.scores(seed), -1.0)
            near = int(np.argmax(scores))
            if scores[near] >= 0:
                rest, scores[near], unused[near] = near, -1.0, False
        sequences.append(pieces)
    used = sum(p[2] for p in sequences[-1]) if sequences else window
    if used < window:
        sequences[-1:] = _powers_of_two(sequences[-1], used)
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]], used: int) -> list[list[tuple[int, int, int]]]:
    out, pieces = [], pieces[::-1]
    for size in (1 << k for k in range(used.bit_length() - 1, -1, -1) if used >> k & 1):
        out.append([])
        while size:
            text, start, length = pieces.pop()
            taken = min(size, length)
            out[-1].append((text, start, taken))
            size -= taken
            if taken < length:
                pieces.append((text, start + taken, length - taken))
    return out


def _grown(rests: DataFrame, weights: np.ndarray, total: int, texts: int, shard_tokens: int, kind: type) -> Shards:
    """The tree of shards for ``texts`` rows with ``total`` ids, from a sample of bounded size."""
    if total <= shard_tokens:
        return Shards(np.zeros((1, _DIMENSIONS), np.float32), np.zeros(1), 0)
    share = min(1.0, max(1000, _SAMPLE * total // shard_tokens) / texts, _MOST_SAMPLED / texts)

    def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _contents(batch.column("terms"), batch.column("times"), weights, kind)
            yield pa.RecordBatch.from_arrays([batch.column("tokens"), pa.array([v.tobytes() for v in values], pa.binary())], ["tokens", "content"])

    # The stored rows keep their order, so the sample is the same whenever a task runs again.
    chosen = rests.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1_000_000)) < int(1e6 * share) + 1)
    found = chosen.select("tokens", "terms", "times").mapInArrow(contents, "tokens long, content binary").toArrow()
    tokens = one_array(found.column("tokens")).to_numpy()
    values = np.frombuffer(b"".join(found.column("content").to_pylist()), np.float32).reshape(-1, _DIMENSIONS)
    return Shards(values, tokens, shard_tokens * tokens.sum() / total)


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, window: int = 1024, shard_tokens: int = 2_000_000, query_terms: int = 24, with_ids: bool = True
) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and pack all ids into sequences of ``window`` ids.

    Returns a row per piece: ``doc_id, start, length, doc_tokens`` (the piece's place in its document and the
    document's ids), ``sequence_id, offset`` (its place in its sequence), ``ids`` and their checksum ``ids_crc32``. Sequences have ``window``
    ids or, at the end of a shard, a power of two; there is no padding. A null text is an empty one, and rows
    that repeat are packed each.

    A shard holds at most about ``shard_tokens`` ids of texts with like content, which bounds a task's memory and time.
    The weights count texts over the whole corpus. ``query_terms`` is how many of a text's terms the index is
    asked for. ``ids`` is left out unless ``with_ids``.

    Each task has one Python process at a time, which also makes the lists of ids: a second one for them would hold
    its own copy of everything that a process keeps.
    """
    doc = docs.schema["doc_id"].dataType.simpleString()
    kind = id_type(tokenizer_file, end_id)
    cut = _parts(window, tokenizer_file, end_id, kind)
    parts = stored(docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc}, start long, doc_tokens long, ids_crc32 long, tokens long, ids binary, terms binary, times binary"))
    whole, rests = parts.where(F.col("tokens") == window), parts.where(F.col("tokens") < window)
    total, texts, read = rests.agg(F.sum("tokens"), F.count(F.lit(1)), F.sum("doc_tokens")).first()
    # At most one row per token of the vocabulary.
    held = rests.select("terms").mapInArrow(_document_counts(kind), "token int, texts long").groupBy("token").agg(F.sum("texts").alias("texts"))
    with small_batches(docs.sparkSession):
        counts = held.toPandas()
    weights = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1)
    weights[counts["token"]] = np.log1p((texts - counts["texts"] + 0.5) / (counts["texts"] + 0.5))
    mean = (read or 0) / max(texts, 1)
    shards = _grown(rests, weights, total or 0, texts, shard_tokens, kind)

    def shard_of(terms: pa.Array, times: pa.Array) -> pa.Array:
        return pa.array(shards.of(_contents(terms, times, weights, kind)))

    def fill(shard: pa.Table) -> pa.Table:
        values, offsets = numbers(shard.column("ids"), kind)
        (terms, at), (times, _) = numbers(shard.column("terms"), kind), numbers(shard.column("times"), np.uint32)
        index = Index(terms.astype(np.int64), times, at, one_array(shard.column("doc_tokens")).to_numpy(), weights, mean, query_terms)
        sequences = fill_windows(index, np.diff(offsets), window)
        pieces = np.array([p for s in sequences for p in s], np.int64)
        counts = np.array([len(s) for s in sequences])
        ends = np.cumsum(pieces[:, 2])
        first = np.repeat((ends - pieces[:, 2])[np.cumsum(counts) - counts], counts)
        text = pa.array(pieces[:, 0])
        begins = offsets[pieces[:, 0]] + pieces[:, 1]
        places = np.repeat(begins - (ends - pieces[:, 2]), pieces[:, 2]) + np.arange(ends[-1])
        number = np.repeat(np.arange(len(sequences)), counts)
        packed, cuts = values[places].astype(np.uint32), np.append(0, ends)
        columns = {
            "doc_id": shard.column("doc_id").take(text),
            "start": pa.array(one_array(shard.column("start")).to_numpy()[pieces[:, 0]] + pieces[:, 1]),
            "length": pieces[:, 2],
            "doc_tokens": shard.column("doc_tokens").take(text),
            "sequence_id": 2 * ((int(shard.column("shard")[0].as_py()) << 32) + number) + 1,
            "offset": ends - pieces[:, 2] - first,
            "ids_crc32": piece_crc32(packed, cuts),
        }
        return pa.table(columns | ({"ids": ids_column(packed, cuts)} if with_ids else {}))

    dealt = rests.withColumn("shard", F.arrow_udf(shard_of, "long")("terms", "times") if shards.count > 1 else F.lit(0).cast("long"))
    schema = f"doc_id {doc}, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long" + ", ids array<int>" * with_ids
    mixed = dealt.groupBy("shard").applyInArrow(fill, schema)
    # Even numbers are whole windows of one document, odd ones the shards' sequences.
    number = (2 * F.monotonically_increasing_id()).alias("sequence_id")
    alone = whole.select("doc_id", "start", F.lit(window).cast("long").alias("length"), "doc_tokens", number, F.lit(0).cast("long").alias("offset"), "ids_crc32", *["ids"] * with_ids)
    return (alone.mapInArrow(_listed(kind), schema) if with_ids else alone).unionByName(mixed)


def packing_plan(docs: DataFrame, tokenizer_file: str, end_id: int = 0, window: int = 1024) -> DataFrame:
    """Where ``pack`` puts every piece, without its ids."""
    pieces = pack(docs, tokenizer_file, end_id, window, with_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
