"""Draw the documents that are most like a target distribution, by importance resampling over hashed n-grams.

A document's features are its runs of words, each hashed to a bucket by its CRC-32. Buckets that are more frequent in
the target texts than in the corpus raise a document's weight, others lower it. Gumbel noise added to the weights turns
picking the greatest scores into drawing without replacement in proportion to the weights.

Each text is scanned once, with its words parted by single spaces, and the running CRC is kept at both ends of every
word. The CRC of any run of words follows from two of them: appending bytes acts on a CRC as a linear map
over bits, so moving the first one forward by the run's length cancels all that stands before.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.llm.common import stored
from airlake.llm.words import text_slices

#: Bytes as they count in words: letters in lower case, and spaces for what parts words.
_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Spark numbers rows within a partition in this many bits.
_PLACE_BITS = 33


def _byte_steps() -> np.ndarray:
    """What a CRC register's low byte turns into when a zero byte follows."""
    steps = np.zeros(256, np.uint32)
    for value in range(256):
        steps[value ^ 0xFF] = crc32(bytes([value])) ^ 0xFF000000
    return steps


_STEPS = _byte_steps()


def _moved(values: np.ndarray, maps: np.ndarray) -> np.ndarray:
    out = maps[0][values & 0xFF]
    for k in (1, 2, 3):
        out = out ^ maps[k][(values >> np.uint32(8 * k)) & 0xFF]
    return out


def shifted(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that CRCs ``values`` have in the CRC of a text ``lengths`` bytes longer."""
    every = np.arange(256, dtype=np.uint32)
    maps = np.stack([_STEPS[v & 0xFF] ^ (v >> np.uint32(8)) for v in (every << np.uint32(8 * k) for k in range(4))])
    lengths = lengths.copy()
    while lengths.any():
        values = np.where(lengths & 1, _moved(values, maps), values)
        maps = _moved(maps, maps)  # twice as many bytes
        lengths >>= 1
    return values


def ngram_crcs(texts: list[list[bytes]], longest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of each run of 1 to ``longest`` words of each text, joined by spaces, and the text it is from."""
    words = [w for text in texts for w in text]
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(b" " + word, crc), initial=0), np.uint32, len(words) + 1)
    register = ~ends[:-1]
    begins = ~(_STEPS[(register ^ np.uint32(32)) & 0xFF] ^ (register >> np.uint32(8)))
    ends = ends[1:]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    stop = np.cumsum(sizes + 1)
    start = stop - sizes
    crcs, owners = [], []
    for n in range(1, min(longest, len(words)) + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])
        last = first + n - 1
        crcs.append(ends[last] ^ shifted(begins[first], stop[last] - start[first]))
        owners.append(text[first])
    return np.concatenate(crcs), np.concatenate(owners)


def _featured(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``n_words`` and ``buckets``, the bucket of every feature."""
    passed = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in passed]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in text_slices(batches):
            texts = [raw[a:b].tobytes().translate(_LETTERS).split() for a, b in zip(at[:-1], at[1:])]
            crcs, owners = ngram_crcs(texts, longest)
            values = (crcs % np.uint32(buckets))[np.argsort(owners, kind="stable")].astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            counts = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), counts, lists], [*names, "n_words", "buckets"])

    schema = T.StructType([*passed, T.StructField("n_words", T.LongType()), T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    return docs.select(*names, "text").mapInArrow(scan, schema)


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def bucket_counts(featured: DataFrame, buckets: int) -> list[int]:
    """How many features of all rows lie in each bucket; each task sends one row a bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(_flat(batch.column("buckets")), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    out = [0] * buckets
    for bucket, n in featured.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, with one added to every count."""
    s, t, size = sum(corpus), sum(target), len(corpus)
    return np.array([math.floor(1000 * math.log(((b + 1) * (s + size)) / ((a + 1) * (t + size)))) for a, b in zip(corpus, target)], np.int64)


def _weighed(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    passed = [f for f in featured.schema.fields if f.name != "buckets"]
    names = [f.name for f in passed]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sizes = np.diff(lists.offsets.to_numpy())
            total = np.concatenate([[0], np.cumsum(gains[_flat(lists)])])
            stop = np.cumsum(sizes)
            columns = [pa.array(sizes.astype(np.int64)), pa.array(total[stop] - total[stop - sizes])]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, "n_features", "weight"])

    return featured.mapInArrow(weigh, T.StructType([*passed, T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())]))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (``doc_id, text``) drawn to be distributed like the texts of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row. ``rank`` counts the drawn ones from 1 by falling
    score, equal ones by ``doc_id``, and is null for all others. Rows of fewer than ``least_words`` words are scored but
    not drawn, nor do they count for ``percent``. Words are runs of ASCII letters and digits and all characters beyond ASCII,
    with A to Z in lower case; features are all runs of up to ``longest`` words.

    Null texts have no words and weight 0. Rows that repeat a ``doc_id`` share its noise and are drawn each on its own; a
    null ``doc_id`` counts as an empty one and comes last among equals. Only the counts of the buckets reach the
    driver. Ranks come from a sort over ranges of scores, with one row for each range to add them up.
    """
    featured = stored(_featured(docs.select("doc_id", "text"), longest, buckets))
    wanted = _featured(target.select("text"), longest, buckets)
    gains = bucket_gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))
    drawn = featured.where(F.col("n_words") >= least_words).count() * percent // 100

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = _weighed(featured, gains).withColumns({"score": F.col("weight") + noise, "short": F.col("n_words") < least_words})
    # The row number keeps many rows of one id from meeting in one range.
    order = [F.col("short"), F.desc("score"), F.asc_nulls_last("doc_id"), F.col("row")]
    ranged = scored.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()).drop("row"))

    placed = placed.withColumn("range", F.shiftright("place", _PLACE_BITS))
    sizes = placed.groupBy("range").count()
    ahead = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("ahead"))
    rank = F.col("ahead") + F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    ranked = placed.join(F.broadcast(ahead), "range")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(~F.col("short") & (rank <= drawn), rank).alias("rank"))
