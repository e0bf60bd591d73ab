"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.session import shared_dir

DOC_KEY = ["__doc_id", "__text_hash"]


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in Arrow batches of about ``size`` at most while the block runs.

    Spark's own bound counts rows, and ten thousand long texts take much memory on both sides. The session's
    setting is put back afterwards.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read from there.

    What took long to compute is then read again instead of being repeated,
    and the loss of an executor costs no earlier stage. The tables lie below
    ``airlake/stored`` and can go once no query of the session needs them.
    """
    path = "/".join([shared_dir(df.sparkSession), "airlake", "stored", uuid.uuid4().hex])
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_doc_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the two columns of ``DOC_KEY``, which tell documents apart."""
    return docs.withColumns({DOC_KEY[0]: F.col("doc_id"), DOC_KEY[1]: F.xxhash64("text")})


def same_key(left: DataFrame, right: DataFrame, names: Iterable[str]) -> Column:
    """Join condition: every named column is equal, nulls included."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no run of equal keys is split."""
    pending: list[pa.RecordBatch] = []
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        last = column[-1]
        same = column.is_null() if not last.is_valid else pc.fill_null(pc.equal(column, last), False)
        start = batch.num_rows - (pc.sum(same).as_py() or 0)
        value = last.as_py()
        if start == 0 and pending and held == value:
            pending.append(batch)
            continue
        if pending or start:
            yield pa.Table.from_batches([*pending, *([batch.slice(0, start)] if start else [])])
        pending, held = [batch.slice(start)], value
    if pending:
        yield pa.Table.from_batches(pending)


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def bytes_column(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Numbers as an Arrow column of their bytes, in runs that begin and end at ``cuts``."""
    ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a column from :func:`bytes_column`, and where each row's begin and the last end."""
    column = one_array(column).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, kind), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    values = np.frombuffer(data, kind, (at[-1] - at[0]) // size, at[0]) if at[-1] > at[0] else np.empty(0, kind)
    return values, (at - at[0]) // size


def utf8_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values; nulls are empty."""
    column = pc.fill_null(one_array(column).cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
