"""Which fields and value types the documents of a feed hold."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMERIC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
_COUNTS = "path string, type string, occurrences bigint, numeric bigint, documents bigint, first_dt date, last_dt date"


def _values(document: str) -> Iterator[tuple[str, object]]:
    """Every value of a JSON text with its path, however deeply it is nested."""
    # Only the type of a number matters, so its digits are never converted.
    left = [("$", json.loads(document, parse_int=float))]
    while left:
        path, value = left.pop()
        yield path, value
        if isinstance(value, dict):
            left.extend((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}[]", inner) for inner in value)


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path and type of each batch."""
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for document, day in zip(batch.column("document").to_pylist(), batch.column("record_dt").to_pylist()):
            own: set[tuple[str, str]] = set()
            for path, value in _values(document):
                key = (path, _TYPES.get(type(value), "number"))
                counts = found.setdefault(key, [0, 0, 0, None, None])
                counts[0] += 1
                counts[1] += isinstance(value, str) and _NUMERIC.fullmatch(value) is not None
                own.add(key)
            for key in own:
                counts = found[key]
                counts[2] += 1
                if day is not None:
                    counts[3] = day if counts[3] is None else min(counts[3], day)
                    counts[4] = day if counts[4] is None else max(counts[4], day)
        rows = [(*key, *counts) for key, counts in found.items()]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.date32(), pa.date32()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        names = [part.split()[0] for part in _COUNTS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def document_structure(raw: DataFrame, feed: str) -> DataFrame:
    """Every path and value type in the documents ``v``, how often each occurs, and the first and last date.

    Returns ``feed, path, type, occurrences, numeric, documents, first_dt, last_dt``. Paths read like
    ``$.aircraft[].hex``. ``numeric`` counts the strings that write a plain number. Documents nest to any depth, which
    SQL can't follow, so Python walks them; each batch is summed up before the shuffle.
    """
    counted = raw.select(F.to_json("v").alias("document"), "record_dt").mapInArrow(_count_values, _COUNTS)
    return counted.groupBy(F.lit(feed).alias("feed"), "path", "type").agg(
        *(F.sum(c).alias(c) for c in ("occurrences", "numeric", "documents")), F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")
    )
