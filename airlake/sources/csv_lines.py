"""Positional CSV: split numbered text lines into typed columns, by position.

Registry files are comma-separated with no quoting, fields padded to fixed
widths and a trailing comma. Field k fills column k; extra fields are
ignored and missing ones are NULL. Each field loses leading and trailing
ASCII spaces (U+0020 only) and an empty result is NULL. A line whose
present field does not convert to its column's type is rejected as a whole,
not loaded with a NULL, so a load never silently drops a value.

Everything is a per-row projection: no shuffle, any number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "string"  # "string", "integer" or "date"


def _clean(raw: Column) -> Column:
    return F.nullif(F.btrim(raw, F.lit(" ")), F.lit(""))


def _convert(text: Column, kind: str) -> Column:
    """The typed value of one cleaned field; NULL when it does not convert."""
    if kind == "string":
        return text
    if kind == "integer":
        return F.when(F.regexp_like(text, F.lit(r"^[0-9]+$")), text.try_cast("bigint"))
    if kind == "date":
        compact = F.when(F.regexp_like(text, F.lit(r"^[0-9]{8}$")), F.try_to_date(text, "yyyyMMdd"))
        iso = F.when(F.regexp_like(text, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")), F.try_to_date(text, "yyyy-MM-dd"))
        return F.coalesce(compact, iso)
    raise ValueError(f"unknown field kind {kind!r}")


def check_positional(lines: DataFrame, fields: list[Field], header_lines: int = 1, delimiter: str = ",") -> DataFrame:
    """Typed columns for every record of ``lines(line_no, line)``, plus lineage.

    Lines numbered up to ``header_lines`` are headers and skipped; a blank
    line is a record without values. Besides one column per field, in order, the
    result has ``line_no`` and ``rejected_line``: the line's text when a
    present field failed to convert (its typed values are then not to be
    used), else NULL. One pass yields both the table and its quarantine.
    """
    parts = F.split(F.col("line"), delimiter)
    # Three projections: clean the text, convert it, then compare the two.
    # Each conversion is written once, and the check refers to its column.
    raw = [f"_raw{i}" for i in range(len(fields))]
    cleaned = lines.where(F.col("line_no") > header_lines).withColumn("_parts", parts).select(
        "line_no",
        "line",
        *[_clean(F.try_element_at(F.col("_parts"), F.lit(i + 1))).alias(r) for i, r in enumerate(raw)],
    )
    typed = cleaned.select(
        "line_no", "line", *raw, *[_convert(F.col(r), f.kind).alias(f.name) for r, f in zip(raw, fields)]
    )
    misfits = [F.col(r).isNotNull() & F.col(f.name).isNull() for r, f in zip(raw, fields) if f.kind != "string"]
    bad = F.lit(False)
    for misfit in misfits:
        bad = bad | misfit
    return typed.select(*[f.name for f in fields], "line_no", F.when(bad, F.col("line")).alias("rejected_line"))


def loaded_rows(checked: DataFrame, fields: list[Field]) -> DataFrame:
    return checked.where(F.col("rejected_line").isNull()).select(*[f.name for f in fields])


def rejected_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("rejected_line").isNotNull()).select("line_no", F.col("rejected_line").alias("line"))


def load_positional(
    lines: DataFrame, fields: list[Field], header_lines: int = 1, delimiter: str = ","
) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` from ``lines(line_no, line)``; see :func:`check_positional`."""
    checked = check_positional(lines, fields, header_lines, delimiter)
    return loaded_rows(checked, fields), rejected_lines(checked)


# White space of any kind, such as a no-break space, at either end.
_EDGE_SPACE = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"


def profile_positional(lines: DataFrame, fields: list[Field], header_lines: int = 1, delimiter: str = ",") -> DataFrame:
    """Count, per field, the values of ``lines(line_no, line)`` that would break a load or a join.

    One row per field: ``position`` (from 1), ``column_name``, ``records`` (lines after the header), ``missing`` (lines
    that end before the field), ``blank`` (nothing but spaces), ``unconvertible`` (any other text that does not convert
    to the field's type) and ``hidden_space`` (text that still begins or ends with white space once
    spaces are trimmed). All fields are counted in one pass, as sums of each task's lines.
    """
    parts = lines.where(F.col("line_no") > header_lines).select(F.split("line", delimiter).alias("parts"))
    raw = parts.select(*[F.btrim(F.try_element_at("parts", F.lit(i + 1)), F.lit(" ")).alias(f"_{i}") for i in range(len(fields))])
    profiles = []
    for i, field in enumerate(fields):
        text = F.col(f"_{i}")
        profiles.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(text.isNull()).alias("missing"),
                F.count_if(text == "").alias("blank"),
                F.count_if((text != "") & _convert(text, field.kind).isNull()).alias("unconvertible"),
                F.count_if(F.regexp_like(text, F.lit(_EDGE_SPACE))).alias("hidden_space"),
            )
        )
    return raw.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def numbered_lines_from_table(table: DataFrame, number: str = "line_no", text: str = "line") -> DataFrame:
    """Adapt a table of text lines to the ``line_no, line`` shape."""
    return table.select(F.col(number).cast("bigint").alias("line_no"), F.col(text).alias("line"))
