"""Typed reads out of semi-structured JSON documents held as VARIANT.

Feed documents are dirty: numbers arrive as JSON numbers or numeric strings,
keys go missing or hold JSON null. Every helper here maps such values to one
SQL type and never raises on bad input; what cannot be read becomes NULL.
All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _path(key: str) -> str:
    return key if key.startswith("$") else f"$.{key}"


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value, or NULL.

    ``try_parse_json`` stops after the first complete value, so
    ``{"a":1} {"b":2}`` would pass. ``[text]`` must be an array of exactly
    one element, which rejects a second value or a comma. Text that closes
    the bracket early, as in ``{"a":1}] x``, also passes that test, since a
    parser stops at the end of the array; but then ``[text,0]`` closes early
    too and has one element instead of two. Both tests together accept
    exactly one value. Closing early needs a ``]``, so the second test runs
    only for text containing one.
    """
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(single & (~text.contains("]") | whole), F.try_parse_json(text))


def strict_json_sql(text: str) -> str:
    """:func:`parse_json_strict` of the column ``text``, as SQL for view definitions."""
    return (
        f"CASE WHEN json_array_length(concat('[', {text}, ']')) = 1 AND (NOT contains({text}, ']') "
        f"OR json_array_length(concat('[', {text}, ',0]')) = 2) THEN try_parse_json({text}) END"
    )


def json_string(v: Column, key: str) -> Column:
    """The value at ``key`` as text without JSON quotes; NULL if missing or JSON null."""
    return F.try_variant_get(v, _path(key), "string")


def _number(v: Column, key: str, kind: str) -> Column:
    """A number or numeric string as ``kind``, rounded at most once; a JSON boolean is no number.

    The value is read once, as text, and the text is cast: a cast is compiled with the query, while a variant read
    as a number converts every value on its own, several times slower.
    """
    return json_string(v, key).try_cast(kind)


def json_integer(v: Column, key: str) -> Column:
    """A number or numeric string rounded half away from zero to a bigint.

    A cast to an integer truncates (2.5 gives 2), so read a decimal without a
    fraction.
    """
    return _number(v, key, "decimal(38,0)").try_cast("bigint")


def json_double(v: Column, key: str) -> Column:
    """A number or numeric string as a double, unrounded."""
    return _number(v, key, "double")


def json_decimal(v: Column, key: str, precision: int, scale: int) -> Column:
    """A number or numeric string rounded half away from zero to ``decimal(p, s)``.

    NULL when missing, JSON null, not numeric, or too large for the type; use
    :func:`json_present` to tell the last two cases from a missing value.
    """
    return _number(v, key, f"decimal({precision},{scale})")


def json_present(v: Column, key: str) -> Column:
    """True when ``key`` exists and holds something other than JSON null."""
    value = F.try_variant_get(v, _path(key), "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def json_epoch_timestamp(v: Column, key: str) -> Column:
    """Epoch seconds (number or numeric string, fraction kept) as a UTC ``timestamp_ntz``.

    A non-numeric string is read as an ISO timestamp. Adding an interval to
    the NTZ epoch keeps the result independent of the session time zone.
    """
    seconds = F.try_variant_get(v, _path(key), "decimal(18,6)")
    from_epoch = _epoch() + F.make_dt_interval(secs=seconds)
    iso = F.try_variant_get(v, _path(key), "string").try_cast("timestamp_ntz")
    return F.when(seconds.isNotNull(), from_epoch).otherwise(iso)
