"""Join helpers.

Dimension tables are broadcast only after a runtime check that they hold no
more than a given number of rows; a larger one is left to a shuffle join,
where adaptive execution can still split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 100 MB for registry-width rows: small enough to ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return max_rows > 0 and df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, fits: bool | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is. Pass ``fits`` when the answer is already known for
    the table ``df`` comes from (a filter only makes it smaller).
    """
    if fits is None:
        fits = fits_broadcast(df, max_rows)
    return F.broadcast(df) if fits else df


def integer_key(code: Column) -> Column:
    """A code compared as a number: '00401' equals 401, and a code with letters matches nothing."""
    return F.when(F.regexp_like(code, F.lit(r"^[0-9]+$")), code.try_cast("bigint"))


_LOWER = "abcdefghijklmnopqrstuvwxyz"


def normalized_code(code: Column) -> Column:
    """A code without leading or trailing spaces, with ASCII letters upper-cased."""
    return F.translate(F.btrim(code, F.lit(" ")), _LOWER, _LOWER.upper())
