"""Daily temperatures of one postal code for March of the previous year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.dates import as_date

TEMPERATURE_COLUMNS = [
    "postal_code",
    "country",
    "date_valid_std",
    "min_temperature_air_2m_f",
    "avg_temperature_air_2m_f",
    "max_temperature_air_2m_f",
]


def march_temperatures(
    history: DataFrame, postal_code: str, country: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Rows of 1-31 March of the year before ``as_of`` (the session's current date when None), by date.

    The bounds are literals, so the code, country and date range all reach
    the Parquet scan as pushed filters.
    """
    if as_of is None:
        as_of = history.sparkSession.range(1).select(F.current_date()).first()[0]
    year = as_date(as_of).year - 1
    rows = history.where(
        (F.col("postal_code") == F.lit(postal_code))
        & (F.col("country") == F.lit(country))
        & F.col("date_valid_std").between(F.lit(dt.date(year, 3, 1)), F.lit(dt.date(year, 3, 31)))
    )
    return rows.select(*TEMPERATURE_COLUMNS).orderBy("date_valid_std")
