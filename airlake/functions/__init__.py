"""Column-level helpers shared by batch and streaming jobs."""

from airlake.functions.variant import (
    json_decimal,
    json_double,
    json_epoch_timestamp,
    json_integer,
    json_present,
    json_string,
    parse_json_strict,
)
from airlake.functions.dates import (
    date_from_groups,
    day_range,
    month_start,
    ntz_from_instant,
    year_range,
)

__all__ = [
    "json_decimal",
    "json_double",
    "json_epoch_timestamp",
    "json_integer",
    "json_present",
    "json_string",
    "parse_json_strict",
    "date_from_groups",
    "day_range",
    "month_start",
    "ntz_from_instant",
    "year_range",
]
