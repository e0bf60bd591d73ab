"""Reusable DataFrame operators."""

from airlake.operators.joins import bounded_broadcast, fits_broadcast, integer_key, normalized_code
from airlake.operators.quality import duplicate_groups, first_of_each_group, untrimmed

__all__ = [
    "bounded_broadcast",
    "fits_broadcast",
    "integer_key",
    "normalized_code",
    "duplicate_groups",
    "first_of_each_group",
    "untrimmed",
]
