"""File stages and readers: listings, numbered lines, in-place scans, positional CSV."""

from airlake.sources.stage import (
    FLAT_LAYOUT,
    SNAPSHOT_LAYOUT,
    FeedLayout,
    Stage,
    list_files,
    read_numbered_lines,
    read_json_documents,
    read_numbered_lines_split,
    read_text_lines,
    read_whole_files,
)
from airlake.sources.csv_lines import Field, load_positional, numbered_lines_from_table

__all__ = [
    "FLAT_LAYOUT",
    "SNAPSHOT_LAYOUT",
    "FeedLayout",
    "Stage",
    "list_files",
    "read_numbered_lines",
    "read_json_documents",
    "read_numbered_lines_split",
    "read_text_lines",
    "read_whole_files",
    "Field",
    "load_positional",
    "numbered_lines_from_table",
]
