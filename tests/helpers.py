"""Small helpers for tests that write their own stage files."""

from __future__ import annotations

import calendar
import datetime as dt
import os


def write_file(root: str, relative: str, text: str, modified: dt.datetime | None = None) -> str:
    path = os.path.join(root, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    if modified is not None:
        seconds = calendar.timegm(modified.timetuple())
        os.utime(path, (seconds, seconds))
    return path


def files_read(spark, df) -> int:
    """Files opened by the scans of ``df``, from the executed plan's metrics."""
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        total = 0
        for i in range(leaves.size()):
            metrics = leaves.apply(i).metrics()
            if metrics.contains("numFiles"):
                total += metrics.apply("numFiles").value()
        return total
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
