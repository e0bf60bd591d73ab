"""Tables, or groups of tables, that are replaced as a whole.

Each replacement is written to a folder of its own and becomes current by one empty marker file, created once it is
complete. Readers take the version with the greatest number, so they never see half of one, and a run that
stops midway leaves the last one readable.

Layout below the root: ``data/<number>-<attempt>/`` and the markers ``published/<number>-<attempt>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from airlake.session import hadoop_fs

_DIGITS = 18


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def _published(self) -> list[str]:
        fs, folder = hadoop_fs(self.spark, f"{self.root}/published")
        if not fs.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(folder))

    def last_number(self) -> int:
        """The current version's number, or -1 if none is published."""
        published = self._published()
        return int(published[-1][:_DIGITS]) if published else -1

    def current(self) -> str | None:
        """The folder of the current version, or ``None``."""
        published = self._published()
        return f"{self.root}/data/{published[-1]}" if published else None

    def new_folder(self, number: int | None = None) -> str:
        """Where to write the next version, or the one with ``number``; no other attempt uses the folder."""
        number = self.last_number() + 1 if number is None else number
        return f"{self.root}/data/{number:0{_DIGITS}d}-{uuid.uuid4().hex[:8]}"

    def publish(self, folder: str, keep: int = 10) -> None:
        """Make the version in ``folder`` current, and remove all but the last ``keep`` that this object has published."""
        fs, marker = hadoop_fs(self.spark, f"{self.root}/published/{folder.rsplit('/', 1)[1]}")
        fs.create(marker, False).close()
        self._made.append(folder)
        while len(self._made) > keep:
            old = self._made.pop(0)
            for path in (f"{self.root}/published/{old.rsplit('/', 1)[1]}", old):
                fs, target = hadoop_fs(self.spark, path)
                fs.delete(target, True)
