"""A flight-tracking lake: stages, raw tables, observations and the registry.

``FlightLake`` knows where each table of one lake lives and runs the steps
that fill them: land both feeds, conform them, load the registry. Each step
runs at most once per instance unless asked again; landing is idempotent
anyway because its checkpoint remembers the files already taken.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, fits_broadcast
from airlake.plans import blocking, flights, landing, registry
from airlake.plans.stages import external_table, publish_external_view, publish_raw_view
from airlake.session import path_exists
from airlake.sources.stage import FLAT_LAYOUT, SNAPSHOT_LAYOUT, FeedLayout, Stage, list_files
from airlake.sources.versions import Versions


@dataclass
class FlightLake:
    spark: SparkSession
    stage_root: str
    root: str
    layouts: tuple[FeedLayout, ...] = (FLAT_LAYOUT, SNAPSHOT_LAYOUT)
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    # Table of transponder codes that landing leaves out.
    block_list: str | None = None
    _done: set = field(default_factory=set)
    _fits: dict = field(default_factory=dict)

    def stage(self, feed: str) -> Stage:
        layout = next(layout for layout in self.layouts if layout.name == feed)
        return Stage(self.stage_root, layout)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # Landing.

    def raw_path(self, feed: str) -> str:
        return self.path("raw", feed)

    def land(self, feed: str, record_date: str = "path", again: bool = False) -> None:
        key = ("land", feed)
        if key in self._done and not again:
            return
        codes = blocking.blocked_codes(self.spark, self.block_list) if self.block_list else None
        landing.land_files(
            self.spark,
            self.stage(feed),
            self.raw_path(feed),
            self.path("checkpoints", "land", feed),
            record_date,
            change=None if codes is None else partial(blocking.without_blocked, codes=codes),
        )
        self._done.add(key)

    def raw(self, feed: str) -> DataFrame:
        self.land(feed)
        return landing.raw_rows(self.spark, self.raw_path(feed))

    def quarantine(self) -> DataFrame:
        frames = []
        for layout in self.layouts:
            self.land(layout.name)
            frames.append(landing.quarantined_lines(self.spark, self.raw_path(layout.name), layout.name))
        return reduce(DataFrame.unionByName, frames)

    # Observations.

    def observations_path(self, precise_position: bool = False) -> str:
        return self.path("observations_precise" if precise_position else "observations")

    def build_observations(self, precise_position: bool = False, again: bool = False) -> None:
        key = ("observations", precise_position)
        if key in self._done and not again:
            return
        for layout in self.layouts:
            self.land(layout.name, again=again)
        conformed = flights.conform(self.raw("flat"), self.raw("snapshot"), precise_position)
        flights.write_clustered(conformed, self.observations_path(precise_position))
        self._done.add(key)

    def observations(self, precise_position: bool = False) -> DataFrame:
        self.build_observations(precise_position)
        return flights.read_observations(self.spark, [self.observations_path(precise_position)], precise_position)

    def feed_prefixes(self) -> dict[str, str]:
        return {layout.name: layout.prefix for layout in self.layouts}

    # Registry.

    def registry_path(self, kind: str) -> str:
        return self.path("registry", kind)

    def load_registry(self, lines: dict[str, DataFrame], again: bool = False) -> None:
        """Replace the three registry tables from ``line_no, line`` frames.

        Each file is parsed once and written once; its rejected lines live in
        the same table and are read back as the quarantine.
        """
        if "registry" in self._done and not again:
            return
        for kind in registry.REGISTRY_FILES:
            checked = registry.checked_registry_file(lines[kind], kind)
            checked.write.mode("overwrite").parquet(self.registry_path(kind))
        self._fits.clear()
        self._done.add("registry")

    def registry_loaded(self) -> bool:
        return "registry" in self._done

    def _checked(self, kind: str) -> DataFrame:
        if not path_exists(self.spark, self.registry_path(kind)):
            raise RuntimeError("load the registry first")
        return self.spark.read.parquet(self.registry_path(kind))

    def registry_table(self, kind: str) -> DataFrame:
        return registry.registry_rows(self._checked(kind), kind)

    def registry_quarantine(self) -> DataFrame:
        frames = [registry.registry_rejects(self._checked(kind), kind) for kind in registry.REGISTRY_FILES]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def flights(self, normalize_keys: bool = False, with_reference: bool = True) -> DataFrame:
        """Observations enriched with owner, and with model and engine unless ``with_reference`` is off."""
        kinds = ("master", "models", "engines") if with_reference else ("master",)
        tables = {kind: self.registry_table(kind) for kind in kinds}
        for kind in kinds:
            # Decided once per registry load: one bounded count per table.
            if kind not in self._fits:
                self._fits[kind] = fits_broadcast(tables[kind], self.broadcast_rows)
        return flights.enrich(
            self.observations(),
            tables["master"],
            tables.get("models"),
            tables.get("engines"),
            normalize_keys=normalize_keys,
            broadcast_rows=self.broadcast_rows,
            fits=self._fits,
        )

    def register_views(self, prefix: str = "") -> list[str]:
        """Temporary views over both raw tables and both stages read in place.

        The flat raw view adds ``recorded_ts`` read from the record's clock.
        Returns the view names.
        """
        names = []
        for layout in self.layouts:
            raw = self.raw(layout.name)
            if layout.name == "flat":
                raw = landing.raw_view_with_clock(raw)
            for kind, df in (("raw", raw), ("external", external_table(self.spark, self.stage(layout.name)))):
                name = f"{prefix}{layout.name}_{kind}"
                df.createOrReplaceTempView(name)
                names.append(name)
        return names

    def row_counts(self) -> DataFrame:
        parts = [
            ("flat_raw", self.raw("flat")),
            ("snapshot_raw", self.raw("snapshot")),
            ("observations", self.observations()),
        ]
        frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in parts]
        return frames[0].unionByName(frames[1]).unionByName(frames[2])

    def publish_document_views(self) -> list[str]:
        """Views over every document, for readers without access to the tables; returns their names.

        ``<feed>_in_place`` reads a feed's files where they lie, new ones included. ``snapshot_raw`` reads what is landed.
        """
        for layout in self.layouts:
            publish_external_view(self.spark, f"{layout.name}_in_place", self.stage(layout.name))
        self.land("snapshot")
        publish_raw_view(self.spark, "snapshot_raw", self.raw_path("snapshot"))
        return [*(f"{layout.name}_in_place" for layout in self.layouts), "snapshot_raw"]

    def line_accounts(self) -> DataFrame:
        """What became of every line: per feed and date in the path, its files, lines and observations.

        Returns ``feed, path_date, files, lines, landed, rejected, observations, registered``. An observation is registered if
        its hex code equals a registry record's, and counts once however many do. Observations are summed up per
        code before the codes are looked up.
        """
        observations = self.observations()
        codes = self.registry_table("master").select(F.col("mode_s_hex_code").alias("aircraft_hex"), F.lit(True).alias("known"))
        codes = bounded_broadcast(codes.where("aircraft_hex is not null").distinct(), self.broadcast_rows, self._fits.get("master"))
        parts = []
        for layout in self.layouts:
            stage = self.stage(layout.name)

            def dated(name: str, layout: FeedLayout = layout, stage: Stage = stage) -> Column:
                return layout.path_date(stage.relative(F.col(name))).alias("path_date")

            files = list_files(self.spark, stage).groupBy(dated("name")).agg(F.count(F.lit(1)).alias("files"))
            rejected = F.col("rejected_line").isNotNull()
            lines = landing.read_landed(self.spark, self.raw_path(layout.name)).groupBy(F.col("record_dt").alias("path_date"))
            lines = lines.agg(F.count_if(~rejected).alias("landed"), F.count_if(rejected).alias("rejected"))
            own = observations.where(F.col("filename").startswith(layout.prefix))
            seen = own.groupBy(dated("filename"), "aircraft_hex").agg(F.count(F.lit(1)).alias("observations"))
            seen = seen.join(codes, "aircraft_hex", "left").withColumn("registered", F.when(F.col("known"), F.col("observations")))
            for part in (files, lines, seen.select("path_date", "observations", "registered")):
                parts.append(part.select(F.lit(layout.name).alias("feed"), "*"))
        together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        counts = ["files", "landed", "rejected", "observations", "registered"]
        summed = together.groupBy("feed", "path_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
        return summed.select("feed", "path_date", "files", (F.col("landed") + F.col("rejected")).alias("lines"), *counts[1:])


def rebuild_lake(
    spark: SparkSession, stage_root: str, registry_lines: dict[str, DataFrame], root: str, view: str = "aircraft_flights"
) -> FlightLake:
    """Build the whole lake anew from all files, then replace the one at ``root`` in a single step.

    Both feeds are landed, the registry is loaded and all observations are conformed in a new version of the lake. Readers who
    open it with :func:`current_lake` see the old one until the new one is complete, and keep it if the run stops midway. The
    enriched observations are then published as the view ``view``. Aircraft that :func:`block_owner` blocked stay out.
    """
    versions = Versions(spark, root)
    folder = versions.new_folder()
    lake = FlightLake(spark, stage_root, folder, block_list=_block_list(root))
    lake.load_registry(registry_lines)
    lake.build_observations()
    versions.publish(folder)
    lake.flights().createOrReplaceTempView(view)
    return lake


def current_lake(spark: SparkSession, stage_root: str, root: str) -> FlightLake | None:
    """The lake that :func:`rebuild_lake` last completed at ``root``, as it was built; ``None`` before the first."""
    folder = Versions(spark, root).current()
    if folder is None:
        return None
    steps = {("land", FLAT_LAYOUT.name), ("land", SNAPSHOT_LAYOUT.name), ("observations", False), "registry"}
    return FlightLake(spark, stage_root, folder, block_list=_block_list(root), _done=steps)


def block_owner(spark: SparkSession, stage_root: str, registry_lines: dict[str, DataFrame], root: str, owner: str) -> FlightLake:
    """Leave the aircraft registered to ``owner`` out of the lake at ``root``, now and in all later loads.

    The owner's codes join the block list first; then the lake is rebuilt from its files, and the list applies. If the
    rebuild stops midway, the next one honours the request. The feed files themselves and older versions of the lake keep the
    records until their folders are removed, and landing that already runs elsewhere must be restarted.
    """
    master, _ = registry.load_registry_file(registry_lines["master"], "master")
    blocking.block_codes_of(master, owner, _block_list(root))
    return rebuild_lake(spark, stage_root, registry_lines, root)


def _block_list(root: str) -> str:
    return f"{root.rstrip('/')}/blocked_codes"
