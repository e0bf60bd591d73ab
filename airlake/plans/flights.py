"""Flight observations: conform two position feeds, enrich them with the registry.

The flat feed has one JSON record per observation. The snapshot feed has one
document per instant whose ``aircraft`` array holds one element per
aircraft; time and lineage come from the document. Both are conformed into
one 13-column observation table clustered by record time, which every
question then reads instead of re-parsing documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from airlake.functions.dates import as_date, day_range, micros_between, year_range
from airlake.functions.variant import (
    json_double,
    json_epoch_timestamp,
    json_integer,
    json_string,
)
from airlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, integer_key, normalized_code
from airlake.operators.quality import duplicate_groups, first_of_each_group
from airlake.session import path_exists

OBSERVATION_COLUMNS = [
    "aircraft_gs",
    "aircraft_nav_heading",
    "aircraft_alt_baro",
    "aircraft_squawk",
    "aircraft_alt_geom",
    "aircraft_lon",
    "aircraft_flight",
    "aircraft_hex",
    "record_ts",
    "aircraft_lat",
    "air_ground",
    "filename",
    "file_row_number",
]
VALUE_COLUMNS = OBSERVATION_COLUMNS[:11]
# Partition column of tables fed by a stream, which also hold the names of the files it took.
ENTRY = "entry"


def observation_schema(precise_position: bool = False) -> T.StructType:
    position = T.DoubleType() if precise_position else T.LongType()
    types = {
        "aircraft_flight": T.StringType(),
        "aircraft_hex": T.StringType(),
        "record_ts": T.TimestampNTZType(),
        "air_ground": T.StringType(),
        "filename": T.StringType(),
        "aircraft_lon": position,
        "aircraft_lat": position,
    }
    return T.StructType([T.StructField(c, types.get(c, T.LongType())) for c in OBSERVATION_COLUMNS])


def _position(v: Column, key: str, precise: bool) -> Column:
    return json_double(v, key) if precise else json_integer(v, key)


def conform_flat(raw: DataFrame, precise_position: bool = False) -> DataFrame:
    """One observation per flat-feed record. Works on batch and streaming frames."""
    v = F.col("v")
    return raw.select(
        json_integer(v, "gs").alias("aircraft_gs"),
        json_integer(v, "heading").alias("aircraft_nav_heading"),
        json_integer(v, "baro_alt").alias("aircraft_alt_baro"),
        json_integer(v, "squawk").alias("aircraft_squawk"),
        json_integer(v, "gps_alt").alias("aircraft_alt_geom"),
        _position(v, "lon", precise_position).alias("aircraft_lon"),
        json_string(v, "ident").alias("aircraft_flight"),
        json_string(v, "hexid").alias("aircraft_hex"),
        json_epoch_timestamp(v, "clock").alias("record_ts"),
        _position(v, "lat", precise_position).alias("aircraft_lat"),
        json_string(v, "air_ground").alias("air_ground"),
        "filename",
        "file_row_number",
    )


def conform_snapshot(raw: DataFrame, precise_position: bool = False, with_element: bool = False) -> DataFrame:
    """One observation per element of each document's ``aircraft`` array.

    An empty, missing or non-array ``aircraft`` gives no row. ``alt_baro``
    is a number or the string ``ground`` (altitude 0, on the ground); a
    non-zero number means airborne. ``with_element`` adds ``element``, the
    observation's place in the array.
    """
    elements = raw.select(
        "filename",
        "file_row_number",
        json_epoch_timestamp(F.col("v"), "now").alias("record_ts"),
        F.posexplode(F.try_variant_get(F.col("v"), "$.aircraft", "array<variant>")).alias("element", "e"),
    )
    e = F.col("e")
    on_ground = json_string(e, "alt_baro") == F.lit("ground")
    altitude = json_integer(e, "alt_baro")
    altitude_number = F.try_variant_get(e, "$.alt_baro", "decimal(38,9)")
    return elements.select(
        json_integer(e, "gs").alias("aircraft_gs"),
        json_integer(e, "true_heading").alias("aircraft_nav_heading"),
        F.when(on_ground, F.lit(0).cast("bigint")).otherwise(altitude).alias("aircraft_alt_baro"),
        json_integer(e, "squawk").alias("aircraft_squawk"),
        json_integer(e, "alt_geom").alias("aircraft_alt_geom"),
        _position(e, "lon", precise_position).alias("aircraft_lon"),
        json_string(e, "flight").alias("aircraft_flight"),
        json_string(e, "hex").alias("aircraft_hex"),
        "record_ts",
        _position(e, "lat", precise_position).alias("aircraft_lat"),
        F.when(on_ground, F.lit("G")).when(altitude_number != 0, F.lit("A")).alias("air_ground"),
        "filename",
        "file_row_number",
        *(["element"] if with_element else []),
    )


def conform(flat_raw: DataFrame, snapshot_raw: DataFrame, precise_position: bool = False) -> DataFrame:
    """Both feeds as one observation frame; nothing is deduplicated."""
    return conform_flat(flat_raw, precise_position).unionByName(conform_snapshot(snapshot_raw, precise_position))


# Columns that single aircraft are looked up by.
LOOKUP_KEYS = ("aircraft_hex", "aircraft_flight")


def write_clustered(
    df: DataFrame,
    path: str,
    column: str = "record_ts",
    tie_breakers: tuple[str, ...] = ("filename", "file_row_number"),
    lookup_keys: tuple[str, ...] = LOOKUP_KEYS,
) -> None:
    """Replace the table at ``path`` with ``df`` range-partitioned and sorted on ``column``.

    Each output file then covers a narrow slice of time, so Parquet min/max
    statistics skip most files for a time-range filter. The tie-breaking
    columns split a single hot value (many NULL or equal times) across
    partitions instead of sending it to one task. Range partitioning
    samples its input in a job of its own; keeping the input on executor
    disks lets the sample and the shuffle share one pass over the JSON.

    Each row group gets a Bloom filter for every column in ``lookup_keys``, so a
    lookup of one value reads only the row groups, and so the times, that hold it.
    """
    order = [column, *tie_breakers]
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        writer = kept.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
        for key in lookup_keys:
            # The filter's size follows from the values that a row group holds, up to a megabyte.
            writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option(f"parquet.bloom.filter.adaptive.enabled#{key}", "true")
        writer.parquet(path)
    finally:
        kept.unpersist()


def _read_part(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # A stream writes the names of the files it took with its first batch.
    if not path_exists(spark, f"{path}/{ENTRY}=file"):
        return spark.read.schema(schema).parquet(path)
    entries = spark.read.schema(T.StructType([*schema.fields, T.StructField(ENTRY, T.StringType())])).parquet(path)
    return entries.where(F.col(ENTRY) == "observation").select(*OBSERVATION_COLUMNS)


def read_observations(spark: SparkSession, paths: list[str], precise_position: bool = False) -> DataFrame:
    """The observation table: the union of its parts that exist.

    A table fed by a batch rebuild and by a stream keeps the two in separate
    folders, because files a batch job adds to a stream sink's folder are
    invisible to readers of that sink.
    """
    schema = observation_schema(precise_position)
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    frames = [_read_part(spark, p, schema) for p in present]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Model and engine columns carried onto each enriched observation.
MODEL_COLUMNS = ["code", "mfr", "model", "type_eng", "ac_weight", "no_seats", "no_eng"]
ENGINE_COLUMNS = ["horsepower", "thrust"]


def enrich(
    observations: DataFrame,
    master: DataFrame,
    models: DataFrame | None = None,
    engines: DataFrame | None = None,
    normalize_keys: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: dict[str, bool] | None = None,
) -> DataFrame:
    """Left-join observations to the registry, then to model and engine.

    The hex code is matched exactly, or after trimming spaces and
    upper-casing when ``normalize_keys``. The engine number is compared with
    the engine code read as an integer. Unmatched observations keep NULL
    registry columns; k matching records give k rows. Leave out ``models``
    and ``engines`` when a question needs only the owner. ``fits`` may give
    the broadcast check's answer per table (``master``, ``models``,
    ``engines``) when the caller already knows it.
    """
    fits = fits or {}
    master_key = F.col("mode_s_hex_code")
    obs_key = F.col("aircraft_hex")
    if normalize_keys:
        master_side = master.withColumn("_hex", normalized_code(master_key))
        obs_side = observations.withColumn("_hex", normalized_code(obs_key))
    else:
        master_side = master.withColumn("_hex", master_key)
        obs_side = observations.withColumn("_hex", obs_key)
    master_side = bounded_broadcast(master_side.where(F.col("_hex").isNotNull()), broadcast_rows, fits.get("master"))
    out = obs_side.join(master_side, "_hex", "left").drop("_hex")
    return with_reference(out.select(*observations.columns, *master.columns), models, engines, broadcast_rows, fits)


def with_reference(
    registered: DataFrame,
    models: DataFrame | None,
    engines: DataFrame | None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: dict[str, bool] | None = None,
) -> DataFrame:
    """Left-join rows with registry columns to their aircraft model and engine."""
    fits, out, columns = fits or {}, registered, [*registered.columns]
    if models is not None:
        model_side = bounded_broadcast(
            models.select(*[F.col(c) for c in MODEL_COLUMNS]).where(F.col("code").isNotNull()),
            broadcast_rows,
            fits.get("models"),
        )
        out = out.join(model_side, out["mfr_mdl_code"] == model_side["code"], "left")
        columns += MODEL_COLUMNS
    if engines is not None:
        engine_side = bounded_broadcast(
            engines.select(integer_key(F.col("code")).alias("_engine"), *ENGINE_COLUMNS).where(
                F.col("_engine").isNotNull()
            ),
            broadcast_rows,
            fits.get("engines"),
        )
        out = out.join(engine_side, out["eng_mfr_mdl"] == engine_side["_engine"], "left")
        columns += ENGINE_COLUMNS
    return out.select(*columns)


LOOKUP_COLUMNS = ["aircraft_flight", "name", "mfr", "model", "record_ts", "filename", "file_row_number"]


def by_ident(flights: DataFrame, ident: str) -> DataFrame:
    return flights.where(F.col("aircraft_flight") == F.lit(ident)).select(*LOOKUP_COLUMNS)


def by_hex(flights: DataFrame, hex_code: str) -> DataFrame:
    return flights.where(F.col("aircraft_hex") == F.lit(hex_code)).select(*LOOKUP_COLUMNS)


def by_owner(flights: DataFrame, owner: str) -> DataFrame:
    """Observed aircraft of one registrant; the filter turns the registry join into an inner one."""
    return flights.where(F.col("name") == F.lit(owner)).select(*LOOKUP_COLUMNS[1:])


def fleet_size(owned: DataFrame, owner: str, year: int) -> DataFrame:
    """Distinct aircraft an owner flew in a calendar year (a time range, pushed to the scan)."""
    rows = owned.where((F.col("name") == F.lit(owner)) & year_range(F.col("record_ts"), year))
    return rows.agg(F.count_distinct("aircraft_hex").alias("aircraft"))


def fleet_by_year(owned: DataFrame, hex_column: Column | None = None) -> DataFrame:
    """Distinct aircraft per owner and calendar year, for all owners at once."""
    hex_value = F.col("aircraft_hex") if hex_column is None else hex_column
    rows = owned.where(F.col("name").isNotNull() & F.col("record_ts").isNotNull())
    return rows.groupBy(F.col("name").alias("owner"), F.year("record_ts").alias("year")).agg(
        F.count_distinct(hex_value).alias("aircraft")
    )


def monthly_activity(observations: DataFrame, master: DataFrame) -> DataFrame:
    """Observations and distinct aircraft per registered owner and calendar month of record time.

    A registry record written twice counts each observation once.
    """
    owners = master.select(F.col("mode_s_hex_code").alias("aircraft_hex"), F.col("name").alias("owner")).dropna().distinct()
    rows = observations.where(F.col("record_ts").isNotNull()).join(bounded_broadcast(owners), "aircraft_hex")
    return rows.groupBy("owner", F.trunc("record_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("aircraft_hex").alias("aircraft")
    )


RECORD_COLUMNS = ["n_number", "mode_s_hex_code", "name", "cert_issue_date"]


def doubtful_ownership(observations: DataFrame, master: DataFrame) -> DataFrame:
    """Registry records whose aircraft was observed before the day their certificate was issued.

    Hex codes are matched after trimming and upper-casing. Observations are
    summed up per aircraft and day first, which absorbs a hot aircraft.
    """
    day = F.to_date("record_ts").alias("day")
    daily = observations.groupBy(normalized_code(F.col("aircraft_hex")).alias("_hex"), day).agg(
        F.count(F.lit(1)).alias("n"), F.min("record_ts").alias("first")
    )
    records = master.select(*RECORD_COLUMNS).distinct().withColumn("_hex", normalized_code(F.col("mode_s_hex_code")))
    early = F.when(F.col("day") < F.col("cert_issue_date"), F.col("n")).otherwise(0)
    found = daily.join(records, "_hex").groupBy(*RECORD_COLUMNS).agg(
        F.sum("n").alias("observations"), F.sum(early).alias("early_observations"), F.min("first").alias("first_seen")
    )
    return found.where(F.col("early_observations") > 0)


def owners_on(owned: DataFrame, day: dt.date | str) -> DataFrame:
    rows = owned.where(day_range(F.col("record_ts"), as_date(day)))
    return rows.agg(F.count_distinct("name").alias("owners"))


def activity(observations: DataFrame) -> DataFrame:
    """Per aircraft: observations, first and last sighting. Partial aggregation absorbs a hot aircraft."""
    rows = observations.where(F.col("aircraft_hex").isNotNull())
    return rows.groupBy("aircraft_hex").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )


def unregistered(observations: DataFrame, master: DataFrame) -> DataFrame:
    """Hex codes matching no registry record, with volume and sightings.

    Aggregating per hex first shrinks the observations to one row per
    aircraft before the anti join against the registry's distinct codes.
    """
    per_aircraft = activity(observations)
    codes = master.select(F.col("mode_s_hex_code").alias("aircraft_hex")).where("aircraft_hex is not null").distinct()
    return per_aircraft.join(codes, "aircraft_hex", "left_anti")


def fleet_by_model(flights: DataFrame) -> DataFrame:
    rows = flights.where(F.col("code").isNotNull())
    return rows.groupBy("mfr", "model").agg(
        F.count_distinct("aircraft_hex").alias("aircraft"), F.count(F.lit(1)).alias("observations")
    )


def feed_of(filename: Column, prefixes: dict[str, str]) -> Column:
    """The feed a row came from, by the stage prefix of its file."""
    out = None
    for feed, prefix in prefixes.items():
        test = filename.startswith(prefix)
        out = F.when(test, F.lit(feed)) if out is None else out.when(test, F.lit(feed))
    return out


def daily_counts(observations: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Observations and distinct aircraft per feed and day of record time."""
    rows = observations.where(F.col("record_ts").isNotNull())
    return rows.groupBy(
        feed_of(F.col("filename"), prefixes).alias("feed"), F.to_date("record_ts").alias("day")
    ).agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("aircraft_hex").alias("aircraft"))


def daily_distinct_estimate(observations: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per day: fixed-size sketches, no distinct shuffle."""
    rows = observations.where(F.col("record_ts").isNotNull())
    return rows.groupBy(F.to_date("record_ts").alias("day")).agg(
        F.approx_count_distinct("aircraft_hex", rsd=relative_error).cast("double").alias("aircraft_estimate")
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    return duplicate_groups(observations, VALUE_COLUMNS, "filename")


def dedup_observations(observations: DataFrame) -> DataFrame:
    """Exact repeats removed; each group keeps its least ``(filename, file_row_number)``."""
    return first_of_each_group(observations, VALUE_COLUMNS, ["filename", "file_row_number"])


def _seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)


def track_gaps(observations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per aircraft and day: observations and the longest gap between consecutive times.

    ``max_gap_seconds`` is NULL for an aircraft seen once that day. A plain
    window per aircraft and day would hold a hot aircraft's whole day in one
    task. Instead rows are range-partitioned on (hex, day, time), so a large
    group spans several partitions in time order; gaps are computed within
    each partition's slice of a group, and the slices of a group (at most
    one per partition) are then stitched together by comparing each slice's
    first time with the previous slice's last time.
    """
    rows = observations.where(F.col("aircraft_hex").isNotNull() & F.col("record_ts").isNotNull()).select(
        "aircraft_hex", F.to_date("record_ts").alias("day"), "record_ts"
    )
    keys = ["aircraft_hex", "day", "record_ts"]
    ranged = rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)
    sliced = ranged.withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", "aircraft_hex", "day").orderBy("record_ts")
    gaps = sliced.withColumn("_gap", _seconds_between(F.lag("record_ts").over(in_slice), F.col("record_ts")))
    slices = gaps.groupBy("_slice", "aircraft_hex", "day").agg(
        F.min("record_ts").alias("first"),
        F.max("record_ts").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max("_gap").alias("gap"),
    )
    grouped = slices.groupBy("aircraft_hex", "day").agg(
        F.array_sort(F.collect_list(F.struct("first", "last", "n", "gap"))).alias("s")
    )
    later = F.slice("s", 2, F.size("s"))
    between = F.zip_with(later, F.slice("s", 1, F.size("s") - 1), lambda b, a: _seconds_between(a["last"], b["first"]))
    within = F.transform("s", lambda x: x["gap"])
    return grouped.select(
        "aircraft_hex",
        "day",
        F.aggregate("s", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"]).alias("observations"),
        F.array_max(F.concat(within, between)).alias("max_gap_seconds"),
    )


def flight_legs(observations: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each aircraft's observations into flights, parted by gaps of more than ``gap_minutes``.

    Returns ``hex, flight_no, started_at, ended_at, observations, max_alt_baro, idents``. Two observations in one slot
    of ``gap_minutes`` are never in different flights. So observations are first summed up per aircraft and slot,
    which each task does for its own rows, however many one aircraft has. Only the slots, at most 48 a day
    for half an hour, are then put in order to find the gaps between them.
    """
    ident = F.nullif(F.btrim("aircraft_flight", F.lit(" ")), F.lit(""))
    seen = observations.where(F.col("aircraft_hex").isNotNull() & F.col("record_ts").isNotNull())
    slots = seen.groupBy(
        normalized_code(F.col("aircraft_hex")).alias("hex"), F.window("record_ts", f"{gap_minutes} minutes").alias("slot")
    ).agg(
        F.min("record_ts").alias("first"),
        F.max("record_ts").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max("aircraft_alt_baro").alias("alt"),
        F.collect_set(ident).alias("idents"),
    )
    in_time = Window.partitionBy("hex").orderBy("first")
    continues = F.col("first") <= F.lag("last").over(in_time) + F.make_dt_interval(mins=F.lit(gap_minutes))
    begun = slots.withColumn("begins", F.when(continues, 0).otherwise(1))
    numbered = begun.withColumn("flight_no", F.sum("begins").over(in_time))
    return numbered.groupBy("hex", "flight_no").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("n").alias("observations"),
        F.max("alt").alias("max_alt_baro"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("idents")))).alias("idents"),
    )


def owners_by_code(master: DataFrame) -> DataFrame:
    """``hex, owners``: per mode S code, normalized, the distinct names of its registry records in ascending order."""
    coded = master.select(normalized_code(F.col("mode_s_hex_code")).alias("hex"), "name").dropna()
    return coded.groupBy("hex").agg(F.array_sort(F.collect_set("name")).alias("owners"))
