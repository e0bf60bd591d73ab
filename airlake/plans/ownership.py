"""Who owned an aircraft when it was observed, and which owners belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.operators.components import connected_components
from airlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, normalized_code

OWNER_COLUMNS = ["name", *(f"other_names_{n}" for n in range(1, 6))]


def ownership_periods(master: DataFrame) -> DataFrame:
    """The owner of every mode S code over time: ``hex, since, until, n_number, name, cert_issue_date``.

    A certificate holds from its day of issue to the day before the next one's. The days before a code's first
    certificate form a period without owner, whose ``since`` is NULL; so a code's periods cover all days once.
    Of certificates of one day the one with the greatest ``unique_id`` counts, then ``n_number``, then ``name``.
    """
    coded = master.withColumn("hex", normalized_code(F.col("mode_s_hex_code"))).where("hex is not null")
    issued = coded.where("cert_issue_date is not null").groupBy("hex", F.col("cert_issue_date").alias("since"))
    issued = issued.agg(F.max(F.struct("unique_id", "n_number", "name")).alias("r")).select("hex", "since", "r.n_number", "r.name")
    unowned = coded.select("hex").distinct().select("hex", *(F.lit(None).cast(issued.schema[c].dataType).alias(c) for c in issued.columns[1:]))
    in_time = Window.partitionBy("hex").orderBy(F.col("since").asc_nulls_first())
    periods = issued.unionByName(unowned).withColumn("until", F.lead("since").over(in_time))
    return periods.select("hex", "since", "until", "n_number", "name", F.col("since").alias("cert_issue_date"))


def owner_at_observation(observations: DataFrame, master: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every observation once, with the owner whose certificate was the latest one issued by then.

    ``status`` is ``attributed``, ``uncertain`` where the code is registered but no certificate had been issued by
    that day (or the time is unknown), or ``unregistered``. An observation falls into exactly one of its code's
    periods, so the join never multiplies rows.
    """
    periods = bounded_broadcast(ownership_periods(master), broadcast_rows)
    day = F.to_date("record_ts")
    within = F.coalesce(F.col("since") <= day, F.col("since").isNull()) & F.coalesce(day < F.col("until"), F.lit(True))
    seen = observations.select("aircraft_hex", "record_ts", "filename", "file_row_number")
    found = seen.join(periods, (normalized_code(F.col("aircraft_hex")) == F.col("hex")) & within, "left")
    status = F.when(F.col("since").isNotNull(), "attributed").when(F.col("hex").isNotNull(), "uncertain").otherwise("unregistered")
    return found.select(*seen.columns, "n_number", "name", "cert_issue_date", status.alias("status"))


def owner_groups(master: DataFrame) -> DataFrame:
    """Owners that registry records name together, directly or through others: ``owner, group_name, owners, aircraft``.

    A group bears the name of its least owner. ``aircraft`` counts the distinct ``n_number`` values on its records.
    """
    owners = F.array_distinct(F.array_compact(F.array(*OWNER_COLUMNS)))
    records = master.select("n_number", owners.alias("owners")).where(F.size("owners") > 0).distinct()
    # Tying a record's owners to its least one links them all.
    named = records.select("n_number", F.array_min("owners").alias("a"), F.explode("owners").alias("b"))
    components = connected_components(named.select("a", "b"))
    group = F.coalesce("component", "owner").alias("group_name")
    grouped = named.select(F.col("b").alias("owner")).distinct().join(components, F.col("owner") == F.col("node"), "left").select("owner", group)
    # All owners of a record are in one group, so its least owner stands for the record.
    aircraft = named.where("n_number is not null").select("n_number", F.col("a").alias("owner")).distinct().join(grouped, "owner")
    parts = grouped.select("group_name", F.lit(1).alias("owner"), F.lit(None).cast("string").alias("n_number"))
    parts = parts.unionByName(aircraft.select("group_name", F.lit(0).alias("owner"), "n_number").distinct())
    totals = parts.groupBy("group_name").agg(F.sum("owner").alias("owners"), F.count("n_number").alias("aircraft"))
    return grouped.join(totals, "group_name").select("owner", "group_name", "owners", "aircraft")
