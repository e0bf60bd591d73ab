"""Aircraft that flew close to each other.

Observations are joined on cells of time and place. Each one lies in a single cell and is compared with those
in the cells that its reach touches, so the work follows from how crowded the air is, not from the table's size.
"""

from __future__ import annotations

from math import degrees, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.dates import micros_between
from airlake.operators.joins import normalized_code

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance between two points in degrees on a sphere, by the haversine formula."""
    across = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2.0)) * F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    h = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), F.lit(2.0)) + across
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def close_passes(observations: DataFrame, max_km: float = 9.26, max_seconds: int = 10) -> DataFrame:
    """Pairs of aircraft seen within ``max_km`` and ``max_seconds`` of each other, one row per pair and day.

    ``observations`` hold positions in decimal degrees. Only airborne aircraft with a time, a position on the globe
    and a real transponder code (not one that begins with ``~``) count. Returns ``day, hex_a, hex_b, first_at,
    closest_km, least_alt_gap``; the day is that of a pass's earlier observation.
    """
    code = normalized_code(F.col("aircraft_hex"))
    lat, lon = F.col("aircraft_lat"), F.col("aircraft_lon")
    flying = observations.where(
        (F.col("air_ground") == "A") & F.col("record_ts").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180) & ~code.startswith("~")
    )
    seen = flying.select(code.alias("hex"), F.col("record_ts").alias("ts"), lat.alias("lat"), lon.alias("lon"), F.col("aircraft_alt_baro").alias("alt")).distinct()

    # Slightly more than the true reach, so that rounding never hides a neighbouring cell.
    reach = max_km / EARTH_RADIUS_KM * (1 + 1e-9) + 1e-12
    reach_deg = degrees(reach)
    height = 2 * reach_deg
    last_band = int(180 // height)
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def slot(ts: Column) -> Column:
        return F.floor(micros_between(origin, ts) / F.lit(2_000_000 * max_seconds))

    def band(degrees_north: Column) -> Column:
        return F.least(F.greatest(F.floor((degrees_north + 90) / height), F.lit(0)), F.lit(last_band))

    def cells(of: Column) -> Column:
        # A band holds as many cells as fit around the globe at its edge nearer to a pole.
        edge = F.least(F.greatest(F.abs(of * height - 90), F.abs((of + 1) * height - 90)), F.lit(90.0))
        return F.greatest(F.floor(F.cos(F.radians(edge)) * 360 / height), F.lit(1))

    def cell(degrees_east: Column, count: Column) -> Column:
        return F.floor((degrees_east + 180) / 360 * count)

    place = seen.withColumn("band", band(F.col("lat")))
    later = place.select("*", slot(F.col("ts")).alias("slot"), F.pmod(cell(F.col("lon"), cells(F.col("band"))), cells(F.col("band"))).alias("cell"))

    over_pole = F.abs("lat") + reach_deg >= 90
    width = F.when(over_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(F.lit(sin(reach)) / F.cos(F.radians("lat")))) + 1e-9)
    end = F.col("ts") + F.make_dt_interval(secs=F.lit(max_seconds))
    earlier = (
        seen.select("*", F.explode(F.sequence(band(F.col("lat") - reach_deg), band(F.col("lat") + reach_deg))).alias("band"))
        .select("*", cells(F.col("band")).alias("count"), width.alias("width"))
        .select("*", F.sequence(cell(F.col("lon") - F.col("width"), F.col("count")), cell(F.col("lon") + F.col("width"), F.col("count"))).alias("touched"))
        .select("hex", "ts", "lat", "lon", "alt", "band", F.explode(F.array_distinct(F.transform("touched", lambda c: F.pmod(c, F.col("count"))))).alias("cell"))
        .select("*", F.explode(F.sequence(slot(F.col("ts")), slot(end))).alias("slot"))
    )
    a, b = earlier.alias("a"), later.alias("b")
    same_cell = (F.col("a.slot") == F.col("b.slot")) & (F.col("a.band") == F.col("b.band")) & (F.col("a.cell") == F.col("b.cell"))
    in_time = F.col("b.ts").between(F.col("a.ts"), F.col("a.ts") + F.make_dt_interval(secs=F.lit(max_seconds)))
    km = great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    pairs = a.join(b, same_cell & in_time & (F.col("a.hex") != F.col("b.hex")) & (km <= max_km))
    return pairs.groupBy(
        F.to_date("a.ts").alias("day"), F.least("a.hex", "b.hex").alias("hex_a"), F.greatest("a.hex", "b.hex").alias("hex_b")
    ).agg(
        F.min("a.ts").alias("first_at"),
        F.min(km).alias("closest_km"),
        F.min(F.abs(F.col("a.alt") - F.col("b.alt"))).alias("least_alt_gap"),
    )
