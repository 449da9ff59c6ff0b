"""Near repeats: incidents that follow others of the same crime close by within days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
REACH_M = 500
MOST_DAYS = 14
# Edge of the cubes that places are looked up in. A sphere in space has no seam at the date line or the poles.
# Four times the reach: smaller cubes give a place more copies to look them up with, larger ones more pairs to measure.
CELL_M = 2000


def _axes() -> list[Column]:
    """Metres from the earth's centre along three axes; two places differ by their distance at most."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), EARTH_RADIUS_M * F.cos(lat) * F.sin(lon), EARTH_RADIUS_M * F.sin(lat)]


def _distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def near_repeats(incidents: DataFrame) -> DataFrame:
    """record_no, crm_cd, neighbours and days_since of incidents that have an earlier neighbour.

    ``incidents`` has record_no, crm_cd, day, lat and lon. Incidents of one crime, day and exact place are
    merged into one counted row first, so a crowded address gives few pairs. An earlier row lies in one cell and
    fortnight; a later one looks into those that its reach touches, so every pair meets exactly once.
    Both joins shuffle: each side grows with the incidents, and Spark's estimates, taken from compressed files,
    would send millions of rows through the driver as a broadcast. Only the side without copies is held in memory.
    """
    place = ["crm_cd", "day", "lat", "lon"]
    cell = ["cell_x", "cell_y", "cell_z", "fortnight"]
    counted = incidents.groupBy(*place).agg(F.count("*").alias("n"))
    index = lambda metres: F.floor(metres / CELL_M)
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    earlier = counted.select(
        "crm_cd", "n", F.col("day").alias("earlier_day"), F.col("lat").alias("earlier_lat"), F.col("lon").alias("earlier_lon"),
        *[index(m).alias(c) for m, c in zip(_axes(), cell)], F.floor(number / MOST_DAYS).alias("fortnight"))
    later = counted.select(*place)
    # One metre more than the reach leaves room for rounding.
    for metres, c in zip(_axes(), cell):
        later = later.select("*", F.explode(F.sequence(index(metres - REACH_M - 1), index(metres + REACH_M + 1))).alias(c))
    later = later.select("*", F.explode(F.sequence(
        F.floor((number - MOST_DAYS) / MOST_DAYS), F.floor((number - 1) / MOST_DAYS))).alias("fortnight"))
    days = F.datediff("day", "earlier_day")
    # Most pairs fail the cheap comparison of latitudes, so few need the distance.
    near = (F.abs(F.radians(F.col("lat") - F.col("earlier_lat"))) * EARTH_RADIUS_M <= REACH_M + 1) & (
        _distance(F.col("lat"), F.col("lon"), F.col("earlier_lat"), F.col("earlier_lon")) <= REACH_M)
    found = later.join(earlier.hint("shuffle_hash"), ["crm_cd", *cell]).where(days.between(1, MOST_DAYS) & near).groupBy(*place).agg(
        F.sum("n").alias("neighbours"), F.min(days).alias("days_since"))
    return incidents.join(found.hint("shuffle_hash"), place).select("record_no", "crm_cd", "neighbours", "days_since")
