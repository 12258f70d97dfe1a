"""Aftershocks: earthquakes that follow a stronger one within a distance and time that grow with its magnitude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
DAY_SECONDS = 86400
# Quakes are matched class by class: one class per whole magnitude, with everything weaker in
# the first and everything stronger in the last.
CLASSES = range(1, 11)


def reach_km(magnitude) -> Column:
    """How far from a quake of this magnitude its aftershocks lie."""
    return F.pow(F.lit(10.0), F.lit(0.1238) * magnitude + F.lit(0.983))


def reach_days(magnitude) -> Column:
    """How long after a quake of this magnitude its aftershocks occur."""
    return F.pow(F.lit(10.0), F.when(magnitude >= 6.5, F.lit(0.032) * magnitude + F.lit(2.7389))
                 .otherwise(F.lit(0.5409) * magnitude - F.lit(0.547)))


def surface_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Distance along the earth's surface between two points in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = (F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell_sizes() -> tuple[Column, Column]:
    """Edge in km and length in seconds of the cells of each class: about the reach of its strongest quakes."""
    km, seconds = [], []
    for c in CLASSES[:-1]:
        km += [F.lit(c), reach_km(F.lit(float(c + 1)))]
        seconds += [F.lit(c), reach_days(F.lit(float(c + 1))) * DAY_SECONDS]
    last = F.lit(CLASSES[-1])
    return (F.create_map(*km, last, F.lit(4 * EARTH_KM)), F.create_map(*seconds, last, F.lit(1e12)))


def find_aftershocks(quakes: DataFrame) -> DataFrame:
    """Every quake with the strongest quake it is an aftershock of, if any; ties go to the earlier, then the smaller id.

    ``quakes`` holds each quake once and with a magnitude. Space and time are cut into cells
    whose size fits the reach of a magnitude class. A quake enters every cell of its class that
    it reaches (at most a few), and looks for stronger ones in its own cell of each class. Cells
    lie in the three dimensions around the earth's centre, so neither poles nor the date line
    need special care. Only the best match of each quake is kept, combined per task.
    """
    km, seconds = _cell_sizes()
    m = F.col("magnitude")
    own_class = F.when(m >= CLASSES[-1], CLASSES[-1]).when(m < 2, 1).otherwise(F.floor(m).cast("int"))
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = quakes.select(
        "quake_id", "origin_ts", "magnitude", "lat", "lon", own_class.alias("_class"), F.unix_seconds("origin_ts").alias("_s"),
        (F.cos(lat) * F.cos(lon) * EARTH_KM).alias("_x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("_y"),
        (F.sin(lat) * EARTH_KM).alias("_z"))
    cell = ["_class", "_cx", "_cy", "_cz", "_ct"]

    def reached(name: str, size: Column, low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / size), F.floor(high / size))).alias(name)

    strong = placed.withColumn("_km", km[F.col("_class")]).withColumn("_len", seconds[F.col("_class")])
    reach = F.least(reach_km(m), F.lit(2 * EARTH_KM)) + 0.001
    for c in "xyz":
        strong = strong.select("*", reached(f"_c{c}", F.col("_km"), F.col(f"_{c}") - reach, F.col(f"_{c}") + reach))
    strong = strong.select("*", reached("_ct", F.col("_len"), F.col("_s"), F.col("_s") + reach_days(m) * DAY_SECONDS))
    strong = strong.select(*cell, *[F.col(c).alias(f"a_{c}") for c in ["quake_id", "origin_ts", "magnitude", "lat", "lon"]])

    seeking = placed.select("quake_id", "origin_ts", "magnitude", "lat", "lon", "_s", "_x", "_y", "_z",
                            F.explode(F.sequence(F.col("_class"), F.lit(CLASSES[-1]))).alias("_class"))
    seeking = seeking.withColumn("_km", km[F.col("_class")]).select(
        "quake_id", "origin_ts", "magnitude", "lat", "lon", "_class",
        *[F.floor(F.col(f"_{c}") / F.col("_km")).alias(f"_c{c}") for c in "xyz"],
        F.floor(F.col("_s") / seconds[F.col("_class")]).alias("_ct"))

    late = (F.unix_micros("origin_ts") - F.unix_micros("a_origin_ts")) / F.lit(DAY_SECONDS * 1e6)
    follows = ((F.col("a_magnitude") > m) & (late > 0) & (late <= reach_days(F.col("a_magnitude")))
               & (surface_km("a_lat", "a_lon", "lat", "lon") <= reach_km(F.col("a_magnitude"))))
    pairs = seeking.join(strong, cell).where(follows)
    best = F.max(F.struct("a_magnitude", (-F.unix_micros("a_origin_ts")).alias("t"), (-F.col("a_quake_id")).alias("i")))
    main = pairs.groupBy("quake_id").agg((-best["i"]).alias("mainshock_id"))
    return quakes.select("quake_id", "origin_ts", "magnitude").join(main, "quake_id", "left").select(
        "quake_id", "origin_ts", "magnitude", F.col("mainshock_id").isNotNull().alias("is_aftershock"), "mainshock_id")
