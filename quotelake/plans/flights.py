"""On-time flight records: typed legs and delay statistics.

Delays arrive as text. Surrounding white space is removed and the rest read as signed
integer minutes (negative is early); empty or missing text is 0, also in means. A leg
whose delay text is neither empty nor an integer is rejected. Carrier and airport codes
compare as exact text, and the flight date is used as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import int_or_zero
from quotelake.operators.aggregates import arg_max, totals
from quotelake.operators.filters import matching
from quotelake.operators.topk import top_k

LEG_COLUMNS = ["leg_id", "fl_date", "carrier", "origin", "dest", "dep_delay", "arr_delay"]
# Field positions of an on-time record in its text form.
POSITIONS = {0: ("leg_id", "bigint"), 1: ("fl_date", "string"), 2: ("tail_num", "string"),
             3: ("carrier", "string"), 4: ("origin", "string"), 5: ("dest", "string"),
             6: ("flight_num", "string"), 7: ("crs_dep_time", "string"), 8: ("dep_delay", "string"),
             9: ("arr_delay", "string")}


def parse_legs(records: DataFrame) -> DataFrame:
    """Legs with integer delays and a ``reject_reason`` (NULL when accepted); a repeated leg counts once."""
    # Rows repeating a leg are exact copies, so a distinct over the used columns keeps one
    # per leg as a hash aggregation that combines copies before the shuffle.
    legs = records.select("leg_id", "fl_date", "carrier", "origin", "dest", "dep_delay", "arr_delay").distinct()
    dep, dep_ok = int_or_zero("dep_delay")
    arr, arr_ok = int_or_zero("arr_delay")
    reason = F.when(~dep_ok, F.lit("bad_dep_delay")).when(~arr_ok, F.lit("bad_arr_delay"))
    return legs.select("leg_id", "fl_date", "carrier", "origin", "dest", dep.alias("dep_delay"),
                       arr.alias("arr_delay"), F.col("dep_delay").alias("dep_delay_text"),
                       F.col("arr_delay").alias("arr_delay_text"), reason.alias("reject_reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*LEG_COLUMNS)


def _total() -> F.Column:
    return (F.col("dep_delay").cast("bigint") + F.col("arr_delay").cast("bigint"))


def worst_delay(legs: DataFrame) -> DataFrame:
    """The single leg with the largest departure plus arrival delay, ties to the smaller leg id."""
    with_total = legs.select("carrier", "leg_id", _total().alias("total_delay"))
    return arg_max(with_total, "carrier", "total_delay", "leg_id").select("carrier", "leg_id", "total_delay")


def carrier_total_delay(legs: DataFrame) -> DataFrame:
    """The carrier with the largest summed delay, ties to the carrier text ascending."""
    sums = legs.groupBy("carrier").agg(F.sum(_total()).alias("total_delay"))
    return top_k(sums, 1, [F.col("total_delay").desc(), F.col("carrier").asc()], place=None)


def carrier_totals(legs: DataFrame) -> DataFrame:
    """Number of legs and summed departure plus arrival delay of every carrier."""
    out = totals(legs, ["carrier"], _total())
    return out.select("carrier", F.col("n").alias("n_flights"), F.col("total").cast("bigint").alias("total_delay"))


def origin_delay(legs: DataFrame, origin: str = "JFK") -> DataFrame:
    """Number of legs leaving ``origin`` and their mean departure delay (NULL with no legs)."""
    return matching(legs, origin=origin).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(F.col("dep_delay").cast("double")).alias("avg_dep_delay")
    ).select(F.lit(origin).alias("origin"), "n_flights", "avg_dep_delay")


def daily_delay(legs: DataFrame) -> DataFrame:
    """Summed departure plus arrival delay per flight date; early legs subtract."""
    return legs.groupBy("fl_date").agg(F.sum(_total()).alias("total_delay"))


def carrier_delay(legs: DataFrame, carrier: str = "AA") -> DataFrame:
    """Number of legs of ``carrier`` and their mean total delay (NULL with no legs)."""
    return matching(legs, carrier=carrier).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(_total().cast("double")).alias("avg_total_delay")
    ).select(F.lit(carrier).alias("carrier"), "n_flights", "avg_total_delay")


def route_daily_count(legs: DataFrame, origin: str = "JFK", dest: str = "LAX") -> DataFrame:
    """Legs per day on one route, cancelled legs included; days without legs are absent."""
    return matching(legs, origin=origin, dest=dest).groupBy("fl_date").agg(F.count(F.lit(1)).alias("n_flights"))
