"""Raw trade ticks: JSON lines to typed trades, and price statistics per ticker.

A line is accepted when it is a JSON object whose ``TICK`` is a string and whose
``PRICE`` is a JSON number or a string holding a decimal number (white space around it
ignored). ``QTY`` is kept when it is a JSON integer. Parsing uses Spark's VARIANT type,
which keeps each value's JSON type, so a quoted price and a numeric one are told apart
without any Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import is_number_text, round_half_up, spread_pct
from quotelake.functions.text import strip_ws

TICK_COLUMNS = ["tick_id", "traded_at", "ticker", "price", "qty"]
# Type names of JSON numbers as Spark's VARIANT reports them (DECIMAL carries its precision).
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)\b"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _type_of(v: F.Column, path: str) -> F.Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_ticks(raw: DataFrame) -> DataFrame:
    """Trades with ``ticker``, ``price`` (double) and ``qty``, and a ``reject_reason`` (NULL when accepted).

    The line is parsed once; every later step reads the extracted columns.
    """
    # Read as a list of one, so that a line with anything behind its object is no JSON.
    listed = raw.select("tick_id", "traded_at", "line", F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))).alias("_l"))
    parsed = listed.select("tick_id", "traded_at", "line", F.when(
        F.try_variant_get("_l", "$[1]", "variant").isNull(), F.try_variant_get("_l", "$[0]", "variant")).alias("_v"))
    parts = parsed.select(
        "tick_id", "traded_at", "line",
        F.col("_v").isNotNull().alias("_json"),
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_object"),
        F.coalesce(_type_of(F.col("_v"), "$.TICK") == "STRING", F.lit(False)).alias("_tick_ok"),
        _type_of(F.col("_v"), "$.PRICE").alias("_price_t"),
        _type_of(F.col("_v"), "$.QTY").alias("_qty_t"),
        F.try_variant_get("_v", "$.TICK", "string").alias("ticker"),
        F.try_variant_get("_v", "$.PRICE", "double").alias("_price_num"),
        strip_ws(F.try_variant_get("_v", "$.PRICE", "string")).alias("_price_text"),
        F.try_variant_get("_v", "$.QTY", "bigint").alias("_qty_num"))
    price = (F.when(F.coalesce(F.col("_price_t").rlike(_NUMERIC), F.lit(False)), F.col("_price_num"))
             .when((F.col("_price_t") == "STRING") & is_number_text("_price_text"), F.col("_price_text").try_cast("double")))
    reason = (F.when(~F.col("_json"), F.lit("not_json"))
              .when(~F.col("_object"), F.lit("not_object"))
              .when(~F.col("_tick_ok"), F.lit("no_ticker"))
              .when(price.isNull(), F.lit("no_price")))
    qty = F.when(F.coalesce(F.col("_qty_t").rlike(_INTEGRAL), F.lit(False)), F.col("_qty_num"))
    return parts.select("tick_id", "traded_at", "ticker", price.alias("price"), qty.alias("qty"), "line",
                        reason.alias("reject_reason"))


def pick(raw: DataFrame, wanted: F.Column, columns: list[str]) -> DataFrame:
    """Columns of the parsed lines for which ``wanted`` holds, repeats included.

    They come out of a generator, not a filter, which the optimizer would push beneath the
    parsing and so parse every line again.
    """
    row = F.when(wanted, F.array(F.struct(*columns)))
    return parse_ticks(raw).select(F.explode(row).alias("t")).select("t.*")


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted trades, each tick id once (copies of a tick are identical rows).

    Meant for parsed rows that have been stored: on stored columns the rejection filter
    is cheap. ``price_stats_from_lines`` shows the in-memory path.
    """
    return parsed.where(F.col("reject_reason").isNull()).select(*TICK_COLUMNS).distinct()


def _stats(ticks: DataFrame) -> DataFrame:
    agg = ticks.groupBy("ticker").agg(F.max("price").alias("mx"), F.min("price").alias("mn"),
                                      F.avg("price").alias("mean"), F.count("price").alias("_n"))
    return agg.where(F.col("_n") > 0).select(
        "ticker", round_half_up("mx", 2).alias("max_price"), round_half_up("mn", 2).alias("min_price"),
        round_half_up("mean", 2).alias("avg_price"), round_half_up(spread_pct("mx", "mn", "mean"), 2).alias("spread_pct"))


def price_stats(ticks: DataFrame) -> DataFrame:
    """Highest, lowest and mean price per ticker and the spread as a percentage of the mean, rounded to 2 places.

    The aggregation combines per task before the shuffle, so a ticker that carries a large
    share of all trades still sends one partial row per task.
    """
    return _stats(ticks)


def price_stats_from_lines(raw: DataFrame) -> DataFrame:
    """``price_stats`` straight from raw tick lines in one pass over them.

    Lines are parsed first and copies of a tick collapsed on the small typed columns, so
    the shuffle never carries the raw text. Rejected lines keep a NULL ticker and price
    instead of being filtered out: no filter is pushed beneath the parse to repeat it,
    and their empty group is dropped after the aggregation.
    """
    parsed = parse_ticks(raw)
    ok = F.col("reject_reason").isNull()
    one = parsed.select("tick_id", F.when(ok, F.col("ticker")).alias("ticker"),
                        F.when(ok, F.col("price")).alias("price")).distinct()
    return _stats(one.select("ticker", "price"))


def parse_unique_ticks(raw: DataFrame) -> DataFrame:
    """``parse_ticks`` with copies of a tick collapsed; only rejected rows keep their raw line."""
    parsed = parse_ticks(raw)
    line = F.when(F.col("reject_reason").isNotNull(), F.col("line"))
    return parsed.select(*TICK_COLUMNS, line.alias("line"), "reject_reason").distinct()
