"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

PRICE = DecimalType(18, 2)
STORED_VALUE = DecimalType(20, 1)
STORED_PCT = DecimalType(20, 5)

# One record of a message log: a quote topic dumped from the broker, or the
# same columns read from the broker itself.
MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("part_no", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_key", StringType()),
    StructField("msg_value", StringType()),
    StructField("published_at", TimestampType()),
])

QUOTE = StructType([
    StructField("TICK", StringType()),
    StructField("PRICE", PRICE),
    StructField("TS", DateType()),
])
ENVELOPE = StructType([StructField("tickers", ArrayType(QUOTE))])

INVESTORS = StructType([
    StructField("investor_id", StringType()),
    StructField("name", StringType()),
    StructField("city", StringType()),
])
PORTFOLIOS = StructType([
    StructField("portfolio_id", StringType()),
    StructField("name", StringType()),
    StructField("cumulative", BooleanType()),
])
INVESTOR_PORTFOLIOS = StructType([
    StructField("investor_id", StringType()),
    StructField("portfolio_id", StringType()),
])
HOLDINGS = StructType([
    StructField("investor_id", StringType()),
    StructField("portfolio_id", StringType()),
    StructField("ticker", StringType()),
    StructField("quantity", IntegerType()),
])
VALUATION_HISTORY = StructType([
    StructField("investor_id", StringType()),
    StructField("portfolio_id", StringType()),
    StructField("trade_date", DateType()),
    StructField("total_value", STORED_VALUE),
    StructField("daily_change", STORED_VALUE),
    StructField("percentage_change", STORED_PCT),
])
# The stored history with the revision of the valuation each row came from.
VALUATION_HISTORY_REVISED = StructType(VALUATION_HISTORY.fields + [StructField("revision", LongType())])
# A published valuation: unrounded values plus a revision that grows when a late
# day changes the previous-day baseline of a day already published.
VALUATION_MESSAGE = StructType([
    StructField("investor_id", StringType()),
    StructField("portfolio_id", StringType()),
    StructField("trade_date", DateType()),
    StructField("total_value", DoubleType()),
    StructField("daily_change", DoubleType()),
    StructField("percentage_change", DoubleType()),
    StructField("total_exact", StringType()),
    StructField("change_exact", StringType()),
    StructField("revision", LongType()),
])

MARKET_HOLIDAYS = StructType([
    StructField("holiday", DateType()),
    StructField("name", StringType()),
])
TRADE_TICKS = StructType([
    StructField("tick_id", LongType()),
    StructField("traded_at", TimestampType()),
    StructField("line", StringType()),
])
DAILY_BARS = StructType([
    StructField("trade_date", DateType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
    StructField("ticker", StringType()),
])
# A daily bar that later trades can still change: it keeps which trades opened and closed it.
OPEN_BARS = StructType([
    StructField("ticker", StringType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("volume", LongType()),
    StructField("first_at", TimestampType()),
    StructField("first_id", LongType()),
    StructField("last_at", TimestampType()),
    StructField("last_id", LongType()),
    StructField("trade_date", DateType()),
])
# Bursts of trading, cut at midnight.
DAY_BURSTS = StructType([
    StructField("ticker", StringType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("n_trades", LongType()),
    StructField("volume", LongType()),
    StructField("low", DoubleType()),
    StructField("high", DoubleType()),
    StructField("trade_date", DateType()),
])
QUAKE_EVENTS = StructType([
    StructField("quake_id", LongType()),
    StructField("origin_time", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("depth_km", DoubleType()),
    StructField("magnitude", DoubleType()),
    StructField("agency", StringType()),
])
FUND_NAVS = StructType([
    StructField("fund_code", StringType()),
    StructField("nav_date", StringType()),
    StructField("nav", DoubleType()),
    StructField("daily_change", DoubleType()),
    StructField("pct_change", DoubleType()),
])
FLIGHT_LEGS = StructType([
    StructField("leg_id", LongType()),
    StructField("fl_date", StringType()),
    StructField("tail_num", StringType()),
    StructField("carrier", StringType()),
    StructField("origin", StringType()),
    StructField("dest", StringType()),
    StructField("flight_num", StringType()),
    StructField("crs_dep_time", StringType()),
    StructField("dep_delay", StringType()),
    StructField("arr_delay", StringType()),
])
NUMBER_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line_text", StringType()),
])

TABLES = {
    "feed_messages": MESSAGES,
    "investors": INVESTORS,
    "portfolios": PORTFOLIOS,
    "investor_portfolios": INVESTOR_PORTFOLIOS,
    "holdings": HOLDINGS,
    "market_holidays": MARKET_HOLIDAYS,
    "trade_ticks": TRADE_TICKS,
    "daily_bars": DAILY_BARS,
    "quake_events": QUAKE_EVENTS,
    "fund_navs": FUND_NAVS,
    "flight_legs": FLIGHT_LEGS,
    "number_lines": NUMBER_LINES,
}
