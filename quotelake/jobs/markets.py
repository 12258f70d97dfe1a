"""Jobs over market and event data: stock bars, trade ticks, fund prices, flights, earthquakes and number files.

Jobs whose input can hold unusable rows write those rows to a quarantine table in the
same pass that keeps the good ones: the parsed rows are written once, split by outcome,
and the accepted part is read back. That cuts the lineage, so later steps never reparse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.operators.aggregates import count_primes_below as primes_below
from quotelake.operators.aggregates import summarize
from quotelake.operators.filters import in_box, in_years, matching, project
from quotelake.operators.topk import ordered
from quotelake.plans.aftershocks import find_aftershocks
from quotelake.plans import flights, funds, numbers, quakes, stocks, ticks
from quotelake.session import fresh_dir
from quotelake.sinks.files import write_delimited
from quotelake.sources.files import read_delimited, read_table


def split_by_outcome(spark: SparkSession, parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows once, partitioned by whether ``reject_reason`` is set; return (accepted, rejected) read back."""
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    parsed.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    both = spark.read.schema(StructType([*parsed.schema.fields, StructField("outcome", StringType())])).parquet(path)
    keep = [c for c in parsed.columns]
    return (both.where(F.col("outcome") == "accepted").select(*keep),
            both.where(F.col("outcome") == "rejected").select(*keep))


# Flights -------------------------------------------------------------------------------------

def _all_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg, also those whose delays cannot be read (NULL then)."""
    return flights.parse_legs(read_table(spark, data_dir, "flight_legs")).select(*flights.LEG_COLUMNS)


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.accepted(flights.parse_legs(read_table(spark, data_dir, "flight_legs")))


def flights_parse(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed legs with integer delays; legs with unreadable delays go to ``<out>/outcome=rejected``."""
    parsed = flights.parse_legs(read_table(spark, data_dir, "flight_legs"))
    good, _ = split_by_outcome(spark, parsed, out_path or fresh_dir(spark, "flights_parse"))
    return good.select(*flights.LEG_COLUMNS)


def flights_with_total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted leg with its departure plus arrival delay as a derived column."""
    legs = _legs(spark, data_dir)
    return project(legs, *legs.columns, total_delay=F.col("dep_delay").cast("bigint") + F.col("arr_delay"))


def flights_on_route(spark: SparkSession, data_dir: str, origin: str = "JFK", dest: str = "LAX") -> DataFrame:
    """Every accepted leg flying ``origin`` to ``dest`` (exact, case-sensitive codes)."""
    return matching(_legs(spark, data_dir), origin=origin, dest=dest)


def flights_worst_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier, id and total delay of the single leg with the largest departure plus arrival delay."""
    return flights.worst_delay(_legs(spark, data_dir))


def flights_carrier_total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier whose legs add up to the largest total delay."""
    return flights.carrier_total_delay(_legs(spark, data_dir))


def flights_carrier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs and summed delay per carrier."""
    return flights.carrier_totals(_legs(spark, data_dir))


def flights_origin_delay(spark: SparkSession, data_dir: str, origin: str = "JFK") -> DataFrame:
    """Number of legs leaving ``origin`` and their mean departure delay."""
    return flights.origin_delay(_all_legs(spark, data_dir), origin)


def flights_daily_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed departure plus arrival delay of all legs per flight date."""
    return flights.daily_delay(_legs(spark, data_dir))


def flights_carrier_delay(spark: SparkSession, data_dir: str, carrier: str = "AA") -> DataFrame:
    """Number of legs of ``carrier`` and their mean total delay."""
    return flights.carrier_delay(_legs(spark, data_dir), carrier)


def flights_route_daily_count(spark: SparkSession, data_dir: str, origin: str = "JFK", dest: str = "LAX") -> DataFrame:
    """Legs per day on the ``origin`` to ``dest`` route."""
    return flights.route_daily_count(_all_legs(spark, data_dir), origin, dest)


# Funds ---------------------------------------------------------------------------------------

def _navs(spark: SparkSession, data_dir: str) -> DataFrame:
    return funds.accepted(funds.parse_navs(read_table(spark, data_dir, "fund_navs")))


def fund_parse(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fund prices with real dates; rows whose date does not parse go to ``<out>/outcome=rejected``."""
    parsed = funds.parse_navs(read_table(spark, data_dir, "fund_navs"))
    good, _ = split_by_outcome(spark, parsed, out_path or fresh_dir(spark, "fund_parse"))
    return funds.accepted(good)


def fund_change_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest supplied daily and percentage change of each fund."""
    return funds.change_extremes(_navs(spark, data_dir))


def fund_nav_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each fund's NAV."""
    return funds.nav_mean_std(_navs(spark, data_dir))


def fund_nav_std_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Population standard deviation of each fund's NAV within ``year``."""
    return funds.nav_std_year(_navs(spark, data_dir), year)


def fund_monthly_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NAV per fund and ``yyyy-MM``, newest month first."""
    return funds.monthly_nav(_navs(spark, data_dir), "year_month").orderBy("fund_code", F.col("month").desc())


def fund_month_of_year_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NAV per fund and month of the year over all years, December first."""
    return funds.monthly_nav(_navs(spark, data_dir), "month_of_year").orderBy("fund_code", F.col("month").desc())


# Earthquakes ---------------------------------------------------------------------------------

def _quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quakes.readable(quakes.parse_quakes(read_table(spark, data_dir, "quake_events")))


def quakes_parse(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Reports with a real timestamp, each quake once; unparsable times go to ``<out>/outcome=rejected``."""
    parsed = quakes.parse_quakes(read_table(spark, data_dir, "quake_events"))
    good, _ = split_by_outcome(spark, parsed, out_path or fresh_dir(spark, "quakes_parse"))
    return quakes.accepted(good)


def quakes_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed quake inside the default search box, edges included."""
    return quakes.once(in_box(_quakes(spark, data_dir), "lat", "lon", quakes.ATHENS_BOX))


def quakes_magnitude_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest and mean magnitude over all parsed quakes with a magnitude."""
    return summarize(quakes.once(_quakes(spark, data_dir).where(F.col("magnitude").isNotNull())), "magnitude")


def quakes_strongest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest quakes with their time and date."""
    return quakes.strongest(_quakes(spark, data_dir), k)


def quakes_monthly_count(spark: SparkSession, data_dir: str, since: int = 2010) -> DataFrame:
    """Quakes per ``yyyy-MM`` from year ``since`` on, months ascending."""
    return quakes.monthly_count(_quakes(spark, data_dir), since).orderBy("month")


def quakes_yearly_count(spark: SparkSession, data_dir: str, since: int = 2000) -> DataFrame:
    """Quakes and largest magnitude per year from ``since`` on, years ascending."""
    return quakes.yearly_count(_quakes(spark, data_dir), since).orderBy("year")


def quakes_yearly_stats(spark: SparkSession, data_dir: str, lo: int = 2010, hi: int = 2020) -> DataFrame:
    """Smallest, largest and mean magnitude per year in ``[lo, hi]``, years ascending."""
    return quakes.yearly_stats(_quakes(spark, data_dir), lo, hi).orderBy("year")


def quakes_strongest_in_box(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` strongest quakes inside the default search box, as whole rows."""
    return quakes.strongest_in_box(_quakes(spark, data_dir), quakes.ATHENS_BOX, k)


def quakes_year_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quake counts with one row per year and one column per month."""
    return quakes.year_month_pivot(_quakes(spark, data_dir)).orderBy("year")


def quakes_aftershocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quake with a magnitude, and the strongest quake it is an aftershock of, if any."""
    return find_aftershocks(quakes.once(_quakes(spark, data_dir).where(F.col("magnitude").isNotNull())))


# Stock bars ----------------------------------------------------------------------------------

def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def stocks_bars_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Bars read with the declared schema, one per ticker and day; unusable rows go to ``<out>/outcome=rejected``."""
    loaded = stocks.load_bars(_bars(spark, data_dir))
    good, _ = split_by_outcome(spark, loaded, out_path or fresh_dir(spark, "stocks_bars_load"))
    return good.select(*stocks.BAR_COLUMNS)


def stocks_bars_in_year(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Every bar dated in ``year``, one per ticker and day; the date range reaches the scan."""
    return stocks.unique_bars(in_years(_bars(spark, data_dir), "trade_date", year, year)).select(*stocks.BAR_COLUMNS)


def stocks_peak_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's day or days of largest volume, ties kept."""
    return stocks.peak_volume_days(_bars(spark, data_dir))


def stocks_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume per month of the year, months ascending."""
    return stocks.volume_by_month(_bars(spark, data_dir)).orderBy("month")


def stocks_volume_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume per ticker, tickers ascending."""
    return ordered(stocks.volume_by_ticker(_bars(spark, data_dir)), "ticker")


def stocks_widest_spread_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's day or days of largest high-low spread, ties kept."""
    return stocks.widest_spread_days(_bars(spark, data_dir))


def stocks_avg_close(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Mean close per ticker within ``year``."""
    return stocks.avg_close(_bars(spark, data_dir), year)


def stocks_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers of the daily bars."""
    return stocks.tickers(_bars(spark, data_dir))


def stocks_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each ticker moves with the market, and how much of its movement the market explains."""
    bars = stocks.load_bars(_bars(spark, data_dir)).where(F.col("reject_reason").isNull())
    return stocks.market_beta(stocks.daily_returns(bars))


# Trade ticks ---------------------------------------------------------------------------------

def ticks_decode(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed trades; lines without a usable symbol or price go to ``<out>/outcome=rejected`` with id and line."""
    parsed = ticks.parse_unique_ticks(read_table(spark, data_dir, "trade_ticks"))
    good, _ = split_by_outcome(spark, parsed, out_path or fresh_dir(spark, "ticks_decode"))
    return good.select(*ticks.TICK_COLUMNS)


def ticks_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and mean price and the spread in percent per ticker."""
    return ticks.price_stats_from_lines(read_table(spark, data_dir, "trade_ticks"))


# Number files --------------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_lines")


def numbers_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every number file, with its value."""
    return numbers.tokens(_lines(spark, data_dir))


def numbers_file_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest integer per delimited file and overall."""
    return numbers.file_min_max(_lines(spark, data_dir))


def numbers_high_low_10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` lowest and ``k`` highest integers of the whitespace-separated integer files."""
    return numbers.high_low_10(_lines(spark, data_dir), k)


def numbers_nearest_zero(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` decimals closest to zero, with their signs."""
    return numbers.nearest_zero(_lines(spark, data_dir), k)


def numbers_prime_counts(spark: SparkSession, data_dir: str, kind: str = "delimited") -> DataFrame:
    """Integer tokens and primes among them per number file."""
    return numbers.prime_counts(_lines(spark, data_dir), kind)


def count_primes_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of primes below each upper limit of the table of limits."""
    limits = read_table(spark, data_dir, "number_limits").select("limit_id", "upper_limit")
    return primes_below(limits)


def numbers_export_delimited(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             files: int = 4) -> DataFrame:
    """Write the delimited files' integers as ``files`` comma-terminated files and read them back."""
    path = out_path or fresh_dir(spark, "numbers_export_delimited")
    write_delimited(numbers.integers(_lines(spark, data_dir), "delimited"), path, files=files)
    back = read_delimited(spark, path)
    part = F.regexp_extract(F.col("file_path"), r"part-(\d+)", 1).cast("int") + 1
    return back.select("value", part.cast("int").alias("file_no"))
