"""Portfolio jobs: valuation from the quote feed and holdings, and statistics and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.joins import portfolios_of
from quotelake.plans import feed, funds, performance, portfolio, restatements
from quotelake.session import ensure_checkpoint_dir, fresh_dir
from quotelake.sinks.reports import write_report
from quotelake.sinks.tables import write_routed
from quotelake.functions.messages import encode_json
from quotelake.functions.text import key_partition, route_name
from quotelake.sinks.topics import to_topic_rows, write_topic
from quotelake.sources.files import read_table
from quotelake.streaming.valuation_streams import publish_valuations

SERIES = portfolio.SERIES


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "holdings")


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total, change and percentage change of every portfolio, at the stored precision."""
    return portfolio.valuation(*_inputs(spark, data_dir))


def portfolio_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change against the previous day's value, as unrounded doubles."""
    return portfolio.daily_return(*_inputs(spark, data_dir))


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holding's value on each complete day, before summing into the portfolio total."""
    return portfolio.portfolio_positions(*_inputs(spark, data_dir))


def portfolio_change_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest change and percentage change over each portfolio's history."""
    return portfolio.change_extremes(portfolio_valuation(spark, data_dir))


def portfolio_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same extremes per calendar year, years ascending."""
    out = portfolio.change_extremes(portfolio_valuation(spark, data_dir), by_year=True)
    return out.orderBy(*SERIES, "year")


def portfolio_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each portfolio's stored total value."""
    return portfolio.value_mean_std(portfolio_valuation(spark, data_dir))


def portfolio_yearly_mean_std(spark: SparkSession, data_dir: str, lo: int = 2000, hi: int = 2002) -> DataFrame:
    """Mean and sample standard deviation per year from ``lo`` to ``hi``, years ascending."""
    out = portfolio.value_mean_std(portfolio_valuation(spark, data_dir), lo, hi, by_year=True)
    return out.orderBy(*SERIES, "year")


def portfolio_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored total value per portfolio and month, newest month first."""
    return portfolio.monthly_avg(portfolio_valuation(spark, data_dir)).orderBy(*SERIES, F.col("month").desc())


def _report(spark: SparkSession, data_dir: str, investor: str | None, out_path: str | None, name: str) -> DataFrame:
    investors = read_table(spark, data_dir, "investors")
    portfolios = read_table(spark, data_dir, "portfolios")
    bridge = read_table(spark, data_dir, "investor_portfolios")
    pairs = portfolios_of(investors, bridge, portfolios, investor)
    messages, holdings = _inputs(spark, data_dir)
    valuations = portfolio.valuation(messages, holdings.join(pairs.select(*SERIES), SERIES, "left_semi"))
    # The rows feed both the text reports and the returned table: checkpoint them once in the shared folder.
    ensure_checkpoint_dir(spark)
    rows = portfolio.report_rows(valuations, pairs).checkpoint()
    write_report(rows, out_path or fresh_dir(spark, name) + "/reports")
    return rows


def investor_portfolio_report(spark: SparkSession, data_dir: str, investor: str = "Inv3",
                              out_path: str | None = None) -> DataFrame:
    """Five-section report for every portfolio of one investor, also written as one text report per portfolio."""
    return _report(spark, data_dir, investor, out_path, "investor_portfolio_report")


def all_investors_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The same report for every valid investor and portfolio pair in one job."""
    return _report(spark, data_dir, None, out_path, "all_investors_report")


def unquoted_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings whose ticker no feed ever quotes, so they add nothing to any value."""
    messages, holdings = _inputs(spark, data_dir)
    quoted = feed.quoted_tickers(messages)
    return holdings.join(quoted, "ticker", "left_anti").select("investor_id", "portfolio_id", "ticker", "quantity")


def valuation_topic_publish(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish every daily valuation as an unkeyed message on the valuation topic; return the messages read back."""
    v = portfolio.valuation_exact(*_inputs(spark, data_dir))
    msgs = v.select(*portfolio.KEY, F.col("total_exact").cast("double").alias("total_value"),
                    F.col("change_exact").cast("double").alias("daily_change"),
                    (F.try_divide(F.col("change_exact").cast("double"), F.col("total_exact").cast("double"))
                     * F.lit(100.0)).alias("percentage_change"),
                    F.col("total_exact").cast("string").alias("total_exact"),
                    F.col("change_exact").cast("string").alias("change_exact"), F.lit(1).cast("bigint").alias("revision"))
    out = out_path or fresh_dir(spark, "valuation_topic_publish")
    write_topic(publish_valuations(msgs), path=out, stream=False)
    return spark.read.parquet(out)


def valuation_topic_by_investor(spark: SparkSession, data_dir: str, partitions: int = 2,
                                out_path: str | None = None) -> DataFrame:
    """Publish daily valuations keyed by investor id, the partition taken from the key.

    The partition is the integer after the id's three-character prefix (``Inv7`` gives 7)
    modulo ``partitions``, so one investor's valuations always share a partition and stay
    in order. Returns the messages read back.
    """
    v = portfolio.valuation_unrounded(*_inputs(spark, data_dir))
    body = F.struct(*[F.col(c) for c in v.columns])
    rows = to_topic_rows(v, "portfolios", encode_json(body), key=F.col("investor_id"),
                         partition=key_partition("investor_id", partitions))
    out = out_path or fresh_dir(spark, "valuation_topic_by_investor")
    write_topic(rows, path=out, stream=False)
    return spark.read.parquet(out)


def valuation_history_routed(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the daily valuations routed to one folder per investor and portfolio; return them read back."""
    out = out_path or fresh_dir(spark, "valuation_history_routed")
    valued = portfolio_valuation(spark, data_dir)
    write_routed(valued, out, SERIES, mode="overwrite")
    return spark.read.schema(valued.schema).parquet(out).select(*portfolio.KEY, "total_value", "daily_change", "percentage_change")


def report_text(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every portfolio's text report and return its lines, each with its report's name (``Inv1_P11``)."""
    out = out_path or fresh_dir(spark, "report_text") + "/reports"
    all_investors_report(spark, data_dir, out)
    lines = spark.read.schema("value string, investor_id string, portfolio_id string").text(out)
    return lines.select("investor_id", "portfolio_id", route_name("investor_id", "portfolio_id").alias("report"),
                        F.col("value").alias("line"))


def valuation_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations whose published daily change was corrected once quotes for an earlier day arrived."""
    return restatements.restatements(restatements.known_totals(*_inputs(spark, data_dir)))


def portfolio_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's worst fall from a peak, with the days of peak, trough and recovery."""
    return performance.drawdown(portfolio_valuation(spark, data_dir))


def portfolio_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every holding added to or took from its portfolio's value each day."""
    messages, holdings = _inputs(spark, data_dir)
    return performance.quote_change_attribution(feed.complete_day_quotes(messages), holdings)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str, history: int = 250) -> DataFrame:
    """The daily return that recent history undercuts about one day in twenty, and the days that fell below it."""
    returns = portfolio.daily_return(*_inputs(spark, data_dir))
    day_no = F.row_number().over(Window.partitionBy(*SERIES).orderBy("trade_date"))
    later = returns.withColumn("_day_no", day_no).where((F.col("_day_no") > 1) & F.col("return_pct").isNotNull())
    return performance.value_at_risk(later, history)


def portfolio_fund_comparison(spark: SparkSession, data_dir: str, fund_code: str | None = None) -> DataFrame:
    """Each portfolio's growth beside a fund's, by default the fund priced on most days of the valuations."""
    # The valuations choose the fund and are compared with it: value the feed once, into the shared folder.
    ensure_checkpoint_dir(spark)
    valuations = portfolio_valuation(spark, data_dir).checkpoint()
    prices = performance.fund_prices(funds.accepted(funds.parse_navs(read_table(spark, data_dir, "fund_navs"))))
    code = fund_code if fund_code is not None else performance.most_priced_fund(prices, valuations.select("trade_date"))
    return performance.fund_comparison(valuations, prices, code)
