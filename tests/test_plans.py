"""Physical plan checks: filters reach the scan, top-k stays bounded, Python runs only where it must."""

from quotelake.jobs import feed as feed_jobs
from quotelake.jobs import markets, portfolio
from quotelake.plans import stocks
from quotelake.sources.files import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filters_are_pushed_to_the_scan(spark, root):
    p = plan(stocks.avg_close(read_table(spark, f"{root}/sf0.01", "daily_bars"), 2016))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2016-01-01)" in p


def test_scans_read_only_the_columns_they_need(spark, root):
    p = plan(markets.stocks_volume_by_month(spark, f"{root}/sf0.01"))
    assert "ReadSchema: struct<trade_date:date,volume:bigint,ticker:string>" in p


def test_top_k_is_a_bounded_take(spark, root):
    assert "TakeOrderedAndProject" in plan(markets.quakes_strongest(spark, f"{root}/sf0.01"))


def test_group_maximum_limits_rows_before_the_shuffle(spark, root):
    df = markets.stocks_peak_volume_days(spark, f"{root}/sf0.01")
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_batch_valuation_runs_without_python(spark, root):
    for df in (portfolio.portfolio_valuation(spark, f"{root}/sf0.01"), feed_jobs.feed_day_alignment(spark, f"{root}/sf0.01"),
               markets.ticks_price_stats(spark, f"{root}/sf0.01")):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_feed_json_is_decoded_once_per_record(spark, root):
    from quotelake.plans import feed
    messages = read_table(spark, f"{root}/sf0.01", "feed_messages")
    for df in (portfolio.portfolio_valuation(spark, f"{root}/sf0.01"), feed_jobs.feed_day_alignment(spark, f"{root}/sf0.01"),
               feed_jobs.feed_exchange_gaps(spark, f"{root}/sf0.01"), feed.quarantine(messages)):
        assert plan(df).count("from_json(") == 1


def test_tick_lines_are_parsed_once(spark, root):
    p = plan(markets.ticks_price_stats(spark, f"{root}/sf0.01"))
    assert p.count("parseJson(") == 1


def test_holdings_join_is_a_checked_broadcast(spark, root):
    df = portfolio.portfolio_valuation(spark, f"{root}/sf0.01")
    assert "BroadcastHashJoin" in plan(df)


def test_the_search_box_reaches_the_scan_of_earthquakes(spark, root):
    assert "GreaterThanOrEqual(lat,37.5)" in plan(markets.quakes_strongest_in_box(spark, f"{root}/sf0.01"))
