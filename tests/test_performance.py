"""Small made-up portfolios for falls from a peak, restated changes, attribution, losses and fund prices."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from quotelake.operators.joins import as_of
from quotelake.plans import performance
from quotelake.plans.aftershocks import find_aftershocks, reach_days, reach_km, surface_km
from quotelake.plans.feed import complete_day_quotes
from quotelake.plans.portfolio import portfolio_positions
from quotelake.schemas import HOLDINGS, MESSAGES

DAY = dt.date(2000, 1, 3)
VALUES = "investor_id string, portfolio_id string, trade_date date, total_value decimal(20,1)"


def day(n):
    return DAY + dt.timedelta(days=n)


def valued(spark, values, portfolio="P11"):
    return spark.createDataFrame([("Inv1", portfolio, day(i), Decimal(str(v))) for i, v in enumerate(values)], VALUES)


@pytest.mark.parametrize("values, expected", [
    ([100, 50, 100, 200, 100, 150], (50.0, 0, 100, 1, 50, 2)),      # two equal falls: the first counts
    ([100, 90, 100, 80, 60, 99], (40.0, 2, 100, 4, 60, None)),      # the peak is touched again before the trough
    ([10, 10, 11, 12], (0.0, None, None, None, None, None)),        # never falls
    ([0, 0], (0.0, None, None, None, None, None)),                  # no peak above 0
    ([5, 0, 7], (100.0, 0, 5, 1, 0, 2)),                            # loses everything, then recovers
    ([3, 2, 9, 6, 9], (100 / 3, 0, 3, 1, 2, 2)),                    # equal thirds in different amounts
])
def test_drawdown_of_one_portfolio(spark, values, expected):
    row = performance.drawdown(valued(spark, values)).collect()[0]
    pct, peak_day, peak, trough_day, trough, recovered = expected
    assert row.max_drawdown_pct == pytest.approx(pct)
    assert row.peak_date == (None if peak_day is None else day(peak_day)) and row.peak_value == peak
    assert row.trough_date == (None if trough_day is None else day(trough_day)) and row.trough_value == trough
    assert row.recovery_date == (None if recovered is None else day(recovered))


def test_falls_that_differ_far_behind_the_point_are_told_apart(spark):
    """The second fall is larger by less than a double can tell."""
    big = 10**17
    row = performance.drawdown(valued(spark, [big, big - 3, big + 1, big - 2 - 1])).collect()[0]
    assert row.trough_date == day(3)


def test_attribution_covers_holdings_that_appear_and_vanish(spark):
    """A made-up feed: B is quoted on the first day only, C on the second only."""
    def record(part, offset, n, prices):
        body = {"tickers": [{"TICK": t, "PRICE": p, "TS": day(n).isoformat()} for t, p in prices.items()]}
        return ("quotes.t", part, offset, day(n).isoformat(), json.dumps(body), dt.datetime(2000, 1, 3))

    messages = spark.createDataFrame([record(0, 0, 0, {"A": 1.0, "B": 2.0}), record(1, 0, 0, {"A": 1.5}),
                                      record(0, 1, 1, {"A": 2.0, "C": 4.0}), record(1, 1, 1, {"Z": 1.0})], MESSAGES)
    holdings = spark.createDataFrame([("I", "P", t, 10) for t in "ABC"], HOLDINGS)
    got = {(r.trade_date, r.ticker): (r.position_value, r.previous_value, r.contribution)
           for r in performance.change_attribution(portfolio_positions(messages, holdings)).collect()}
    d = Decimal
    assert got == {(day(0), "A"): (d(25), None, d(0)), (day(0), "B"): (d(20), None, d(0)),
                   (day(1), "A"): (d(20), d(25), d(-5)), (day(1), "B"): (None, d(20), d(-20)), (day(1), "C"): (d(40), None, d(40))}


def test_attribution_of_a_feed_shuffles_no_positions(spark):
    """Made-up feed of random gaps: the same rows as from the positions, which no exchange has moved."""
    rng = random.Random(8)
    rows = []
    for n in range(25):
        for part in (0, 1):
            body = {"tickers": [{"TICK": t, "PRICE": rng.randint(100, 999) / 100, "TS": day(n).isoformat()} for t in "ABCDE" if t == "E" or rng.random() < 0.4]}
            rows.append(("quotes.t", part, n, day(n).isoformat(), json.dumps(body), dt.datetime(2000, 1, 3)))
    messages = spark.createDataFrame(rows, MESSAGES)
    holdings = spark.createDataFrame([("I", p, t, rng.randint(1, 9)) for p in ("AB", "BCD", "D", "ACE") for t in p], HOLDINGS)
    found = performance.quote_change_attribution(complete_day_quotes(messages), holdings)
    expected = performance.change_attribution(portfolio_positions(messages, holdings))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above_the_join = plan[:plan.index("Join Inner")]
    assert "Repartition" not in above_the_join and "Aggregate" not in above_the_join


def test_as_of_carries_the_latest_row_forward_within_its_group(spark):
    left = spark.createDataFrame([("a", 1), ("a", 5), ("a", 5), ("b", 9), (None, 3)], "g string, t int")
    right = spark.createDataFrame([("a", 5, "five"), ("a", 2, "two"), ("b", 10, "ten"), (None, 3, "none")], "g string, at int, v string")
    got = sorted(((r.g or "", r.t, r.v) for r in as_of(left, right, ["g"], "t", "at").collect()), key=str)
    assert got == [("", 3, "none"), ("a", 1, None), ("a", 5, "five"), ("a", 5, "five"), ("b", 9, None)]


def test_a_portfolio_without_any_fund_price_has_no_growth(spark):
    prices = spark.createDataFrame([("F", day(9), 2.0)], "fund_code string, nav_date date, nav double")
    rows = performance.fund_comparison(valued(spark, [1, 2]), prices, "F").collect()
    assert [(r.fund_code, r.nav, r.portfolio_growth_pct) for r in rows] == [("F", None, None)] * 2
    none = prices.where("false")
    assert performance.most_priced_fund(none, valued(spark, [1]).select("trade_date")) is None
    assert performance.fund_comparison(valued(spark, [1, 2]), none, None).count() == 2


def test_aftershocks_across_the_date_line_and_at_the_poles(spark):
    """Quakes all over the globe, crowded where longitudes wrap, against comparing all pairs."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        near = [(rng.uniform(-1, 1), rng.choice([179.9, -179.9])), (89.8, rng.uniform(-180, 180)), (rng.uniform(-90, 90), 0.0)][i % 3]
        rows.append((i, dt.datetime(2000, 1, 1) + dt.timedelta(minutes=rng.randint(0, 400_000)), near[0], near[1],
                     round(min(rng.expovariate(0.7), 11), 1)))
    quakes = spark.createDataFrame(rows, "quake_id long, origin_ts timestamp, lat double, lon double, magnitude double")
    a, b = quakes.alias("a"), quakes.alias("b")
    from pyspark.sql import functions as F
    seconds = F.col("b.origin_ts").cast("double") - F.col("a.origin_ts").cast("double")
    pairs = a.crossJoin(b).where((F.col("a.magnitude") > F.col("b.magnitude")) & (seconds > 0)
                                 & (seconds <= reach_days(F.col("a.magnitude")) * 86400)
                                 & (surface_km("a.lat", "a.lon", "b.lat", "b.lon") <= reach_km(F.col("a.magnitude"))))
    best = {}
    for r in pairs.select(F.col("b.quake_id").alias("b"), F.struct(-F.col("a.magnitude"), "a.origin_ts", "a.quake_id").alias("o")).collect():
        best[r.b] = min(best.get(r.b, tuple(r.o)), tuple(r.o))
    got = {r.quake_id: r.mainshock_id for r in find_aftershocks(quakes).collect()}
    assert got == {i: best[i][2] if i in best else None for i in range(400)}
    assert len(best) > 50


def test_least_of_history_equals_sorting_each_history():
    import numpy as np
    from quotelake.plans.performance import least_before
    values = np.round(np.random.default_rng(1).normal(size=5000), 1)  # many equal ones, more than one slice
    counts, found = least_before(values, 250, 20)
    for i in [*range(600), 4095, 4096, 4097, 4999]:
        before = sorted(values[max(0, i - 250):i])
        assert counts[i] == len(before)
        assert found[i] == (before[-(-len(before) // 20) - 1] if before else np.inf)


def test_valuations_are_dealt_by_portfolio_once(spark, root):
    from quotelake.jobs.portfolio import portfolio_valuation
    plan = portfolio_valuation(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(investor_id") == 1
