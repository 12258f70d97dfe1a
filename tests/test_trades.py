"""Streams over trades equal their batch statements however late, often and in whatever order trades arrive."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotelake.jobs import trades
from quotelake.plans.price_summaries import PERCENTILES, period_percentiles, summarize_days
from quotelake.schemas import TRADE_TICKS
from quotelake.session import fresh_dir

MIDNIGHT = dt.datetime(2024, 1, 3)


def line(ticker, price, qty=None):
    return f'{{"TICK": "{ticker}", "PRICE": {price}' + (f', "QTY": {qty}' if qty is not None else "") + "}"


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.mode("append").parquet(f"{folder}/trade_ticks.parquet")


def plain_bars(rows):
    """Bars by sorting all trades of a day; rows are (id, time, ticker, price, qty)."""
    days = {}
    for i, at, ticker, price, qty in rows:
        days.setdefault((at.date(), ticker), []).append((at, i, price, qty or 0))
    return {k: (min(v)[2], max(p for *_, p, _ in v), min(p for *_, p, _ in v), max(v)[2], sum(q for *_, q in v))
            for k, v in days.items()}


def plain_bursts(rows, pause=dt.timedelta(minutes=5)):
    found = []
    for ticker in {r[2] for r in rows}:
        last = None
        for _, at, _, price, qty in sorted((r for r in rows if r[2] == ticker), key=lambda r: r[1]):
            if last is None or at > last + pause:
                found.append([ticker, at, at, 0, 0, price, price])
            b, last = found[-1], at
            b[2:] = [at, b[3] + 1, b[4] + (qty or 0), min(b[5], price), max(b[6], price)]
    return sorted(tuple(b) for b in found)


def test_bars_and_bursts_take_in_late_and_repeated_trades(spark, scratch):
    """Made-up trades around midnight in three runs: late ones join bursts, some come again, some lines are no trades."""
    rng = random.Random(11)
    all_rows = []
    for i in range(300):
        at = MIDNIGHT + dt.timedelta(minutes=rng.randint(-300, 300), microseconds=rng.choice([0, 0, 1]))
        all_rows.append((i, at, rng.choice(["A", "a", " A"]), round(rng.uniform(1, 9), 2), rng.choice([None, 5, 10])))
    rng.shuffle(all_rows)
    work, done = fresh_dir(spark, "trades-work"), []
    for run in range(3):
        fresh = all_rows[run * 100:(run + 1) * 100]
        again = rng.sample(done, 20) if done else []
        bad = [(10_000 + run, MIDNIGHT, "{cut sho"), (10_000, MIDNIGHT, "{cut sho")]
        add_file(spark, scratch, [(r[0], r[1], line(*r[2:])) for r in fresh + again] + bad)
        done += fresh
        bars = trades.ticks_daily_bars_stream(spark, scratch, f"{work}/bars")
        got = {(r.trade_date, r.ticker): (r.open, r.high, r.low, r.close, r.volume) for r in bars.collect()}
        assert got == plain_bars(done)
        bursts = trades.ticks_trading_bursts_stream(spark, scratch, f"{work}/bursts")
        assert sorted(tuple(r) for r in bursts.collect()) == plain_bursts(done)
    assert sorted(r.tick_id for r in spark.read.parquet(f"{work}/bars/quarantine").collect()) == [10_000, 10_001, 10_002]


def test_no_trades_give_no_bars_bursts_or_percentiles(spark, scratch):
    add_file(spark, scratch, [(1, MIDNIGHT, None)])
    assert trades.ticks_daily_bars_stream(spark, scratch).count() == 0
    assert trades.ticks_trading_bursts_stream(spark, scratch).count() == 0
    assert trades.ticks_price_percentiles(spark, scratch).count() == 0


@pytest.mark.parametrize("points", [50, 200])
def test_percentiles_stay_within_one_point_of_rank(spark, points):
    """Days of very different sizes, few or many distinct prices, and a ticker with a single trade."""
    rng = random.Random(points)
    rows = [("one", MIDNIGHT, 3.0)]
    for day in range(70):
        at = MIDNIGHT + dt.timedelta(days=day)
        rows += [("busy", at, rng.gauss(day, 20)) for _ in range(rng.choice([1, 7, 60, 900]))]
        rows += [("flat", at, float(rng.randint(1, 3))) for _ in range(rng.randint(0, 90))]
    df = spark.createDataFrame(rows, "ticker string, traded_at timestamp, price double")
    found = period_percentiles(summarize_days(df, points)).collect()
    assert {(r.ticker, r.period) for r in found} >= {("one", None), ("busy", "2024-02"), ("flat", None)}
    for r in found:
        prices = [p for t, at, p in rows if t == r.ticker and r.period in (None, at.strftime("%Y-%m"))]
        assert r.n_ticks == len(prices)
        values = [r[c] for c in PERCENTILES]
        assert values == sorted(values) and set(values) <= set(prices)
        for value, share in zip(values, PERCENTILES.values()):
            assert sum(p < value for p in prices) <= (share + 0.01) * len(prices)
            assert sum(p <= value for p in prices) >= (share - 0.01) * len(prices)


def test_new_days_are_added_and_late_trades_on_request(spark, scratch):
    store = f"{scratch}/summaries"
    add_file(spark, scratch, [(i, MIDNIGHT + dt.timedelta(hours=i), line("A", i + 1)) for i in range(48)])
    first = {r.period: r.n_ticks for r in trades.ticks_price_percentiles(spark, scratch, store).collect()}
    assert first == {None: 48, "2024-01": 48}
    late = MIDNIGHT + dt.timedelta(hours=3)
    add_file(spark, scratch, [(100, late, line("A", 9)), (101, MIDNIGHT + dt.timedelta(days=40), line("A", 9))])
    second = {r.period: r.n_ticks for r in trades.ticks_price_percentiles(spark, scratch, store).collect()}
    assert second == {None: 49, "2024-01": 48, "2024-02": 1}
    raw = spark.read.schema(TRADE_TICKS).parquet(f"{scratch}/trade_ticks.parquet")
    trades.add_price_summaries(spark, raw, store, since=MIDNIGHT.date())
    assert spark.read.parquet(store).agg(F.sum("n_ticks")).first()[0] == 50
