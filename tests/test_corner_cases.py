"""Rows at the edges: rounding ties, trailing text after JSON, tables of several files, empty tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.functions.messages import decode_json
from quotelake.jobs import markets
from quotelake.operators.windows import with_change
from quotelake.functions.numeric import to_stored_pct
from quotelake.plans.quakes import yearly_stats
from quotelake.plans.stocks import load_bars
from quotelake.plans.ticks import parse_ticks


def test_percentage_is_rounded_once(spark):
    rows = [("a", 1, Decimal("5.00")), ("a", 2, Decimal("1000.01"))]
    df = with_change(spark.createDataFrame(rows, "k string, d int, v decimal(24,2)"), ["k"], "d", "v", pct="p")
    assert df.where("d = 2").select(to_stored_pct("p")).first()[0] == Decimal("99.50000")


def test_text_behind_json_is_rejected(spark):
    values = ['{"a": 1}', '{"a": 1} x', '"{\\"a\\": 1}"', '"{\\"a\\": 1} x"', '"{\\"a\\": 1}" x', '{"a": 1}, {"a": 2}', "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(decode_json("v", "struct<a:int>")["a"]).collect()] == [1, None, 1] + [None] * 5
    ticks = spark.createDataFrame([(1, '{"TICK":"A","PRICE":1}'), (2, '{"TICK":"A","PRICE":1} x')], "tick_id long, line string")
    got = parse_ticks(ticks.selectExpr("*", "timestamp'2024-01-02' traded_at")).orderBy("tick_id").collect()
    assert [r["reject_reason"] for r in got] == [None, "not_json"]


def test_mean_is_exact_in_any_order(spark):
    rows = [(m,) for m in [3.8] * 3 + [3.9] * 17 + [3.87] * 0]
    df = spark.createDataFrame(rows, "magnitude double").selectExpr("*", "timestamp'2015-01-02' origin_ts")
    for parts in (1, 3, 7):
        assert yearly_stats(df.repartition(parts).withColumn("quake_id", F.monotonically_increasing_id())).first()["avg_magnitude"] == 3.89


def test_different_unusable_bars_are_all_kept(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 2.0), ("A", 1.0), ("A", 1.0)], "ticker string, close double")
    df = df.selectExpr("*", "date'2015-01-02' trade_date", "1d open", "1d high", "1d low", "1L volume")
    assert sorted(str(r["reject_reason"]) for r in load_bars(df).collect()) == ["None", "no_ticker", "no_ticker"]


@pytest.mark.parametrize("table, job", [("flight_legs", "flights_parse"), ("fund_navs", "fund_parse"), ("quake_events", "quakes_parse"),
                                        ("daily_bars", "stocks_bars_load"), ("trade_ticks", "ticks_decode")])
def test_empty_tables_parse_to_no_rows(spark, root, scratch, table, job):
    spark.read.parquet(f"{root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert getattr(markets, job)(spark, scratch).count() == 0
