"""Small exact cases that pin the semantics of the operators and analyses.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.functions import decode_json, encode_json, key_partition, parse_datetime, parse_short_date
from quotelake.operators import (
    arg_max, count_primes_below, high_low, in_box, is_prime, mean_std, nearest, rows_at_max, with_change,
)
from quotelake.plans import feed, flights, numbers, quakes, ticks

D = dt.date


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line_text string")


def test_file_min_max_is_numeric_without_seed(spark):
    df = lines_df(spark, [(1, "a/delimited/f1.txt", 1, "-1,-900,95,1000,"), (2, "a/delimited/f2.txt", 1, "5,7,"),
                          (3, "a/delimited/f3.txt", 1, "4,3,99")])
    got = {r.file_name: (r.min_value, r.max_value) for r in numbers.file_min_max(df).collect()}
    # In f3 the 99 after the last comma does not count.
    assert got == {"a/delimited/f1.txt": (-900, 1000), "a/delimited/f2.txt": (5, 7), "a/delimited/f3.txt": (3, 4),
                   None: (-900, 1000)}


def test_tokens_positions_and_empty_lines(spark):
    df = lines_df(spark, [(1, "x/ints/a.txt", 1, "\t5  -3 12 "), (2, "x/ints/a.txt", 2, ""),
                          (3, "x/floats/b.txt", 1, "0.5 abc -0.25")])
    got = [(r.line_id, r.pos, r.token, r.value) for r in numbers.tokens(df).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, "5", 5.0), (1, 2, "-3", -3.0), (1, 3, "12", 12.0),
                   (3, 1, "0.5", 0.5), (3, 2, "abc", None), (3, 3, "-0.25", -0.25)]


def test_high_low_with_short_input(spark):
    df = spark.createDataFrame([(2,), (1,), (2,)], "value bigint")
    got = {r.which: r["values"] for r in high_low(df, "value", 10).collect()}
    assert got == {"lowest": [1, 2, 2], "highest": [2, 2, 1]}


def test_nearest_zero_breaks_ties_by_signed_value(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (-1.0,), (0.5,)], "value double")
    assert [r.value for r in nearest(df, "value", 10).orderBy("place").collect()] == [0.5, -1.0, 1.0, 3.0]


def test_mean_magnitude_is_the_true_mean(spark):
    raw = spark.createDataFrame([(1, "1/2/2015 3:04", 38.0, 23.4, 10.0, 3.0, "A"),
                                 (2, "01/03/2015 03:05", 38.0, 23.4, 10.0, 5.0, "A")],
                                "quake_id bigint, origin_time string, lat double, lon double, depth_km double, "
                                "magnitude double, agency string")
    q = quakes.accepted(quakes.parse_quakes(raw))
    assert [tuple(r) for r in quakes.yearly_stats(q).collect()] == [(2015, 3.0, 5.0, 4.0)]


def test_parse_datetime_padding_and_short_dates(spark):
    df = spark.createDataFrame([("3/7/1999 4:05", "03-Jan-68"), ("03/07/1999 04:05", "3-Jan-69"), ("bad", "x")],
                               "t string, d string")
    got = df.select(parse_datetime("t").alias("ts"), parse_short_date("d").alias("day")).collect()
    assert got[0].ts == got[1].ts == dt.datetime(1999, 3, 7, 4, 5)
    assert (got[0].day, got[1].day) == (D(2068, 1, 3), D(1969, 1, 3))
    assert got[2].ts is None and got[2].day is None


def flight_rows(spark, rows):
    cols = ("leg_id bigint, fl_date string, tail_num string, carrier string, origin string, dest string, "
            "flight_num string, crs_dep_time string, dep_delay string, arr_delay string")
    return spark.createDataFrame(rows, cols)


def test_worst_delay_and_missing_delays(spark):
    legs = flight_rows(spark, [
        (1, "2023-01-01", "N1", "AA", "JFK", "LAX", "1", "0900", "10", "20"),
        (2, "2023-01-01", "N2", "AA", "JFK", "LAX", "2", "0900", "", " 30"),
        (3, "2023-01-02", "N3", "UA", "JFK", "SFO", "3", "0900", "20", "30"),
        (4, "2023-01-02", "N4", "UA", "ORD", "SFO", "4", "0900", "x1", "0"),
    ])
    parsed = flights.parse_legs(legs)
    assert [r.leg_id for r in parsed.where("reject_reason is not null").collect()] == [4]
    ok = flights.accepted(parsed)
    assert tuple(flights.worst_delay(ok).first()) == ("UA", 3, 50)
    assert tuple(flights.origin_delay(ok, "JFK").first()) == ("JFK", 3, 10.0)
    assert tuple(flights.carrier_total_delay(ok).first()) == ("AA", 60)


def test_population_and_sample_deviation(spark):
    df = spark.createDataFrame([(float(v),) for v in (2, 4, 4, 4, 5, 5, 7, 9)], "v double")
    pop = mean_std(df, "v", sample=False).first()
    samp = mean_std(df, "v", sample=True).first()
    assert pop.std_value == pytest.approx(2.0)
    assert samp.std_value == pytest.approx(2.13809, abs=1e-5)
    one = spark.createDataFrame([(1.0,)], "v double")
    assert mean_std(one, "v", sample=False).first().std_value == 0.0
    assert mean_std(one, "v", sample=True).first().std_value is None


def test_change_against_current_value_and_zero_total(spark):
    df = spark.createDataFrame([("p", 1, Decimal("100.00")), ("p", 2, Decimal("125.00")), ("p", 3, Decimal("100.00")),
                                ("q", 1, Decimal("100.00")), ("q", 2, Decimal("0.00"))],
                               "s string, d int, v decimal(20,2)")
    got = {(r.s, r.d): (r.daily_change, r.percentage_change) for r in with_change(df, ["s"], "d", "v").collect()}
    assert got[("p", 1)] == (Decimal("0.00"), 0)
    assert got[("p", 2)][0] == Decimal("25.00") and got[("p", 2)][1] == Decimal("20")
    assert got[("p", 3)][0] == Decimal("-25.00") and got[("p", 3)][1] == Decimal("-25")
    assert got[("q", 2)] == (Decimal("-100.00"), None)
    prev = {(r.s, r.d): r.percentage_change for r in with_change(df, ["s"], "d", "v", base="previous").collect()}
    assert prev[("p", 2)] == Decimal("25") and prev[("p", 3)] == Decimal("-20")


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675, -0.125)], "a double, b double")
    r = df.select(F.round("a", 2).alias("a"), F.round("b", 2).alias("b")).first()
    assert (r.a, r.b) == (2.68, -0.13)
    s = spark.createDataFrame([(Decimal("0.05"), Decimal("-0.05"))], "a decimal(20,2), b decimal(20,2)")
    r = s.select(F.col("a").cast("decimal(20,1)").alias("a"), F.col("b").cast("decimal(20,1)").alias("b")).first()
    assert (r.a, r.b) == (Decimal("0.1"), Decimal("-0.1"))


def test_group_maximum_keeps_ties(spark):
    df = spark.createDataFrame([("A", D(2016, 1, 4), 9), ("A", D(2016, 1, 5), 9), ("A", D(2016, 1, 6), 3),
                                ("B", D(2016, 1, 4), None)], "ticker string, trade_date date, volume bigint")
    got = sorted(tuple(r) for r in rows_at_max(df, ["ticker"], "volume").collect())
    assert got == [("A", D(2016, 1, 4), 9), ("A", D(2016, 1, 5), 9)]


def test_arg_max_ties_go_to_smaller_id(spark):
    df = spark.createDataFrame([("AA", 2, 50), ("UA", 1, 50), ("DL", 3, 10)], "c string, id bigint, v bigint")
    assert tuple(arg_max(df, "c", "v", "id").first()) == ("UA", 1, 50)


def test_prime_counts(spark):
    limits = [None, -5, 0, 2, 3, 3, 10, 1000, 10_000, 100_000, 1_000_000, 1 << 20, (1 << 20) + 8, 10_000_000]
    found = count_primes_below(spark.createDataFrame([(i, n) for i, n in enumerate(limits)], "limit_id long, upper_limit long"))
    assert sorted((r.limit_id, r.upper_limit) for r in found.collect()) == list(enumerate(limits))
    got = {r.upper_limit: r.n_primes for r in found.collect()}
    assert (got[None], got[-5], got[0], got[2], got[1 << 20], got[(1 << 20) + 8], got[10_000_000]) == (None, 0, 0, 0, 82025, 82026, 664579)
    got = {n: got[n] for n in (3, 10, 1000, 10_000, 100_000, 1_000_000)}
    assert got == {3: 1, 10: 4, 1000: 168, 10_000: 1229, 100_000: 9592, 1_000_000: 78498}
    df = spark.createDataFrame([(v,) for v in (0, 1, 2, 3, 4, 97, 561, 1_000_000_007, 999_999_999_999)], "v bigint")
    assert [r.p for r in df.select(is_prime("v").alias("p")).collect()] == [
        False, False, True, True, False, True, False, True, False]


def test_price_spread(spark):
    raw = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 10), '{"TICK": "A", "PRICE": 10}'),
                                 (2, dt.datetime(2024, 1, 2, 10), '{"PRICE": " 20.0 ", "TICK": "A", "QTY": 5}'),
                                 (3, dt.datetime(2024, 1, 2, 10), '{"TICK": "A", "PRICE": 30.0, "QTY": 1.5}'),
                                 (3, dt.datetime(2024, 1, 2, 10), '{"TICK": "A", "PRICE": 30.0, "QTY": 1.5}'),
                                 (4, dt.datetime(2024, 1, 2, 10), '{"TICK": 7, "PRICE": 30.0}'),
                                 (5, dt.datetime(2024, 1, 2, 10), '{"TICK": "a", "PRICE": "n/a"}'),
                                 (6, dt.datetime(2024, 1, 2, 10), '{"TICK": "A", "PRI')],
                                "tick_id bigint, traded_at timestamp, line string")
    parsed = ticks.parse_ticks(raw)
    assert sorted(r.tick_id for r in parsed.where("reject_reason is not null").collect()) == [4, 5, 6]
    ok = ticks.accepted(parsed)
    assert sorted((r.tick_id, r.qty) for r in ok.collect()) == [(1, None), (2, 5), (3, None)]
    assert tuple(ticks.price_stats(ok).first()) == ("A", 30.0, 10.0, 20.0, 100.0)


def test_box_edges_are_inside(spark):
    df = spark.createDataFrame([(37.5, 23.35), (39.0, 23.55), (39.01, 23.4)], "lat double, lon double")
    assert in_box(df, "lat", "lon", quakes.ATHENS_BOX).count() == 2


def envelope_rows(spark, rows):
    """(part_no, offset, day, [(tick, price)]) to log records, values encoded twice."""
    import json
    out = []
    for part, off, day, quotes in rows:
        body = json.dumps({"tickers": [{"TICK": t, "PRICE": p, "TS": day} for t, p in quotes]})
        out.append(("quotes.t", part, off, day, json.dumps(body), dt.datetime(2000, 1, 1)))
    return spark.createDataFrame(out, "topic string, part_no int, msg_offset bigint, msg_key string, "
                                      "msg_value string, published_at timestamp")


def test_a_gap_on_one_exchange_pairs_days_by_date(spark):
    msgs = envelope_rows(spark, [(0, 0, "2000-01-03", [("A", 1.0)]), (0, 1, "2000-01-04", [("A", 1.0)]),
                                 (0, 2, "2000-01-05", [("A", 1.0)]), (1, 0, "2000-01-03", [("B", 2.0)]),
                                 (1, 1, "2000-01-05", [("B", 2.0)])])
    got = [(r.trade_date, r.offset_0, r.offset_1) for r in feed.day_alignment(msgs).orderBy("trade_date").collect()]
    assert got == [(D(2000, 1, 3), 0, 0), (D(2000, 1, 5), 2, 1)]
    gaps = [(r.trade_date, r.missing_part_no) for r in feed.exchange_gaps(msgs).collect()]
    assert gaps == [(D(2000, 1, 4), 1)]


def test_lowest_offset_wins_and_bad_records_are_quarantined(spark):
    msgs = envelope_rows(spark, [(0, 0, "2000-01-03", [("A", 1.0)]), (0, 5, "2000-01-03", [("A", 9.0)])])
    broken = spark.createDataFrame([("quotes.t", 0, 6, "2000-01-04", '"{\\"tickers\\": [{\\"TI', dt.datetime(2000, 1, 1)),
                                    ("quotes.t", 0, 7, "2000-01-05", '"{\\"tickers\\": []}"', dt.datetime(2000, 1, 1))],
                                   msgs.schema)
    all_msgs = msgs.unionByName(broken).unionByName(broken)
    q = feed.decoded_quotes(all_msgs).collect()
    assert [(r.msg_offset, r.price) for r in q] == [(0, Decimal("1.00"))]
    bad = sorted((r.msg_offset, r.reject_reason) for r in feed.quarantine(all_msgs).collect())
    assert bad == [(6, "undecodable"), (7, "empty_list")]


def test_json_encoded_once_or_twice_round_trips(spark):
    df = spark.createDataFrame([("A", 1)], "TICK string, n int")
    enc = df.select(encode_json(F.struct("TICK", "n"), twice=True).alias("v"),
                    encode_json(F.struct("TICK", "n")).alias("w"))
    r = enc.select(decode_json("v", "TICK string, n int").alias("a"), decode_json("w", "TICK string, n int").alias("b")).first()
    assert tuple(r.a) == tuple(r.b) == ("A", 1)
    assert enc.first().v.startswith('"{')


def test_key_partition(spark):
    df = spark.createDataFrame([("Key7",), ("Key10",), ("bad",)], "k string")
    assert [r.p for r in df.select(key_partition("k").alias("p")).collect()] == [1, 0, None]


def test_prime_counts_per_file_match_trial_division(spark, root):
    from quotelake.sources.files import read_table
    lines = read_table(spark, f"{root}/sf0.001", "number_lines")
    got = {r.file_name: (r.n_values, r.n_primes) for r in numbers.prime_counts(lines, "delimited").collect()}

    def prime(n):
        if n < 2:
            return False
        if n % 2 == 0:
            return n == 2
        i = 3
        while i * i <= n:
            if n % i == 0:
                return False
            i += 2
        return True

    expected = {}
    for r in numbers.integers(lines, "delimited").collect():
        n, p = expected.get(r.file_name, (0, 0))
        expected[r.file_name] = (n + 1, p + prime(r.value))
    assert got == expected
