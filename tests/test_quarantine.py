"""Parsing jobs keep good rows and write the rejected ones to their quarantine table in the same pass.

The rows below are made up for the tests, including the deliberately broken ones.
"""

import datetime as dt

from quotelake.jobs import feed as feed_jobs
from quotelake.jobs import markets
from quotelake.schemas import FLIGHT_LEGS, FUND_NAVS, QUAKE_EVENTS, TRADE_TICKS


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def rejected(spark, out):
    return spark.read.parquet(out).where("outcome = 'rejected'")


def test_fund_dates_that_do_not_parse_are_quarantined(spark, scratch):
    write_table(spark, scratch, "fund_navs", [("F1", "03-Jan-20", 10.0, 0.0, 0.0), ("F1", "3-Jan-20", 10.0, 0.0, 0.0),
                                             ("F1", "31-Feb-20", 11.0, 1.0, 10.0), ("F1", "2020-01-06", 12.0, 1.0, 9.1)],
                FUND_NAVS)
    out = f"{scratch}/out"
    good = markets.fund_parse(spark, scratch, out_path=out)
    assert [(r.fund_code, r.nav_date) for r in good.collect()] == [("F1", dt.date(2020, 1, 3))]
    assert sorted(r.nav_date_text for r in rejected(spark, out).collect()) == ["2020-01-06", "31-Feb-20"]


def test_flight_delays_that_are_not_integers_are_quarantined(spark, scratch):
    write_table(spark, scratch, "flight_legs", [
        (1, "2023-01-01", "N1", "AA", "JFK", "LAX", "1", "0900", " -5", ""),
        (2, "2023-01-01", "N2", "AA", "JFK", "LAX", "2", "0900", "5.5", "1"),
        (2, "2023-01-01", "N2", "AA", "JFK", "LAX", "2", "0900", "5.5", "1")], FLIGHT_LEGS)
    out = f"{scratch}/out"
    good = markets.flights_parse(spark, scratch, out_path=out)
    assert [tuple(r) for r in good.collect()] == [(1, "2023-01-01", "AA", "JFK", "LAX", -5, 0)]
    assert [(r.leg_id, r.reject_reason) for r in rejected(spark, out).collect()] == [(2, "bad_dep_delay")]


def test_quake_times_that_do_not_parse_are_quarantined(spark, scratch):
    write_table(spark, scratch, "quake_events", [(1, "13/01/2020 10:00", 38.0, 23.4, 5.0, 3.1, "A"),
                                                 (2, "1/13/2020 10:00", 38.0, 23.4, None, None, "A")], QUAKE_EVENTS)
    out = f"{scratch}/out"
    good = markets.quakes_parse(spark, scratch, out_path=out)
    assert [(r.quake_id, r.origin_ts) for r in good.collect()] == [(2, dt.datetime(2020, 1, 13, 10, 0))]
    assert [r.quake_id for r in rejected(spark, out).collect()] == [1]


def test_tick_lines_without_symbol_or_price_are_quarantined_with_their_line(spark, scratch):
    t = dt.datetime(2024, 1, 2, 10)
    write_table(spark, scratch, "trade_ticks", [(1, t, '{"TICK": "A", "PRICE": 1.5}'), (2, t, '{"TICK": "A"}'),
                                               (3, t, '{"TICK": "A", "PRICE": "1.'), (3, t, '{"TICK": "A", "PRICE": "1.')],
                TRADE_TICKS)
    out = f"{scratch}/out"
    good = markets.ticks_decode(spark, scratch, out_path=out)
    assert [(r.tick_id, r.price) for r in good.collect()] == [(1, 1.5)]
    assert sorted((r.tick_id, r.line) for r in rejected(spark, out).collect()) == [
        (2, '{"TICK": "A"}'), (3, '{"TICK": "A", "PRICE": "1.')]


def test_feed_records_that_do_not_decode_are_quarantined(spark, root, scratch):
    feed_jobs.feed_quote_decode(spark, f"{root}/sf0.1", quarantine_path=scratch)
    reasons = sorted(r.reject_reason for r in spark.read.parquet(scratch).collect())
    assert reasons == ["empty_list", "undecodable", "undecodable"]


def test_decoding_the_feed_keeps_quotes_and_quarantines_the_rest(spark, scratch):
    """Made-up envelopes: a good one twice, a later one for the same day, and three that cannot be used."""
    good, later = '{"tickers": [{"TICK": "A", "PRICE": 1.5, "TS": "2020-01-02"}]}', '{"tickers": [{"TICK": "B", "PRICE": 2, "TS": "2020-01-02"}]}'
    at = dt.datetime(2020, 1, 2, 18)
    values = [(0, good), (0, good), (1, later), (2, "not json"), (3, '{"tickers": []}'), (4, None)]
    write_table(spark, scratch, "feed_messages", [("quotes", 0, offset, None, value, at) for offset, value in values],
                "topic string, part_no int, msg_offset long, msg_key string, msg_value string, published_at timestamp")
    quotes = feed_jobs.feed_quote_decode(spark, scratch, quarantine_path=f"{scratch}/bad")
    assert [(r.ticker, r.pos, r.msg_offset, r.published_at) for r in quotes.collect()] == [("A", 0, 0, at)]
    bad = spark.read.parquet(f"{scratch}/bad").orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.msg_value, r.reject_reason) for r in bad] == [
        (2, "not json", "undecodable"), (3, '{"tickers": []}', "empty_list"), (4, None, "undecodable")]
