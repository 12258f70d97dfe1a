"""Round trips through the sources and sinks: write with Spark, read back through the source, compare.

Records are taken from the test tables; the text and message layouts are written by the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from quotelake.jobs import investors as investor_jobs
from quotelake.jobs import markets
from quotelake.plans import feed, flights
from quotelake.sources.files import read_csv, read_fields, read_table, read_ticks, read_tokens


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_export_job_reads_back_the_same_bag(spark, root, scratch):
    out = markets.numbers_export_delimited(spark, f"{root}/sf0.01", out_path=scratch)
    from quotelake.plans import numbers
    ints = numbers.integers(read_table(spark, f"{root}/sf0.01", "number_lines"), "delimited")
    assert rows(out.select("value")) == rows(ints.select("value"))
    assert sorted(r.file_no for r in out.select("file_no").distinct().collect()) == [1, 2, 3, 4]


def test_positional_flight_records(spark, root, scratch):
    legs = read_table(spark, f"{root}/sf0.01", "flight_legs")
    header = "leg_id,fl_date,tail_num,carrier,origin,dest,flight_num,crs_dep_time,dep_delay,arr_delay"
    text = legs.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in legs.columns]).alias("value"))
    head = spark.createDataFrame([(header,)], "value string")
    head.unionByName(text).unionByName(head).coalesce(2).write.text(scratch)
    records = read_fields(spark, scratch, flights.POSITIONS, header=header)
    assert rows(flights.accepted(flights.parse_legs(records))) == rows(flights.accepted(flights.parse_legs(legs)))


def test_csv_with_header_declared_and_inferred(spark, root, scratch):
    bars = read_table(spark, f"{root}/sf0.001", "daily_bars")
    bars.write.option("header", True).csv(scratch)
    declared = read_csv(spark, scratch, bars.schema)
    assert rows(declared) == rows(bars)
    inferred = read_csv(spark, scratch)
    assert dict(inferred.dtypes)["volume"] in ("int", "bigint")


def test_tick_json_lines_and_whitespace_tokens(spark, root, scratch):
    ticks = read_table(spark, f"{root}/sf0.001", "trade_ticks")
    ticks.select("line").write.text(f"{scratch}/ticks")
    got = read_ticks(spark, f"{scratch}/ticks")
    assert got.count() == ticks.count()
    lines = read_table(spark, f"{root}/sf0.01", "number_lines").where(F.col("file_name").contains("/ints/"))
    lines.select("line_text").write.text(f"{scratch}/ints")
    from quotelake.plans import numbers
    expected = numbers.integers(lines, "ints").select("value")
    assert rows(read_tokens(spark, f"{scratch}/ints").where("value is not null")) == rows(expected)


def test_database_setup_is_repeatable(spark, root, scratch):
    first = rows(investor_jobs.investor_db_setup(spark, f"{root}/odd", "test_db", scratch))
    again = rows(investor_jobs.investor_db_setup(spark, f"{root}/odd", "test_db", scratch))
    assert first == again
    counts = dict(first)
    assert counts["valuation_history"] == 0
    assert spark.table("test_db.valuation_history").schema["total_value"].dataType.simpleString() == "decimal(20,1)"
    bridge = read_table(spark, f"{root}/odd", "investor_portfolios")
    assert counts["investor_portfolios"] < bridge.count()
