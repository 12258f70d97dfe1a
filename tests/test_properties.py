"""Operators against brute-force Python on generated inputs (ties, negatives, zeros and NULLs included)."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.operators import high_low, min_max_by_file, nearest, rows_at_max, with_change

SETTINGS = settings(max_examples=12, deadline=None)
ints = st.integers(min_value=-50, max_value=50)


@SETTINGS
@given(st.lists(ints, min_size=0, max_size=30), st.integers(min_value=1, max_value=12))
def test_high_low_equals_sorting(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "value bigint")
    got = {r.which: r["values"] for r in high_low(df, "value", k).collect()}
    assert got["lowest"] == sorted(values)[:k]
    assert got["highest"] == sorted(values, reverse=True)[:k]


@SETTINGS
@given(st.lists(st.one_of(st.none(), ints.map(lambda v: v / 4)), min_size=0, max_size=30),
       st.integers(min_value=1, max_value=12))
def test_nearest_equals_sorting_by_distance_then_value(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "value double")
    got = [r.value for r in nearest(df, "value", k).orderBy("place").collect()]
    assert got == sorted((v for v in values if v is not None), key=lambda v: (abs(v), v))[:k]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=25))
def test_rows_at_max_keeps_every_tie(spark, rows):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g string, id int, v int")
    got = sorted((r.g, r.id) for r in rows_at_max(df, ["g"], "v").collect())
    best = {}
    for g, v in rows:
        if v is not None:
            best[g] = max(best.get(g, v), v)
    expected = sorted((g, i) for i, (g, v) in enumerate(rows) if v is not None and v == best[g])
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2"]), st.integers(-10**12, 10**12)), min_size=1, max_size=25))
def test_file_extremes_are_numeric_with_an_overall_row(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, value bigint")
    got = {r.file_name: (r.min_value, r.max_value) for r in min_max_by_file(df).collect()}
    expected = {None: (min(v for _, v in rows), max(v for _, v in rows))}
    for f in {f for f, _ in rows}:
        vals = [v for g, v in rows if g == f]
        expected[f] = (min(vals), max(vals))
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(min_value=-500, max_value=5000), min_size=1, max_size=20))
def test_change_against_the_previous_day(spark, totals):
    df = spark.createDataFrame([("p", d, Decimal(t) / 100) for d, t in enumerate(totals)], "s string, d int, v decimal(20,2)")
    got = sorted((r.d, r.daily_change, r.percentage_change) for r in with_change(df, ["s"], "d", "v").collect())
    for d, change, pct in got:
        prev = totals[d - 1] if d > 0 else totals[d]
        assert change == Decimal(totals[d] - prev) / 100
        if totals[d] == 0:
            assert pct is None
        else:
            assert abs(float(pct) - (totals[d] - prev) * 100 / totals[d]) < 1e-9
