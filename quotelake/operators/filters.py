"""Projections and filters that Catalyst can push into the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import year_range
from quotelake.operators.joins import broadcast_if_small


def project(df: DataFrame, *keep: str, **exprs: Column) -> DataFrame:
    """Keep columns ``keep`` and add or replace the named expressions."""
    out = df.select(*keep) if keep else df
    return out.withColumns(exprs) if exprs else out


def in_years(df: DataFrame, col: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows whose date or timestamp falls in years ``lo`` to ``hi`` inclusive; either end may be open."""
    return df.where(year_range(col, lo, hi))


def in_box(df: DataFrame, lat: str, lon: str, box: tuple[float, float, float, float]) -> DataFrame:
    """Rows inside ``(lat_lo, lat_hi, lon_lo, lon_hi)``, all four edges included."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return df.where(F.col(lat).between(lat_lo, lat_hi) & F.col(lon).between(lon_lo, lon_hi))


def matching(df: DataFrame, **values) -> DataFrame:
    """Rows equal to every given value, compared as exact (case-sensitive) values."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def drop_headers(df: DataFrame, col: str, header: str) -> DataFrame:
    """Remove every line equal to the header, wherever it occurs (files may be concatenated)."""
    return df.where(F.col(col) != F.lit(header))


def trading_days(df: DataFrame, date_col: str, holidays: DataFrame, holiday_col: str = "holiday",
                 max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows dated Monday to Friday and not on a holiday (a holiday listed twice counts once)."""
    days = holidays.select(F.col(holiday_col).alias("_holiday")).where(F.col("_holiday").isNotNull()).distinct()
    weekdays = df.where(F.weekday(F.col(date_col)) < 5)
    days = broadcast_if_small(days, max_broadcast_rows)
    return weekdays.join(days, weekdays[date_col] == days["_holiday"], "left_anti")
