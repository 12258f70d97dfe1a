"""Quote envelopes and holdings maps: nested columns to rows and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_quotes(ticker="ticker", price="price", day="trade_date") -> Column:
    """Aggregate: one envelope list of ``(TICK, PRICE, TS)``, sorted by TICK then PRICE, NULL prices first."""
    return F.sort_array(F.collect_list(F.struct(
        F.col(ticker).alias("TICK"), F.col(price).alias("PRICE"), F.col(day).alias("TS"))))


def unpack_quotes(df: DataFrame, tickers: str = "tickers", keep: list[str] | None = None) -> DataFrame:
    """One row per envelope element, with its 0-based position, ticker and price."""
    keep = keep or [c for c in df.columns if c != tickers]
    return df.select(*keep, F.posexplode(tickers).alias("pos", "q")).select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("q.TICK").alias("ticker"), F.col("q.PRICE").alias("price"))


def holdings_map(ticker="ticker", quantity="quantity") -> Column:
    """Aggregate: map from ticker to quantity; exact copies of a holding count once.

    The map holds a whole portfolio by design, so its size is that portfolio's number of
    holdings.
    """
    return F.map_from_entries(F.array_sort(F.collect_set(F.struct(F.col(ticker), F.col(quantity)))))


def holdings_from_map(df: DataFrame, col: str = "holdings", keep: list[str] | None = None) -> DataFrame:
    """Explode a holdings map back into ``(ticker, quantity)`` rows."""
    keep = keep or [c for c in df.columns if c != col]
    return df.select(*keep, F.explode(col).alias("ticker", "quantity"))
