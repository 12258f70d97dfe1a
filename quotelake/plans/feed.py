"""Quote feed: envelopes in a message log to typed quotes and complete market days.

A record's value is a JSON envelope ``{"tickers": [{"TICK", "PRICE", "TS"}, ...]}``,
usually wrapped once more as a JSON string. An envelope is usable when it decodes to a
non-empty list whose first element has a day (``TS``). For each topic, partition
(exchange) and day the usable envelope with the lowest offset is the one used; a record
repeated at the same offset is the same envelope. A market day is complete when both
exchanges (partitions 0 and 1) have a used envelope for it.

Each step is a single aggregation on its key: repeated records need no separate
de-duplication because they collapse inside ``min_by`` on the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.envelopes import pack_quotes, unpack_quotes
from quotelake.functions.messages import decode_json
from quotelake.operators.filters import trading_days
from quotelake.schemas import ENVELOPE

RECORD_KEY = ["topic", "part_no", "msg_offset"]
EXCHANGES = (0, 1)


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Every record with its decoded ``tickers``, its ``trade_date`` and why it is unusable, if it is."""
    env = decode_json("msg_value", ENVELOPE)
    out = messages.withColumn("tickers", env.getField("tickers"))
    out = out.withColumn("trade_date", F.get(F.col("tickers"), 0).getField("TS"))
    reason = (F.when(F.col("tickers").isNull(), F.lit("undecodable"))
              .when(F.size("tickers") == 0, F.lit("empty_list"))
              .when(F.col("trade_date").isNull(), F.lit("no_day")))
    return out.withColumn("reject_reason", reason)


def quarantine(messages: DataFrame) -> DataFrame:
    """Records that do not decode to a usable envelope, once per record, with the reason."""
    return rejected_records(decode_envelopes(messages))


def rejected_records(env: DataFrame) -> DataFrame:
    """The same from records that ``decode_envelopes`` has decoded.

    Bad records are emitted by exploding a one-element array that is NULL for good ones,
    rather than by a filter, which the optimizer would push beneath the decoding and so
    decode every record again.
    """
    record = F.struct(*RECORD_KEY, "msg_key", "msg_value", "published_at", "reject_reason")
    bad = env.select(F.explode(F.when(F.col("reject_reason").isNotNull(), F.array(record))).alias("b")).select("b.*")
    return (bad.groupBy(*RECORD_KEY)
            .agg(F.min(F.struct("msg_key", "msg_value", "published_at", "reject_reason")).alias("r"))
            .select(*RECORD_KEY, "r.*"))


def used_envelopes(messages: DataFrame, with_quotes: bool = True) -> DataFrame:
    """The lowest-offset usable envelope of each (topic, part_no, trade_date)."""
    return first_usable(decode_envelopes(messages), with_quotes)


def first_usable(env: DataFrame, with_quotes: bool = True) -> DataFrame:
    """The same from records that ``decode_envelopes`` has decoded; without quotes, their lists are not shuffled.

    Unusable records take part with a NULL ordering, which ``min_by`` ignores, so no
    filter over the decoded value is needed before the aggregation.
    """
    usable_offset = F.when(F.col("reject_reason").isNull(), F.col("msg_offset"))
    content = ["msg_offset", "published_at"] + ["tickers"] * with_quotes
    first = F.min_by(F.struct(*content), usable_offset)
    return (env.groupBy("topic", "part_no", "trade_date").agg(first.alias("e"))
            .where(F.col("e").isNotNull())
            .select("topic", "part_no", "trade_date", "e.*"))


def decoded_quotes(messages: DataFrame) -> DataFrame:
    """One row per element of each used envelope, with its 0-based position."""
    return listed_quotes(used_envelopes(messages))


def listed_quotes(used: DataFrame) -> DataFrame:
    """The same from used envelopes."""
    quotes = unpack_quotes(used, keep=["topic", "part_no", "trade_date", "msg_offset", "published_at"])
    return quotes.select("topic", "part_no", "trade_date", "pos", "ticker", "price", "msg_offset", "published_at")


def _market_days(messages: DataFrame, content: Column) -> DataFrame:
    """Per (topic, trade_date): ``content`` of each exchange's used envelope (NULL when it sent none).

    One aggregation on (topic, trade_date): ``min_by`` over the offset restricted to one
    partition picks that exchange's used envelope, so both sides come out of the same
    shuffle.
    """
    env = decode_envelopes(messages)
    sides = []
    for p in EXCHANGES:
        pick = F.when((F.col("part_no") == p) & F.col("reject_reason").isNull(), F.col("msg_offset"))
        sides.append(F.min_by(content, pick).alias(f"e{p}"))
    return env.groupBy("topic", "trade_date").agg(*sides)


def complete_days(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Market days on which both exchanges have a used envelope, with the given columns of both envelopes."""
    return _market_days(messages, F.struct(*columns)).where(F.col("e0").isNotNull() & F.col("e1").isNotNull())


def day_alignment(messages: DataFrame) -> DataFrame:
    """Complete market days with the offsets of both used envelopes and their quote count."""
    return complete_days(messages, "msg_offset", F.size("tickers").alias("n_quotes")).select(
        "topic", "trade_date", F.col("e0.msg_offset").alias("offset_0"), F.col("e1.msg_offset").alias("offset_1"),
        (F.col("e0.n_quotes") + F.col("e1.n_quotes")).cast("int").alias("n_quotes"))


def exchange_gaps(messages: DataFrame) -> DataFrame:
    """Days on which exactly one exchange of a market sent a usable envelope, and which one is missing."""
    env = decode_envelopes(messages)
    usable = F.col("reject_reason").isNull()
    seen = env.groupBy("topic", "trade_date").agg(
        F.max(F.when(usable & (F.col("part_no") == 0), 1).otherwise(0)).alias("has0"),
        F.max(F.when(usable & (F.col("part_no") == 1), 1).otherwise(0)).alias("has1"))
    return (seen.where(F.col("has0") + F.col("has1") == 1)
            .select("topic", "trade_date", F.when(F.col("has0") == 1, 1).otherwise(0).cast("int").alias("missing_part_no")))


def complete_day_quotes(messages: DataFrame, known_at: bool = False) -> DataFrame:
    """Quotes of complete market days: both envelopes' elements, a symbol on both counting twice; NULL prices dropped.

    With ``known_at``, each quote carries the time its market day became complete: when the
    later of the two envelopes was published.
    """
    days = complete_days(messages, "published_at", "tickers")
    both = F.concat(
        F.transform("e0.tickers", lambda q: F.struct(F.lit(0).alias("part_no"), q["TICK"].alias("ticker"),
                                                     q["PRICE"].alias("price"))),
        F.transform("e1.tickers", lambda q: F.struct(F.lit(1).alias("part_no"), q["TICK"].alias("ticker"),
                                                     q["PRICE"].alias("price"))))
    known = [F.greatest("e0.published_at", "e1.published_at").alias("known_at")] if known_at else []
    return (days.select("topic", "trade_date", *known, F.inline(both))
            .where(F.col("price").isNotNull() & F.col("ticker").isNotNull()))


def with_latest_day_before(used: DataFrame) -> DataFrame:
    """Used envelopes with the latest day (``_latest_before``) any earlier one of the same exchange was for."""
    w = Window.partitionBy("topic", "part_no").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    return used.withColumn("_latest_before", F.max("trade_date").over(w))


def late_envelopes(messages: DataFrame) -> DataFrame:
    """Used envelopes that arrived after an envelope for a later day on the same exchange.

    ``days_late`` is the latest such later day minus the envelope's own day. The running
    maximum runs per (topic, part_no) over used envelopes, which hold one row per day of
    that exchange, so a window partition is bounded by the calendar.
    """
    seen = with_latest_day_before(used_envelopes(messages, with_quotes=False))
    return (seen.where(F.col("_latest_before") > F.col("trade_date"))
            .select("topic", "part_no", "msg_offset", "trade_date", "published_at",
                    F.datediff("_latest_before", "trade_date").cast("int").alias("days_late")))


def pack_envelopes(quotes: DataFrame) -> DataFrame:
    """Decoded quotes back to one envelope per (topic, part_no, trade_date), sorted by TICK then PRICE."""
    return quotes.groupBy("topic", "part_no", "trade_date").agg(pack_quotes().alias("tickers"))


def on_trading_days(quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Quotes dated Monday to Friday and not on a market holiday."""
    return trading_days(quotes, "trade_date", holidays, "holiday").select(*quotes.columns)


def quoted_tickers(messages: DataFrame) -> DataFrame:
    """Every ticker text that appears in some envelope that lists quotes, dated or not, on any topic."""
    env = decode_envelopes(messages)
    ticks = F.when(F.size("tickers") > 0, F.col("tickers.TICK"))
    return env.select(F.explode(ticks).alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
