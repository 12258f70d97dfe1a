"""Quote feed jobs over the ``feed_messages`` log and the market calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans import feed
from quotelake.plans.feed_health import monthly_health
from quotelake.functions.messages import encode_json
from quotelake.session import fresh_dir
from quotelake.sinks.topics import to_topic_rows, write_topic
from quotelake.sources.files import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def feed_quote_decode(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed quotes of the used envelopes; records that do not decode go to a quarantine table."""
    folder = fresh_dir(spark, "feed_quote_decode")
    decoded = feed.decode_envelopes(_messages(spark, data_dir))
    # The text of good records is not needed again: their quotes are stored typed, so both results decode the feed once.
    decoded = decoded.withColumn("msg_value", F.when(F.col("reject_reason").isNotNull(), F.col("msg_value")))
    decoded.write.parquet(f"{folder}/envelopes")
    decoded = spark.read.schema(decoded.schema).parquet(f"{folder}/envelopes")
    feed.rejected_records(decoded).write.mode("overwrite").parquet(quarantine_path or f"{folder}/quarantine")
    return feed.listed_quotes(feed.first_usable(decoded))


def feed_day_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete market days with the offsets of the envelopes that make them."""
    return feed.day_alignment(_messages(spark, data_dir))


def feed_exchange_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which only one exchange of a market reported."""
    return feed.exchange_gaps(_messages(spark, data_dir))


def feed_late_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes published after an envelope for a later day on the same exchange."""
    return feed.late_envelopes(_messages(spark, data_dir))


def quote_envelope_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded quotes packed back into one envelope per exchange and day."""
    return feed.pack_envelopes(feed.decoded_quotes(_messages(spark, data_dir)))


def quotes_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded quotes dated on trading days only."""
    holidays = read_table(spark, data_dir, "market_holidays")
    return feed.on_trading_days(feed.decoded_quotes(_messages(spark, data_dir)), holidays)


def quote_topic_publish(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish decoded quotes back as the quote topic: one keyed message per exchange and day.

    The key is the ISO day, the partition the exchange and the value the packed envelope
    encoded twice, as the feed carries it. Returns the messages read back from the topic.
    """
    packed = feed.pack_envelopes(feed.decoded_quotes(_messages(spark, data_dir)))
    rows = to_topic_rows(packed, F.col("topic"), encode_json(F.struct("tickers"), twice=True),
                         key=F.date_format("trade_date", "yyyy-MM-dd"), partition=F.col("part_no"))
    out = out_path or fresh_dir(spark, "quote_topic_publish")
    write_topic(rows, path=out, stream=False)
    return spark.read.parquet(out)


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and month: trading days expected, missing, off calendar and late, and quotes without a price."""
    return monthly_health(_messages(spark, data_dir), read_table(spark, data_dir, "market_holidays"))
