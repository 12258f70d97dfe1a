"""Jobs whose output has no exact SQL statement are checked by decoding what they wrote."""

from pyspark.sql import functions as F

from quotelake.functions import decode_json, holdings_from_map, unpack_quotes
from quotelake.jobs import feed as feed_jobs
from quotelake.jobs import investors as investor_jobs
from quotelake.jobs import portfolio as portfolio_jobs
from quotelake.plans import feed, portfolio
from quotelake.schemas import ENVELOPE
from quotelake.sources.files import read_table
from quotelake.streaming.valuation_streams import decode_valuations, latest_valuations


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_published_quote_topic_decodes_to_the_same_quotes(spark, root, scratch):
    d = f"{root}/odd"
    msgs = feed_jobs.quote_topic_publish(spark, d, out_path=scratch)
    assert msgs.where(~F.col("value").startswith('"')).count() == 0
    env = msgs.select("topic", F.col("partition").alias("part_no"), F.to_date("key").alias("trade_date"),
                      decode_json("value", ENVELOPE).getField("tickers").alias("tickers"))
    back = unpack_quotes(env, keep=["topic", "part_no", "trade_date"]).select("topic", "part_no", "trade_date",
                                                                              "ticker", "price")
    original = feed.decoded_quotes(read_table(spark, d, "feed_messages")).select(
        "topic", "part_no", "trade_date", "ticker", "price")
    assert bag(back) == bag(original)


def test_published_valuations_decode_to_the_valuations(spark, root, scratch):
    d = f"{root}/sf0.01"
    msgs = portfolio_jobs.valuation_topic_publish(spark, d, out_path=scratch)
    back = latest_valuations(decode_valuations(msgs))
    expected = portfolio.valuation_unrounded(read_table(spark, d, "feed_messages"), read_table(spark, d, "holdings"))
    assert bag(back) == bag(expected)


def test_holdings_map_explodes_back_to_the_holdings(spark, root):
    d = f"{root}/odd"
    maps = investor_jobs.portfolio_holdings_map(spark, d)
    back = holdings_from_map(maps.drop("n_holdings")).select("investor_id", "portfolio_id", "ticker", "quantity")
    assert bag(back) == bag(read_table(spark, d, "holdings").distinct())
    assert maps.where(F.size("holdings") != F.col("n_holdings")).count() == 0


def test_valuations_keyed_by_investor_land_on_the_key_partition(spark, root, scratch):
    d = f"{root}/sf0.01"
    msgs = portfolio_jobs.valuation_topic_by_investor(spark, d, partitions=2, out_path=scratch)
    rows = msgs.select("key", "partition", "value").collect()
    assert rows and all(r.partition == int(r.key[3:]) % 2 for r in rows)
    schema = "investor_id string, portfolio_id string, trade_date date, total_value double"
    back = msgs.select(decode_json("value", schema).alias("v")).select("v.*")
    expected = portfolio.valuation_unrounded(read_table(spark, d, "feed_messages"), read_table(spark, d, "holdings"))
    assert bag(back) == bag(expected.select("investor_id", "portfolio_id", "trade_date", "total_value"))
