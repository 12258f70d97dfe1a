"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

LINK = "u long, v long"


def connected_components(links: DataFrame) -> DataFrame:
    """Return (vertex, component) for every vertex with a link to another; component is its smallest vertex.

    Alternates two steps that keep the components: link each vertex's larger neighbours to its
    smallest one, then its smaller neighbours too. The links end as stars around the smallest
    vertices, after about log(vertices) rounds. Each round is written to the shared folder, so
    plans stay short and a lost executor costs one round. No vertex's links meet in one group:
    minima are combined per task, and joins on a hub can be split.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    first, second = links.columns
    pair = [F.greatest(first, second).alias("u"), F.least(first, second).alias("v")]
    links.select(*pair).where("u <> v").distinct().write.parquet(f"{folder}/0")
    last = None
    for step in range(1, 200):
        now = spark.read.schema(LINK).parquet(f"{folder}/{step - 1}")
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == last or not state[0]:
            break
        last = state
        both = now.union(now.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        small.union(low.select("u", "low")).distinct().write.parquet(f"{folder}/{step}")
    roots = now.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(roots)
