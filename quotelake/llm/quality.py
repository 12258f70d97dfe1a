"""Judge documents by their text and by the sites they come from, with hierarchical empirical Bayes.

A logistic regression over hashed words and a few measures of the text gives each document's
own evidence. The share of good documents is then estimated for the whole corpus, each host
and each path within a host. A host's estimate is pulled towards the corpus, a path's towards
its host, the more the fewer documents it has; how strongly is learnt from how much sites
differ. A document's odds are those of its text, moved from the corpus's odds to its path's.

Site estimates are sums per path, added up per host, so a host of any size is no hot group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

FEATURES = 1 << 16


def with_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``_words`` and measures of the text: symbols, digits, length and repetition of words."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    letters = F.greatest(F.length(text), F.lit(1))
    count = F.greatest(F.size("_words"), F.lit(1))
    return docs.withColumn("_words", words).withColumns({
        "_symbols": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")) / letters, "_digits": F.regexp_count(text, F.lit("[0-9]")) / letters,
        "_length": F.log1p(F.size("_words").cast("double")), "_distinct": F.size(F.array_distinct("_words")) / count})


def learn_quality(labelled: DataFrame, sample: int = 20_000, label_column: str = "quality", text_column: str = "text") -> PipelineModel | None:
    """Fit the text classifier on about ``sample`` labelled rows at most; None unless both labels occur."""
    known = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = min(1.0, sample / sum(sizes.values()))
    path = fresh_dir(labelled.sparkSession, "quality-sample")
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    weight = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
    with_features(chosen).withColumn("weight", weight).write.parquet(path)
    stages = [HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_counts"),
              VectorAssembler(inputCols=["_counts", "_symbols", "_digits", "_length", "_distinct"], outputCol="_features"),
              LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=30,
                                 probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class")]
    return Pipeline(stages=stages).fit(labelled.sparkSession.read.parquet(path))


def _shrunk(total: Column, n: Column, prior: Column, strength: Column | float) -> Column:
    return (total + prior * strength) / (n + strength)


def _strength(sites: DataFrame, mean: float) -> float:
    """How many documents a prior weighs, by moments: the less sites differ beyond chance, the more."""
    r = sites.where("n >= 5").agg(F.avg(F.pow(F.col("total") / F.col("n") - mean, 2)).alias("v"), F.avg(1 / F.col("n")).alias("one")).first()
    if r["v"] is None:
        return 20.0
    chance = mean * (1 - mean)
    between = max(r["v"] - chance * r["one"], chance / 1000)
    return min(1000.0, max(2.0, chance / between - 1))


def judge_quality(docs: DataFrame, model: PipelineModel | None, host: Column, path: Column,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, host, path, p_text, p_host, p_path, score, good), one row per input row.

    Probabilities lie between 0 and 1; ``good`` is a score of 0.5 or more. Null hosts and
    paths are sites of their own. Texts without words have no evidence of being good (0.01), and without
    a model all others get 0.5.
    """
    spark = docs.sparkSession
    rows = with_features(docs.select(F.col(id_column).alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                                     F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_column).alias("text")))
    own = F.lit(0.5)
    if model is not None:
        rows, own = model.transform(rows), vector_to_array("_probability")[1]
    p = F.when(F.size("_words") == 0, F.lit(0.01)).otherwise(F.least(F.greatest(own, F.lit(0.01)), F.lit(0.99)))
    out = fresh_dir(spark, "quality")
    rows.select("doc_id", "host", "path", p.alias("p_text")).write.parquet(out)
    rows = spark.read.parquet(out)

    paths = rows.groupBy("host", "path").agg(F.sum("p_text").alias("total"), F.count(F.lit(1)).alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    all_ = hosts.agg(F.sum("total"), F.sum("n")).first()
    mean = min(0.99, max(0.01, all_[0] / all_[1])) if all_[1] else 0.5
    of_host = hosts.select("host", _shrunk(F.col("total"), F.col("n"), F.lit(mean), _strength(hosts, mean)).alias("p_host"))
    of_path = (paths.join(of_host, "host")
               .select("host", "path", "p_host", _shrunk(F.col("total"), F.col("n"), F.col("p_host"), _strength(paths, mean)).alias("p_path")))

    def odds(x: Column) -> Column:
        return F.log(x / (1 - x))

    score = 1 / (1 + F.exp(-(odds(F.col("p_text")) + odds(F.col("p_path")) - odds(F.lit(mean)))))
    return (rows.join(of_path, ["host", "path"]).withColumn("score", score)
            .select("doc_id", "host", "path", "p_text", "p_host", "p_path", "score", (F.col("score") >= 0.5).alias("good")))
