"""Quality: held-out accuracy, pull of sites, and odd rows, on made-up texts."""

import random

from pyspark.sql import functions as F

from quotelake.llm.quality import judge_quality, learn_quality


def test_quality(spark):
    pick = random.Random(4)
    good = lambda: " ".join(pick.choices("the old house by the river was warm and quiet in spring".split(), k=30))
    bad = lambda: " ".join(pick.choices("buy | now $$$ click ### free *** win".split(), k=30))
    rows = [(i, good() if i % 3 else bad(), float(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    model = learn_quality(table.where("doc_id < 200"))
    unclear = "river click"
    test = [(i, t, f"site{i % 3 > 0}") for i, t, _ in rows[200:]] + [(900, unclear, "siteTrue"), (901, unclear, "siteFalse"), (902, None, None), (902, "", None)]
    test = spark.createDataFrame(test, "doc_id long, text string, host string")
    got = judge_quality(test, model, F.col("host"), F.lit(None)).collect()
    assert len(got) == 204
    score = {r["doc_id"]: r for r in got}
    assert all(score[i]["good"] == (i % 3 > 0) for i in range(200, 400))
    assert score[900]["score"] > score[901]["score"] and score[900]["p_text"] == score[901]["p_text"]
    assert not score[902]["good"]
    assert judge_quality(test.limit(0), model, F.col("host"), F.col("host")).count() == 0
    assert learn_quality(table.where("quality = 1")) is None
    assert {r["p_text"] for r in judge_quality(test, None, F.col("host"), F.col("host")).collect()} == {0.5, 0.01}
