"""The whole pipeline on a small folder: what each stage must drop is gone, clean documents stay."""

import os

import corpus_pipeline
from quotelake.llm.mixing import mix_sources


def test_pipeline(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        now = stage(spark, kept, folder)
        assert now.columns == docs.columns and 0.5 * kept.count() < now.count() <= 2.1 * kept.count(), name
        path = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-test-{os.getpid()}-{name.replace(' ', '-')}"
        now.write.mode("overwrite").parquet(path)
        kept = spark.read.parquet(path)
    assert corpus_pipeline.run(spark, folder).count() == kept.count()


def test_token_files_are_in_mixed_order(spark, scratch):
    # Made-up documents: a large source with the small ids and a small one that is used twice.
    rows = [(i, "large" if i < 900 else "small", f"word{i} " * 20) for i in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    mixed.drop("mix_pass", "mix_order").write.parquet(scratch)
    got = [r["doc_id"] for r in corpus_pipeline.write_tokens(spark, spark.read.parquet(scratch), "").orderBy("start").collect()]
    uses = mixed.orderBy("mix_order").collect()
    for source in ("large", "small"):
        own = {i for i, s, _ in rows if s == source}
        assert [i for i in got if i in own] == [r["doc_id"] for r in uses if r["source"] == source]
    small = [at for at, i in enumerate(got) if i >= 900]
    assert len(small) == 200 and max(b - a for a, b in zip(small, small[1:])) < 100


def test_rows_without_an_id_of_their_own(spark, scratch):
    # Made-up texts; ids are missing or shared by different texts.
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    docs = spark.createDataFrame([(5, a), (7, a), (5, b), (3, b), (None, c), (None, c)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == [a, b, c]
    spark.createDataFrame([(1, c)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()
    assert sorted(r["text"] for r in kept) == [a, a, b, b]
