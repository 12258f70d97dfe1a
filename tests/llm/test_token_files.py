"""Token files: an exact round trip against encoding each text on its own."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm.token_files import read_manifest, token_digests, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts with pieces that are easy to cut wrongly: contractions, special tokens, combining marks, odd spaces.
TEXTS = ["It's a dog's life, isn't it?", None, "", " \n\t ", "a<|endoftext|>b <|ENDOFTEXT|>", "12,345.67 x_y --- ...é… É, é. ×!",
         "tab\x0bstop\x85next\xa0end\x1f.", "日本語。テスト!", "word " * 5000, "It's a dog's life, isn't it?", "İstanbul ΣΑΣ ΣΑΣ. K"]


def test_round_trip(spark, scratch):
    rows = [(None if i == 3 else 100 - i // 2, t, "x") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(4)
    manifest = write_token_files(docs, TOKENIZER, scratch)
    got = token_digests(manifest).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {}
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids)))
    found, at = {}, 0
    for r in got:
        assert r["start"] == at
        at += r["n_tokens"]
        found.setdefault(r["doc_id"], []).append((r["n_tokens"], r["ids_crc32"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    order = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert order == sorted(order) and read_manifest(spark, scratch).agg({"n_tokens": "sum"}).first()[0] == at


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_digests(write_token_files(docs, TOKENIZER, scratch)).count() == 0


def test_storage_must_be_mounted(spark):
    with pytest.raises(ValueError):
        write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, "hdfs://host/x")
