"""The pipeline's stages on small made-up documents: what goes, what stays, and odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_unlabelled_documents_stay(spark, tmp_path):
    rows = [(1, "plain prose", None), (2, "проза", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_stages_drop_what_they_should(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices(["the", "and", "ing", "er"], k=3)) for _ in range(n))
    item = prose(30)
    clean = [(i, prose(80), "en", "s", None) for i in range(20)]
    # The address is made up for the test.
    rows = clean + [
        (30, clean[3][1], "en", "s", 1), (31, clean[3][1], "en", "s", 1), (40, f"{prose(20)} {item} {prose(20)}", "en", "s", 1),
        (50, None, None, None, None), (51, "123 !!", "en", None, None), (60, prose(50) + " write to a.b@mail.example.com", None, None, None),
        (None, prose(60), "de", None, None), (60, prose(50), "de", "s", 1), (5, clean[5][1], "en", "s", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.withColumns({"score": F.lit("clash"), "spans": F.lit("clash"), "items": F.lit("clash")})
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.shared_table(stage(spark, docs, str(tmp_path)), "stage")
        seen[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == before.columns
            assert {r["score"] for r in seen[name]} == {"clash"}
        stage(spark, before.limit(0), str(tmp_path)).collect()
    ids = lambda name: sorted((r["doc_id"] for r in seen[name]), key=repr)
    assert not {50, 51} & set(ids("language")) and len(seen["language"]) == len(rows) - 2
    assert ids("near duplicates") == sorted([*range(20), 40, 60, 60, None], key=repr)
    assert 40 not in ids("benchmark passages") and len(seen["benchmark passages"]) == 23
    texts = [r["text"] for r in seen["personal data"]]
    assert sum("[email]" in t for t in texts) == 1 and not any("@" in t for t in texts)
    assert all(r["n_chars"] == len(r["text"]) for r in seen["personal data"])
    assert len(seen["tokens"]) == 23 and all(r["n_tokens"] * 4 == len(r["ids"]) for r in seen["tokens"])
