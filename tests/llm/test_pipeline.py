"""The corpus pipeline on a small corpus with one planted case for every stage.

The insult, the credential and all other texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch, tokenizer_dir):
    pick = random.Random(9)
    text = lambda n: " ".join(f"{pick.choice('abcdefghij')}{pick.randrange(10_000)}" for _ in range(n))
    item, copied = text(20), text(80)
    texts = [text(60) + (" grobble" if k % 5 == 0 else "") for k in range(200)]
    texts += [copied, copied, copied + " end", text(30) + " " + item, 'token = "abcdefghijklmnop" ' + text(20), None, "", "é"]
    spark.createDataFrame([(k, t, "en", None, len(t or "")) for k, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(150)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    placed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    assert placed == {k for k in range(200) if k % 5} | {200, 204, 205, 206, 207}


def test_an_empty_corpus_passes_through(spark, scratch, tokenizer_dir):
    for name, schema in (("documents", "doc_id bigint, text string, lang string, source string, n_chars bigint"),
                         ("labels", "doc_id bigint, quality int, toxic int"), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark):
    pick = random.Random(3)
    text = lambda: " ".join(f"w{pick.randrange(10_000)}" for _ in range(60))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(1, a), (1, a), (1, b), (2, b + " end"), (None, c), (None, c), (None, d), (3, e), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    stay = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(t.removesuffix(" end") for _, t in stay) == sorted([a, b, c, d, e])
