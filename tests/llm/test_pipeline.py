"""The corpus pipeline on a few built documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_one_copy_and_all_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    clean = [(k, " ".join(f"word{rng.randrange(3000)}" for _ in range(80)), "en", f"s{k % 2}", 0) for k in range(40)]
    copies = [(100 + k, clean[k][1].replace("word", "word", 1) + " more", "en", "s0", 0) for k in range(5)]
    short = [(k, "only twelve made up words that are too few for a shared passage", "en", "s1", 0) for k in (300, 301)]
    rows = [*clean, *copies, *short, (200, None, None, None, None), (201, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clashing = ("copies", "copy", "key", "document", "_version", "_stretches", "_cut", "_doc", "found")
    docs = docs.withColumns({name: F.lit(name) for name in clashing})
    folder = str(tmp_path)
    spark.createDataFrame([(k, 0) for k in range(40)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert {tuple(r) for r in docs.select(*clashing).distinct().collect()} == {clashing}
    everything = {r[0] for r in rows}
    assert kept[0] == everything
    # A copy of a document that is long enough to be a passage loses it, and nothing but a scrap is left.
    assert kept[1] == everything - set(range(100, 105))
    assert kept[2] == kept[1] - {301}
    assert kept[4] == kept[3] <= kept[2]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.count() == 0
