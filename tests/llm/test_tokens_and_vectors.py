"""Tokens, packing, mixing and vectors against the library and brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meshkpi.llm.mixing import mix_sources
from meshkpi.llm.packing import pack_documents
from meshkpi.llm.token_files import TokenShard, perfect_hash, read_token_files, slots, write_token_files
from meshkpi.llm.tokens import Encoder, encoder
from meshkpi.llm.top_k import top_k
from meshkpi.llm.vectors import finite, near_vectors
from meshkpi.sources.storage import work_path

DOCS = "doc_id long, text string, source string, ids string"
ODD_TEXTS = ["", "  a  b\n\n c", "it's 'stuff' don''t !'s", "x²³ ½ 12345 a1b2", "É À ÇA œuvre ſ ß", "\xa0a\xa0 b", "<|endoftext|> hi", "日本 é", "İI", "x\x85y\x1cz", "'re 'RE We'LL", None]


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice(["alpha", "Beta,", "gamma.", "straße", "x1"]) for _ in range(rng.randint(0, 900))), f"s{k % 3}", "x") for k in range(80)]
    rows += [(100 + k, t, None, None) for k, t in enumerate(ODD_TEXTS)] + [(5, "again", "s0", "x"), (None, "no id", "s0", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_library_ids(name):
    own = encoder(_vocabulary(name))
    rng = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice("aB's  \n\t1é²,.—ſ日") for _ in range(40)) for _ in range(500)]
    assert own.encode(texts) == own._library(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_a_fresh_tokenizer(name):
    fresh = Tokenizer.from_file(_vocabulary(name))
    marks = [t.content for t in fresh.get_added_tokens_decoder().values()][:20]
    texts = [t or "" for t in ODD_TEXTS] + [f"a {m} b{m.upper()}" for m in marks] + ["a <|endoftext|> b", "plain words, again"]
    want = [np.array(fresh.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert encoder(_vocabulary(name)).encode(texts) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_common_characters_need_only_the_merge_model(name, monkeypatch):
    own = Encoder(_vocabulary(name))
    characters = [chr(c) for c in (*range(0x20, 0x7F), *range(0xA0, 0x130), *range(0x131, 0x180), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC)]
    texts = [f"a{c} {c}b {c}{c} A{c}b{c}" for c in characters]
    want = own._library(texts)
    monkeypatch.setattr(own, "_library", lambda found: [] if not found else pytest.fail(f"whole texts: {found}"))
    assert own.encode(texts) == want


def test_packing_round_trip(spark, docs):
    path = _vocabulary("word_bpe_49k.json")
    pieces = pack_documents(docs, path, end_id=2, length=256, piece=64).toPandas()
    joined = sorted(b"".join(g.sort_values("start").ids) for d, g in pieces[~pieces.doc_id.isin([5])].groupby("doc_id", dropna=False))
    texts = [r.text or "" for r in docs.where("doc_id IS NULL OR doc_id <> 5").collect()]
    assert joined == sorted(t + b"\x02\0\0\0" for t in encoder(path).encode(texts))
    assert (pieces.ids_crc32 == pieces.ids.map(zlib.crc32)).all()
    by = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (by.cumsum() - pieces.length == pieces.offset).all()
    assert (by.sum() < 256).sum() <= 1 and by.sum().max() == 256
    assert pack_documents(docs.limit(0), path, end_id=2).count() == 0


def _source_shares(pieces, length):
    """Per full sequence, in order, the share of each source."""
    by = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    return by[by.sum(axis=1) == length] / length


@pytest.mark.parametrize("tasks", [1, 8])
def test_sequences_keep_the_corpus_mix_around_a_long_document(spark, tasks):
    rows = [(0, "word " * 60_000, "long")] + [(k, "word " * 99, "short") for k in range(1, 601)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        pieces = pack_documents(docs, _vocabulary("word_bpe_49k.json"), end_id=2, length=2048, piece=128).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert pieces.length.sum() == 60_001 + 600 * 100
    shares = _source_shares(pieces, 2048)
    assert len(shares) == 58
    # All but the last sequences, when a source may have run out.
    assert shares.iloc[:-2]["long"].between(0.4, 0.6).all()


def test_sequences_follow_given_shares_while_sources_last(spark):
    rows = [(k, "word " * 99, "abc"[k % 3]) for k in range(900)] + [(900, "no source", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, _vocabulary("word_bpe_49k.json"), end_id=2, length=2048, piece=128, shares={"a": 3, "b": 1}).toPandas()
    assert pieces.groupby("doc_id").length.sum().tolist() == [100] * 900 + [3]
    shares = _source_shares(pieces, 2048)
    # 30,000 ids of source a last for 19 sequences.
    assert shares.iloc[:18]["a"].between(0.65, 0.85).all() and shares.iloc[:18]["b"].between(0.15, 0.35).all()
    assert shares.iloc[-10:]["c"].min() > 0.9


def test_token_files_round_trip(spark, docs):
    path = _vocabulary("byte_bpe_50k.json")
    files = write_token_files(docs, work_path(spark, "shards"), path, end_id=0)
    rows = read_token_files(files).toPandas().sort_values("start")
    assert (rows.start == rows.n_tokens.cumsum() - rows.n_tokens).all()
    want = sorted(zlib.crc32(i + b"\0\0\0\0") for i in encoder(path).encode([r.text or "" for r in docs.collect()]))
    assert sorted(rows.ids_crc32) == want
    shards = [TokenShard(r.path) for r in files.collect()]
    assert sum(s.get(10**9) is not None for s in shards) == 0
    assert sum(s.get(5, 1) is not None for s in shards) == 1 and sum(s.get(5, 2) is not None for s in shards) == 0


def test_perfect_hash_gives_every_key_its_slot():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(slots(hashes, perfect_hash(hashes))) == list(range(5000))


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(1, 300), rng.choice(["a", "a", "a", "b", "c", None]), "x") for k in range(900)] + [(1000, None, "a", None), (1001, "", "z", None)]
    got = mix_sources(spark.createDataFrame(rows, DOCS)).withColumn("taken", F.col("size") * F.col("copies"))
    sums = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.source_size for r in sums)
    assert sum(r.target for r in sums) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size and abs(r.taken - r.target) <= 20 and r.most <= 2 for r in sums)


def test_near_vectors_and_top_k_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[rng.integers(0, 40, 160)] + rng.normal(size=(160, 16)) * 0.15, base[:5]])
    labels = rng.integers(0, 3, len(vectors))
    rows = [(k, v.tolist(), int(n)) for k, (v, n) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, base[0].tolist(), None), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        root = np.array([root[near[k]].min() for k in range(len(vectors))])
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    assert [(got[k].n_links, got[k].component_id) for k in range(len(vectors))] == [(int(near[k].sum()) - 1, int(root[k])) for k in range(len(vectors))]
    assert all((got[k[0]].n_links, got[k[0]].component_id) == (0, k[0]) for k in odd)

    grid = table.where(finite()).where("vec_id < 900").select("vec_id", F.transform("embedding", lambda x: F.floor(x * 100)).alias("terms"))
    whole = np.floor(vectors * 100)
    found = top_k(grid, grid.where("vec_id % 50 = 0"), k=7).toPandas()
    for query, own in found.groupby("query_id"):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(len(scores)), -scores)) if k != query][:7]
        assert own.sort_values("rank").vec_id.tolist() == order


def test_tables_that_grow_with_the_vectors_are_not_broadcast(spark, capsys):
    rows = [(k, 1, [1.0, k // 2 / 10]) for k in range(8)]
    near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
