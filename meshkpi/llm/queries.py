"""The training-data operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.llm import divergence, infilling, language_model, licenses, line_dedup, mixing, near_text, packing, personal_data, token_files, top_k, toxicity, vectors
from meshkpi.sources.storage import read_table, work_path

#: Score from which a text counts as toxic.
TOXIC = 0.7


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts whose word pairs agree to 80 percent, grouped."""
    return near_text.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, similarity_pct=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, on a grid of 1/1024."""
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    grid = read_table(spark, tables_dir, "embeddings").where(vectors.finite()).select("vec_id", terms.alias("terms"))
    return top_k.top_k(grid, grid.where("vec_id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of half as much again as the corpus."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), total_share=1.5, most_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=2, length=4096, keep_ids=False)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and look each one up again."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), work_path(spark, "token-shards"), vocabulary("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(files)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, grouped."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.98)


def held_out():
    """Documents whose labels are kept for judging, never for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), F.col("toxic_passages").alias("passages"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return line_dedup.delete_shared_passages(read_table(spark, tables_dir, "documents")).select("doc_id", "deleted_words", "deleted_blocks", "text")


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices in all documents."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, learned from nine tenths of the documents."""
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", kept_out.alias("held_out"), "text")
    model = language_model.fit_language_model(docs.where("NOT held_out"))
    return language_model.score_language(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that tell them apart."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"), least_documents=30, top_terms=50)


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with hashes of it and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"), seed=7, rate_pct=100, suffix_first_pct=50)
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
