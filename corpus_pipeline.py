"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read back by the next: drop toxic
documents, delete passages that an earlier document has, keep one document of each
group of near copies, bring the sources to their target shares, pack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshkpi.llm.line_dedup import delete_shared_passages
from meshkpi.llm.mixing import WORD, mix_sources
from meshkpi.llm.near_text import near_duplicates
from meshkpi.llm.packing import pack_documents
from meshkpi.llm.queries import TOXIC, held_out, vocabulary
from meshkpi.llm.toxicity import fit_toxicity, score_toxicity
from meshkpi.llm.work import stored
from meshkpi.sources.storage import read_table

#: Words of the shortest passage that is deleted where it is repeated.
PASSAGE_WORDS = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below the bar; blank ones stay."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without what an earlier one has.

    One that loses passages and has fewer words left than a passage goes: its rest is
    a scrap of a copy.  Documents that lose nothing stay as they are, blank ones,
    repeated rows and rows with nulls included.
    """
    cut = delete_shared_passages(docs, least_words=PASSAGE_WORDS)
    left = cut.where((F.col("deleted_words") == 0) | (F.regexp_count("text", F.lit(WORD)) >= PASSAGE_WORDS))
    length = F.when(F.col("deleted_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words.

    Of repeated rows one stays, and blank texts are copies of nothing.  Rows without
    a doc_id stay.
    """
    docs = docs.dropDuplicates()
    gone = near_duplicates(docs, shingle_words=5, similarity_pct=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares.

    Null is a source of its own, blank texts are taken once, and repeated rows get
    the same number of copies each.
    """
    copies = mix_sources(docs).select("key", "copies").distinct().where("copies > 0")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.xxhash64("doc_id", "source", "text").alias("key"))
    return keyed.join(copies, "key").select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4096.

    A null or blank text is its end mark; repeated rows are packed as often as they occur.
    """
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_passages),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
