"""Mix sources to target token shares by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.  Among
all rates between 0 and a maximum that give a source its target number of words,
the ones closest to "every document once" (in relative entropy) are an
exponential function of document size.  The one free factor per source solves a
convex dual problem by Newton steps, on the source's size histogram.  Rates
become whole copies by error diffusion from the largest document to the
smallest, so a source misses its target by less than a small document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshkpi.llm.work import stored

WORD = "[^\\x20\\x09-\\x0D]+"
#: Documents rounded together.
PART_DOCUMENTS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Word targets per source.

    sizes has one row per source: source, source_size (and more).  Sources in
    code point order, null last, take the weights in turn and share total_share
    times all words by weight.  No target exceeds most times its source's size;
    what that cuts off is shared again by weight among the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1)
    sizes = stored(sizes.withColumn("weight", weight), "source-weights")
    full, level, capped = most * F.col("source_size"), 0.0, -1
    while True:
        at_most = F.col("weight") * level >= full
        words, taken, free, now = sizes.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum(F.when(at_most, full)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("weight"))), F.lit(0.0)), F.count_if(at_most),
        ).first()
        if now == capped or not free:
            break
        capped, level = now, (total_share * words - taken) / free
    return sizes.select("source", "source_size", F.when(at_most, full).otherwise(F.col("weight") * level).alias("target"))


def _tilt(most: float):
    """Histogram of one source -> the factor that meets its target.

    Newton's method on the dual, kept inside a shrinking bracket because the
    maximum rate makes the slope jump.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        size, documents = rows["size"].to_numpy(float), rows["documents"].to_numpy(float)
        target, words = float(rows["target"].iat[0]), float((size * documents).sum())
        if target >= most * words * (1 - 1e-12):
            tilt = np.inf
        elif target <= 0:
            tilt = -np.inf
        else:
            scaled, low, high, tilt = size / size.max(), -1e6, 1e6 * np.log(most), 0.0
            for _ in range(200):
                rate = np.minimum(most, np.exp(np.minimum(tilt * scaled, 700)))
                miss = (documents * size * rate).sum() - target
                if abs(miss) <= 1e-9 * target:
                    break
                low, high = (low, tilt) if miss > 0 else (tilt, high)
                slope = (documents * size * scaled * rate * (rate < most)).sum()
                step = tilt - miss / slope if slope > 0 else np.inf
                tilt = step if low < step < high else (low + high) / 2
            tilt /= size.max()
        return pd.DataFrame({"source": rows["source"].iloc[:1], "tilt": [tilt]})

    return run


def _copies(most: int):
    """Whole copies of the documents of one part, words carried from one to the next."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=[False, True])
        carry, copies = 0.0, []
        for size, rate in zip((rows["size"] * rows["repeats"]).tolist(), rows["rate"].tolist(), strict=True):
            carry += rate * size
            n = min(most, max(0, int(carry / size + 0.5))) if size else int(rate + 0.5)
            carry -= n * size
            copies.append(n)
        return pd.DataFrame({"key": rows["key"], "copies": np.array(copies, dtype="int64")})

    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """Number of copies of every document that brings its source to its target.

    docs needs doc_id, source and text.  Returns one row per input row: key (a
    hash of the three columns), doc_id, size (words: runs of anything but ASCII
    white space), source_size, target (both of its source) and copies, 0 to
    most_copies.  Results depend on the rows alone, so reruns agree.

    Null counts as a source of its own.  A null or blank text has size 0, counts
    for no target and is taken once.  Equal rows get equal copies.
    """
    sized = stored(
        docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_documents"))
    targets = stored(source_targets(sizes, weights, total_share, most_copies).join(sizes.select(F.col("source").alias("s"), "source_documents"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "source-targets")

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left["source"].eqNullSafe(right["_source"])).drop("_source")

    histogram = with_source(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents")), targets.select("source", "target"))
    tilts = stored(histogram.groupBy("source").applyInPandas(_tilt(most_copies), "source string, tilt double"), "source-tilts")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.least(F.lit(float(most_copies)), F.exp(F.col("tilt") * F.col("size"))))
    documents = sized.groupBy("key", "source", "size").agg(F.count("*").alias("repeats"))
    parts = (
        with_source(with_source(documents, tilts.union(targets.where("source_size = 0").select("source", F.lit(0.0)))), targets.select("source", "source_documents"))
        .select("key", "source", "size", "repeats", rate.alias("rate"), F.pmod("key", F.ceil(F.col("source_documents") / PART_DOCUMENTS)).alias("part"))
    )
    copies = parts.groupBy("source", "part").applyInPandas(_copies(most_copies), "key long, copies long")
    return with_source(sized, targets.select("source", "source_size", "target")).join(copies, "key").select("key", "doc_id", "size", "source_size", "target", "copies")
