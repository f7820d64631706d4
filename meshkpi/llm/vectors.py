"""Embedding near-duplicates by int8 tile products with exact confirmation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.components import connected_components
from meshkpi.llm.work import stored

#: Vectors on either side of a tile product.
TILE = 2048


def unit_bounds(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 form of unit vectors with what is needed to bound a dot product.

    Each row u is scale * q + e with integers q up to 127.  Returns q, scale, and
    the lengths of scale * q and of e.  For two rows, Cauchy-Schwarz gives
    |u.v - scale_u scale_v q_u.q_v| <= |e_u| |scale_v q_v| + |e_v|.
    """
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
    q = np.rint(vectors / scale[:, None])
    near = q * scale[:, None]
    return q.astype(np.int8), scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of int8 rows; float32 holds sums of 1,024 of them."""
    total = np.zeros((len(a), len(b)), dtype=np.float64 if a.shape[1] > 1024 else np.float32)
    for k in range(0, a.shape[1], 1024):
        total += a[:, k : k + 1024].astype(np.float32) @ b[:, k : k + 1024].astype(np.float32).T
    return total


def similar_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine, in double precision, reaches the threshold."""
    lengths = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    qa, sa, na, ea = unit_bounds(a / lengths[0][:, None])
    qb, sb, nb, eb = unit_bounds(b / lengths[1][:, None])
    most = _products(qa, qb) * sa[:, None] * sb[None, :] + ea[:, None] * nb[None, :] + eb[None, :]
    i, j = np.nonzero(most >= cosine - 1e-9)
    sure = np.zeros(len(i), dtype=bool)
    for k in range(0, len(i), 1 << 16):
        part = slice(k, k + (1 << 16))
        dots = np.einsum("ij,ij->i", a[i[part]], b[j[part]])
        sure[part] = dots / (lengths[0][i[part]] * lengths[1][j[part]]) >= cosine
    return i[sure], j[sure]


def _tile_links(cosine: float):
    """Pairs of one tile whose cosine reaches the threshold."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["side"] != 1], rows[rows["side"] != 0]
        none = pd.DataFrame({"a": [], "b": []}, dtype="int64")
        if left.empty or right.empty:
            return none
        found = []
        ids, other = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        b = np.stack(right["embedding"].to_numpy()).astype(float)
        for k in range(0, len(left), 512):
            i, j = similar_pairs(np.stack(left["embedding"].iloc[k : k + 512].to_numpy()).astype(float), b, cosine)
            found.append(np.stack([ids[k + i], other[j]]))
        a, b = np.concatenate(found, axis=1)
        if rows["side"].iat[0] == 2:  # a tile with itself has every pair twice
            a, b = a[a < b], b[a < b]
        return pd.DataFrame({"a": a, "b": b})

    return run


def finite(vector: str = "embedding"):
    """The vector holds only finite numbers, one at least."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine similarity reaches the threshold.

    vectors needs vec_id, embedding and label.  Equal vectors of a label collapse to
    one row with a count.  The rest of a label is cut into blocks, and every two
    blocks meet in one tile: an int8 product with a rigorous error bound rules out
    almost all pairs, and only what may reach the threshold is computed in double
    precision.  Returns one row per vector: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id that links reach) and kept.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, and so do those without a label; vectors of different length never
    link.  Rows that share a vec_id count as vectors of their own but share a
    component.
    """
    number = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    usable = finite() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(usable, F.xxhash64("label", number)).alias("key"), F.when(usable, number).alias("embedding")),
        "vectors",
    )
    distinct = stored(
        rows.where("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("label", "key")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    # A representative's id may stand for several vectors; number pairs by key instead.
    nodes = distinct.select("label", F.col("key").alias("vec_id"), "embedding", F.size("embedding").alias("width"))
    blocks = nodes.groupBy("label", "width").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    tiles = (
        nodes.join(blocks, ["label", "width"])
        .withColumn("own", F.pmod("vec_id", F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "width", "vec_id", "embedding", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                F.when(F.col("own") == F.col("with"), 2).when(F.col("own") < F.col("with"), 0).otherwise(1).alias("side"))
    )
    links = tiles.groupBy("label", "width", "i", "j").applyInPandas(_tile_links(cosine), "a long, b long")
    links = stored(links, "vector-links")

    # These tables grow with the vectors: merge joins keep them off the driver.
    ends = links.union(links.select("b", "a")).toDF("key", "other")
    info = distinct.select(F.col("key").alias("other"), "copies").hint("merge")
    counts = ends.join(info, "other").groupBy("key").agg(F.sum("copies").alias("linked"))
    ids = distinct.select("key", "vec_id").hint("merge")
    edges = links.join(ids.toDF("a", "x"), "a").join(ids.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    shared = rows.join(repeated.hint("merge"), "vec_id", "left_semi").join(distinct.select("label", "key", F.col("vec_id").alias("a")).hint("merge"), ["label", "key"]).select("a", F.col("vec_id").alias("b"))
    components = connected_components(edges.union(shared))
    found = distinct.join(counts.hint("merge"), "key", "left").join(components.hint("merge"), distinct["vec_id"] == components["id"], "left").select(
        "label", "key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.select("vec_id", "label", "key").join(found.hint("merge"), ["label", "key"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
