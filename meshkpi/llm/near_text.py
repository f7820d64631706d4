"""Near-duplicate texts by MinHash, odd sketches and exact confirmation.

1. Every text becomes a set of word shingles.  Texts with equal sets collapse to
   one representative, so exact copies cost one row from here on.
2. The set's MinHash samples are cut into bands; sets that agree on a band share
   a bucket.  At the set similarity of 0.8 a pair misses every band with a
   probability of about three in a million.
3. The same samples are folded into a parity bitmap (odd sketch).  The
   population count of two bitmaps' XOR estimates their similarity and weeds out
   pairs that merely met in a bucket.
4. What remains is confirmed on the full sets, and confirmed pairs are joined
   into components.

A bucket is never expanded into all its pairs.  Its members first meet one hub
member; the hub then leaves and only members that are still in different
components go on, so a bucket with thousands of near copies collapses at once.
What the hubs leave over is compared bitmap by bitmap, in tiles spread over
tasks.  There a second bitmap, of the whole set's parity, bounds the number of
shingles that two texts do not share and rules out nearly every pair below the
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.components import connected_components
from meshkpi.llm.hashing import blocks, mix, pieces, shingles, utf8
from meshkpi.llm.work import stored

BANDS, BAND_ROWS = 32, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8
HUB_PASSES = 2
PARITY_WORDS = 64
TILE = 4096

_random = np.random.Generator(np.random.PCG64(7))
_FLIP = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]
_SCALE = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None] | np.uint32(1)
_SALT = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)


def _samples(sets: np.ndarray) -> np.ndarray:
    """MinHash samples of one non-empty set of 64-bit shingle hashes."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(low), 2048):
        np.minimum(least, ((low[None, k : k + 2048] ^ _FLIP) * _SCALE).min(axis=1), out=least)
    return least


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of samples, as rows of 64-bit words."""
    bit = mix(samples.astype(np.uint64) ^ _SALT[None, :]) % np.uint64(64 * SKETCH_WORDS)
    words = np.zeros((len(samples), SKETCH_WORDS), dtype=np.uint64)
    row = np.repeat(np.arange(len(samples)), SAMPLES)
    np.bitwise_xor.at(words, (row, (bit >> np.uint64(6)).astype(np.int64).ravel()), (np.uint64(1) << (bit & np.uint64(63))).ravel())
    return words


def _band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.astype(np.uint64).reshape(len(samples), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.ravel().view(np.int64)))


def _text_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of shingle hashes of every text, in order."""
    data, offsets = utf8(column)
    for first, last in blocks(offsets):
        words, row, _, _ = pieces(data, offsets[first : last + 1])
        for k in range(last - first):
            yield np.unique(shingles(words[row[k] : row[k + 1]], width))


def _describe(width: int):
    """doc_id, text -> doc_id, set size, set key, band keys and parity bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key, samples = [], [], []
            for own in _text_sets(batch.column(1), width):
                size.append(len(own))
                key.append(int(mix(own).sum(dtype=np.uint64)) if len(own) else 0)
                samples.append(_samples(own) if len(own) else np.zeros(SAMPLES, np.uint32))
            samples = np.array(samples, dtype=np.uint32).reshape(-1, SAMPLES)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(size, pa.int64()),
                    pa.array(np.array(key, dtype=np.uint64).view(np.int64)),
                    _lists(_band_keys(samples)),
                    _lists(_sketches(samples)),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    return run


def _full_sets(width: int):
    """doc_id, text -> id, the sorted set and the parity bitmap of its hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_text_sets(batch.column(1), width))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            bits = [np.bincount((own & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1 for own in sets]
            parity = np.packbits(np.array(bits, np.uint8).reshape(len(sets), -1), axis=1, bitorder="little").view(np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values)), _lists(parity)], names=["id", "shingles", "parity"])

    return run


def _most_differing_bits(similarity: float) -> int:
    """XOR population count that a pair at the similarity practically never exceeds.

    The margin is five standard deviations of the share of equal samples.
    """
    share = max(0.0, similarity - 5 * (similarity * (1 - similarity) / SAMPLES) ** 0.5)
    bits = 64 * SKETCH_WORDS
    return int(np.ceil(bits / 2 * (1 - (1 - 2 / bits) ** (2 * SAMPLES * (1 - share))) + 5))


def _differing_bits(a: str, b: str):
    return sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_WORDS))


def _tile_pairs(most_bits: int, similarity: float):
    """Pairs of one tile that may be similar enough and whose components differ.

    The population count of two parity bitmaps' XOR is at most the number of
    shingles that only one of the sets has, so no similar pair is lost here.
    """
    unshared = (1 - similarity) / (1 + similarity)

    def run(rows: pa.Table) -> pa.Table:
        # Most buckets are small, so what is done once a bucket has to be cheap.
        columns = {c: rows[c].combine_chunks() for c in ("side", "id", "component", "n_shingles", "sketch", "parity")}
        side, ids, component, size = (columns[c].to_numpy(zero_copy_only=False) for c in ("side", "id", "component", "n_shingles"))
        sketch, parity = (columns[c].flatten().to_numpy().view(np.uint64).reshape(len(ids), -1) for c in ("sketch", "parity"))
        others = np.flatnonzero(side != 0)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in np.flatnonzero(side != 1):
            near = others[component[others] != component[k]]
            near = near[np.bitwise_count(sketch[k] ^ sketch[near]).sum(axis=1) <= most_bits]
            apart = np.bitwise_count(parity[k] ^ parity[near]).sum(axis=1)
            near = near[apart <= unshared * (size[k] + size[near]) + 1e-6]
            left.append(np.full(len(near), ids[k]))
            right.append(ids[near])
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_pct: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of similarity_pct or more.

    docs needs doc_id (long) and text; other columns are ignored.  Words are runs
    of anything but ASCII white space, with A-Z lower-cased; a text with fewer
    words than shingle_words is one shingle.  Returns one row per input row:
    doc_id, n_shingles (set size), component_id (smallest doc_id that links
    reach) and kept (whether the row is its component's representative).

    A null or blank text has an empty set, links with nothing and is kept.
    Repeated rows get equal results; rows that share a doc_id count as one
    document with several texts.  A row without a doc_id is kept, with a null
    component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>"
    described = stored(docs.mapInArrow(_describe(shingle_words), schema), "text-sets")

    # One node per distinct set: the smallest doc_id that has it.
    classes = stored(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "text-classes",
    )
    buckets = classes.select(F.explode("bands").alias("bucket"), "id")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(buckets.join(shared, "bucket").select("bucket", "id", "members"), "text-buckets")
    # A text that others were copied from meets more of them than they meet each other.
    central = shared.groupBy("id").agg(F.sum("members").alias("met"))
    buckets = stored(shared.join(central, "id").select("bucket", "id", "met"), "text-buckets")

    members = buckets.select("id").distinct()
    sets = stored(
        docs.join(members, docs.doc_id == members.id, "left_semi").mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>, parity array<long>"),
        "shingle-sets",
    )
    sketches = classes.select("id", "sketch", "n_shingles")
    most_bits = _most_differing_bits(similarity_pct / 100)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        a, b = sketches.alias("a"), sketches.alias("b")
        close = (
            pairs.alias("p").join(a, F.col("p.a") == F.col("a.id")).join(b, F.col("p.b") == F.col("b.id"))
            .where(_differing_bits("a", "b") <= most_bits)
            .where(100 * F.least("a.n_shingles", "b.n_shingles") >= similarity_pct * F.greatest("a.n_shingles", "b.n_shingles"))
            .select("p.a", "p.b")
        )
        common = F.size(F.array_intersect("s.shingles", "t.shingles"))
        union = F.size("s.shingles") + F.size("t.shingles") - common
        return (
            close.alias("p").join(sets.alias("s"), F.col("p.a") == F.col("s.id")).join(sets.alias("t"), F.col("p.b") == F.col("t.id"))
            .where(100 * common >= similarity_pct * union)
            .select("p.a", "p.b")
        )

    # Texts that share a doc_id are linked through it.
    links = described.where("n_shingles > 0").join(
        classes.select("set_key", "n_shingles", "id"), ["set_key", "n_shingles"]
    ).where("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("b"))
    links = stored(links.join(repeated, "b", "left_semi").select("a", "b").distinct(), "text-links")

    left = buckets.withColumn("component", F.col("id"))
    components = None
    for turn in range(HUB_PASSES):
        order = F.struct(-F.col("met") if turn == 0 else F.xxhash64("id", F.lit(turn)), "id")
        hubs = left.groupBy("bucket").agg(F.min(order)["id"].alias("hub"), F.min_by("component", order).alias("hub_component"))
        pairs = (
            left.join(hubs, "bucket").where("component <> hub_component")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        )
        links = stored(links.union(confirmed(pairs)).distinct(), "text-links")
        components = stored(connected_components(links), "text-components")
        left = buckets.join(components, "id", "left").select("bucket", "id", "met", F.coalesce("component", "id").alias("component"))
        open_ = left.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("members")).where("lo <> hi")
        if turn == 0:  # a pair has met its only other member
            open_ = open_.where("members > 2")
        left = stored(left.join(open_.select("bucket"), "bucket"), "text-buckets")
        if left.isEmpty():
            break
    else:
        counts = left.groupBy("bucket").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
        tiles = (
            left.join(counts, "bucket").join(sketches, "id").join(sets.select("id", "parity").dropDuplicates(["id"]), "id")
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("bucket", "id", "component", "sketch", "parity", "n_shingles", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                    F.when(F.col("own") == F.col("with"), 2).when(F.col("own") < F.col("with"), 0).otherwise(1).alias("side"))
        )
        pairs = tiles.groupBy("bucket", "i", "j").applyInArrow(_tile_pairs(most_bits, similarity_pct / 100), "a long, b long").distinct()
        links = stored(links.union(confirmed(pairs)).distinct(), "text-links")
        components = connected_components(links)

    found = classes.select("set_key", "n_shingles", "id").join(components, "id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        described.select("doc_id", "n_shingles", "set_key").join(found, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )
