"""Delete passages that a document shares with an earlier one.

A passage may begin and end anywhere, also inside a line, and may be wrapped
differently: texts are compared as rows of words.  A word is deleted if it lies in a
window of so many words that an earlier document has, wherever it stands there.

Few windows need to be compared one by one.  Each has a mark, the smallest hash of the
short word runs in it, so equal windows have equal marks and neighbours mostly share
one.  Windows whose mark no other document has are left out.  The others are compared
as stretches, the neighbours of one mark together; where a mark has different
stretches, as at the ends of a passage, window by window.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.hashing import blocks, pieces, shingles, utf8
from meshkpi.llm.work import stored

#: Marks are looked up by their last bits, some more than it takes to count the marks and
#: so many at most (256 MB).  Two marks that agree there cost time, not accuracy.
SPARE_BITS, MOST_BITS = 6, 31
#: Bits in one row of Spark's bitmaps.
BITMAP_ROW = 1 << 15

_STRETCH = "doc_id long, version long, first int, windows int, mark long, hash long"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every width neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(least_words: int, marks: Broadcast | None, single: bool):
    """doc_id, version, text -> stretches of windows, or single windows, that have one of the marks."""
    run_words = max(1, least_words // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for top, bottom in blocks(offsets):
                words, begin, _, _ = pieces(data, offsets[top : bottom + 1], fold=False)
                if len(words) < least_words:
                    continue
                row = np.repeat(np.arange(bottom - top), np.diff(begin))
                at = np.flatnonzero(row[: len(words) - least_words + 1] == row[least_words - 1 :])
                if not len(at):
                    continue
                row, mark = row[at], _lowest(shingles(words, run_words), least_words - run_words + 1)[at]
                opens = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])])
                size = np.diff(np.r_[opens, len(at)])
                hashes = shingles(words, least_words)[at]
                if not single:
                    hashes = np.add.reduceat(hashes, opens)
                if marks is not None:
                    known = _is_known(mark[opens], marks.value)
                    hashes = hashes[np.repeat(known, size) if single else known]
                    opens, size = opens[known], size[known]
                if single:
                    opens = np.repeat(opens - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
                    size = np.ones(len(opens), np.int64)
                place = pa.array(top + row[opens])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(place), batch.column(1).take(place), pa.array((at[opens] - begin[row[opens]]).astype(np.int32)),
                        pa.array(size.astype(np.int32)), pa.array(mark[opens].view(np.int64)), pa.array(hashes.view(np.int64)),
                    ],
                    names=["doc_id", "version", "first", "windows", "mark", "hash"],
                )

    return run


def _bitmap(marks: DataFrame) -> Broadcast:
    """The last bits of all marks, for every task."""
    marks = stored(marks.select("mark"), "marks")
    size = 1 << min(MOST_BITS, max(BITMAP_ROW, marks.count()).bit_length() + SPARE_BITS)
    bit = F.col("mark").bitwiseAND(F.lit(size - 1)) + 1  # Spark counts from 1
    rows = marks.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row, own in rows.toLocalIterator():
        start = (row - 1) * BITMAP_ROW // 8
        bits[start : start + len(own)] = np.frombuffer(own, np.uint8)
    return marks.sparkSession.sparkContext.broadcast(bits)


def _is_known(marks: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether a bitmap has the last bits of each mark."""
    bit = marks & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _is_marked(marks: Broadcast):
    """Whether a value may be among the marks of a bitmap."""

    @F.arrow_udf("boolean")
    def marked(values: pa.Array) -> pa.Array:
        return pa.array(_is_known(values.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64), marks.value))

    return marked


def _with_earlier_copy(stretches: DataFrame) -> DataFrame:
    """Stretches that a document with a smaller doc_id has too."""
    owners = stretches.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("hash", "owner")
    return stretches.join(owners, "hash").where("owner < doc_id").select("doc_id", "version", "first", "windows")


def _cut(text: bytes, stretches: list[dict], least_words: int) -> tuple[str, list[dict]]:
    """A text without the words of the stretches, and the deleted blocks."""
    _, _, start, end = pieces(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    change = np.zeros(len(start) + 2, np.int64)
    first, windows = (np.array([s[name] for s in stretches]) for name in ("first", "windows"))
    np.add.at(change, first + 1, 1)
    np.add.at(change, first + windows + least_words, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0))
    out, at, deleted = [], 0, []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        before, after = int(end[a - 1]) if a else 0, int(start[b]) if b < len(start) else len(text)
        left, right = text[before : start[a]], text[end[b - 1] : after]
        # One of the two gaps stays between the words around: a line break, if there is one.
        gap = b"" if not a else right if b == len(start) or (b"\n" in right and b"\n" not in left) else left
        out += [text[at:before], gap]
        at = after
        deleted.append({"first": a, "last": b - 1, "words": b - a})
    return b"".join([*out, text[at:]]).decode(), deleted


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, ordered by the first item, that also rises in the second."""
    ends: list[int] = []
    at: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(ends, b)
        if pile == len(ends):
            ends.append(b)
            at.append(k)
        else:
            ends[pile], at[pile] = b, k
        back[k] = at[pile - 1] if pile else -1
    run, k = [], at[-1] if at else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of two sequences, rising on both sides."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 >= a1 or b0 >= b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {b[k]: k for k in range(b0, b1) if once_b[b[k]] == 1}
        anchors = _increasing([(k, where[a[k]]) for k in range(a0, a1) if once_a[a[k]] == 1 and a[k] in where])
        for (p, q), (r, s) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)], strict=True):
            if anchors:
                todo.append((p + 1, r, q + 1, s))
        found.extend(anchors)
    return sorted(found)


def delete_shared_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Take passages of least_words words or more out of all documents but the first.

    docs needs doc_id (its order says which document is earlier) and text; other
    columns pass through, except that text is replaced and deleted_blocks and
    deleted_words are added (or replaced).  Words are separated by white space, and
    upper and lower case differ.  deleted_blocks lists the first and last word number
    (from 0) and the words of each deleted passage, null if there is none.  docs is
    read several times.

    A text that is nothing but shared passages becomes empty.  Null and blank
    texts, and rows without a doc_id, stay as they are.  Equal rows are treated
    alike and keep what no earlier document has; rows that share a doc_id are not
    compared with each other.
    """
    docs = docs.drop("deleted_blocks", "deleted_words")
    version = F.coalesce(F.xxhash64("text"), F.lit(0))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"), "text")

    def stretches(marks: Broadcast | None = None, single: bool = False) -> DataFrame:
        return texts.mapInArrow(_stretches(least_words, marks, single), _STRETCH)

    shared = stretches().groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    whole = stored(stretches(_bitmap(shared)), "shared-stretches")
    differing = whole.groupBy("mark").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b")
    single = stored(stretches(_bitmap(differing), single=True), "shared-windows")
    found = (
        _with_earlier_copy(whole).union(_with_earlier_copy(single))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
        .agg(F.collect_set(F.struct("first", "windows")).alias("_stretches"))
    )

    @F.arrow_udf("text string, blocks array<struct<first: long, last: long, words: long>>")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        rows = [_cut(t.as_py().encode(), f.as_py(), least_words) if f.is_valid else (None, None) for t, f in zip(text, found, strict=True)]
        block = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("words", pa.int64())])
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(block))], names=["text", "blocks"])

    # Only texts that may lose something take part in the join; hashing the stretches
    # spares it from sorting, and spilling, whole texts.
    found = stored(found, "shared-passages")
    version = F.coalesce(F.xxhash64("text"), F.lit(0))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col("doc_id").cast("long").alias("_doc"), version.alias("_version"))
    maybe = F.coalesce(_is_marked(_bitmap(found.select(F.col("_version").alias("mark"))))(F.col("_version")), F.lit(False))
    sure = rows.where(~maybe).withColumn("_stretches", F.lit(None).cast(found.schema["_stretches"].dataType))
    joined = sure.unionByName(rows.where(maybe).join(found.hint("shuffle_hash"), ["_doc", "_version"], "left"))
    # Texts that stay whole are not sent to Python.
    joined = joined.withColumn("_cut", cut(F.when(F.col("_stretches").isNotNull(), F.col("document.text")), "_stretches"))
    names = [F.coalesce("_cut.text", "document.text").alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns]
    deleted = F.coalesce(F.aggregate("_cut.blocks", F.lit(0).cast("long"), lambda n, b: n + b["words"]), F.lit(0))
    return joined.select(*names, F.col("_cut.blocks").alias("deleted_blocks"), deleted.cast("long").alias("deleted_words"))
