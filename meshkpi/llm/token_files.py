"""Token files with constant-time access by document.

A shard holds the ids of a range of documents, in ascending order, as raw
integers: two bytes each where the vocabulary allows it, else four.  Its index is
a minimal perfect hash: every document's key has a slot of its own among exactly
as many slots as there are documents.  The slot stores a fingerprint, which tells
foreign keys apart, and the document's number, whose offsets say where its ids lie.

    payload | keys int64 | ends int64 | fingerprints uint32 | numbers uint32
            | level bits uint64 ... | description (JSON) | its length uint64

The hash has levels.  A key takes its place in the first level where no other key
that got so far wants the same place; the slot is the number of places taken
before it.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshkpi.llm.hashing import mix
from meshkpi.llm.tokens import encoded, encoder
from meshkpi.llm.work import stored

#: Places per key that is left, on each level.
ROOM = 2.0
#: The key of documents without an id; they come first.
NO_ID = -(1 << 63)
_MANIFEST = "shard long, path string, documents long, ids long"


def _hashed(keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) ^ mix(repeats.astype(np.uint64) + np.uint64(1)))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Level bits (as 64-bit words) of a minimal perfect hash of distinct hashes."""
    levels = []
    while len(hashes):
        words = max(1, int(np.ceil(len(hashes) * ROOM / 64)))
        place = _places(hashes, len(levels), 64 * words)
        alone = np.bincount(place.astype(np.int64), minlength=64 * words) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        hashes = hashes[~alone[place]]
    return levels


def slots(hashes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each hash; -1 if no level has a place for it."""
    found, before = np.full(len(hashes), -1, dtype=np.int64), 0
    for number, words in enumerate(levels):
        place = _places(hashes, number, 64 * len(words))
        word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        counts = np.bitwise_count(words).astype(np.int64)
        rank = np.r_[0, np.cumsum(counts)]
        here = (found < 0) & ((words[word] >> bit) & np.uint64(1)).astype(bool)
        low = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
        found[here] = (before + rank[word] + low)[here]
        before += int(rank[-1])
    return found


class TokenShard:
    """Reads one shard; get() finds a document without a search."""

    def __init__(self, path: str) -> None:
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        about = json.loads(self.file.read_at(length, size - 8 - length))
        self.kind, n = np.dtype(about["ids"]), about["documents"]
        index = self.file.read_at(size - 8 - length - about["payload"], about["payload"])
        parts = [("keys", "<i8", n), ("ends", "<i8", n), ("fingerprints", "<u4", n), ("numbers", "<u4", n)]
        at = 0
        for part, kind, count in parts:
            setattr(self, part, np.frombuffer(index, kind, count, at))
            at += count * np.dtype(kind).itemsize
        self.levels = []
        for count in about["levels"]:
            self.levels.append(np.frombuffer(index, "<u8", count, at))
            at += 8 * count

    def find(self, keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Document numbers of keys, -1 for those that the shard does not hold."""
        hashes = _hashed(keys, repeats)
        slot = slots(hashes, self.levels)
        if not len(self.numbers):
            return slot
        known = (slot >= 0) & (self.fingerprints[slot] == (hashes >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.numbers[slot].astype(np.int64), -1)

    def ids(self, number: int) -> np.ndarray:
        """Ids of the document with this number in the shard."""
        first = int(self.ends[number - 1]) if number else 0
        width = self.kind.itemsize
        return np.frombuffer(self.file.read_at((int(self.ends[number]) - first) * width, first * width), self.kind)

    def get(self, doc_id: int, repeat: int = 0) -> np.ndarray | None:
        """Ids of a document (of its repeat-th row, if several share the id), or None."""
        number = int(self.find(np.array([doc_id]), np.array([repeat]))[0])
        return None if number < 0 else self.ids(number)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and write them as shards below folder, in ascending doc_id order.

    docs needs doc_id and text; a null text is empty, and end_id closes every
    document.  Rows that share a doc_id are kept as repeats 0, 1, ... in order of
    their text.  Rows without a doc_id come first and share the key NO_ID.  folder is
    a URI that all machines share (file, hdfs, s3, gs).

    Returns the manifest: shard, path, documents and ids.  A task that is retried
    writes a new file; only files in the manifest count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.ids"
        system, name = fs.FileSystem.from_uri(folder)
        system.create_dir(name, recursive=True)
        kind = "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        keys, lengths = [np.zeros(0, np.int64)], [0]
        with system.open_output_stream(posixpath.join(name, posixpath.basename(path))) as out:
            for batch in batches:
                keys.append(batch.column(0).to_numpy())
                for ids in encoded(batch.column(1), tokenizer):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(kind)
                    out.write(ids.tobytes())
                    lengths.append(len(ids))
            keys, ends = np.concatenate(keys), np.cumsum(lengths)[1:]
            first = np.searchsorted(keys, keys)
            hashes = _hashed(keys, np.arange(len(keys)) - first)
            levels = perfect_hash(hashes)
            slot = slots(hashes, levels)
            fingerprints, numbers = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4")
            fingerprints[slot], numbers[slot] = (hashes >> np.uint64(32)).astype("<u4"), np.arange(len(keys))
            for part in (keys.astype("<i8"), ends.astype("<i8"), fingerprints, numbers, *levels):
                out.write(part.tobytes())
            total = int(ends[-1]) if len(ends) else 0
            about = json.dumps({"ids": kind, "documents": len(keys), "payload": total * np.dtype(kind).itemsize, "levels": [len(x) for x in levels]}).encode()
            out.write(about + len(about).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "documents": [len(keys)], "ids": [total]})

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, _MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Look every stored document up again.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end
    id) and ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = TokenShard(path)
                number = shard.find(shard.keys, np.arange(len(shard.keys)) - np.searchsorted(shard.keys, shard.keys))
                ends = shard.ends[number]
                lengths = np.diff(np.r_[0, shard.ends])[number]
                crc = [zlib.crc32(shard.ids(k).astype("<u4").tobytes()) for k in number.tolist()]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(shard.keys, mask=shard.keys == NO_ID), "start": base + ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(crc, pa.int64())})

    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.where("documents > 0").select("path", before.alias("base"))
    return shards.repartition(max(1, manifest.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
