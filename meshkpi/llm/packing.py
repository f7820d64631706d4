"""Pack documents into fixed-length token sequences that follow a target source mix.

Each source has a target share of every sequence.  Documents are dealt over tasks at
random; there each source has a queue, and deficit round robin fills one sequence
after another: a round credits every source with its share of a sequence, and a source
sends pieces of its documents as long as its credit covers them.  What is left of the
credit counts in later rounds, also for a source whose queue is empty.  While a source
is owed a piece and has none, the others wait, up to a bound.  What waits at the end of
a task, with the credits, is packed together with that of other tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.tokens import encoded
from meshkpi.llm.work import stored

#: Tasks whose waiting documents are packed together at the end.
TASKS_TOGETHER = 16
#: Ids that a task keeps waiting for a missing source (1 MB).
MOST_WAITING = 1 << 18
#: Sources below this share of the corpus count as having it, so at most 10,000 shares are sent to tasks.
LEAST_SHARE = 1e-4

_PIECE = [
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("source", pa.string()), ("ids", pa.binary()), ("credit", pa.float64()), ("task", pa.int64()),
]
_PIECE_SQL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, ids binary, credit double, task long"


class Packer:
    """Queues of one task and the sequence being filled."""

    def __init__(self, shares: dict[str | None, float], length: int, piece: int, first_id: int, keep_ids: bool) -> None:
        self.shares, self.length, self.piece, self.sequence, self.keep_ids = shares, length, piece, first_id, keep_ids
        self.queues: dict[str | None, deque] = defaultdict(deque)
        self.credit: dict[str | None, float] = defaultdict(float)
        self.waiting = 0
        self.open: list[tuple] = []
        self.used = 0
        self.full: list[tuple] = []

    def add(self, source: str | None, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        """Queue consecutive ids of a document."""
        self.queues[source].append((doc_id, start, memoryview(ids), doc_tokens))
        self.waiting += len(ids) // 4

    def _send(self, source: str | None, most: int) -> int:
        doc_id, start, ids, doc_tokens = self.queues[source].popleft()
        most = min(most, self.length - self.used)
        part, rest = bytes(ids[: 4 * most]), ids[4 * most :]
        if rest:
            self.queues[source].appendleft((doc_id, start + most, rest, doc_tokens))
        sent = len(part) // 4
        self.open.append((doc_id, start, sent, zlib.crc32(part), doc_tokens, self.sequence, self.used, source, part))
        self.used += sent
        self.waiting -= sent
        if self.used == self.length:
            self.full += self.open if self.keep_ids else [(*row[:8], None) for row in self.open]
            self.open, self.used, self.sequence = [], 0, self.sequence + 1
        return sent

    def fill(self, most_waiting: int = 0) -> None:
        """Fill sequences until a source is missing and no more ids wait than allowed."""
        while self.waiting:
            missing = [s for s in self.shares if not self.queues.get(s)]
            if self.waiting <= most_waiting and any(self.credit[s] >= self.piece for s in missing):
                return
            for source in missing:
                self.credit[source] += self.length * self.shares[source]
            ready = {s: self.shares.get(s, 0) or LEAST_SHARE for s, queue in self.queues.items() if queue}
            total = sum(ready.values())
            for source, share in ready.items():
                self.credit[source] += self.length * share / total
                queue = self.queues[source]
                while queue and self.credit[source] >= min(self.piece, len(queue[0][2]) // 4):
                    self.credit[source] -= self._send(source, self.piece)

    def rest(self) -> list[tuple]:
        """What lies in the unfinished sequence and the queues, in order, and the credits."""
        rows = list(self.open)
        for source, queue in self.queues.items():
            rows += [(doc_id, start, len(ids) // 4, None, doc_tokens, None, None, source, bytes(ids)) for doc_id, start, ids, doc_tokens in queue]
        credit = dict(self.credit)
        for row in self.open:
            credit[row[7]] += row[2]
        pieces = [(*row[:5], self.sequence, place, *row[7:], None) for place, row in enumerate(rows)]
        return pieces + [(None, 0, 0, None, 0, self.sequence, len(rows), source, b"", owed) for source, owed in credit.items()]


def _rows(pieces: list[tuple], task: int | None = None) -> pa.RecordBatch:
    """Piece rows; those to be packed again name their group of tasks."""
    rows = [(*row[:9], row[9] if len(row) > 9 else None, task) for row in pieces]
    columns = list(zip(*rows, strict=True)) or [[]] * len(_PIECE)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _PIECE, strict=True)], names=[n for n, _ in _PIECE])


def corpus_shares(docs: DataFrame) -> dict[str | None, float]:
    """Each source's share of all text, in bytes, a document's end counted as one."""
    sizes = stored(docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.sum(F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).alias("size")), "source-bytes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    return {source: size / total for source, size in sizes.where(F.col("size") >= LEAST_SHARE * total).collect()}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, piece: int = 512, keep_ids: bool = True, shares: dict[str | None, float] | None = None) -> DataFrame:
    """Cut the documents' token ids into pieces that fill sequences of length ids.

    docs needs doc_id, source and text; tokenizer is the path of a vocabulary file
    that every machine can read.  end_id closes each document.  Returns one row per
    piece: doc_id, start (its place in the document), length, ids_crc32 (of its ids
    as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset (its
    place in the sequence), source and, with keep_ids, the ids themselves.

    shares gives the sources' target shares of a sequence, by default those that they
    have of the corpus.  A full sequence is about a piece or two away from them as long as
    all sources last.  No document is left out: what exceeds the targets, and sources
    without one, come last.

    Every id lies in one piece.  All sequences are full, except one for every
    TASKS_TOGETHER tasks.  Pieces are cut at piece ids or at a document's or a
    sequence's end.  A null or blank text is its end id alone; null is a source of
    its own; equal rows are packed as often as they occur.
    """
    closing = end_id.to_bytes(4, "little")
    shares = corpus_shares(docs) if shares is None else {s: share / sum(shares.values()) for s, share in shares.items() if share > 0}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer = Packer(shares, length, piece, task << 32, keep_ids)
        for batch in batches:
            for doc_id, source, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encoded(batch.column(2), tokenizer), strict=True):
                packer.add(source, doc_id, 0, ids + closing, len(ids) // 4 + 1)
            packer.fill(MOST_WAITING)
            yield _rows(packer.full)
            packer.full = []
        yield _rows(packer.rest(), task // TASKS_TOGETHER)

    def pack_rest(key: tuple, pieces: pa.Table) -> pa.Table:
        packer = Packer(shares, length, piece, (1 << 62) + (key[0].as_py() << 32), keep_ids)
        for row in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            if row["credit"] is None:
                packer.add(row["source"], row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
            else:
                packer.credit[row["source"]] += row["credit"]
        packer.fill()
        last = packer.open if keep_ids else [(*row[:8], None) for row in packer.open]
        return pa.Table.from_batches([_rows(packer.full + last)])

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    packed = stored(dealt.repartition(F.xxhash64("doc_id", "text")).mapInArrow(pack, _PIECE_SQL), "packed")
    rest = packed.where("task IS NOT NULL").groupBy("task").applyInArrow(pack_rest, _PIECE_SQL)
    return packed.where("task IS NULL").union(rest).drop("credit", "task", *([] if keep_ids else ["ids"]))
