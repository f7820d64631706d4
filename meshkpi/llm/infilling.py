"""Turn documents into fill-in-the-middle examples.

A document is cut between lines into a prefix, a middle and a suffix, and written
with the middle last.  To find the cuts, a rolling hash splits the text into chunks
wherever the last bytes have a certain look, so copied passages give equal chunks
in every document.  What a chunk says about cuts, its line ends and its number of
characters, is remembered by its content.  Summed over a document's chunks, these
counts lead straight to the chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.hashing import blocks, utf8

#: Bytes that the rolling hash sees, a power of two.
WINDOW = 32
#: A chunk ends on average after so many bytes (a power of two), and at the latest after MOST_BYTES.
MEAN_BYTES = 1 << 10
MOST_BYTES = 1 << 14
#: Remembered chunks, at most 64 MB.
_REMEMBERED = 1 << 12

_GEAR = np.random.Generator(np.random.PCG64(20260302)).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Second and later bytes of a UTF-8 character.
_LATER_BYTES = bytes(range(0x80, 0xC0))


def chunk_ends(text: np.ndarray) -> np.ndarray:
    """Where the rolling hash of the bytes before ends a chunk."""
    rolled = _GEAR[text]
    width = 1
    while width < WINDOW:  # each step doubles the bytes that a value sums up
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    return np.flatnonzero(rolled < np.uint32((1 << 32) // MEAN_BYTES)) + 1


def _characters(part: bytes) -> int:
    return len(part.translate(None, _LATER_BYTES))


@lru_cache(maxsize=_REMEMBERED)
def _summary(chunk: bytes) -> tuple[np.ndarray, int]:
    """Places after the line ends of a chunk, and its number of characters."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) == 0x0A) + 1, _characters(chunk)


class Lines:
    """Line ends of one text, found through its chunks."""

    def __init__(self, text: bytes, ends: list[int]) -> None:
        """ends are the places where chunks end, in order; the last chunk may be left open."""
        edges = [0]
        for end in [*ends, len(text)]:
            edges += range(edges[-1] + MOST_BYTES, end, MOST_BYTES)
            if end > edges[-1]:
                edges.append(end)
        self.text, self.edges = text, edges
        self.chunks = [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        found = [_summary(chunk) for chunk in self.chunks]
        self.lines = list(accumulate((len(own) for own, _ in found), initial=0))
        self.characters = list(accumulate((n for _, n in found), initial=0))
        self.count = self.lines[-1] + (not text.endswith(b"\n") and text != b"")

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first so many lines."""
        if lines > self.lines[-1]:
            return len(self.text), self.characters[-1]
        if not lines:
            return 0, 0
        k = bisect_left(self.lines, lines) - 1
        at = int(_summary(self.chunks[k])[0][lines - self.lines[k] - 1])
        return self.edges[k] + at, self.characters[k] + _characters(self.chunks[k][:at])


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id alone."""
    hashed = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(hashed[k : k + 8], 16) for k in (0, 8, 16, 24)]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate_pct: int = 100, suffix_first_pct: int = 50, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Add output, form, lines, prefix_chars and middle_chars to docs.

    docs needs doc_id and text; other columns pass through, except that columns with
    the added names are replaced.  A text is cut after two numbers of lines drawn from
    its doc_id and the seed.  rate_pct of the documents are rewritten, in one of two
    forms that mark prefix, suffix and middle: "psm" in that order, or, for
    suffix_first_pct of them, "spm" with the suffix first.

    The others, empty and null texts and texts that contain a mark have the form
    "plain": output is the text itself and the two lengths are null.  prefix_chars and
    middle_chars count characters.  Equal rows are treated alike, and documents
    without a doc_id are cut at the same share of their lines.
    """
    added = ["output", "form", "lines", "prefix_chars", "middle_chars"]
    docs = docs.drop(*added)
    before, after, middle = (m.encode() for m in marks)

    def example(doc_id: int | None, text: bytes, ends: list[int]) -> tuple:
        own = Lines(text, ends)
        one, other, chosen, order = _draws(seed, doc_id)
        if not text or any(m in text for m in (before, after, middle)) or chosen % 100 >= rate_pct:
            return text, "plain", own.count, None, None
        (a, a_chars), (b, b_chars) = (own.cut(n) for n in sorted((one % (own.count + 1), other % (own.count + 1))))
        if order % 100 < suffix_first_pct:
            parts, form = (after, text[b:], before, text[:a], middle, text[a:b]), "spm"
        else:
            parts, form = (before, text[:a], after, text[b:], middle, text[a:b]), "psm"
        return b"".join(parts), form, own.count, a_chars, b_chars - a_chars

    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    @F.arrow_udf("output string, form string, lines long, prefix_chars long, middle_chars long")
    def examples(doc_id: pa.Array, text: pa.Array) -> pa.Array:
        data, offsets = utf8(text)
        ids, rows = doc_id.to_pylist(), []
        for first, last in blocks(offsets):
            base = int(offsets[first])
            ends = chunk_ends(data[base : int(offsets[last])]) + base
            cut = np.searchsorted(ends, offsets[first : last + 1] + 1)
            for k in range(first, last):
                start = int(offsets[k])
                rows.append(example(ids[k], data[start : int(offsets[k + 1])].tobytes(), (ends[cut[k - first] : cut[k - first + 1]] - start).tolist()))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        texts = pa.array(columns[0], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([texts, *(pa.array(c, t) for c, t in zip(columns[1:], types[1:], strict=True))], names=added)

    made = docs.withColumn("_example", examples(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return made.select(*(F.col(f"`{c}`") for c in docs.columns), *(F.col(f"_example.{c}").alias(c) for c in added))


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The original text of an example."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks), -1)
    psm, spm = (F.concat(*(F.get(parts, F.lit(k)) for k in order)) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
