"""Find license texts and notices by winnowed fingerprints and banded alignment.

The templates' word triples are winnowed: of every three neighbours the one with the
smallest hash is kept.  A text that shares five words in a row with a template
shares a kept triple.  The fingerprints of all templates form an inverted index;
its hits say which template may lie where in a text, and only there the words are
aligned, within a band around the hit's diagonal.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.hashing import blocks, pieces, shingles, utf8

TRIPLE, WINDOW = 3, 3

#: What tells similar licenses apart, where it stands among a template's first words.
TELLING = re.compile(rb"\b(?:version |v\.? ?)[0-9]+(?:\.[0-9]+)?\b|\bgnu [a-z]+|\bcc by(?:-[a-z]+)* [0-9]\.[0-9]|\bbsd [0-9]", re.IGNORECASE)
FIRST_WORDS, NEAR = 60, 20

#: ASCII letters and digits and every byte of a longer UTF-8 character.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def known_licenses() -> list[tuple[str, str]]:
    """(license, template) of the texts and one-line notices that come with the package."""
    folder = files("meshkpi.llm") / "license_texts"
    texts = [(f.name.removesuffix(".txt").removesuffix("-header"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    notices = [tuple(line.split("\t")) for line in (folder / "notices.tsv").read_text("utf-8").splitlines()]
    return sorted(texts) + notices


def winnow(triples: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of every window, each once."""
    if len(triples) <= WINDOW:
        return np.array([triples.argmin()]) if len(triples) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(triples, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near a diagonal, with the first and last place.

    Template word i may match words[i + diagonal + b] for b within the band.  Of equally
    good runs the one that begins last, then the one that ends first, is taken.
    """
    width, base = 2 * band + 1, diagonal - band
    # A cell holds the count, the first place and the last place counted backwards, 21 bits each.
    low = (1 << 21) - 1
    row = np.zeros(width + 1, dtype=np.int64)
    for i, word in enumerate(template):
        left = i + base
        a = max(0, left)
        found = np.flatnonzero(words[a : max(a, left + width)] == word) + (a - left)
        # The same place on the row above is the diagonal step, the next one skips a template word.
        new = row[1:].copy()
        if len(found):
            before, place = row[found], found + i
            before = np.where(before >> 42, before & ~low, place << 21)
            new[found] = np.maximum(new[found], before + (1 << 42) + (low - place))
        row[:-1] = np.maximum.accumulate(new)
        row[-1] = 0
    best = int(row.max())
    return best >> 42, (best >> 21 & low) + base, low - (best & low) + base


class LicenseIndex:
    """Inverted index over the templates' fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        self.words: list[np.ndarray] = []
        self.telling: list[list[tuple[int, list[int]]]] = []
        postings = []
        for k, (_, text) in enumerate(templates):
            data, offsets = utf8(pa.array([text]))
            words, _, start, _ = pieces(data, offsets, WORD_BYTES)
            self.words.append(words)
            spans = [np.searchsorted(start, m.span()).tolist() for m in TELLING.finditer(text.encode())]
            self.telling.append([(a, words[a:b].tolist()) for a, b in spans if a < FIRST_WORDS])
            triples = shingles(words, TRIPLE)
            postings += [(int(triples[p]), k, int(p)) for p in winnow(triples)]
        postings.sort()
        self.hashes = np.array([h for h, _, _ in postings], dtype=np.uint64)
        self.places = [(k, p) for _, k, p in postings]

    def _told(self, k: int, words: np.ndarray, first: int) -> bool:
        """Whether the text has, near their places, the words that tell template k from similar ones."""
        for place, phrase in self.telling[k]:
            begin = max(0, first + place - NEAR)
            near = words[begin : first + place + NEAR + len(phrase)].tolist()
            if not any(near[j : j + len(phrase)] == phrase for j in range(len(near))):
                return False
        return True

    def matches(self, words: np.ndarray, least_coverage: float) -> list[tuple[int, float, int, int]]:
        """(template, coverage, first word, last word) in a text, best of those that overlap."""
        triples = shingles(words, TRIPLE)
        low, high = np.searchsorted(self.hashes, triples), np.searchsorted(self.hashes, triples, side="right")
        hits: dict[int, list[int]] = defaultdict(list)
        for at in np.flatnonzero(high > low).tolist():
            for k, place in self.places[low[at] : high[at]]:
                hits[k].append(at - place)
        found = []
        for k, diagonals in hits.items():
            template = self.words[k]
            band = max(4, len(template) // 8)
            done = None
            for diagonal in sorted(diagonals):
                if done is not None and diagonal <= done + band // 2:
                    continue
                done = diagonal
                near = words[max(0, diagonal - band) : max(0, diagonal + len(template) + band)]
                # No alignment can have more words than occur there at all.
                if len(near) < least_coverage * len(template) or np.isin(template, near).sum() < least_coverage * len(template):
                    continue
                count, first, last = align(template, words, diagonal, band)
                if count >= least_coverage * len(template) and self._told(k, words, first):
                    found.append((count, count / (last - first + 1), k, first, last))
        # Of overlapping matches the one with more words stays, then the tighter one, then the more complete one.
        found.sort(key=lambda m: (-m[0], -m[1], len(self.words[m[2]]), m[2], m[3]))
        kept: list[tuple[int, float, int, int]] = []
        for count, _, k, first, last in found:
            if all(last < a or first > b for _, _, a, b in kept):
                kept.append((k, count / len(self.words[k]), first, last))
        return sorted(kept, key=lambda m: m[2])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """License texts and notices in every text.

    docs needs doc_id and text.  templates are (license, text) pairs, by default those
    of known_licenses(); they are sent to every task, so keep them a library of
    templates, not a corpus.  Returns one row per match: doc_id, license, coverage (the
    share of the template's words found in order, at least least_coverage), start and
    end (characters, end exclusive).  A template shorter than three words is found only
    in a text that consists of it.  Null and blank texts bring no row; repeated rows
    bring their matches as often as they occur.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(known_licenses() if templates is None else templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        if not len(own.hashes):
            return
        maybe = np.zeros(1 << 24, dtype=bool)
        maybe[own.hashes >> np.uint64(40)] = True
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows = []
            for first, last in blocks(offsets):
                words, row, start, end = pieces(data, offsets[first : last + 1], WORD_BYTES)
                triples = shingles(words, TRIPLE)  # across texts too: only a quick look
                likely = np.r_[0, np.cumsum(maybe[triples >> np.uint64(40)] if len(words) >= TRIPLE else np.ones(len(triples), bool))]
                for k in range(last - first):
                    a, b = row[k], row[k + 1]
                    if a == b or (b - a >= TRIPLE and likely[b - TRIPLE + 1] == likely[a]):
                        continue
                    found = own.matches(words[a:b], least_coverage)
                    if found:
                        base = offsets[first]
                        text = data[offsets[first + k] : offsets[first + k + 1]]
                        chars = np.r_[0, np.cumsum((text & 0xC0) != 0x80)]
                        shift = offsets[first + k] - base
                        for name, coverage, i, j in found:
                            rows.append((first + k, own.names[name], coverage, int(chars[start[a + i] - shift]), int(chars[end[a + j] - shift])))
            at, names, coverage, begin, stop = zip(*rows, strict=True) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(coverage, pa.float64()), pa.array(begin, pa.int64()), pa.array(stop, pa.int64())],
                names=["doc_id", "license", "coverage", "start", "end"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
