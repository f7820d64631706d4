"""Toxic passages as maximal scoring segments of token log-odds.

Terms (words and their first bytes, which catch inflected forms) get the
log-odds of occurring in toxic rather than clean labelled texts, smoothed by a
Dirichlet prior that follows the term's overall frequency.  A text is then a
sequence of scores: its toxic terms count up, everything else counts down a
little.  A linear scan finds every segment that no extension or cut improves,
and extreme-value statistics of clean texts say how surprising a segment's score
is for a text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.hashing import blocks, pieces, utf8

#: Letters: ASCII ones and every byte of a longer UTF-8 character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True

STEMS = (6, 5, 4)
PRIOR_DOCUMENTS = 50.0
LEAST_SUPPORT = 3.5
LEAST_LOG_ODDS = 2.0
STEP_DOWN = 0.04
_FILTER_BITS = 20
#: Terms of texts that a task counts at a time; each takes about 100 bytes then.
TERMS_AT_ONCE = 1 << 18


@dataclass
class ToxicityModel:
    """Term scores and the extreme-value parameters of clean texts.

    terms are sorted 64-bit hashes, scores their log-odds.  A clean text of n
    words has a segment of score s or more about scale * n * exp(-decay * s)
    times.  prior_odds are toxic to clean labelled texts.
    """

    terms: np.ndarray
    scores: np.ndarray
    prior_odds: float
    decay: float = 1.0
    scale: float = 0.1

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.terms[self.scores > 0] >> np.uint64(64 - _FILTER_BITS)] = True


def _levels(data: np.ndarray, offsets: np.ndarray):
    """Term hashes of every word, most specific first; levels never collide."""
    hashes, row, start, end = pieces(data, offsets, LETTERS, stems=STEMS)
    return [h ^ np.uint64(k) for k, h in enumerate(hashes)], row, start, end


def _counted(found: list[np.ndarray]) -> pa.RecordBatch:
    """(term, label, mark) columns of texts -> one row per term and label."""
    terms, label, marks = np.concatenate(found, axis=1)
    order = np.lexsort((label, terms))
    terms, label, marks = terms[order], label[order], marks[order]
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (label[1:] != label[:-1])]) if len(terms) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(terms[new].view(np.int64)),
            pa.array(label[new].astype(np.int64)),
            pa.array(np.diff(np.r_[new, len(terms)]).astype(np.int64)),
            pa.array((np.bitwise_or.reduceat(marks, new) if len(new) else marks).view(np.int64)),
        ],
        names=["term", "toxic", "texts", "before"],
    )


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text, toxic -> per term and label: texts and a bitmap of the words before it.

    A term comes in several rows if the texts have more than TERMS_AT_ONCE terms.
    """
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        found, size = [np.zeros((3, 0), np.uint64)], 0
        for first, last in blocks(offsets):
            levels, row, _, _ = _levels(data, offsets[first : last + 1])
            before = np.uint64(1) << np.concatenate([[np.uint64(0)], levels[0][:-1] >> np.uint64(58)]).astype(np.uint64)[: len(levels[0])]
            for k in range(last - first):
                own = slice(row[k], row[k + 1])
                terms, at = np.unique(np.concatenate([h[own] for h in levels]), return_index=True)
                marks = np.tile(before[own], len(levels))[at]
                found.append(np.stack([terms, np.full(len(terms), toxic[first + k], np.uint64), marks]))
                size += len(terms)
                if size >= TERMS_AT_ONCE:
                    yield _counted(found)
                    found, size = [np.zeros((3, 0), np.uint64)], 0
        yield _counted(found)


def _support(label: int):
    """Texts of a label that have the term, copies of a passage counted about once.

    A term that only ever follows the same few words comes from copies of a
    passage.  The bitmap of preceding words tells how many different ones there
    are, up to the point where it fills up.
    """
    bits = F.coalesce(F.bit_count(F.bit_or(F.when(F.col("toxic") == label, F.col("before")))), F.lit(0))
    texts = F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("texts"))), F.lit(0))
    return F.when(bits >= 52, texts.cast("double")).otherwise(F.least(texts, -64 * F.log(1 - bits / 64)))


def maximal_segments(at: np.ndarray, gain: np.ndarray, step_down: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, as (first, last, score).

    at are the positions of the words with a positive gain; every other word
    counts -step_down.  A segment is merged with an earlier one exactly if the way
    between them costs less than either gives.  Each remembers the nearest earlier one
    that starts on a lower total, which keeps the search linear in the number of gains.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, earlier one that starts lower
    total, last = 0.0, -1
    for position, value in zip(np.asarray(at).tolist(), np.asarray(gain).tolist(), strict=True):
        total -= step_down * (position - last - 1)
        first, before, total = position, total, total + value
        last = position
        k = len(stack) - 1
        while True:
            while k >= 0 and stack[k][2] >= before:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= total:
                break
            first, _, before, _, lower = stack[k]
            del stack[k:]
            k = lower
        stack.append((first, position, before, total, k))
    return [(first, end, after - before) for first, end, before, after, _ in stack]


def _scored_texts(column: pa.Array, model: ToxicityModel):
    """(words, segments) of every text; segments are (start byte, end byte, score).

    A segment's strongest term is left out of its score, so that no passage
    rests on a single word.
    """
    data, offsets = utf8(column)
    for first, last in blocks(offsets):
        levels, row, start, end = _levels(data, offsets[first : last + 1])
        maybe = np.flatnonzero(np.logical_or.reduce([model.maybe[h >> np.uint64(64 - _FILTER_BITS)] for h in levels]))
        gain = np.zeros(len(maybe))
        known = np.zeros(len(maybe), dtype=bool)
        for h in levels if len(model.terms) else ():  # the most specific known term decides
            place = np.minimum(np.searchsorted(model.terms, h[maybe]), len(model.terms) - 1)
            found = (model.terms[place] == h[maybe]) & ~known
            gain[found] = model.scores[place[found]]
            known |= found
        maybe, gain = maybe[gain > 0], gain[gain > 0]
        cut = np.searchsorted(maybe, row)
        for k in range(last - first):
            own = slice(cut[k], cut[k + 1])
            byte = int(offsets[first + k] - offsets[first])
            at, value, found = maybe[own] - row[k], gain[own], []
            for a, b, score in maximal_segments(at, value, STEP_DOWN) if len(at) > 1 else ():
                rest = score - float(value[np.searchsorted(at, a) : np.searchsorted(at, b) + 1].max())
                if rest > 0:
                    found.append((int(start[row[k] + a]) - byte, int(end[row[k] + b]) - byte, rest))
            yield int(row[k + 1] - row[k]), found


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 40_000) -> ToxicityModel:
    """Learn term scores from labelled texts.

    docs needs doc_id and text, labels doc_id and toxic (0 or 1; null rows are
    ignored).  Only text and toxic reach the model.  At most max_labels labelled
    rows are used, those with the lowest hash of their id, which bounds the
    model's size; a fifth of them sets the extreme-value parameters and is not
    used for the terms.  Without toxic or without clean labels the model knows
    no term and scores every text 0.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)).alias("fold"))
    learn, judge = texts.where("fold > 0"), texts.where("fold = 0 AND toxic = 0").select("text")
    texts_seen, toxic_seen = learn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    clean_seen = texts_seen - toxic_seen
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    if not toxic_seen or not clean_seen:
        return none

    prior = PRIOR_DOCUMENTS * (F.col("in_toxic") + F.col("in_clean")) / texts_seen
    toxic, clean = F.col("in_toxic") + prior, F.col("in_clean") + prior
    score = F.log(toxic / (toxic_seen + PRIOR_DOCUMENTS - F.col("in_toxic"))) - F.log(clean / (clean_seen + PRIOR_DOCUMENTS - F.col("in_clean")))
    # A likelihood-ratio test against the base rate; its bar rises with the vocabulary.
    both, base = F.col("in_toxic") + F.col("in_clean"), toxic_seen / texts_seen
    surprise = 2 * sum(
        F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (both * share))).otherwise(0.0) for c, share in (("in_toxic", base), ("in_clean", 1 - base))
    )
    terms = (
        learn.select("text", "toxic").mapInArrow(_term_counts, "term long, toxic long, texts long, before long")
        .groupBy("term").agg(_support(1).alias("in_toxic"), _support(0).alias("in_clean"))
        .where(F.col("in_toxic") + F.col("in_clean") >= LEAST_SUPPORT)
        .select("term", F.when((surprise >= 2 * np.log(20 * texts_seen)) & (score >= LEAST_LOG_ODDS), score).otherwise(F.least(score, F.lit(0.0))).alias("score"))
        .toPandas()
    )
    keys = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], terms["score"].to_numpy(float)[order], toxic_seen / clean_seen)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, max((s for _, _, s in found), default=0.0)) for n, found in _scored_texts(batch.column(0), model)]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.float64())], names=["words", "best"])

    # How often clean texts reach a high score by chance fixes the tail.
    low, high = 2.0, 4.0
    words, over_low, over_high = judge.mapInArrow(best, "words long, best double").agg(
        F.coalesce(F.sum("words"), F.lit(0)), F.count_if(F.col("best") >= low), F.count_if(F.col("best") >= high)
    ).first()
    model.decay = float(np.clip(np.log((over_low + 1) / (over_high + 1)) / (high - low), 0.5, 1.0))
    model.scale = (over_low + 1) / (words + 1) * float(np.exp(model.decay * low))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_passages to docs.

    docs needs text; its other columns pass through untouched, except that
    columns named toxicity or toxic_passages are replaced.  toxic_passages lists
    start and end character and score of every segment with less than one
    expected chance hit in twenty texts of that length.  A null or blank text
    scores 0 without passages.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("toxicity double, passages array<struct<start:long,end:long,score:double>>")
    def scored(texts: pa.Array) -> pa.Array:
        own = shared.value
        scores, passages = [], []
        for k, (words, found) in enumerate(_scored_texts(texts, own)):
            chance = [own.scale * words * np.exp(-own.decay * min(s, 500.0)) for _, _, s in found]
            odds = own.prior_odds * sum(1 / c for c in chance)
            scores.append(odds / (1 + odds))
            sure = [f for f, c in zip(found, chance, strict=True) if c < 0.05]
            raw, byte, place = texts[k].as_py().encode() if sure else b"", 0, 0
            passages.append([])
            for a, b, score in sure:  # in order, so each part is decoded once
                start = place + len(raw[byte:a].decode())
                byte, place = b, start + len(raw[a:b].decode())
                passages[-1].append({"start": start, "end": place, "score": score})
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))], names=["toxicity", "passages"])

    # Only the text travels to Python.
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), scored(F.col("text").cast("string")).alias("found"))
    return found.select("document.*", F.col("found.toxicity").alias("toxicity"), F.col("found.passages").alias("toxic_passages"))
