"""Probability of texts under a hashed maximum-entropy model of words.

A word is predicted in two steps: its class, then its place within the class.  Both
steps are a softmax over 64 outcomes whose scores add up what the words before say:
the last word, the last two, and the one before the last.  Each such context is
hashed to a row of evidence, the log-ratios of outcomes seen after it in the corpus.
How much to trust evidence of a kind and an amount is learned by gradient steps,
each spread over the cluster and taken on other documents than the last.  While it
learns, a word is left out of its own evidence.

The commonest words have places in 63 classes.  All others share the last class,
where each has its smoothed share of the class's words, so every text has a
probability.  Counts of the rarest words stay in a table and are joined to the texts
that have them; tasks hold only the commoner ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshkpi.llm.hashing import blocks, mix, pieces, utf8
from meshkpi.llm.work import stored

#: Outcomes of each softmax; the last class holds all words without a place.
WIDTH = 64
PLACED = WIDTH * (WIDTH - 1)
#: Most words whose counts every task holds.
COMMON_WORDS = 1 << 18
#: Added to every count.
SMOOTHING = 0.1
#: Words of the usual distribution that are mixed into each row of evidence.
PRIOR_WORDS = 4.0
#: Evidence is weighted by the logarithm of its amount, up to this one.
AMOUNTS = 12
#: Gradient steps; each sees its own part of the training documents.
STEPS = 3
#: All kinds of evidence move at once, so a step is shorter than for one alone.
CAUTION = 2
#: Weights of evidence before learning, and the least and the most they become.
FIRST_WEIGHT, WEIGHTS = 0.3, (0.01, 1.5)
#: Share of the evidence rows, as a power of 1/2, for the last word, the last two, the one before the last.
_SHARES = (1, 2, 2)

#: Hashes of the end of a text and of the places before its first word.
END, BEFORE = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_TOGETHER = 1 << 11
#: Tokens counted together; cells of evidence sent together; tasks whose cells are summed first.
_COUNTED, _CELLS, _TASKS = 1 << 22, 1 << 12, 512
_MIXERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@dataclass
class LanguageModel:
    """What tasks need to know.

    common are sorted hashes of the commoner words, n their counts.  placed are those
    of the words with a place of their own, place says where (class * 64 + place in
    the class), placed_n is the count of each place.  The lists have one item for the
    class and one for the place within it: usual log-probabilities, typical shares,
    rows of evidence, their amount, and the kind and amount that a weight belongs to.
    All but the weights travels to the tasks once.
    """

    counts: DataFrame | None
    tokens: int
    types: int
    common: np.ndarray
    n: np.ndarray
    placed: np.ndarray
    place: np.ndarray
    placed_n: np.ndarray
    rows: int
    rest_tokens: int = 0
    rest_types: int = 0
    weights: np.ndarray | None = None
    sent: Broadcast | None = None
    usual: list[np.ndarray] = field(default_factory=list)
    typical: list[np.ndarray] = field(default_factory=list)
    evidence: list[np.ndarray] = field(default_factory=list)
    amount: list[np.ndarray] = field(default_factory=list)
    level: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None, "sent": None}

    def weigh(self, weights: np.ndarray) -> None:
        """Use these weights from now on."""
        self.weight = [own[level].astype(np.float32) for own, level in zip(weights, self.level, strict=True)]
        self.weighted = [own * weight[:, None] for own, weight in zip(self.evidence, self.weight, strict=True)]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Places of words; PLACED for those of the last class."""
        return _looked_up(self.placed, self.place, hashes, PLACED)

    def base(self, n: np.ndarray) -> np.ndarray:
        """Log10 share of words with such counts among all."""
        return np.log10((n + SMOOTHING) / (self.tokens + SMOOTHING * (self.types + 1)))

    def within_rest(self, n: np.ndarray) -> np.ndarray:
        """Natural log of their share of the last class."""
        return np.log((n + SMOOTHING) / (self.rest_tokens + SMOOTHING * (self.rest_types + 1)))


def _looked_up(keys: np.ndarray, values: np.ndarray, hashes: np.ndarray, other: int) -> np.ndarray:
    if not len(keys):
        return np.full(len(hashes), other)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, values[at], other)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, tokens, and the first token of each row and the end."""
    data, offsets = utf8(column)
    for first, last in blocks(offsets):
        words, begin, _, _ = pieces(data, offsets[first : last + 1])
        yield first, np.insert(words, begin[1:], END), begin + np.arange(len(begin))


def _before(tokens: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one, and the one before that."""
    one, two = np.empty_like(tokens), np.empty_like(tokens)
    one[1:], two[2:] = tokens[:-1], tokens[:-2]
    one[begin[:-1]] = BEFORE
    two[begin[:-1]] = BEFORE
    two[np.minimum(begin[:-1] + 1, begin[1:] - 1)] = BEFORE
    return one, two


def _contexts(one: np.ndarray, two: np.ndarray, classes: np.ndarray | None, rows: int) -> list[np.ndarray]:
    """Rows of evidence: after the last word, the last two, the one before the last."""
    salt = np.uint64(0) if classes is None else (classes.astype(np.uint64) + np.uint64(1)) * _MIXERS[2]
    keys = one * _MIXERS[0], one * _MIXERS[0] + mix(two), two * _MIXERS[1]
    found, first, bits = [], 0, rows.bit_length() - 1
    for key, share in zip(keys, _SHARES, strict=True):
        found.append((mix(key + salt) >> np.uint64(64 - bits + share)).astype(np.int64) + first)
        first += rows >> share
    return found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> word, n, for some texts at a time."""

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    waiting: list[np.ndarray] = [np.zeros(0, np.uint64)]
    for batch in batches:
        for _, tokens, _ in _tokens(batch.column(0)):
            waiting.append(tokens)
            if sum(map(len, waiting)) > _COUNTED:
                yield counted(waiting)
                waiting = waiting[:1]
    yield counted(waiting)


def _observed(sent: Broadcast):
    """text -> how often each outcome follows each row of evidence, for both steps, some rows a piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        seen, once = np.zeros((2, model.rows * WIDTH), np.int32), np.int32(1)
        for batch in batches:
            for _, tokens, begin in _tokens(batch.column(0)):
                place, (one, two) = model.places(tokens), _before(tokens, begin)
                for row in _contexts(one, two, None, model.rows):
                    np.add.at(seen[0], row * WIDTH + place // WIDTH, once)
                own = np.flatnonzero(place < PLACED)
                place = place[own]
                for row in _contexts(one[own], two[own], place // WIDTH, model.rows):
                    np.add.at(seen[1], row * WIDTH + place % WIDTH, once)
        for piece, cells in enumerate(seen.reshape(-1, _CELLS)):
            if cells.any():
                yield _piece(piece, TaskContext.get().partitionId(), cells)

    return run


def _piece(piece: int, task: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([task]), pa.array([cells.astype(np.int64).tobytes()], pa.binary())], names=["piece", "task", "cells"])


def _together(key: tuple, pieces: pa.Table) -> pa.Table:
    """Sum of some tasks' counts for the same rows of evidence."""
    total = np.zeros(_CELLS, np.int64)
    for cells in pieces["cells"]:
        total += np.frombuffer(cells.as_buffer(), np.int64)
    return pa.Table.from_batches([_piece(key[0].as_py(), key[1].as_py(), total)])


def _log_chances(model: LanguageModel, step: int, rows: list[np.ndarray], groups: np.ndarray | None, aim: np.ndarray, learn: bool) -> np.ndarray:
    """Log-probability of each outcome aimed at, or with learn the gradient and curvature of the weights."""
    evidence, usual, ones = model.weighted[step], model.usual[step], np.ones(WIDTH, np.float32)
    found, slopes = np.zeros(len(aim)), np.zeros((2, len(_SHARES) * AMOUNTS))
    for k in range(0, len(aim), _TOGETHER):
        part = slice(k, k + _TOGETHER)
        hit, own_rows = aim[part], [row[part] for row in rows]
        at = np.arange(len(hit)) * WIDTH + hit
        said = [np.take(evidence, row, axis=0) for row in own_rows]
        total = said[0] + (usual if groups is None else np.take(usual, groups[part], axis=0))
        for own in said[1:]:
            total += own
        if learn:  # without what the word itself adds to its evidence
            weights, at_hit, less = [model.weight[step][row] for row in own_rows], [], []
            usually = model.typical[step][hit]
            for row, own, weight in zip(own_rows, said, weights, strict=True):
                at_hit.append(own.ravel()[at] / weight)
                held = np.exp(at_hit[-1]) * (model.amount[step][row] + PRIOR_WORDS) * usually
                less.append(np.log(np.maximum(held - 1, PRIOR_WORDS * usually) / held))
                total.ravel()[at] += weight * less[-1]
        log_hit = total.ravel()[at]
        np.exp(total, out=total)
        whole = total @ ones
        if learn:
            chance = np.exp(log_hit) / whole
            for row, own, weight, value, change in zip(own_rows, said, weights, at_hit, less, strict=True):
                gap = value + change - np.einsum("ij,ij->i", total, own) / (whole * weight) - chance * change
                for kind, what in enumerate((gap, gap * gap)):
                    slopes[kind] += np.bincount(model.level[step][row], what, slopes.shape[1])
        else:
            found[part] = log_hit - np.log(whole)
    return slopes if learn else found


def _both_steps(model: LanguageModel, place: np.ndarray, one: np.ndarray, two: np.ndarray, learn: bool = False) -> list[np.ndarray]:
    """_log_chances() of the classes and of the places within them."""
    own = np.flatnonzero(place < PLACED)
    classes, inner = np.divmod(place[own], WIDTH)
    return [
        _log_chances(model, 0, _contexts(one, two, None, model.rows), None, place // WIDTH, learn),
        _log_chances(model, 1, _contexts(one[own], two[own], classes, model.rows), classes, inner, learn),
    ]


def _gradient(sent: Broadcast, weights: np.ndarray):
    """text -> gradient and curvature of every weight, summed over a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        model.weigh(weights)
        total = np.zeros((2, 2, len(_SHARES) * AMOUNTS))
        for batch in batches:
            for _, tokens, begin in _tokens(batch.column(0)):
                total += np.array(_both_steps(model, model.places(tokens), *_before(tokens, begin), learn=True))
        slope, bend = total[:, 0].ravel(), total[:, 1].ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slope))), pa.array(slope), pa.array(bend)], names=["weight", "slope", "bend"])

    return run


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(x).astype(np.float32)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all texts of docs.

    docs needs text; null is an empty text.  Words are runs of anything but ASCII white
    space, A-Z lower-cased, and every text ends with an end mark that counts as a word.
    The evidence grows with the cube root of the corpus: 16 MB for a hundred million
    words, some 700 MB for ten trillion.  Without
    rows the model knows no word and gives every text the same chance per word.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = stored(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The lowest count that at most COMMON_WORDS words reach, by a histogram of counts.
    level = F.floor(F.log2(F.col("n").cast("double")) * 16)
    least, held = 0, 0
    for at, words in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        held += words
        if held > COMMON_WORDS:
            least = at + 1
            break
    common = counts.where(level >= least).orderBy(F.desc("n"), "word").toArrow()
    hashes, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    top = hashes[:PLACED]
    rank = np.arange(len(top))
    place = rank % (WIDTH - 1) * WIDTH + rank // (WIDTH - 1)
    order, by_hash = np.argsort(hashes), np.argsort(top)
    rows = 1 << int(np.ceil(np.log2(max(tokens, 1)) / 3 + 6))
    placed_n = np.zeros(PLACED + 1, np.int64)
    placed_n[place] = n[:PLACED]
    model = LanguageModel(counts, tokens, types, hashes[order], n[order], top[by_hash], place[by_hash], placed_n, rows)
    model.rest_tokens, model.rest_types = tokens - int(n[:PLACED].sum()), types - len(top)

    words = model.placed_n[:PLACED].reshape(WIDTH - 1, WIDTH).astype(float)
    classes = np.append(words.sum(axis=1), model.rest_tokens + SMOOTHING * (model.rest_types + 1))
    model.usual = [_log(classes / classes.sum()), _log(words / np.maximum(words.sum(axis=1, keepdims=True), 1))]
    model.typical = [((p + 1e-3) / (p + 1e-3).sum()).astype(np.float32) for p in (classes, words.sum(axis=0))]

    send = docs.sparkSession.sparkContext.broadcast
    pieces_sql = "piece long, task long, cells binary"
    first = send(model)
    found = texts.mapInArrow(_observed(first), pieces_sql)
    for tasks in (_TASKS, 1 << 40):  # in two turns, so that no group holds the counts of all tasks
        found = found.withColumn("task", F.floor(F.col("task") / tasks)).groupBy("piece", "task").applyInArrow(_together, pieces_sql)
    seen = np.zeros((2 * rows * WIDTH // _CELLS, _CELLS), np.float32)
    for piece, _, cells in found.toLocalIterator():
        seen[piece] = np.frombuffer(cells, np.int64)
    kinds = np.repeat(np.arange(len(_SHARES)), [rows >> share for share in _SHARES])
    for own, typical in zip(seen.reshape(2, rows, WIDTH), model.typical, strict=True):
        amount = own.sum(axis=1)
        own += np.float32(PRIOR_WORDS) * typical
        own /= (amount[:, None] + np.float32(PRIOR_WORDS)) * typical
        np.log(own, out=own)
        model.evidence.append(own)
        model.amount.append(amount)
        model.level.append(kinds * AMOUNTS + np.minimum(np.log2(amount + 1), AMOUNTS - 1).astype(np.int64))

    first.unpersist()
    model.sent, model.weights = send(model), np.full((2, len(_SHARES) * AMOUNTS), FIRST_WEIGHT)
    for turn in range(STEPS):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(STEPS)) == turn)
        change = np.zeros_like(model.weights)
        for weight, slope, bend in share.mapInArrow(_gradient(model.sent, model.weights), "weight long, slope double, bend double").groupBy("weight").agg(F.sum("slope"), F.sum("bend")).collect():
            change.flat[weight] = slope / (CAUTION * bend + 10)
        model.weights = np.clip(model.weights + change, *WEIGHTS)
    return model


def score_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The probability of every text of docs.

    docs needs text.  Returns its other columns and, in place of any that have these
    names, n_tokens (words and the end mark), n_known (those that the model has seen),
    base_score (log10 probability of the words by their frequency alone) and score
    (log10 probability of the text).  A null or blank text is its end mark alone.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    names = [c for c in docs.columns if c not in (*added, "text")]
    sent, weights = model.sent, model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = sent.value, TaskContext.get().partitionId() << 40
        own.weigh(weights)
        for batch in batches:
            sums, rare = [np.zeros((4, 0))], [np.zeros((3, 0), np.int64)]
            for first, tokens, begin in _tokens(batch.column(len(names))):
                place = own.places(tokens)
                n, unplaced = own.placed_n[place], place == PLACED
                n[unplaced] = _looked_up(own.common, own.n, tokens[unplaced], 0)
                outer, inner = _both_steps(own, place, *_before(tokens, begin))
                outer[place < PLACED] += inner
                rest = (n > 0) & unplaced
                outer[rest] += own.within_rest(n[rest])
                each = np.stack([np.ones(len(tokens)), n > 0, np.where(n > 0, own.base(n), 0), outer / np.log(10)])
                sums.append(np.add.reduceat(each, begin[:-1], axis=1))
                others = np.flatnonzero(n == 0)
                of, words = np.searchsorted(begin, others, side="right") - 1 + first, tokens[others].view(np.int64)
                order = np.lexsort((words, of))
                of, words = of[order], words[order]
                new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (words[1:] != words[:-1])][: len(of)])
                rare.append(np.stack([of[new], words[new], np.diff(np.r_[new, len(of)])]))
            count, known, base, score = np.concatenate(sums, axis=1)
            of, words, times = np.concatenate(rare, axis=1)
            cut = pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1], pa.array(row + np.arange(batch.num_rows)), pa.array(count.astype(np.int64)), pa.array(known.astype(np.int64)),
                    pa.array(base), pa.array(score), pa.ListArray.from_arrays(cut, pa.array(words)), pa.ListArray.from_arrays(cut, pa.array(times)),
                ],
                names=[*names, "_row", *added, "_words", "_times"],
            )
            row += batch.num_rows

    kept = docs.select(*(F.col(f"`{c}`") for c in names), F.col("text").cast("string").alias("text"))
    fields = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in kept.schema[:-1])
    scored = stored(kept.mapInArrow(run, f"{fields}_row long, n_tokens long, n_known long, base_score double, score double, _words array<long>, _times array<long>"), "scored-texts")

    # Rarer words get their counts from the table.
    n = F.coalesce(model.counts["n"], F.lit(0))

    def log_share(tokens: int, types: int) -> Column:
        return F.sum(F.col("times") * F.log10((n + SMOOTHING) / (tokens + SMOOTHING * (types + 1))))

    words = scored.select("_row", F.inline(F.arrays_zip(F.col("_words").alias("word"), F.col("_times").alias("times"))))
    more = words.join(model.counts, words["word"] == model.counts["word"], "left").groupBy("_row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_n_known"),
        log_share(model.tokens, model.types).alias("_base_score"),
        log_share(model.rest_tokens, model.rest_types).alias("_score"),
    )
    whole = ((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in added[1:])
    return scored.join(more, "_row", "left").select(*(F.col(f"`{c}`") for c in names), "n_tokens", *whole)
