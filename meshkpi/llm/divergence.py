"""Compare the vocabularies of a language's sources.

Terms are runs of letters: one table lower-cases A-Z and turns every other ASCII
character into a space, so that a text is split into terms by two calls on its
UTF-8 bytes.  Terms that enough documents of the language have are kept.  A source
is then a smoothed distribution over them, and the audit says how far any two
sources of a language lie apart and which terms a source uses more than its language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshkpi.llm.work import stored

#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Added to every count.
SMOOTHING = 5

#: Lower-case letters and bytes of longer characters stay, A-Z becomes a-z, the rest a space.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
#: Bytes split together.
_SLICE = 1 << 20
#: Terms a task remembers before it hands them on.
_MOST_TERMS = 200_000
#: Cells of the table that compares the sources on some terms.
_CELLS = 1 << 17


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    plain, counts, at = text.translate(_FOLD), Counter(), 0
    while at < len(plain):
        end = plain.find(b" ", at + _SLICE)
        end = len(plain) if end < 0 else end
        counts.update(plain[at:end].split())
        at = end
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, text -> occurrences and documents per lang, source and term."""
    total: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in total.items():
            size = len(found)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                    pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                    pa.array([documents[lang, source][term] for term in found], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "documents"],
            )
        total.clear()
        documents.clear()

    held = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_string()).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
            own, known = term_counts(text.as_py()), total[lang, source]
            held -= len(known)
            known.update(own)
            held += len(known)
            documents[lang, source].update(own.keys())
            if held > _MOST_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def share(n: Column, size: Column, terms: Column) -> Column:
    """A term's smoothed share of its group, in whole parts of SCALE, never 0.

    Long division in steps of 1000, so that nothing overflows.
    """
    below, rest = size + SMOOTHING * terms, n + SMOOTHING
    out = F.call_function("div", rest, below)
    for _ in range(3):
        rest = rest % below * 1000
        out = out * 1000 + F.call_function("div", rest, below)
    return out + 1


def _shares(n: np.ndarray, size: np.ndarray, terms: int) -> np.ndarray:
    """As share(), for arrays."""
    below = size + SMOOTHING * terms
    out, rest = np.divmod(n + SMOOTHING, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        out = out * 1000 + digit
    return out + 1


def _distances(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences of shares between any two sources, over some terms of a language."""
    sources = groups["source"].to_pylist()
    place = {source: k for k, source in enumerate(sources)}
    by_term, by_source = (terms[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
    n = np.zeros((len(sources), len(by_term.dictionary)), np.int64)
    n[np.array([place[s] for s in by_source.dictionary.to_pylist()], np.int64)[by_source.indices.to_numpy()], by_term.indices.to_numpy()] = terms["n"].to_numpy()
    apart = np.zeros((len(sources), len(sources)), np.int64)
    if len(terms):
        shares = _shares(n, groups["size"].to_numpy()[:, None], groups["terms"][0].as_py())
        for k in range(len(sources)):
            apart[k] = np.abs(shares - shares[k]).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": apart[one, other]})


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and each source's telling terms.

    docs needs text, lang and source; null counts as an empty string.  Terms are runs
    of letters and of characters beyond ASCII, A-Z lower-cased; those that at least
    least_documents documents of a language have are kept.

    Returns lang, source, part, item, value and rank (from 1 for the highest value;
    ties go to the smaller item).  In part "pair" item is another source of the
    language and value the summed difference of their shares of every kept term, in
    parts of SCALE.  In part "term" item is a term that the source uses more than the
    language does, and value the difference; the top_terms highest are listed.

    A source without terms still has its pairs.  Repeated rows count as often as they
    occur.  An empty table gives no row.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
    # All about a term meets in one task; terms that are too rare go no further.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("lang_documents"), F.sum("n").alias("lang_n")).where(F.col("lang_documents") >= least_documents)
    # Both sides use the same columns of the counts, so that these are made once.
    uses = stored(counts.join(kept.hint("shuffle_hash"), ["lang", "term"]), "kept-terms")
    langs = uses.groupBy("lang", "term", "lang_n").agg(F.lit(1)).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_size"))
    groups = stored(
        texts.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["size", "terms", "lang_size"]),
        "source-groups",
    )

    # The terms of a language are compared in parts that fit one task, whatever their number.
    parts = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count("*") / _CELLS)).alias("parts"))
    by_part = uses.join(parts, "lang").select("lang", F.pmod(F.xxhash64("term"), "parts").alias("part"), "term", "source", "n")
    everywhere = groups.join(parts, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "source", "size", "terms")
    apart = (
        by_part.groupBy("lang", "part").cogroup(everywhere.groupBy("lang", "part"))
        .applyInArrow(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = apart.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    own, usual = share(F.col("n"), F.col("size"), F.col("terms")), share(F.col("lang_n"), F.col("lang_size"), F.col("terms"))
    telling = uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value")).where("value > 0")
    terms = telling.select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(best).alias("rank")).where(F.col("rank") <= top_terms)
    return pairs.union(terms)
