"""Language model, source vocabularies and fill-in-the-middle examples against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshkpi.llm import language_model
from meshkpi.llm.divergence import source_divergence
from meshkpi.llm.infilling import Lines, chunk_ends, fill_in_middle, restored_text
from meshkpi.llm.language_model import fit_language_model, score_language
from meshkpi.sources.storage import read_table

DOCS = "doc_id long, text string, lang string, source string, size int"


def _table() -> list[tuple]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ab", "Cé", "xy", "über", "Q") for b in ("", "ing", "ion", "er", "ß", "OR")]
    rows = []
    for k in range(300):
        text = " ".join(rng.choices(words, [1 + (j + k % 3) % 7 for j in range(len(words))], k=rng.randrange(1, 30)))
        rows.append((k, text.replace(" ab ", "-ab9\n"), ("en", "de")[k % 5 == 0], f"s{k % 3}", 1))
    return [*rows, (300, None, None, None, 1), (301, "", "en", "empty", 1), (302, "ab\x00ab", "en", "s0", 1), (302, "ab\x00ab", "en", "s0", 1)]


def _divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The audit in plain Python."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = {}
        for source in (*sources, None):
            size = sum(counts[lang, source][t] for t in kept)
            share[source] = {t: 1 + 10**9 * (counts[lang, source][t] + 5) // (size + 5 * len(kept)) for t in kept}
        for source in sources:
            pairs = [(sum(abs(share[source][t] - share[other][t]) for t in kept), other) for other in sources - {source}]
            terms = [(share[source][t] - share[None][t], t) for t in kept if counts[lang, source][t] and share[source][t] > share[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    found.add((lang, source, part, item, value, rank))
    return found


def test_divergence_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr("meshkpi.llm.divergence._CELLS", 20)
    rows = _table()
    got = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, DOCS).repartition(3), least_documents=30, top_terms=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _divergence(rows, 30, 4)
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_divergence_of_the_odd_tables(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang", "source", "n_chars").collect()]
    assert {tuple(r) for r in source_divergence(docs, least_documents=5).collect()} == _divergence(rows, 5, 50)


def test_shares_are_exact_beyond_64_bits():
    from meshkpi.llm.divergence import SCALE, _shares

    n, size, terms = np.array([0, 7, 9 * 10**14, 10**15]), np.int64(10**15), 12
    assert _shares(n, size, terms).tolist() == [1 + SCALE * (int(k) + 5) // (10**15 + 60) for k in n]


def _example(doc_id: int, text: str | None) -> tuple:
    """A fill-in-the-middle example in plain Python."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    hashed = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(hashed[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_python_and_can_be_undone(spark):
    rng = random.Random(5)
    passage = "".join(rng.choices("ab é😀\n\r <S", k=5000))
    texts = [None, "", "\n", "\n\n", "no end", "one\ntwo\n", "a<P>b\n", "x" * 100_000 + "\ny", "é" * 40_000, "<" + "\n" * 9, *("".join(rng.choices("aé\n😀", k=k)) + passage for k in range(40))]
    rows = [(k, t, "en", "s", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("form", F.lit("clash"))
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "lang", "source", "size", "output", "form", "lines", "prefix_chars", "middle_chars"]
    got = made.select("*", restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert {r.doc_id: (r.lines, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got} == {k: _example(k, t) for k, t in enumerate(texts)}
    assert all(r.restored == (r.text or "") and r.size == r.doc_id for r in got)
    assert fill_in_middle(docs.where("false")).count() == 0
    assert {r.form for r in fill_in_middle(docs, rate_pct=0).collect()} == {"plain"}


def test_cuts_do_not_depend_on_chunks():
    text = ("line\n" * 3000 + "tail").encode()
    own, whole = Lines(text, chunk_ends(np.frombuffer(text, np.uint8)).tolist()), Lines(text, [])
    assert own.count == whole.count == 3001
    for lines in (0, 1, 1500, 3000, 3001):
        assert own.cut(lines) == whole.cut(lines) == (min(5 * lines, len(text)),) * 2


def _sentences(rng: random.Random, n: int) -> list[str]:
    """Made-up texts in which each word limits what comes next."""
    follow = {f"w{k}": [f"w{(k * 7 + j) % 60}" for j in range(3)] for k in range(60)}
    texts = []
    for _ in range(n):
        word, text = f"w{rng.randrange(60)}", []
        for _ in range(rng.randrange(5, 60)):
            text.append(word)
            word = rng.choice(follow[word])
        texts.append(" ".join(text))
    return texts


def test_probabilities_of_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 40)
    rng = random.Random(11)
    texts = [*_sentences(rng, 400), None, "", "W1 \x0b w1 only-here"]
    rows = [(k, t, "en", "s", k % 10) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash")).repartition(3)
    model = fit_language_model(docs.where("size > 0"))
    got = {r.doc_id: r for r in score_language(docs, model).collect()}
    assert len(got) == len(rows)

    tokens = {k: [*(t or "").lower().split(), None] for k, t, *_ in rows}
    seen = Counter(w for k, _, _, _, fold in rows if fold for w in tokens[k])
    size = sum(seen.values())
    assert model.tokens == size
    for k, own in tokens.items():
        assert (got[k].n_tokens, got[k].n_known) == (len(own), sum(w in seen for w in own))
        assert got[k].base_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / (size + 0.1 * (len(seen) + 1))) for w in own))
    held_out = [r for r in got.values() if not r.size]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in got.values())


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    """After any beginning, the end mark, known words and one unknown word share the whole chance."""
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in enumerate(_sentences(random.Random(2), 150))], DOCS)
    model = fit_language_model(docs)
    place = np.append(model.places(model.common), language_model.PLACED)
    assert len(place) == model.types + 1 == 62
    before = np.full(len(place), language_model.BEFORE)
    model.weigh(model.weights)
    outer, inner = language_model._both_steps(model, place, before, before)
    outer[place < language_model.PLACED] += inner
    outer[place == language_model.PLACED] += model.within_rest(np.zeros(1))
    assert np.exp(outer).sum() == pytest.approx(1, abs=1e-4)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], DOCS)
    assert score_language(docs, fit_language_model(docs)).count() == 0
    assert score_language(spark.createDataFrame([(1, "a b", "en", "s", 0)], DOCS), fit_language_model(docs)).first().n_known == 0
