"""Near-duplicate texts, line dedup, toxicity, personal data and licenses on small built rows."""

from __future__ import annotations

import random
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meshkpi.llm.licenses import find_licenses, known_licenses
from meshkpi.llm.line_dedup import delete_shared_passages, patience_matches
from meshkpi.llm.near_text import near_duplicates
from meshkpi.llm.personal_data import disguised_spans, find_personal_data, plain_spans
from meshkpi.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity

DOCS = "doc_id long, text string, source string, component string"
WORDS = [f"w{k}" for k in range(400)]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def _components(rows, width):
    """Smallest linked doc_id by comparing every two texts."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    rng = random.Random(width)
    rows = [(k, _text(rng, rng.randint(1, 120))) for k in range(60)]
    for k in range(60, 180):  # copies of copies, from equal to half rewritten
        rows.append((k, _edited(rng, rows[rng.randrange(len(rows))][1], rng.choice([0, 1, 2, 4, 30]))))
    rows += [(200, None), (201, " \n"), (202, "one"), (203, "ONE"), (204, ""), (205, "w1 " * 30_000)]
    docs = spark.createDataFrame([(d, t, "s", "x") for d, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert got == _components(rows, width)


def test_near_duplicates_odd_rows(spark):
    rows = [(None, "a b c", None, None), (3, "a b c", None, None), (3, "a b c", None, None), (2, "x y z", None, None), (2, "a b c", None, None)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, DOCS)).collect(), key=str)
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(None, None, True), (3, 2, False), (2, 2, True)}
    assert len(got) == 5
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_patience_matches_rise_and_agree():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        found = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))
    assert patience_matches([1, 2, 3, 4], [9, 1, 2, 4]) == [(0, 1), (1, 2), (3, 3)]


def test_shared_passages_leave_later_documents(spark):
    rng = random.Random(5)
    passage = "\n".join(_text(rng, 15) for _ in range(4))
    own = [_text(rng, 12) for _ in range(8)]
    rows = [
        (1, f"{own[0]}\n{passage}\n{own[1]}", "a", "x"),
        (2, f"{own[2]}\n\n{passage}\n{own[3]}", "a", "x"),
        (3, passage, None, None),
        (4, f"{own[4]}\n{own[0]}", "a", "x"),  # one short shared line stays
        (5, None, "a", "x"),
        (6, "", "a", "x"),
        (None, passage, "a", "x"),
    ]
    got = {r.doc_id: r for r in delete_shared_passages(spark.createDataFrame(rows + rows[1:2], DOCS)).collect()}
    assert got[1].text == rows[0][1]
    assert got[2].text == f"{own[2]}\n\n{own[3]}" and got[2].deleted_words == 60
    assert got[3].text == "" and got[None].text == passage
    assert [got[k].text for k in (4, 5, 6)] == [rows[3][1], None, ""]
    assert delete_shared_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_and_reordered_passages_leave(spark):
    rng = random.Random(8)
    p, q = ("\n".join(_text(rng, 12) for _ in range(5)) for _ in range(2))
    own = [_text(rng, 9) for _ in range(8)]
    rows = [
        (1, f"{own[0]}\n{p}\n{own[1]}\n{p}\n{q}", "a", "x"),  # has p twice
        (2, f"{own[2]}\n{p}\n{own[3]}", "a", "x"),
        (3, f"{own[4]}\n{q}\n{own[5]}\n{p}\n{own[6]}", "a", "x"),  # the other order
    ]
    got = {r.doc_id: r.text for r in delete_shared_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: f"{own[2]}\n{own[3]}", 3: f"{own[4]}\n{own[5]}\n{own[6]}"}


def test_passage_leaves_though_its_lines_have_other_owners(spark):
    rng = random.Random(11)
    lines = [_text(rng, 12) for _ in range(5)]
    rows = [(k + 1, f"{_text(rng, 9)}\n{line}\n{_text(rng, 9)}", "a", "x") for k, line in enumerate(lines)]
    own = [_text(rng, 9) for _ in range(4)]
    rows += [(d, "\n".join([own[k], *lines, own[k + 1]]), "a", "x") for d, k in ((10, 0), (20, 2))]
    got = {r.doc_id: r.text for r in delete_shared_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {**{r[0]: r[1] for r in rows}, 20: f"{own[2]}\n{own[3]}"}


def test_deleted_words_are_those_of_shared_windows(spark):
    rng = random.Random(10)
    pool = [_text(rng, 70).split() for _ in range(12)]
    rows = []
    for k in range(150):  # parts of passages at any place, wrapped anywhere
        words = []
        for _ in range(rng.randrange(5)):
            part, a = rng.choice(pool), rng.randrange(60)
            words += _text(rng, rng.randrange(1, 30)).split() + part[a : a + rng.randrange(5, 70)]
        rows.append((k, "".join(w + rng.choice("    \n") for w in words), "a", "x"))
    rows.append((150, "w1 " * 500, "a", "x"))
    rows.append((151, "w2 " + "w1 " * 90 + "w3", "a", "x"))
    seen, want = set(), {}
    for k, text, _, _ in rows:
        words = text.split()
        windows = [tuple(words[i : i + 20]) for i in range(len(words) - 19)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(20)}
        want[k] = [w for i, w in enumerate(words) if i not in gone], len(gone)
        seen.update(windows)
    got = {r.doc_id: (r.text.split(), r.deleted_words) for r in delete_shared_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == want and sum(n > 0 for _, n in want.values()) > 50


def test_maximal_segments_match_definition():
    assert maximal_segments([0, 1, 20], [3.0, 2.0, 4.0], 0.5) == [(0, 1, 5.0), (20, 20, 4.0)]
    assert maximal_segments([0, 3], [3.0, 2.0], 0.5) == [(0, 3, 4.0)]


def test_toxicity_learns_marked_words(spark):
    # Made-up stand-ins for insults; every text is invented for the test.
    rng = random.Random(6)
    bad = ["grumblefoot", "snarkwort", "blightnose"]
    rows, labels = [], []
    for k in range(600):
        words, toxic = _text(rng, 60).replace("w", "word").split(), k % 6 == 0
        for _ in range(6 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((k, " ".join("".join(c if c.isalpha() else chr(97 + int(c)) for c in w) for w in words), "s", "x"))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame([*rows, (-1, None, None, None), (-2, "", None, None)], DOCS)
    marks = spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, marks.where("doc_id < 400"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert got[-1].toxicity == got[-2].toxicity == 0
    right = sum((got[k].toxicity >= 0.7) == (k % 6 == 0) for k in range(400, 600))
    assert right >= 196
    hit = got[402].toxic_passages[0]
    assert any(got[402].text[hit.start : hit.end].startswith(b) for b in bad)
    empty = fit_toxicity(docs, marks.where("toxic = 0"))
    assert score_toxicity(docs, empty).agg(F.max("toxicity")).first()[0] == 0


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    text = "é ann@mail.example.org, 10.0.0.300 10.0.0.30, 4111 1111 1111 1111, +44 20 7946 0958"
    assert {k: [text[a:b] for a, b in v] for k, v in plain_spans(text).items()} == {
        "email": ["ann@mail.example.org"], "ip": ["10.0.0.30"], "card": ["4111 1111 1111 1111"], "phone": ["+44 20 7946 0958"],
    }
    hidden = "write ann [at] mail [dot] example.org or plus four four two zero seven nine four six zero nine five eight"
    found = disguised_spans(hidden, plain_spans(hidden))
    assert [hidden[a:b] for a, b in found["email"]] == ["ann [at] mail [dot] example.org"]
    assert len(found["phone"]) == 1
    rows = spark.createDataFrame([(1, text, "s", "x"), (2, None, None, None), (None, "9" * 50_000, None, None)], DOCS)
    got = {r.doc_id: r for r in find_personal_data(rows).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    assert got[2].spans == got[None].spans == ""


def test_licenses(spark):
    rows = [
        (1, "x y\nReleased under the MIT license, thanks", "s", "x"),
        (2, "Licensed under CC BY-NC 4.0.", "s", "x"),
        (3, "this is permitted under the rules", "s", "x"),
        (4, None, None, None),
        (5, "é Licensed under the Apache License, Version 2.0 (the \"License\"); you may not", "s", "x"),
    ]
    got = {(r.doc_id, r.license, rows[r.doc_id - 1][1][r.start : r.end]) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {
        (1, "MIT", "Released under the MIT license"), (2, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
        (5, "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    }


def test_similar_licenses_are_told_apart(spark):
    texts = known_licenses()
    rows = [(k, f"Some words before.\n{text}\nAnd after.", "s", "x") for k, (_, text) in enumerate(texts)]
    rows.append((1000, "Licensed under CC BY 3.0.", "s", "x"))  # no template has this version
    got = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(k, name) for k, (name, _) in enumerate(texts)}
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "BSD-2-Clause"} <= {name for _, name in got}


def _slow_segments(at, gain, step_down):
    """All maximal segments by their definition: no part and no extension scores as much."""
    words = [-step_down] * (max(at) + 1)
    for k, value in zip(at, gain, strict=True):
        words[k] = value
    found, todo = [], [(0, len(words))]
    while todo:
        low, high = todo.pop()
        best = max(((sum(words[a:b]), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] > 0:
            found.append((best[3], best[4] - 1, best[0]))
            todo += [(low, best[3]), (best[4], high)]
    return sorted(found)


def test_segments_equal_their_definition():
    rng = random.Random(9)
    for _ in range(200):
        at = sorted(rng.sample(range(25), rng.randint(1, 12)))
        gain = [rng.choice([0.25, 0.5, 1.0, 2.0]) + rng.random() / 100 for _ in at]
        got = maximal_segments(at, gain, 0.3)
        want = _slow_segments(at, gain, 0.3)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_long_texts_take_linear_time():
    n = 1_000_000
    began = time.monotonic()
    for text in ("1" * n, " " * n, "1." * (n // 2), " [" * (n // 2), "+" * n, "a@" * (n // 2), "one " * (n // 4)):
        disguised_spans(text + " [at] ", plain_spans(text))
    assert len(maximal_segments(range(0, 100 * n, 100), [1.0] * n, 0.04)) == n
    assert time.monotonic() - began < 120
