"""Counting the terms of labelled texts a bounded number at a time."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from meshkpi.llm import toxicity


def test_terms_are_counted_in_parts_with_equal_totals(monkeypatch):
    # Texts made up for the test.
    texts = [f"alpha beta{chr(97 + k % 26)} gamma{chr(97 + k % 7)} delta" for k in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([k % 2 for k in range(200)])], names=["text", "toxic"])

    def counted():
        parts, totals = list(toxicity._term_counts(iter([batch]))), Counter()
        for r in pa.Table.from_batches(parts).to_pylist():
            totals[r["term"], r["toxic"]] += r["texts"]
        return len(parts), totals

    whole = counted()
    monkeypatch.setattr(toxicity, "TERMS_AT_ONCE", 50)
    parts = counted()
    assert whole[0] == 1 and parts[0] > 10
    assert parts[1] == whole[1]
