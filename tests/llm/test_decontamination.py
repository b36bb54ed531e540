"""Alignment of benchmark items within a band, against the whole table; texts are made up."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from provkit.llm import decontamination

BYTES = st.text("ab", min_size=1, max_size=12).map(str.encode)


def edits_between(item: bytes, part: bytes) -> int:
    row = list(range(len(part) + 1))
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(part, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


@given(BYTES, BYTES, st.integers(0, 4))
def test_align_equals_a_search_of_all_parts(item, text, budget):
    parts = [(i, j) for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
    least = min(edits_between(item, text[i:j]) for i, j in parts)
    edits, start, end = decontamination.align(*(np.frombuffer(x, np.uint8) for x in (item, text)), budget)
    assert edits == min(least, budget + 1)
    if edits <= budget:
        assert edits_between(item, text[start:end]) == edits


def test_items_of_all_lengths_allow_their_edits_and_no_more(spark):
    letters = "the quick brown fox jumps over a lazy dog while seven old wizards mix jugs of liquid"
    docs, items, expected = [], [], set()
    for n in (17, 25, 33, 34, 39, 40, 60):
        item, budget = f"{n}" + letters[: n - 2], int(n * decontamination.EDIT_SHARE)
        items.append((n, item))
        for edits in (budget, budget + 1):
            # Edits inside the item, far from its ends.
            places = [(k + 1) * n // (edits + 1) for k in range(edits)]
            docs.append((10 * n + edits, "... " + "".join("#" if i in places else c for i, c in enumerate(item)) + " ..."))
        expected.add((10 * n + budget, n, budget))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_spans(docs, items).filter("doc_id div 10 = item_id")
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == expected


def test_slices_of_the_benchmark_find_what_the_whole_does(spark, monkeypatch):
    items = [(i, " ".join(f"{word}{i}" for word in ("which", "river", "runs", "past", "the", "old", "mill"))) for i in range(9)]
    docs = spark.createDataFrame([(i, f"Notes: {text}.") for i, text in items[::2]] + [(99, "Nothing."), (100, None)], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 100)
    found = decontamination.benchmark_spans(docs, items).filter("edits = 0")
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(0, 9, 2)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, items).collect()) == [99, 100]
