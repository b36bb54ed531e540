"""Operators on documents against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from provkit.llm import decontamination, mixing, near_duplicates, repeated_passages, secret_scan, sharding, toxicity

SCHEMA = "doc_id long, text string, source string, row_key string, score string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and odd rows; two columns bear names used inside."""
    base, passage = prose(1, 200), prose(2, 60)
    texts = [" ".join(base), " ".join(base), " ".join(base[:190]), " ".join(base[:120] + prose(3, 80))]
    texts += [" ".join(prose(i, 50) + passage + prose(i + 100, 30)) for i in range(4, 9)]
    texts += [None, "", " \t\n", "one", "ONE", "one two\x0bthree", "é" * 5_000, " ".join(prose(50, 20_000))]
    texts.append(" ".join(passage + passage))
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "x", None) for i, text in enumerate(texts)]
    rows += [rows[4], (None, texts[5], None, None, "y"), (None, "nothing like it", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {}
    for r in rows:
        w = [x.lower() for x in words(r.text)]
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs).filter("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(set(group.values()))


def test_similar_documents_are_linked_even_if_hashing_proposes_no_pair(spark, monkeypatch):
    # A form of 160 words with 34 own words each is 0.70 alike; every fourth pair shares 7 more: 0.751.
    form, texts = prose(500, 160), []
    for i in range(60):
        shared = prose(600 + i // 2, 7) if i % 8 < 2 else prose(700 + i, 7)
        texts.append(" ".join(form + shared + prose(800 + i, 27)))
    texts += [" ".join(form[:60] + prose(501, 100) + prose(900 + i, 5)) for i in range(8)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a, b in ((a, b) for b in range(len(sets)) for a in range(b)):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stars = near_duplicates._stars
    monkeypatch.setattr(near_duplicates, "_stars", lambda placed, orders: stars(placed, orders).limit(0))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert 1 < len(set(group)) < len(texts)


@pytest.mark.parametrize("shard_runs", [repeated_passages.SHARD_RUNS, 2])
def test_repeated_passages_equal_brute_force(docs, shard_runs):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    seen, expected = set(), {}
    for i in sorted(rows):
        w = words(rows[i])
        gone = set()
        for at in range(len(w) - 19):
            window = tuple(w[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (" ".join(x for at, x in enumerate(w) if at not in gone), len(w), len(gone))
    found = repeated_passages.without_repeats(docs, shard_runs).filter("doc_id is not null").collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert sum(n for _, _, n in expected.values()) > 400


def test_benchmark_items_are_found_with_small_edits_only(spark):
    item = " ".join(prose(7, 40))
    near = item[:50] + "zz" + item[51:120] + item[122:]
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(item.split()))
    texts = [f"Some é words. {item.upper()} More.", f"x {near} y", far, None, "", item.replace(" ", "\n "), item[:60]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_spans(docs, items).collect()}
    assert set(found) == {0, 1, 5}
    assert texts[0][found[0].start : found[0].end] == item.upper() and found[0].edits == 0
    assert 0 < found[1].edits <= 5 and found[1].start == 2
    clean = decontamination.without_benchmark(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 6]
    assert decontamination.benchmark_spans(docs, items.limit(0)).isEmpty()


def test_benchmark_copies_with_all_edits_spread_out_are_found_next_to_shorter_items(spark):
    shorter, item = " ".join(prose(11, 40))[:81].replace(" ", "k"), " ".join(prose(12, 40))[:84].replace(" ", "m")
    copy = "".join("#" if i % 16 == 10 else c for i, c in enumerate(item))
    assert copy.count("#") == 5
    docs = spark.createDataFrame([(1, f"?? {copy} ??")], "doc_id long, text string")
    items = spark.createDataFrame([(1, shorter), (2, item)], "item_id long, text string")
    assert [(r.item_id, r.edits) for r in decontamination.benchmark_spans(docs, items).collect()] == [(2, 5)]


def test_short_benchmark_items_are_found_whole_between_word_boundaries(spark):
    texts = ["é Who  wrote\nEmma? x", "who wrote emma", "Who wrote Emma?", "2+2", "12+2", "who wrote", "emma?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "2+2"), (3, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in decontamination.benchmark_spans(docs, items).collect()}
    assert found == {(0, 1, 2, 18, 0), (2, 1, 0, 15, 0), (3, 2, 0, 3, 0)}
    long = spark.createDataFrame([(4, " ".join(prose(7, 40)))], items.schema)
    assert decontamination.without_benchmark(docs, items.union(long)).count() == 5


def test_mix_reaches_targets_without_taking_a_document_too_often(docs, spark):
    many = spark.range(3_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 90).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 50 > 0, "b").alias("source"),
    )
    found = mixing.mixed_copies(many).toPandas()
    assert len(found) == 3_000 and found.copies.max() <= 2
    taken = (found.copies * found["size"]).groupby(found.target).sum()
    assert all(abs(taken - taken.index) <= 90)
    assert abs(taken.index.to_numpy().sum() - 1.5 * found["size"].sum()) < 1e-3
    again = mixing.mixed_copies(many.repartition(7)).toPandas()
    assert dict(zip(found.doc_id, found.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed_copies(docs.limit(0)).isEmpty()


def test_shards_have_gapless_slots_and_only_the_new_one_gains(docs, spark):
    many = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    found = sharding.shard_slots(many).toPandas()
    assert set(found["size"]) == {3} and found.groupby("shard").size().min() > 180
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    moved = found[found["shard"] != found.grown_shard]
    assert set(moved.grown_shard) == {16} and 0.03 < len(moved) / len(found) < 0.09
    assert sharding.shard_slots(docs).count() == docs.count()


def test_secrets_equal_plain_matching_and_weak_tokens_need_company(spark):
    # All credentials here are invented.
    key, token = "AKIA" + "ABCD1234" * 2, "aB3" * 12
    texts = [f"é password = 'hunter22' and token: ab {key} {'0f' * 13}", f"{token} alone", None, "", "secret=token: abcdefgh"]
    texts += [f"{token} for {key} at https://api.example.com/v1", f"{token} {'x ' * 500}{key} https://api.example.com"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.secrets(docs).collect()}
    at = texts[0].index
    assert found[0].base == f"assign:2:{at('hunter22') + 8},access:{at(key)}:{at(key) + 20},hex:{at('0f')}:{at('0f') + 26}"
    assert [found[i].n_linked for i in range(7)] == [0, 0, 0, 0, 0, 1, 0]
    assert found[5].spans == f"linked:0:36,access:{texts[5].index(key)}:{texts[5].index(key) + 20}"
    assert [found[i].base for i in (1, 2, 3, 4)] == [""] * 4


def test_toxicity_learns_the_labelled_words(spark):
    def text(i):
        return " ".join(prose(i, 40) + (["vile", "rot"] if i % 4 == 0 else []) + prose(i + 9_000, 20))

    rows = [(i, text(i), int(i % 4 == 0)) for i in range(800)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.filter("doc_id < 600"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None)], labelled.schema)
    found = toxicity.score(labelled.filter("doc_id >= 600").union(odd), model).collect()
    assert len(found) == 202 and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in found) >= 200
    assert len(model.buckets) < 5_000
    assert toxicity.fit(labelled.limit(0)).intercept < 0


def test_toxicity_trains_in_a_task(spark, monkeypatch):
    """Training rows would otherwise fill the memory of the calling process."""
    monkeypatch.setattr(toxicity, "train", None)
    labelled = spark.createDataFrame([(i, f"word {'ab'[i % 2]}", i % 2) for i in range(200)], "doc_id long, text string, toxic int")
    assert len(toxicity.fit(labelled).buckets)
    alike = toxicity.fit(labelled.filter("toxic = 1"))
    assert not len(alike.buckets) and alike.intercept == 30


def test_columns_with_names_used_inside_keep_their_values(spark):
    clashing = ["row_key", "row_check", "row", "copy", "copies", "size"]
    rows = [(i, " ".join(prose(i, 30)), "s", *[f"{name}{i}" for name in clashing]) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *clashing])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(rows)
    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns and {tuple(r) for r in taken.collect()} <= set(rows)
    assert taken.count() >= 40
