"""Conversation repair, the manifest and the n-gram join on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from provkit.llm import conversation_repair, manifest, ngram_join
from provkit.llm.conversation_repair import parsed, repaired, transcript_digests

TURNS = "conv_id long, turn long, role string, text string, place string, piece string"


def every_audit(pattern: str):
    """All ways to edit a few turns, as (cost, audit), by trying each of them."""
    for inserts in itertools.product(range(3), repeat=len(pattern) + 1):
        for edits in itertools.product("KRD", repeat=len(pattern)):
            audit, cost, roles = "I" * inserts[0], 2 * sum(inserts), ["?"] * inserts[0]
            for turn, edit, n in zip(pattern, edits, inserts[1:]):
                audit += edit + "I" * n
                cost += {"K": 0, "R": 2, "D": 3}[edit] + (turn.isupper() and edit != "D")
                roles += {"K": [turn.lower()], "R": ["?"], "D": []}[edit] + ["?"] * n
            body = roles[1:] if roles[:1] == ["s"] else roles
            fits = len(body) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body))
            if fits and (body or not roles) and not any(t == "-" and e != "D" for t, e in zip(pattern, edits)):
                yield cost, audit


@pytest.mark.parametrize("pattern", ["", "u", "s", "ua", "au", "sua", "uu", "s-u", "SuA", "oa", "aso", "usa", "ssu", "uAu", "UUa"])
def test_cheapest_edits_equal_an_exhaustive_search(pattern):
    ends = [(cost, audit) for state, cost, audit in parsed(pattern) if state in conversation_repair.ACCEPTED]
    assert min(ends) == min(every_audit(pattern))


def conversations(spark):
    draw, rows = random.Random(5), []
    for conv in range(12):
        for turn in range(draw.randint(1, 30)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = draw.choice([f"Said {turn}.", f"Said {turn}", "Same.", " \n", None])
            rows.append((conv, turn * draw.randint(1, 2), role, text, "x", "y"))
    rows += [rows[3], (None, 1, "user", "Hi.", None, None), (None, None, "assistant", "Yes.", None, None)]
    return spark.createDataFrame(rows, TURNS)


def test_pieces_of_any_size_give_the_same_repair(spark, monkeypatch):
    found = []
    for size in (4096, 3):
        monkeypatch.setattr(conversation_repair, "PIECE_TURNS", size)
        result = repaired(conversations(spark))
        found.append((sorted(result.reports.collect(), key=str), sorted(transcript_digests(result.turns).collect(), key=str)))
    assert found[0] == found[1]
    assert len(found[0][0]) == 13
    turns = result.turns.orderBy("piece", "step").collect()
    for conv in range(12):
        roles = "".join(t.role[0] for t in turns if t.conv_id == conv)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_faults_and_repair_of_one_conversation(spark):
    # A made-up exchange with a repeated and a cut-off question and an empty answer.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "user", "Well"),
        (1, 5, "assistant", ""), (1, 6, "assistant", "Good day! "), (2, None, None, None),
    ]
    found = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    reports = {r.conv_id: tuple(r)[1:] for r in found.reports.collect()}
    assert reports == {1: (2, 1, 1, 1, 3, 9, "KKDDDK"), 2: (0, 1, 0, 0, 0, 3, "D")}
    lines = "system:Be kind.\nuser:Hello?\nassistant:Good day! "
    digests = {r.conv_id: r.sha256 for r in transcript_digests(found.turns).collect()}
    assert digests == {1: hashlib.sha256(lines.encode()).hexdigest()}
    empty = repaired(spark.createDataFrame([], TURNS))
    assert empty.reports.isEmpty() and empty.turns.isEmpty()


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_equals_a_plain_tree_and_shows_changes(spark):
    langs = {"en": 70, "de": 9, "é": 1, None: 8}
    rows = [(i, f"Text {i}", lang, None, i % 7, "n", "p") for lang, n in langs.items() for i in range(n)]
    rows += [(3, "Text 3", "de", None, 3, "n", "p"), (None, None, "en", "s", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n string, path string")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {lang: [] for lang in (None, "de", "en", "é")}
    for doc, text, lang, source, n_chars, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees[lang].append(sha(*map(field, (doc, source, lang, n_chars, text))))
    subroots = {lang: grown(leaves) for lang, leaves in trees.items()}
    found = manifest.manifest(docs.withColumn("spoken", F.col("lang")).repartition(5), keep=["spoken", "n"])
    later = manifest.folded(manifest.digest(F.col("leaf"), F.lit("!")), F.col("path"))
    found = found.withColumns({"again": manifest.folded(F.col("leaf"), F.col("path")), "later": later}).collect()
    assert sorted(r.leaf for r in found) == sorted(leaf for leaves in trees.values() for leaf in leaves)
    assert all(r.subroot == subroots[r.spoken] for r in found)
    assert {r.root for r in found} == {r.again for r in found} == {grown(list(subroots.values()))}
    assert all(r.later != r.root for r in found)
    assert manifest.manifest(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        manifest.manifest(docs, keep=["path"])


def test_ngram_groups_equal_brute_force(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefg", k=4))
    form, texts = [word() for _ in range(150)], []
    for i in range(60):
        # Copies of one form with few or many own words, and every third one cut short.
        own = form[: 150 - 10 * (i % 3)] + [word() for _ in range(i % 17)]
        own[draw.randrange(len(own))] = word()
        texts.append(" ".join(own))
    texts += [" ".join(word() for _ in range(40)) for _ in range(20)]
    texts += [texts[0].upper(), None, "", " \t", "one", "One", "one two", "a b c", "é " * 3000, "ß é " * 3000]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = spark.createDataFrame([*rows, rows[4], (None, texts[1], None, None)], "doc_id long, text string, node string, grams string")
    found = [r for r in ngram_join.ngram_groups(docs).collect() if r.doc_id is not None]
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert 30 < len(set(group)) < len(texts) - 10
    assert ngram_join.ngram_groups(docs.limit(0)).isEmpty()


def test_the_full_product_finds_links_that_no_centre_shows(spark, monkeypatch):
    draw = random.Random(9)
    base = ["".join(draw.choices("abcdefg", k=5)) for _ in range(400)]
    # A chain: each text is close to its neighbours only.
    texts = [" ".join(base[i : i + 200]) for i in range(0, 200, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    similar, calls = ngram_join._similar, []

    def without_centres(pairs, rows):
        calls.append(pairs)
        return similar(pairs.limit(0) if len(calls) == 1 else pairs, rows)

    monkeypatch.setattr(ngram_join, "_similar", without_centres)
    assert {r.component_id for r in ngram_join.ngram_groups(docs).collect()} == {0}
