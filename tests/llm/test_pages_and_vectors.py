"""Operators on pages, URLs and vectors; all pages and vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from provkit.llm import main_text, url_filter, vector_search


def test_unseen_layouts_are_labelled_well():
    random, model, right, total = np.random.default_rng(99), main_text.trained_model(), 0, 0
    for _ in range(200):
        html, labels = main_text.made_up_page(random)
        if labels:
            found = main_text.probabilities(main_text.features(main_text.blocks_of(html))[:, None], model)[:, 0]
            right += int(((found >= 0.5) == labels).sum())
            total += len(labels)
    assert right / total > 0.98


def test_main_text_of_a_page_and_odd_pages(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A  title</h1>"
        "<p>First &amp; <b>bold</b><br>line.<p>Second one is here.</article><footer>&copy; someone</footer>"
        "<script>var x = '<p>no</p>';</script></body></html>"
    )
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert found == {1: "A title\nFirst & bold line.\nSecond one is here.", 2: "", 3: ""}


def test_rules_decide_before_the_model(spark):
    urls = [
        "https://A.Example.NET/en/1?x", "http://example.net/de", "http://www.example.com/de/9#y", "http://x.org/fr/", None,
        "no scheme", "http://notnet/", "http://example.net", "x://h.com/p://q",
    ]
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, p string")
    labelled = spark.createDataFrame(
        [(f"s{i}.com", "/spam/" if i % 2 else "/good/", "block" if i % 2 else "allow") for i in range(200)],
        "host string, path string, verdict string",
    )
    model = url_filter.fit(labelled)
    found = {r.page_id: r for r in url_filter.judge(rows, url_filter.RULES, model).collect()}
    assert [found[i].rule for i in range(9)] == [
        "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None
    ]
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (found[0].host, found[0].path, found[4].host, found[8].path) == ("a.example.net", "/en/1", "", "/p://q")
    held = spark.createDataFrame([("http://new.com/spam/",), ("http://new.com/good/",)], "url string")
    assert [r.verdict for r in url_filter.judge(held, {}, model).collect()] == ["block", "allow"]


def test_neighbours_reach_the_recall_of_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9_000, None), (9_050, [0.0] * 16), (9_100, [float("nan")] * 16), (9_150, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(df, "vec_id % 50 = 0").toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(3_000), -np.round(score, 12)))[:5]
        hits += len(set(best) & set(group.vec_id))
        assert sorted(group["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(score[group.vec_id], group.score)
    assert found.query_id.nunique() == 60 and hits / 300 >= 0.9
    assert vector_search.nearest(df.limit(0), "vec_id % 50 = 0").isEmpty()
