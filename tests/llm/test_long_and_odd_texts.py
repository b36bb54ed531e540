"""Odd and very long pages, texts and URLs; all of them are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from provkit.llm import main_text, secret_scan, url_filter

BASE = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def base_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """Every credential that counts on its own, found by Python's matcher."""
    found = {kind: list(pattern.finditer(text or "")) for kind, pattern in BASE.items()}
    long_enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    return {kind: [m.span() for m in matches if long_enough[kind](m)] for kind, matches in found.items()}


def test_secrets_equal_a_plain_search(spark):
    # None of these credentials is real.
    parts = [
        "password: 'hunter2hunter2'", "API_KEY=abc", "token = x.y-z/1=", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0f" * 12, "0f" * 11 + "0",
        "é😀 ", "\n", " plain words ", "secretary: nobody", "AKIAAKIA" + "Z" * 16,
    ]
    draw = random.Random(4)
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(200))]
    texts.append(("é " + parts[0] + " " + parts[5] + "\n") * 700)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.secrets(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected, r = base_spans(text), found[i]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, expected.values()))
        places = sorted((start, n, kind, end) for n, (kind, spans) in enumerate(expected.items()) for start, end in spans)
        assert r.base == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in places)
    assert secret_scan.secrets(rows.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "html, expected",
    [
        ("a <![foo[x]]>b", ["a b"]),
        ("<p>x</p><!-- gone <p>y</p>", ["x"]),
        ("<p>x</p><div class='a", ["x"]),
        ("<p>x < y &amp", ["x < y &"]),
        ("</i></p>x", ["x"]),
    ],
)
def test_cut_off_and_unknown_markup_is_no_text(html, expected):
    assert [block.text for block in main_text.blocks_of(html)] == expected


def test_deep_pages_are_read_in_one_pass():
    start = time.monotonic()
    assert len(main_text.blocks_of("<div>x" * 100_000)) == 100_000
    assert len(main_text.blocks_of("<b>" * 100_000 + "<div>x</div></i>" * 100_000)) == 100_000
    assert time.monotonic() - start < 60


def test_url_grams_equal_slices_of_the_whole_url(spark):
    urls = [("", ""), ("a", "/"), ("a.com", "/é😀/x"), ("h", "/" + "0123456789é" * 8_000)]
    found = url_filter._grams(spark.createDataFrame(urls, "host string, path string")).collect()
    for r in found:
        expected = []
        for part, text in (("h", f"^{r.host}$"), ("p", f"^{r.path}$")):
            for size in url_filter.GRAMS:
                expected += [part + text[i : i + size] for i in range(max(1, len(text) - size + 1))]
        assert r.grams == expected
