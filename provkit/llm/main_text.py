"""Main text of web pages, by a recurrent model that labels every block of a page.

A page is read as the sequence of its text blocks. Each block is described by hashed tags
and names on its path from the root, by hashed words and by a few figures. A bidirectional
LSTM then sees the whole page before it calls a block main text or not, so an unmarked block
is judged by what surrounds it.

The model is trained when it is first needed, on layouts that this module makes up.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from provkit.llm.textblocks import blocks

PATH_SLOTS, WORD_SLOTS, FIGURES = 512, 128, 5
UNITS = 16
TRAINING_PAGES = 3_000
EPOCHS = 6

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn del em font i img ins kbd mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never text for a reader, wherever they stand.
HIDDEN = frozenset("head noscript object script select style svg template textarea title".split())
#: An open paragraph or item ends where the next one begins.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
CLOSED_BY_NEXT |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()
)


class Block(NamedTuple):
    """Text without markup between two block boundaries, and the tags and names above it.

    ``path`` is a set of hashed names, slot i as bit i, so it is as small on a deep page as on a flat one.
    """

    text: str
    path: int
    linked: float


class _Element(NamedTuple):
    """An open element; ``path`` covers the elements around it, ``block`` is the place of the innermost block."""

    tag: str
    path: int
    block: int


class _Reader(HTMLParser):
    """Collects the blocks of one page, in time that grows with its length however deep it is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.counts: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.hidden = 0
        self.blocks: list[Block] = []

    def finish(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.open[-1].path if self.open else 0, min(1.0, self.linked / len(text))))
        self.pieces, self.linked = [], 0

    def pop_to(self, place: int) -> None:
        for element in self.open[place:]:
            self.counts[element.tag] -= 1
            self.hidden -= element.tag in HIDDEN
        del self.open[place:]

    def push(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        path, block = self.open[-1][1:] if self.open else (0, -1)
        if tag not in INLINE:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            for name in (tag, *re.findall(r"[a-z]+", named.lower())):
                path |= 1 << _slot(name, PATH_SLOTS)
            block = len(self.open)
        self.open.append(_Element(tag, path, block))
        self.counts[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in ("br", "img"):
                self.pieces.append(" ")
        else:
            self.finish()
            closed = CLOSED_BY_NEXT.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
            place = self.open[-1].block if self.open else -1
            if place >= 0 and self.open[place].tag in closed:
                self.pop_to(place)
        if tag not in VOID:
            self.push(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        if self.counts[tag]:
            place = len(self.open) - 1
            while self.open[place].tag != tag:
                place -= 1
            self.pop_to(place)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.counts["a"]:
                self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Unknown sections like ``<![if[x]]>`` are comments, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order. A comment or tag that the page's end cuts off is no text."""
    reader = _Reader()
    reader.feed(html or "")
    if not re.match(r"<!|<[a-zA-Z/][^>]*\Z", reader.rawdata):
        reader.close()
    reader.finish()
    return reader.blocks


@lru_cache(100_000)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % slots


def features(page: list[Block]) -> np.ndarray:
    """One row per block."""
    found = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + FIGURES), np.float32)
    for i, block in enumerate(page):
        path = np.frombuffer(block.path.to_bytes(PATH_SLOTS // 8, "little"), np.uint8)
        found[i, :PATH_SLOTS] = np.unpackbits(path, bitorder="little")
        words = block.text.lower().split()
        for word in words:
            found[i, PATH_SLOTS + _slot(word, WORD_SLOTS)] += 1 / len(words)
        figures = (np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?\"'", i / len(page), 1)
        found[i, -FIGURES:] = figures
    return found


class Model(NamedTuple):
    """Weights of both directions (input, recurrent), and of the label from states and input."""

    forward: tuple[np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray]
    out: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, weights: tuple[np.ndarray, np.ndarray], trace: list | None = None) -> np.ndarray:
    """States of one direction for ``x`` of shape (steps, pages, features)."""
    gates_in, recurrent = x @ weights[0], weights[1]
    h = c = np.zeros((x.shape[1], UNITS), np.float32)
    states = np.empty((len(x), x.shape[1], UNITS), np.float32)
    for t, gates in enumerate(gates_in):
        gates = gates + h @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, : 3 * UNITS]), 3, axis=1)
        g = np.tanh(gates[:, 3 * UNITS :])
        before, c = (h, c), f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        if trace is not None:
            trace.append((i, f, o, g, c, *before))
    return states


def _gradients(x: np.ndarray, recurrent: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
    """Gradients of :func:`_run`'s weights, given those of its states."""
    gates = np.empty((*errors.shape[:2], 4 * UNITS), np.float32)
    of_recurrent = np.zeros_like(recurrent)
    dh = dc = np.zeros(errors.shape[1:], np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, h_before, c_before = trace[t]
        dh = dh + errors[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        parts = (dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2))
        gates[t] = np.concatenate(parts, axis=1)
        of_recurrent += h_before.T @ gates[t]
        dh, dc = gates[t] @ recurrent.T, dc * f
    return [np.tensordot(x, gates, ((0, 1), (0, 1))), of_recurrent]


def probabilities(x: np.ndarray, model: Model) -> np.ndarray:
    """How likely each block is main text, for pages of equal length: (steps, pages)."""
    seen = np.concatenate((_run(x, model.forward), _run(x[::-1], model.backward)[::-1], x), axis=2)
    return _sigmoid(seen @ model.out)


def train(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Model:
    """Fit the model by Adam to batches of (features, labels) of pages of equal length."""
    random = np.random.default_rng(3)
    width = PATH_SLOTS + WORD_SLOTS + FIGURES
    shapes = [(width, 4 * UNITS), (UNITS, 4 * UNITS)] * 2 + [(2 * UNITS + width,)]
    weights = [random.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step, (x, labels) in enumerate(batches, 1):
        ahead, back = [], []
        seen = np.concatenate((_run(x, weights[:2], ahead), _run(x[::-1], weights[2:4], back)[::-1], x), axis=2)
        error = ((_sigmoid(seen @ weights[4]) - labels) / labels.size).astype(np.float32)
        into = error[..., None] * weights[4][: 2 * UNITS]
        grads = _gradients(x, weights[1], ahead, into[..., :UNITS])
        grads += _gradients(x[::-1], weights[3], back, into[::-1, :, UNITS:])
        grads.append(np.tensordot(error, seen, 2))
        for w, g, m, s in zip(weights, grads, mean, square):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 / (1 + step / 400) * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return Model((weights[0], weights[1]), (weights[2], weights[3]), weights[4])


# Names that sites give to the parts of a page.
MAIN_PARTS = "article main section.content div.content div#content div.post div.entry-content div.article-body div.story div#main div.text"
OTHER_PARTS = (
    "nav header footer aside form div.menu div.navigation ul.nav div.sidebar div#sidebar div.ad div.ads div.advert"
    " div.advertisement div.sponsored div.promo div.banner div.cookie div.cookie-notice div.notice div.consent div.alert"
    " div.popup div.newsletter div.subscribe div.related div.breadcrumb div.social div.share div.header div.footer"
    " div#footer div.widget div.login div.search div.copyright"
)
COMMENT_PARTS = "section.comments div.comments div#comments ol.comment-list div.comment div.replies div.disqus div.discussion"
INVENTED = ["".join(w) for w in np.random.default_rng(5).choice(list("aeioubdghklmnrst"), (2_000, 5))]
SHORT_WORDS = "home about contact login menu search subscribe cookies accept privacy terms copyright share reply comment sponsored"


def _tag(part: str) -> tuple[str, str]:
    tag, name = re.match(r"(\w+)(.*)", part).groups()
    kind = {"": "", ".": f' class="{name[1:]}"', "#": f' id="{name[1:]}"'}[name[:1]]
    return f"<{tag}{kind}>", f"</{tag}>"


def made_up_page(random: np.random.Generator) -> tuple[str, list[bool]]:
    """A page with invented words in a random layout, and which of its blocks are main text."""
    html, labels = [], []

    def pick(names: str) -> str:
        names = names.split()
        return names[random.integers(len(names))]

    def words(n: int) -> str:
        return " ".join([INVENTED[i] for i in random.integers(0, len(INVENTED), n)])

    def part(name: str, n: int, main: bool, tags: str, longest: int) -> None:
        opened, closed = _tag(name)
        html.append(opened)
        if random.random() < 0.3:
            # Text right inside the part, without a tag of its own.
            html.append(f"&copy; {words(int(longest ** random.random()))}." if not main else words(20))
            labels.append(main)
            n = int(random.integers(0, n))
        for _ in range(n):
            tag, text = pick(tags), words(int(longest ** random.random()))
            if not main and random.random() < 0.4:
                text = f"{pick(SHORT_WORDS)} {text}"
            if not main and random.random() < 0.4:
                text = f'<a href="/">{text}</a>'
            html.append(f"<{tag}>{text}{'.' if random.random() < (0.8 if main else 0.4) else ''}</{tag}>")
            labels.append(main)
        html.append(closed)

    def others(most: int, names: str = OTHER_PARTS) -> None:
        for _ in range(int(random.integers(0, most + 1))):
            part(pick(names), int(random.integers(1, 6)), False, "p li div p h3 td", int(random.choice([4, 20, 60, 200])))

    html.append("<html><body>")
    others(4)
    wrapped = random.random() < 0.3
    html.append('<div class="page wrapper">' if wrapped else "")
    opened, closed = _tag(pick(MAIN_PARTS) if random.random() < 0.9 else "div")
    html.append(opened)
    if random.random() < 0.7:
        inside = random.random() < 0.2
        html.append(f"{'<header>' if inside else ''}<h1>{words(int(random.integers(1, 12)))}</h1>{'</header>' if inside else ''}")
        labels.append(True)
    for _ in range(int(random.integers(1, 4))):
        part(pick("div section div.body div.text"), int(random.integers(1, 7)), True, "p p p p p h2 li blockquote pre td", 600)
        if random.random() < 0.6:
            others(2)
    if random.random() < 0.3:
        others(1, COMMENT_PARTS)
    html.append(closed)
    others(1, COMMENT_PARTS)
    html.append("</div>" if wrapped else "")
    others(4)
    return "".join(html), labels


def _batches(pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Made-up pages, gathered by their number of blocks, in a new order each epoch."""
    random, alike = np.random.default_rng(11), defaultdict(list)
    for _ in range(pages):
        html, labels = made_up_page(random)
        alike[len(labels)].append((features(blocks_of(html)), labels))
    groups = [group[i : i + 16] for length, group in alike.items() if length for i in range(0, len(group), 16)]
    groups = [(np.stack([x for x, _ in g], 1), np.array([y for _, y in g], np.float32).T) for g in groups]
    for _ in range(epochs):
        for i in random.permutation(len(groups)):
            yield groups[i]


@lru_cache(1)
def trained_model() -> Model:
    """The labeller; the same on every call."""
    return train(_batches())


def extract(pages: list[str | None], model: Model) -> list[str]:
    """The main text of each page."""
    found = [blocks_of(html) for html in pages]
    texts, alike = [""] * len(pages), defaultdict(list)
    for i, page in enumerate(found):
        alike[len(page)].append(i)
    for length, group in alike.items():
        if length:
            main = probabilities(np.stack([features(found[i]) for i in group], 1), model) >= 0.5
            for column, i in enumerate(group):
                texts[i] = "\n".join(block.text for block, keep in zip(found[i], main[:, column]) if keep)
    return texts


def main_texts(pages: DataFrame) -> DataFrame:
    """Append ``text`` to ``pages(html, ...)``, replacing a column of that name.

    White space inside a block becomes one space, blocks are joined by a line feed. A null or
    empty page, and one without main text, gives an empty string. Rows stay as they are.
    """
    pages = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(trained_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = extract(block["html"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], [*block.schema.names, "text"])

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
