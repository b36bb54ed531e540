"""Find benchmark passages in documents, also with small edits, by the q-gram lemma.

If a document holds a copy of an item of m bytes with at most e edits, the two share at
least m + 1 - q(e + 1) grams of q bytes, all within e diagonals of each other. Documents
are read once: their grams are looked up in the items' grams, hits are counted in
overlapping diagonal bands, and only bands that reach the bound are aligned, within the
diagonals that the edits can reach.

Items so short that they allow no edit are found as exact copies between word boundaries.

Both sides are compared as UTF-8 bytes with A-Z lower-cased and white space runs as one space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provkit.llm.storage import stored
from provkit.llm.textblocks import IS_SPACE, LOWER, blocks, prefix_hashes, span_hashes, utf8_bytes

#: A gram is eight bytes, which one 64-bit number holds exactly.
GRAM = 8
#: Edits allowed, as a share of the item's bytes.
EDIT_SHARE = 0.06
#: The edits of shorter items, in bytes, round down to none.
SHORTEST_ITEM = math.ceil(1 / EDIT_SHARE)
#: Items are searched in slices of about this many bytes, so that a slice fits every task.
SLICE_BYTES = 4_000_000

#: Letters, digits and all bytes of characters beyond ASCII.
_IN_WORD = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
SPANS = "doc_id long, item_id long, start long, end long, edits long"


class Items(NamedTuple):
    """Benchmark items, the short ones last, and the sorted index of the others' grams."""

    ids: list[int | None]
    texts: list[np.ndarray]
    grams: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    bits: int
    windows: list[tuple[int, int]]


class Match(NamedTuple):
    """An item found in a row's text, as code points of the text."""

    row: int
    item: int
    start: int
    end: int
    edits: int


def _normal(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The compared bytes, their rows' boundaries, and each one's place in the raw bytes."""
    raw, bounds = utf8_bytes(texts)
    space = IS_SPACE[raw]
    keep = np.ones(len(raw), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[bounds[bounds < len(raw)]] = True
    places = np.flatnonzero(keep)
    data = np.where(space, np.uint8(32), LOWER[raw])[places]
    return data, np.searchsorted(places, bounds), places, raw


def _grams(data: np.ndarray) -> np.ndarray:
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for i in range(min(GRAM, len(grams))):
        whole = (len(data) - i) // GRAM
        grams[i::GRAM] = data[i : i + whole * GRAM].view(np.uint64)
    return grams


def _budget(length: int) -> int:
    return int(length * EDIT_SHARE)


def _bound(length: int) -> int:
    """Grams that an item and its copy share at least."""
    return length + 1 - GRAM * (_budget(length) + 1)


def index_items(ids: list[int | None], texts: list[str | None]) -> Items:
    """Index items for :func:`find`; null and blank ones take no part."""
    data, bounds, _, _ = _normal(pa.array(texts, pa.string()))
    found, short = [], []
    for i, start, stop in zip(ids, bounds[:-1], bounds[1:]):
        text = data[start:stop]
        text = text[int(len(text) and text[0] == 32) : len(text) - int(len(text) and text[-1] == 32)]
        if len(text) >= SHORTEST_ITEM:
            found.append((i, text))
        elif len(text):
            short.append((i, text))
    kept = [text for _, text in found]
    all_ids, all_texts = [i for i, _ in found + short], [text for _, text in found + short]
    if not kept:
        none = np.zeros(0, np.int64)
        return Items(all_ids, all_texts, none.astype(np.uint64), none, none, 1, [])
    grams = [_grams(np.ascontiguousarray(text)) for text in kept]
    owner = np.repeat(np.arange(len(kept)), [len(g) for g in grams])
    offset = np.concatenate([np.arange(len(g)) for g in grams])
    grams = np.concatenate(grams)
    order = np.argsort(grams, kind="stable")
    # All shared grams of a copy lie within m + e places. Items of similar length are
    # looked for together: in windows long enough for the longest, with the lowest bound
    # of them all, as the bound falls wherever one more edit is allowed.
    windows, lengths = [], sorted(map(len, kept))
    while lengths:
        alike = [m for m in lengths if m <= 1.2 * lengths[0]]
        windows.append((alike[-1] + _budget(alike[-1]), min(map(_bound, alike))))
        lengths = lengths[len(alike) :]
    bits = max(16, math.ceil(math.log2(len(grams))) + 5)
    return Items(all_ids, all_texts, grams[order], owner[order], offset[order], bits, windows)


def _table(items: Items) -> np.ndarray:
    table = np.zeros(1 << items.bits, bool)
    table[(items.grams * _SPREAD) >> np.uint64(64 - items.bits)] = True
    return table


def _dense(sums: np.ndarray, window: int, least: int) -> Iterator[tuple[int, int]]:
    """The stretches covered by windows with enough hits."""
    window = min(window, len(sums) - 1)
    starts = np.flatnonzero(sums[window:] - sums[: len(sums) - window] >= least)
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > window)
        firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
        yield from zip(firsts.tolist(), (lasts + window).tolist())


def find(texts: pa.Array, items: Items, table: np.ndarray) -> Iterator[Match]:
    """Every item that a text holds within its edit budget: the best place of each."""
    data, bounds, places, raw = _normal(texts)
    best = _short_copies(data, bounds, items) | _edited_copies(data, bounds, items, table)
    for (r, i), (edits, begin, end) in sorted(best.items()):
        head, begin, end = int(places[bounds[r]]), int(places[begin]), int(places[end - 1]) + 1
        yield Match(r, i, _code_points(raw[head:begin]), _code_points(raw[head:end]), edits)


#: Edits, start and end of the best copy by row and item.
Copies = dict[tuple[int, int], tuple[int, int, int]]


def _short_copies(data: np.ndarray, bounds: np.ndarray, items: Items) -> Copies:
    """The first exact copy of each short item that no word runs across the ends of."""
    by_length: dict[int, dict[bytes, list[int]]] = {}
    for i, text in enumerate(items.texts):
        if len(text) < SHORTEST_ITEM:
            by_length.setdefault(len(text), {}).setdefault(text.tobytes(), []).append(i)
    best: Copies = {}
    if not by_length or not len(data):
        return best
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~(_IN_WORD[data[1:]] & _IN_WORD[data[:-1]])
    edge[bounds] = True
    edges, sums = np.flatnonzero(edge), prefix_hashes(data)
    row = np.searchsorted(bounds, edges, "right") - 1
    last = bounds[np.minimum(row + 1, len(bounds) - 1)]
    for length, wanted in by_length.items():
        fits = edges + length <= last
        starts, rows = edges[fits], row[fits]
        whole = edge[starts + length]
        starts, rows = starts[whole], rows[whole]
        text = np.frombuffer(b"".join(wanted), np.uint8)
        ends = np.arange(length, len(text) + 1, length)
        hashes = span_hashes(prefix_hashes(text), ends - length, ends)
        for k in np.flatnonzero(np.isin(span_hashes(sums, starts, starts + length), hashes)):
            start = int(starts[k])
            for i in wanted.get(data[start : start + length].tobytes(), []):
                best.setdefault((int(rows[k]), i), (0, start, start + length))
    return best


def _edited_copies(data: np.ndarray, bounds: np.ndarray, items: Items, table: np.ndarray) -> Copies:
    """The best copy within its edit budget of each item that is not short."""
    best: Copies = {}
    grams = _grams(data)
    if not len(grams) or not len(items.grams):
        return best
    hit = table[(grams * _SPREAD) >> np.uint64(64 - items.bits)]
    sums = np.zeros(len(grams) + 1, np.int32)
    np.cumsum(hit, out=sums[1:])
    spans = [span for window, least in items.windows for span in _dense(sums, window, least)]
    if not spans:
        return best
    at = np.unique(np.concatenate([start + np.flatnonzero(hit[start:stop]) for start, stop in spans]))
    low, high = np.searchsorted(items.grams, grams[at]), np.searchsorted(items.grams, grams[at], "right")
    counts = high - low
    at = np.repeat(at, counts)
    entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(at))
    owner, diagonal = items.owner[entry], at - items.offset[entry]
    row = np.searchsorted(bounds, at, "right") - 1
    lengths = np.array([len(t) for t in items.texts])
    width = 4 * (lengths * EDIT_SHARE).astype(np.int64) + 2
    for half in (0, 1):
        band = (diagonal + len(data) + half * width[owner] // 2) // width[owner]
        order = np.lexsort((at, band, owner, row))
        keys = np.stack((row, owner, band))[:, order]
        first = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(0))))
        # A place of the text counts once, however often the item repeats its gram.
        fresh = np.concatenate(([True], at[order][1:] != at[order][:-1]))
        fresh[first] = True
        shared = np.add.reduceat(fresh.astype(np.int64), first)
        for k in first[shared >= np.array([_bound(m) for m in lengths])[keys[1, first]]]:
            r, i, b = map(int, keys[:, k])
            least = b * int(width[i]) - half * int(width[i]) // 2 - len(data)
            start = max(int(bounds[r]), least - _budget(len(items.texts[i])))
            stop = min(int(bounds[r + 1]), least + int(width[i]) + len(items.texts[i]) + _budget(len(items.texts[i])))
            edits, begin, end = align(items.texts[i], data[start:stop], _budget(len(items.texts[i])))
            if edits <= _budget(len(items.texts[i])):
                best[r, i] = min(best.get((r, i), (edits, start + begin, start + end)), (edits, start + begin, start + end))
    return best


def _code_points(data: np.ndarray) -> int:
    return int(((data & 0xC0) != 0x80).sum())


def align(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Fewest edits between the item and any part of the text, and that part's bounds.

    Of equally good parts the one that ends first counts. If all need more edits than
    ``budget``, the edits are ``budget + 1``.
    """
    at = text.tobytes().find(item.tobytes())
    if at >= 0:
        return 0, at, at + len(item)
    edits, end = _last(item, text, budget)
    if edits > budget:
        return edits, 0, 0
    _, back = _last(item[::-1], text[:end][::-1], budget, anchored=True)
    return edits, end - back, end


def _last(item: np.ndarray, text: np.ndarray, budget: int, anchored: bool = False) -> tuple[int, int]:
    """Edits and end of the best part; it starts anywhere, or at 0 if anchored.

    Entry k of a row is about the text up to ``k - budget`` bytes beyond the item's part.
    Only these diagonals can be reached with so few edits.
    """
    width = 2 * budget + 1 + (0 if anchored else len(text) - len(item))
    if width < 1:
        return budget + 1, 0
    steps = np.arange(width)
    # No byte equals what stands before and after the text.
    padded = np.full(budget + max(len(text), len(item) + width), 256, np.int16)
    padded[budget : budget + len(text)] = text
    row = np.where(steps < budget, len(item) + budget + 1, steps - budget if anchored else 0)
    for i, byte in enumerate(item):
        new = row + (padded[i : i + width] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > budget:
            return budget + 1, 0
    ends = steps - budget + len(item)
    row = np.where((ends >= 0) & (ends <= len(text)), row, budget + 1)
    best = int(row.argmin())
    return min(int(row[best]), budget + 1), int(ends[best])


def _slices(benchmark: DataFrame) -> Iterator[tuple[Items, bool]]:
    """The indexed items, in slices of bounded size, and whether a slice is the last."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(total / SLICE_BYTES) or 1
    for i in range(n):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).distinct().toArrow()
        yield index_items(part["item_id"].to_pylist(), part["text"].to_pylist()), i == n - 1


def _read(docs: DataFrame, items: Items, last: bool, emit: Callable, schema: str | StructType) -> DataFrame:
    """What ``emit`` makes of the documents and the items found in them.

    All but the last slice are searched at once, so that one slice at a time takes up memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        table = _table(items)
        for block in blocks(batches):
            yield emit(block, items, list(find(block["text"], items, table)))

    found = docs.mapInArrow(run, schema)
    if not last:
        found = stored(found, "benchmark_slice")
        shared.destroy()
    return found


def _spans(block: pa.RecordBatch, items: Items, found: list[Match]) -> pa.RecordBatch:
    columns = {
        "doc_id": block["doc_id"].take(pa.array([m.row for m in found], pa.int64())),
        "item_id": pa.array([items.ids[m.item] for m in found], pa.int64()),
    }
    columns |= {name: pa.array([getattr(m, name) for m in found], pa.int64()) for name in ("start", "end", "edits")}
    return pa.record_batch(columns)


def _clean(block: pa.RecordBatch, items: Items, found: list[Match]) -> pa.RecordBatch:
    keep = np.ones(block.num_rows, bool)
    keep[[m.row for m in found]] = False
    return block.filter(pa.array(keep))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs(doc_id, text)`` hold items of ``benchmark(item_id, text)``.

    One row per document and item: ``start`` and ``end`` (exclusive) of the best copy in code
    points, and its ``edits``. Null and empty texts hold nothing; items that are null or blank
    are not looked for, and those shorter than ``SHORTEST_ITEM`` bytes only as exact copies
    between word boundaries; repeated items count once and repeated documents each. Other
    columns are ignored.
    """
    narrow = docs.select("doc_id", "text")
    parts = [_read(narrow, items, last, _spans, SPANS) for items, last in _slices(benchmark)]
    return reduce(DataFrame.unionByName, parts)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for items, last in _slices(benchmark):
        docs = _read(docs, items, last, _clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ``benchmark`` item found in ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return benchmark_spans(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
