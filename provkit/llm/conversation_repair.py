"""Repair the turn structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. An LR parser for this grammar reads the turns of a conversation and may
delete a turn, give it another role or insert an empty one, each at a cost. All ways to read
on are kept at once in a graph-structured stack: stacks share what lies below their tops, and
of equal tops only the one with the cheapest edits is kept, the first in ASCII order if
several cost the same.

A conversation may be of any length. It is parsed in pieces of bounded size, each from every
top that the piece before can leave behind, and neighbouring pieces are then joined in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provkit.llm.rows import numbered
from provkit.llm.storage import stored

#: Turns that are parsed together.
PIECE_TURNS = 4096

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a truncated turn that is not deleted.
TRUNCATED_COST = 1

#: LR states of the grammar ``dialogue: | pairs``, ``pairs: s u a | u a | pairs u a``.
START, PAIRS = 0, 8
SHIFTS = {(0, "s"): 1, (1, "u"): 2, (2, "a"): 3, (0, "u"): 4, (4, "a"): 5, (PAIRS, "u"): 6, (6, "a"): 7}
#: States that end a rule, with the number of symbols that it replaces.
REDUCTIONS = {3: 3, 5: 2, 7: 3}
ACCEPTED = (START, PAIRS)

ROLES = {"u": "user", "a": "assistant"}
#: How a turn stands in a pattern: the initial of its role, in upper case if it is truncated.
MUST_GO, OTHER_ROLE = "-", "o"

_WAYS = {
    "conv_id": pa.int64(), "piece": pa.int64(), "pattern": pa.string(), "entry": pa.int32(),
    "exit": pa.int32(), "cost": pa.int64(), "audit": pa.string(),
}
_EDITS = {
    "conv_id": pa.int64(), "piece": pa.int64(), "step": pa.int32(), "place": pa.int64(),
    "edit": pa.string(), "new_role": pa.string(),
}
_DIGESTS = {"conv_id": pa.int64(), "sha256": pa.string()}


class Top(NamedTuple):
    """A node of the graph-structured stack: an LR state and the node below it."""

    state: int
    below: Top | None


BOTTOM = Top(START, None)


@lru_cache(maxsize=None)
def shifted(top: Top, symbol: str) -> Top | None:
    """The top after reading a role's initial and reducing, or None if it cannot follow."""
    state = SHIFTS.get((top.state, symbol))
    if state is None:
        return None
    top = Top(state, top)
    if state in REDUCTIONS:
        for _ in range(REDUCTIONS[state]):
            top = top.below
        top = Top(PAIRS, top)
    return top


#: The stack under each state that can stand between two turns.
TOPS = {t.state: t for t in (shifted(BOTTOM, "s"), shifted(shifted(BOTTOM, "s"), "u"), shifted(BOTTOM, "u"))}
TOPS |= {START: BOTTOM, PAIRS: shifted(TOPS[4], "a"), 6: shifted(shifted(TOPS[4], "a"), "u")}


def _offer(tops: dict[Top, tuple[int, str]], top: Top | None, cost: int, audit: str) -> bool:
    """Merge a way to read on into ``tops``; of equal tops the least (cost, audit) stays."""
    if top is None or top in tops and tops[top] <= (cost, audit):
        return False
    tops[top] = cost, audit
    return True


def _with_inserts(tops: dict[Top, tuple[int, str]]) -> dict[Top, tuple[int, str]]:
    grown = list(tops)
    while grown:
        top = grown.pop()
        cost, audit = tops[top]
        for symbol in ROLES:
            after = shifted(top, symbol)
            if _offer(tops, after, cost + COSTS[INSERT], audit + INSERT):
                grown.append(after)
    return tops


@lru_cache(maxsize=1024)
def parsed(pattern: str, entry: int | None = None) -> list[tuple[int, int, str]]:
    """The cheapest edits of a piece for every state it can end in, as (state, cost, audit).

    The piece opens a conversation, or follows one that ended in the state ``entry``.
    """
    tops = _with_inserts({BOTTOM: (0, "")}) if entry is None else {TOPS[entry]: (0, "")}
    for turn in pattern:
        following: dict[Top, tuple[int, str]] = {}
        for top, (cost, audit) in tops.items():
            _offer(following, top, cost + COSTS[DELETE], audit + DELETE)
            if turn != MUST_GO:
                stays = cost + TRUNCATED_COST * turn.isupper()
                _offer(following, shifted(top, turn.lower()), stays + COSTS[KEEP], audit + KEEP)
                for symbol in ROLES:
                    _offer(following, shifted(top, symbol), stays + COSTS[REROLE], audit + REROLE)
        tops = _with_inserts(following)
    return [(top.state, cost, audit) for top, (cost, audit) in tops.items()]


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every way through each piece: from an entry state to an exit state."""
    for batch in batches:
        rows = []
        for piece in batch.to_pylist():
            for entry in [None] if piece["opens"] else TOPS:
                for leaves, cost, audit in parsed(piece["pattern"], entry):
                    ends = entry or START, leaves
                    rows.append((piece["conv_id"], piece["piece"], piece["pattern"], *ends, cost, audit))
        yield _batch(rows, _WAYS)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn that is left after the edits of a piece; ``place`` is null if it is new."""
    for batch in batches:
        rows = []
        for way in batch.to_pylist():
            top, at = TOPS[way["entry"]], 0
            for step, edit in enumerate(way["audit"]):
                if edit != DELETE:
                    needed = next((s for s in ROLES if shifted(top, s)), None)
                    symbol = way["pattern"][at].lower() if edit == KEEP else needed
                    top = shifted(top, symbol)
                    place = None if edit == INSERT else way["first"] + at
                    role = None if edit == KEEP else ROLES[symbol]
                    rows.append((way["conv_id"], way["piece"], step, place, edit, role))
                at += edit != INSERT
        yield _batch(rows, _EDITS)


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(types.items(), columns)})


def _ddl(types: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in types.items())


class Repaired(NamedTuple):
    """What :func:`repaired` returns.

    ``reports`` has a row per conversation: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``. ``turns`` has the repaired turns ``conv_id, turn, role, text, edit``,
    in the order of ``piece, step`` within a conversation.
    """

    reports: DataFrame
    turns: DataFrame


def repaired(conversations: DataFrame) -> Repaired:
    """Find the faults of every conversation and repair its turns at the least cost.

    ``conversations`` has the columns ``conv_id, turn, role, text``, any of which may be null;
    others are ignored. Turns are taken by ``turn``, null first, ties by role, then by text. A
    null or white text is blank, and rows without conv_id are one conversation. Blank turns and
    copies of an earlier turn are always deleted; an unknown or null role is never kept. An
    inserted turn has no number and an empty text. An empty table gives two empty ones.

    Faults count once per turn, the first that applies: ``blank``, ``duplicate``, ``truncated``
    (no end of a sentence). ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles cannot follow each other, both before the repair.
    """
    # Long texts stay out of the sort: their first characters and a hash order them.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text")]
    turns = stored(numbered(conversations.select("conv_id", "turn", "role", "text"), order, "place"), "turns")
    marked = stored(_marked(turns), "marks")
    piece = F.expr(f"place div {PIECE_TURNS}")
    marks = F.sort_array(F.collect_list(F.struct("place", "mark")))
    pieces = marked.groupBy("conv_id", piece.alias("piece")).agg(
        F.min("place").alias("first"),
        F.max("opens").alias("opens"),
        F.array_join(F.transform(marks, lambda m: m["mark"]), "").alias("pattern"),
    )
    pieces = stored(pieces, "pieces")
    ways = stored(pieces.select("conv_id", "piece", "opens", "pattern").mapInArrow(_ways, _ddl(_WAYS)), "ways")
    best = stored(_joined(ways, pieces), "repairs")
    faults = marked.groupBy("conv_id").agg(
        (F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    reports = faults.join(best.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
    # The states between the pieces tell which way through each piece was taken.
    step = F.posexplode(F.expr("transform(sequence(1, length(states) - 1), i -> substring(states, i, 2))"))
    taken = best.select("conv_id", "first_piece", step.alias("i", "ends")).select(
        F.col("conv_id").alias("_conv"),
        (F.col("first_piece") + F.col("i")).alias("_piece"),
        F.left("ends", F.lit(1)).cast("int").alias("_entry"),
        F.right("ends", F.lit(1)).cast("int").alias("_exit"),
    )
    same = lambda *names: [F.col(n).eqNullSafe(F.col(f"_{n.removesuffix('_id')}")) for n in names]
    chosen = ways.join(taken, same("conv_id", "piece", "entry", "exit")).select(*ways.columns)
    firsts = pieces.select(F.col("conv_id").alias("_conv"), F.col("piece").alias("_piece"), "first")
    chosen = chosen.join(firsts, same("conv_id", "piece")).select(*ways.columns, "first")
    edits = chosen.mapInArrow(_edits, _ddl(_EDITS))
    role, text = F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    left = edits.join(turns.drop("conv_id"), "place", "left")
    left = left.select("conv_id", "turn", role, text, "edit", "piece", "step")
    return Repaired(reports.select(*faults.columns, "cost", "audit"), left)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's fault, its mark in the pattern, and how it follows the turn before."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    initial = F.when(F.left(role, F.lit(1)).isin(*"sua"), F.left(role, F.lit(1))).otherwise(OTHER_ROLE)
    # What stands last in a text is looked for from its end, in one pass.
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    slim = turns.select("place", "conv_id", "turn", initial.alias("initial"), last.alias("last"))
    firsts = turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    firsts = firsts.select("place", F.lit(True).alias("is_first"))
    before = slim.select((F.col("place") + 1).alias("place"), F.struct("conv_id", "initial").alias("before"))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("last").isin(*".!?"), "truncated")
    )
    mark = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
    mark = mark.when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    opens = F.col("before").isNull() | ~F.col("before.conv_id").eqNullSafe(F.col("conv_id"))
    follows = F.concat("before.initial", "initial").isin("su", "ua", "au")
    joined = slim.join(firsts, "place", "left").join(before, "place", "left").withColumn("fault", fault)
    illegal = (~opens & ~follows).alias("illegal")
    return joined.select("place", "conv_id", "turn", "fault", mark.alias("mark"), opens.alias("opens"), illegal)


def _joined(ways: DataFrame, pieces: DataFrame) -> DataFrame:
    """The cheapest way through all pieces of each conversation.

    Neighbours are joined in pairs until one piece is left. Returns ``conv_id, first_piece,
    cost, audit, states``; the states are those before, between and after the pieces.
    """
    firsts = pieces.groupBy("conv_id").agg(F.min("piece").alias("first_piece"), F.count("*").alias("n"))
    most = firsts.agg(F.max("n")).first()[0] or 1
    firsts = firsts.withColumnRenamed("conv_id", "_conv")
    placed = ways.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv")))
    placed = placed.withColumns({"i": F.col("piece") - F.col("first_piece"), "states": F.concat("entry", "exit")})
    placed = placed.select("conv_id", "first_piece", "i", "entry", "exit", "cost", "audit", "states")
    while most > 1:
        names = ["conv_id", "i", "entry", "exit", "cost", "audit", "states"]
        after = placed.filter("i % 2 = 1").select(*[F.col(name).alias(f"_{name}") for name in names])
        meet = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & F.expr("i + 1 = _i and exit = _entry")
        # A last piece without a neighbour stays as it is.
        both = placed.filter("i % 2 = 0").join(after, meet, "left").select(
            "conv_id",
            "first_piece",
            F.expr("i div 2").alias("i"),
            "entry",
            F.coalesce("_exit", "exit").alias("exit"),
            (F.col("cost") + F.coalesce("_cost", F.lit(0))).alias("cost"),
            F.concat("audit", F.coalesce("_audit", F.lit(""))).alias("audit"),
            F.concat("states", F.coalesce(F.expr("substring(_states, 2)"), F.lit(""))).alias("states"),
        )
        best = F.min(F.struct("cost", "audit", "states")).alias("way")
        placed = both.groupBy("conv_id", "first_piece", "i", "entry", "exit").agg(best)
        placed = stored(placed.select("conv_id", "first_piece", "i", "entry", "exit", "way.*"), "ways")
        most = -(-most // 2)
    ends = placed.filter(F.col("exit").isin(*ACCEPTED)).groupBy("conv_id", "first_piece")
    return ends.agg(F.min(F.struct("cost", "audit", "states")).alias("way")).select("conv_id", "first_piece", "way.*")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation's repaired turns.

    A digest must read its lines in order, so one task reads a conversation, but holds
    only a batch of its turns at a time.
    """
    line = F.concat("role", F.lit(":"), "text").alias("line")
    order = ["conv_id", "piece", "step"]
    ordered = turns.select(*order, line).repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "line").mapInArrow(_digests, _ddl(_DIGESTS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is None or conv != current:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _batch(done, _DIGESTS)
    if digest:
        yield _batch([(current, digest.hexdigest())], _DIGESTS)


def empty_digest() -> Column:
    """The digest of a conversation without turns."""
    return F.lit(hashlib.sha256().hexdigest())
