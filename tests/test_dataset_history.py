"""As-of joins, the version each read saw and the reach of datasets, against plain Python."""

from __future__ import annotations

import random

import pytest

from provkit.operators.dataset_history import as_of, dataset_reach, read_versions, timed_edges
from provkit.operators.run_logs import dataset_access
from provkit.plans import provenance
from tests.compare import assert_same_rows
from tests.conftest import source_dir
from tests.plans import assert_no_python


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_as_of_equals_a_search_in_all_states(spark, span, inclusive):
    draw = random.Random(span)
    events = [(draw.choice("abc"), draw.randrange(300), i) for i in range(200)] + [("a", None, 900), ("z", 5, 901)]
    states = [(draw.choice("ab"), draw.randrange(20, 300), draw.choice("xyz")) for _ in range(60)] + [("a", None, "n")]
    found = as_of(
        spark.createDataFrame(events, "k string, at long, id long"),
        spark.createDataFrame(states, "k string, at long, v string"), ["k"], "at", span, inclusive,
    ).collect()
    assert len(found) == len(events)
    for r in found:
        earlier = [
            (at, v) for k, at, v in states if None not in (at, r.at) and k == r.k and (at < r.at or inclusive and at == r.at)
        ]
        assert (r.state and tuple(r.state)) == max(earlier, default=None)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_read_versions_match_reference_sql(spark, size):
    src = source_dir(size)
    df = provenance.read_versions_job(spark, src)
    assert assert_same_rows(df, src, provenance.READ_VERSIONS_SQL) > 1_000
    assert_no_python(df)


def earliest_arrivals(edges: list[tuple]) -> dict:
    """Spread from every dataset by taking all steps in the order of their times, until nothing changes."""
    found: dict = {}
    for start in {source for source, _, _ in edges}:
        since = {start: None}
        changed = True
        while changed:
            changed = False
            for source, destination, time in edges:
                follows = source in since and (source == start or since[source] <= time)
                if follows and destination != start and (destination not in since or time < since[destination]):
                    since[destination] = time
                    changed = True
        found |= {(start, name): time for name, time in since.items() if name != start}
    return found


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_dataset_reach_equals_a_plain_search(spark, size):
    src = source_dir(size)
    edges = timed_edges(dataset_access(provenance.log_records(spark, src)))
    expected = earliest_arrivals(sorted((tuple(r) for r in edges.collect()), key=lambda e: e[2]))
    found = {(r.source, r.destination): r.first_time for r in provenance.dataset_reach_job(spark, src).collect()}
    assert found == expected and len(found) > edges.select("source", "destination").distinct().count()


def test_data_moves_on_only_by_later_steps(spark):
    rows = [("a", "b", 50), ("b", "c", 40), ("b", "d", 50), ("d", "a", 60), ("d", "e", 55), ("a", "b", 90), ("b", "c", 95)]
    edges = spark.createDataFrame(rows, "source string, destination string, t long")
    edges = edges.selectExpr("source", "destination", "timestamp_seconds(t) as event_time")
    found = {(r.source, r.destination): r.first_time.timestamp() for r in dataset_reach(edges, span=1_000_000).collect()}
    assert found[("a", "c")] == 95 and found[("b", "c")] == 40 and found[("a", "e")] == 55
    assert found[("d", "c")] == 95 and found[("d", "b")] == 90 and ("c", "a") not in found
    assert dataset_reach(edges.limit(0)).isEmpty()


def test_reads_without_a_time_or_an_earlier_write_have_no_version(spark):
    # Made-up accesses; the two writes of one second are told apart by their run keys.
    rows = [
        ("r1", "input", "d", 10), ("r1", "input", "d", 10), ("w1", "output", "d", 10), ("w2", "output", "d", 10),
        ("r2", "input", "d", 11), ("r3", "input", "d", None), ("r4", "input", None, 12),
    ]
    access = spark.createDataFrame(rows, "run string, direction string, dataset string, t long")
    access = access.selectExpr("'app' as applicationID", "run as applicationExecutionID", "direction", "dataset", "timestamp_seconds(t) as event_time")
    found = [(r.applicationExecutionID, r.writer_applicationExecutionID) for r in read_versions(access).collect()]
    assert sorted(found) == [("r1", None), ("r1", None), ("r2", "w2"), ("r3", None)]
