"""Order of migration and of tests, against plain-Python versions."""

import json
import random

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir, make_lines
from tracescope.functions.header import entry_name, entry_type
from tracescope.operators.validate import accepted, parse_traces
from tracescope.plans import rollout
from tracescope.sources.trace_lines import read_trace_lines


def _order(names, calls):
    reach = {n: {n} for n in names}
    grown = True
    while grown:
        grown = False
        for a, b in calls:
            if not reach[b] <= reach[a]:
                reach[a] |= reach[b]
                grown = True
    group = {n: min(m for m in reach[n] if n in reach[m]) for n in names}

    def layer(g):
        below = {group[b] for a, b in calls if group[a] == g} - {g}
        return max((layer(x) + 1 for x in below), default=0)
    return {n: (g, sum(x == g for x in group.values()), layer(g)) for n, g in group.items()}


def _calls_of(values):
    names, calls = set(), set()
    for v in values:
        if B.reason(v) is None:
            by = {s["order"]: s for s in B.parse(v)["services"]}
            names |= {s["serviceName"] for s in by.values()}
            calls |= {(by[s["parent"]]["serviceName"], s["serviceName"]) for s in by.values() if (s.get("parent") or 0) > 1}
    return names, calls


def _trace(*spans, screen="S"):
    """A made-up trace from (name, parent); ids are given in order."""
    return json.dumps({"header": {"processDate": "20240305", "processState": 3, "screenCode": screen}, "services": [
        {"serviceName": n, "order": i + 2, "parent": p, "startTime": 0, "endTime": 1} for i, (n, p) in enumerate(spans)]})


def _rows(df):
    rows = df.collect()
    got = {r.servicename: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_migration_order(spark, sf):
    lines = read_trace_lines(spark, data_dir(sf) + "/trace_lines.parquet")
    assert _rows(rollout.migration_order(parse_traces(lines))) == _order(*_calls_of([r.value for r in lines.collect()]))


def test_migration_order_of_nested_circles(spark):
    dice = random.Random(5)
    names = [f"s{i:02}" for i in range(40)]
    calls = [(a, b) for a in names for b in names if dice.random() < 0.03]
    # Two circles, of which the one with the smaller names calls the other; a chain; a service calling itself.
    calls += [("A", "B"), ("B", "A"), ("B", "C"), ("C", "D"), ("D", "C"), ("D", "E"), ("E", "F"), ("F", "F")]
    values = [_trace((a, 1), (b, 2)) for a, b in calls] + [_trace(("alone ", 1))]
    expected = _order({n for c in calls for n in c} | {"alone "}, set(calls))
    got = _rows(rollout.migration_order(parse_traces(make_lines(spark, values))))
    assert got == expected
    assert got["B"] == ("A", 2, 3) and got["F"] == ("F", 1, 0) and got["alone "] == ("alone ", 1, 0)


def _plan(sets):
    left, out = {k: set(v) for k, v in sets.items()}, []
    while any(left.values()):
        key = min(left, key=lambda k: (-len(left[k]), k))
        new = left[key]
        out.append((*key, len(new)))
        left = {k: v - new for k, v in left.items()}
    return out


@pytest.mark.parametrize("offers, links", [(200, 1_000_000), (2, 1_000_000), (200, 1)])
def test_coverage_plan(spark, monkeypatch, offers, links):
    monkeypatch.setattr(rollout, "OFFERS", offers)
    monkeypatch.setattr(rollout, "LINKS", links)
    traces = parse_traces(read_trace_lines(spark, data_dir("odd") + "/trace_lines.parquet"))
    sets = {}
    for t in accepted(traces).select(entry_type().alias("t"), entry_name().alias("n"), "sp.name").collect():
        if t.n is not None:
            sets.setdefault((t.t, t.n), set()).update(t.name)
    rows = rollout.coverage_plan(traces).collect()
    assert [(r.type, r.entrypointname, r.new_services) for r in rows] == _plan(sets)
    assert [r.step for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].share == 1 and rows[-1].covered == len(set().union(*sets.values()))


def test_nothing_to_plan(spark):
    traces = parse_traces(make_lines(spark, ["damaged"]))
    assert rollout.migration_order(traces).collect() == rollout.coverage_plan(traces).collect() == []
