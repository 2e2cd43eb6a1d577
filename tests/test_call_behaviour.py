"""Concurrency, loops, slow transactions and repeated queries against plain-Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir, make_lines
from tracescope.operators.validate import parse_traces
from tracescope.plans import concurrency, latency, loops
from tracescope.sources.trace_lines import read_trace_lines


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    lines = read_trace_lines(spark, data_dir(request.param) + "/trace_lines.parquet")
    return parse_traces(lines).cache(), [r["value"] for r in lines.collect()]


def _day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y%m%d")


def _peaks(values):
    calls = defaultdict(list)
    for v in set(values):
        if B.reason(v) is None:
            for s in B.parse(v)["services"]:
                if s["endTime"] >= s["startTime"] >= 0 and s["startTime"] <= concurrency.LAST:
                    calls[s["serviceName"]].append((s["startTime"], max(s["endTime"], s["startTime"] + 1)))
    out = {}
    for name, spans in calls.items():
        for start in sorted({a for a, _ in spans}):
            n = sum(a <= start < b for a, b in spans)
            key = name, _day(start)
            started, peak, at = out.get(key, (0, 0, None))
            started += sum(a == start for a, _ in spans)
            out[key] = (started, n, start) if n > peak else (started, peak, at)
    return out


def _by_key(rows, n):
    rows = [tuple(r) for r in rows.collect()]
    assert len({r[:n] for r in rows}) == len(rows)
    return {r[:n]: r[n:] for r in rows}


def _trace(*spans, state=3):
    """A made-up trace from (name, parent, start, end); ids are given in order."""
    return json.dumps({"header": {"processDate": "20240305", "processState": state, "screenCode": "S"}, "services": [
        {"serviceName": n, "order": i + 2, "parent": p, "startTime": a, "endTime": b} for i, (n, p, a, b) in enumerate(spans)]})


def test_peak_concurrency(data):
    traces, values = data
    assert _by_key(concurrency.peak_concurrency(traces), 2) == _peaks(values)


def test_calls_across_midnight_and_at_equal_times(spark):
    day = concurrency.DAY
    values = [_trace(("A", 1, day - 5, 3 * day), ("A", 2, day - 5, day - 5), ("A", 2, day - 4, day + 10)),
              _trace(("A", 1, day + 9, day + 20), ("A", 1, day + 10, day + 11), ("B", 1, 7, 6), ("C", 1, -1, 5)),
              _trace(("A", 1, 5 * day, 5 * day + 1)), _trace(("A", 1, 5 * day, 5 * day + 1))]
    got = _by_key(concurrency.peak_concurrency(parse_traces(make_lines(spark, values))), 2)
    assert got == _peaks(values) == {
        ("A", "19700101"): (3, 2, day - 5), ("A", "19700102"): (2, 3, day + 9), ("A", "19700106"): (1, 1, 5 * day)}


def _loops(values):
    calls, lines = Counter(), Counter()
    for v in values:
        if B.reason(v) not in (None, "missing_timing"):
            continue
        by = {s["order"]: s for s in B.parse(v)["services"]}
        own = Counter()
        for s in by.values():
            chain, at = [s["serviceName"]], B.norm_parent(s.get("parent"))
            while at >= 2:
                chain.append(by[at]["serviceName"])
                if chain[-1] == chain[0]:
                    own[chain[0], "-".join(reversed(chain)), len(chain) - 1] += 1
                    break
                at = B.norm_parent(by[at].get("parent"))
        calls += own
        lines += Counter(own.keys())
    return {k: (n, lines[k]) for k, n in calls.items()}


def test_recursive_calls(data):
    traces, values = data
    wanted = _loops(values)
    assert wanted and _by_key(loops.recursive_calls(traces), 3) == wanted


def test_loops_of_a_very_deep_trace(spark):
    names = ["TOP", *[f"S{i}" for i in range(698)], "TOP", "S5", "top", "TOP "]
    deep = _trace(*[(n, i + 1, 0, 1) for i, n in enumerate(names)])
    got = _by_key(loops.recursive_calls(parse_traces(make_lines(spark, [deep, deep]))), 3)
    assert got == _loops([deep, deep])
    assert {(k[0], k[2]) for k in got} == {("TOP", 699), ("S5", 694)}


def test_order_of_spans_does_not_matter():
    # Siblings are no loop; ids need not grow with depth.
    assert list(loops.loops(["A", "A", "B", "A"], [4, 1, 1, 0])) == []
    assert list(loops.loops(["A", "B", "A"], [3, 4, 1])) == [("A", "A-B-A", 2)]
    assert list(loops.loops([], [])) == []


def _tail(values):
    groups = defaultdict(list)
    for v in values:
        if B.reason(v) is None:
            obj = B.parse(v)
            if obj["header"].get("processState") == 3 and obj["services"]:
                groups[B.entry(obj["header"])].append(obj["services"])
    out, means = {}, {}
    for key, traces in groups.items():
        took = [sum(B._incl(s) for s in t if B.norm_parent(s.get("parent")) <= 1) for t in traces]
        cutoff = min(d for d in took if 10 * sum(x <= d for x in took) >= 9 * len(took))
        slow = [d > cutoff for d in took]
        if not any(slow):
            continue
        n = sum(slow)
        spent = defaultdict(lambda: [0, 0])
        for is_slow, t in zip(slow, traces):
            by = {s["order"]: s["serviceName"] for s in t}
            for s in t:
                spent[s["serviceName"]][not is_slow] += B._incl(s)
                if B.norm_parent(s.get("parent")) >= 2:
                    spent[by[s["parent"]]][not is_slow] -= B._incl(s)
        out |= {(*key, name): (n, len(took) - n, a, b) for name, (a, b) in spent.items()}
        means[key] = (sum(d for d, s in zip(took, slow) if s) / n
                      - sum(d for d, s in zip(took, slow) if not s) / (len(took) - n))
    return out, means


def test_tail_latency(data):
    traces, values = data
    wanted, means = _tail(values)
    got = _by_key(latency.tail_latency(traces), 3)
    assert wanted and {k: v[:4] for k, v in got.items()} == wanted
    excess = defaultdict(float)
    for (kind, name, _), v in got.items():
        excess[kind, name] += v[4]
    assert excess == pytest.approx(means)


def test_repeated_queries(data):
    traces, values = data
    wanted = defaultdict(list)
    for v in values:
        if B.reason(v) is None:
            own = defaultdict(list)
            for s in B.parse(v)["services"]:
                for q in s.get("queries") or []:
                    if q and q.get("isExecuted"):
                        own[s["serviceName"], q.get("queryName")].append(q["endTime"] - q["startTime"])
            for k, took in own.items():
                wanted[k].append(took)
    wanted = {k: (len(t), len(r), sum(map(len, r)), max(map(len, r)), sum(map(sum, r)))
              for k, t in wanted.items() if (r := [x for x in t if len(x) > 1])}
    assert wanted and _by_key(latency.repeated_queries(traces), 2) == wanted


@pytest.mark.parametrize("report", [concurrency.peak_concurrency, loops.recursive_calls, latency.tail_latency,
                                    latency.repeated_queries])
def test_no_lines(spark, report):
    assert report(parse_traces(make_lines(spark, []))).collect() == []
