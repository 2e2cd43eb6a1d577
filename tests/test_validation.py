import json

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir, make_lines
from tests.golden import GOLDEN
from tracescope.operators.validate import parse_traces
from tracescope.sources.trace_lines import read_trace_lines

BASE = json.loads(GOLDEN[1])


def variant(change):
    obj = json.loads(json.dumps(BASE))
    change(obj)
    return json.dumps(obj)


def _set(path, value):
    def f(o):
        cur = o
        for p in path[:-1]:
            cur = cur[p]
        cur[path[-1]] = value
    return f


def _drop(key):
    return lambda o: o.pop(key)


def _drop_span_field(i, key):
    return lambda o: o["services"][i].pop(key)


# Deliberately damaged copies of one good trace, one per reject reason.
CASES = [
    (GOLDEN[1][:-20], "malformed_json"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    (GOLDEN[1] + " trailing", "malformed_json"),
    (GOLDEN[1] + "}", "malformed_json"),
    (GOLDEN[1].replace('"order":2', '"order":"2"'), "malformed_json"),
    ("null", "malformed_json"),
    ("[1, 2]", "malformed_json"),
    (variant(_drop("services")), "no_services"),
    (variant(_set(["services"], None)), "no_services"),
    (variant(_set(["services", 1, "serviceName"], None)), "unnamed_service"),
    (variant(lambda o: [s.update(order=v) for s, v in zip(o["services"], [1, 3, 4])]), "bad_order"),
    (variant(lambda o: [s.update(order=v) for s, v in zip(o["services"], [2, 3, 5])]), "bad_order"),
    (variant(lambda o: [s.update(order=v) for s, v in zip(o["services"], [2, 3, 3])]), "bad_order"),
    (variant(_set(["services", 0, "order"], None)), "bad_order"),
    (variant(_drop("header")), "bad_header"),
    (variant(_set(["header", "processDate"], "x")), "bad_header"),
    (variant(_set(["header", "processDate"], "20240230")), "bad_header"),
    (variant(_set(["services", 2, "parent"], 99)), "dangling_parent"),
    (variant(_set(["services", 0, "parent"], 3)), "cycle"),
    (variant(_drop_span_field(1, "endTime")), "missing_timing"),
    (variant(_set(["services", 2, "parent"], None)), None),
    (variant(_set(["services", 2, "parent"], -5)), None),
    (variant(_set(["services", 1, "parent"], 4)), None),
    (variant(lambda o: o["services"].__setitem__(slice(None), [])), None),
]


def test_reject_reasons(spark):
    texts = [c for c, _ in CASES]
    out = {r.line_no: r.reject_reason for r in parse_traces(make_lines(spark, texts)).collect()}
    got = [out[i + 1] for i in range(len(CASES))]
    assert got == [r for _, r in CASES]


def test_text_fields_are_judged_by_their_type(spark):
    cases = [
        ("{'header': {}, 'services': []}", False),
        (variant(lambda o: o.update(extra={"serviceName": True, "queryName": [1]})), True),
        (variant(_set(["services", 0, "serviceName"], True)), False),
        (variant(_set(["services", 0, "serviceName"], {"a": 1})), False),
        (variant(_set(["header", "userCode"], [])), False),
        (variant(_set(["services", 0, "queries"], [{"queryName": False}])), False),
        (variant(_set(["services", 0, "serviceName"], True)).replace('"serviceName": true', '"service\\u004eame":true').replace(
            '"serviceName":true', '"service\\u004eame":true'), False),
        (variant(_set(["services", 0, "serviceName"], "true")), True),
        (variant(_set(["services", 0, "referenceData"], '{"a": [1]}')), True),
        (variant(_set(["services", 0, "referenceData"], 12.5)), True),
    ]
    got = {r.line_no: r.json_ok for r in parse_traces(make_lines(spark, [c for c, _ in cases])).collect()}
    assert [got[i + 1] for i in range(len(cases))] == [ok for _, ok in cases]


def test_brute_force_agrees_on_cases():
    assert [B.reason(c) for c, _ in CASES] == [r for _, r in CASES]


def test_transaction_id_keeps_every_digit(spark):
    out = parse_traces(make_lines(spark, [GOLDEN[6], GOLDEN[6].replace(
        '"transactionID":12345678901234567890123456', '"transactionID":"12345678901234567890123456"')]))
    assert {r.transactionid for r in out.collect()} == {"12345678901234567890123456"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_reasons_match_brute_force_on_tables(spark, sf):
    lines = read_trace_lines(spark, data_dir(sf) + "/trace_lines.parquet")
    got = {(r.file_path, r.line_no): r.reject_reason
           for r in parse_traces(lines).select("file_path", "line_no", "reject_reason").collect()}
    want = {(r.file_path, r.line_no): B.reason(r.value) for r in lines.collect()}
    assert got == want


def test_parse_once(spark):
    t = parse_traces(make_lines(spark, GOLDEN)).where("reject_reason is null and json_ok")
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_extreme_times_do_not_fail_the_job(spark):
    # Made-up line with epoch values whose difference overflows a long.
    bad = variant(lambda o: (o["services"][1].update(startTime=-9_000_000_000_000_000_000),
                             o["services"][1].update(endTime=9_000_000_000_000_000_000)))
    from tracescope.plans import analyses as A
    t = parse_traces(make_lines(spark, [bad, GOLDEN[1]]))
    rows = A.service_details(t, 1).collect()
    assert rows
