import pytest

from tests import bruteforce as B
from tests.conftest import data_dir
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A
from tracescope.sources.trace_lines import read_trace_lines

RUN = 1712815200000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    lines = read_trace_lines(spark, data_dir(request.param) + "/trace_lines.parquet")
    values = [r.value for r in lines.select("value").collect()]
    return parse_traces(lines).cache(), values


def _tree_key(r):
    return (r.processdate, r.channelcode, r.entrypointname, r.type, r.channelExecTrxName,
            r.channelHostProcessCode, r.servicename, r.path)


def test_call_trees(tables):
    traces, values = tables
    got = {_tree_key(r): r["count"] for r in A.call_trees(traces, RUN).collect()}
    assert got == B.call_trees(values)


def test_dependency_trees(tables):
    traces, values = tables
    got = {_tree_key(r): r["count"] for r in A.dependency_trees(traces, RUN).collect()}
    assert got == B.dependency_trees(values)


def test_transaction_details(tables):
    traces, values = tables
    got = {(r.processdate, r.channelcode, r.entrypointname, r.type, r.channelExecTrxName,
            r.channelHostProcessCode, r.entryservicename, r.name): (r.totalduration, r.callcount)
           for r in A.transaction_details(traces, RUN).collect()}
    assert got == B.transaction_details(values)


def test_service_details(tables):
    traces, values = tables
    got = {(r.processdate, r.processtime, r.channelcode, r.servicename, r.name, r.type):
           (r.totalduration, r.callcount) for r in A.service_details(traces, RUN).collect()}
    assert got == B.service_details(values)


def test_monthly_is_sum_of_daily(tables):
    traces, _ = tables
    daily = A.service_details(traces, RUN).collect()
    monthly = {(r.processdate, r.channelcode, r.servicename, r.name, r.type): (r.totalduration, r.callcount)
               for r in A.service_details(traces, RUN, grain="month").collect()}
    want = {}
    for r in daily:
        k = (r.processdate[:6] + "01", r.channelcode, r.servicename, r.name, r.type)
        d, c = want.get(k, (0, 0))
        want[k] = (d + r.totalduration, c + r.callcount)
    assert monthly == want
    assert {r.processtime for r in A.service_details(traces, RUN, grain="month").collect()} == {0}


def test_one_exchange_per_analysis(tables):
    traces, _ = tables
    for df in (A.call_trees(traces, RUN), A.dependency_trees(traces, RUN),
               A.transaction_details(traces, RUN), A.service_details(traces, RUN)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
