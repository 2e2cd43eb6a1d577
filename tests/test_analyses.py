from tests.conftest import make_lines
from tests.golden import (CALL_TREES, DEPENDENCY_TREES, GOLDEN, SERVICE_DETAILS,
                          TRANSACTION_DETAILS)
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A

RUN = 1712815200000


def _traces(spark):
    return parse_traces(make_lines(spark, GOLDEN))


def test_call_trees_golden(spark):
    out = A.call_trees(_traces(spark), RUN).collect()
    got = {(r.processdate, r.channelcode, r.entrypointname, r.type, r.channelExecTrxName,
            r.channelHostProcessCode, r.servicename, r.path): r["count"] for r in out}
    assert got == CALL_TREES
    assert {r.executiontime for r in out} == {str(RUN)}
    assert {r.platform for r in out} == {"*"}


def test_dependency_trees_golden(spark):
    out = A.dependency_trees(_traces(spark), RUN).collect()
    got = {(r.processdate, r.channelcode, r.entrypointname, r.type, r.channelExecTrxName,
            r.channelHostProcessCode, r.servicename, r.path): r["count"] for r in out}
    assert got == DEPENDENCY_TREES


def test_transaction_details_golden(spark):
    out = A.transaction_details(_traces(spark), RUN).collect()
    got = {(r.processdate, r.channelcode, r.entrypointname, r.type, r.channelExecTrxName,
            r.channelHostProcessCode, r.entryservicename, r.name): (r.totalduration, r.callcount)
           for r in out}
    assert got == TRANSACTION_DETAILS


def test_service_details_golden(spark):
    out = A.service_details(_traces(spark), RUN).collect()
    got = {(r.processdate, r.processtime, r.channelcode, r.servicename, r.name, r.type):
           (r.totalduration, r.callcount) for r in out}
    assert got == SERVICE_DETAILS


def test_monthly_service_details_merges_days(spark):
    out = A.service_details(_traces(spark), RUN, grain="month").collect()
    eod = [r for r in out if r.servicename == "EOD"]
    assert [(r.processdate, r.processtime, r.totalduration, r.callcount) for r in eod] == [
        ("20170401", 0, 7, 2)]


def test_columns(spark):
    t = _traces(spark)
    assert A.call_trees(t, RUN).columns == A.TREE_COLUMNS
    assert A.dependency_trees(t, RUN).columns == A.TREE_COLUMNS
    assert A.transaction_details(t, RUN).columns == A.TRX_COLUMNS
    assert A.service_details(t, RUN).columns == A.SERVICE_COLUMNS
