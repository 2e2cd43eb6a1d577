import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, make_lines
from tests.golden import GOLDEN
from tracescope import queries as Q
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A
from tracescope.plans import documents as D
from tracescope.plans import jobs as J
from tracescope.sinks.tables import read_table, write_table
from tracescope.sources import trace_lines as S
from tracescope.sources.lookups import LOOKUP_CONSOLIDATION_SQL, LOOKUPS

RUN = 1712815200000


def _duck(sf, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(sf)}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) and x.tzinfo else x for x in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_oracle_sql(spark, sf):
    d = data_dir(sf)
    got = _norm(tuple(r) for r in Q.lookup_consolidation(spark, d).collect())
    assert got == _norm(_duck(sf, LOOKUP_CONSOLIDATION_SQL, LOOKUPS))
    got = _norm(tuple(r) for r in Q.read_period(spark, d).collect())
    assert got == _norm(_duck(sf, S.CORE_MARCH_2024_LINES_SQL, ["trace_lines"]))
    got = _norm(tuple(r) for r in Q.read_time_slot(spark, data_dir("sf0.1")).collect())
    assert got == _norm(_duck("sf0.1", S.CORE_TIME_SLOT_LINES_SQL, ["trace_lines"]))


def test_resolve_period():
    as_of = dt.date(2024, 4, 2)
    assert S.resolve_period("today", as_of) == ("day", "24-04-02")
    assert S.resolve_period("yesterday", as_of) == ("day", "24-04-01")
    assert S.resolve_period("prevmonth", as_of) == ("month", "24-03")
    assert S.resolve_period("prevmonth", dt.date(2024, 1, 15)) == ("month", "23-12")
    assert S.resolve_period("202402", as_of) == ("month", "24-02")
    assert S.resolve_period("20240229", as_of) == ("day", "24-02-29")
    assert S.resolve_period("all", as_of) == ("all", None)
    with pytest.raises(ValueError):
        S.resolve_period("lastweek", as_of)


def test_select_period_and_slot(spark):
    texts = ["{}"] * 5
    lines = make_lines(spark, texts).union(make_lines(spark, texts, path="CARDS/24-03-05/1000/f"))
    lines = lines.union(make_lines(spark, texts, path="CORE/24-03-05/1000/f")).union(
        make_lines(spark, texts, path="CORE/24-04-01/0900/f")).union(make_lines(spark, texts, path="CORE/24-03-050/1000/f"))
    got = {r.file_path for r in S.select_period(lines, "CORE", "prevmonth", "2024-04-02").collect()}
    assert got == {"CORE/24-03-05/1000/f", "CORE/24-03-050/1000/f"}
    got = {r.file_path for r in S.select_period(lines, "*", "20240305").collect()}
    assert got == {"CARDS/24-03-05/1000/f", "CORE/24-03-05/1000/f"}
    got = {r.file_path for r in S.select_time_slot(lines, "CORE", "24-03-05", "1000").collect()}
    assert got == {"CORE/24-03-05/1000/f"}
    plan = S.select_period(lines, "CORE", "202403")._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith" in plan


def test_read_trace_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(root, "CORE", "17-03-28", "0900"))
    with open(os.path.join(root, "CORE", "17-03-28", "0900", "part-0"), "w") as f:
        f.write("\n".join(GOLDEN) + "\n")
    lines = S.read_trace_files(spark, S.file_glob(root, "CORE", "20170328"), root=root)
    rows = sorted(lines.collect(), key=lambda r: r.line_no)
    assert [r.value for r in rows] == GOLDEN
    assert {r.file_path for r in rows} == {"CORE/17-03-28/0900/part-0"}
    assert [r.line_no for r in rows] == list(range(1, len(GOLDEN) + 1))


def test_documents_golden(spark):
    t = parse_traces(make_lines(spark, GOLDEN))
    docs = D.call_tree_documents(A.call_trees(t, RUN, with_levels=True), RUN).collect()
    trx = [d for d in docs if d.entrypointname == "TRX"][0]
    assert trx.executiontime == "2024-04-11T06:00:00+0000"
    assert trx.processdate == "2017-03-28T00:00:00+0000"
    assert trx.level == {"1": "PAY", "2": "TRX", "3": "EXEC"}
    assert trx.entrypoint == {"type": "CHANNELTRX", "channelTrxName": "TRX",
                              "channelHostProcessCode": "7", "channelExecutingTrxName": "EXEC"}
    assert trx.itemtype == "SERVICE" and trx.itemname == "PAY"
    other = [d for d in docs if d.entrypointname is None][0]
    assert other.entrypoint == {"type": "OTHER"}
    sd = D.service_documents(A.service_details(t, RUN), RUN).collect()
    eod0 = [d for d in sd if d.servicename == "EOD" and d.processtime == 0][0]
    assert eod0.totalduration == 1 and eod0.itemtype == "CODE"
    assert eod0.processdate == "2017-04-03T00:00:00+0000"
    post = [d for d in sd if d.servicename == "POST" and d.name == "code"][0]
    assert post.totalduration == -15 and post.processdate == "2017-04-02T18:00:00+0000"
    pay = [d for d in sd if d.servicename == "PAY" and d.name == "ACC" and d.itemtype == "QUERY"][0]
    assert pay.processdate == "2017-03-28T09:00:00+0000"


def test_level_map_keeps_dashed_names(spark):
    df = spark.createDataFrame([(["A-B", "C"],)], "levels array<string>")
    assert df.select(D.level_map(F.col("levels")).alias("m")).first().m == {"1": "A-B", "2": "C"}


def test_table_replace_is_idempotent(spark, scratch_dir):
    t = parse_traces(make_lines(spark, GOLDEN))
    rows = A.service_details(t, RUN)
    path = os.path.join(scratch_dir, "servicedetails")
    write_table(rows, path=path, mode="append")
    write_table(rows, path=path, mode="replace")
    back = read_table(spark, path, rows.schema).select(*A.SERVICE_COLUMNS)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    other = rows.where("processdate = '20170328'")
    write_table(other, path=path, mode="replace")
    back = read_table(spark, path, rows.schema)
    assert back.count() == rows.count()
    write_table(other, path=path, mode="append")
    assert read_table(spark, path, rows.schema).count() == rows.count() + other.count()


def test_run_analyses_round_trip(spark, scratch_dir):
    lines = make_lines(spark, GOLDEN + ["not json"])
    written = J.run_analyses(lines, scratch_dir, RUN, period="all")
    got = {(r.sink, r.target): r.rows for r in J.delivered(spark, written).collect()}
    t = parse_traces(lines)
    assert got[("table", "calltrees")] == A.call_trees(t, RUN).count()
    assert got[("table", "servicedetails")] == A.service_details(t, RUN).count()
    assert got[("index", "servicedetails_1703_h")] + got[("index", "servicedetails_1704_h")] == \
        A.service_details(t, RUN).count()
    q = spark.read.parquet(written["quarantine"]).collect()
    assert [(r.line_no, r.reject_reason) for r in q] == [(8, "malformed_json")]
    bulk = spark.read.text(written["index:calltrees"]).where("index_name = 'calltrees_1703'").collect()
    action = json.loads(bulk[0].value) if bulk[0].value.startswith('{"index"') else json.loads(bulk[1].value)
    assert action["index"]["_index"] == "calltrees_1703" and len(action["index"]["_id"]) == 64


def test_monthly_run_consolidates(spark, scratch_dir):
    lines = make_lines(spark, GOLDEN, path="CORE/17-03-28/0900/f").union(
        make_lines(spark, GOLDEN[3:6], path="CORE/17-04-02/0900/f"))
    written = J.run_analyses(lines, scratch_dir, RUN, period="201703", analyses=["servicedetails"])
    back = spark.read.format("orc").load(written["table:servicedetails"]).collect()
    assert {str(r.processdate) for r in back} == {"20170301", "20170401"}
    assert {r.processtime for r in back} == {0}
    idx = {r.index_name for r in spark.read.text(written["index:servicedetails"]).collect()}
    assert idx == {"servicedetails_1703_monthly", "servicedetails_1704_monthly"}


def test_safe_names_and_stamps():
    from tracescope.functions.text import run_stamp, safe_name
    assert safe_name("*") == "all" and safe_name(".*") == "all"
    assert safe_name("00[1-3]") == "00-1-3-"
    assert safe_name("a_b-C9") == "a_b-C9"
    assert run_stamp(RUN) == "20240411060000"


def test_lookup_from_sql(spark):
    from tracescope.sources.lookups import consolidate, lookup_from_sql
    spark.createDataFrame([("1", "a"), ("1", "b"), ("2", None)], "k string, v string").createOrReplaceTempView("kv")
    got = {r.code: (r.description, r.versions) for r in consolidate(
        lookup_from_sql(spark, "SELECT k AS key, v AS value FROM kv")).collect()}
    assert got == {"1": ("b", 2), "2": (None, 1)}


def test_documents_follow_their_rows(spark):
    from tests import bruteforce as B
    from tracescope.sources.trace_lines import read_trace_lines
    lines = read_trace_lines(spark, data_dir("odd") + "/trace_lines.parquet")
    t = parse_traces(lines)
    names = {0: "SCREEN", 1: "BATCH", 2: "CHANNELTRX", 7: "OTHER", 9: "QUEUE"}
    rows = A.call_trees(t, RUN, with_levels=True).collect()
    docs = D.call_tree_documents(A.call_trees(t, RUN, with_levels=True), RUN).collect()
    assert len(docs) == len(rows) == len(B.call_trees([r.value for r in lines.collect()]))
    paths = {r.path for r in rows}
    for d in docs:
        assert "-".join(d.level[str(i + 1)] for i in range(len(d.level))) in paths
        tname = d.entrypoint["type"]
        assert tname in names.values()
        field = {"SCREEN": "screenCode", "BATCH": "batchName", "QUEUE": "queueName",
                 "CHANNELTRX": "channelTrxName"}.get(tname)
        if field and d.entrypointname is not None:
            assert d.entrypoint[field] == d.entrypointname
        if tname == "OTHER":
            assert d.entrypoint == {"type": "OTHER"}
        assert d.processdate.endswith("T00:00:00+0000") and d.executiontime == "2024-04-11T06:00:00+0000"
        assert d.itemtype == "SERVICE"
    trx = D.transaction_documents(A.transaction_details(t, RUN), RUN).collect()
    assert all(r.totalduration != 0 for r in trx)
    sd = A.service_details(t, RUN)
    sdocs = D.service_documents(sd, RUN).collect()
    assert len(sdocs) == sd.count()
    for d in sdocs:
        hh = "00" if d.processtime is None else f"{d.processtime // 10000:02d}"
        assert d.processdate[11:13] == hh
        assert d.itemtype in ("SERVICE", "QUERY", "POM", "CODE")


def test_catalog_table_append_then_replace(spark):
    t = parse_traces(make_lines(spark, GOLDEN))
    rows = A.service_details(t, RUN)
    name = "servicedetails_catalog_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    write_table(rows, table=name, mode="append")
    write_table(rows, table=name, mode="replace")
    back = spark.table(name).select(*A.SERVICE_COLUMNS)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert dict(spark.table(name).dtypes)["processdate"] == "string"
    spark.sql(f"DROP TABLE {name}")


def test_bulk_documents_carry_stable_ids(spark, scratch_dir):
    lines = make_lines(spark, GOLDEN)
    one = J.run_analyses(lines, os.path.join(scratch_dir, "a"), RUN, period="all", to_tables=False,
                         analyses=["calltrees"])
    two = J.run_analyses(lines, os.path.join(scratch_dir, "b"), RUN + 1000, period="all", to_tables=False,
                         analyses=["calltrees"])
    def ids(w):
        acts = [json.loads(r.value) for r in spark.read.text(w["index:calltrees"]).collect()
                if r.value.startswith('{"index"')]
        return sorted(a["index"]["_id"] for a in acts)
    first = ids(one)
    assert len(first) == len(set(first)) == A.call_trees(parse_traces(lines), RUN).count()
    assert first == ids(two)
