"""Deliveries keep every line: damaged ones, late ones, and those of a rerun."""

import json
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir, make_lines
from tracescope import queries as Q
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A
from tracescope.plans import graph as G
from tracescope.plans import jobs as J
from tracescope.plans import models as M
from tracescope.plans import reports as R
from tracescope.sources import trace_lines
from tracescope.sources.trace_lines import file_glob, read_trace_files

RUN = 1_712_815_200_000


def trace(day="20240301", channel="001", spans=(("A", 1, 0, 10), ("B", 2, 2, 5)), **header):
    return json.dumps({
        "header": {"transactionID": "1", "entranceChannelCode": channel, "processDate": day, "processTime": "101500",
                   "processState": 3, "processType": 0, "screenCode": "S", **header},
        "services": [{"serviceName": n, "order": i + 2, "parent": p, "startTime": a, "endTime": b, "queries": [],
                      "poms": [], "returnCode": 0} for i, (n, p, a, b) in enumerate(spans)]})


def test_text_after_the_object_and_mistyped_names_are_malformed(spark):
    good = trace()
    bad = [good + t for t in ("]}", "]} garbage", '],"t":[' + good, "," + good, "{}")]
    bad += [good.replace('"serviceName": "A"', '"serviceName": ' + v) for v in ('{"x": 1}', "true", '["A"]')]
    fine = [good, good.replace('"serviceName": "A"', '"serviceName": 17'),
            trace(screenCode='say "serviceName": true'), f"  {good}\t"]
    got = parse_traces(make_lines(spark, bad + fine)).orderBy("line_no").select("reject_reason").collect()
    assert [r[0] for r in got] == ["malformed_json"] * len(bad) + [None] * len(fine)


def test_damaged_lines_are_quarantined_whatever_the_channel(spark, scratch_dir):
    lines = make_lines(spark, [trace(), trace(channel="002"), "{cut", ""])
    written = J.run_analyses(lines, scratch_dir, RUN, period="all", channel_pattern="001", analyses=["servicedetails"])
    assert spark.read.parquet(written["quarantine"]).count() == 2
    assert {r[0] for r in spark.read.orc(written["table:servicedetails"]).select("channelcode").collect()} == {"001"}


def test_late_lines_and_reruns_leave_other_rows_in_place(spark, scratch_dir):
    first = make_lines(spark, [trace(), trace(), "{cut"], "CORE/24-03-01/1000/a")
    late = make_lines(spark, [trace()], "CORE/24-03-02/1000/b")
    lines = first.union(late)
    for day in ("20240301", "20240302", "20240302", "20240301"):
        written = J.run_analyses(lines, scratch_dir, RUN, "CORE", day, analyses=["calltrees"], table_mode="replace")
    table = spark.read.orc(written["table:calltrees"])
    assert table.where("servicename = 'A'").agg(F.sum("count")).first()[0] == 3
    assert spark.read.parquet(written["quarantine"]).count() == 1
    texts = [r[0] for r in spark.read.text(written["index:calltrees"]).select("value").collect()]
    ids = [json.loads(t)["index"]["_id"] for t in texts if t.startswith('{"index"')]
    assert len(ids) == len(set(ids)) == table.count()


def test_document_ids_follow_the_whole_key(spark):
    texts = [trace(channelHostProcessCode="H1"), trace(channelHostProcessCode="H2"), trace(processTime="000500"),
             trace(processTime=None)]
    traces = parse_traces(make_lines(spark, texts))
    for name in J.ANALYSES:
        ids = J.documents(J.analysis_rows(traces, name, RUN, "*"), name, RUN).select("doc_id")
        assert ids.distinct().count() == ids.count() > 0, name


def test_extreme_times_leave_all_duration_reports_standing(spark):
    top = 2**63 - 1
    traces = parse_traces(make_lines(spark, [trace(spans=(("A", 1, 0, top), ("A", 2, 0, top), ("B", 1, 5, 9)))])).cache()
    for report in (R.service_durations, R.transaction_durations, R.operation_durations, G.service_call_graph):
        report(traces).collect()
    for name in J.ANALYSES:
        J.analysis_rows(traces, name, RUN, "*").collect()


def test_call_graph_counts_calls_and_traces_in_one_shuffle(spark):
    spans = (("A", 1, 0, 10), ("B", 2, 1, 4), ("B", 2, 5, 7), ("C", 3, 1, 2))
    graph = G.service_call_graph(parse_traces(make_lines(spark, [trace(spans=spans), trace(spans=spans[:2])])))
    got = {(r["caller"], r["callee"]): (r["calls"], r["totalduration"], r["traces"]) for r in graph.collect()}
    assert got == {("A", "B"): (3, 8, 2), ("B", "C"): (1, 1, 1)}
    plan = graph._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") <= 1


def test_whole_jobs_return_the_rows_that_they_delivered(spark):
    for deliver, query in ((Q.deliver_call_trees, Q.call_tree_analysis),
                           (Q.deliver_monthly_service_details, Q.monthly_service_details)):
        got, want = deliver(spark, data_dir("odd")), query(spark, data_dir("odd"))
        assert got.schema.simpleString() == want.schema.simpleString()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_tables_of_a_catalog_schema(spark, scratch_dir):
    spark.sql("CREATE SCHEMA IF NOT EXISTS deliveries")
    lines = make_lines(spark, [trace(), trace("20240302")])
    for _ in range(2):
        written = J.run_analyses(lines, scratch_dir, RUN, period="all", analyses=["trxdetails"], table_mode="replace",
                                 schema="deliveries", grain="month")
    table = spark.table(written["table:trxdetails"])
    assert {(r["name"], r["callcount"], r["processdate"]) for r in table.collect()} == {
        ("A", 2, "20240301"), ("B", 2, "20240301")}
    assert os.listdir(os.path.join(written["index:trxdetails"], "arrival=all-all")) != []


def test_one_large_file_is_read_by_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(trace_lines, "WHOLE", 1000)
    texts = [trace(transactionID=str(i)) for i in range(2000)]
    folder = os.path.join(scratch_dir, "raw/CORE/24-03-01/1000")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write("\n".join(texts) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        lines = read_trace_files(spark, file_glob(f"{scratch_dir}/raw"), f"{scratch_dir}/raw").cache()
        assert lines.rdd.getNumPartitions() > 3
        rows = lines.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["value"] for r in rows] == texts and len({r["line_no"] for r in rows}) == len(texts)
    written = J.run_analyses(lines, scratch_dir, RUN, "CORE", "20240301", analyses=["calltrees"])
    table = make_lines(spark, texts, "CORE/24-03-01/1000/a.json")
    want = A.call_trees(parse_traces(table), RUN, "CORE").select("servicename", "path", "count")
    got = spark.read.orc(written["table:calltrees"]).select(want.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_the_latest_delivery_of_each_transaction_is_kept(spark, scratch_dir):
    path = os.path.join(scratch_dir, "latest")
    ids = ["24030110" + "0" * 18, "24030210" + "0" * 18]
    batches = [make_lines(spark, [trace(transactionID=i) for i in ids]),
               make_lines(spark, [trace(transactionID=ids[0])] * 2, "CORE/24-03-03/1000/b")]
    for n, batch in enumerate(batches):
        other = os.path.join(path, "id_day=240302")
        before = set(os.listdir(other)) if n else None
        J.upsert_traces(R.trace_store(parse_traces(batch)), path)
        # The day without new lines is left alone.
        assert before in (None, set(os.listdir(other)))
        assert spark.read.parquet(path).count() == len(ids)
    got = {r["transactionid"]: (r["file_path"], r["line_no"], r["versions"]) for r in spark.read.parquet(path).collect()}
    assert got[ids[0]] == ("CORE/24-03-03/1000/b", 2, 3) and got[ids[1]][2] == 1


def test_traces_without_an_outcome_are_scored(spark):
    days = [f"202403{d:02d}" for d in range(1, 21)]
    texts = [trace(day, processState=s) for day in days for s in (3, 9, None)]
    scored = M.failure_prediction(parse_traces(make_lines(spark, texts))).collect()
    assert {r["failed"] for r in scored} == {0, 1, None}
    assert all(r["failure_probability"] is not None for r in scored)


def test_lines_end_at_any_line_break(spark, scratch_dir):
    for name, text in (("a", "1\r\n2\r3\n\n5"), ("b", "1\n"), ("c", ""), ("d", "\n\r\n")):
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(text)
    got = {(r.file_path, r.line_no): r.value for r in read_trace_files(spark, scratch_dir, scratch_dir).collect()}
    assert got == {("a", 1): "1", ("a", 2): "2", ("a", 3): "3", ("a", 4): "", ("a", 5): "5", ("b", 1): "1",
                   ("d", 1): "", ("d", 2): ""}


def test_reading_files_needs_no_python_workers(spark, scratch_dir):
    plan = read_trace_files(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_deliveries_to_a_schema_are_read_back(spark, scratch_dir):
    spark.sql("CREATE SCHEMA readback")
    lines = make_lines(spark, [trace(), trace(processDate="20240402"), "damaged"], "CORE/24-03-01/1000/a.json")
    written = J.run_analyses(lines, scratch_dir, RUN, "CORE", "20240301", schema="readback")
    folders = J.run_analyses(lines, scratch_dir, RUN, "CORE", "20240301", to_indexes=False)
    days = {tuple(r) for r in J.delivered_days(spark, written).collect()}
    assert days == {tuple(r) for r in J.delivered_days(spark, folders).collect()}
    assert {d[:2] for d in days} == {(t, d) for t in J.ANALYSES for d in ("20240301", "20240402")}
    traces = parse_traces(lines)
    for name in J.ANALYSES:
        rows = J.analysis_rows(traces, name, RUN, "CORE").where("processdate = '20240402'").toPandas()
        timed = "callcount" in rows
        assert (name, "20240402", len(rows), int(rows["callcount" if timed else "count"].sum()),
                int(rows["totalduration"].sum()) if timed else None) in days


def test_months_are_delivered_with_their_documents(spark, scratch_dir):
    lines = make_lines(spark, [trace(), trace(processDate="20240305"), trace(processDate="20240402")], "CORE/24-03-01/1000/a.json")
    got = J.delivered_months(spark, J.run_analyses(lines, scratch_dir, RUN, "CORE", "all", grain="month")).collect()
    assert {(r.table_name, r.processdate, r.index_name) for r in got} == {
        (t, f"2024{m}01", f"{t}_24{m}_monthly") for t in J.ANALYSES for m in ("03", "04")}
    assert all(r.documents == r.row_count > 0 for r in got)


def test_nothing_to_deliver(spark, scratch_dir):
    written = J.run_analyses(make_lines(spark, []), scratch_dir, RUN, "CORE", "all")
    assert {r.rows for r in J.delivered(spark, written).collect()} == {0}
    assert J.delivered_days(spark, written).collect() == J.delivered_months(spark, written).collect() == []
    J.export_indexes(parse_traces(make_lines(spark, [])), os.path.join(scratch_dir, "bulk"), RUN)
    assert J.index_counts(spark, os.path.join(scratch_dir, "bulk")).collect() == []
