import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir, make_lines
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A
from tracescope.plans import jobs as J
from tracescope.sinks.tables import read_table
from tracescope.sources.trace_lines import read_trace_lines, select_period
from tracescope.streaming import jobs as S

RUN = 1712815200000


def test_index_export_counts(spark, scratch_dir):
    lines = read_trace_lines(spark, data_dir("sf0.001") + "/trace_lines.parquet")
    t = parse_traces(lines)
    path = os.path.join(scratch_dir, "indexes")
    J.export_indexes(t, path, RUN)
    got = {r.index_name: r.documents for r in J.index_counts(spark, path).collect()}
    want = {}
    for name, fn, suffix in (("calltrees", A.call_trees, ""), ("dependencytrees", A.dependency_trees, ""),
                             ("trxdetails", A.transaction_details, ""), ("servicedetails", A.service_details, "_h")):
        for r in fn(t, RUN).groupBy(F.substring("processdate", 3, 4).alias("m")).count().collect():
            want[f"{name}_{r.m}{suffix}"] = r["count"]
    assert got == want


def test_rerun_day_replaces_partitions(spark, scratch_dir):
    lines = read_trace_lines(spark, data_dir("sf0.01") + "/trace_lines.parquet")
    day = select_period(lines, "*", "20240305")
    path = os.path.join(scratch_dir, "servicedetails")
    J.rerun_service_details(day, path, RUN, runs=2)
    once = A.service_details(parse_traces(day), RUN)
    back = read_table(spark, path, once.schema).select(*A.SERVICE_COLUMNS)
    assert back.count() == once.count()
    assert back.exceptAll(once).count() == 0 and once.exceptAll(back).count() == 0


def _trace(tid, day, hhmmss, channel="001"):
    """A made-up one-span trace."""
    return json.dumps({"header": {"transactionID": tid, "entranceChannelCode": channel, "processDate": day,
                                  "processTime": hhmmss, "processState": 3, "screenCode": "S"},
                       "services": [{"serviceName": "A", "order": 2, "parent": 1, "startTime": 0, "endTime": 1}]})


def _land(spark, folder, batches):
    """Write each batch of texts as one landed line file, oldest first."""
    base = dt.datetime(2024, 3, 2)
    for i, texts in enumerate(batches):
        df = make_lines(spark, texts, path=f"CORE/24-03-01/{i:04d}/f", start=base + dt.timedelta(hours=i))
        df.coalesce(1).write.mode("append").parquet(folder)


def test_windowed_volume_drops_late_and_emits_complete_hours(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, [
        [_trace(1, "20240301", "090500"), _trace(2, "20240301", "091000", "002")],
        [_trace(3, "20240301", "100000"), _trace(4, "20240301", "103000")],
        [_trace(5, "20240301", "140000")],
        [_trace(7, "20240301", "180000")],
        # Arrives when the watermark of the batch before it (12:00) is past its hour,
        # so Spark drops it instead of reopening 09:00-10:00.
        [_trace(6, "20240301", "091500")],
    ])
    out = os.path.join(scratch_dir, "out")
    q = S.start_windowed_volume(S.read_landed_lines(spark, landing, 1), out, os.path.join(scratch_dir, "ck"),
                                lateness="2 hours")
    q.awaitTermination()
    got = {(r.hour_start.strftime("%H"), r.channelcode): r.transactions for r in spark.read.parquet(out).collect()}
    assert got == {("09", "001"): 1, ("09", "002"): 1, ("10", "001"): 2, ("14", "001"): 1}


def test_reports_read_the_trace_store_alike(spark, scratch_dir):
    from tracescope.plans import reports as R
    from tracescope.sources.lookups import read_lookup
    d = data_dir("odd")
    fresh = parse_traces(read_trace_lines(spark, d + "/trace_lines.parquet"))
    path = os.path.join(scratch_dir, "store")
    J.store_traces(fresh, path)
    J.store_traces(fresh, path)
    stored = J.read_trace_store(spark, path)
    assert stored.count() == fresh.count()
    mods = read_lookup(spark, d + "/module_codes.parquet")
    for fn in (lambda t: A.call_trees(t, RUN), lambda t: A.service_details(t, RUN), R.slowest_transactions,
               R.redelivered_lines, R.session_summary, R.reject_summary, lambda t: R.module_impact(t, mods)):
        a, b = fn(fresh), fn(stored)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = A.transaction_details(stored, RUN)._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan


def test_service_details_file_their_batches_from_the_same_parse(spark, scratch_dir):
    landing, filed = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "filed")
    # The second text is damaged on purpose.
    _land(spark, landing, [[_trace(1, "20240301", "090500"), "{damaged"], [_trace(2, "20240301", "091000")]])
    q = S.start_service_details(S.read_landed_lines(spark, landing, 1), os.path.join(scratch_dir, "out"),
                                os.path.join(scratch_dir, "ck"), RUN, filed_dir=filed)
    q.awaitTermination()
    rejects = spark.read.parquet(os.path.join(filed, "quarantine")).collect()
    assert [(r.reject_reason, r.value) for r in rejects] == [("malformed_json", "{damaged")]
    good = spark.read.parquet(os.path.join(filed, "traces")).collect()
    assert sorted((r.transactionid, r.batch) for r in good) == [("1", 0), ("2", 1)]
    want = A.service_details(parse_traces(spark.read.parquet(landing)), RUN)
    got = S.current_result(spark, os.path.join(scratch_dir, "out"), S.SERVICE_KEY, want.schema)
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 1
