"""More reports and per-line derivations against plain-Python versions (sf0.001 and the odd copy)."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir
from tests.test_reports import as_dict, incl, ok_rows
from tracescope import queries as Q
from tracescope.operators.validate import parse_traces
from tracescope.plans import graph as G
from tracescope.plans import reports as R
from tracescope.sources.lookups import read_lookup
from tracescope.sources.trace_lines import read_trace_lines


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    d = data_dir(request.param)
    lines = read_trace_lines(spark, d + "/trace_lines.parquet")
    rows = [r.asDict() for r in lines.collect()]
    for r in rows:
        r["reason"] = B.reason(r["value"])
        r["obj"] = B.parse(r["value"])
    return parse_traces(lines).cache(), rows, d


def succ(rows):
    return [r for r in ok_rows(rows, True) if r["obj"]["header"].get("processState") == 3]


def ops(s):
    for lst, nk, ty in (("queries", "queryName", 4), ("poms", "pomName", 5)):
        for i, q in enumerate(s.get(lst) or []):
            if q and q.get("isExecuted"):
                yield i + 1, q.get(nk), ty, q["endTime"] - q["startTime"], q.get("tables") if ty == 4 else None


def hour(hd):
    pt = hd.get("processTime")
    return int(pt[:2]) if isinstance(pt, str) and len(pt) == 6 and pt.isdigit() else None


def best_lookup(spark, d, name):
    desc = defaultdict(list)
    for r in read_lookup(spark, f"{d}/{name}.parquet").collect():
        if r.channelcode is not None:
            desc[r.channelcode].append(r.description)
    return {k: max((x for x in v if x is not None), default=None) for k, v in desc.items()}


def test_duration_family(data):
    traces, rows, _ = data
    dt_, sd, td, od, ed = (defaultdict(lambda: [0, 0]) for _ in range(5))
    sd = defaultdict(lambda: [0, 0, 0])
    for r in succ(rows):
        o = r["obj"]
        hd, t, name, ex, ho = B._ctx(o)
        ch, day = hd.get("entranceChannelCode"), hd["processDate"]
        sv = o["services"]
        for s in sv:
            a = dt_[(ch, day, s["serviceName"], 3)]
            a[0] += incl(s)
            a[1] += 1
            kids = [c for c in sv if B.norm_parent(c.get("parent")) == s["order"]]
            b = sd[(ch, day, s["serviceName"])]
            b[0] += incl(s) - sum(incl(c) for c in kids)
            b[1] += incl(s)
            b[2] += 1
            for _, nm, ty, d, _ in ops(s):
                a = dt_[(ch, day, nm, ty)]
                a[0] += d
                a[1] += 1
                a = od[(ch, day, nm, "QUERY" if ty == 4 else "POM")]
                a[0] += d
                a[1] += 1
            cid = s.get("channelId")
            if cid is not None and (ch is None or cid != ch):
                a = ed[(ch, day, s["serviceName"], cid)]
                a[0] += incl(s)
                a[1] += 1
        entry_svc = next(s["serviceName"] for s in sv if s["order"] == 2) if sv else None
        a = td[(ch, day, name, t, entry_svc, ex, ho)]
        a[0] += sum(incl(s) for s in sv if B.norm_parent(s.get("parent")) <= 1)
        a[1] += 1
    tup = lambda m: {k: tuple(v) for k, v in m.items()}
    assert as_dict(R.duration_totals(traces), ["channelcode", "processdate", "name", "itemtype"],
                   ["totalduration", "callcount"]) == tup(dt_)
    assert as_dict(R.service_durations(traces), ["channelcode", "processdate", "name"],
                   ["totalduration", "totalinclusiveduration", "callcount"]) == tup(sd)
    assert as_dict(R.transaction_durations(traces), ["channelcode", "processdate", "name", "type", "entryservicename",
                                                     "channelExecTrxName", "channelHostProcessCode"],
                   ["totalduration", "callcount"]) == tup(td)
    assert as_dict(R.operation_durations(traces), ["channelcode", "processdate", "name", "itemtype"],
                   ["totalduration", "callcount"]) == tup(od)
    assert as_dict(R.external_durations(traces), ["channelcode", "processdate", "name", "externalchannelcode"],
                   ["totalduration", "callcount"]) == tup(ed)


def test_lookup_reports(spark, data):
    traces, rows, d = data
    mods = best_lookup(spark, d, "module_codes")
    hosts = best_lookup(spark, d, "host_codes")
    sps = best_lookup(spark, d, "sp_codes")
    mi, hv, pu = Counter(), defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, set()])
    inv = defaultdict(lambda: [set(), 0, 0])
    for r in ok_rows(rows, False):
        hd, sv = r["obj"]["header"], r["obj"]["services"]
        for s in sv:
            mi[(hd.get("entranceChannelCode"), hd["processDate"], mods.get(s["serviceName"]))] += 1
            a = inv[s["serviceName"]]
            a[0].add(hd["processDate"])
            a[1] += 1
            a[2] += s["order"] == 2
        h = hv[hd.get("channelHostProcessCode")]
        h[0] += 1
        h[1] += hd.get("processState") == 3
    for r in ok_rows(rows, True):
        for s in r["obj"]["services"]:
            for _, nm, ty, dur, _ in ops(s):
                if ty == 4:
                    p = pu[nm]
                    p[0] += 1
                    p[1] += dur
                    p[2].add(s["serviceName"])
    tot = Counter()
    for (ch, day, _), c in mi.items():
        tot[(ch, day)] += c
    want = {k: ("SERVICE", c, tot[k[:2]]) for k, c in mi.items()}
    got = as_dict(R.module_impact(traces, read_lookup(traces.sparkSession, f"{d}/module_codes.parquet")),
                  ["channelcode", "processdate", "module"], ["itemtype", "count", "totalcount"])
    assert got == want
    got = as_dict(R.host_volume(traces, read_lookup(traces.sparkSession, f"{d}/host_codes.parquet")),
                  ["hostcode"], ["description", "traces", "successful"])
    assert got == {(k,): (hosts.get(k) if k is not None else None, a, b) for k, (a, b) in hv.items()}
    got = as_dict(R.procedure_usage(traces, read_lookup(traces.sparkSession, f"{d}/sp_codes.parquet")),
                  ["queryname"], ["description", "calls", "totalduration", "services"])
    assert got == {(k,): (sps.get(k) if k is not None else None, a, b, len(c)) for k, (a, b, c) in pu.items()}
    got = as_dict(R.service_inventory(traces, read_lookup(traces.sparkSession, f"{d}/module_codes.parquet")),
                  ["servicename"], ["first_seen", "last_seen", "days", "calls", "as_entry", "module"])
    assert got == {(k,): (min(a), max(a), len(a), b, c, mods.get(k)) for k, (a, b, c) in inv.items()}


def test_sketch_bounds(data):
    traces, rows, _ = data
    times = defaultdict(list)
    for r in succ(rows):
        for s in r["obj"]["services"]:
            times[(r["obj"]["header"]["processDate"], s["serviceName"])].append(incl(s))
    got = {(r.processdate, r.servicename): r for r in R.service_latency_percentiles(traces).collect()}
    assert got.keys() == times.keys()
    for k, v in times.items():
        g, n = got[k], len(v)
        assert (g.calls, g.min_ms, g.max_ms) == (n, min(v), max(v))
        for q, est in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert est in v
            assert sum(x <= est for x in v) >= (q - 0.01) * n
            assert sum(x < est for x in v) <= (q + 0.01) * n
    users, lines_ = defaultdict(set), Counter()
    for r in ok_rows(rows, False):
        hd = r["obj"]["header"]
        k = (hd["processDate"], hd.get("entranceChannelCode"))
        lines_[k] += 1
        if hd.get("userCode") is not None:
            users[k].add(hd["userCode"])
    got = as_dict(R.approx_distinct_users(traces), ["processdate", "channelcode"], ["traces", "users_approx"])
    assert got.keys() == {k for k in lines_}
    for k, (t, u) in got.items():
        exact = len(users[k])
        assert t == lines_[k]
        assert u == exact if exact < 100 else abs(u - exact) <= 0.05 * exact


def test_entry_point_reports(data):
    traces, rows, _ = data
    du, er, hv, jv = (defaultdict(lambda: [set(), 0]), defaultdict(lambda: [0, 0, 0]),
                      defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0, 0]))
    for r in ok_rows(rows, False):
        o = r["obj"]
        hd = o["header"]
        t, name = B.entry(hd)
        k = (hd["processDate"], t, name)
        if hd.get("userCode") is not None:
            du[k][0].add(hd["userCode"])
        du[k][1] += 1
        st = hd.get("processState")
        e = er[k]
        e[0] += 1
        e[1] += st is not None and st != 3
        e[2] += st is None
        h = hv[(hd["processDate"], hour(hd), hd.get("entranceChannelCode"))]
        h[0] += 1
        h[1] += len(o["services"])
        h[2] += st == 3
    for r in ok_rows(rows, True):
        o = r["obj"]
        hd = o["header"]
        j = jv[(hd.get("jvmID"), hd["processDate"], hour(hd))]
        j[0] += 1
        j[1] += sum(incl(s) for s in o["services"] if B.norm_parent(s.get("parent")) <= 1)
        j[2] += len(o["services"])
    assert as_dict(R.distinct_users_by_entry_point(traces), ["processdate", "type", "entrypointname"],
                   ["users", "traces"]) == {k: (len(a), b) for k, (a, b) in du.items()}
    got = as_dict(R.entry_point_error_rates(traces), ["processdate", "type", "entrypointname"],
                  ["traces", "failed", "unknown", "failure_share"])
    want = {k: (a, b, c, (b / (a - c)) if a - c else None) for k, (a, b, c) in er.items()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all((got[k][3] is None) == (want[k][3] is None) for k in want)
    assert as_dict(R.hourly_volume(traces), ["processdate", "hour", "channelcode"],
                   ["traces", "spans", "successful"]) == {k: tuple(v) for k, v in hv.items()}
    assert as_dict(R.jvm_hourly_load(traces), ["jvmid", "processdate", "hour"],
                   ["traces", "busy_ms", "spans"]) == {k: tuple(v) for k, v in jv.items()}


def test_self_time_reports(data):
    traces, rows, _ = data
    top, wk, neg, skew = (defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0]),
                          defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0, None, None]))
    for r in ok_rows(rows, True):
        o = r["obj"]
        hd, sv = o["header"], o["services"]
        day = hd["processDate"]
        d = dt.datetime.strptime(day, "%Y%m%d").date()
        week = (d - dt.timedelta(days=d.weekday())).strftime("%Y%m%d")
        for s in sv:
            kids = [c for c in sv if B.norm_parent(c.get("parent")) == s["order"]]
            st = incl(s) - sum(incl(c) for c in kids)
            if hd.get("processState") == 3:
                a = top[(day, s["serviceName"])]
                a[0] += st
                a[1] += 1
                w = wk[(s["serviceName"], week)]
                w[0] += st
                w[1] += 1
            n = neg[(day, s["serviceName"])]
            n[1] += 1
            if st < 0:
                n[0] += 1
                n[2] += st
            k = skew[s["serviceName"]]
            k[1] += 1
            if incl(s) < 0:
                k[0] += 1
                k[2] = incl(s) if k[2] is None else min(k[2], incl(s))
                k[3] = day if k[3] is None else max(k[3], day)
    want_top = {}
    per_day = defaultdict(list)
    for (day, s), (t, c) in top.items():
        per_day[day].append((-t, s, c))
    for day, lst in per_day.items():
        for i, (t, s, c) in enumerate(sorted(lst)[:10]):
            want_top[(day, i + 1)] = (s, -t, c)
    assert as_dict(R.top_services_by_self_time(traces), ["processdate", "rank"],
                   ["servicename", "totalselftime", "callcount"]) == want_top
    want_wk = {}
    for (s, w), (t, c) in wk.items():
        prev = (dt.datetime.strptime(w, "%Y%m%d") - dt.timedelta(days=7)).strftime("%Y%m%d")
        p = wk.get((s, prev))
        ch = None
        if p is not None and p[0] / p[1] != 0:
            ch = (t / c) / (p[0] / p[1]) - 1
        want_wk[(s, w)] = (t, c, p[0] if p else None, p[1] if p else None, ch)
    got = as_dict(R.week_over_week_service_time(traces), ["servicename", "week_start"],
                  ["totalselftime", "callcount", "prev_totalselftime", "prev_callcount", "change"])
    assert {k: v[:4] for k, v in got.items()} == {k: v[:4] for k, v in want_wk.items()}
    for k, v in want_wk.items():
        assert (got[k][4] is None) == (v[4] is None)
        if v[4] is not None:
            assert abs(got[k][4] - v[4]) < 1e-9
    want_neg = {k: (a, b, c) for k, (a, b, c) in neg.items() if a > 0}
    got = as_dict(R.negative_self_time_spans(traces), ["processdate", "servicename"],
                  ["negative", "spans", "total_negative"])
    assert got == want_neg
    want_skew = {(k,): tuple(v) for k, v in skew.items() if v[0] > 0}
    assert as_dict(R.clock_skew_spans(traces), ["servicename"], ["skewed", "spans", "worst_ms", "last_seen"]) == want_skew


def test_sessions_and_blast_radius(data):
    traces, rows, _ = data
    ss = defaultdict(lambda: [set(), set(), set(), []])
    br = defaultdict(lambda: [set(), set(), 0, set()])
    for r in ok_rows(rows, False):
        o = r["obj"]
        hd, sv = o["header"], o["services"]
        t, name = B.entry(hd)
        sid = hd.get("sessionId")
        if sid is not None and sid != "":
            a = ss[sid]
            a[0].add(r["value"])
            if hd.get("userCode") is not None:
                a[1].add(hd["userCode"])
            a[2].add((t, name))
            if hd.get("processDate") is not None and hd.get("processTime") is not None:
                a[3].append(hd["processDate"] + hd["processTime"])
        entry_svc = next(s["serviceName"] for s in sv if s["order"] == 2) if sv else None
        for svc in {s["serviceName"] for s in sv}:
            b = br[svc]
            b[0].add((t, name))
            if entry_svc is not None:
                b[1].add(entry_svc)
            b[2] += 1
            if hd.get("entranceChannelCode") is not None:
                b[3].add(hd["entranceChannelCode"])
    want = {(k,): (len(a), len(b), len(c), min(d) if d else None, max(d) if d else None) for k, (a, b, c, d) in ss.items()}
    assert as_dict(R.session_summary(traces), ["sessionid"],
                   ["traces", "users", "entrypoints", "first_time", "last_time"]) == want
    want = {(k,): (len(a), len(b), c, len(d)) for k, (a, b, c, d) in br.items()}
    assert as_dict(G.service_blast_radius(traces), ["servicename"],
                   ["entrypoints", "entryservices", "traces", "channels"]) == want


def test_call_graph_and_new_paths(data):
    traces, rows, _ = data
    g = defaultdict(lambda: [0, 0, set()])
    for r in ok_rows(rows, True):
        o = r["obj"]
        by = {s["order"]: s for s in o["services"]}
        for s in o["services"]:
            p = B.norm_parent(s.get("parent"))
            if p >= 2:
                a = g[(o["header"]["processDate"], by[p]["serviceName"], s["serviceName"])]
                a[0] += 1
                a[1] += incl(s)
                a[2].add((r["file_path"], r["line_no"]))
    assert as_dict(G.service_call_graph(traces), ["processdate", "caller", "callee"],
                   ["calls", "totalduration", "traces"]) == {k: (a, b, len(c)) for k, (a, b, c) in g.items()}
    ct = B.call_trees([r["value"] for r in rows])
    today, before = Counter(), set()
    for (day, ch, name, t, ex, ho, svc, path), c in ct.items():
        k = (ch, name, t, svc, path)
        if day == "20240305":
            today[k] += c
        elif "20240227" <= day <= "20240304":
            before.add(k)
    want = {k: (c, "20240305") for k, c in today.items() if k not in before}
    from tracescope.plans import analyses as A
    got = as_dict(G.new_call_paths(A.call_trees(traces, 1), "20240305"),
                  ["channelcode", "entrypointname", "type", "servicename", "path"], ["count", "first_seen"])
    assert got == want


def test_per_line_derivations(spark, data):
    traces, rows, d = data
    ep, ctx, tb, dec = {}, {}, {}, {}
    names = {0: "SCREEN", 1: "BATCH", 2: "CHANNELTRX", 7: "OTHER", 9: "QUEUE"}
    ptypes = {0: "OLTP", 1: "BATCH", 2: "SFPROCESS", 3: "QUEUEDPROCESS", 4: "QUEUEDTRANSACTIONPROCESS",
              5: "CONCURRENT", 6: "COREQUEUEREMOTE", 7: "COREQUEUE"}
    for r in ok_rows(rows, False):
        o = r["obj"]
        hd, t, name, ex, ho = B._ctx(o)
        k = (r["file_path"], r["line_no"])
        ep[k] = (t, names[t], name)
        sv = o["services"]
        es = next(s["serviceName"] for s in sv if s["order"] == 2) if sv else None
        ctx[k] = (es, ex, ho, ex if t == 2 else None, ho if t == 2 else None)
        if r["reason"] is None:
            h = hour(hd)
            tb[k] = (hd["processDate"], hd["processDate"][:6] + "01", None if h is None else h * 10000)
            plat = next((s.get("platformId") for s in sv if s["order"] == 2), None)
            dec[k] = (hd.get("processType"), ptypes.get(hd.get("processType")), names[t],
                      "CORE" if plat == "1" else None)
    assert as_dict(Q.entry_points(spark, d), ["file_path", "line_no"], ["type", "typename", "entrypointname"]) == ep
    assert as_dict(Q.entry_context(spark, d), ["file_path", "line_no"],
                   ["entryservicename", "exec", "host", "exec_for_durations", "host_for_durations"]) == ctx
    assert as_dict(Q.time_buckets(spark, d), ["file_path", "line_no"], ["processdate", "monthdate", "processtime"]) == tb
    assert as_dict(Q.decode_types(spark, d), ["file_path", "line_no"],
                   ["processtype", "processtypename", "entrytypename", "platformname"]) == dec
    over = as_dict(Q.time_buckets(spark, d, override="20240101"), ["file_path", "line_no"], ["processdate", "monthdate"])
    assert set(over.values()) <= {("20240101", "20240101")}


def test_span_tables(spark, data):
    traces, rows, d = data
    fl, cp, lf, dp, eo = {}, {}, {}, {}, {}
    for r in ok_rows(rows, False):
        o = r["obj"]
        hd, t, name, ex, ho = B._ctx(o)
        sv = o["services"]
        by = {s["order"]: s for s in sv}
        parents = {B.norm_parent(s.get("parent")) for s in sv}
        es = by[2]["serviceName"] if sv else None
        for s in sv:
            k = (r["file_path"], r["line_no"], s["order"])
            chain = B.up_chain(by, s["order"], name)
            st, en = s.get("startTime"), s.get("endTime")
            fl[k] = (B.norm_parent(s.get("parent")), s["serviceName"], st, en,
                     None if st is None or en is None else en - st, len(chain) - 1)
            if B.norm_parent(s.get("parent")) > 0:
                lv = chain + ([ex] if ex is not None else [])
                cp[k] = (s["serviceName"], "-".join(lv), len(lv))
            if s["order"] not in parents:
                lf[k] = (B.norm_parent(s.get("parent")), s["serviceName"])
                if B.norm_parent(s.get("parent")) > 0:
                    lv = list(reversed(chain))
                    dp[k] = (es, "-".join(lv), len(lv))
        if r["reason"] is None:
            for s in sv:
                for idx, nm, ty, dur, tabs in ops(s):
                    eo[(r["file_path"], r["line_no"], s["order"], ty, idx)] = (s["serviceName"], nm, dur, tabs)
    key = ["file_path", "line_no", "span_order"]
    assert as_dict(Q.flatten_spans(spark, d), key, ["parent", "servicename", "starttime", "endtime", "inclusive", "depth"]) == fl
    assert as_dict(Q.caller_paths(spark, d), key, ["servicename", "path", "levels"]) == cp
    assert as_dict(Q.leaf_spans(spark, d), key, ["parent", "servicename"]) == lf
    assert as_dict(Q.dependency_paths(spark, d), key, ["entryservicename", "path", "levels"]) == dp
    assert as_dict(Q.executed_operations(spark, d), key + ["type", "op_index"],
                   ["servicename", "name", "duration", "tables"]) == eo


def test_line_filters(spark, data):
    traces, rows, d = data
    import re
    fc, sc, wh, tw, pt = {}, {}, {}, {}, {}
    for r in rows:
        k = (r["file_path"], r["line_no"])
        o = r["obj"]
        if r["reason"] != "malformed_json":
            hd = o.get("header") if isinstance(o.get("header"), dict) else None
            sv = o.get("services")
            tid = None if hd is None or hd.get("transactionID") is None else str(hd["transactionID"])
            g = (lambda f: None if hd is None else hd.get(f))
            pt[k] = (tid, g("entranceChannelCode"), g("processDate"), g("processTime"), g("processState"),
                     g("processType"), None if sv is None else len(sv),
                     None if sv is None else sum(len((s or {}).get("queries") or []) + len((s or {}).get("poms") or []) for s in sv))
        if r["reason"] is not None:
            continue
        hd = o["header"]
        ch = hd.get("entranceChannelCode")
        if ch is not None and (re.fullmatch("00[1-3]", ch) or ch == "007"):
            fc[k] = (ch,)
        if hd.get("processState") == 3:
            sc[k] = (str(hd["transactionID"]) if hd.get("transactionID") is not None else None,)
        t = hd.get("processTime")
        if isinstance(t, str) and len(t) == 6 and t.isdigit():
            if "090000" < t < "180000":
                wh[k] = (t,)
            if "093000" < t < "101000":
                tw[k] = (hd["processDate"], t)
    key = ["file_path", "line_no"]
    assert as_dict(Q.filter_channel(spark, d), key, ["channelcode"]) == fc
    assert as_dict(Q.successful_traces(spark, d), key, ["transactionid"]) == sc
    assert as_dict(Q.working_hours_traces(spark, d), key, ["processtime"]) == wh
    assert as_dict(Q.time_window_traces(spark, d), key, ["processdate", "processtime"]) == tw
    assert as_dict(Q.parse_traces(spark, d), key, ["transactionid", "channelcode", "processdate", "processtime",
                                                   "processstate", "processtype", "span_count", "operation_count"]) == pt
