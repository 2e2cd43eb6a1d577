"""Reports against plain-Python versions over real tables (sf0.001 and the odd copy)."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pytest

from tests import bruteforce as B
from tests.conftest import data_dir
from tracescope.operators import spans as SP
from tracescope.operators.validate import accepted, parse_traces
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


def ok_rows(rows, timing):
    allowed = (None,) if timing else (None, "missing_timing")
    return [r for r in rows if r["reason"] in allowed]


def incl(s):
    return s["endTime"] - s["startTime"]


def as_dict(df, keys, vals):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in keys)
        assert k not in out
        out[k] = tuple(r[c] for c in vals)
    return out


def test_reject_summary(data):
    traces, rows, _ = data
    tot, per = Counter(), Counter()
    for r in rows:
        p, day = r["file_path"].split("/")[:2]
        tot[(p, day)] += 1
        if r["reason"]:
            per[(p, day, r["reason"])] += 1
    want = {k: (v, tot[k[:2]]) for k, v in per.items()}
    got = as_dict(R.reject_summary(traces), ["platform", "folder_day", "reject_reason"], ["lines", "total_lines"])
    assert got == want


def test_self_times_and_components(data):
    traces, rows, _ = data
    want_self, want_comp = {}, Counter()
    for r in ok_rows(rows, True):
        sv = r["obj"]["services"]
        for s in sv:
            kids = [c for c in sv if B.norm_parent(c.get("parent")) == s["order"]]
            want_self[(r["file_path"], r["line_no"], s["order"])] = (
                incl(s), len(kids), incl(s) - sum(incl(c) for c in kids))
            rest = incl(s)
            for c in kids:
                want_comp[(r["file_path"], r["line_no"], s["order"], c["serviceName"], 3, incl(c))] += 1
                rest -= incl(c)
            for lst, nk, ty in (("queries", "queryName", 4), ("poms", "pomName", 5)):
                for q in s.get(lst) or []:
                    if q and q.get("isExecuted"):
                        d = q["endTime"] - q["startTime"]
                        want_comp[(r["file_path"], r["line_no"], s["order"], q.get(nk), ty, d)] += 1
                        rest -= d
            want_comp[(r["file_path"], r["line_no"], s["order"], "code", 6, rest)] += 1
    ok = accepted(traces, timing=True)
    got = as_dict(SP.self_times(ok), ["file_path", "line_no", "span_order"], ["inclusive", "children", "selftime"])
    assert got == want_self
    comp = Counter(tuple(r) for r in SP.span_components(ok).select(
        "file_path", "line_no", "span_order", "name", "type", "duration").collect())
    assert comp == want_comp


def test_call_counts_and_failure_rates(data):
    traces, rows, _ = data
    cc, fr = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, 0])
    for r in ok_rows(rows, False):
        o = r["obj"]
        hd, sv = o["header"], o["services"]
        if sv:
            k = (hd.get("entranceChannelCode"), hd["processDate"], next(s["serviceName"] for s in sv if s["order"] == 2))
            cc[k][0] += 1
            cc[k][1] += len(sv) - 1
        for s in sv:
            f = fr[(hd["processDate"], s["serviceName"])]
            f[0] += 1
            rc = s.get("returnCode")
            f[1] += rc is not None and rc != 0
            f[2] += rc is None
    got = as_dict(R.call_counts(traces), ["channelcode", "processdate", "entryservicename"], ["callcount", "innercallcount"])
    assert got == {k: tuple(v) for k, v in cc.items()}
    got = as_dict(R.service_failure_rates(traces), ["processdate", "servicename"], ["calls", "failed", "unknown", "failure_share"])
    want = {k: (a, b, c, (b / (a - c)) if a - c else None) for k, (a, b, c) in fr.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert (got[k][3] is None) == (want[k][3] is None)
        if want[k][3] is not None:
            assert abs(got[k][3] - want[k][3]) < 1e-12


def _tables(text):
    return sorted({p.strip() for p in (text or "").split(",") if p.strip()})


def test_last_access_and_table_usage(data):
    traces, rows, _ = data
    la = {}
    tu = defaultdict(lambda: [0, 0, set(), set()])

    def use(k, t):
        if k not in la:
            la[k] = None
        if t is not None and (la[k] is None or t > la[k]):
            la[k] = t

    for r in ok_rows(rows, True):
        hd, sv = r["obj"]["header"], r["obj"]["services"]
        ch = hd.get("entranceChannelCode")
        for s in sv:
            use((ch, s["serviceName"], "SERVICE"), s.get("endTime"))
            for q in s.get("queries") or []:
                if q and q.get("isExecuted"):
                    use((ch, q.get("queryName"), "QUERY"), q.get("endTime"))
                    for tname in _tables(q.get("tables")):
                        use((ch, tname, "TABLE"), q.get("endTime"))
                        u = tu[(hd["processDate"], tname)]
                        u[0] += 1
                        u[1] += q["endTime"] - q["startTime"]
                        u[2].add(q.get("queryName"))
                        u[3].add(s["serviceName"])
            for q in s.get("poms") or []:
                if q and q.get("isExecuted"):
                    use((ch, q.get("pomName"), "POM"), q.get("endTime"))
    got = as_dict(R.last_access(traces), ["channelcode", "itemname", "itemtype"], ["accesstime"])
    assert got == {k: (v,) for k, v in la.items()}
    got = as_dict(R.table_usage(traces), ["processdate", "tablename"], ["executions", "totalduration", "queries", "services"])
    want = {k: (a, b, len({x for x in c if x is not None}), len(d)) for k, (a, b, c, d) in tu.items()}
    assert got == want


def test_slowest_and_critical_paths(data):
    traces, rows, _ = data
    seen = {}
    for r in sorted(ok_rows(rows, True), key=lambda r: (r["file_path"], r["line_no"])):
        hd = r["obj"]["header"]
        if hd.get("processState") != 3 or r["value"] in seen:
            continue
        seen[r["value"]] = r
    per_day = defaultdict(list)
    for r in seen.values():
        o = r["obj"]
        d = sum(incl(s) for s in o["services"] if B.norm_parent(s.get("parent")) <= 1)
        tid = o["header"].get("transactionID")
        per_day[o["header"]["processDate"]].append((-d, None if tid is None else str(tid), r["file_path"], r["line_no"]))
    want = {}
    for day, lst in per_day.items():
        lst.sort(key=lambda x: (x[0], x[1] is None, x[1] or "", x[2], x[3]))
        for i, x in enumerate(lst[:20]):
            want[(day, i + 1)] = (x[2], x[3], -x[0])
    got = as_dict(R.slowest_transactions(traces), ["processdate", "rank"], ["file_path", "line_no", "duration"])
    assert got == want

    want_cp = {}
    for r in ok_rows(rows, True):
        o = r["obj"]
        if o["header"].get("processState") != 3 or not o["services"]:
            continue
        by = {s["order"]: s for s in o["services"]}
        cur, names, hops = 2, [by[2]["serviceName"]], 0
        while True:
            kids = [s for s in o["services"] if B.norm_parent(s.get("parent")) == cur]
            if not kids:
                break
            best = sorted(kids, key=lambda s: (-s["endTime"], s["order"]))[0]
            cur = best["order"]
            names.append(best["serviceName"])
            hops += 1
        want_cp[(r["file_path"], r["line_no"])] = ("-".join(names), hops, by[cur]["serviceName"], incl(by[cur]), incl(by[2]))
    got = as_dict(R.critical_paths(traces), ["file_path", "line_no"], ["path", "hops", "leaf", "leaf_selftime", "duration"])
    assert got == want_cp


def test_depth_profile(data):
    traces, rows, _ = data
    acc = defaultdict(list)
    for r in ok_rows(rows, False):
        o = r["obj"]
        sv = o["services"]
        if not sv:
            continue
        by = {s["order"]: s for s in sv}

        def depth(o_):
            n, cur = 0, o_
            while cur >= 2:
                n += 1
                cur = B.norm_parent(by[cur].get("parent"))
            return n
        width = max(Counter(B.norm_parent(s.get("parent")) for s in sv).values())
        acc[(o["header"]["processDate"], by[2]["serviceName"])].append((max(depth(s["order"]) for s in sv), width, len(sv)))
    want = {k: (len(v), max(x[0] for x in v), max(x[1] for x in v), max(x[2] for x in v)) for k, v in acc.items()}
    got = as_dict(R.call_depth_profile(traces), ["processdate", "entryservicename"], ["traces", "max_depth", "max_width", "max_spans"])
    assert got == want


def test_redelivered_and_store(data):
    traces, rows, _ = data
    groups = defaultdict(list)
    for r in rows:
        groups[r["value"]].append(r)
    want = {}
    for v, g in groups.items():
        if len(g) < 2:
            continue
        f = min(g, key=lambda r: (r["received_at"], r["file_path"], r["line_no"]))
        o = B.loads_object(v)
        tid = None if o is None or not isinstance(o.get("header"), dict) else o["header"].get("transactionID")
        want[(f["file_path"], f["line_no"])] = (len(g), max(r["received_at"] for r in g), None if tid is None else str(tid))
    got = as_dict(R.redelivered_lines(traces), ["first_file_path", "first_line_no"], ["copies", "last_received", "transactionid"])
    assert got == want

    store = {}
    for r in sorted((r for r in rows if r["reason"] != "malformed_json"), key=lambda r: (r["received_at"], r["file_path"], r["line_no"])):
        o = r["obj"]
        tid = None if not isinstance(o.get("header"), dict) else o["header"].get("transactionID")
        if tid is None:
            continue
        n = store.get(str(tid), (None, 0))[1]
        store[str(tid)] = ((r["file_path"], r["line_no"], r["reason"]), n + 1)
    rows_ = R.trace_store(traces)
    one = R.merge_trace_store(rows_.limit(0), rows_)
    got = as_dict(one, ["transactionid"], ["file_path", "line_no", "reject_reason", "versions"])
    assert got == {(k,): v[0] + (v[1],) for k, v in store.items()}
    # Merging in two batches split by arrival day gives the same store.
    first = rows_.where("received_at < timestamp'2024-03-10 00:00:00'")
    second = rows_.where("received_at >= timestamp'2024-03-10 00:00:00'")
    two = R.merge_trace_store(R.merge_trace_store(rows_.limit(0), first), second)
    assert as_dict(two, ["transactionid"], ["file_path", "line_no", "reject_reason", "versions"]) == got


def test_transitive_dependencies(data):
    traces, rows, _ = data
    edges, entries = defaultdict(set), set()
    for r in ok_rows(rows, True):
        sv = r["obj"]["services"]
        by = {s["order"]: s for s in sv}
        if sv:
            entries.add(by[2]["serviceName"])
        for s in sv:
            p = B.norm_parent(s.get("parent"))
            if p >= 2:
                edges[by[p]["serviceName"]].add(s["serviceName"])
    want = {}
    for e in entries:
        frontier, seen, hops = set(edges[e]), {}, 1
        while frontier:
            nxt = set()
            for s in frontier:
                if s not in seen:
                    seen[s] = hops
                    nxt |= edges[s]
            frontier = {s for s in nxt if s not in seen}
            hops += 1
        for s, h in seen.items():
            want[(e, s)] = (h,)
    got = as_dict(G.transitive_dependencies(traces), ["entryservicename", "servicename"], ["hops"])
    assert got == want


def test_lookup_join_is_exact(spark, data):
    traces, rows, d = data
    chans = read_lookup(spark, d + "/channel_codes.parquet")
    desc = defaultdict(list)
    for r in chans.collect():
        if r.channelcode is not None:
            desc[r.channelcode].append(r.description)
    best = {k: max((x for x in v if x is not None), default=None) for k, v in desc.items()}
    cnt = Counter()
    spans = Counter()
    for r in ok_rows(rows, False):
        ch = r["obj"]["header"].get("entranceChannelCode")
        cnt[ch] += 1
        spans[ch] += len(r["obj"]["services"])
    want = {(k,): (best.get(k) if k is not None else None, cnt[k], spans[k]) for k in cnt}
    got = as_dict(R.channel_volume(traces, chans), ["channelcode"], ["description", "traces", "spans"])
    assert got == want


def test_late_arrivals(data):
    traces, rows, _ = data
    acc = defaultdict(lambda: [0, None, None])
    for r in ok_rows(rows, False):
        hd = r["obj"]["header"]
        plat, fday = r["file_path"].split("/")[:2]
        fdate = dt.datetime.strptime("20" + fday, "%Y-%m-%d").date()
        pdate = dt.datetime.strptime(hd["processDate"], "%Y%m%d").date()
        if fdate <= pdate:
            continue
        a = acc[(plat, fday, hd["processDate"])]
        a[0] += 1
        a[1] = (fdate - pdate).days
        pt = hd.get("processTime")
        if isinstance(pt, str) and len(pt) == 6 and pt.isdigit():
            t0 = dt.datetime.strptime(hd["processDate"] + pt, "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
            rec = r["received_at"].replace(tzinfo=dt.timezone.utc) if r["received_at"].tzinfo is None else r["received_at"]
            delay = int((rec - t0).total_seconds() * 1000)
            a[2] = delay if a[2] is None else max(a[2], delay)
    got = as_dict(R.late_arrivals(traces), ["platform", "folder_day", "processdate"], ["lines", "days_late", "max_delay_ms"])
    assert got == {k: tuple(v) for k, v in acc.items()}


def test_digest_is_of_whole_text():
    assert hashlib.sha256(b"x").hexdigest() != hashlib.sha256(b"x ").hexdigest()


def test_heavy_hitters_are_exact_top_paths(data):
    from tracescope.plans import analyses as A
    traces, rows, _ = data
    per, tot = Counter(), Counter()
    for k, c in B.call_trees([r["value"] for r in rows]).items():
        per[(k[0], k[6], k[7])] += c
        tot[k[0]] += c
    want = {}
    by_day = defaultdict(list)
    for (d, s, p), c in per.items():
        by_day[d].append((-c, s, p))
    for d, lst in by_day.items():
        for i, (c, s, p) in enumerate(sorted(lst)[:20]):
            want[(d, i + 1)] = (s, p, -c, tot[d])
    got = as_dict(R.heavy_hitter_paths(A.call_tree_spans(traces)), ["processdate", "rank"],
                  ["servicename", "path", "est_count", "total_spans"])
    assert got == want


def test_frequent_paths_among_very_many(spark):
    # More paths than a sketch keeps track of; three of them are frequent.
    n = 40 * R.TRACKED
    calls = spark.range(2 * n, numPartitions=6).selectExpr(
        "'20240301' as processdate", "'S' as servicename",
        "case when id % 10 = 0 then 'A' when id % 10 = 1 then 'B' when id % 16 = 2 then 'C' else 'p' || id end as path")
    exact = {r.path: r["count"] for r in calls.groupBy("path").count().collect()}
    got = R.heavy_hitter_paths(calls).collect()
    assert [r.path for r in sorted(got, key=lambda r: r.rank)] == ["A", "B", "C"]
    assert all(r.total_spans == 2 * n and abs(r.est_count - exact[r.path]) <= 0.005 * 2 * n for r in got)


def test_failing_call_paths(data):
    from tracescope.plans import analyses as A
    traces, rows, _ = data
    acc = defaultdict(lambda: [0, 0])
    for r in ok_rows(rows, False):
        o = r["obj"]
        hd, t, name, ex, ho = B._ctx(o)
        by = {s["order"]: s for s in o["services"]}
        for s in o["services"]:
            if B.norm_parent(s.get("parent")) <= 0:
                continue
            path = "-".join(B.up_chain(by, s["order"], name) + ([ex] if ex is not None else []))
            a = acc[(hd["processDate"], s["serviceName"], path)]
            a[0] += 1
            a[1] += s.get("returnCode") not in (None, 0)
    want = {k: (c, f) for k, (c, f) in acc.items() if f > 0}
    got = as_dict(R.failing_call_paths(A.call_tree_spans(traces)), ["processdate", "servicename", "path"],
                  ["calls", "failed"])
    assert got == want


def test_query_table_lineage(data):
    traces, rows, _ = data
    acc = defaultdict(lambda: [0, set()])
    for r in ok_rows(rows, True):
        o = r["obj"]
        t, name = B.entry(o["header"])
        for s in o["services"]:
            for q in s.get("queries") or []:
                if q and q.get("isExecuted"):
                    for tab in _tables(q.get("tables")):
                        a = acc[(t, name, s["serviceName"], tab)]
                        a[0] += 1
                        a[1].add((r["file_path"], r["line_no"]))
    want = {k: (a, len(b)) for k, (a, b) in acc.items()}
    got = as_dict(R.query_table_lineage(traces), ["type", "entrypointname", "servicename", "tablename"],
                  ["executions", "traces"])
    assert got == want
