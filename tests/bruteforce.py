"""Plain-Python versions of validation and the four analyses, for tests.

Written independently of the Spark code: per-trace dictionaries, explicit
loops and parent walks.  Slow, and only meant for small inputs.
"""

import datetime as dt
import json

INT_FIELDS = {"order", "parent", "processState", "processType", "transactionState", "returnCode",
              "level", "type"}
LONG_FIELDS = {"startTime", "endTime"}
BOOL_FIELDS = {"isExecuted"}


def _typed_ok(obj, in_header=False):
    """Check field types as the fixed schema requires (numbers are fine for text)."""
    if not isinstance(obj, dict):
        return False
    for k, v in obj.items():
        if v is None:
            continue
        if k in INT_FIELDS | LONG_FIELDS:
            if isinstance(v, bool) or not isinstance(v, int):
                return False
            if k in INT_FIELDS and not (-2**31 <= v < 2**31):
                return False
        elif k in BOOL_FIELDS:
            if not isinstance(v, bool):
                return False
        elif k in ("queries", "poms", "services"):
            if not isinstance(v, list):
                return False
            for e in v:
                if e is not None and not _typed_ok(e):
                    return False
        elif k == "header":
            if not _typed_ok(v, True):
                return False
        elif k == "additionalInfos":
            if not isinstance(v, dict):
                return False
    return True


def loads_object(value):
    """The line as a JSON object, or None when it is not exactly one object (types unchecked)."""
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not _typed_ok(obj):
        return None
    return obj


def norm_parent(p):
    return 0 if p is None or p < 0 else p


def reason(value):
    obj = parse(value)
    if obj is None:
        return "malformed_json"
    sv = obj.get("services")
    if sv is None:
        return "no_services"
    if any(s is None or s.get("serviceName") is None for s in sv):
        return "unnamed_service"
    orders = [None if s is None else s.get("order") for s in sv]
    if any(o is None for o in orders) or sorted(orders) != list(range(2, len(sv) + 2)):
        return "bad_order"
    hd = obj.get("header")
    pdate = None if hd is None else hd.get("processDate")
    try:
        ok_date = (isinstance(pdate, str) and len(pdate) == 8 and pdate.isdigit()
                   and dt.datetime.strptime(pdate, "%Y%m%d") is not None)
    except ValueError:
        ok_date = False
    if hd is None or not ok_date:
        return "bad_header"
    n = len(sv)
    if any(norm_parent(s.get("parent")) > n + 1 for s in sv):
        return "dangling_parent"
    by = {s["order"]: s for s in sv}
    for s in sv:
        seen, cur = set(), s["order"]
        while cur >= 2:
            if cur in seen:
                return "cycle"
            seen.add(cur)
            cur = norm_parent(by[cur].get("parent"))
    for s in sv:
        if s.get("startTime") is None or s.get("endTime") is None:
            return "missing_timing"
        for lst in ("queries", "poms"):
            for q in s.get(lst) or []:
                if q is not None and q.get("isExecuted") and (q.get("startTime") is None or q.get("endTime") is None):
                    return "missing_timing"
    return None


def present(v):
    return v is not None and v != "null"


def entry(hd):
    if hd.get("processType") == 7:
        return 9, hd.get("queueName") if present(hd.get("queueName")) else None
    for t, k in ((0, "screenCode"), (1, "batchName"), (2, "channelTrxName")):
        if present(hd.get(k)):
            return t, hd[k]
    return 7, None


def _ctx(obj):
    hd = obj["header"]
    t, name = entry(hd)
    ex = hd.get("channelExecTrxName") if present(hd.get("channelExecTrxName")) else None
    ho = hd.get("channelHostProcessCode") if present(hd.get("channelHostProcessCode")) else None
    return hd, t, name, ex, ho


def up_chain(by, order, name):
    names, cur = [], order
    while cur >= 2:
        names.append(by[cur]["serviceName"])
        cur = norm_parent(by[cur].get("parent"))
    names.append(("null" if name is None else name) if cur == 1 else "root")
    return names


def call_trees(values):
    out = {}
    for v in values:
        if reason(v) not in (None, "missing_timing"):
            continue
        obj = parse(v)
        hd, t, name, ex, ho = _ctx(obj)
        by = {s["order"]: s for s in obj["services"]}
        for s in obj["services"]:
            if norm_parent(s.get("parent")) <= 0:
                continue
            lv = up_chain(by, s["order"], name) + ([ex] if ex is not None else [])
            k = (hd["processDate"], hd.get("entranceChannelCode"), name, t, ex, ho, s["serviceName"], "-".join(lv))
            out[k] = out.get(k, 0) + 1
    return out


def dependency_trees(values):
    out = {}
    for v in values:
        if reason(v) not in (None, "missing_timing"):
            continue
        obj = parse(v)
        hd, t, name, ex, ho = _ctx(obj)
        sv = obj["services"]
        by = {s["order"]: s for s in sv}
        parents = {norm_parent(s.get("parent")) for s in sv}
        entry_svc = by[2]["serviceName"] if sv else None
        for s in sv:
            if s["order"] in parents or norm_parent(s.get("parent")) <= 0:
                continue
            lv = list(reversed(up_chain(by, s["order"], name)))
            k = (hd["processDate"], hd.get("entranceChannelCode"), name, t, ex, ho, entry_svc, "-".join(lv))
            out[k] = out.get(k, 0) + 1
    return out


def _incl(s):
    return s["endTime"] - s["startTime"]


def transaction_details(values):
    out = {}
    for v in values:
        if reason(v) is not None:
            continue
        obj = parse(v)
        hd, t, name, ex, ho = _ctx(obj)
        if hd.get("processState") != 3:
            continue
        if t != 2:
            ex = ho = None
        sv = obj["services"]
        entry_svc = next(s["serviceName"] for s in sv if s["order"] == 2) if sv else None
        for s in sv:
            kids = [c for c in sv if norm_parent(c.get("parent")) == s["order"]]
            self_t = _incl(s) - sum(_incl(c) for c in kids)
            k = (hd["processDate"], hd.get("entranceChannelCode"), name, t, ex, ho, entry_svc, s["serviceName"])
            d, c = out.get(k, (0, 0))
            out[k] = (d + self_t, c + 1)
    return out


def service_details(values):
    out = {}

    def add(k, d):
        a, b = out.get(k, (0, 0))
        out[k] = (a + d, b + 1)

    for v in values:
        if reason(v) is not None:
            continue
        obj = parse(v)
        hd = obj["header"]
        if hd.get("processState") != 3:
            continue
        pt = hd.get("processTime")
        hour = int(pt[:2]) * 10000 if isinstance(pt, str) and len(pt) == 6 and pt.isdigit() else None
        base = (hd["processDate"], hour, hd.get("entranceChannelCode"))
        sv = obj["services"]
        for s in sv:
            rest = _incl(s)
            for c in sv:
                if norm_parent(c.get("parent")) == s["order"]:
                    add(base + (s["serviceName"], c["serviceName"], 3), _incl(c))
                    rest -= _incl(c)
            for lst, nk, ty in (("queries", "queryName", 4), ("poms", "pomName", 5)):
                for q in s.get(lst) or []:
                    if q is not None and q.get("isExecuted"):
                        add(base + (s["serviceName"], q.get(nk), ty), q["endTime"] - q["startTime"])
                        rest -= q["endTime"] - q["startTime"]
            add(base + (s["serviceName"], "code", 6), rest)
    return out
