"""Per-span tables derived from validated traces.

Every function keeps ``file_path`` and ``line_no`` (the line a span came
from) plus any extra columns named in ``keep``, and explodes the order-sorted
span array ``sp`` of each trace inside its own row: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.functions import trees
from tracescope.operators.validate import materialize

LINE = ["file_path", "line_no"]


def flatten_spans(traces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per span: id, parent, name, times, inclusive time and depth.

    Depth is 1 for a span called by the root or the entry point, else its
    caller's depth plus 1; it comes from the pointer-jumping walk.
    """
    keep = LINE + (keep or [])
    walked = materialize(traces, keep + ["sp"],
                         {"w": F.expr(trees.ancestor_walk("transform(sp, x -> x.parent)"))})
    rows = F.expr(
        "transform(sp, (x, i) -> named_struct('span_order', x.order, 'parent', x.parent, "
        "'servicename', x.name, 'starttime', x.start, 'endtime', x.end, 'inclusive', x.incl, "
        "'depth', get(w.h, i), 'returncode', x.rc, 'channelid', x.channel))")
    return walked.select(*keep, F.inline(rows))


def self_times(traces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per span: inclusive time, number of direct children and self time.

    Self time is inclusive time minus the children's inclusive times, summed
    without regard to overlap, so it can be negative.  Query and POM time
    stays in.
    """
    keep = LINE + (keep or [])
    stats = materialize(traces, keep + ["sp"], {"cs": F.expr(trees.child_stats("sp"))})
    rows = F.expr(
        "transform(sp, (x, i) -> named_struct('span_order', x.order, 'servicename', x.name, "
        "'inclusive', x.incl, 'children', get(cs, i).n, 'selftime', x.incl - get(cs, i).c, "
        "'parent', x.parent))")
    return stats.select(*keep, F.inline(rows))


_OPS = (
    "flatten(transform(sp, x -> concat("
    "filter(transform(coalesce(x.queries, array()), (q, k) -> named_struct("
    "'span_order', x.order, 'servicename', x.name, 'type', 4, 'op_index', k + 1, "
    "'name', q.queryName, 'duration', try_subtract(q.endTime, q.startTime), 'tables', q.tables, "
    "'endtime', q.endTime, 'executed', coalesce(q.isExecuted, false))), o -> o.executed), "
    "filter(transform(coalesce(x.poms, array()), (q, k) -> named_struct("
    "'span_order', x.order, 'servicename', x.name, 'type', 5, 'op_index', k + 1, "
    "'name', q.pomName, 'duration', try_subtract(q.endTime, q.startTime), 'tables', cast(null as string), "
    "'endtime', q.endTime, 'executed', coalesce(q.isExecuted, false))), o -> o.executed))))"
)


def executed_operations(traces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per executed query (type 4) or POM (type 5) of each span.

    ``op_index`` is the 1-based position in the span's list; ``tables`` is
    the query's comma-separated table list (NULL for POMs).
    """
    keep = LINE + (keep or [])
    return traces.select(*keep, F.inline(F.expr(_OPS))).drop("executed")


def span_components(traces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each span's time split into direct child calls (3), operations (4, 5) and ``code`` (6).

    The code row holds inclusive time minus all other components, so a span's
    component durations sum to its inclusive time.
    """
    keep = LINE + (keep or [])
    stats = materialize(traces, keep + ["sp"], {"cs": F.expr(trees.child_stats("sp"))})
    op_sum = ("aggregate(filter(coalesce(x.{lst}, array()), q -> coalesce(q.isExecuted, false)), 0L, "
              "(acc, q) -> try_add(acc, try_subtract(q.endTime, q.startTime)))")
    op_rows = ("transform(filter(coalesce(x.{lst}, array()), q -> coalesce(q.isExecuted, false)), "
               "q -> named_struct('span_order', x.order, 'servicename', x.name, 'name', q.{name}, "
               "'type', {type}, 'duration', try_subtract(q.endTime, q.startTime)))")
    rows = F.expr(
        "flatten(transform(sp, (x, i) -> concat("
        "filter(array(named_struct('span_order', x.parent, 'servicename', get(sp, x.parent - 2).name, "
        "'name', x.name, 'type', 3, 'duration', x.incl)), z -> x.parent >= 2), "
        + op_rows.format(lst="queries", name="queryName", type=4) + ", "
        + op_rows.format(lst="poms", name="pomName", type=5) + ", "
        "array(named_struct('span_order', x.order, 'servicename', x.name, 'name', 'code', 'type', 6, "
        "'duration', x.incl - get(cs, i).c - " + op_sum.format(lst="queries") + " - "
        + op_sum.format(lst="poms") + ")))))")
    return stats.select(*keep, F.inline(rows))


def leaf_spans(traces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Spans that no span of the same trace names as its parent (hash set difference, O(n))."""
    keep = LINE + (keep or [])
    rows = F.expr(
        "transform(array_except(transform(sp, x -> x.order), transform(sp, x -> x.parent)), "
        "o -> named_struct('span_order', o, 'parent', get(sp, o - 2).parent, "
        "'servicename', get(sp, o - 2).name))")
    return traces.select(*keep, F.inline(rows))
