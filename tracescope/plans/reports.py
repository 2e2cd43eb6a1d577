"""Operational reports over validated traces.

Each report is a DataFrame to DataFrame function.  Work stays inside each
trace's row until the first aggregation, which Spark runs with a map-side
partial step; per-trace facts (a trace's duration, depth, width) are computed
with array expressions instead of a group-by over exploded spans.  Lookups
are joined only after aggregation, when both sides are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracescope.functions import trees
from tracescope.functions.header import (
    entry_name, entry_type, exec_name, h, host_code, hour_of, item_type_name,
)
from tracescope.operators import spans
from tracescope.operators.filters import successful
from tracescope.operators.validate import accepted, line_digest, materialize
from tracescope.plans.analyses import (
    BETWEEN, CHAIN, TREE, any_tree, caller_levels, chain_code, distinct_trees, picked_texts, with_picks,
)
from tracescope.sources.lookups import consolidate, join_lookup
from tracescope.sources.trace_lines import folder_day, platform_of

# Inclusive time of a trace's top-level spans (parent 0 or 1): its end-to-end time.
TRACE_TIME = "aggregate(filter(sp, x -> x.parent <= 1), 0L, (acc, x) -> try_add(acc, x.incl))"


def _day_channel(t: DataFrame) -> DataFrame:
    return t.select("*", h("processDate").alias("processdate"),
                    h("entranceChannelCode").alias("channelcode"))


def _day_text(day: str) -> F.Column:
    """A day aggregated as a number, which needs no sort, as ``yyyyMMdd`` again."""
    return F.lpad(F.col(day).cast("string"), 8, "0")


def _share(num: str, den) -> F.Column:
    return F.when(den != 0, F.col(num) / den)


def duration_totals(traces: DataFrame) -> DataFrame:
    """Daily time and count per channel, name and item type of every timed item."""
    t = _day_channel(successful(accepted(traces, timing=True)))
    items = F.expr(
        "concat(transform(sp, x -> named_struct('name', x.name, 'itemtype', 3, 'd', x.incl)), "
        "flatten(transform(sp, x -> concat("
        "transform(filter(coalesce(x.queries, array()), q -> coalesce(q.isExecuted, false)), "
        "q -> named_struct('name', q.queryName, 'itemtype', 4, 'd', try_subtract(q.endTime, q.startTime))), "
        "transform(filter(coalesce(x.poms, array()), q -> coalesce(q.isExecuted, false)), "
        "q -> named_struct('name', q.pomName, 'itemtype', 5, 'd', try_subtract(q.endTime, q.startTime)))))))")
    rows = t.select("channelcode", "processdate", F.inline(items))
    return rows.groupBy("channelcode", "processdate", "name", "itemtype").agg(
        F.try_sum("d").alias("totalduration"), F.count(F.lit(1)).alias("callcount"))


# Per span: +self and +inclusive on itself, -inclusive on its caller's self time.
_SELF_AND_INCLUSIVE = (
    "flatten(transform(sp, x -> filter(array("
    "named_struct('name', x.name, 's', x.incl, 'i', x.incl, 'c', 1L), "
    "named_struct('name', get(sp, x.parent - 2).name, 's', -x.incl, 'i', 0L, 'c', 0L)), "
    "(z, k) -> k = 0 or x.parent >= 2)))"
)


def service_durations(traces: DataFrame) -> DataFrame:
    """Per channel, day and service: total self time, total inclusive time and calls."""
    t = _day_channel(successful(accepted(traces, timing=True)))
    rows = t.select("channelcode", "processdate", F.inline(F.expr(_SELF_AND_INCLUSIVE)))
    return rows.groupBy("channelcode", "processdate", "name").agg(
        F.try_sum("s").alias("totalduration"), F.try_sum("i").alias("totalinclusiveduration"),
        F.sum("c").alias("callcount"))


def transaction_durations(traces: DataFrame) -> DataFrame:
    """Per entry point, entry service, channel and day: transactions and their total time."""
    t = _day_channel(successful(accepted(traces, timing=True)))
    keys = ["channelcode", "processdate", "name", "type", "entryservicename",
            "channelExecTrxName", "channelHostProcessCode"]
    rows = t.select("channelcode", "processdate", entry_name().alias("name"),
                    entry_type().alias("type"),
                    F.get(F.col("sp"), 0).getField("name").alias("entryservicename"),
                    exec_name().alias("channelExecTrxName"),
                    host_code().alias("channelHostProcessCode"),
                    F.expr(TRACE_TIME).alias("d"))
    return rows.groupBy(*keys).agg(F.try_sum("d").alias("totalduration"),
                                   F.count(F.lit(1)).alias("callcount"))


def operation_durations(traces: DataFrame) -> DataFrame:
    """Per channel, day, query or POM name and kind: executions and total time."""
    t = _day_channel(successful(accepted(traces, timing=True)))
    ops = spans.executed_operations(t, ["channelcode", "processdate"])
    return (ops.withColumn("itemtype", item_type_name(F.col("type")))
            .groupBy("channelcode", "processdate", "name", "itemtype")
            .agg(F.try_sum("duration").alias("totalduration"), F.count(F.lit(1)).alias("callcount")))


def external_durations(traces: DataFrame) -> DataFrame:
    """Time in spans served by a channel other than the one the transaction entered through."""
    t = _day_channel(successful(accepted(traces, timing=True)))
    rows = t.select("channelcode", "processdate", F.inline(F.expr(
        "filter(sp, x -> x.channel is not null and "
        "(channelcode is null or x.channel != channelcode))")))
    return rows.groupBy("channelcode", "processdate", F.col("name"),
                        F.col("channel").alias("externalchannelcode")).agg(
        F.try_sum("incl").alias("totalduration"), F.count(F.lit(1)).alias("callcount"))


def call_counts(traces: DataFrame) -> DataFrame:
    """Per entry service, channel and day: transactions served and their inner calls."""
    t = _day_channel(accepted(traces)).where(F.size("sp") > 0)
    return (t.select("channelcode", "processdate",
                     F.get(F.col("sp"), 0).getField("name").alias("entryservicename"),
                     (F.size("sp") - 1).alias("inner"))
            .groupBy("channelcode", "processdate", "entryservicename")
            .agg(F.count(F.lit(1)).alias("callcount"), F.sum("inner").cast("long").alias("innercallcount")))


_TABLES = ("filter(transform(split(coalesce({t}, ''), ','), p -> trim(p)), p -> p != '')")


def last_access(traces: DataFrame) -> DataFrame:
    """Latest use (epoch ms) of each service, query, POM and table, per channel."""
    t = _day_channel(accepted(traces, timing=True))
    uses = F.expr(
        "flatten(transform(sp, x -> concat("
        "array(named_struct('itemname', x.name, 'itemtype', 'SERVICE', 'ts', x.end)), "
        "transform(filter(coalesce(x.queries, array()), q -> coalesce(q.isExecuted, false)), "
        "q -> named_struct('itemname', q.queryName, 'itemtype', 'QUERY', 'ts', q.endTime)), "
        "transform(filter(coalesce(x.poms, array()), q -> coalesce(q.isExecuted, false)), "
        "q -> named_struct('itemname', q.pomName, 'itemtype', 'POM', 'ts', q.endTime)), "
        "flatten(transform(filter(coalesce(x.queries, array()), q -> coalesce(q.isExecuted, false)), "
        "q -> transform(" + _TABLES.format(t="q.tables") + ", "
        "n -> named_struct('itemname', n, 'itemtype', 'TABLE', 'ts', q.endTime)))))))")
    rows = t.select("channelcode", F.inline(uses))
    return rows.groupBy("channelcode", "itemname", "itemtype").agg(F.max("ts").alias("accesstime"))


def module_impact(traces: DataFrame, modules: DataFrame) -> DataFrame:
    """Share of a channel's daily service calls that belong to each business module."""
    t = _day_channel(accepted(traces))
    per_service = (t.select("channelcode", "processdate",
                            F.explode(F.expr("transform(sp, x -> x.name)")).alias("servicename"))
                   .groupBy("channelcode", "processdate", "servicename").count())
    labelled = join_lookup(per_service, "servicename", modules, out="module")
    per_module = labelled.groupBy("channelcode", "processdate", "module").agg(
        F.sum("count").alias("count"))
    w = Window.partitionBy("channelcode", "processdate")
    return per_module.select("channelcode", "processdate", "module",
                             F.lit("SERVICE").alias("itemtype"), "count",
                             F.sum("count").over(w).alias("totalcount"))


def table_usage(traces: DataFrame) -> DataFrame:
    """Per day and database table: executions, time, distinct queries and services."""
    t = _day_channel(accepted(traces, timing=True))
    ops = spans.executed_operations(t, ["processdate"]).where(F.col("type") == 4)
    rows = ops.select("processdate", "name", "servicename", "duration",
                      F.explode(F.array_distinct(F.expr(_TABLES.format(t="tables")))).alias("tablename"))
    return rows.groupBy("processdate", "tablename").agg(
        F.count(F.lit(1)).alias("executions"), F.try_sum("duration").alias("totalduration"),
        F.countDistinct("name").alias("queries"), F.countDistinct("servicename").alias("services"))


def service_failure_rates(traces: DataFrame) -> DataFrame:
    """Per day and service: calls, failed calls (non-zero return code), unknown and failure share."""
    t = _day_channel(accepted(traces))
    rows = t.select("processdate", F.inline(F.expr(
        "transform(sp, x -> named_struct('servicename', x.name, 'rc', x.rc))")))
    agg = rows.groupBy("processdate", "servicename").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("rc").isNotNull() & (F.col("rc") != 0), 1)).alias("failed"),
        F.count(F.when(F.col("rc").isNull(), 1)).alias("unknown"))
    return agg.withColumn("failure_share",
                          _share("failed", F.col("calls") - F.col("unknown")).cast("double"))


def reject_summary(traces: DataFrame) -> DataFrame:
    """Rejected lines per platform, arrival day and reason, beside all lines of that day."""
    per = (traces.select(platform_of().alias("platform"), folder_day().alias("folder_day"),
                         "reject_reason")
           .groupBy("platform", "folder_day", "reject_reason").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("platform", "folder_day")
    return (per.withColumn("total_lines", F.sum("lines").over(w))
            .where(F.col("reject_reason").isNotNull()))


def lookup_consolidation(lookups: dict[str, DataFrame]) -> DataFrame:
    """All lookups reduced to one description per code, side by side."""
    out = None
    for name, df in lookups.items():
        c = consolidate(df).select(F.lit(name).alias("lookup"), "code", "description", "versions")
        out = c if out is None else out.unionByName(c)
    return out


def channel_volume(traces: DataFrame, channels: DataFrame) -> DataFrame:
    """Traces and spans per entrance channel, labelled from the channel lookup."""
    t = accepted(traces)
    agg = (t.select(h("entranceChannelCode").alias("channelcode"), F.size("sp").alias("n"))
           .groupBy("channelcode").agg(F.count(F.lit(1)).alias("traces"),
                                       F.sum("n").cast("long").alias("spans")))
    return join_lookup(agg, "channelcode", channels).select(
        "channelcode", "description", "traces", "spans")


def host_volume(traces: DataFrame, hosts: DataFrame) -> DataFrame:
    """Traces and successful traces per host process code, labelled from the host lookup."""
    t = accepted(traces)
    agg = (t.select(h("channelHostProcessCode").alias("hostcode"),
                    (h("processState") == 3).alias("ok"))
           .groupBy("hostcode").agg(F.count(F.lit(1)).alias("traces"),
                                    F.count(F.when(F.col("ok"), 1)).alias("successful")))
    return join_lookup(agg, "hostcode", hosts).select("hostcode", "description", "traces", "successful")


def procedure_usage(traces: DataFrame, procedures: DataFrame) -> DataFrame:
    """Calls, time and calling services of each executed query, labelled from its lookup."""
    ops = spans.executed_operations(accepted(traces, timing=True)).where(F.col("type") == 4)
    agg = ops.groupBy(F.col("name").alias("queryname")).agg(
        F.count(F.lit(1)).alias("calls"), F.try_sum("duration").alias("totalduration"),
        F.countDistinct("servicename").alias("services"))
    return join_lookup(agg, "queryname", procedures).select(
        "queryname", "description", "calls", "totalduration", "services")


def service_latency_percentiles(traces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and service: exact calls, min and max, and approximate p50, p95, p99 call time.

    ``percentile_approx`` keeps a bounded quantile sketch per group (relative
    rank error 1 / accuracy) and merges sketches map-side, so a hot service
    costs no more memory than a quiet one.
    """
    t = _day_channel(successful(accepted(traces, timing=True)))
    rows = t.select("processdate", F.inline(F.expr(
        "transform(sp, x -> named_struct('servicename', x.name, 'ms', x.incl))")))
    agg = rows.groupBy("processdate", "servicename").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"))
    return agg.select("processdate", "servicename", "calls",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"), "min_ms", "max_ms")


def approx_distinct_users(traces: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per day and channel: exact traces and an HLL estimate of distinct users.

    The sketch is exact while a group holds a few hundred users and within
    about 2% beyond; sketches merge map-side and never hold the user set.
    """
    t = _day_channel(accepted(traces))
    return t.groupBy("processdate", "channelcode").agg(
        F.count(F.lit(1)).alias("traces"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(h("userCode"), lg_k)), F.lit(0))
        .cast("long").alias("users_approx"))


def ranked(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    """Top ``k`` rows per partition, ``rank`` from 1.

    Spark plans a partial top-k before the shuffle (window group limit), so
    only k rows per group and input partition travel, even for a hot group.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


#: Pairs that a sketch of frequent ones keeps track of; counts are off by 0.1% of a day's calls at most.
TRACKED = 2000


def heavy_hitter_paths(call_tree_spans: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the most frequent (service, caller path) pairs over all channels and entry points.

    Takes one row per called span (``analyses.call_tree_spans``).  Each task keeps a
    sketch of its frequent pairs for every day, and only these sketches are shuffled
    and merged, so memory doesn't grow with the number of paths.  Counts are exact
    for days of up to TRACKED pairs, and never too low.  On days of many more, only
    pairs that are frequent beyond doubt are returned, which may be fewer than ``k``.
    """
    days = call_tree_spans.withColumn("pair", F.concat("servicename", F.lit(BETWEEN), "path")).groupBy("processdate").agg(
        F.expr(f"approx_top_k(pair, {TRACKED}, {TRACKED})").alias("frequent"), F.count(F.lit(1)).alias("total_spans"))
    names = F.split("item", BETWEEN)
    per = days.select("processdate", "total_spans", F.inline("frequent")).select(
        "processdate", "total_spans", names[0].alias("servicename"), names[1].alias("path"), F.col("count").alias("est_count"))
    top = ranked(per, ["processdate"], [F.desc("est_count"), "servicename", "path"], k)
    return top.select("processdate", F.col("rank").cast("int"), "servicename", "path",
                      "est_count", "total_spans")


def top_services_by_self_time(traces: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the services whose own code took the most time over all channels."""
    t = _day_channel(successful(accepted(traces, timing=True)))
    rows = t.select("processdate", F.inline(F.expr(_SELF_AND_INCLUSIVE)))
    per = rows.groupBy("processdate", F.col("name").alias("servicename")).agg(
        F.try_sum("s").alias("totalselftime"), F.sum("c").alias("callcount"))
    top = ranked(per, ["processdate"], [F.desc("totalselftime"), "servicename"], k)
    return top.select("processdate", F.col("rank").cast("int"), "servicename",
                      "totalselftime", "callcount")


def distinct_copies(t: DataFrame, cols: list) -> DataFrame:
    """One row per distinct line text, the copy with the smallest (file_path, line_no).

    Lines are keyed by a SHA-256 digest of their text, so the shuffle carries
    32-byte keys instead of whole lines.
    """
    packed = F.struct("file_path", "line_no", *cols)
    return (t.select(line_digest(t).alias("digest"), packed.alias("p"))
            .groupBy("digest").agg(F.min("p").alias("p")).select("p.*"))


def slowest_transactions(traces: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the slowest successful transactions end to end, each distinct line once."""
    t = successful(accepted(traces, timing=True))
    cols = [h("processDate").alias("processdate"), F.col("transactionid"),
            entry_name().alias("entrypointname"), entry_type().alias("type"),
            F.get(F.col("sp"), 0).getField("name").alias("entryservicename"),
            F.expr(TRACE_TIME).alias("duration"), F.size("sp").alias("spans")]
    d = distinct_copies(t, cols)
    top = ranked(d, ["processdate"], [F.desc("duration"), "transactionid", "file_path", "line_no"], k)
    return top.select("processdate", F.col("rank").cast("int"), "transactionid", "file_path",
                      "line_no", "entrypointname", "type", "entryservicename", "duration", "spans")


def distinct_users_by_entry_point(traces: DataFrame) -> DataFrame:
    """Per day and entry point: exact distinct users and transactions."""
    t = _day_channel(accepted(traces))
    return (t.select("processdate", entry_type().alias("type"),
                     entry_name().alias("entrypointname"), h("userCode").alias("u"))
            .groupBy("processdate", "type", "entrypointname")
            .agg(F.countDistinct("u").alias("users"), F.count(F.lit(1)).alias("traces")))


def entry_point_error_rates(traces: DataFrame) -> DataFrame:
    """Per day and entry point: transactions, failures, unknown outcomes and failure share."""
    t = _day_channel(accepted(traces))
    st = h("processState")
    agg = (t.select("processdate", entry_type().alias("type"), entry_name().alias("entrypointname"),
                    st.alias("st"))
           .groupBy("processdate", "type", "entrypointname")
           .agg(F.count(F.lit(1)).alias("traces"),
                F.count(F.when(F.col("st").isNotNull() & (F.col("st") != 3), 1)).alias("failed"),
                F.count(F.when(F.col("st").isNull(), 1)).alias("unknown")))
    return agg.withColumn("failure_share",
                          _share("failed", F.col("traces") - F.col("unknown")).cast("double"))


def hourly_volume(traces: DataFrame) -> DataFrame:
    """Transactions, service calls and successes per day, hour and channel."""
    t = _day_channel(accepted(traces))
    return (t.select("processdate", hour_of(h("processTime")).alias("hour"), "channelcode",
                     F.size("sp").alias("n"), (h("processState") == 3).alias("ok"))
            .groupBy("processdate", "hour", "channelcode")
            .agg(F.count(F.lit(1)).alias("traces"), F.sum("n").cast("long").alias("spans"),
                 F.count(F.when(F.col("ok"), 1)).alias("successful")))


def trace_shape(t: DataFrame, keep: list[str]) -> DataFrame:
    """Per trace: depth (longest caller chain), width (widest fan-out) and span count."""
    walked = materialize(t, keep + ["sp"], {
        "w": F.expr(trees.ancestor_walk("transform(sp, x -> x.parent)")),
        "ps": F.expr("sort_array(transform(sp, x -> x.parent))")})
    starts = "filter(sequence(0, size(ps) - 1), i -> i = 0 or get(ps, i) != get(ps, i - 1))"
    width = trees.let("st", starts, "array_max(transform(st, (s, j) -> coalesce(get(st, j + 1), size(ps)) - s))")
    return walked.select(*keep, F.array_max("w.h").alias("depth"), F.expr(width).alias("width"),
                         F.size("sp").alias("n"))


def call_depth_profile(traces: DataFrame) -> DataFrame:
    """Per day and entry service: how deep and how wide its call trees are."""
    t = _day_channel(accepted(traces)).where(F.size("sp") > 0)
    t = t.withColumn("entryservicename", F.get(F.col("sp"), 0).getField("name"))
    shape = trace_shape(t, ["processdate", "entryservicename"])
    return shape.groupBy("processdate", "entryservicename").agg(
        F.count(F.lit(1)).alias("traces"), F.max("depth").alias("max_depth"),
        F.avg("depth").alias("avg_depth"), F.max("width").alias("max_width"),
        F.max("n").alias("max_spans"))


def critical_paths(traces: DataFrame) -> DataFrame:
    """Per successful transaction, the chain of last-finishing calls from the entry service down.

    Children are sorted with their parents so each node is followed by its
    last-finishing child (ties to the smaller id); the walk then follows those
    pointers from the span with id 2.
    """
    t = successful(accepted(traces, timing=True)).where(F.size("sp") > 0)
    merged = ("sort_array(concat("
              "transform(sp, x -> named_struct('p', x.order, 'k', 0, 'e', 0L, 'o', x.order)), "
              "transform(filter(sp, x -> x.parent >= 2), "
              "x -> named_struct('p', x.parent, 'k', 1, 'e', -x.end, 'o', x.order))))")
    best = trees.let("m", merged, trees.let(
        "pos", "transform(filter(transform(m, (y, i) -> named_struct('k', y.k, 'i', i)), z -> z.k = 0), z -> z.i)",
        "transform(pos, q -> if(get(m, q + 1).k = 1, get(m, q + 1).o, cast(null as int)))"))
    b = materialize(t, ["file_path", "line_no", "sp"], {"best": F.expr(best)})
    walk = ("aggregate(sp, named_struct('cur', 2, 'names', array(get(sp, 0).name), 'hops', 0), "
            "(st, x) -> if(get(best, st.cur - 2) is null, st, named_struct("
            "'cur', get(best, st.cur - 2), "
            "'names', concat(st.names, array(get(sp, get(best, st.cur - 2) - 2).name)), "
            "'hops', st.hops + 1)))")
    w = materialize(b, ["file_path", "line_no", "sp"], {"c": F.expr(walk)})
    leaf = F.expr("get(sp, c.cur - 2)")
    return w.select("file_path", "line_no", F.array_join("c.names", "-").alias("path"),
                    F.col("c.hops").alias("hops"), leaf.getField("name").alias("leaf"),
                    leaf.getField("incl").alias("leaf_selftime"),
                    F.get(F.col("sp"), 0).getField("incl").alias("duration"))


def week_over_week_service_time(traces: DataFrame) -> DataFrame:
    """Per service and ISO week (Monday start): own-code time against the week before.

    The previous week comes from ``lag`` over the service's weekly rows
    (already aggregated, so a window holds one row per week), and counts only
    when it is exactly seven days earlier.
    """
    t = successful(accepted(traces, timing=True))
    day = F.try_to_date(h("processDate"), "yyyyMMdd")
    t = t.withColumn("week", F.date_sub(F.next_day(day, "Mon"), 7))
    rows = t.select("week", F.inline(F.expr(_SELF_AND_INCLUSIVE)))
    per = rows.groupBy(F.col("name").alias("servicename"), "week").agg(
        F.try_sum("s").alias("totalselftime"), F.sum("c").alias("callcount"))
    w = Window.partitionBy("servicename").orderBy("week")
    last = F.lag(F.struct("week", "totalselftime", "callcount")).over(w)
    j = per.withColumn("last", last)
    adjacent = F.col("last.week") == F.date_sub(F.col("week"), 7)
    j = (j.withColumn("prev_totalselftime", F.when(adjacent, F.col("last.totalselftime")))
         .withColumn("prev_callcount", F.when(adjacent, F.col("last.callcount"))))
    prev_mean = F.col("prev_totalselftime") / F.col("prev_callcount")
    change = F.when(F.col("prev_totalselftime").isNotNull() & (prev_mean != 0),
                    (F.col("totalselftime") / F.col("callcount")) / prev_mean - 1)
    return j.select("servicename", F.date_format("week", "yyyyMMdd").alias("week_start"),
                    "totalselftime", "callcount", "prev_totalselftime", "prev_callcount",
                    change.cast("double").alias("change"))


def redelivered_lines(traces: DataFrame) -> DataFrame:
    """Texts delivered on two or more lines, with the first copy and the count of copies.

    Lines are grouped by a SHA-256 digest of their text, so whole lines never
    cross the shuffle.
    """
    first = F.struct("received_at", "file_path", "line_no")
    g = (traces.select(line_digest(traces).alias("digest"), first.alias("f"),
                       "received_at", F.col("transactionid").alias("tid"))
         .groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min("f").alias("f"),
                                F.max("received_at").alias("last_received"), F.min("tid").alias("tid"))
         .where(F.col("copies") >= 2))
    return g.select(F.col("f.file_path").alias("first_file_path"),
                    F.col("f.line_no").alias("first_line_no"), "copies", "last_received",
                    F.col("tid").alias("transactionid"))


def late_arrivals(traces: DataFrame) -> DataFrame:
    """Lines whose arrival folder day is after their header processing date."""
    t = accepted(traces)
    fday = folder_day()
    fdate = F.try_to_date(F.concat(F.lit("20"), fday), "yyyy-MM-dd")
    pdate = F.try_to_date(h("processDate"), "yyyyMMdd")
    # Header date and time read as UTC, as epoch ms, whatever the session time zone.
    pt = h("processTime")
    pms = F.when(pt.rlike("^[0-9]{6}$"),
                 F.unix_date(pdate).cast("long") * 86400000
                 + F.substring(pt, 1, 2).cast("long") * 3600000
                 + F.substring(pt, 3, 2).cast("long") * 60000
                 + F.substring(pt, 5, 2).cast("long") * 1000)
    rows = (t.select(platform_of().alias("platform"), fday.alias("folder_day"),
                     h("processDate").alias("processdate"),
                     F.datediff(fdate, pdate).alias("days_late"),
                     (F.unix_millis("received_at") - pms).alias("delay"))
            .where(F.col("days_late") > 0))
    return rows.groupBy("platform", "folder_day", "processdate").agg(
        F.count(F.lit(1)).alias("lines"), F.max("days_late").cast("int").alias("days_late"),
        F.max("delay").alias("max_delay_ms"))


def clock_skew_spans(traces: DataFrame) -> DataFrame:
    """Per service, calls recorded as ending before they started."""
    t = _day_channel(accepted(traces, timing=True))
    rows = t.select("processdate", F.inline(F.expr(
        "transform(sp, x -> named_struct('servicename', x.name, 'd', x.incl))")))
    skew = F.col("d") < 0
    agg = rows.groupBy("servicename").agg(
        F.count(F.when(skew, 1)).alias("skewed"), F.count(F.lit(1)).alias("spans"),
        F.min(F.when(skew, F.col("d"))).alias("worst_ms"),
        F.max(F.when(skew, F.col("processdate").cast("int"))).alias("last_seen"))
    return agg.where(F.col("skewed") > 0).withColumn("last_seen", _day_text("last_seen"))


def negative_self_time_spans(traces: DataFrame) -> DataFrame:
    """Per day and service, calls whose direct children took longer than the call itself."""
    t = _day_channel(accepted(traces, timing=True))
    st = spans.self_times(t, ["processdate"])
    neg = F.col("selftime") < 0
    agg = st.groupBy("processdate", "servicename").agg(
        F.count(F.when(neg, 1)).alias("negative"), F.count(F.lit(1)).alias("spans"),
        F.try_sum(F.when(neg, F.col("selftime"))).alias("total_negative"))
    return (agg.where(F.col("negative") > 0)
            .withColumn("share", (F.col("negative") / F.col("spans")).cast("double")))


def session_summary(traces: DataFrame) -> DataFrame:
    """Per user session: distinct transactions, users, entry points and time span."""
    t = accepted(traces).where(h("sessionId").isNotNull() & (h("sessionId") != ""))
    stamp = F.when(h("processDate").isNotNull() & h("processTime").isNotNull(),
                   F.concat(h("processDate"), h("processTime")))
    rows = t.select(h("sessionId").alias("sessionid"), line_digest(t).alias("digest"),
                    h("userCode").alias("u"),
                    F.struct(entry_type().alias("t"), entry_name().alias("n")).alias("ep"),
                    stamp.alias("ts"))
    return rows.groupBy("sessionid").agg(
        F.countDistinct("digest").alias("traces"), F.countDistinct("u").alias("users"),
        F.countDistinct("ep").alias("entrypoints"), F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"))


def service_inventory(traces: DataFrame, modules: DataFrame) -> DataFrame:
    """Every service ever called: first and last day, active days, calls, entry calls, module."""
    t = _day_channel(accepted(traces))
    rows = t.select("processdate", F.inline(F.expr(
        "transform(sp, x -> named_struct('servicename', x.name, 'entry', x.order = 2))")))
    # Once counted per day, a service has a row for each day instead of each call.
    daily = rows.groupBy("servicename", F.col("processdate").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("entry"), 1)).alias("as_entry"))
    agg = daily.groupBy("servicename").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"), F.count("day").alias("days"),
        F.sum("calls").alias("calls"), F.sum("as_entry").alias("as_entry"))
    agg = agg.withColumns({c: _day_text(c) for c in ("first_seen", "last_seen")})
    return join_lookup(agg, "servicename", modules, out="module").select(
        "servicename", "first_seen", "last_seen", "days", "calls", "as_entry", "module")


def jvm_hourly_load(traces: DataFrame) -> DataFrame:
    """Per server instance, day and hour: transactions, busy time and spans."""
    t = accepted(traces, timing=True)
    return (t.select(h("jvmID").alias("jvmid"), h("processDate").alias("processdate"),
                     hour_of(h("processTime")).alias("hour"), F.expr(TRACE_TIME).alias("busy"),
                     F.size("sp").alias("n"))
            .groupBy("jvmid", "processdate", "hour")
            .agg(F.count(F.lit(1)).alias("traces"), F.try_sum("busy").alias("busy_ms"),
                 F.sum("n").cast("long").alias("spans")))


def trace_store(lines: DataFrame) -> DataFrame:
    """Rows a trace store keyed by transaction id is merged from (one per usable line)."""
    return (lines.where((F.col("reject_reason").isNull() | (F.col("reject_reason") != "malformed_json"))
                        & F.col("transactionid").isNotNull())
            .select("transactionid", "file_path", "line_no", "received_at", "reject_reason",
                    F.lit(1).cast("long").alias("versions")))


def merge_trace_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a store: the latest delivery of an id replaces the stored row.

    Later ``received_at`` wins; among equal times the larger (file_path,
    line_no).  ``versions`` adds up.  The merge is associative and
    commutative, so the store does not depend on how lines were batched, and
    every id appears once after each merge.
    """
    both = store.unionByName(batch)
    win = F.max(F.struct("received_at", "file_path", "line_no", "reject_reason")).alias("w")
    return (both.groupBy("transactionid").agg(win, F.sum("versions").alias("versions"))
            .select("transactionid", "w.file_path", "w.line_no", "w.received_at",
                    "w.reject_reason", "versions"))


def failing_call_paths(call_tree_spans: DataFrame) -> DataFrame:
    """Per day, the caller chains of calls that returned a non-zero code.

    Takes one row per called span (``analyses.call_tree_spans``).  For each
    day, service and caller path with at least one failed call: calls, failed
    calls and their share, which shows through which chain failures arrive.
    """
    failed = F.col("rc").isNotNull() & (F.col("rc") != 0)
    # Only failed calls carry their path; the others are counted by its code.
    text = [F.when(failed, F.col(c)).alias(c) for c in ("servicename", "path")]
    counts = call_tree_spans.select(
        "processdate", *chain_code("processdate", "servicename", "path"), *text, failed.cast("long").alias("failed")).groupBy(
        "processdate", *CHAIN, "servicename", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("failed"))
    chain = Window.partitionBy(*CHAIN)
    return (counts.withColumn("calls", F.sum("n").over(chain)).where(F.col("failed") > 0)
            .select("processdate", "servicename", "path", "calls", "failed",
                    (F.col("failed") / F.col("calls")).cast("double").alias("failure_share")))


def query_table_lineage(traces: DataFrame) -> DataFrame:
    """Which entry points reach which database tables, through which service.

    Over executed queries of valid traces: one row per entry-point type and
    name, calling service and table, with the executions touching the table
    and the transactions (lines) doing so.  A table named twice in one query
    counts once.
    """
    uses = F.expr(
        "sort_array(flatten(transform(sp, x -> flatten(transform("
        "filter(coalesce(x.queries, array()), q -> coalesce(q.isExecuted, false)), "
        "q -> transform(array_distinct(" + _TABLES.format(t="q.tables") + "), "
        "n -> named_struct('servicename', x.name, 'tablename', n)))))))")
    # Sorted inside its trace, a use is the first of its kind if the one before it differs.
    marked = F.transform(F.array(uses), lambda u: F.transform(u, lambda x, i: F.struct(
        x["servicename"].alias("servicename"), x["tablename"].alias("tablename"),
        F.when((i > 0) & F.get(u, i - 1).eqNullSafe(x), 0).otherwise(1).alias("first"))))
    rows = accepted(traces, timing=True).select(
        entry_type().alias("type"), entry_name().alias("entrypointname"), F.inline(F.get(marked, F.lit(0))))
    return rows.groupBy("type", "entrypointname", "servicename", "tablename").agg(
        F.count(F.lit(1)).alias("executions"), F.sum("first").alias("traces"))


def slow_call_paths(traces: DataFrame) -> DataFrame:
    """Per day, the caller chains ranked by the 95th percentile of their call time.

    Takes traces with their context (``with_context``).  The percentile is exact: the
    least time that at least 95% of the times don't exceed.  Calls are counted by chain
    and time first, so a chain of very many calls costs a row for each different time,
    and ranks come from counts of chains per time.  Paths are written last, for one
    row per chain.
    """
    context = ["processdate", "entrypointname", "channelExecTrxName"]
    distinct = distinct_trees(traces, context, times=True)
    spans = caller_levels(distinct, ["processdate", *TREE, "traces"], as_text=True, times=True, codes=False)
    chain = ["processdate", *CHAIN]
    times = spans.select("processdate", *chain_code("processdate", "servicename", "path"), *TREE, "traces", "span_order",
                         F.length("path").alias("chars"), F.inline(F.array(
                             F.struct(F.lit(False).alias("own"), F.col("inclusive").alias("ms")),
                             F.struct(F.lit(True).alias("own"), F.col("selftime").alias("ms")))))
    counted = times.groupBy(*chain, "own", "ms").agg(F.sum("traces").alias("n"), *any_tree())
    w = Window.partitionBy(*chain, "own")
    upto = F.sum("n").over(w.orderBy("ms"))
    placed = counted.withColumn("reached", 20 * upto >= 19 * F.sum("n").over(w))
    of = lambda own: F.min(F.when(F.col("reached") & (F.col("own") == own), F.col("ms")))
    per = placed.groupBy(*chain).agg(
        F.sum(F.when(~F.col("own"), F.col("n"))).alias("calls"), of(False).alias("p95"), of(True).alias("p95_selftime"),
        *any_tree())
    slower = Window.partitionBy("processdate").orderBy(F.desc("p95")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per.groupBy("processdate", "p95").agg(F.count(F.lit(1)).alias("n")).select(
        "processdate", "p95", (1 + F.coalesce(F.sum("n").over(slower), F.lit(0))).alias("rank"))
    values = ["rank", "calls", "p95", "p95_selftime"]
    ranked = with_picks(distinct, per.join(ranks, ["processdate", "p95"]), values)
    return picked_texts(ranked, ["processdate"], values).select(
        "processdate", "rank", F.col("spanname").alias("servicename"), "path", "calls", "p95", "p95_selftime")


def channel_transaction_mix(traces: DataFrame) -> DataFrame:
    """Per channel and day, the share of each entry point in the channel's transactions."""
    t = _day_channel(accepted(traces))
    counts = t.groupBy("processdate", "channelcode", entry_type().alias("type"),
                       entry_name().alias("entrypointname")).agg(F.count(F.lit(1)).alias("traces"))
    return (counts.withColumn("channel_traces", F.sum("traces").over(Window.partitionBy("processdate", "channelcode")))
            .withColumn("share", F.col("traces") / F.col("channel_traces")))
