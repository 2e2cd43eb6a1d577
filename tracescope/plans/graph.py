"""Service dependency graph reports: who calls whom, what depends on what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.functions.header import entry_name, entry_type, h
from tracescope.operators.validate import accepted
from tracescope.session import cut_lineage


def call_edges(traces: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per span called by another span: caller and callee names and the call's time."""
    keep = ["file_path", "line_no"] + (keep or [])
    return traces.select(*keep, F.inline(F.expr(
        "transform(filter(sp, x -> x.parent >= 2), x -> named_struct("
        "'caller', get(sp, x.parent - 2).name, 'callee', x.name, 'd', x.incl))")))


def service_call_graph(traces: DataFrame) -> DataFrame:
    """Per day, caller and callee: calls, total callee time and traces holding the edge."""
    t = accepted(traces, timing=True).withColumn("processdate", h("processDate"))
    # Sorted inside its trace, an edge is the first of its kind if the one before it differs.
    edges = F.expr("sort_array(transform(filter(sp, x -> x.parent >= 2), x -> named_struct("
                   "'caller', get(sp, x.parent - 2).name, 'callee', x.name, 'd', x.incl)))")
    marked = F.transform(F.array(edges), lambda e: F.transform(e, lambda x, i: F.struct(
        x["caller"].alias("caller"), x["callee"].alias("callee"), x["d"].alias("d"),
        F.when((i > 0) & (F.get(e, i - 1)["caller"] == x["caller"]) & (F.get(e, i - 1)["callee"] == x["callee"]), 0)
        .otherwise(1).alias("first"))))
    return t.select("processdate", F.inline(F.get(marked, F.lit(0)))).groupBy("processdate", "caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.try_sum("d").alias("totalduration"), F.sum("first").alias("traces"))


def transitive_dependencies(traces: DataFrame) -> DataFrame:
    """For every entry service, each service reachable along call edges, with the fewest hops.

    Breadth-first search as repeated joins: round k joins the services first
    reached at k hops with the distinct edge list and keeps only pairs not
    seen before, so the search ends on cycles.  The edge list holds distinct
    service pairs, which grows with the service catalogue, not with traffic;
    what each round adds is checkpointed to cut the lineage.
    """
    t = accepted(traces, timing=True)
    # Edges and entry services come from one pass over the traces, reduced to
    # distinct pairs and checkpointed: later rounds never touch the traces again.
    parts = cut_lineage(t.select(F.inline(F.expr(
        "concat(transform(filter(sp, x -> x.parent >= 2), x -> named_struct("
        "'caller', get(sp, x.parent - 2).name, 'callee', x.name)), "
        "transform(slice(sp, 1, 1), x -> named_struct('caller', cast(null as string), 'callee', x.name)))"
    ))).distinct())
    edges = parts.where(F.col("caller").isNotNull())
    entries = parts.where(F.col("caller").isNull()).select(F.col("callee").alias("entryservicename"))
    frontier = (entries.join(edges, entries["entryservicename"] == edges["caller"])
                .select("entryservicename", F.col("callee").alias("servicename")).distinct()
                .withColumn("hops", F.lit(1)))
    frontier = cut_lineage(frontier)
    reach = frontier
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = (frontier.join(edges, frontier["servicename"] == edges["caller"])
                .select("entryservicename", F.col("callee").alias("servicename")).distinct())
        new = step.join(reach, ["entryservicename", "servicename"], "left_anti").withColumn(
            "hops", F.lit(hops))
        frontier = cut_lineage(new)
        reach = reach.unionByName(frontier)
    return reach.select("entryservicename", "servicename", F.col("hops").cast("int"))


def service_blast_radius(traces: DataFrame) -> DataFrame:
    """Per service: distinct entry points, entry services, transactions and channels depending on it."""
    t = accepted(traces)
    per_trace = t.select(
        F.explode(F.array_distinct(F.expr("transform(sp, x -> x.name)"))).alias("servicename"),
        F.struct(entry_type().alias("t"), entry_name().alias("n")).alias("ep"),
        F.get(F.col("sp"), 0).getField("name").alias("es"),
        h("entranceChannelCode").alias("ch"))
    return per_trace.groupBy("servicename").agg(
        F.countDistinct("ep").alias("entrypoints"), F.countDistinct("es").alias("entryservices"),
        F.count(F.lit(1)).alias("traces"), F.countDistinct("ch").alias("channels"))


def new_call_paths(call_tree_rows: DataFrame, day: str, lookback_days: int = 7) -> DataFrame:
    """Caller chains seen on ``day`` that did not occur in the ``lookback_days`` before it.

    One aggregation over the call-tree rows of the whole window marks, per
    chain, that day's count and whether any earlier row exists; no join.
    """
    import datetime as dt
    d = dt.datetime.strptime(day, "%Y%m%d").date()
    lo = (d - dt.timedelta(days=lookback_days)).strftime("%Y%m%d")
    hi = (d - dt.timedelta(days=1)).strftime("%Y%m%d")
    keys = ["channelcode", "entrypointname", "type", "servicename", "path"]
    pd = F.col("processdate")
    window = call_tree_rows.where((pd >= lo) & (pd <= day))
    marked = window.groupBy(*keys).agg(
        F.sum(F.when(pd == day, F.col("count"))).alias("count"),
        F.max(((pd >= lo) & (pd <= hi)).cast("int")).alias("seen_before"))
    return (marked.where(F.col("count").isNotNull() & (F.col("seen_before") == 0))
            .select(*keys, "count", F.lit(day).alias("first_seen")))
