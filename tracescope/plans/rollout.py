"""Planning a platform change: what moves together, in which order, and what to test first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.functions.header import entry_name, entry_type
from tracescope.operators.validate import accepted
from tracescope.session import cut_lineage

#: Entry points compared at once, and the services they may have together beyond the first.
OFFERS, LINKS = 200, 1_000_000


def _same(df: DataFrame, other: DataFrame, column: str, name: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is (or with ``left_anti`` isn't) among the values ``name`` of ``other``."""
    return df.join(other.select(F.col(name).alias(column)).distinct(), column, how).select(df.columns)


def circles(calls: DataFrame) -> DataFrame:
    """Services that reach each other along ``calls`` (caller, callee), as (servicename, groupname).

    ``groupname`` is the smallest name of its circle; services in no circle are left
    out.  Every service takes the smallest name that reaches it.  Those with one
    name that also reach the service so named are its circle, which is set aside
    before the search goes on.  Memory grows with the calls between different
    services, not with the pairs that reach each other.
    """
    left = cut_lineage(calls.where("caller <> callee").select("caller", "callee").distinct())
    found = [left.select(F.col("caller").alias("servicename"), F.col("caller").alias("groupname")).limit(0)]
    n = left.count()
    while n:
        # A service in a circle both calls and is called.
        inner = cut_lineage(_same(_same(left, left, "caller", "callee"), left, "callee", "caller"))
        before, n, left = n, inner.count(), inner
        if n < before:
            continue
        names = left.select(F.col("caller").alias("servicename"), F.col("caller").alias("groupname")).distinct()
        while True:
            heard = left.join(names, F.col("caller") == F.col("servicename")).select(
                F.col("callee").alias("servicename"), "groupname", F.lit(None).cast("string").alias("own"))
            heard = cut_lineage(names.withColumn("own", F.col("groupname")).unionByName(heard).groupBy("servicename").agg(
                F.min("groupname").alias("groupname"), F.min("own").alias("own")))
            names = heard.select("servicename", "groupname")
            if heard.where("groupname < own").isEmpty():
                break
        a, b = names.alias("a"), names.alias("b")
        within = cut_lineage(left.join(a, F.col("caller") == F.col("a.servicename")).join(
            b, (F.col("callee") == F.col("b.servicename")) & (F.col("a.groupname") == F.col("b.groupname")))
            .select("caller", "callee", F.col("a.groupname").alias("groupname")))
        circle = step = cut_lineage(names.where("servicename = groupname"))
        while not step.isEmpty():
            callers = within.join(step.select(F.col("servicename").alias("callee")), "callee").select(
                F.col("caller").alias("servicename"), "groupname").distinct()
            step = cut_lineage(callers.join(circle, "servicename", "left_anti"))
            circle = circle.unionByName(step)
        # Named services that nothing reaches back to stand alone, and are done with too.
        circle = cut_lineage(circle)
        found.append(circle)
        left = cut_lineage(_same(_same(left, circle, "caller", "servicename", "left_anti"),
                                 circle, "callee", "servicename", "left_anti"))
        n = left.count()
    return reduce(DataFrame.unionByName, found)


def migration_order(traces: DataFrame) -> DataFrame:
    """For every service, the group that has to move with it and the layer in which it can move.

    Services that call each other in circles are one group, named after its first
    service.  Groups of layer 0 call no service outside; every other group is one
    layer above the highest that it calls.  Traces are read once, for the distinct
    services and calls; all later steps work on these.
    """
    seen = cut_lineage(accepted(traces, timing=True).select(F.inline(F.expr(
        "array_distinct(flatten(transform(sp, x -> array("
        "named_struct('caller', cast(null as string), 'callee', x.name), "
        "named_struct('caller', if(x.parent >= 2, get(sp, x.parent - 2).name, null), 'callee', x.name)))))"))).distinct())
    calls = seen.where("caller is not null")
    groups = cut_lineage(seen.where("caller is null").select(F.col("callee").alias("servicename")).join(
        circles(calls), "servicename", "left").withColumn("groupname", F.coalesce("groupname", "servicename")))
    a, b = groups.alias("a"), groups.alias("b")
    left = cut_lineage(calls.join(a, F.col("caller") == F.col("a.servicename")).join(
        b, F.col("callee") == F.col("b.servicename")).where("a.groupname <> b.groupname").select(
        F.col("a.groupname").alias("caller"), F.col("b.groupname").alias("callee")).distinct())
    # In each step remain the calls to groups that call on themselves: a group calls in as many steps as its layer.
    steps = [left.select("caller").limit(0)]
    while not left.isEmpty():
        steps.append(left.select("caller").distinct())
        left = cut_lineage(_same(left, left, "callee", "caller"))
    layers = reduce(DataFrame.unionByName, steps).groupBy(F.col("caller").alias("groupname")).agg(
        F.count(F.lit(1)).cast("int").alias("layer"))
    sizes = groups.groupBy("groupname").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "groupname").join(layers, "groupname", "left").select(
        "servicename", "groupname", "group_size", F.coalesce("layer", F.lit(0)).alias("layer"))


def _pick(sets: dict[tuple, set], bound: tuple | None) -> list[tuple]:
    """Entry points of ``sets`` in the order of their new services, as (type, name, new services).

    Ends before an entry point that isn't surely ahead of ``bound``, the rank of the best one left out.
    """
    picks = []
    while True:
        rank = min(((-len(s), *key) for key, s in sets.items()), default=(0,))
        if rank[0] == 0 or (bound is not None and rank > bound):
            return picks
        new = set(sets[rank[1:]])
        picks.append((*rank[1:], len(new)))
        for s in sets.values():
            s -= new


def coverage_plan(traces: DataFrame) -> DataFrame:
    """Entry points in the order to test them, each adding the most services not yet run.

    Ties go to the smaller type, then to the name that comes first.  Each pass ranks
    all entry points by the services they would add.  The first OFFERS of them are
    compared closely; picks go on as long as no other entry point can be ahead,
    since what an entry point adds never grows.
    """
    spark = traces.sparkSession
    left = cut_lineage(accepted(traces).select(
        entry_type().alias("type"), entry_name().alias("entrypointname"),
        F.explode(F.expr("array_distinct(transform(sp, x -> x.name))")).alias("servicename"))
        .where("entrypointname is not null").distinct())
    key = ["type", "entrypointname"]
    picks = []
    while True:
        best = left.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), *key).limit(OFFERS + 1).collect()
        if not best:
            break
        k, links = 1, best[0]["n"]
        while k < min(len(best), OFFERS) and links + best[k]["n"] <= LINKS:
            links += best[k]["n"]
            k += 1
        bound = (-best[k]["n"], *best[k][:2]) if k < len(best) else None
        if k == 1:
            new = [tuple(best[0])]
        else:
            offers = spark.createDataFrame([tuple(r[:2]) for r in best[:k]], left.select(*key).schema)
            sets: dict[tuple, set] = {}
            for r in left.join(F.broadcast(offers), key).toLocalIterator():
                sets.setdefault((r["type"], r["entrypointname"]), set()).add(r["servicename"])
            new = _pick(sets, bound)
        picks += new
        chosen = spark.createDataFrame([p[:2] for p in new], left.select(*key).schema)
        left = cut_lineage(_same(left, left.join(F.broadcast(chosen), key), "servicename", "servicename", "left_anti"))
    total, covered, rows = sum(p[2] for p in picks), 0, []
    for step, (kind, name, n) in enumerate(picks, 1):
        covered += n
        rows.append((step, kind, name, n, covered, covered / total))
    return spark.createDataFrame(
        rows, "step int, type int, entrypointname string, new_services long, covered long, share double")
