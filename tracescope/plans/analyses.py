"""The four trace analyses and their monthly consolidation.

* call trees: through which chains of callers each service is reached;
* dependency trees: which root-to-leaf chains an entry point depends on;
* transaction details: where each kind of transaction spends its own time;
* service details: how a service's time splits into child calls, executed
  queries, POMs and its own code, per hour.

Each analysis turns every trace into rows inside the trace's own row (array
expressions), then runs one hash aggregation with a map-side partial step, so
shuffles carry only partial sums and, for the paths, each different call tree.
Grouping keys include the path or component name, which spreads a hot service or
entry point over many reducers.  Every result starts with ``executiontime`` (the run time,
epoch ms as text), ``platform`` (a label) and ``channelcode``, and ends with
``processdate``, the partition column of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracescope.functions import trees
from tracescope.operators.traces import with_context
from tracescope.operators.validate import accepted, materialize

ENTRY_KEY = ["processdate", "channelcode", "entrypointname", "type",
             "channelExecTrxName", "channelHostProcessCode"]

TREE_COLUMNS = ["executiontime", "platform", "channelcode", "entrypointname", "type",
                "servicename", "count", "path", "channelExecTrxName", "channelHostProcessCode",
                "processdate"]
TRX_COLUMNS = ["executiontime", "platform", "channelcode", "entrypointname", "type",
               "entryservicename", "name", "totalduration", "callcount", "channelExecTrxName",
               "channelHostProcessCode", "processdate"]
SERVICE_COLUMNS = ["executiontime", "platform", "channelcode", "servicename", "name", "type",
                   "totalduration", "callcount", "processtime", "processdate"]


def _stamp(df: DataFrame, run_time: int, platform: str) -> DataFrame:
    return df.withColumn("executiontime", F.lit(str(int(run_time)))).withColumn(
        "platform", F.lit(platform))


_NAMES = "transform(sp, x -> x.name)"
_PARENTS = "transform(sp, x -> x.parent)"
_TOP_LABEL = "if(get(w.a, {i}) = 1, coalesce(entrypointname, 'null'), 'root')"


#: Joins names that are to be taken apart again; never a character of any text.
BETWEEN = "\uffff"


def _chain_text(i: str, sep: str, top_down: bool = False) -> str:
    """The whole chain of the span at index ``i`` as text, from a walk ``w`` of ``trees.chain_paths``."""
    if top_down:
        return f"concat({_TOP_LABEL.format(i=i)}, '{sep}', get(w.s, {i}))"
    return f"concat_ws('{sep}', get(w.s, {i}), {_TOP_LABEL.format(i=i)}, channelExecTrxName)"


def caller_levels(ctx: DataFrame, keep: list[str], as_text: bool = False, times: bool = False,
                  sep: str = "-", codes: bool = True) -> DataFrame:
    """One row per span with a parent above 0: its name and the caller chain upward.

    ``levels`` lists the span's name, its caller's, and so on; the walk ends
    with the entry-point name (text ``null`` when unnamed) at id 1 or ``root``
    at id 0, then the channel executing-transaction name if present.  With
    ``as_text`` the chain comes as ``path`` (joined with ``sep``) instead, which
    avoids building name arrays; ``times`` adds each call's ``inclusive`` time and
    ``selftime``, ``codes`` its return code ``rc``.
    """
    if as_text:
        stats = {"cs": F.expr(trees.child_stats("sp"))} if times else {}
        walked = materialize(ctx, keep + ["sp", "entrypointname", "channelExecTrxName"],
                             {"w": F.expr(trees.chain_paths(_NAMES, _PARENTS, sep)), **stats})
        measured = "'inclusive', x.incl, 'selftime', try_subtract(x.incl, get(cs, i).c), " if times else ""
        rows = F.expr(
            "filter(transform(sp, (x, i) -> named_struct("
            "'span_order', x.order, 'parent', x.parent, 'servicename', x.name, " + ("'rc', x.rc, " if codes else "")
            + measured + f"'path', {_chain_text('i', sep)})), r -> r.parent > 0)"
        )
        return walked.select(*keep, F.inline(rows))
    walked = materialize(ctx, keep + ["sp", "entrypointname", "channelExecTrxName"],
                         {"w": F.expr(trees.upward_names(_NAMES, _PARENTS))})
    rows = F.expr(
        "filter(transform(sp, (x, i) -> named_struct("
        "'span_order', x.order, 'parent', x.parent, 'servicename', x.name, "
        "'levels', concat(get(w.s, i), array(" + _TOP_LABEL.format(i="i") + "), "
        "if(channelExecTrxName is null, array(), array(channelExecTrxName))))), "
        "r -> r.parent > 0)"
    )
    return walked.select(*keep, F.inline(rows))


def dependency_levels(ctx: DataFrame, keep: list[str], as_text: bool = False, sep: str = "-") -> DataFrame:
    """One row per leaf span with a parent above 0: the chain from the top down to it.

    Leaves are the ids no span names as parent (a hash set difference).  With
    ``as_text`` the chain comes as a joined ``path`` instead of ``levels``.
    """
    leaves = ("filter(array_except(transform(sp, x -> x.order), transform(sp, x -> x.parent)), "
              "o -> get(sp, o - 2).parent > 0)")
    if as_text:
        walked = materialize(ctx, keep + ["sp", "entrypointname"], {
            "w": F.expr(trees.chain_paths(_NAMES, _PARENTS, sep, top_down=True))})
        rows = F.expr(
            "transform(" + leaves + ", o -> named_struct('span_order', o, 'leaf', get(sp, o - 2).name, "
            f"'path', {_chain_text('o - 2', sep, top_down=True)}))")
        return walked.select(*keep, F.inline(rows))
    walked = materialize(ctx, keep + ["sp", "entrypointname"],
                         {"w": F.expr(trees.upward_names(_NAMES, _PARENTS))})
    rows = F.expr(
        "transform(" + leaves + ", o -> named_struct("
        "'span_order', o, 'leaf', get(sp, o - 2).name, "
        "'levels', concat(array(" + _TOP_LABEL.format(i="o - 2") + "), reverse(get(w.s, o - 2)))))"
    )
    return walked.select(*keep, F.inline(rows))


def call_tree_spans(traces: DataFrame, grain: str = "day", date_override=None) -> DataFrame:
    """One row per called span of a usable trace: entry key, service name and caller path."""
    ctx = with_context(accepted(traces), grain, date_override)
    return caller_levels(ctx, ENTRY_KEY, as_text=True)


# The texts of all chains of a trace grow with the square of its depth, far beyond the trace itself.  Chains
# are therefore counted by a code of 128 bits, and only a trace's names and parents cross a shuffle.  Each
# counted chain remembers one tree that has it; its text is written from there, where it is needed.
TREE = ["tree_a", "tree_b"]
CHAIN = ["chain_a", "chain_b"]


def _code(names: list[str], *parts: Column) -> list[Column]:
    """Two independent hashes of the parts, in which a missing part differs from any value."""
    told = [c for p in parts for c in (p.isNull(), p)]
    return [F.xxhash64(F.lit(i), *told).alias(n) for i, n in enumerate(names)]


def chain_code(*columns: str) -> list[Column]:
    """The code of a chain, as CHAIN, from the columns that tell it from others."""
    return _code(CHAIN, *map(F.col, columns))


def coded_trees(ctx: DataFrame, keep: list[str], times: bool = False) -> DataFrame:
    """The call tree of each trace with its context ``keep`` and its code, which equal trees share."""
    spans = "transform(sp, x -> named_struct('order', x.order, 'parent', x.parent, 'name', x.name{}))".format(
        ", 'incl', x.incl" if times else "")
    trees_ = ctx.select(*keep, F.expr(spans).alias("sp"))
    return trees_.select("*", *_code(TREE, *[F.col(c) for c in trees_.columns]))


def distinct_trees(ctx: DataFrame, keep: list[str], times: bool = False) -> DataFrame:
    """Each different call tree of ``coded_trees`` once, and the number of ``traces`` that have it."""
    return coded_trees(ctx, keep, times).groupBy(*keep, "sp", *TREE).agg(F.count(F.lit(1)).alias("traces"))


def with_picks(trees_: DataFrame, chains: DataFrame, values: list[str]) -> DataFrame:
    """The trees that ``chains`` point to by TREE and ``span_order``, each with its chains and their values as ``picks``."""
    picks = chains.groupBy(*TREE).agg(F.collect_list(F.struct("span_order", *values)).alias("picks"),
                                      F.sum("chars").alias("chars"))
    return trees_.join(picks, TREE)


def picked_texts(picked: DataFrame, keep: list[str], values: list[str], top_down: bool = False,
                 sep: str = "-") -> DataFrame:
    """One row per pick: ``keep``, the span's name as ``spanname``, the values and the chain's text as ``path``."""
    walked = materialize(picked, list(dict.fromkeys([*keep, "sp", "picks", "entrypointname", "channelExecTrxName"])), {
        "w": F.expr(trees.chain_paths(_NAMES, _PARENTS, sep, top_down))})
    fields = "".join(f"'{v}', p.{v}, " for v in values)
    return walked.select(*keep, F.inline(F.expr(
        f"transform(picks, p -> named_struct('spanname', get(sp, p.span_order - 2).name, {fields}"
        f"'path', {_chain_text('p.span_order - 2', sep, top_down)}))")))


def any_tree() -> list[Column]:
    """Aggregates that name one tree and span with the chain of a group, and the ``chars`` of its text."""
    return [F.min("tree_a").alias("tree_a"), F.min_by("tree_b", "tree_a").alias("tree_b"),
            F.min_by("span_order", "tree_a").alias("span_order"), F.max("chars").alias("chars")]


#: Which hyphens of a path belong to names (1) and which stand between them (0), as a number. Of paths that read the
#: same, the least has the first levels. Hyphens after the 63rd don't count.
_HYPHENS = (f"if(contains(path, '-'), cast(conv(left(translate(regexp_replace(path, '[^-{BETWEEN}]', ''), "
            f"'-{BETWEEN}', '10'), 63), 2, 10) as bigint), 0L)")


def chain_counts(traces: DataFrame, name: str, grain: str = "day", date_override=None) -> DataFrame:
    """Counted chains of ``calltrees`` or ``dependencytrees``, held by one row per tree; see ``chain_rows``.

    Chains that read the same when joined with ``-`` count together; the first by its levels stands for all.
    """
    down = name == "dependencytrees"
    keep = ENTRY_KEY + (["entryservicename"] if down else [])
    trees_ = coded_trees(with_context(accepted(traces), grain, date_override), keep)
    kept = [*keep, *TREE]
    spans = (dependency_levels(trees_, kept, as_text=True, sep=BETWEEN) if down
             else caller_levels(trees_, kept, as_text=True, sep=BETWEEN, codes=False))
    key = [F.col(c) for c in [*ENTRY_KEY, "entryservicename" if down else "servicename"]]
    coded = spans.select(*TREE, "span_order", F.length("path").alias("chars"), F.expr(_HYPHENS).alias("hyphens"),
                         *_code(CHAIN, *key, F.replace("path", F.lit(BETWEEN), F.lit("-"))))
    counts = coded.groupBy(*CHAIN).agg(F.count(F.lit(1)).alias("count"), F.max("chars").alias("chars"),
                                       *[F.min_by(c, "hyphens").alias(c) for c in [*TREE, "span_order"]])
    # Trees cross one shuffle, by their code: it brings equal trees together and each tree to its chains.
    once = trees_.groupBy(*TREE).agg(F.any_value(F.struct(*keep, "sp")).alias("tree")).select(*TREE, "tree.*")
    return with_picks(once, counts, ["count"])


def chain_rows(counts: DataFrame, name: str, run_time: int, platform: str = "*", with_levels: bool = False) -> DataFrame:
    """Table rows of ``chain_counts``, with the names of each path as ``levels`` if asked for."""
    down = name == "dependencytrees"
    texts = picked_texts(counts, ENTRY_KEY + (["entryservicename"] if down else []), ["count"], down, BETWEEN)
    rows = texts.select(*ENTRY_KEY, F.col("entryservicename" if down else "spanname").alias("servicename"), "count",
                        F.split("path", BETWEEN).alias("levels"), F.replace("path", F.lit(BETWEEN), F.lit("-")).alias("path"))
    return _stamp(rows, run_time, platform).select(*TREE_COLUMNS, *(["levels"] if with_levels else []))


def call_trees(traces: DataFrame, run_time: int, platform: str = "*", grain: str = "day",
               date_override=None, with_levels: bool = False) -> DataFrame:
    """Count per entry key, service and caller path the spans reached that way."""
    return chain_rows(chain_counts(traces, "calltrees", grain, date_override), "calltrees", run_time, platform, with_levels)


def dependency_trees(traces: DataFrame, run_time: int, platform: str = "*", grain: str = "day",
                     date_override=None, with_levels: bool = False) -> DataFrame:
    """Count per entry key, entry service and top-down path the leaves reached that way."""
    return chain_rows(chain_counts(traces, "dependencytrees", grain, date_override), "dependencytrees", run_time,
                      platform, with_levels)


# A span's self time is its inclusive time minus its direct children's.  Summed
# per name, that is the name's inclusive time minus the inclusive time of every
# span whose caller has that name, so each span adds +inclusive to itself and
# -inclusive to its caller: O(n) per trace, no child search.
SELF_TIME_PARTS = (
    "flatten(transform(sp, x -> filter(array("
    "named_struct('name', x.name, 'd', x.incl, 'c', 1L), "
    "named_struct('name', get(sp, x.parent - 2).name, 'd', -x.incl, 'c', 0L)), "
    "(z, k) -> k = 0 or x.parent >= 2)))"
)


def transaction_details(traces: DataFrame, run_time: int, platform: str = "*",
                        grain: str = "day", date_override=None) -> DataFrame:
    """Total self time and span count per entry key, entry service and service name.

    Successful transactions only.  The two channel qualifiers are kept only
    for channel transactions (type 2).
    """
    ok = accepted(traces, timing=True).where(F.col("header.processState") == 3)
    ctx = with_context(ok, grain, date_override)
    ctx = (ctx.withColumn("channelExecTrxName", F.when(F.col("type") == 2, F.col("channelExecTrxName")))
           .withColumn("channelHostProcessCode", F.when(F.col("type") == 2, F.col("channelHostProcessCode"))))
    keys = ENTRY_KEY + ["entryservicename"]
    parts = ctx.select(*keys, F.inline(F.expr(SELF_TIME_PARTS)))
    out = parts.groupBy(*keys, "name").agg(
        F.try_sum("d").alias("totalduration"), F.sum("c").alias("callcount"))
    return _stamp(out, run_time, platform).select(*TRX_COLUMNS)


_OP_SUM = ("aggregate(filter(coalesce(x.{lst}, array()), q -> coalesce(q.isExecuted, false)), 0L, "
           "(acc, q) -> try_add(acc, try_subtract(q.endTime, q.startTime)))")
_OP_ROWS = ("transform(filter(coalesce(x.{lst}, array()), q -> coalesce(q.isExecuted, false)), "
            "q -> named_struct('servicename', x.name, 'name', q.{name}, 'type', {type}, "
            "'d', try_subtract(q.endTime, q.startTime), 'c', 1L))")

# Components of each span: one row per executed query (4) and POM (5), the
# span's own ``code`` row (6) holding inclusive time minus its operations, and
# for a span with a caller a child row (3) on the caller plus a -inclusive
# correction of the caller's code row.
COMPONENT_PARTS = (
    "flatten(transform(sp, x -> concat("
    "array(named_struct('servicename', x.name, 'name', 'code', 'type', 6, "
    "'d', x.incl - " + _OP_SUM.format(lst="queries") + " - " + _OP_SUM.format(lst="poms") + ", 'c', 1L)), "
    "filter(array("
    "named_struct('servicename', get(sp, x.parent - 2).name, 'name', x.name, 'type', 3, 'd', x.incl, 'c', 1L), "
    "named_struct('servicename', get(sp, x.parent - 2).name, 'name', 'code', 'type', 6, 'd', -x.incl, 'c', 0L)), "
    "z -> x.parent >= 2), "
    + _OP_ROWS.format(lst="queries", name="queryName", type=4) + ", "
    + _OP_ROWS.format(lst="poms", name="pomName", type=5) + ")))"
)


def service_details(traces: DataFrame, run_time: int, platform: str = "*", grain: str = "day",
                    date_override=None) -> DataFrame:
    """Total time and count per channel, date, hour, service, component name and type.

    Successful transactions only.  Hours come from the header, never from
    span times; at month grain the hour is 0.
    """
    ok = accepted(traces, timing=True).where(F.col("header.processState") == 3)
    ctx = with_context(ok, grain, date_override, hourly=True)
    keys = ["processdate", "processtime", "channelcode"]
    parts = ctx.select(*keys, F.inline(F.expr(COMPONENT_PARTS)))
    out = parts.groupBy(*keys, "servicename", "name", "type").agg(
        F.try_sum("d").alias("totalduration"), F.sum("c").alias("callcount"))
    return _stamp(out, run_time, platform).select(*SERVICE_COLUMNS)
