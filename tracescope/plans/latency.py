"""What makes an entry point's slowest transactions slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracescope.operators.filters import successful
from tracescope.operators.traces import with_context
from tracescope.operators.validate import accepted, materialize
from tracescope.plans.analyses import SELF_TIME_PARTS
from tracescope.session import cut_lineage

_DURATION = "aggregate(filter(sp, x -> x.parent <= 1), 0L, (total, x) -> try_add(total, x.incl))"
ENTRY = ["type", "entrypointname"]


def tail_latency(traces: DataFrame, normal: int = 90) -> DataFrame:
    """Per entry point and service, its own time in slow and in normal transactions.

    A transaction is slow if it takes longer than the least duration that
    ``normal`` percent of its entry point's transactions don't exceed.
    ``excess_ms`` is the service's mean own time in slow ones minus that in normal
    ones; over all services it adds up to the difference of the mean durations.
    Entry points without slow transactions give no rows.
    """
    ctx = with_context(successful(accepted(traces, timing=True))).where(F.size("sp") > 0)
    timed = materialize(ctx, [*ENTRY, "sp"], {"duration": F.expr(_DURATION)})
    # A part without a name stands for the transaction itself, so one pass gives both.
    parts = timed.select(*ENTRY, "duration", F.inline(F.expr(
        "concat(array(named_struct('name', cast(null as string), 'd', 0L, 'c', 1L)), " + SELF_TIME_PARTS + ")")))
    # What follows sees a row for each duration in milliseconds instead of one for each transaction.
    spent = cut_lineage(parts.groupBy(*ENTRY, "duration", "name").agg(
        F.try_sum("d").alias("selftime"), F.sum("c").alias("n")))

    rising = Window.partitionBy(*ENTRY).orderBy("duration")
    counted = spent.where("name is null").select(
        *ENTRY, "duration", F.sum("n").over(rising).alias("within"),
        F.sum("n").over(Window.partitionBy(*ENTRY)).alias("traces"))
    reached = 100 * F.col("within") >= normal * F.col("traces")
    cutoffs = counted.groupBy(*ENTRY).agg(
        F.min(F.when(reached, F.col("duration"))).alias("cutoff"),
        F.min(F.when(reached, F.col("within"))).alias("normal_traces"), F.max("traces").alias("traces"))
    cutoffs = cutoffs.where("traces > normal_traces").select(
        F.col("type").alias("_type"), F.col("entrypointname").alias("_name"), "cutoff",
        (F.col("traces") - F.col("normal_traces")).alias("slow_traces"), "normal_traces")

    slow = F.col("duration") > F.col("cutoff")
    by_service = (spent.where("name is not null")
                  .join(cutoffs, F.col("type").eqNullSafe(F.col("_type")) & F.col("entrypointname").eqNullSafe(F.col("_name")))
                  .groupBy(*ENTRY, F.col("name").alias("servicename"), "slow_traces", "normal_traces")
                  .agg(F.sum(F.when(slow, F.col("selftime")).otherwise(0)).alias("slow_selftime"),
                       F.sum(F.when(slow, 0).otherwise(F.col("selftime"))).alias("normal_selftime")))
    return by_service.withColumn("excess_ms", F.col("slow_selftime") / F.col("slow_traces")
                                 - F.col("normal_selftime") / F.col("normal_traces"))


def repeated_queries(traces: DataFrame) -> DataFrame:
    """Queries that a service executes at least twice within one transaction.

    ``executions``, ``max_executions`` and ``totalduration`` cover the
    transactions that repeat the query; ``traces`` all that execute it at all.
    """
    executed = ("flatten(transform(sp, x -> transform(filter(coalesce(x.queries, array()), q -> coalesce(q.isExecuted, false)), "
                "q -> named_struct('servicename', x.name, 'queryname', q.queryName, "
                "'duration', try_subtract(q.endTime, q.startTime)))))")
    key = ["servicename", "queryname"]
    rows = accepted(traces, timing=True).select("file_path", "line_no", F.inline(F.expr(executed)))
    per_trace = rows.groupBy("file_path", "line_no", *key).agg(
        F.count(F.lit(1)).alias("n"), F.try_sum("duration").alias("duration"))
    again = F.col("n") > 1
    return per_trace.groupBy(*key).agg(
        F.count(F.lit(1)).alias("traces"), F.count_if(again).alias("repeating_traces"),
        F.sum(F.when(again, F.col("n"))).alias("executions"), F.max("n").alias("max_executions"),
        F.try_sum(F.when(again, F.col("duration"))).alias("totalduration")).where("repeating_traces > 0")
