"""How many calls of a service are in progress at once.

A sweep over time adds one when a call starts and takes one off when it ends.
Starts and ends are first added up for each millisecond, and the sweep runs hour
by hour: what is still in progress at the start of an hour is carried over from
the totals of the hours before.  So a service's busiest hour has 3.6 million
moments at most, however many calls it gets, and its hours are swept in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracescope.operators.validate import accepted, line_digest
from tracescope.session import cut_lineage

HOUR, DAY = 3_600_000, 86_400_000
#: The last millisecond of the year 9999.
LAST = 253_402_300_799_999

_CALLS = ("transform(filter(sp, x -> x.start between 0 and {last} and x.end >= x.start), "
          "x -> named_struct('servicename', x.name, 'start', x.start, 'end', greatest(x.end, x.start + 1)))")


def distinct_calls(traces: DataFrame) -> DataFrame:
    """Name, start and first moment after the end of every call; lines that repeat a text count once.

    Calls that end before they start, or start outside the years 1970 to 9999,
    are left out.  A call that takes no time is in progress for a millisecond.
    """
    calls = accepted(traces, timing=True).select(
        line_digest(traces).alias("line"), F.expr(_CALLS.format(last=LAST)).alias("calls"))
    return calls.dropDuplicates(["line"]).select(F.inline("calls"))


def peak_concurrency(traces: DataFrame) -> DataFrame:
    """Per service and day of start: calls, most calls in progress at a start, and when that was first.

    Calls begun on earlier days count as long as they are in progress.
    """
    moments = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more"), F.lit(1).alias("calls")),
                      F.struct(F.col("end").alias("at"), F.lit(-1).alias("more"), F.lit(0).alias("calls")))
    steps = cut_lineage(distinct_calls(traces).select("servicename", F.inline(moments))
                        .groupBy("servicename", "at").agg(F.sum("more").alias("more"), F.sum("calls").alias("calls"))
                        .withColumn("hour", F.floor(F.col("at") / HOUR)))

    earlier = Window.partitionBy("servicename").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("servicename", "hour").agg(F.sum("more").alias("more")).select(
        "servicename", "hour", F.coalesce(F.sum("more").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("servicename", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    swept = steps.join(carried, ["servicename", "hour"]).withColumn(
        "running", F.col("carried") + F.sum("more").over(so_far)).where("calls > 0")

    # One number that is largest for the highest count and, among equal ones, the earliest moment of the day.
    rank = F.col("running") * DAY + (DAY - 1 - F.col("at") % DAY)
    days = swept.groupBy("servicename", F.floor(F.col("at") / DAY).cast("int").alias("day")).agg(
        F.sum("calls").alias("calls"), F.max(rank).alias("best"))
    return days.select(
        "servicename", F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")), "yyyyMMdd").alias("day"),
        "calls", F.floor(F.col("best") / DAY).alias("peak"),
        (F.col("day").cast("long") * DAY + DAY - 1 - F.col("best") % DAY).alias("peak_time"))
