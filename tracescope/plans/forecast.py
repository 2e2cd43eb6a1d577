"""Expected transactions of the coming week, by channel and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracescope.session import cut_lineage

#: Weeks before the forecast that it learns from.
WEEKS = 8
#: Weeks of experience that the channel's general profile is worth against the counts of a single hour.
PROFILE = 2.0


def hourly_load(volume: DataFrame, first_day: str) -> DataFrame:
    """Transactions expected in each hour of the seven days from ``first_day`` (yyyyMMdd), beside those counted.

    ``volume`` has processdate, hour, channelcode and traces; hours without a row had
    none, and rows without an hour don't count.  An hour is expected to be like
    the same hour of the same weekday in the WEEKS before.  As single hours vary by
    chance, this mean is drawn towards the channel's profile: its transactions on that
    weekday, dealt by the share that the hour has on all days.  Every channel
    with a transaction before ``first_day`` has 168 rows.
    """
    start = dt.datetime.strptime(first_day, "%Y%m%d").date()
    counts = cut_lineage(volume.where("hour is not null").select(
        "channelcode", "hour", "traces", F.datediff(F.to_date("processdate", "yyyyMMdd"), F.lit(start)).alias("day")))
    recent = counts.where((F.col("day") < 0) & (F.col("day") >= -7 * WEEKS))
    days = -(recent.agg(F.min("day")).first()[0] or 0)
    hours = (counts.where("day < 0").select("channelcode").distinct()
             .select("channelcode", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("place"))
             .select("channelcode", "place", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))

    def with_sums(rows: DataFrame, name: str) -> DataFrame:
        sums = rows.groupBy("channelcode", F.pmod("day", F.lit(7)).alias("place"), "hour").agg(F.sum("traces").alias(name))
        a, b = hours.alias("a"), sums.alias("b")
        same = F.col("a.channelcode").eqNullSafe(F.col("b.channelcode"))
        for c in ("place", "hour"):
            same &= F.col(f"a.{c}") == F.col(f"b.{c}")
        return a.join(b, same, "left").select("a.*", F.coalesce(name, F.lit(0)).alias(name))

    hours = with_sums(recent, "past")
    hours = with_sums(counts.where("day between 0 and 6"), "traces")
    total = lambda *by: F.sum("past").over(Window.partitionBy("channelcode", *by))
    # Times that the weekday was seen since the history began; in less than a week of it, some never were.
    seen = F.floor((F.lit(days) + F.col("place")) / 7)
    weekday = F.when(seen > 0, total("place") / seen).otherwise(total() / max(days, 1))
    profile = F.coalesce(F.try_divide(weekday * total("hour"), total()), F.lit(0.0))
    return hours.select(
        "channelcode", F.date_format(F.date_add(F.lit(start), F.col("place")), "yyyyMMdd").alias("processdate"), "hour",
        ((F.col("past") + PROFILE * profile) / (seen + PROFILE)).alias("forecast"), "traces")
