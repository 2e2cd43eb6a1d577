"""Trace-level context columns shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.functions.header import (
    entry_name, entry_type, exec_name, h, host_code, hour_bucket, month_start, report_date,
)


def with_context(traces: DataFrame, grain: str = "day", date_override=None,
                 hourly: bool = False) -> DataFrame:
    """Add the grouping context every analysis keys on.

    ``grain`` is ``day`` (the header date) or ``month`` (its first day,
    ``yyyyMM01``).  A non-zero ``date_override`` replaces every trace's date.
    With ``hourly`` a ``processtime`` column (hour times 10000) is added; it is
    0 at month grain.
    """
    date = report_date(date_override)
    if grain == "month":
        date = month_start(date)
    elif grain != "day":
        raise ValueError(f"unknown grain {grain!r}")
    cols = [
        date.alias("processdate"),
        h("entranceChannelCode").alias("channelcode"),
        entry_name().alias("entrypointname"),
        entry_type().alias("type"),
        exec_name().alias("channelExecTrxName"),
        host_code().alias("channelHostProcessCode"),
        F.get(F.col("sp"), 0).getField("name").alias("entryservicename"),
    ]
    if hourly:
        cols.append((F.lit(0) if grain == "month" else hour_bucket(h("processTime"))).alias("processtime"))
    return traces.select("*", *cols)
