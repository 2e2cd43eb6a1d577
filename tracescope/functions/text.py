"""Small text helpers for names built from job arguments and run times."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARDS = ("*", ".*")


def safe_name(value: str) -> str:
    """A folder- and index-safe form of an argument: wildcards become ``all``,
    anything but ASCII letters, digits, ``-`` and ``_`` becomes ``-``."""
    if value in WILDCARDS:
        return "all"
    return re.sub(r"[^A-Za-z0-9_-]", "-", value)


def safe_name_col(c: Column) -> Column:
    return F.when(c.isin(*WILDCARDS), F.lit("all")).otherwise(F.regexp_replace(c, "[^A-Za-z0-9_-]", "-"))


def run_stamp(run_time_ms: int) -> str:
    """A run's time as ``yyyyMMddHHmmss`` in UTC, for naming its outputs."""
    t = dt.datetime.fromtimestamp(int(run_time_ms) / 1000, tz=dt.timezone.utc)
    return t.strftime("%Y%m%d%H%M%S")
