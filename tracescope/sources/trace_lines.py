"""Reading raw trace lines and selecting the arrival folders of a period.

The shipper lands files under ``<platform>/<yy-MM-dd>/<HHmm>/<file>``, where
the day and time folders are those of arrival.  A line table keeps that path
in ``file_path`` next to ``line_no``, ``received_at`` and the line's text in
``value``.  Periods select by folder only; header dates play no part, so a
late trace is read with the day it arrived.

Selections are plain ``startswith`` / ``contains`` predicates on
``file_path``, which Spark pushes down into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.sources.schema import TRACE_LINES

ALL = ("*", ".*", "all", "ALL", None, "")

# Lines of CORE that arrived in March 2024 (the month before 2 April 2024), in
# plain SQL over the line table, used to test ``select_period``.
CORE_MARCH_2024_LINES_SQL = """
SELECT file_path, line_no, split_part(file_path, '/', 2) AS folder_day
FROM trace_lines
WHERE file_path LIKE 'CORE/%' AND split_part(file_path, '/', 2) BETWEEN '24-03-01' AND '24-03-31'
"""

# Lines of CORE's 10:00 folder of 5 March 2024, used to test ``select_time_slot``.
CORE_TIME_SLOT_LINES_SQL = """
SELECT file_path, line_no, received_at
FROM trace_lines
WHERE starts_with(file_path, 'CORE/24-03-05/1000/')
"""


# Inputs of so many splits are parsed where they are read.
FEW_SPLITS = 8


def read_trace_lines(spark: SparkSession, path: str) -> DataFrame:
    """A landed line table (Parquet) with columns file_path, line_no, received_at, value."""
    return spark.read.schema(TRACE_LINES).parquet(path)


def spread(lines: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the cluster has cores.

    Parsing dominates every job, and a small table stored as a few large row
    groups would leave most cores idle, so jobs spread their selected lines
    right before parsing.  Only inputs of fewer than FEW_SPLITS splits are
    shuffled, however large the cluster: about 1 GB at Spark's usual split size.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return lines.repartition(cores * 2)
    return lines


#: Bytes up to which a file is read as a whole.
WHOLE = 32 * 2**20


def read_trace_files(spark: SparkSession, pattern: str, root: str | None = None) -> DataFrame:
    """Raw JSON-lines files matched by a glob, as a line table.

    ``file_path`` is made relative to ``root`` when given; ``line_no`` orders lines
    within each file and ``received_at`` is the file's modification time.  A line
    ends at LF, CR or CRLF.

    Files of up to WHOLE bytes have plain line numbers, from 1.  Larger ones are read
    in splits by several tasks, where a line's number is the byte at which its split
    starts plus its place in the task.  Spark gives every split but a file's last one
    a task of its own, so these numbers are unique and ascending in each file too.
    """
    size, modified = F.col("_metadata.file_size"), F.col("_metadata.file_modification_time").alias("received_at")
    path = F.col("_metadata.file_path").alias("full_path")
    ends = "\r\n|\r|\n"
    whole = (spark.read.text(pattern, wholetext=True).where(size <= WHOLE)
             .select(path, modified, F.posexplode(F.split(F.regexp_replace("value", f"(?:{ends})\\z", ""), ends)).alias(
                 "line_no", "line"), (F.col("value") == "").alias("empty"))
             .where("not empty").select("full_path", "received_at", (F.col("line_no") + 1).cast("long").alias("line_no"),
                                        F.col("line").alias("value")))
    place = F.pmod(F.monotonically_increasing_id(), F.lit(2**33))
    split = (spark.read.text(pattern).where(size > WHOLE)
             .select(path, modified, (F.col("_metadata.file_block_start") + place + 1).alias("line_no"), "value"))
    path = F.col("full_path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, "^(file:)?/*" + _regex_quote(prefix.lstrip("/")), "")
    return whole.unionByName(split).select(path.alias("file_path"), "line_no", "received_at", "value")


def _regex_quote(s: str) -> str:
    import re
    return re.escape(s)


def folder_day() -> Column:
    """The day folder of a line, ``yy-MM-dd`` as written."""
    return F.split(F.col("file_path"), "/").getItem(1)


def platform_of() -> Column:
    return F.split(F.col("file_path"), "/").getItem(0)


def resolve_period(period: str | None, as_of: dt.date | str | None = None) -> tuple[str, str | None]:
    """Resolve a period to ``("day", "yy-MM-dd")``, ``("month", "yy-MM")`` or ``("all", None)``.

    ``today`` and ``yesterday`` are the ``as_of`` date and the day before,
    ``prevmonth`` the calendar month before ``as_of``; ``yyyyMMdd`` is a day
    and ``yyyyMM`` a month; ``all`` (or nothing) is everything.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    as_of = as_of or dt.date.today()
    p = (period or "all").strip()
    if p.lower() == "all":
        return "all", None
    if p == "today":
        return "day", as_of.strftime("%y-%m-%d")
    if p == "yesterday":
        return "day", (as_of - dt.timedelta(days=1)).strftime("%y-%m-%d")
    if p == "prevmonth":
        first = as_of.replace(day=1)
        prev = first - dt.timedelta(days=1)
        return "month", prev.strftime("%y-%m")
    if len(p) == 8 and p.isdigit():
        return "day", dt.datetime.strptime(p, "%Y%m%d").strftime("%y-%m-%d")
    if len(p) == 6 and p.isdigit():
        return "month", dt.datetime.strptime(p + "01", "%Y%m%d").strftime("%y-%m")
    raise ValueError(f"unknown period {period!r}")


def is_month_period(period: str | None) -> bool:
    """Whether a period selects a month, which the jobs consolidate monthly."""
    return resolve_period(period, dt.date(2000, 1, 1))[0] == "month"


def select_period(lines: DataFrame, platform: str | None = "*", period: str | None = "all",
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Lines of one platform (or all) whose arrival folder lies in the period."""
    kind, value = resolve_period(period, as_of)
    fp = F.col("file_path")
    every_platform = platform in ALL
    if kind == "all":
        return lines if every_platform else lines.where(fp.startswith(f"{platform}/"))
    tail = f"/{value}/" if kind == "day" else f"/{value}-"
    if every_platform:
        cond = fp.contains(tail) & (F.split(fp, "/").getItem(1).startswith(tail.strip("/")))
    else:
        cond = fp.startswith(f"{platform}{tail}")
    return lines.where(cond)


def select_time_slot(lines: DataFrame, platform: str, day: str, time: str) -> DataFrame:
    """Lines of one time folder of one day folder of one platform; names compare exactly."""
    return lines.where(F.col("file_path").startswith(f"{platform}/{day}/{time}/"))


def file_glob(root: str, platform: str | None = "*", period: str | None = "all",
              as_of: dt.date | str | None = None) -> str:
    """The glob of raw files for a platform and period under ``root``."""
    kind, value = resolve_period(period, as_of)
    plat = "*" if platform in ALL else platform
    day = {"all": "*", "day": value, "month": f"{value}-*"}[kind]
    return f"{root.rstrip('/')}/{plat}/{day}/*/*"
