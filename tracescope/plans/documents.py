"""Search documents for dashboards, built from the analyses' rows.

Documents carry ISO timestamps (``yyyy-MM-dd'T'HH:mm:ssZ`` in UTC, written
from the text fields so the session time zone cannot shift them), a
``level`` map of the path's names (``{"1": first, "2": second, ...}``) and an
``entrypoint`` map describing the entry point.  Map entries whose value would
be NULL are left out.  Aggregated totals of exactly 0 are shown as 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracescope.functions.header import item_type_name

CALL_TREE_DOC = ["executiontime", "platform", "channelcode", "processdate", "entrypointname",
                 "entrypoint", "itemname", "itemtype", "level", "count"]
DEPENDENCY_DOC = ["executiontime", "platform", "channelcode", "processdate", "entrypointname",
                  "entrypoint", "servicename", "level", "count"]
TRANSACTION_DOC = ["executiontime", "platform", "channelcode", "processdate", "entrypointname",
                   "entrypoint", "entryservicename", "name", "totalduration", "callcount"]
SERVICE_DOC = ["executiontime", "platform", "channelcode", "processdate", "servicename", "name",
               "itemtype", "totalduration", "callcount", "processtime"]


def iso_run_time(run_time_ms: int) -> str:
    t = dt.datetime.fromtimestamp(int(run_time_ms) / 1000, tz=dt.timezone.utc)
    return t.strftime("%Y-%m-%dT%H:%M:%S+0000")


def iso_day(date_text: Column, hhmmss: Column | None = None) -> Column:
    """``yyyyMMdd`` (and ``HHmmss``) as ``yyyy-MM-dd'T'HH:mm:ss+0000``."""
    t = hhmmss if hhmmss is not None else F.lit("000000")
    return F.concat(F.substring(date_text, 1, 4), F.lit("-"), F.substring(date_text, 5, 2), F.lit("-"),
                    F.substring(date_text, 7, 2), F.lit("T"), F.substring(t, 1, 2), F.lit(":"),
                    F.substring(t, 3, 2), F.lit(":"), F.substring(t, 5, 2), F.lit("+0000"))


def level_map(levels: Column) -> Column:
    """Path names as a map from their 1-based position (as text) to the name."""
    return F.map_from_entries(F.transform(
        levels, lambda x, i: F.struct((i + 1).cast("string").alias("k"), x.alias("v"))))


def entrypoint_map() -> Column:
    """Entry-point description from ``type``, ``entrypointname`` and the two qualifiers."""
    t = F.col("type")
    name = F.col("entrypointname")
    entries = F.array(
        F.struct(F.lit("type").alias("k"), item_type_name(t).alias("v")),
        F.struct(F.lit("screenCode").alias("k"), F.when(t == 0, name).alias("v")),
        F.struct(F.lit("batchName").alias("k"), F.when(t == 1, name).alias("v")),
        F.struct(F.lit("queueName").alias("k"), F.when(t == 9, name).alias("v")),
        F.struct(F.lit("channelTrxName").alias("k"), F.when(t == 2, name).alias("v")),
        F.struct(F.lit("channelHostProcessCode").alias("k"),
                 F.when(t == 2, F.col("channelHostProcessCode")).alias("v")),
        F.struct(F.lit("channelExecutingTrxName").alias("k"),
                 F.when(t == 2, F.col("channelExecTrxName")).alias("v")),
    )
    return F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))


def floor_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(1).cast("long")).otherwise(c)


def _common(rows: DataFrame, run_time: int) -> list[Column]:
    ids = ["doc_id"] if "doc_id" in rows.columns else []
    return ids + [F.lit(iso_run_time(run_time)).alias("executiontime"), "platform", "channelcode"]


def call_tree_documents(rows: DataFrame, run_time: int) -> DataFrame:
    """From call-tree rows computed ``with_levels``."""
    return rows.select(*_common(rows, run_time), iso_day(F.col("processdate")).alias("processdate"),
                       "entrypointname", entrypoint_map().alias("entrypoint"),
                       F.col("servicename").alias("itemname"), F.lit("SERVICE").alias("itemtype"),
                       level_map(F.col("levels")).alias("level"), "count")


def dependency_documents(rows: DataFrame, run_time: int) -> DataFrame:
    """From dependency-tree rows computed ``with_levels``."""
    return rows.select(*_common(rows, run_time), iso_day(F.col("processdate")).alias("processdate"),
                       "entrypointname", entrypoint_map().alias("entrypoint"), "servicename",
                       level_map(F.col("levels")).alias("level"), "count")


def transaction_documents(rows: DataFrame, run_time: int) -> DataFrame:
    return rows.select(*_common(rows, run_time), iso_day(F.col("processdate")).alias("processdate"),
                       "entrypointname", entrypoint_map().alias("entrypoint"), "entryservicename",
                       "name", floor_zero(F.col("totalduration")).alias("totalduration"), "callcount")


def service_documents(rows: DataFrame, run_time: int) -> DataFrame:
    hhmmss = F.lpad(F.coalesce(F.col("processtime"), F.lit(0)).cast("string"), 6, "0")
    return rows.select(*_common(rows, run_time),
                       iso_day(F.col("processdate"), hhmmss).alias("processdate"),
                       "servicename", "name", item_type_name(F.col("type")).alias("itemtype"),
                       floor_zero(F.col("totalduration")).alias("totalduration"), "callcount",
                       "processtime")


def index_month(date_text: Column) -> Column:
    """Two-digit year and month of a ``yyyyMMdd`` date (``20240317`` gives ``2403``)."""
    return F.substring(date_text, 3, 4)


def index_name(base: str, date_text: Column, suffix: str = "") -> Column:
    """Index of a document: ``<base>_<yyMM><suffix>`` from the row's own date."""
    return F.concat(F.lit(base + "_"), index_month(date_text), F.lit(suffix))
