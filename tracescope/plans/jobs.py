"""Whole jobs: scan a period once, analyse, and deliver to tables and search indexes.

``run_analyses`` is the production entry point.  It reads one platform and
period of raw lines, keeps the channels asked for, parses and validates each
line once, persists the parsed traces for the analyses that share them, and
writes every enabled sink.  Rejected lines go to a quarantine folder with
their reason and text instead of vanishing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.functions.text import run_stamp, safe_name
from tracescope.operators.filters import filter_channel
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A
from tracescope.plans import documents as D
from tracescope.plans.reports import merge_trace_store
from tracescope.session import cut_lineage
from tracescope.sinks.search_index import document_ids, write_bulk
from tracescope.sinks.tables import PARTITION, path_exists, read_table, write_table
from tracescope.sources.schema import TRACE_LINES
from tracescope.sources.trace_lines import ALL, is_month_period, resolve_period, select_period, spread

ANALYSES = ("calltrees", "dependencytrees", "trxdetails", "servicedetails")


def run_folder(spark: SparkSession, name: str, run_time: int | None = None) -> str:
    """A fresh folder for one run's outputs under the session's warehouse (shared storage)."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    stamp = run_stamp(run_time if run_time is not None else time.time() * 1000)
    return os.path.join(base, "tracescope_runs",
                        f"{safe_name(name)}-{stamp}-{uuid.uuid4().hex[:8]}")


PATHS = ("calltrees", "dependencytrees")

#: Characters of path text that one task writes, so that it can order its rows in memory.
TASK_TEXT = 64 * 2**20


@contextmanager
def kept_rows(traces: DataFrame, name: str, run_time: int, platform: str, grain: str = "day",
              date_override=None) -> Iterator[DataFrame]:
    """``analysis_rows`` for several uses.  Of paths only the counts are kept; their texts are written anew each time."""
    kept = placed = (A.chain_counts(traces, name, grain, date_override) if name in PATHS
                     else analysis_rows(traces, name, run_time, platform, grain, date_override)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if name in PATHS:
            text = kept.agg(F.sum("chars")).first()[0] or 0
            tasks = max(text // TASK_TEXT + 1, min(traces.sparkSession.sparkContext.defaultParallelism, text // 2**20 + 1))
            # Neighbouring dates go to one task, which then writes to few partitions, and like paths compress together.
            placed = kept.repartitionByRange(tasks, PARTITION, "channelcode", "entrypointname", *A.TREE).persist(StorageLevel.MEMORY_AND_DISK)
            yield A.chain_rows(placed, name, run_time, platform, with_levels=True)
        else:
            yield kept
    finally:
        placed.unpersist()
        kept.unpersist()


def analysis_rows(traces: DataFrame, name: str, run_time: int, platform: str,
                  grain: str = "day", date_override=None) -> DataFrame:
    """The table rows of one analysis (documents need the ``levels`` column kept)."""
    if name == "calltrees":
        return A.call_trees(traces, run_time, platform, grain, date_override, with_levels=True)
    if name == "dependencytrees":
        return A.dependency_trees(traces, run_time, platform, grain, date_override, with_levels=True)
    if name == "trxdetails":
        return A.transaction_details(traces, run_time, platform, grain, date_override)
    if name == "servicedetails":
        return A.service_details(traces, run_time, platform, grain, date_override)
    raise ValueError(name)


MEASURES = ("executiontime", "count", "totalduration", "callcount")


def documents(rows: DataFrame, name: str, run_time: int, consolidated: bool = False,
              arrival: str | None = None) -> DataFrame:
    """Search documents of one analysis, each with its index and an id hashed from the row's whole key.

    ``arrival`` is part of the key: traces that arrive later add documents to
    those of their day instead of replacing them.
    """
    rows = document_ids(rows.withColumn("arrival", F.lit(arrival)), [
        "arrival", *[c for c in table_rows(rows, name).columns if c not in MEASURES]])
    maker = {"calltrees": D.call_tree_documents, "dependencytrees": D.dependency_documents,
             "trxdetails": D.transaction_documents, "servicedetails": D.service_documents}[name]
    suffix = "_monthly" if consolidated else ("_h" if name == "servicedetails" else "")
    return maker(rows, run_time).withColumn(
        "index_name", D.index_name(name, F.regexp_replace(F.col("processdate"), "-", ""), suffix))


def table_rows(rows: DataFrame, name: str) -> DataFrame:
    cols = {"calltrees": A.TREE_COLUMNS, "dependencytrees": A.TREE_COLUMNS,
            "trxdetails": A.TRX_COLUMNS, "servicedetails": A.SERVICE_COLUMNS}[name]
    return rows.select(*cols)


def quarantine(traces: DataFrame, path: str, mode: str = "append") -> None:
    """Keep rejected lines with their reason and original text."""
    (traces.where(F.col("reject_reason").isNotNull())
     .select("file_path", "line_no", "reject_reason", "value")
     .write.mode("append" if mode == "append" else "overwrite").parquet(path))


def run_analyses(lines: DataFrame, out_root: str, run_time: int | None = None,
                 platform: str = "*", period: str = "yesterday", as_of=None,
                 channel_pattern: str | None = None, channel_code: str | None = None,
                 analyses=ANALYSES, to_tables: bool = True, to_indexes: bool = True,
                 table_mode: str = "append", date_override=None, grain: str | None = None,
                 schema: str | None = None) -> dict[str, str]:
    """Scan one period once and deliver the chosen analyses to tables and/or indexes.

    ``grain`` is ``day`` or ``month``; by default a month period consolidates.
    At month grain dates move to the first of the month and documents go to
    ``_monthly`` indexes.  Tables are folders under ``out_root`` or, with
    ``schema``, tables of that catalog schema.  Returns what was written where.

    Every output is partitioned by ``arrival``, the platform and period that
    was read.  A trace may arrive days after its date, so a date's totals are
    the sums over all arrivals.  With ``table_mode="replace"`` a rerun replaces
    what an earlier run of the same platform and period wrote, and nothing else.
    Lines are quarantined before channels are chosen: a damaged line has none.
    """
    run_time = int(run_time if run_time is not None else time.time() * 1000)
    grain = grain or ("month" if is_month_period(period) else "day")
    lines = select_period(lines, platform, period, as_of)
    arrival = safe_name("-".join(filter(None, ("all" if platform in ALL else platform, *resolve_period(period, as_of)))))
    # The text of a line is needed again only for its quarantine.
    traces = parse_traces(spread(lines)).withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    written = {}
    traces = traces.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written["quarantine"] = os.path.join(out_root, "quarantine")
        quarantine(traces, os.path.join(written["quarantine"], f"arrival={arrival}"), table_mode)
        chosen = filter_channel(traces, channel_pattern, channel_code)
        for name in analyses:
            usable = chosen.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == "missing_timing"))
            with kept_rows(usable, name, run_time, platform, grain, date_override) as rows:
                if to_tables:
                    p = f"{schema}.{name}" if schema else os.path.join(out_root, "tables", name)
                    write_table(table_rows(rows, name).withColumn("arrival", F.lit(arrival)), mode=table_mode,
                                partitions=("arrival", PARTITION), **{"table" if schema else "path": p})
                    written[f"table:{name}"] = p
                if to_indexes:
                    p = os.path.join(out_root, "indexes")
                    write_bulk(documents(rows, name, run_time, grain == "month", arrival),
                               os.path.join(p, f"arrival={arrival}"), mode=table_mode)
                    written[f"index:{name}"] = p
    finally:
        traces.unpersist()
    return written


STORE_PARTITION = "folder_day"


def store_traces(traces: DataFrame, path: str, mode: str = "replace") -> None:
    """Keep parsed, validated traces as nested Parquet, partitioned by arrival folder day.

    Parsing the raw JSON dominates every report; a store written once per
    arrival day lets every later report read typed columns instead (Parquet
    prunes nested fields a report does not use).  Line texts are kept only
    for rejected lines (to quarantine and inspect them); all lines keep the
    SHA-256 digest of their text.  ``replace`` rewrites just the arrival days
    being stored, so reloading a day never duplicates it.
    """
    out = traces.select(
        "file_path", "line_no", "received_at", "transactionid", "json_ok", "reject_reason",
        "header", "sp", F.sha2(F.col("value"), 256).alias("digest"),
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        F.split(F.col("file_path"), "/").getItem(1).alias(STORE_PARTITION))
    w = out.write.format("parquet").partitionBy(STORE_PARTITION)
    if mode == "replace":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode("append")
    w.save(path)


#: Characters of a transaction id that name its day.
ID_DAY = 6


def upsert_traces(rows: DataFrame, path: str) -> None:
    """Merge a batch of ``reports.trace_store`` rows into the latest-delivery store under ``path``.

    The store is partitioned by the day that a transaction id begins with, so a
    batch reads and rewrites only the days of its own ids.  Every id is there
    once after each batch, and the order of batches doesn't matter.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("id_day", F.left("transactionid", F.lit(ID_DAY)))
    if path_exists(spark, path):
        store = spark.read.schema(rows.schema).parquet(path)
        rows = store.join(rows.select("id_day").distinct(), "id_day", "left_semi").unionByName(rows)
    # The merged rows are complete in the checkpoint folder before any partition is replaced.
    merged = cut_lineage(merge_trace_store(rows.limit(0), rows).withColumn(
        "id_day", F.left("transactionid", F.lit(ID_DAY))))
    (merged.repartition("id_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("id_day").parquet(path))


def read_trace_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored traces with the columns of ``parse_traces`` (texts only for rejected lines)."""
    return spark.read.format("parquet").load(path).drop(STORE_PARTITION)


def table_of(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Rows of an analysis table that ``run_analyses`` wrote, by the folder or table name it returned."""
    if os.sep not in target:
        return spark.table(target)
    empty = spark.createDataFrame([], TRACE_LINES)
    rows = table_rows(analysis_rows(parse_traces(empty), name, 0, "*"), name)
    return read_table(spark, target, rows.schema)


def index_ids(spark: SparkSession, path: str) -> DataFrame:
    """Index and id of every document under a folder of bulk files, as their action lines name them."""
    action = F.from_json("value", "index struct<_index: string, _id: string>")
    return (spark.read.option("recursiveFileLookup", "true").text(path).where(F.col("value").startswith('{"index":'))
            .select(action["index"]["_index"].alias("index_name"), action["index"]["_id"].alias("id")))


def delivered(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """What a run delivered, read back from its outputs: rows per table and documents per index."""
    parts = [spark.createDataFrame([], "sink string, target string, rows long")]
    for key, target in written.items():
        kind, _, name = key.partition(":")
        if kind == "table":
            parts.append(table_of(spark, target, name).groupBy().count().select(
                F.lit("table").alias("sink"), F.lit(name).alias("target"), F.col("count").alias("rows")))
    for path in {p for k, p in written.items() if k.startswith("index:")}:
        parts.append(index_ids(spark, path).groupBy("index_name").count().select(
            F.lit("index").alias("sink"), F.col("index_name").alias("target"), F.col("count").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def delivered_days(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Rows, calls and total duration of each delivered table and date; path counts have no duration."""
    parts = [spark.createDataFrame([], "table_name string, processdate string, row_count long, calls long, totalduration long")]
    for key, target in written.items():
        kind, _, name = key.partition(":")
        if kind == "table":
            timed = name in ("trxdetails", "servicedetails")
            parts.append(table_of(spark, target, name).groupBy("processdate").agg(
                F.count(F.lit(1)).alias("row_count"), F.sum("callcount" if timed else "count").alias("calls"),
                (F.try_sum("totalduration") if timed else F.lit(None).cast("long")).alias("totalduration")).select(
                F.lit(name).alias("table_name"), F.col("processdate").cast("string").alias("processdate"),
                "row_count", "calls", "totalduration"))
    return reduce(DataFrame.unionByName, parts)


def delivered_months(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """``delivered_days`` of a monthly run, with each month's index and the distinct documents it received."""
    months = delivered_days(spark, written).withColumn("index_name", F.concat(
        "table_name", D.index_name("", F.col("processdate"), "_monthly")))
    paths = {p for k, p in written.items() if k.startswith("index:")}
    ids = reduce(DataFrame.unionByName, [index_ids(spark, p) for p in paths]).select("index_name", F.unhex("id"))
    held = ids.distinct().groupBy("index_name").agg(
        F.count(F.lit(1)).alias("documents"))
    return months.join(held, "index_name", "left").select(
        "table_name", "processdate", "index_name", "row_count", F.coalesce("documents", F.lit(0)).alias("documents"),
        "calls", "totalduration")


def export_indexes(traces: DataFrame, path: str, run_time: int, platform: str = "*") -> None:
    """Write the documents of all four daily analyses, one bulk folder per monthly index."""
    traces = traces.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in ANALYSES:
            with kept_rows(traces, name, run_time, platform) as rows:
                write_bulk(documents(rows, name, run_time), path)
    finally:
        traces.unpersist()


def index_counts(spark: SparkSession, path: str) -> DataFrame:
    """Documents per index in a bulk folder."""
    return index_ids(spark, path).groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"))


def rerun_service_details(lines: DataFrame, path: str, run_time: int, platform: str = "*",
                          runs: int = 2) -> None:
    """Run service details into ``path`` ``runs`` times, replacing the partitions each run writes."""
    for i in range(runs):
        rows = A.service_details(parse_traces(spread(lines)), run_time, platform)
        write_table(rows, path=path, mode="append" if i == 0 else "replace")
