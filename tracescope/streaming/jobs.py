"""Streaming jobs over line files as they land.

The shipper lands line files (Parquet with ``file_path``, ``line_no``,
``received_at``, ``value``) in a folder; the file source picks up new files
in arrival order and records its progress in the checkpoint.  Each micro-batch
runs the batch analysis over its own lines and files the partial totals.  The
current result is their sum, so a stream keeps no state, however long it runs.

Delivery is exactly once: every micro-batch writes into a folder named by the
batch id, overwriting it, so a batch replayed after a crash replaces its earlier
partial output instead of adding to it.  Rejected lines are filed the same way,
one folder per batch, so each appears once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracescope.functions.header import h
from tracescope.operators.validate import parse_traces
from tracescope.plans import analyses as A
from tracescope.sinks.tables import matching_paths
from tracescope.sources.schema import TRACE_LINES

MEASURES = ("count", "totalduration", "callcount")
SERVICE_KEY = ["processdate", "processtime", "channelcode", "servicename", "name", "type"]
CALL_TREE_KEY = ["processdate", "channelcode", "entrypointname", "type", "channelExecTrxName",
                 "channelHostProcessCode", "servicename", "path"]


def read_landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of lines from files landing in ``landing_dir``, oldest first."""
    r = spark.readStream.schema(TRACE_LINES)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(landing_dir)


def _file(traces: DataFrame, out: str, batch_id: int) -> None:
    """File a batch's parsed good lines under ``traces`` and its rejects under ``quarantine``."""
    part = f"batch={batch_id}"
    (traces.where(F.col("reject_reason").isNotNull())
     .select("file_path", "line_no", "reject_reason", "value")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine", part)))
    (traces.where(F.col("reject_reason").isNull())
     .select("file_path", "line_no", "received_at", "transactionid", "header", "sp")
     .write.mode("overwrite").parquet(os.path.join(out, "traces", part)))


def _start(lines: DataFrame, analysis: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
           available_now: bool, filed_dir: str | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        traces = parse_traces(batch)
        updates = os.path.join(out, "updates", f"batch={batch_id}")
        if filed_dir is None:
            analysis(traces).write.mode("overwrite").parquet(updates)
            return
        # The text of a line is needed again only for its quarantine.
        traces = traces.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))).persist()
        try:
            _file(traces, filed_dir, batch_id)
            analysis(traces).write.mode("overwrite").parquet(updates)
        finally:
            traces.unpersist()

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_service_details(lines: DataFrame, out_dir: str, checkpoint_dir: str, run_time: int,
                          platform: str = "*", available_now: bool = True,
                          filed_dir: str | None = None) -> StreamingQuery:
    """Keep the hourly service-details result current as lines arrive.

    With ``filed_dir`` each batch is also filed there as ``start_validation`` does, from the same parse.
    """
    return _start(lines, lambda t: A.service_details(t, run_time, platform), out_dir, checkpoint_dir, available_now,
                  filed_dir)


def start_call_trees(lines: DataFrame, out_dir: str, checkpoint_dir: str, run_time: int,
                     platform: str = "*", available_now: bool = True) -> StreamingQuery:
    """Keep the call-tree path counts current as lines arrive."""
    return _start(lines, lambda t: A.call_trees(t, run_time, platform), out_dir, checkpoint_dir, available_now)


def start_validation(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Validate lines as they arrive: parsed good lines to ``traces``, rejects to ``quarantine``."""
    traces = parse_traces(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _file(batch, out_dir, batch_id)
        finally:
            batch.unpersist()

    w = (traces.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_windowed_volume(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                          lateness: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Final hourly transaction counts per channel, emitted once the watermark passes the hour.

    Event time is the header date and time (UTC).  Traces later than
    ``lateness`` behind the latest event time seen are dropped, so each hour's
    count is written once and never revised.  A time after the line's own arrival
    can't be right: it counts as the time of arrival, or one date in the far
    future would close all hours before it.
    """
    t = parse_traces(lines).where(F.col("reject_reason").isNull()
                                  | (F.col("reject_reason") == "missing_timing"))
    stated = F.try_to_timestamp(F.concat(h("processDate"), h("processTime")), F.lit("yyyyMMddHHmmss"))
    t = t.withColumn("event_time", F.when(stated.isNotNull(), F.least(stated, "received_at")))
    counts = (t.where(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"), h("entranceChannelCode").alias("channelcode"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count(F.when(h("processState") == 3, 1)).alias("successful")))
    out = counts.select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                        "channelcode", "transactions", "successful")
    w = (out.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _partial_totals(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Totals of the newest snapshot, if there is one, and of every batch after it."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    updates = spark.read.schema(full).parquet(os.path.join(out_dir, "updates"))
    # A snapshot counts once it is complete.
    done = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, os.path.join(out_dir, "snapshots/upto=*/_SUCCESS"))]
    if not done:
        return updates
    newest = max(done, key=lambda p: int(p.rsplit("=", 1)[1]))
    return spark.read.schema(full).parquet(newest).unionByName(
        updates.where(F.col("batch") > int(newest.rsplit("=", 1)[1])))


def _summed(parts: DataFrame, key: list[str], schema: T.StructType) -> DataFrame:
    measures = [c for c in schema.fieldNames() if c in MEASURES]
    return parts.groupBy("platform", *key).agg(
        F.max(F.col("executiontime").cast("long")).cast("string").alias("executiontime"),
        *[F.try_sum(c).alias(c) for c in measures])


def current_result(spark: SparkSession, out_dir: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The analysis over all lines that the stream has taken in."""
    return _summed(_partial_totals(spark, out_dir, schema), key, schema).select(*schema.fieldNames())


def compact(spark: SparkSession, out_dir: str, key: list[str], schema: T.StructType) -> str:
    """Write the current result as a snapshot up to the latest batch, for faster reads.

    Update folders stay where they are; later reads skip those the snapshot covers.
    """
    parts = _partial_totals(spark, out_dir, schema)
    upto = parts.agg(F.max("batch")).first()[0]
    path = os.path.join(out_dir, "snapshots", f"upto={upto}")
    # A batch that arrives meanwhile is left to the next snapshot.
    _summed(parts.where(F.col("batch") <= upto), key, schema).withColumn(
        "batch", F.lit(upto)).write.mode("overwrite").parquet(path)
    return path


def filed(spark: SparkSession, out_dir: str, what: str, schema) -> DataFrame:
    """Everything a validation stream filed under ``quarantine`` or ``traces``."""
    return spark.read.schema(schema).parquet(os.path.join(out_dir, what))
