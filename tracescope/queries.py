"""Named report queries over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding
``trace_lines.parquet`` (and the lookups), and returns a DataFrame; nothing is
collected.  Jobs that also deliver to tables and search indexes live in
``tracescope.plans.jobs``; these functions return what those jobs compute.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope import tables as T
from tracescope.functions.header import (
    PROCESS_TYPE_NAMES, entry_name, entry_type, exec_name, h, host_code, hour_bucket,
    item_type_name, month_start, type_name, PLATFORM_NAMES,
)
from tracescope.operators import filters, spans
from tracescope.operators.traces import with_context
from tracescope.operators.validate import accepted
from tracescope.plans import analyses as A
from tracescope.plans import concurrency, forecast, latency, loops, masking, rollout
from tracescope.plans import documents as D
from tracescope.plans import graph as G
from tracescope.plans import jobs as J
from tracescope.plans import models as M
from tracescope.plans import reports as R
from tracescope.session import cut_lineage
from tracescope.sinks.tables import path_exists, read_table
from tracescope.sources import trace_lines as S
from tracescope.sources.lookups import LOOKUPS

# Run time stamped on analysis rows when none is given: 2024-04-11T06:00:00Z.
RUN_TIME = 1712815200000
PLATFORM = "*"


# ---------------------------------------------------------------- analyses

def call_tree_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans counted per entry point, day, service and caller chain (upward), usable lines."""
    return A.call_trees(T.traces(spark, tables_dir), RUN_TIME, PLATFORM)


def dependency_tree_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves counted per entry point, day, entry service and top-down chain."""
    return A.dependency_trees(T.traces(spark, tables_dir), RUN_TIME, PLATFORM)


def transaction_detail_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self time and calls per entry point, day, entry service and service, successful lines."""
    return A.transaction_details(T.traces(spark, tables_dir), RUN_TIME, PLATFORM)


def service_duration_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, channel, day and hour: time in child calls, queries, POMs and own code."""
    return A.service_details(T.traces(spark, tables_dir), RUN_TIME, PLATFORM)


def monthly_call_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call-tree counts consolidated per month (dates as yyyyMM01)."""
    return A.call_trees(T.traces(spark, tables_dir), RUN_TIME, PLATFORM, grain="month")


def monthly_dependency_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependency-tree counts consolidated per month."""
    return A.dependency_trees(T.traces(spark, tables_dir), RUN_TIME, PLATFORM, grain="month")


def monthly_transaction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction details consolidated per month."""
    return A.transaction_details(T.traces(spark, tables_dir), RUN_TIME, PLATFORM, grain="month")


def monthly_service_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service details consolidated per month, hour 0."""
    return A.service_details(T.traces(spark, tables_dir), RUN_TIME, PLATFORM, grain="month")


def _delivered(spark: SparkSession, tables_dir: str, name: str, grain: str, query) -> DataFrame:
    """Run one analysis as a job: quarantine, table and search documents; returns the table's rows."""
    out = J.run_folder(spark, f"{name}-{grain}")
    written = J.run_analyses(T.lines(spark, tables_dir), out, RUN_TIME, PLATFORM, period="all",
                             analyses=[name], grain=grain)
    rows = query(spark, tables_dir)
    return read_table(spark, written[f"table:{name}"], rows.schema).select(*rows.columns)


def deliver_call_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily call-tree counts, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "calltrees", "day", call_tree_analysis)


def deliver_dependency_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dependency-tree counts, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "dependencytrees", "day", dependency_tree_analysis)


def deliver_transaction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transaction details, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "trxdetails", "day", transaction_detail_analysis)


def deliver_service_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly service details, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "servicedetails", "day", service_duration_analysis)


def deliver_monthly_call_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly call-tree counts, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "calltrees", "month", monthly_call_trees)


def deliver_monthly_dependency_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dependency-tree counts, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "dependencytrees", "month", monthly_dependency_trees)


def deliver_monthly_transaction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction details, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "trxdetails", "month", monthly_transaction_details)


def deliver_monthly_service_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly service details, delivered as a table and as search documents."""
    return _delivered(spark, tables_dir, "servicedetails", "month", monthly_service_details)


def monthly_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four analyses consolidated by month, to tables and monthly search indexes in one run."""
    written = J.run_analyses(T.lines(spark, tables_dir), J.run_folder(spark, "monthly_delivery"), RUN_TIME, PLATFORM,
                             period="all", grain="month")
    return J.delivered_months(spark, written)


# ------------------------------------------------------- parsing, validation

def validate_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its first reject reason (NULL when usable)."""
    return T.traces(spark, tables_dir).select("file_path", "line_no", "transactionid", "reject_reason")


def validate_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``validate_traces``, after writing the rejected lines to a quarantine folder."""
    J.quarantine(T.traces(spark, tables_dir), os.path.join(J.run_folder(spark, "validate_traces"), "quarantine"))
    return validate_traces(spark, tables_dir)


def parse_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed header fields and sizes of every line that parses."""
    t = T.traces(spark, tables_dir).where(F.col("json_ok"))
    ops = ("aggregate(sp, 0, (acc, x) -> acc + coalesce(size(x.queries), 0) + coalesce(size(x.poms), 0))")
    return t.select(
        "file_path", "line_no", "transactionid",
        h("entranceChannelCode").alias("channelcode"),
        h("processDate").alias("processdate"),
        h("processTime").alias("processtime"),
        h("processState").alias("processstate"),
        h("processType").alias("processtype"),
        F.when(F.col("sp").isNotNull(), F.size("sp")).alias("span_count"),
        F.when(F.col("sp").isNotNull(), F.expr(ops)).alias("operation_count"),
    )


# ------------------------------------------------------------------ filters

def filter_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of channels 001 to 003 (pattern) or 007 (padded code)."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return filters.filter_channel(t, pattern="00[1-3]", code="7").select(
        "file_path", "line_no", h("entranceChannelCode").alias("channelcode"))


def successful_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of transactions that completed (processState 3)."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return filters.successful(t).select("file_path", "line_no", "transactionid")


def working_hours_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines processed strictly between 09:00:00 and 18:00:00."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return filters.working_hours(t).select("file_path", "line_no", h("processTime").alias("processtime"))


def time_window_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines processed strictly between 09:30:00 and 10:10:00."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return filters.process_time_between(t, "093000", "101000").select(
        "file_path", "line_no", h("processDate").alias("processdate"),
        h("processTime").alias("processtime"))


def find_transaction_lines(traces: DataFrame, transaction_id: str) -> DataFrame:
    """Every parseable line of one transaction, by its full-precision text id."""
    t = traces.where(F.col("json_ok"))
    return filters.transaction(t, transaction_id).select("file_path", "line_no", "received_at", "value")


def find_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support lookup of the first (by id text) transaction delivered on two or more lines."""
    t = T.traces(spark, tables_dir)
    repeated = (t.where(F.col("json_ok") & F.col("transactionid").isNotNull())
                .groupBy("transactionid").count().where("count >= 2")
                .agg(F.min("transactionid").alias("tid")))
    hits = t.where(F.col("json_ok")).join(F.broadcast(repeated), F.col("transactionid") == F.col("tid"))
    return hits.select("file_path", "line_no", "received_at", "value")


# ------------------------------------------------------- header derivations

def entry_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry-point type, type name and name of every usable line."""
    t = accepted(T.traces(spark, tables_dir))
    return t.select("file_path", "line_no", entry_type().alias("type"),
                    item_type_name(entry_type()).alias("typename"),
                    entry_name().alias("entrypointname"))


def entry_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry service and the two channel qualifiers, as paths and durations use them."""
    t = accepted(T.traces(spark, tables_dir))
    chtrx = entry_type() == 2
    return t.select("file_path", "line_no",
                    F.get(F.col("sp"), 0).getField("name").alias("entryservicename"),
                    exec_name().alias("exec"), host_code().alias("host"),
                    F.when(chtrx, exec_name()).alias("exec_for_durations"),
                    F.when(chtrx, host_code()).alias("host_for_durations"))


def time_buckets(spark: SparkSession, tables_dir: str, override: str | int = 0) -> DataFrame:
    """Reporting day, month and hour bucket of every valid line, with an optional date override."""
    t = with_context(accepted(T.traces(spark, tables_dir), timing=True), "day", override)
    return t.select("file_path", "line_no", "processdate",
                    month_start(F.col("processdate")).alias("monthdate"),
                    hour_bucket(h("processTime")).alias("processtime"))


def decode_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process-type, entry-type and platform names of every valid line."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return t.select("file_path", "line_no", h("processType").alias("processtype"),
                    type_name(h("processType"), PROCESS_TYPE_NAMES).alias("processtypename"),
                    item_type_name(entry_type()).alias("entrytypename"),
                    type_name(F.get(F.col("sp"), 0).getField("platform"), PLATFORM_NAMES).alias("platformname"))


# ------------------------------------------------------------- span tables

def flatten_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per span of every usable line, with inclusive time and depth."""
    t = accepted(T.traces(spark, tables_dir))
    return spans.flatten_spans(t).select("file_path", "line_no", "span_order", "parent", "servicename",
                                         "starttime", "endtime", "inclusive", "depth")


def self_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per span of valid lines: inclusive time, direct children and self time."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return spans.self_times(t).select("file_path", "line_no", "span_order", "servicename",
                                      "inclusive", "children", "selftime")


def executed_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per executed query or POM of each span, with its duration."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return spans.executed_operations(t).select("file_path", "line_no", "span_order", "servicename",
                                               "type", "op_index", "name", "duration", "tables")


def span_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each span's time split into child calls, operations and its own code."""
    t = accepted(T.traces(spark, tables_dir), timing=True)
    return spans.span_components(t)


def leaf_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans no span of the same trace names as parent."""
    return spans.leaf_spans(accepted(T.traces(spark, tables_dir)))


def caller_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every called span, the caller chain upward and its number of names."""
    ctx = with_context(accepted(T.traces(spark, tables_dir)))
    rows = A.caller_levels(ctx, ["file_path", "line_no"])
    return rows.select("file_path", "line_no", "span_order", "servicename",
                       F.array_join("levels", "-").alias("path"), F.size("levels").alias("levels"))


def dependency_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every called leaf, the chain from the top down and its number of names."""
    ctx = with_context(accepted(T.traces(spark, tables_dir)))
    rows = A.dependency_levels(ctx, ["file_path", "line_no", "entryservicename"])
    return rows.select("file_path", "line_no", "span_order", "entryservicename",
                       F.array_join("levels", "-").alias("path"), F.size("levels").alias("levels"))


# ------------------------------------------------------------------ reports


def duration_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily time and count per channel, name and item type of every timed item."""
    return R.duration_totals(T.traces(spark, tables_dir))


def service_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, day and service: total self time, inclusive time and calls."""
    return R.service_durations(T.traces(spark, tables_dir))


def transaction_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry point, entry service, channel and day: transactions and their time."""
    return R.transaction_durations(T.traces(spark, tables_dir))


def operation_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, day, query or POM: executions and total time."""
    return R.operation_durations(T.traces(spark, tables_dir))


def external_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time in spans served by a channel other than the entrance channel."""
    return R.external_durations(T.traces(spark, tables_dir))


def call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry service, channel and day: transactions and their inner calls."""
    return R.call_counts(T.traces(spark, tables_dir))


def last_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest use of each service, query, POM and table per channel (dead-code finding)."""
    return R.last_access(T.traces(spark, tables_dir))


def module_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a channel's daily calls per business module, from the module lookup."""
    return R.module_impact(T.traces(spark, tables_dir), T.lookup(spark, tables_dir, "module_codes"))


def table_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and table: executions, time, distinct queries and services."""
    return R.table_usage(T.traces(spark, tables_dir))


def service_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and service: calls, failures, unknown outcomes and failure share."""
    return R.service_failure_rates(T.traces(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per platform, arrival day and reason, beside all lines of that day."""
    return R.reject_summary(T.traces(spark, tables_dir))


def read_period(spark: SparkSession, tables_dir: str, platform: str = "CORE",
                period: str = "prevmonth", as_of: str = "2024-04-02") -> DataFrame:
    """Lines of CORE that arrived in the month before 2 April 2024."""
    sel = S.select_period(T.lines(spark, tables_dir), platform, period, as_of)
    return sel.select("file_path", "line_no", S.folder_day().alias("folder_day"))


def read_time_slot(spark: SparkSession, tables_dir: str, platform: str = "CORE",
                   day: str = "24-03-05", time: str = "1000") -> DataFrame:
    """Lines of CORE that arrived in the 10:00 folder of 5 March 2024."""
    sel = S.select_time_slot(T.lines(spark, tables_dir), platform, day, time)
    return sel.select("file_path", "line_no", "received_at")


def lookup_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup reduced to one description per code, with its row count."""
    return R.lookup_consolidation({n: T.lookup(spark, tables_dir, n) for n in LOOKUPS})


def channel_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces and spans per entrance channel, labelled from the channel lookup."""
    return R.channel_volume(T.traces(spark, tables_dir), T.lookup(spark, tables_dir, "channel_codes"))


def host_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces and successes per host process code, labelled from the host lookup."""
    return R.host_volume(T.traces(spark, tables_dir), T.lookup(spark, tables_dir, "host_codes"))


def procedure_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, time and calling services per executed query, labelled from its lookup."""
    return R.procedure_usage(T.traces(spark, tables_dir), T.lookup(spark, tables_dir, "sp_codes"))


def service_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and service: exact calls, min, max and approximate p50, p95, p99."""
    return R.service_latency_percentiles(T.traces(spark, tables_dir))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and channel: exact traces and a sketch estimate of distinct users."""
    return R.approx_distinct_users(T.traces(spark, tables_dir))


def heavy_hitter_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the twenty most frequent (service, caller chain) pairs."""
    return R.heavy_hitter_paths(A.call_tree_spans(T.traces(spark, tables_dir)))


def top_services_by_self_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten services whose own code took the most time."""
    return R.top_services_by_self_time(T.traces(spark, tables_dir))


def slowest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the twenty slowest successful transactions, each distinct line once."""
    return R.slowest_transactions(T.traces(spark, tables_dir))


def distinct_users_by_entry_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and entry point: exact distinct users and transactions."""
    return R.distinct_users_by_entry_point(T.traces(spark, tables_dir))


def entry_point_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and entry point: failures, unknown outcomes and failure share."""
    return R.entry_point_error_rates(T.traces(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, calls and successes per day, hour and channel."""
    return R.hourly_volume(T.traces(spark, tables_dir))


def call_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and entry service: depth and width of its call trees."""
    return R.call_depth_profile(T.traces(spark, tables_dir))


def critical_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful transaction, the chain of last-finishing calls from the entry service."""
    return R.critical_paths(T.traces(spark, tables_dir))


def week_over_week_service_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and week: own-code time against the week before."""
    return R.week_over_week_service_time(T.traces(spark, tables_dir))


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts delivered on two or more lines, with the first copy and the number of copies."""
    return R.redelivered_lines(T.traces(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose arrival day is after their processing date, with the delay."""
    return R.late_arrivals(T.traces(spark, tables_dir))


def clock_skew_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, calls recorded as ending before they started."""
    return R.clock_skew_spans(T.traces(spark, tables_dir))


def negative_self_time_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and service, calls whose children took longer than the call."""
    return R.negative_self_time_spans(T.traces(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user session: distinct transactions, users, entry points and time span."""
    return R.session_summary(T.traces(spark, tables_dir))


def service_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service ever called: first and last day, active days, calls, module."""
    return R.service_inventory(T.traces(spark, tables_dir), T.lookup(spark, tables_dir, "module_codes"))


def jvm_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server instance, day and hour: transactions, busy time and spans."""
    return R.jvm_hourly_load(T.traces(spark, tables_dir))


def trace_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new trace store after merging every line, one arrival month per batch."""
    path = os.path.join(J.run_folder(spark, "trace_store"), "latest")
    rows = cut_lineage(R.trace_store(T.traces(spark, tables_dir)))
    month = F.date_trunc("month", "received_at")
    for batch in rows.select(month.alias("month")).distinct().orderBy("month").collect():
        J.upsert_traces(rows.where(month.eqNullSafe(F.lit(batch["month"]))), path)
    if not path_exists(spark, path):
        return R.merge_trace_store(rows, rows)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def failing_call_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, service and caller chain with failed calls: calls, failures and share."""
    return R.failing_call_paths(A.call_tree_spans(T.traces(spark, tables_dir)))


def slow_call_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, caller chains ranked by the 95th percentile of their call time."""
    ctx = with_context(filters.successful(accepted(T.traces(spark, tables_dir), timing=True)))
    return R.slow_call_paths(ctx)


def channel_transaction_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day, each entry point's share of the transactions."""
    return R.channel_transaction_mix(T.traces(spark, tables_dir))


def query_table_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry point, calling service and table: executed queries and lines touching it."""
    return R.query_table_lineage(T.traces(spark, tables_dir))


def service_call_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, caller and callee: calls, callee time and traces holding the edge."""
    return G.service_call_graph(T.traces(spark, tables_dir))


def transitive_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every entry service, each reachable service with the fewest hops."""
    return G.transitive_dependencies(T.traces(spark, tables_dir))


def service_blast_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: entry points, entry services, lines and channels depending on it."""
    return G.service_blast_radius(T.traces(spark, tables_dir))


def new_call_paths(spark: SparkSession, tables_dir: str, day: str = "20240305") -> DataFrame:
    """Caller chains first seen on 5 March 2024 against the seven days before."""
    import datetime as dt
    lo = (dt.datetime.strptime(day, "%Y%m%d") - dt.timedelta(days=7)).strftime("%Y%m%d")
    t = T.traces(spark, tables_dir)
    window = t.where((h("processDate") >= lo) & (h("processDate") <= day))
    return G.new_call_paths(A.call_trees(window, RUN_TIME, PLATFORM), day)


def service_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and day: calls, and the most calls in progress at once over all servers."""
    return concurrency.peak_concurrency(T.traces(spark, tables_dir))


def recursive_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loops through which a service is called again while an earlier call of it waits."""
    return loops.recursive_calls(T.traces(spark, tables_dir))


def tail_latency_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry point, the services that take the extra time in its slowest tenth of transactions."""
    return latency.tail_latency(T.traces(spark, tables_dir))


def repeated_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries that a service executes again and again within one transaction."""
    return latency.repeated_queries(T.traces(spark, tables_dir))


def service_migration_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of services that have to move to a new platform together, and the order of the groups."""
    return rollout.migration_order(T.traces(spark, tables_dir))


def test_coverage_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry points in the order to test them, so that every service soon runs at least once."""
    return rollout.coverage_plan(T.traces(spark, tables_dir))


def hourly_load_forecast(spark: SparkSession, tables_dir: str, first_day: str = "20240403") -> DataFrame:
    """Transactions expected per channel and hour in the week from 3 April 2024, beside those counted."""
    return forecast.hourly_load(hourly_volume(spark, tables_dir), first_day)


# ------------------------------------------------------------ documents, jobs


def call_tree_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of the call-tree counts."""
    rows = A.call_trees(T.traces(spark, tables_dir), RUN_TIME, PLATFORM, with_levels=True)
    return D.call_tree_documents(rows, RUN_TIME)


def dependency_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of the dependency-tree counts."""
    rows = A.dependency_trees(T.traces(spark, tables_dir), RUN_TIME, PLATFORM, with_levels=True)
    return D.dependency_documents(rows, RUN_TIME)


def transaction_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of the transaction details."""
    return D.transaction_documents(transaction_detail_analysis(spark, tables_dir), RUN_TIME)


def service_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of the hourly service details."""
    return D.service_documents(service_duration_analysis(spark, tables_dir), RUN_TIME)


def search_index_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per monthly index after exporting all four daily analyses as bulk files."""
    path = J.run_folder(spark, "search_index_export")
    J.export_indexes(T.traces(spark, tables_dir), path, RUN_TIME, PLATFORM)
    return J.index_counts(spark, path)


def run_all_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scan of every folder delivering all four analyses to tables and indexes."""
    out = J.run_folder(spark, "run_all_analyses")
    written = J.run_analyses(T.lines(spark, tables_dir), out, RUN_TIME, PLATFORM, period="all")
    return J.delivered(spark, written)


def rerun_day_overwrite(spark: SparkSession, tables_dir: str, day: str = "24-03-05") -> DataFrame:
    """The service-details table after running one arrival day twice, replacing its partitions."""
    path = os.path.join(J.run_folder(spark, "rerun_day_overwrite"), "servicedetails")
    lines = S.select_period(T.lines(spark, tables_dir), "*", "20" + day.replace("-", ""))
    J.rerun_service_details(lines, path, RUN_TIME, PLATFORM, runs=2)
    schema = A.service_details(T.traces(spark, tables_dir), RUN_TIME).schema
    return read_table(spark, path, schema).select(*A.SERVICE_COLUMNS)


def pseudonymised_traces(spark: SparkSession, tables_dir: str, secret: str = "k7-test") -> DataFrame:
    """A copy of the traces for developers and testers, with personal data replaced.

    The default secret suits only made-up data; a real copy needs one of its own.
    """
    return masking.deliver_copy(T.lines(spark, tables_dir), J.run_folder(spark, "pseudonymised_traces"), secret)


# ----------------------------------------------------------------- learning


def latency_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-hours scored against that service's usual time at that hour."""
    return M.latency_anomalies(T.traces(spark, tables_dir))


def failure_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probabilities of later traces from a model trained on earlier days."""
    return M.failure_prediction(T.traces(spark, tables_dir))
