"""The Spark plans against the independent SQL formulation, row for row."""

import datetime as dt

import duckdb
import pytest

from tests.conftest import data_dir
from tracescope import queries as Q
from tracescope.plans import trace_sql as TS

CASES = [
    (TS.REJECT_REASONS_SQL, Q.validate_traces),
    (TS.CALL_TREE_COUNTS_SQL, Q.call_tree_analysis),
    (TS.DEPENDENCY_TREE_COUNTS_SQL, Q.dependency_tree_analysis),
    (TS.TRANSACTION_SELF_TIMES_SQL, Q.transaction_detail_analysis),
    (TS.SERVICE_COMPONENT_TIMES_SQL, Q.service_duration_analysis),
    (TS.MONTHLY_CALL_TREE_COUNTS_SQL, Q.monthly_call_trees),
    (TS.MONTHLY_DEPENDENCY_TREE_COUNTS_SQL, Q.monthly_dependency_trees),
    (TS.MONTHLY_TRANSACTION_SELF_TIMES_SQL, Q.monthly_transaction_details),
    (TS.MONTHLY_SERVICE_COMPONENT_TIMES_SQL, Q.monthly_service_details),
    (TS.FLAT_SPANS_SQL, Q.flatten_spans),
    (TS.CALLER_PATHS_SQL, Q.caller_paths),
    (TS.LEAF_SPAN_ROWS_SQL, Q.leaf_spans),
    (TS.DEPENDENCY_PATHS_SQL, Q.dependency_paths),
    (TS.SPAN_SELF_TIMES_SQL, Q.self_times),
    (TS.ENTRY_POINT_ROWS_SQL, Q.entry_points),
    (TS.REJECTS_BY_DAY_SQL, Q.reject_summary),
    (TS.ENTRY_SERVICE_CALL_COUNTS_SQL, Q.call_counts),
    (TS.HOURLY_TRAFFIC_SQL, Q.hourly_volume),
    (TS.ENTRY_POINT_FAILURES_SQL, Q.entry_point_error_rates),
    (TS.ENTRY_POINT_USERS_SQL, Q.distinct_users_by_entry_point),
    (TS.EXECUTED_OPERATION_ROWS_SQL, Q.executed_operations),
    (TS.SPAN_COMPONENT_ROWS_SQL, Q.span_components),
    (TS.TIMED_ITEM_TOTALS_SQL, Q.duration_totals),
    (TS.SERVICE_TIME_TOTALS_SQL, Q.service_durations),
    (TS.OPERATION_TOTALS_SQL, Q.operation_durations),
    (TS.EXTERNAL_CHANNEL_TIME_SQL, Q.external_durations),
    (TS.SERVICE_FAILURES_SQL, Q.service_failure_rates),
    (TS.SERVER_HOURLY_LOAD_SQL, Q.jvm_hourly_load),
    (TS.CALL_EDGES_SQL, Q.service_call_graph),
    (TS.SKEWED_CALLS_SQL, Q.clock_skew_spans),
    (TS.NEGATIVE_SELF_TIMES_SQL, Q.negative_self_time_spans),
    (TS.TABLE_TOUCHES_SQL, Q.table_usage),
    (TS.SUCCESSFUL_LINES_SQL, Q.successful_traces),
    (TS.CHANNEL_PATTERN_LINES_SQL, Q.filter_channel),
    (TS.OFFICE_HOURS_LINES_SQL, Q.working_hours_traces),
    (TS.PEAK_WINDOW_LINES_SQL, Q.time_window_traces),
    (TS.DAY_MONTH_HOUR_SQL, Q.time_buckets),
    (TS.TYPE_NAMES_SQL, Q.decode_types),
    (TS.ENTRY_QUALIFIERS_SQL, Q.entry_context),
    (TS.CHANNEL_TRAFFIC_SQL, Q.channel_volume),
    (TS.HOST_TRAFFIC_SQL, Q.host_volume),
    (TS.QUERY_USAGE_SQL, Q.procedure_usage),
    (TS.MODULE_SHARES_SQL, Q.module_impact),
    (TS.SERVICE_CATALOGUE_SQL, Q.service_inventory),
    (TS.LATEST_USE_SQL, Q.last_access),
    (TS.ENTRY_POINT_TIMES_SQL, Q.transaction_durations),
    (TS.LATE_LINES_SQL, Q.late_arrivals),
    (TS.TOP_SELF_TIME_SERVICES_SQL, Q.top_services_by_self_time),
    (TS.SLOWEST_TRANSACTIONS_SQL, Q.slowest_transactions),
    (TS.PARSED_FIELDS_SQL, Q.parse_traces),
    (TS.TOP_CALLER_PATHS_SQL, Q.heavy_hitter_paths),
    (TS.FAILING_PATHS_SQL, Q.failing_call_paths),
    (TS.SLOW_CHAINS_SQL, Q.slow_call_paths),
    (TS.CHANNEL_MIX_SQL, Q.channel_transaction_mix),
    (TS.TREE_SHAPES_SQL, Q.call_depth_profile),
    (TS.WEEKLY_SELF_TIME_SQL, Q.week_over_week_service_time),
    (TS.REPEATED_TEXTS_SQL, Q.redelivered_lines),
    (TS.SESSION_SPANS_SQL, Q.session_summary),
    (TS.LATEST_DELIVERIES_SQL, Q.trace_store_upsert),
    (TS.SERVICE_DEPENDANTS_SQL, Q.service_blast_radius),
    (TS.NEW_PATHS_20240305_SQL, Q.new_call_paths),
    (TS.TABLE_LINEAGE_SQL, Q.query_table_lineage),
    (TS.QUARANTINED_LINES_SQL, lambda spark, d: Q.validate_traces(spark, d).where("reject_reason is not null")
     .join(spark.read.parquet(d + "/trace_lines.parquet"), ["file_path", "line_no"])
     .select("file_path", "line_no", "reject_reason", "value")),
    (TS.REPEATED_TRANSACTION_LINES_SQL, Q.find_transaction),
    (TS.DAY_FOLDER_SERVICE_COMPONENT_TIMES_SQL, Q.rerun_day_overwrite),
    (TS.INDEX_DOCUMENT_COUNTS_SQL, Q.search_index_export),
    (TS.LAST_FINISHING_CHAINS_SQL, Q.critical_paths),
    (TS.REACHABLE_SERVICES_SQL, Q.transitive_dependencies),
    (TS.CALL_TREE_DOCUMENT_ROWS_SQL, Q.call_tree_documents),
    (TS.DEPENDENCY_DOCUMENT_ROWS_SQL, Q.dependency_documents),
    (TS.TRANSACTION_DOCUMENT_ROWS_SQL, Q.transaction_documents),
    (TS.SERVICE_DOCUMENT_ROWS_SQL, Q.service_documents),
]


def _rows(rows):
    out = []
    for r in rows:
        out.append(tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime)
                         else tuple(sorted(x.items())) if isinstance(x, dict) else x for x in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("sql,query", CASES)
def test_matches_sql(spark, sf, sql, query):
    con = duckdb.connect()
    for t in ("trace_lines", "channel_codes", "host_codes", "module_codes", "sp_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(sf)}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, data_dir(sf)).collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
