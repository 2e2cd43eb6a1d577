"""Loading the landed tables of one folder and parsing the trace lines once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracescope.operators.validate import parse_traces
from tracescope.sources.lookups import read_lookup
from tracescope.sources.trace_lines import read_trace_lines, spread


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trace_lines(spark, table_path(tables_dir, "trace_lines"))


def traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_traces(spread(lines(spark, tables_dir)))


def lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_lookup(spark, table_path(tables_dir, name))
