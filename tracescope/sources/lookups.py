"""Code-to-description lookups and their consolidation.

Each lookup has ``channelcode`` (the code) and ``description``.  Lookups may
hold a code twice with different descriptions, exact repeats and NULL
descriptions, so they are reduced to one row per code before use: the
greatest non-null description by string order wins, which is deterministic
whatever the row order.  Codes compare exactly.

Lookups are small, and Spark broadcasts one in a join where its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.sources.schema import LOOKUP

LOOKUPS = ("channel_codes", "host_codes", "module_codes", "sp_codes")

# The consolidation of all four lookups in plain SQL (tables as views under
# their names), used to test ``consolidate``.
LOOKUP_CONSOLIDATION_SQL = """
SELECT lookup, code, description, versions FROM (
  SELECT 'channel_codes' AS lookup, channelcode AS code, max(description) AS description,
         count(*) AS versions FROM channel_codes WHERE channelcode IS NOT NULL GROUP BY channelcode
  UNION ALL
  SELECT 'host_codes', channelcode, max(description), count(*) FROM host_codes
   WHERE channelcode IS NOT NULL GROUP BY channelcode
  UNION ALL
  SELECT 'module_codes', channelcode, max(description), count(*) FROM module_codes
   WHERE channelcode IS NOT NULL GROUP BY channelcode
  UNION ALL
  SELECT 'sp_codes', channelcode, max(description), count(*) FROM sp_codes
   WHERE channelcode IS NOT NULL GROUP BY channelcode
)
"""


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP).parquet(path)


def lookup_from_sql(spark: SparkSession, sql: str) -> DataFrame:
    """A lookup from any query giving ``key`` and ``value`` columns (e.g. over catalog tables)."""
    return spark.sql(sql).select(F.col("key").cast("string").alias("channelcode"),
                                 F.col("value").cast("string").alias("description"))


def lookup_table(spark: SparkSession, table: str) -> DataFrame:
    """A lookup stored as a catalog table with ``channelcode`` and ``description``."""
    return spark.table(table).select("channelcode", "description")


def consolidate(lookup: DataFrame) -> DataFrame:
    """One row per non-null code: ``code``, ``description``, ``versions``."""
    return (lookup.where(F.col("channelcode").isNotNull())
            .groupBy(F.col("channelcode").alias("code"))
            .agg(F.max("description").alias("description"), F.count(F.lit(1)).alias("versions")))


def join_lookup(df: DataFrame, key: str, lookup: DataFrame, out: str = "description") -> DataFrame:
    """Left-join a consolidated lookup's description onto ``df`` by exact key equality."""
    small = consolidate(lookup).select(F.col("code").alias("_lk_code"),
                                       F.col("description").alias(out))
    return (df.join(small, df[key] == small["_lk_code"], "left").drop("_lk_code"))
