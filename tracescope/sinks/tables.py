"""Result tables: ORC, partitioned by ``processdate``.

``append`` adds rows, as a daily job does.  ``replace`` overwrites only the
``processdate`` partitions the run writes (dynamic partition overwrite), so
rerunning a day replaces that day's rows and leaves every other partition
untouched.  Tables may be path-based or registered in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARTITION = "processdate"


def write_table(df: DataFrame, path: str | None = None, table: str | None = None,
                mode: str = "append", fmt: str = "orc", partitions: tuple[str, ...] = (PARTITION,)) -> None:
    if mode not in ("append", "replace"):
        raise ValueError("mode is 'append' or 'replace'")
    w = df.write.format(fmt).partitionBy(*partitions)
    if mode == "replace":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode("append")
    if table is not None:
        if mode == "replace" and df.sparkSession.catalog.tableExists(table):
            df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            df.select(*[c for c in df.columns if c not in partitions], *partitions).write.insertInto(
                table, overwrite=True)
        else:
            w.saveAsTable(table)
    elif path is not None:
        w.save(path)
    else:
        raise ValueError("give a path or a table name")


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches ``pattern``, in whatever file system it lies."""
    return bool(matching_paths(spark, pattern))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "orc") -> DataFrame:
    """Read a path-based result table with its schema (keeps ``processdate`` a string)."""
    return spark.read.schema(schema).format(fmt).load(path)
