"""Tables partitioned by day, of which whole days can be replaced at once.

A day's rows lie in ``<table>/<day column>=<day>`` until they are first replaced.  A
replacement writes the new rows of all its days to a folder of their own, below
``<table>/_versions``, where nobody reads them yet.  One small file in ``<table>/_log``
then names that folder for those days, which publishes them together.  A run that fails
before leaves the table as it was, and nothing is ever deleted or overwritten.

One writer at a time is assumed, as for appends.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether there is anything at ``path``, or a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(system.exists(hpath) and (not folder or system.getFileStatus(hpath).isDirectory()))


def day_versions(spark: SparkSession, table: str) -> dict[dt.date, str]:
    """The newest version of each day that was ever replaced: one entry for a calendar day at most."""
    log = f"{table.rstrip('/')}/_log"
    if not path_exists(spark, table, folder=True) or not path_exists(spark, log):
        return {}
    newest = spark.read.schema("day date, version string, turn long").parquet(log).groupBy("day").agg(F.max_by("version", "turn").alias("version"))
    return {r["day"]: r["version"] for r in newest.collect()}


def _version_of(day: Column, versions: dict[dt.date, str]) -> Column:
    """The version that holds a day; null if the day was never replaced."""
    by_version: dict[str, list[dt.date]] = {}
    for d, version in versions.items():
        by_version.setdefault(version, []).append(d)
    found = F.lit(None).cast("string")
    for version, days in by_version.items():
        found = F.when(day.isin(days), version).otherwise(found)
    return found


def read_days(spark: SparkSession, table: str, schema: T.StructType, day: str) -> DataFrame:
    """The current rows.  Filters on the ``day`` column still skip the folders of other days."""
    columns, versions = schema.fieldNames(), day_versions(spark, table)
    rows = spark.read.schema(schema).parquet(table).select(columns)
    if not versions:
        return rows
    replaced = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())])).parquet(f"{table.rstrip('/')}/_versions")
    current = F.col("version") == _version_of(F.col(day), versions)
    kept = F.coalesce(~F.col(day).isin(list(versions)), F.lit(True))
    return rows.where(kept).unionByName(replaced.where(current).select(columns))


def append_rows(rows: DataFrame, table: str, day: str) -> None:
    """Add rows to their days; days that were replaced get them in their current version."""
    versions = day_versions(rows.sparkSession, table)
    if versions:
        placed = rows.withColumn("version", _version_of(F.col(day), versions))
        placed.where("version is not null").write.mode("append").partitionBy("version", day).parquet(f"{table.rstrip('/')}/_versions")
        rows = placed.where("version is null").drop("version")
    rows.write.mode("append").partitionBy(day).parquet(table)


def replace_days(rows: DataFrame, table: str, day: str, days: list[dt.date]) -> None:
    """Make ``rows`` all that ``days`` hold; they are of no other day, and may derive from the table itself."""
    if not days:
        return
    spark, root, version = rows.sparkSession, table.rstrip("/"), uuid.uuid4().hex[:16]
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", day).parquet(f"{root}/_versions")
    turn = spark.read.parquet(f"{root}/_log").agg(F.max("turn")).first()[0] + 1 if path_exists(spark, f"{root}/_log") else 0
    entries = spark.createDataFrame([(d, version, turn) for d in days], "day date, version string, turn long")
    entries.coalesce(1).write.mode("append").parquet(f"{root}/_log")  # one file, so it appears as a whole
