"""Scans of the three inputs with declared schemas, and the stored table.

Every scan names its schema, so nothing is inferred from the data and column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyrow import schema as S
from skyrow.session import use_utc
from skyrow.sources.days import path_exists, read_days


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(S.LOCATIONS).parquet(table_path(data_dir, "locations"))


def read_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(S.RAW_PAYLOADS).parquet(table_path(data_dir, "raw_payloads"))


def read_relay_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(S.RELAY_PAYLOADS).parquet(table_path(data_dir, "relay_payloads"))


def read_endpoint_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.ENDPOINT_ANSWERS).parquet(table_path(data_dir, "endpoint_answers"))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(data_dir, "observations"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored observation table at ``path``, one file or a day-partitioned folder, as last published."""
    use_utc(spark)
    return read_days(spark, path, S.OBSERVATIONS, "obs_date")


def ensure_table(spark: SparkSession, path: str) -> DataFrame:
    """Open the stored table, creating it empty with the declared schema when absent."""
    use_utc(spark)
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], S.OBSERVATIONS)
        empty.write.mode("errorifexists").partitionBy("obs_date").parquet(path)
    return read_table(spark, path)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


__all__ = [
    "ensure_table",
    "read_endpoint_answers",
    "read_locations",
    "read_observations",
    "read_raw_payloads",
    "read_relay_payloads",
    "read_table",
    "table_exists",
    "table_path",
]

