"""Sinks for reports and snapshots: CSV with a header, Snappy Parquet, and text encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.session import utc

# CSV dialect for every export: header, RFC-style doubled quotes, empty field for NULL,
# and text kept exactly (Spark trims leading and trailing spaces unless told not to).
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "dateFormat": "yyyy-MM-dd",
}

# Stands for an empty text while a snapshot is read, to tell it from NULL.
EMPTY_TEXT = "\x00"


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a header CSV folder at ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def export_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Snappy Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def snapshot_name(stamp: dt.datetime) -> str:
    return "cleaned_" + utc(stamp).strftime("%Y%m%d_%H%M%S")


def write_clean_snapshot(clean: DataFrame, out_dir: str, stamp: dt.datetime) -> str:
    """The clean batch, anomalies included, as a header CSV folder named by the run stamp."""
    path = f"{out_dir.rstrip('/')}/{snapshot_name(stamp)}"
    exact = F.concat(F.col("timestamp").cast("string"), F.lit("+00:00"))  # with fractions of a second, if any
    clean.select(*S.CLEAN_COLUMNS).withColumn("timestamp", exact).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_clean_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot read back with the clean schema."""
    fields = ", ".join(f"{f.name} {'string' if f.name == 'timestamp' else f.dataType.simpleString()}" for f in S.CLEAN.fields)
    rows = (spark.read.schema(fields).options(**CSV_OPTIONS).option("mode", "FAILFAST")
            .option("multiLine", "true").option("emptyValue", EMPTY_TEXT).csv(path))
    city = F.when(F.col("city") == EMPTY_TEXT, "").otherwise(F.col("city"))
    return rows.withColumn("city", city).withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def observations_as_text(obs: DataFrame) -> DataFrame:
    """Times as text in UTC and the flag as 0 or 1, as the exports and the original store write them."""
    return obs.select(
        "id", "city",
        F.concat(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00")).alias("timestamp"),
        "temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm", "weather_code",
        F.col("anomaly_flag").cast("int").alias("anomaly_flag"),
        F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss").alias("loaded_at"),
        F.date_format("obs_date", "yyyy-MM-dd").alias("obs_date"),
    )
