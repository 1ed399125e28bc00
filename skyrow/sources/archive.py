"""Raw archive: every successful fetch kept as JSON, partitioned by landing day.

Appending is idempotent: payloads already archived for a landing day are not
written again, so any day can be replayed later exactly as it landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.functions import city_slug
from skyrow.operators.payloads import distinct_payloads
from skyrow.sources.tables import table_exists


# Fetch times keep their microseconds; archives with milliseconds are read too.
WRITTEN_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
READ_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def archive_rows(raw: DataFrame) -> DataFrame:
    """Successful fetches in archive layout, one row per payload_seq."""
    return (
        distinct_payloads(raw)
        .select("payload_seq", "city", city_slug(F.col("city")).alias("city_slug"),
                "batch_ts", "body", "ingest_date")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ARCHIVE).option("timestampFormat", READ_TIME).json(path).select(*[f.name for f in S.ARCHIVE.fields])


def write_archive(spark: SparkSession, raw: DataFrame, path: str) -> int:
    """Append the successful fetches of ``raw`` not yet archived; return how many were written."""
    rows = archive_rows(raw)
    if table_exists(spark, path):
        days = [r["ingest_date"] for r in rows.select("ingest_date").distinct().collect()]
        seen = read_archive(spark, path).filter(F.col("ingest_date").isin(days)).select("payload_seq")
        rows = rows.join(seen, "payload_seq", "left_anti")
    rows = rows.persist()
    try:
        n = rows.count()
        if n:
            rows.write.mode("append").partitionBy("ingest_date").option("timestampFormat", WRITTEN_TIME).json(path)
        return n
    finally:
        rows.unpersist()


def latest_per_city(rows: DataFrame, day: dt.date) -> DataFrame:
    """Per city, the landed payload of ``day`` with the greatest batch_ts, then payload_seq."""
    landed = rows.filter((F.col("ingest_date") == F.lit(day)) & F.col("body").isNotNull())
    w = Window.partitionBy("city").orderBy(F.col("batch_ts").desc(), F.col("payload_seq").desc())
    return (
        landed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        .select("payload_seq", "city", "batch_ts", "body")
    )


def replay_archive_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """Each city's latest archived payload of landing day ``day``; empty when nothing landed."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], "payload_seq bigint, city string, batch_ts timestamp, body string")
    return latest_per_city(read_archive(spark, path), day)


def latest_landing_day(raw: DataFrame) -> dt.date | None:
    return raw.agg(F.max("ingest_date")).first()[0]
