"""Incremental ingest: landed payload files as a stream into the stored table.

Each micro-batch is cleaned in arrival order (ingest_date, payload_seq,
position) and loaded insert-if-absent.  The stored table is the state: a key
already stored is never inserted again, whatever its age, so no watermark is
needed and a replayed micro-batch inserts nothing twice.  The checkpoint
records which landed files were consumed, so a restart resumes after them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyrow import schema as S
from skyrow.operators.clean import ARRIVAL_ORDER, clean_batch
from skyrow.operators.load import insert_if_absent
from skyrow.plans.jobs import report_batch
from skyrow.session import use_utc
from skyrow.sources.tables import read_table, table_exists


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing-area Parquet files as an unbounded stream with the landing schema."""
    use_utc(spark)
    reader = spark.readStream.schema(S.RAW_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def ingest_micro_batch(
    spark: SparkSession, batch: DataFrame, table: str, reports_dir: str | None,
    loaded_at: dt.datetime | None = None, replayed: bool = False,
) -> int:
    """Clean one micro-batch, insert its unseen keys and refresh the reports if any were new.

    A ``replayed`` batch refreshes them in any case: it may have stopped after its insert.
    """
    clean = clean_batch(batch, order=ARRIVAL_ORDER)
    result = insert_if_absent(spark, clean, table, loaded_at or _utc_now())
    if reports_dir and (result.inserted or replayed):
        report_batch(read_table(spark, table), reports_dir)
    return result.inserted


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint_dir: str,
    reports_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = f"{S.REFRESH_HOURS} hours",
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are consumed."""
    stream = landed_stream(spark, landing_dir, max_files_per_trigger)

    def each(batch: DataFrame, epoch_id: int) -> None:
        session, begun = batch.sparkSession, f"{checkpoint_dir.rstrip('/')}/begun/{epoch_id}"
        replayed = table_exists(session, begun)
        if reports_dir and not replayed:
            session.range(1).write.mode("append").parquet(begun)
        ingest_micro_batch(session, batch, table, reports_dir, replayed=replayed)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
