"""Streaming monitors that keep small results current as rows arrive.

Aggregation state lives in the checkpoint.  Each trigger writes the complete
result into a new folder ``epoch=<id>`` below the output folder and nothing
is ever deleted; :func:`latest_result` reads the newest one.  A replayed
trigger whose folder was already committed is skipped, so a restart from the
checkpoint gives the same final answer.  No watermark is set: late rows for
any day are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyrow import schema as S
from skyrow.functions import mean_from_micro, micro_units, round2
from skyrow.operators.clean import ARRIVAL_ORDER, FETCH_ORDER, clean_batch, keep_newest
from skyrow.operators.load import batch_days, stable
from skyrow.operators.revisions import fetched_readings
from skyrow.plans.reports import leaders_per_day
from skyrow.session import use_utc
from skyrow.streaming.ingest import landed_stream
from skyrow.sources.tables import table_exists

# Keys the anomaly monitor has seen; declared, since the state may hold no file yet.
SEEN = "city string, timestamp timestamp, anomaly_flag boolean, date date, epoch bigint"


def table_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table's files as an append-only stream."""
    use_utc(spark)
    reader = spark.readStream.schema(S.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table)


def _start(df: DataFrame, mode: str, each, checkpoint_dir: str) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(each)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def _epoch_path(out_dir: str, epoch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/epoch={epoch_id}"


def _write_epoch(session: SparkSession, df: DataFrame, out_dir: str, epoch_id: int) -> None:
    """Write one trigger's result once; a committed folder from an earlier attempt is kept."""
    path = _epoch_path(out_dir, epoch_id)
    if table_exists(session, f"{path}/_SUCCESS"):
        return
    df.write.mode("append").parquet(path)


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete result a monitor wrote below ``out_dir``."""
    everything = spark.read.parquet(out_dir)
    newest = everything.agg(F.max("epoch")).first()[0]
    return everything.filter(F.col("epoch") == newest).drop("epoch")


def stream_daily_stats(spark: SparkSession, table: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily exact mean, min and max temperature per city, anomalies left out."""
    rows = table_stream(spark, table, max_files_per_trigger).filter(~F.col("anomaly_flag"))
    t = F.col("temperature_c")
    agg = rows.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.sum(micro_units(t)).alias("s"), F.count(t).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi"))

    def each(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch.sparkSession, batch.select(
            "city", "date", mean_from_micro(F.col("s"), F.col("n")).alias("avg_temp_c"),
            round2(F.col("lo")).alias("min_temp_c"), round2(F.col("hi")).alias("max_temp_c")), out_dir, epoch_id)

    return _start(agg, "complete", each, checkpoint_dir)


def stream_windiest_city(spark: SparkSession, table: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Windiest city or cities per day, anomalous rows included."""
    rows = table_stream(spark, table, max_files_per_trigger)
    agg = rows.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.max("wind_speed_kmh").alias("peak"))

    def each(batch: DataFrame, epoch_id: int) -> None:
        daily = batch.select("city", "date", round2(F.col("peak")).alias("max_wind_kmh"))
        _write_epoch(batch.sparkSession, leaders_per_day(daily, "max_wind_kmh").select(
            "city", "date", "max_wind_kmh"), out_dir, epoch_id)

    return _start(agg, "complete", each, checkpoint_dir)


def stream_extract_summary(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per landing day: payloads, failures, time points and cities; copies count once.

    Copies are dropped by a stateful de-duplication on payload_seq, so a copy
    arriving in a later micro-batch is not counted again.
    """
    raw = landed_stream(spark, landing_dir, max_files_per_trigger)
    ok = F.col("body").isNotNull()
    points = F.coalesce(F.size(F.from_json("body", S.BODY_TIMES)["hourly"]["time"]), F.lit(0))
    facts = raw.select(
        "payload_seq", "ingest_date", "city", "error", ok.alias("ok"),
        F.when(ok, points).otherwise(0).alias("time_points")).dropDuplicates(["payload_seq"])
    agg = facts.groupBy("ingest_date").agg(
        F.count_if("ok").alias("ok"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.sum("time_points").cast("long").alias("time_points"),
        F.collect_set(F.when(F.col("ok"), F.col("city"))).alias("_cities"),
    )

    def each(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch.sparkSession, batch.select(
            "ingest_date", "ok", "failed", "time_points",
            F.size("_cities").cast("long").alias("cities")), out_dir, epoch_id)

    return _start(agg, "complete", each, checkpoint_dir)


def stream_anomaly_counts(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean rows and anomalies per city and day of the clean batches built from landed payloads.

    The keys seen so far are kept in a state table partitioned by day and
    micro-batch: each micro-batch keeps its first reading per key in arrival
    order, drops keys that earlier micro-batches stored for the same days
    (reading only those day partitions) and appends its new keys.  A marker
    written after the append makes a replayed micro-batch a no-op, and a replay
    after a crash between the two finds its own keys already stored; the state
    is never rewritten.
    """
    raw = landed_stream(spark, landing_dir, max_files_per_trigger)

    def each(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        done = f"{state_dir.rstrip('/')}/_epochs/{epoch_id}"
        if table_exists(session, f"{done}/_SUCCESS"):
            return
        clean = clean_batch(batch, order=ARRIVAL_ORDER).select(
            "city", "timestamp", F.to_date("timestamp").alias("date"), "anomaly_flag")
        if table_exists(session, state_dir):
            days = [r["date"] for r in clean.select("date").distinct().collect()]
            seen = (session.read.schema(SEEN).parquet(state_dir)
                    .filter(F.col("date").isin(days) & (F.col("epoch") <= epoch_id))
                    .select("city", "timestamp"))
            clean = clean.join(seen, ["city", "timestamp"], "left_anti")
        clean.withColumn("epoch", F.lit(epoch_id)).write.mode("append").partitionBy("date", "epoch").parquet(state_dir)
        session.createDataFrame([(epoch_id,)], "epoch bigint").write.mode("append").parquet(done)

    return _start(raw, "append", each, checkpoint_dir)


def anomaly_counts(state: DataFrame) -> DataFrame:
    """Final counts from the anomaly monitor's state table."""
    return state.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.count_if("anomaly_flag").alias("anomalies"))


# Newest readings a feed has written; declared, since the state may hold no file yet.
FEED = ("city string, timestamp timestamp, temperature_c double, humidity_pct double, wind_speed_kmh double, precipitation_mm double, "
        "weather_code int, batch_ts timestamp, payload_seq bigint, pos int, date date, epoch bigint")


def stream_latest_readings(spark: SparkSession, landing_dir: str, feed_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Feed of the newest fetched reading of every city and hour.

    Each micro-batch appends only rows that are new or replace an older fetch, to one folder
    for each day and micro-batch, and reads only what the feed holds for the days it touches.
    A payload that lands late never replaces a newer fetch.  :func:`current_readings` reads
    the newest row of each key, so rows written twice by a replayed micro-batch do no harm.
    """
    raw = landed_stream(spark, landing_dir, max_files_per_trigger)

    def each(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        newest = stable(keep_newest(fetched_readings(batch)).withColumn("date", F.to_date("timestamp")))
        if table_exists(session, feed_dir):
            known = session.read.schema(FEED).parquet(feed_dir).where(F.col("date").isin(batch_days(newest)))
            order = F.struct(*FETCH_ORDER)
            best = known.groupBy(*S.KEY).agg(F.max(order).alias("_known"))
            same = [newest[k].eqNullSafe(best[k]) for k in S.KEY]
            newest = newest.join(best, same, "left").where(F.col("_known").isNull() | (order > F.col("_known"))).select(newest["*"])
        newest.withColumn("epoch", F.lit(epoch_id)).write.mode("append").partitionBy("date", "epoch").parquet(feed_dir)

    return _start(raw, "append", each, checkpoint_dir)


def current_readings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The newest reading of every city and hour that a feed holds, with its fetch time."""
    rows = spark.read.schema(FEED).parquet(feed_dir).drop("date", "epoch")
    return keep_newest(rows).select(*S.KEY, *S.MEASURES, F.col("batch_ts").alias("fetched_at"))
