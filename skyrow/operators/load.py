"""Insert-if-absent load of a clean batch into the stored observation table.

The table is Parquet partitioned by ``obs_date``, and this load only appends
to it; stored rows never change.  A batch row is new when no stored row has its
exact (city, timestamp).  The stored side of that anti-join is read only for
the days the batch touches, so a load scans a few partitions, not the table.

New rows get ids above every stored id.  The highest id handed out is kept
in a one-row file beside the day partitions, written before each append, so
a load does not scan the id column of the whole table.  The rows to insert are
checkpointed first: that fixes their partitioning, so the per-partition id
offsets stay valid if a task is retried, and the append never races the read
of the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.operators.clean import CLEAN_OBSERVATIONS_SQL
from skyrow.session import checkpoint_root, utc
from skyrow.sources.days import append_rows
from skyrow.sources.tables import ensure_table, read_table, table_exists

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def batch_days(batch: DataFrame) -> list[dt.date]:
    """Distinct UTC days of a batch: at most one per calendar day, so small to collect."""
    rows = batch.select(F.to_date("timestamp").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def stored_keys(stored: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """(city, timestamp) of stored rows, read only from the given day partitions."""
    keys = stored.select("city", "timestamp", "obs_date")
    if days is not None:
        keys = keys.filter(F.col("obs_date").isin(days))
    return keys.select("city", "timestamp")


def new_keys(batch: DataFrame, stored: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Batch rows whose (city, timestamp) matches no stored row; NULL keys are left out.

    With ``days`` (the batch's distinct days, see :func:`batch_days`) only those
    day partitions of the stored table are read.
    """
    usable = batch.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    return usable.join(stored_keys(stored, days), ["city", "timestamp"], "left_anti")


def day_ordered(rows: DataFrame) -> DataFrame:
    """Range-partition rows by (day, city): each task writes few day folders, and a
    day holding many rows is still split across tasks."""
    return rows.repartitionByRange(F.to_date("timestamp"), F.col("city"))


# DuckDB statements stating what a load of the clean batch does, over views named like the tables.
NEW_KEYS_ANTI_JOIN_SQL = f"""
SELECT c.* FROM ({CLEAN_OBSERVATIONS_SQL}) c
WHERE c.city IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM observations o WHERE o.city = c.city AND o."timestamp" = c."timestamp")
"""

LOAD_COUNTS_SQL = f"""
WITH b AS (SELECT count(*) AS batch_rows FROM ({CLEAN_OBSERVATIONS_SQL})),
i AS (SELECT count(*) AS inserted FROM ({NEW_KEYS_ANTI_JOIN_SQL}))
SELECT batch_rows, inserted, batch_rows - inserted AS already_stored,
       (SELECT count(*) FROM observations) + inserted AS stored_after
FROM b, i
"""


def max_stored_id(stored: DataFrame) -> int:
    """The largest stored id, by a scan of the id column (0 for an empty table)."""
    value = stored.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


# Folder beside the day partitions holding the highest id handed out so far.
# Readers of the table skip it: Spark ignores paths whose name starts with '_'.
HIGH_WATER = "_id_high_water"


def _high_water_path(table: str) -> str:
    return f"{table.rstrip('/')}/{HIGH_WATER}"


def reserved_max_id(spark: SparkSession, table: str, stored: DataFrame) -> int:
    """Highest id already used or reserved: the high-water mark if kept, else a scan."""
    path = _high_water_path(table)
    if table_exists(spark, path):
        row = spark.read.parquet(path).agg(F.max("max_id")).first()
        if row is not None and row[0] is not None:
            return max(int(row[0]), 0)
    return max_stored_id(stored)


def reserve_ids(spark: SparkSession, table: str, max_id: int) -> None:
    """Record ``max_id`` as handed out, before rows carrying those ids are written.

    Each load appends one one-row file and readers take the maximum, so no
    earlier mark is ever removed.  A load that fails after this leaves a gap
    in the ids, never a repeat.
    """
    spark.createDataFrame([(max_id,)], "max_id bigint").coalesce(1).write.mode("append").parquet(
        _high_water_path(table))


def with_audit_columns(rows: DataFrame, loaded_at: dt.datetime, first_id: int) -> DataFrame:
    """Add id (distinct, from ``first_id`` upward), ``loaded_at`` and ``obs_date``.

    ``rows`` must have a fixed partitioning (checkpointed or read from files):
    ids are a per-partition offset, from a small count per partition, plus the
    row position inside the partition.
    """
    pid = F.spark_partition_id()
    counts = rows.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["p"]: r["n"] for r in counts}
    offsets = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=first_id))
    base = F.get(F.lit(offsets).cast("array<bigint>"), pid)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return rows.select(
        (base + position).cast("long").alias("id"),
        *[c for c in S.CLEAN_COLUMNS if c != "anomaly_flag"],
        F.coalesce(F.col("anomaly_flag"), F.lit(False)).alias("anomaly_flag"),
        F.lit(utc(loaded_at)).cast("timestamp").alias("loaded_at"),
        F.to_date("timestamp").alias("obs_date"),
    )


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class LoadResult:
    batch_rows: int
    inserted: int
    rows: DataFrame

    @property
    def already_stored(self) -> int:
        return self.batch_rows - self.inserted


def prepare_load(
    spark: SparkSession, batch: DataFrame, table: str, loaded_at: dt.datetime
) -> DataFrame:
    """Rows that a load of ``batch`` into ``table`` would insert, with audit columns."""
    stored = read_table(spark, table) if table_exists(spark, table) else spark.createDataFrame([], S.OBSERVATIONS)
    days = batch_days(batch)
    fresh = stable(day_ordered(new_keys(batch, stored, days).select(*S.CLEAN_COLUMNS)))
    return with_audit_columns(fresh, loaded_at, reserved_max_id(spark, table, stored) + 1)


def insert_if_absent(
    spark: SparkSession, batch: DataFrame, table: str, loaded_at: dt.datetime
) -> LoadResult:
    """Append the batch rows whose key is new; return what the load did.

    An empty batch writes nothing, and creates no table.  Loading the same
    batch again inserts nothing.
    """
    batch = batch.select(*S.CLEAN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch_rows = batch.count()
        if batch_rows == 0:
            return LoadResult(0, 0, spark.createDataFrame([], S.OBSERVATIONS))
        ensure_table(spark, table)
        rows = prepare_load(spark, batch, table, loaded_at)
        inserted = rows.count()
        if inserted:
            reserve_ids(spark, table, rows.agg(F.max("id")).first()[0])
            append_rows(rows, table, "obs_date")
        return LoadResult(batch_rows, inserted, rows)
    finally:
        batch.unpersist()


def load_counts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """What a load of ``batch`` would do to ``stored``: rows of both, inserted and already stored.

    Both are counted per key in one pass, so the batch is cleaned only once.
    """
    keys = batch.select("city", "timestamp", F.lit(1).alias("new"), F.lit(0).alias("old")).unionByName(
        stored.select("city", "timestamp", F.lit(0).alias("new"), F.lit(1).alias("old")))
    per_key = keys.groupBy("city", "timestamp").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    usable = F.col("city").isNotNull() & F.col("timestamp").isNotNull() & (F.col("old") == 0)
    totals = per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
        ("batch_rows", F.col("new")), ("inserted", F.when(usable, F.col("new"))), ("stored", F.col("old")))])
    return totals.select("batch_rows", "inserted", (F.col("batch_rows") - F.col("inserted")).alias("already_stored"),
                         (F.col("stored") + F.col("inserted")).alias("stored_after"))
