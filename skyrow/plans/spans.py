"""How many cities reported over any span of days, from one stored summary for each day.

A summary holds the day's row count and a sketch of its city names.  Sketches of several
days merge without counting a city twice, so no span needs the observations again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrow.sources.days import path_exists, read_days, replace_days

#: Size of a sketch as a power of two; its error is below 1 % two times in three, and below 5 % all but always.
SKETCH = 14
SUMMARY = T.StructType().add("day", "date").add("readings", "long").add("cities", "binary")


def summarise_days(obs: DataFrame, summaries: str, days: Sequence[dt.date] | None = None) -> None:
    """Store the summaries of ``days`` (all by default), reading only their observations and replacing older summaries."""
    spark: SparkSession = obs.sparkSession
    if not path_exists(spark, summaries):
        spark.createDataFrame([], SUMMARY).write.partitionBy("day").parquet(summaries)
    if days is not None:
        obs = obs.where(F.col("obs_date").isin(list(days)))
    rows = obs.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), F.hll_sketch_agg("city", F.lit(SKETCH)).alias("cities")).checkpoint()
    replace_days(rows.repartition(1), summaries, "day", [r["day"] for r in rows.select("day").collect()] if days is None else list(days))


def reporting_cities(spark: SparkSession, summaries: str, spans: Sequence[int]) -> DataFrame:
    """Readings and different cities in the ``spans`` of days up to each day, the day itself included."""
    stored = read_days(spark, summaries, SUMMARY, "day")
    last = stored.agg(F.max("day").alias("last"), F.min("day").alias("first"))
    counted = stored.join(F.broadcast(last)).withColumn("span_days", F.explode(F.array(*[F.lit(n) for n in spans])))
    covered = F.sequence("day", F.least("last", F.date_add("day", F.col("span_days") - 1)))
    found = counted.withColumn("date", F.explode(covered)).groupBy("date", "span_days").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities"))
    every = last.select(F.explode(F.sequence("first", "last")).alias("date")).withColumn("span_days", F.explode(F.array(*[F.lit(n) for n in spans])))
    nothing = F.lit(0).cast("long")
    return every.join(found, ["date", "span_days"], "left").select(
        "date", "span_days", F.coalesce("readings", nothing).alias("readings"), F.coalesce("cities", nothing).alias("cities"))
