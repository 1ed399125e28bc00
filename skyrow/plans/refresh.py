"""Reports kept up to date from stored daily totals.

A load touches few days.  The totals of those days are computed again from their stored
rows alone, and replace the old ones together; the reports come from the totals of all
days, one row for each city and day.  Since totals are never added to, a refresh that
failed can be repeated.  The days of a load are noted before it begins, so a later
refresh also covers days of a load that stopped halfway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrow import schema as S
from skyrow.functions import hundredths_to_double, mean_from_micro, mean_hundredths, micro_units, round2
from skyrow.operators.load import batch_days, insert_if_absent, stable
from skyrow.plans import reports
from skyrow.plans.jobs import ReportOutcome, report_batch
from skyrow.sources.days import path_exists, read_days, replace_days
from skyrow.sources.tables import read_table

_EXTREME = T.StructType().add("t", "double").add("timestamp", "timestamp")
TOTALS = (T.StructType().add("city", "string").add("date", "date").add("readings", "long").add("plausible", "long")
          .add("sum_micro", "decimal(38,6)").add("hottest", _EXTREME).add("coldest", _EXTREME).add("max_wind", "double"))


def daily_totals(obs: DataFrame) -> DataFrame:
    """Per city and day, all that the daily, monthly and extreme-value reports need of its readings."""
    t, ok = F.col("temperature_c"), ~F.col("anomaly_flag")
    extreme = lambda sign: F.min(F.when(ok, F.struct((sign * t).alias("k"), F.col("timestamp"), t.alias("t"))))
    found = obs.groupBy("city", reports.utc_date()).agg(
        F.count("*").alias("readings"), F.count_if(ok).alias("plausible"), F.sum(F.when(ok, micro_units(t))).cast("decimal(38,6)").alias("sum_micro"),
        extreme(-1).alias("hot"), extreme(1).alias("cold"), F.max("wind_speed_kmh").alias("max_wind"))
    pair = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.t").alias("t"), F.col(f"{c}.timestamp").alias("timestamp")))
    return found.select("city", "date", "readings", "plausible", "sum_micro", pair("hot").alias("hottest"), pair("cold").alias("coldest"), "max_wind")


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    return read_days(spark, totals, TOTALS, "date")


def _mean() -> Column:
    return F.when(F.col("plausible") > 0, mean_from_micro(F.col("sum_micro"), F.col("plausible")))


def _with_readings(totals: DataFrame) -> DataFrame:
    return totals.where("plausible > 0")


def avg_daily_temp(totals: DataFrame) -> DataFrame:
    return _with_readings(totals).select("city", "date", _mean().alias("avg_temp_c"), round2(F.col("coldest.t")).alias("min_temp_c"),
                                         round2(F.col("hottest.t")).alias("max_temp_c")).orderBy("city", "date")


def hottest_coldest_hours(totals: DataFrame) -> DataFrame:
    """The extreme readings of each day hold those of all days, so the full report runs on them."""
    both = _with_readings(totals).select("city", F.explode(F.array("hottest", "coldest")).alias("r"))
    return reports.hottest_coldest_hours(both.select("city", "r.timestamp", F.col("r.t").alias("temperature_c"), F.lit(False).alias("anomaly_flag")))


def windiest_city_per_day(totals: DataFrame) -> DataFrame:
    daily = totals.select("city", "date", round2(F.col("max_wind")).alias("max_wind_kmh"))
    return reports.leaders_per_day(daily, "max_wind_kmh").orderBy("date", "city")


def monthly_temp_trend(totals: DataFrame) -> DataFrame:
    monthly = _with_readings(totals).groupBy("city", reports.utc_month("date")).agg(F.sum("sum_micro").alias("s"), F.sum("plausible").alias("n"))
    before = Window.partitionBy("city").orderBy("month")
    change = mean_hundredths(F.col("s"), F.col("n")) - mean_hundredths(F.lag("s").over(before), F.lag("n").over(before))
    return monthly.select("city", "month", mean_from_micro(F.col("s"), F.col("n")).alias("avg_temp_c"),
                          hundredths_to_double(change).alias("mom_change_c")).orderBy("city", "month")


def high_variance_days(totals: DataFrame, threshold: float = S.VARIANCE_THRESHOLD) -> DataFrame:
    hi, lo = F.col("hottest.t"), F.col("coldest.t")
    spread = F.round(hi.cast("decimal(22,12)") - lo.cast("decimal(22,12)"), 2).cast("double")
    return (_with_readings(totals).select("city", "date", spread.alias("temp_range_c"), round2(hi).alias("max_temp_c"), round2(lo).alias("min_temp_c"))
            .where(F.col("temp_range_c") > threshold).orderBy(F.col("temp_range_c").desc(), "city", "date"))


#: The reports that daily totals suffice for.  The rank of every single reading needs the readings.
FROM_TOTALS = {f.__name__: f for f in (avg_daily_temp, hottest_coldest_hours, windiest_city_per_day, monthly_temp_trend, high_variance_days)}


def refresh_totals(spark: SparkSession, table: str, totals: str, days: list[dt.date]) -> None:
    """Compute the totals of ``days`` again from the stored rows of those days."""
    touched = read_table(spark, table).where(F.col("obs_date").isin(days))
    replace_days(daily_totals(touched).repartitionByRange("date", "city"), totals, "date", days)


def _open_days(spark: SparkSession, totals: str) -> tuple[list[dt.date], int]:
    """Days noted by loads that no refresh has covered yet, and the number of the last note."""
    notes = f"{totals.rstrip('/')}/_notes"
    if not path_exists(spark, notes):
        return [], 0
    rows = spark.read.schema("day date, turn long, done boolean").parquet(notes)
    last = rows.groupBy("day").agg(F.max("turn").alias("turn"), F.max_by("done", "turn").alias("done")).collect()
    return sorted(r["day"] for r in last if not r["done"]), max((r["turn"] for r in last), default=0)


def _note(spark: SparkSession, totals: str, days: list[dt.date], turn: int, done: bool) -> None:
    rows = spark.createDataFrame([(d, turn, done) for d in days], "day date, turn long, done boolean")
    rows.coalesce(1).write.mode("append").parquet(f"{totals.rstrip('/')}/_notes")


def load_and_refresh(spark: SparkSession, batch: DataFrame, table: str, totals: str, loaded_at: dt.datetime,
                     reports_dir: str | None = None) -> tuple[DataFrame, list[ReportOutcome]]:
    """Insert the unseen rows of a clean batch, then bring totals and the six reports up to date.

    Returns the daily totals as :func:`totals_report` shows them, and what came of each report.
    Without stored totals the first call works through the whole table once.
    """
    batch = stable(batch)
    if path_exists(spark, totals):
        days = batch_days(batch)
    else:
        spark.createDataFrame([], TOTALS).write.partitionBy("date").parquet(totals)
        days = sorted({*batch_days(batch), *batch_days(read_table(spark, table))})
    left, turn = _open_days(spark, totals)
    if days:
        _note(spark, totals, days, turn + 1, False)
    inserted = insert_if_absent(spark, batch, table, loaded_at).rows
    touched = sorted({*days, *left})
    if touched:
        refresh_totals(spark, table, totals, touched)
        _note(spark, totals, touched, turn + 2, True)
    current = read_totals(spark, totals)
    outcomes = []
    if reports_dir:
        outcomes = report_batch(current, reports_dir, FROM_TOTALS)
        outcomes += report_batch(read_table(spark, table), reports_dir, {"hourly_temp_rank": reports.hourly_temp_rank})
    return totals_report(current, inserted), outcomes


def totals_report(totals: DataFrame, inserted: DataFrame) -> DataFrame:
    """Readings, new ones among them, temperatures and peak wind of each city and day with rows."""
    new = inserted.groupBy("city", reports.utc_date()).agg(F.count("*").alias("new_rows"))
    return totals.join(new, ["city", "date"], "left").select(
        "city", "date", "readings", F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"), _mean().alias("avg_temp_c"),
        round2(F.col("coldest.t")).alias("min_temp_c"), round2(F.col("hottest.t")).alias("max_temp_c"), round2(F.col("max_wind")).alias("max_wind_kmh"))
