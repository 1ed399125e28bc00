"""The six fixed reports over the stored observation table.

Each takes the stored table as a DataFrame and returns a lazy result.  All but
the wind report leave out anomalous rows.  Means are exact decimal means
rounded half away from zero; min and max are rounded from their shortest
decimal form.  Each report has a DuckDB statement beside it that states the
same result over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.functions import (
    exact_mean,
    hundredths_to_double,
    mean_from_micro,
    mean_hundredths,
    micro_units,
    round2,
)

def temp():
    return F.col("temperature_c")


def ts():
    return F.col("timestamp")


def utc_date(column: str = "timestamp"):
    """UTC day of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(F.col(column)).alias("date")


def utc_month(column: str = "timestamp"):
    """'yyyy-MM' label of a timestamp's UTC month."""
    return F.date_format(F.col(column), "yyyy-MM").alias("month")


def plausible(obs: DataFrame) -> DataFrame:
    """Rows whose temperature was not flagged when loaded."""
    return obs.filter(~F.col("anomaly_flag"))


def avg_daily_temp(obs: DataFrame) -> DataFrame:
    """Daily mean, min and max temperature per city, anomalies left out."""
    return (
        plausible(obs)
        .groupBy("city", utc_date())
        .agg(
            exact_mean(temp()).alias("avg_temp_c"),
            round2(F.min(temp())).alias("min_temp_c"),
            round2(F.max(temp())).alias("max_temp_c"),
        )
        .orderBy("city", "date")
    )


def hottest_coldest_hours(obs: DataFrame) -> DataFrame:
    """Hottest and coldest reading per city; ties go to the earliest time.

    Two ``min(struct)`` aggregates per city replace two row_number windows,
    so a city with a third of all rows is reduced inside each task instead of
    being sorted by one.  A row that is both appears once, as 'hottest'.
    """
    per_city = plausible(obs).groupBy("city").agg(
        F.min(F.struct((-temp()).alias("k"), ts().alias("ts"), temp().alias("t"))).alias("hot"),
        F.min(F.struct(temp().alias("k"), ts().alias("ts"), temp().alias("t"))).alias("cold"),
    )
    hot = F.struct(F.col("hot.ts").alias("timestamp"), F.col("hot.t").alias("temperature_c"),
                   F.lit("hottest").alias("label"))
    cold = F.when(
        F.col("cold.ts") != F.col("hot.ts"),
        F.struct(F.col("cold.ts").alias("timestamp"), F.col("cold.t").alias("temperature_c"),
                 F.lit("coldest").alias("label")),
    )
    return (
        per_city.select("city", F.inline(F.filter(F.array(hot, cold), lambda r: r.isNotNull())))
        .orderBy("city", "label")
    )


def daily_peak_wind(obs: DataFrame) -> DataFrame:
    """Rounded peak wind per city and day, anomalous rows included."""
    return obs.groupBy("city", utc_date()).agg(
        round2(F.max("wind_speed_kmh")).alias("max_wind_kmh"))


def leaders_per_day(daily: DataFrame, value: str) -> DataFrame:
    """Rows of ``daily`` whose ``value`` equals the day's greatest; ties all kept."""
    w = Window.partitionBy("date").orderBy(F.col(value).desc())
    return daily.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def windiest_city_per_day(obs: DataFrame) -> DataFrame:
    """City or cities with the highest rounded peak wind each day."""
    return (
        leaders_per_day(daily_peak_wind(obs), "max_wind_kmh")
        .select("city", "date", "max_wind_kmh")
        .orderBy("date", "city")
    )


def monthly_temp_trend(obs: DataFrame) -> DataFrame:
    """Monthly mean per city and its change from the previous month with data.

    The change is taken between exact means and rounded once.
    """
    monthly = plausible(obs).groupBy("city", utc_month()).agg(
        F.sum(micro_units(temp())).alias("s"), F.count(temp()).alias("n"))
    w = Window.partitionBy("city").orderBy("month")
    mean = mean_hundredths(F.col("s"), F.col("n"))
    prev = mean_hundredths(F.lag("s").over(w), F.lag("n").over(w))
    return (
        monthly.select(
            "city",
            "month",
            mean_from_micro(F.col("s"), F.col("n")).alias("avg_temp_c"),
            hundredths_to_double(mean - prev).alias("mom_change_c"),
        )
        .orderBy("city", "month")
    )


def rank_desc_within(rows: DataFrame, group: str, value: str, rank_name: str) -> DataFrame:
    """``rank_name`` = 1 + rows of the same ``group`` with a strictly greater ``value``.

    Counts per distinct (group, value) are ranked with a running sum and joined
    back, so no task ever sorts a whole group; the distinct values of a group
    are few next to its rows.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(
        group, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).alias(rank_name))
    return rows.join(ranks, [group, value], "inner")


def hourly_temp_rank(obs: DataFrame) -> DataFrame:
    """Every plausible reading ranked within its city, hottest first, ties sharing a rank."""
    rows = plausible(obs).select("city", "timestamp", "temperature_c")
    ranked = rank_desc_within(rows, "city", "temperature_c", "temp_rank_in_city")
    return ranked.select("city", "timestamp", "temperature_c", "temp_rank_in_city").orderBy(
        "city", "temp_rank_in_city", "timestamp")


def high_variance_days(obs: DataFrame, threshold: float = S.VARIANCE_THRESHOLD) -> DataFrame:
    """City-days whose rounded max - min temperature is strictly above ``threshold``."""
    daily = plausible(obs).groupBy("city", utc_date()).agg(
        F.max(temp()).alias("hi"), F.min(temp()).alias("lo"))
    spread = F.round(F.col("hi").cast("decimal(22,12)") - F.col("lo").cast("decimal(22,12)"), 2)
    return (
        daily.select(
            "city",
            "date",
            spread.cast("double").alias("temp_range_c"),
            round2(F.col("hi")).alias("max_temp_c"),
            round2(F.col("lo")).alias("min_temp_c"),
        )
        .filter(F.col("temp_range_c") > threshold)
        .orderBy(F.col("temp_range_c").desc(), "city", "date")
    )


# Name -> report, in the order the batch runs and exports them.
REPORTS = {
    "avg_daily_temp": avg_daily_temp,
    "hottest_coldest_hours": hottest_coldest_hours,
    "windiest_city_per_day": windiest_city_per_day,
    "monthly_temp_trend": monthly_temp_trend,
    "hourly_temp_rank": hourly_temp_rank,
    "high_variance_days": high_variance_days,
}


# DuckDB statements stating each report over views named like the tables.
# An exact mean rounded half away from zero, from integer millionths s over n rows:
#   sign(s) * ((2 * |s| + n * 10^4) // (2 * n * 10^4)) / 100
_UTC_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_UTC_MONTH = "strftime(timezone('UTC', \"timestamp\"), '%Y-%m')"
_MICRO = "CAST(round(temperature_c * 1000000) AS HUGEINT)"


def _rounded_mean(s: str, n: str) -> str:
    return (f"CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) AS DOUBLE) / 100")


AVG_DAILY_TEMP_SQL = f"""
SELECT city, {_UTC_DAY} AS date,
       {_rounded_mean(f'sum({_MICRO})', 'count(*)')} AS avg_temp_c,
       round(min(temperature_c), 2) AS min_temp_c,
       round(max(temperature_c), 2) AS max_temp_c
FROM observations WHERE NOT anomaly_flag
GROUP BY 1, 2 ORDER BY 1, 2
"""

HOTTEST_COLDEST_HOURS_SQL = """
WITH p AS (SELECT city, "timestamp", temperature_c FROM observations WHERE NOT anomaly_flag),
hi AS (SELECT city, arg_min("timestamp", (-temperature_c, "timestamp")) AS ts, max(temperature_c) AS t
       FROM p GROUP BY city),
lo AS (SELECT city, arg_min("timestamp", (temperature_c, "timestamp")) AS ts, min(temperature_c) AS t
       FROM p GROUP BY city)
SELECT city, ts AS "timestamp", t AS temperature_c, 'hottest' AS label FROM hi
UNION ALL
SELECT lo.city, lo.ts, lo.t, 'coldest' FROM lo JOIN hi USING (city) WHERE lo.ts <> hi.ts
ORDER BY city, label
"""

WINDIEST_CITY_PER_DAY_SQL = f"""
WITH d AS (
  SELECT city, {_UTC_DAY} AS date, round(max(wind_speed_kmh), 2) AS max_wind_kmh
  FROM observations GROUP BY 1, 2),
best AS (SELECT date, max(max_wind_kmh) AS top FROM d GROUP BY date)
SELECT d.city, d.date, d.max_wind_kmh FROM d JOIN best ON d.date = best.date AND d.max_wind_kmh = best.top
ORDER BY d.date, d.city
"""

MONTHLY_TEMP_TREND_SQL = f"""
WITH m AS (
  SELECT city, {_UTC_MONTH} AS month, sum({_MICRO}) AS s, CAST(count(*) AS HUGEINT) AS n
  FROM observations WHERE NOT anomaly_flag GROUP BY 1, 2),
l AS (
  SELECT *, lag(s) OVER (PARTITION BY city ORDER BY month) AS ps,
            lag(n) OVER (PARTITION BY city ORDER BY month) AS pn FROM m)
SELECT city, month, {_rounded_mean('s', 'n')} AS avg_temp_c,
       CASE WHEN ps IS NULL THEN NULL
            ELSE {_rounded_mean('(s * pn - ps * n)', '(n * pn)')} END AS mom_change_c
FROM l ORDER BY city, month
"""

HOURLY_TEMP_RANK_SQL = """
SELECT city, "timestamp", temperature_c,
       CAST(rank() OVER (PARTITION BY city ORDER BY temperature_c DESC) AS BIGINT) AS temp_rank_in_city
FROM observations WHERE NOT anomaly_flag
ORDER BY city, temp_rank_in_city, "timestamp"
"""

HIGH_VARIANCE_DAYS_SQL = f"""
SELECT * FROM (
  SELECT city, {_UTC_DAY} AS date,
         CAST(round(CAST(max(temperature_c) AS DECIMAL(20,6)) - CAST(min(temperature_c) AS DECIMAL(20,6)), 2) AS DOUBLE) AS temp_range_c,
         round(max(temperature_c), 2) AS max_temp_c,
         round(min(temperature_c), 2) AS min_temp_c
  FROM observations WHERE NOT anomaly_flag GROUP BY 1, 2)
WHERE temp_range_c > 10.0
ORDER BY temp_range_c DESC, city, date
"""
