"""Further reports over the stored observation table.

Day, week and month are UTC.  City text is compared exactly.  Aggregations
are written so Spark pre-aggregates inside each task before shuffling, and
ordered computations use the per-day helpers of :mod:`skyrow.plans.series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrow.functions import (
    decimal_diff,
    exact_mean,
    exact_total,
    micro_units,
    round2,
)
from skyrow.plans.reports import (
    leaders_per_day,
    plausible,
    rank_desc_within,
    temp,
    ts,
    utc_date,
    utc_month,
)
from skyrow.plans.series import runs_by_day, trailing_window, with_previous


def daily_weather_summary(obs: DataFrame) -> DataFrame:
    """Per city and day over all rows: count, anomalies, mean humidity, total rain, peak wind."""
    return obs.groupBy("city", utc_date()).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("anomaly_flag")).alias("anomalies"),
        exact_mean(F.col("humidity_pct")).alias("avg_humidity_pct"),
        exact_total(F.col("precipitation_mm")).alias("total_precip_mm"),
        round2(F.max("wind_speed_kmh")).alias("max_wind_kmh"),
    )


def dominant_weather_code_per_day(obs: DataFrame) -> DataFrame:
    """Most frequent weather code per city and day (ties to the smallest) and its share."""
    coded = obs.filter(F.col("weather_code").isNotNull())
    per_code = coded.groupBy("city", utc_date(), "weather_code").agg(F.count(F.lit(1)).alias("n"))
    best = per_code.groupBy("city", "date").agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("weather_code").alias("code"),
                       F.col("n").alias("n"))).alias("top"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "city", "date",
        F.col("top.code").alias("weather_code"),
        F.col("top.n").alias("n"),
        (F.col("top.n") / F.col("total")).alias("share"),
    )


def daily_mean_temp(obs: DataFrame) -> DataFrame:
    return plausible(obs).groupBy("city", utc_date()).agg(exact_mean(temp()).alias("avg_temp_c"))


def hottest_city_per_day(obs: DataFrame) -> DataFrame:
    """City or cities with the highest rounded mean temperature each day."""
    return leaders_per_day(daily_mean_temp(obs), "avg_temp_c").select("city", "date", "avg_temp_c")


def monthly_city_temp_rank(obs: DataFrame) -> DataFrame:
    """Cities ranked within each month by rounded mean temperature, warmest first."""
    monthly = plausible(obs).groupBy("city", utc_month()).agg(exact_mean(temp()).alias("avg_temp_c"))
    w = Window.partitionBy("month").orderBy(F.col("avg_temp_c").desc())
    return monthly.select(
        "month", "city", "avg_temp_c", F.rank().over(w).cast("long").alias("city_rank"))


def city_latest_reading(obs: DataFrame) -> DataFrame:
    """Each city's row with the greatest timestamp, forecasts included."""
    cols = ["timestamp", "temperature_c", "wind_speed_kmh", "anomaly_flag", "loaded_at"]
    latest = obs.groupBy("city").agg(F.max(F.struct(*cols)).alias("r"))
    return latest.select("city", *[F.col(f"r.{c}").alias(c) for c in cols])


def hourly_temp_change(obs: DataFrame) -> DataFrame:
    """Change from each city's previous plausible reading, with the gap in minutes."""
    rows = plausible(obs).select("city", "timestamp", "temperature_c")
    prev = with_previous(rows, "city", "timestamp", ["temperature_c"])
    gap_us = F.unix_micros(ts()) - F.unix_micros(F.col("prev_timestamp"))
    return prev.select(
        "city", "timestamp", "temperature_c", "prev_timestamp",
        decimal_diff(temp(), F.col("prev_temperature_c")).alias("delta_c"),
        F.floor(gap_us / 60_000_000).cast("long").alias("gap_minutes"),
    )


def rolling_24h_mean_temp(obs: DataFrame) -> DataFrame:
    """Trailing 24-hour count and mean temperature at every plausible reading."""
    rows = plausible(obs).select("city", "timestamp", "temperature_c")
    rolled = trailing_window(rows, "city", "timestamp", "temperature_c", 86_400)
    return rolled.select(
        "city", "timestamp", "temperature_c",
        F.col("_n").cast("long").alias("n_24h"),
        (F.col("_s").cast("double") / F.col("_n") / 1_000_000).alias("mean_24h"),
    )


def monthly_extremes_per_city(obs: DataFrame) -> DataFrame:
    """Hottest and coldest plausible reading per city and month; ties to the earliest."""
    per = plausible(obs).groupBy("city", utc_month()).agg(
        F.min(F.struct((-temp()).alias("k"), ts().alias("ts"), temp().alias("t"))).alias("hot"),
        F.min(F.struct(temp().alias("k"), ts().alias("ts"))).alias("cold"),
    )
    return per.select(
        "city", "month",
        F.col("hot.t").alias("max_temp_c"), F.col("hot.ts").alias("max_at"),
        F.col("cold.k").alias("min_temp_c"), F.col("cold.ts").alias("min_at"),
    )


def anomaly_rate_by_city_month(obs: DataFrame) -> DataFrame:
    """Share of rows flagged anomalous per city and month."""
    per = obs.groupBy("city", utc_month()).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("anomaly_flag")).alias("anomalies"))
    return per.withColumn("rate", F.col("anomalies") / F.col("readings"))


def hourly_wind_rank(obs: DataFrame) -> DataFrame:
    """Every row ranked within its city by wind speed, windiest first, ties sharing a rank."""
    rows = obs.select("city", "timestamp", "wind_speed_kmh")
    ranked = rank_desc_within(rows, "city", "wind_speed_kmh", "wind_rank_in_city")
    return ranked.select("city", "timestamp", "wind_speed_kmh", "wind_rank_in_city")


def missing_hours_by_city_day(obs: DataFrame) -> DataFrame:
    """City-days in each city's reporting period with fewer than 24 clock hours present."""
    hours = obs.groupBy("city", utc_date(), F.hour(ts()).alias("h")).agg(F.count(F.lit(1)).alias("_n"))
    present = hours.groupBy("city", "date").agg(F.count(F.lit(1)).cast("int").alias("hours_present"))
    span = obs.groupBy("city").agg(F.min("obs_date").alias("a"), F.max("obs_date").alias("b"))
    days = span.select("city", F.explode(F.sequence("a", "b")).alias("date"))
    full = days.join(present, ["city", "date"], "left").fillna(0, ["hours_present"])
    return full.filter(F.col("hours_present") < 24).select(
        "city", "date", F.col("hours_present").cast("int").alias("hours_present"),
        (F.lit(24) - F.col("hours_present")).cast("int").alias("missing_hours"))


def load_lag_by_city(obs: DataFrame) -> DataFrame:
    """Seconds from reading time to load time per city: early forecasts, late backfills."""
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros(ts())) / 1_000_000).cast("long")
    rows = obs.select("city", lag.alias("lag"))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("lag").alias("min_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") < 0).alias("loaded_early"),
        F.count_if(F.col("lag") > 604_800).alias("backfilled"),
    )


def data_freshness_by_city(obs: DataFrame) -> DataFrame:
    """First and last reading, last load, rows and distinct days per city."""
    per_day = obs.groupBy("city", "obs_date").agg(
        F.min(ts()).alias("a"), F.max(ts()).alias("b"), F.max("loaded_at").alias("l"),
        F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("city").agg(
        F.min("a").alias("first_ts"), F.max("b").alias("last_ts"),
        F.max("l").alias("last_loaded_at"), F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("days"))


def cold_spells(obs: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose exact mean is below 0 C."""
    daily = plausible(obs).groupBy("city", utc_date()).agg(
        F.sum(micro_units(temp())).alias("s"), F.min(temp()).alias("lo"))
    cold = daily.filter(F.col("s") < 0)
    w = Window.partitionBy("city").orderBy("date")
    islands = cold.withColumn("_g", F.date_sub("date", F.row_number().over(w).cast("int")))
    spells = islands.groupBy("city", "_g").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), F.min("lo").alias("min_temp_c"))
    return spells.filter(F.col("days") >= min_days).select(
        "city", "start_date", "end_date", "days", "min_temp_c")


def precip_events(obs: DataFrame, max_gap_s: int = 3_600) -> DataFrame:
    """Runs of consecutive wet readings, each at most ``max_gap_s`` after the previous."""
    rows = obs.filter(F.col("precipitation_mm").isNotNull()).select(
        "city", "timestamp", "precipitation_mm")
    prev = with_previous(rows, "city", "timestamp", ["precipitation_mm"])
    wet = F.col("precipitation_mm") > 0
    chained = (
        (F.col("prev_precipitation_mm") > 0)
        & (F.unix_micros(ts()) - F.unix_micros(F.col("prev_timestamp")) <= max_gap_s * 1_000_000)
    )
    starts = prev.filter(wet).withColumn("_start", ~F.coalesce(chained, F.lit(False)))
    numbered = runs_by_day(starts, "city", "timestamp", "_start", "_event")
    events = numbered.groupBy("city", "_event").agg(
        F.min(ts()).alias("start_ts"), F.max(ts()).alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(micro_units(F.col("precipitation_mm"))).alias("_s"),
        F.max("precipitation_mm").alias("max_mm"))
    return events.select(
        "city", "start_ts", "end_ts", "readings",
        (F.col("_s").cast("decimal(22,6)") / F.lit(1_000_000)).cast("double").alias("total_mm"),
        "max_mm")


def top_windiest_readings_per_day(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windiest rows of each day across cities, by wind, then city, then time."""
    w = Window.partitionBy("date").orderBy(F.col("wind_speed_kmh").desc(), "city", "timestamp")
    ranked = obs.select(utc_date(), "city", "timestamp", "wind_speed_kmh").withColumn(
        "position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= k).select(
        "date", "position", "city", "timestamp", "wind_speed_kmh")


def weekly_temp_summary(obs: DataFrame) -> DataFrame:
    """Weekly (ISO, Monday-start) count, mean, min and max temperature per city."""
    week = F.to_date(F.date_trunc("week", ts())).alias("week_start")
    return plausible(obs).groupBy("city", week).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean(temp()).alias("avg_temp_c"),
        round2(F.min(temp())).alias("min_temp_c"),
        round2(F.max(temp())).alias("max_temp_c"),
    )


def approx_temp_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per city from a mergeable quantile sketch.

    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = F.percentile_approx(temp(), [0.5, 0.9, 0.99], accuracy)
    per = plausible(obs).groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_temp_percent_rank(obs: DataFrame) -> DataFrame:
    """Share of a city's plausible readings strictly hotter than each one (exact)."""
    rows = plausible(obs).select("city", "timestamp", "temperature_c")
    ranked = rank_desc_within(rows, "city", "temperature_c", "_rank")
    totals = rows.groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(totals, "city").select(
        "city", "timestamp", "temperature_c",
        ((F.col("_rank") - 1) / F.col("_n")).alias("hotter_share"))


def approx_distinct_cities_per_day(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct cities per day."""
    return obs.groupBy(utc_date()).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("city", rsd).cast("long").alias("cities"))


def gap_filled_hourly_series(obs: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Whole-hour series per city; gaps of at most ``max_gap_hours`` filled linearly in time.

    The hour grid of a city is bounded by its time span, not by its row count,
    because only whole-hour rows take part.
    """
    on_hour = plausible(obs).filter(F.date_trunc("hour", ts()) == ts()).select(
        "city", ts().alias("hour"), "temperature_c")
    span = on_hour.groupBy("city").agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    grid = span.select("city", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = grid.join(on_hour, ["city", "hour"], "left")
    # Both neighbours come from running frames (one per direction); an
    # unbounded-following frame would be recomputed for every row.
    before = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("city").orderBy(F.col("hour").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    known = F.when(F.col("temperature_c").isNotNull(), F.struct(F.col("hour").alias("h"), temp().alias("t")))
    lo = F.last(known, ignorenulls=True).over(before)
    hi = F.last(known, ignorenulls=True).over(after)
    framed = full.withColumn("_lo", lo).withColumn("_hi", hi)
    span_s = F.unix_seconds(F.col("_hi.h")) - F.unix_seconds(F.col("_lo.h"))
    frac = (F.unix_seconds(F.col("hour")) - F.unix_seconds(F.col("_lo.h"))) / span_s
    interp = F.col("_lo.t") + (F.col("_hi.t") - F.col("_lo.t")) * frac
    fillable = F.col("temperature_c").isNull() & (span_s <= max_gap_hours * 3600)
    return framed.select(
        "city", "hour",
        F.when(F.col("temperature_c").isNotNull(), temp()).when(fillable, interp).alias("temperature_c"),
        F.coalesce(fillable, F.lit(False)).alias("filled"),
    )


# DuckDB statements stating the reports above over views named like the tables.
_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_MONTH = "strftime(timezone('UTC', \"timestamp\"), '%Y-%m')"


def _micro(col: str) -> str:
    return f"CAST(round({col} * 1000000) AS HUGEINT)"


def _round_mean(s: str, n: str) -> str:
    return f"CAST(sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) AS DOUBLE) / 100"


DAILY_WEATHER_SUMMARY_SQL = f"""
SELECT city, {_DAY} AS date, count(*) AS readings, count(*) FILTER (WHERE anomaly_flag) AS anomalies,
       CASE WHEN count(humidity_pct) > 0 THEN
         {_round_mean(f"sum({_micro('humidity_pct')})", 'count(humidity_pct)')} END AS avg_humidity_pct,
       CASE WHEN count(precipitation_mm) > 0 THEN
         {_round_mean(f"sum({_micro('precipitation_mm')})", '1')} END AS total_precip_mm,
       round(max(wind_speed_kmh), 2) AS max_wind_kmh
FROM observations GROUP BY 1, 2
"""

DOMINANT_WEATHER_CODE_PER_DAY_SQL = f"""
WITH c AS (SELECT city, {_DAY} AS date, weather_code, count(*) AS n
           FROM observations WHERE weather_code IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY n DESC, weather_code) AS k,
             sum(n) OVER (PARTITION BY city, date) AS total FROM c)
SELECT city, date, weather_code, n, n / total AS share FROM r WHERE k = 1
"""

HOTTEST_CITY_PER_DAY_SQL = f"""
WITH m AS (SELECT city, {_DAY} AS date,
                  {_round_mean(f"sum({_micro('temperature_c')})", 'count(*)')} AS avg_temp_c
           FROM observations WHERE NOT anomaly_flag GROUP BY 1, 2)
SELECT city, date, avg_temp_c FROM m QUALIFY rank() OVER (PARTITION BY date ORDER BY avg_temp_c DESC) = 1
"""

MONTHLY_CITY_TEMP_RANK_SQL = f"""
WITH m AS (SELECT city, {_MONTH} AS month,
                  {_round_mean(f"sum({_micro('temperature_c')})", 'count(*)')} AS avg_temp_c
           FROM observations WHERE NOT anomaly_flag GROUP BY 1, 2)
SELECT month, city, avg_temp_c,
       CAST(rank() OVER (PARTITION BY month ORDER BY avg_temp_c DESC) AS BIGINT) AS city_rank FROM m
"""

CITY_LATEST_READING_SQL = """
SELECT city, "timestamp", temperature_c, wind_speed_kmh, anomaly_flag, loaded_at FROM observations
QUALIFY row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC) = 1
"""

HOURLY_TEMP_CHANGE_SQL = """
WITH l AS (SELECT city, "timestamp", temperature_c,
                  lag("timestamp") OVER w AS prev_timestamp, lag(temperature_c) OVER w AS pt
           FROM observations WHERE NOT anomaly_flag WINDOW w AS (PARTITION BY city ORDER BY "timestamp"))
SELECT city, "timestamp", temperature_c, prev_timestamp,
       CAST(CAST(temperature_c AS DECIMAL(20,6)) - CAST(pt AS DECIMAL(20,6)) AS DOUBLE) AS delta_c,
       CAST(floor((epoch_us("timestamp") - epoch_us(prev_timestamp)) / 60000000) AS BIGINT) AS gap_minutes
FROM l
"""

ROLLING_24H_MEAN_TEMP_SQL = """
SELECT city, "timestamp", temperature_c,
       count(*) OVER w AS n_24h, avg(temperature_c) OVER w AS mean_24h
FROM observations WHERE NOT anomaly_flag
WINDOW w AS (PARTITION BY city ORDER BY epoch_us("timestamp") RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

MONTHLY_EXTREMES_PER_CITY_SQL = f"""
WITH r AS (SELECT city, {_MONTH} AS month, "timestamp", temperature_c,
                  row_number() OVER (PARTITION BY city, {_MONTH} ORDER BY temperature_c DESC, "timestamp") AS h,
                  row_number() OVER (PARTITION BY city, {_MONTH} ORDER BY temperature_c, "timestamp") AS c
           FROM observations WHERE NOT anomaly_flag)
SELECT a.city, a.month, a.temperature_c AS max_temp_c, a."timestamp" AS max_at,
       b.temperature_c AS min_temp_c, b."timestamp" AS min_at
FROM r a JOIN r b ON a.city = b.city AND a.month = b.month AND a.h = 1 AND b.c = 1
"""

ANOMALY_RATE_BY_CITY_MONTH_SQL = f"""
SELECT city, {_MONTH} AS month, count(*) AS readings, count(*) FILTER (WHERE anomaly_flag) AS anomalies,
       count(*) FILTER (WHERE anomaly_flag) / count(*) AS rate
FROM observations GROUP BY 1, 2
"""

HOURLY_WIND_RANK_SQL = """
SELECT city, "timestamp", wind_speed_kmh,
       CAST(rank() OVER (PARTITION BY city ORDER BY wind_speed_kmh DESC) AS BIGINT) AS wind_rank_in_city
FROM observations
"""

MISSING_HOURS_BY_CITY_DAY_SQL = f"""
WITH s AS (SELECT city, min(obs_date) AS a, max(obs_date) AS b FROM observations GROUP BY city),
d AS (SELECT city, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM s),
h AS (SELECT city, {_DAY} AS date, count(DISTINCT hour(timezone('UTC', "timestamp"))) AS hp
      FROM observations GROUP BY 1, 2)
SELECT d.city, d.date, CAST(coalesce(hp, 0) AS INTEGER) AS hours_present,
       CAST(24 - coalesce(hp, 0) AS INTEGER) AS missing_hours
FROM d LEFT JOIN h USING (city, date) WHERE coalesce(hp, 0) < 24
"""

LOAD_LAG_BY_CITY_SQL = """
WITH l AS (SELECT city, CAST(floor((epoch_us(loaded_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag
           FROM observations)
SELECT city, count(*) AS readings, min(lag) AS min_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag < 0) AS loaded_early, count(*) FILTER (WHERE lag > 604800) AS backfilled
FROM l GROUP BY city
"""

DATA_FRESHNESS_BY_CITY_SQL = """
SELECT city, min("timestamp") AS first_ts, max("timestamp") AS last_ts, max(loaded_at) AS last_loaded_at,
       count(*) AS readings, count(DISTINCT obs_date) AS days
FROM observations GROUP BY city
"""

COLD_SPELLS_SQL = f"""
WITH d AS (SELECT city, {_DAY} AS date, sum({_micro('temperature_c')}) AS s, min(temperature_c) AS lo
           FROM observations WHERE NOT anomaly_flag GROUP BY 1, 2),
c AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g FROM d WHERE s < 0)
SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, min(lo) AS min_temp_c
FROM c GROUP BY city, g HAVING count(*) >= 3
"""

PRECIP_EVENTS_SQL = f"""
WITH l AS (SELECT city, "timestamp" AS ts, precipitation_mm AS p,
                  lag("timestamp") OVER w AS pts, lag(precipitation_mm) OVER w AS pp
           FROM observations WHERE precipitation_mm IS NOT NULL
           WINDOW w AS (PARTITION BY city ORDER BY "timestamp")),
s AS (SELECT *, CASE WHEN pp > 0 AND epoch_us(ts) - epoch_us(pts) <= 3600000000 THEN 0 ELSE 1 END AS st
      FROM l WHERE p > 0),
g AS (SELECT *, sum(st) OVER (PARTITION BY city ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ev FROM s)
SELECT city, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
       CAST(sum({_micro('p')}) AS DOUBLE) / 1000000 AS total_mm, max(p) AS max_mm
FROM g GROUP BY city, ev
"""

TOP_WINDIEST_READINGS_PER_DAY_SQL = f"""
SELECT * FROM (
  SELECT {_DAY} AS date,
         CAST(row_number() OVER (PARTITION BY {_DAY} ORDER BY wind_speed_kmh DESC, city, "timestamp") AS INTEGER) AS position,
         city, "timestamp", wind_speed_kmh FROM observations)
WHERE position <= 10
"""

WEEKLY_TEMP_SUMMARY_SQL = f"""
SELECT city, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start, count(*) AS readings,
       {_round_mean(f"sum({_micro('temperature_c')})", 'count(*)')} AS avg_temp_c,
       round(min(temperature_c), 2) AS min_temp_c, round(max(temperature_c), 2) AS max_temp_c
FROM observations WHERE NOT anomaly_flag GROUP BY 1, 2
"""

APPROX_TEMP_PERCENT_RANK_SQL = """
SELECT city, "timestamp", temperature_c,
       (rank() OVER (PARTITION BY city ORDER BY temperature_c DESC) - 1) / count(*) OVER (PARTITION BY city) AS hotter_share
FROM observations WHERE NOT anomaly_flag
"""

# Report name -> DuckDB statement of its exact result.
SQL = {
    "daily_weather_summary": DAILY_WEATHER_SUMMARY_SQL,
    "dominant_weather_code_per_day": DOMINANT_WEATHER_CODE_PER_DAY_SQL,
    "hottest_city_per_day": HOTTEST_CITY_PER_DAY_SQL,
    "monthly_city_temp_rank": MONTHLY_CITY_TEMP_RANK_SQL,
    "city_latest_reading": CITY_LATEST_READING_SQL,
    "hourly_temp_change": HOURLY_TEMP_CHANGE_SQL,
    "rolling_24h_mean_temp": ROLLING_24H_MEAN_TEMP_SQL,
    "monthly_extremes_per_city": MONTHLY_EXTREMES_PER_CITY_SQL,
    "anomaly_rate_by_city_month": ANOMALY_RATE_BY_CITY_MONTH_SQL,
    "hourly_wind_rank": HOURLY_WIND_RANK_SQL,
    "missing_hours_by_city_day": MISSING_HOURS_BY_CITY_DAY_SQL,
    "load_lag_by_city": LOAD_LAG_BY_CITY_SQL,
    "data_freshness_by_city": DATA_FRESHNESS_BY_CITY_SQL,
    "cold_spells": COLD_SPELLS_SQL,
    "precip_events": PRECIP_EVENTS_SQL,
    "top_windiest_readings_per_day": TOP_WINDIEST_READINGS_PER_DAY_SQL,
    "weekly_temp_summary": WEEKLY_TEMP_SUMMARY_SQL,
    "approx_temp_percent_rank": APPROX_TEMP_PERCENT_RANK_SQL,
}
