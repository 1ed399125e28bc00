"""Checks of measured values: implausible wind speeds, and how far two collectors agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.operators.clean import READINGS_SQL, keep_newest, typed_readings

EXACT = "decimal(22,12)"


def wind_limits(obs: DataFrame) -> DataFrame:
    """Per city, the wind speed above which a reading is an outlier: ``city, limit_kmh`` as an exact decimal.

    The limit lies three interquartile ranges above the upper quartile; quartiles between two
    readings are interpolated.  They are found on the counts of distinct values, so no task
    sorts the readings of a whole city.
    """
    counts = obs.where("wind_speed_kmh is not null").groupBy("city", "wind_speed_kmh").agg(F.count("*").alias("n"))
    city = Window.partitionBy("city")
    placed = counts.select(
        "city", F.col("wind_speed_kmh").cast(EXACT).alias("v"), "n",
        F.sum("n").over(city.orderBy("wind_speed_kmh")).alias("upto"), (F.sum("n").over(city) - 1).alias("last"))

    def four_times(quarters: int) -> Column:
        """Four times the quartile: the two readings around it, weighted by their nearness."""
        below, part = F.expr(f"{quarters} * last div 4"), quarters * F.col("last") % 4
        holds = lambda at: ((F.col("upto") - F.col("n") <= at) & (at < F.col("upto"))).cast("int")
        return F.sum(F.col("v") * (holds(below) * (4 - part) + holds(below + 1) * part).cast("decimal(1,0)"))

    quartiles = placed.groupBy("city").agg(four_times(1).alias("low"), four_times(3).alias("high"))
    limit = F.expr("cast((4 * cast(high as decimal(24,12)) - 3 * cast(low as decimal(24,12))) * 0.25 as decimal(28,14))")
    return quartiles.select("city", limit.alias("limit_kmh"))


def wind_anomalies(obs: DataFrame) -> DataFrame:
    """Stored readings with a wind speed strictly above the limit of their city; flagged readings count too."""
    rows = obs.select("id", "city", "timestamp", "wind_speed_kmh")
    limits = wind_limits(obs).select(F.col("city").alias("_city"), "limit_kmh")
    return (rows.join(limits, F.col("city").eqNullSafe(F.col("_city"))).where(F.col("wind_speed_kmh").cast(EXACT) > F.col("limit_kmh"))
            .select("id", "city", "timestamp", "wind_speed_kmh", F.col("limit_kmh").cast("double").alias("limit_kmh")))


def measured(landed: DataFrame) -> DataFrame:
    """The newest plausible temperature of every city and time in the landed payloads; forecasts are left out."""
    readings = typed_readings(landed, keep=("payload_seq", "batch_ts"), distinct=False)
    usable = F.col("temperature_c").between(S.MIN_VALID_TEMP, S.MAX_VALID_TEMP) & (F.col("timestamp") <= F.col("batch_ts"))
    return keep_newest(readings.where(usable).select(*S.KEY, "batch_ts", "payload_seq", "pos", "temperature_c")).select(*S.KEY, "temperature_c")


def reconcile_collectors(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per city, how many times only one collector measured, or both, and how far their temperatures differ.

    Both sides are matched by city and time; a city's matches are counted in each task
    before they meet, so a city with very many readings is no burden.
    """
    sides = [measured(landed).withColumn("side", F.lit(k)) for k, landed in enumerate((first, second))]
    value = lambda k: F.max(F.when(F.col("side") == k, F.col("temperature_c")))
    pairs = sides[0].unionByName(sides[1]).groupBy(*S.KEY).agg(value(0).alias("a"), value(1).alias("b"))
    apart = F.abs(F.col("a").cast(EXACT) - F.col("b").cast(EXACT))
    return pairs.groupBy("city").agg(
        F.count_if(F.col("b").isNull()).alias("first_only"), F.count_if(F.col("a").isNull()).alias("second_only"), F.count(apart).alias("shared"),
        F.count_if(F.col("a") != F.col("b")).alias("differing"),
        F.try_divide(F.sum(apart).cast("double"), F.count(apart)).alias("mean_diff_c"), F.max(apart).cast("double").alias("max_diff_c"))


# DuckDB statements of the same, over views named like the tables.
WIND_ANOMALIES_SQL = """
WITH r AS (SELECT city, CAST(wind_speed_kmh AS DECIMAL(18,6)) AS v, count(*) OVER (PARTITION BY city) - 1 AS last,
                  row_number() OVER (PARTITION BY city ORDER BY wind_speed_kmh) - 1 AS i
           FROM observations WHERE wind_speed_kmh IS NOT NULL),
q AS (SELECT city, sum(v * greatest(0, 4 - abs(last - 4 * i))) AS low, sum(v * greatest(0, 4 - abs(3 * last - 4 * i))) AS high
      FROM r GROUP BY city)
SELECT id, o.city, "timestamp", wind_speed_kmh, CAST(4 * high - 3 * low AS DOUBLE) / 4 AS limit_kmh
FROM observations o JOIN q ON o.city IS NOT DISTINCT FROM q.city
WHERE 4 * CAST(wind_speed_kmh AS DECIMAL(18,6)) > 4 * high - 3 * low
"""


def _measured_sql(table: str) -> str:
    return f"""{READINGS_SQL.replace("raw_payloads", table)}
SELECT city, "timestamp", temperature_c AS t
FROM n JOIN (SELECT DISTINCT payload_seq, batch_ts FROM {table}) USING (payload_seq)
WHERE temperature_c BETWEEN -90 AND 60 AND "timestamp" <= batch_ts
QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY batch_ts DESC, payload_seq DESC, pos DESC) = 1"""


RECONCILE_COLLECTORS_SQL = f"""
SELECT coalesce(a.city, b.city) AS city, count(*) FILTER (WHERE b.t IS NULL) AS first_only, count(*) FILTER (WHERE a.t IS NULL) AS second_only,
       count(a.t - b.t) AS shared, count(*) FILTER (WHERE a.t <> b.t) AS differing, avg(abs(a.t - b.t)) AS mean_diff_c, max(abs(a.t - b.t)) AS max_diff_c
FROM ({_measured_sql("raw_payloads")}) a FULL JOIN ({_measured_sql("relay_payloads")}) b
     ON a.city IS NOT DISTINCT FROM b.city AND a."timestamp" = b."timestamp"
GROUP BY 1
"""
