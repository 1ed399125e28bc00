"""Reports that need the location list or compare city names: merged spellings, gaps to fetch again, local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.plans.reports import plausible

# White space at either end of a name, in any script.
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(name: Column) -> Column:
    return F.regexp_replace(name, OUTER_SPACE, "")


def merge_location_variants(obs: DataFrame) -> DataFrame:
    """One series per location: names that differ only in case or outer white space become one.

    The spelling with the most rows wins, then the first in code-point order.  Where several
    rows of a location share an hour, the one loaded first stays, then the one with the lowest
    id, and ``merged_rows`` counts them.  Merging the result again changes no reading.
    """
    rows = obs.withColumn("_name", trimmed(F.col("city"))).withColumn("_place", F.lower("_name"))
    spellings = rows.groupBy("_place", "_name").agg(F.count("*").alias("n")).groupBy("_place").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "_name")).alias("best")).select(F.col("_place").alias("_key"), F.col("best._name").alias("city"))
    values = [c for c in S.OBSERVATION_COLUMNS if c not in ("id", "loaded_at", "city", "timestamp")]
    merged = rows.groupBy("_place", "timestamp").agg(
        F.min(F.struct("loaded_at", "id", *values)).alias("first"), F.count("*").alias("merged_rows"))
    named = merged.join(spellings, F.col("_place").eqNullSafe(F.col("_key")))
    columns = [F.col(c) if c in ("city", "timestamp") else F.col(f"first.{c}") for c in S.OBSERVATION_COLUMNS]
    return named.select(*columns, "merged_rows")


def backfill_requests(locations: DataFrame, obs: DataFrame) -> DataFrame:
    """Runs of days to fetch again: per listed location, consecutive days that lack any of their 24 hours.

    Days run from the first to the last in the whole table.  A location without readings gets
    one run over all of them; one whose coordinates can't be fetched gets none.
    """
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    listed = locations.where(in_range & F.col("name").isNotNull())
    hour = F.expr("shiftleft(1, hour(timestamp))")
    days = obs.groupBy(F.col("city").alias("name"), F.to_date("timestamp").alias("day")).agg(
        F.bit_count(F.bit_or(hour)).cast("long").alias("hours"))
    # a full day just outside either end of the table closes the runs there
    ends = days.agg(F.date_sub(F.min("day"), 1).alias("before"), F.date_add(F.max("day"), 1).alias("after"))
    names = listed.select("name").distinct()
    edges = names.join(F.broadcast(ends)).select("name", F.explode(F.array("before", "after")).alias("day"), F.lit(24).cast("long").alias("hours"))
    full = F.col("hours") == 24
    # a city has at most one row for each calendar day
    numbered = days.join(names, "name", "left_semi").unionByName(edges).withColumn(
        "_run", F.count_if(full).over(Window.partitionBy("name").orderBy("day")))
    runs = numbered.groupBy("name", "_run").agg(F.min(F.when(full, F.col("day"))).alias("full_day"), F.sum(F.when(~full, F.col("hours"))).alias("present"))
    next_full = F.lead("full_day").over(Window.partitionBy("name").orderBy("_run"))
    gaps = runs.withColumn("length", F.date_diff(next_full, F.col("full_day")) - 1).where("length > 0").select(
        "name", F.date_add("full_day", 1).alias("start_date"), F.date_add("full_day", F.col("length")).alias("end_date"),
        (24 * F.col("length") - F.coalesce("present", F.lit(0))).cast("long").alias("missing_hours"))
    return listed.join(gaps, "name").select("location_id", "start_date", "end_date", "name", "latitude", "longitude", "missing_hours")


def local_hour_profile(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings, mean and population variance of temperature per city and hour of the local day.

    Local time follows the longitude, an hour for each 15 degrees, rounded to whole hours.  A
    name listed twice uses its lowest location id.  Anomalous readings are left out.
    """
    shift = F.round(F.col("longitude").cast("decimal(22,12)") / 15, 0).cast("int")
    zones = locations.groupBy(F.col("name").alias("city")).agg(F.min_by("longitude", "location_id").alias("longitude")).select("city", shift.alias("shift"))
    per_utc_hour = plausible(obs).join(zones, "city")
    local = F.pmod(F.hour("timestamp") + F.col("shift"), F.lit(24)).cast("int").alias("local_hour")
    t = F.col("temperature_c")
    return per_utc_hour.groupBy("city", local).agg(
        F.count("*").alias("readings"), F.avg(t).alias("avg_temp_c"), F.var_pop(t).alias("var_temp_c2"))


# DuckDB statements stating the same over views named like the tables.
_PLACE = "lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))"

MERGE_LOCATION_VARIANTS_SQL = f"""
WITH o AS (SELECT *, regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS name, {_PLACE} AS place FROM observations),
s AS (SELECT place, name FROM (SELECT place, name, count(*) AS n FROM o GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY place ORDER BY n DESC, name COLLATE "C") = 1),
f AS (SELECT *, count(*) OVER (PARTITION BY place, "timestamp") AS merged_rows FROM o
      QUALIFY row_number() OVER (PARTITION BY place, "timestamp" ORDER BY loaded_at, id) = 1)
SELECT f.id, s.name AS city, f."timestamp", temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       anomaly_flag, loaded_at, obs_date, merged_rows
FROM f JOIN s USING (place)
"""

BACKFILL_REQUESTS_SQL = """
WITH d AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
           FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM observations)),
h AS (SELECT city, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT hour(timezone('UTC', "timestamp"))) AS hours
      FROM observations GROUP BY ALL),
g AS (SELECT l.*, d.day, 24 - coalesce(hours, 0) AS missing, row_number() OVER (PARTITION BY location_id ORDER BY d.day) AS r
      FROM locations l CROSS JOIN d LEFT JOIN h ON h.city = l.name AND h.day = d.day
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND coalesce(hours, 0) < 24)
SELECT location_id, min(day) AS start_date, max(day) AS end_date, name, latitude, longitude, CAST(sum(missing) AS BIGINT) AS missing_hours
FROM g GROUP BY location_id, name, latitude, longitude, day - CAST(r AS INTEGER)
"""

LOCAL_HOUR_PROFILE_SQL = """
WITH z AS (SELECT name AS city, CAST(round(arg_min(longitude, location_id) / 15) AS INTEGER) AS shift FROM locations GROUP BY name)
SELECT city, CAST((hour(timezone('UTC', "timestamp")) + shift + 24) % 24 AS INTEGER) AS local_hour, count(*) AS readings,
       avg(temperature_c) AS avg_temp_c, var_pop(temperature_c) AS var_temp_c2
FROM observations JOIN z USING (city) WHERE NOT anomaly_flag GROUP BY ALL
"""
