"""Fetched readings over time: the newest per hour, every version, and corrections of the stored table.

The same hour of a city is fetched many times, and forecasts change between fetches.
The plain load never corrects what it stored; :func:`upsert_latest` does.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.operators.clean import READINGS_SQL, drop_incomplete, flag_anomalies, keep_newest, typed_readings
from skyrow.operators.load import batch_days, day_ordered, reserve_ids, reserved_max_id, stable, with_audit_columns
from skyrow.session import utc
from skyrow.sources.days import replace_days
from skyrow.sources.tables import ensure_table


def fetched_readings(raw: DataFrame) -> DataFrame:
    """Complete readings of all landed payloads with their ``batch_ts``; copies of a payload are kept."""
    return drop_incomplete(typed_readings(raw, keep=("payload_seq", "batch_ts"), distinct=False))


def newest_readings(raw: DataFrame) -> DataFrame:
    """Per city and hour, the complete reading of the latest fetch, with the fetch's ``batch_ts``."""
    return keep_newest(fetched_readings(raw)).select(*S.KEY, *S.MEASURES, "batch_ts")


@dataclass
class UpsertResult:
    corrected: int
    inserted: int


def upsert_latest(spark: SparkSession, raw: DataFrame, table: str, loaded_at: dt.datetime) -> UpsertResult:
    """Bring the stored table up to date with the newest fetched readings.

    A stored row that was loaded before the newest fetch of its city and hour takes all
    measures from that fetch and keeps its id; unseen hours are inserted with ids above
    all stored ones.  Both get ``loaded_at``, which must be after every fetch, so that a
    second run changes nothing.  Only days with a change are rewritten, and they are
    published together: a failed run leaves the table as it was.  Readings without a
    city or time are left out.
    """
    stored = ensure_table(spark, table)
    newest = stable(newest_readings(raw).dropna(subset=list(S.KEY)))
    known = stored.where(F.col("obs_date").isin(batch_days(newest))).select(*S.KEY, "id", F.col("loaded_at").alias("_loaded"))
    due = newest.join(known, list(S.KEY), "left").where("id is null or batch_ts > _loaded")
    changes = stable(flag_anomalies(day_ordered(due)).select("id", *S.CLEAN_COLUMNS))
    counts = changes.agg(F.count("id"), F.count_if(F.col("id").isNull())).first()
    result = UpsertResult(corrected=counts[0], inserted=counts[1])
    if not result.corrected + result.inserted:
        return result
    first_id = reserved_max_id(spark, table, stored) + 1
    added = with_audit_columns(changes.where("id is null").select(*S.CLEAN_COLUMNS), loaded_at, first_id)
    if result.inserted:
        reserve_ids(spark, table, first_id + result.inserted - 1)
    corrected = changes.where("id is not null").select(
        "*", F.lit(utc(loaded_at)).alias("loaded_at"), F.to_date("timestamp").alias("obs_date"))
    days = batch_days(changes)
    untouched = stored.where(F.col("obs_date").isin(days)).join(changes.select("id"), "id", "left_anti")
    rows = untouched.select(*S.OBSERVATION_COLUMNS).unionByName(corrected).unionByName(added)
    replace_days(rows.repartitionByRange("obs_date", "city"), table, "obs_date", days)
    return result


def reading_history(raw: DataFrame) -> DataFrame:
    """Every version of every fetched reading, with the span of fetch times for which it was the latest known.

    A new version begins where any measure differs from the fetch before.  ``valid_from`` is
    the time of its first fetch, ``valid_to`` that of the next version's (null for the last),
    and ``fetches`` counts the fetches that confirmed it.  The order of arrival has no effect.
    """
    fetched = keep_newest(fetched_readings(raw), (*S.KEY, "batch_ts"), ("payload_seq", "pos"))
    # one city and hour: as many rows as there were fetches of that hour
    hour = Window.partitionBy(*S.KEY).orderBy("batch_ts")
    measures = F.struct(*S.MEASURES)
    changed = ~F.coalesce(measures.eqNullSafe(F.lag(measures).over(hour)), F.lit(False))
    numbered = fetched.withColumn("_changed", changed.cast("int")).withColumn("_version", F.sum("_changed").over(hour))
    versions = numbered.groupBy(*S.KEY, "_version").agg(
        F.min("batch_ts").alias("valid_from"), F.count("*").alias("fetches"), *[F.min(m).alias(m) for m in S.MEASURES])
    following = F.lead("valid_from").over(Window.partitionBy(*S.KEY).orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(*S.KEY, "valid_from", "valid_to", *S.MEASURES, "fetches")


def readings_as_of(history: DataFrame, moments: DataFrame) -> DataFrame:
    """The version of a reading that was known at a moment: ``moments`` (city, timestamp, moment) with its measures.

    Nulls where nothing was known yet.  Rows meet by city and hour, so no city gathers in one task.
    """
    h, m = history.alias("h"), moments.alias("m")
    same = [F.col(f"h.{k}") == F.col(f"m.{k}") for k in S.KEY]
    known = (F.col("h.valid_from") <= F.col("m.moment")) & (F.col("h.valid_to").isNull() | (F.col("m.moment") < F.col("h.valid_to")))
    return m.join(h, [*same, known], "left").select("m.*", *[f"h.{c}" for c in S.MEASURES], "h.valid_from")


def fallback_conditions(raw: DataFrame) -> DataFrame:
    """For every failed fetch, the latest plausible reading of its city known at that moment; nulls if there was none.

    A reading is known once its fetch was made, the day of its landing has begun and its own
    time has come.  Of the readings of a city that become known at the same instant only the
    latest can be an answer, so few rows are left of each fetch.  A failed fetch meets those
    of its own hour; all hours before are summed up in one row an hour.
    """
    failed = raw.where("body is null").select("payload_seq", "city", F.col("batch_ts").alias("failed_at")).distinct()
    failed = failed.withColumn("hour", F.date_trunc("hour", "failed_at"))
    fetched = drop_incomplete(typed_readings(raw, keep=("payload_seq", "batch_ts", "ingest_date"), distinct=False))
    usable = fetched.where(F.col("temperature_c").between(S.MIN_VALID_TEMP, S.MAX_VALID_TEMP)).dropna(subset=["timestamp", "batch_ts", "ingest_date"])
    known_at = F.greatest("timestamp", F.col("ingest_date").cast("timestamp"), F.col("batch_ts") + F.expr("interval 1 microsecond"))
    reading = F.struct(F.col("timestamp").alias("observed_at"), F.col("batch_ts").alias("fetched_at"), "payload_seq", "pos", "temperature_c", "wind_speed_kmh")
    latest = stable(usable.groupBy("city", known_at.alias("known_at")).agg(F.max(reading).alias("r")).withColumn("hour", F.date_trunc("hour", "known_at")))
    hours = latest.select("city", "hour", "r").unionByName(failed.select("city", "hour"), allowMissingColumns=True).groupBy("city", "hour").agg(F.max("r").alias("r"))
    # one city: a row an hour at most
    before = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("city", "hour", F.max("r").over(before).alias("earlier"))
    f, k = failed.alias("f"), latest.alias("k")
    in_hour = (F.col("f.city") == F.col("k.city")) & (F.col("f.hour") == F.col("k.hour")) & (F.col("k.known_at") <= F.col("f.failed_at"))
    found = f.join(k, in_hour, "left").groupBy("f.payload_seq", "f.city", "f.failed_at", "f.hour").agg(F.max("k.r").alias("same_hour"))
    return found.join(earlier, ["city", "hour"], "left").withColumn("r", F.greatest("earlier", "same_hour")).select(
        "payload_seq", "city", "failed_at", "r.observed_at", "r.fetched_at", "r.temperature_c", "r.wind_speed_kmh")


# DuckDB statements of the history and the lookup, over a view named raw_payloads.
_FETCHED_SQL = f"""{READINGS_SQL},
fetched AS (SELECT n.*, b.batch_ts FROM n JOIN (SELECT DISTINCT payload_seq, batch_ts FROM raw_payloads) b USING (payload_seq)
      WHERE temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL)
"""

READING_HISTORY_SQL = f"""{_FETCHED_SQL},
u AS (SELECT * FROM fetched QUALIFY row_number() OVER (PARTITION BY city, "timestamp", batch_ts ORDER BY payload_seq DESC, pos DESC) = 1),
c AS (SELECT *, lag(batch_ts) OVER w IS NULL
             OR (temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code) IS DISTINCT FROM
                lag((temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code)) OVER w AS changed
      FROM u WINDOW w AS (PARTITION BY city, "timestamp" ORDER BY batch_ts)),
v AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY city, "timestamp" ORDER BY batch_ts) AS version FROM c),
g AS (SELECT city, "timestamp", version, min(batch_ts) AS valid_from, count(*) AS fetches, any_value(temperature_c) AS temperature_c,
             any_value(humidity_pct) AS humidity_pct, any_value(wind_speed_kmh) AS wind_speed_kmh,
             any_value(precipitation_mm) AS precipitation_mm, any_value(weather_code) AS weather_code
      FROM v GROUP BY ALL)
SELECT city, "timestamp", valid_from, lead(valid_from) OVER (PARTITION BY city, "timestamp" ORDER BY valid_from) AS valid_to,
       temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code, fetches
FROM g
"""

FALLBACK_CONDITIONS_SQL = f"""{_FETCHED_SQL},
i AS (SELECT DISTINCT payload_seq, ingest_date FROM raw_payloads),
k AS (SELECT fetched.*, ingest_date FROM fetched JOIN i USING (payload_seq) WHERE temperature_c BETWEEN -90 AND 60),
b AS (SELECT DISTINCT payload_seq, city, batch_ts AS failed_at FROM raw_payloads WHERE body IS NULL)
SELECT b.payload_seq, b.city, failed_at, k."timestamp" AS observed_at, k.batch_ts AS fetched_at, temperature_c, wind_speed_kmh
FROM b LEFT JOIN k ON k.city = b.city AND k.batch_ts < failed_at AND k."timestamp" <= failed_at
     AND ingest_date <= CAST(timezone('UTC', failed_at) AS DATE)
QUALIFY row_number() OVER (PARTITION BY b.payload_seq ORDER BY k."timestamp" DESC NULLS LAST, k.batch_ts DESC, k.payload_seq DESC, pos DESC) = 1
"""
