"""Checks of the landing area and the location list.

Rows with the same ``payload_seq`` are identical copies, so each audit first
reduces rows to small per-fetch facts (no body), drops the copies of those,
and only then aggregates.  Bodies are decoded only for the arrays an audit
needs, and arrays are measured in place with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.functions import city_slug, exact_mean, lenient_number, utc_time
from skyrow.operators.clean import typed_readings
from skyrow.operators.payloads import decode, distinct_payloads, equal_lengths, mark_exponent_texts, n_times

def _time_points(body: str = "body"):
    parsed = F.from_json(F.col(body), S.BODY_TIMES, {"mode": "FAILFAST"})
    return F.coalesce(F.size(parsed["hourly"]["time"]), F.lit(0))


def fetch_facts(raw: DataFrame) -> DataFrame:
    """One row per payload_seq: city, batch_ts, ingest_date, attempts, error, ok, time points."""
    facts = raw.select(
        "payload_seq", "city", "batch_ts", "ingest_date", "attempts", "error",
        F.col("body").isNotNull().alias("ok"),
        F.when(F.col("body").isNotNull(), _time_points()).otherwise(F.lit(0)).alias("time_points"),
    )
    return facts.dropDuplicates(["payload_seq"])


def extract_summary(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Payloads received, failures, time points and cities against the listed locations."""
    facts = fetch_facts(raw)
    summary = facts.agg(
        F.count_if("ok").alias("payloads"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("time_points"))), F.lit(0)).cast("long").alias("time_points"),
        F.count_distinct(F.when(F.col("ok"), F.col("city"))).alias("cities_fetched"),
    )
    return summary.withColumn("locations_listed", F.lit(locations.count()).cast("long"))


def extract_summary_per_run(raw: DataFrame, hours: int = S.REFRESH_HOURS) -> DataFrame:
    """Per fetch run (batch_ts floored to ``hours``): ok, failed, time points, cities."""
    step = hours * 3600
    run = F.timestamp_seconds(F.floor(F.unix_seconds("batch_ts") / step) * step).alias("run_ts")
    return fetch_facts(raw).groupBy(run).agg(
        F.count_if("ok").alias("ok"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("time_points"))), F.lit(0)).cast("long").alias("time_points"),
        F.count_distinct(F.when(F.col("ok"), F.col("city"))).alias("cities"),
    )


def failed_fetches(raw: DataFrame) -> DataFrame:
    """Per city with failures: failed and all fetches, attempts spent, latest error."""
    facts = fetch_facts(raw)
    failed = F.col("error").isNotNull()
    latest = F.max(F.when(failed, F.struct("batch_ts", "payload_seq", "error")))
    per = facts.groupBy("city").agg(
        F.count_if(failed).alias("failures"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.when(failed, F.col("attempts"))).cast("long").alias("attempts"),
        latest.alias("_last"),
    )
    return per.filter(F.col("failures") > 0).select(
        "city", "failures", "fetches", "attempts",
        F.col("_last.error").alias("last_error"), F.col("_last.batch_ts").alias("last_failure"))


def late_reading_audit(raw: DataFrame) -> DataFrame:
    """Landed payloads that arrived one or more days after the fetch ran."""
    facts = fetch_facts(raw).filter("ok")
    late = F.datediff("ingest_date", F.to_date("batch_ts"))
    return facts.select(
        "payload_seq", "city", "batch_ts", "ingest_date", late.cast("int").alias("days_late"),
        F.col("time_points").cast("int").alias("readings"),
    ).filter(F.col("days_late") >= 1)


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """payload_seq values landed more than once, their copies and whether all are identical.

    Copies are compared on every column, the body through its SHA-256 digest,
    so bodies are not shuffled.
    """
    row = F.struct(
        "city", "batch_ts", "attempts", "error", "ingest_date",
        F.col("body").isNull().alias("no_body"), F.sha2(F.col("body"), 256).alias("digest"))
    per = raw.select("payload_seq", "city", "batch_ts", "ingest_date", row.alias("_row")).groupBy(
        "payload_seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_row").alias("_variants"),
        F.min(F.struct("ingest_date", "batch_ts", "city")).alias("_first"),
    )
    return per.filter(F.col("copies") > 1).select(
        "payload_seq", "copies", (F.col("_variants") == 1).alias("identical"),
        F.col("_first.city").alias("city"), F.col("_first.ingest_date").alias("ingest_date"))


def payload_coverage(raw: DataFrame) -> DataFrame:
    """Per payload with times: span covered, readings and readings after the fetch time."""
    payloads = distinct_payloads(raw).select(
        "payload_seq", "city", "batch_ts",
        F.from_json("body", S.BODY_TIMES, {"mode": "FAILFAST"})["hourly"]["time"].alias("t"))
    times = F.transform("t", lambda x: utc_time(x))
    with_ts = payloads.filter(F.size("t") > 0).withColumn("_ts", times)
    return with_ts.select(
        "payload_seq", "city", "batch_ts",
        F.array_min("_ts").alias("first_ts"), F.array_max("_ts").alias("last_ts"),
        F.size("_ts").cast("int").alias("readings"),
        F.size(F.filter("_ts", lambda x: x > F.col("batch_ts"))).cast("int").alias("forecast_readings"),
    )


def validate_payloads(raw: DataFrame) -> DataFrame:
    """Shape checks per payload: what would fail the cleaning run or thin the clean batch.

    Cells are checked on exploded rows (code-generated), then summed per
    payload; the rows are already partitioned by payload_seq, so the sum needs
    no further shuffle.  A malformed body counts as one without hourly.
    """
    d = decode(mark_exponent_texts(distinct_payloads(raw)), mode="PERMISSIVE")
    h = F.col("hourly")
    fields = ("time",) + S.HOURLY_VARIABLES
    missing = sum((F.when(h[f].isNull(), 1).otherwise(0) for f in S.HOURLY_VARIABLES), F.lit(0))
    facts = d.select(
        "payload_seq",
        F.col("body_city").alias("city"),
        h.isNotNull().alias("has_hourly"),
        n_times().cast("int").alias("n_times"),
        equal_lengths().alias("equal_lengths"),
        F.when(h.isNull(), F.lit(len(S.HOURLY_VARIABLES))).otherwise(missing).cast("int").alias("missing_measures"),
        F.arrays_zip(*[F.coalesce(h[f], F.array().cast("array<string>")).alias(f) for f in fields]).alias("_z"),
    )
    keys = ["payload_seq", "city", "has_hourly", "n_times", "equal_lengths", "missing_measures"]
    cells = facts.select(*keys, F.posexplode_outer("_z").alias("pos", "r"))
    time_text = F.col("r.time")
    bad_time = (F.col("pos") < F.col("n_times")) & (time_text.isNull() | utc_time(time_text).isNull())
    bad = sum((F.when(F.col(f"r.{f}").isNotNull() & lenient_number(F.col(f"r.{f}")).isNull(), 1).otherwise(0)
               for f in S.HOURLY_VARIABLES), F.lit(0))
    per = cells.groupBy(*keys).agg(
        F.count_if(bad_time).cast("int").alias("bad_times"),
        F.coalesce(F.sum(bad), F.lit(0)).cast("int").alias("bad_cells"))
    return per.select("payload_seq", "city", "has_hourly", "n_times", "equal_lengths", "bad_times",
                      "missing_measures", "bad_cells")


def payload_field_census(raw: DataFrame) -> DataFrame:
    """Every hourly field name landed payloads carry: payloads, cells, and whether it is known."""
    d = decode(distinct_payloads(raw)).select(F.explode(F.map_entries("hourly")).alias("e"))
    per = d.groupBy(F.col("e.key").alias("field")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum(F.coalesce(F.size("e.value"), F.lit(0))).cast("long").alias("cells"))
    return per.withColumn("known", F.col("field").isin(*S.KNOWN_FIELDS))


def parse_time_utc(raw: DataFrame) -> DataFrame:
    """Each distinct time text of the landed readings, its UTC instant and how often it occurs."""
    times = distinct_payloads(raw).select(
        F.explode(F.from_json("body", S.BODY_TIMES, {"mode": "FAILFAST"})["hourly"]["time"]).alias("time"))
    counts = times.groupBy("time").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("time", utc_time(F.col("time")).alias("timestamp"), "n")


def forecast_revision_drift(raw: DataFrame) -> DataFrame:
    """Per city and hour fetched more than once: first and last temperature and the change."""
    readings = typed_readings(raw, keep=("payload_seq", "batch_ts")).filter(
        F.col("temperature_c").isNotNull())
    version = F.struct("payload_seq", "pos", "temperature_c", "batch_ts")
    per = readings.groupBy("city", "timestamp").agg(
        F.count(F.lit(1)).alias("versions"), F.min(version).alias("a"), F.max(version).alias("b"))
    drift = (F.col("b.temperature_c").cast("decimal(22,12)") - F.col("a.temperature_c").cast("decimal(22,12)"))
    return per.filter(F.col("versions") >= 2).select(
        "city", "timestamp", "versions",
        F.col("a.temperature_c").alias("first_temp"), F.col("b.temperature_c").alias("last_temp"),
        drift.cast("double").alias("drift_c"),
        F.col("a.batch_ts").alias("first_batch_ts"), F.col("b.batch_ts").alias("last_batch_ts"))


def stale_stored_forecasts(obs: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored rows whose temperature differs from the latest value fetched for that hour."""
    stored = obs.select("city", "timestamp", F.col("temperature_c").alias("stored_temp"), "loaded_at")
    joined = stored.join(latest_fetched_temperature(raw), ["city", "timestamp"], "inner")
    return joined.filter(F.col("latest_temp") != F.col("stored_temp")).select(
        "city", "timestamp", "stored_temp", "latest_temp", "latest_batch_ts", "loaded_at")


def latest_fetched_temperature(raw: DataFrame) -> DataFrame:
    """Per (city, timestamp): the temperature of the latest fetch (batch_ts, payload_seq, position).

    Repeated deliveries are identical, so they are not removed first: a copy
    cannot change the maximum, and no body is shuffled.
    """
    readings = typed_readings(raw, keep=("payload_seq", "batch_ts"), distinct=False).filter(
        F.col("temperature_c").isNotNull())
    latest = readings.groupBy("city", "timestamp").agg(
        F.max(F.struct("batch_ts", "payload_seq", "pos", "temperature_c")).alias("l"))
    return latest.select("city", "timestamp", F.col("l.temperature_c").alias("latest_temp"),
                         F.col("l.batch_ts").alias("latest_batch_ts"))


def forecast_error_by_lead(obs: DataFrame, raw: DataFrame) -> DataFrame:
    """How far stored forecasts are from the latest fetched value, by hours of lead at load time.

    A stored row is a forecast when it was loaded before its own time; its lead
    is the whole hours from loaded_at to timestamp.  Per city and lead: rows,
    exact mean absolute error rounded to 2 decimals, and the largest error.
    """
    lead = F.floor((F.unix_micros("timestamp") - F.unix_micros("loaded_at")) / 3_600_000_000).cast("int")
    stored = obs.filter(F.col("loaded_at") < F.col("timestamp")).select(
        "city", "timestamp", "temperature_c", lead.alias("lead_hours"))
    joined = stored.join(latest_fetched_temperature(raw), ["city", "timestamp"], "inner")
    err = F.abs(F.col("temperature_c").cast("decimal(22,12)") - F.col("latest_temp").cast("decimal(22,12)"))
    per = joined.withColumn("_err", err.cast("double")).groupBy("city", "lead_hours").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean(F.col("_err")).alias("mean_abs_error_c"),
        F.max("_err").alias("max_abs_error_c"))
    return per


def location_validation(locations: DataFrame) -> DataFrame:
    """Coordinate ranges, repeated names and names that clash after trim and case folding."""
    trimmed = F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")
    folded = F.lower(trimmed)
    names = locations.groupBy("name").agg(F.count(F.lit(1)).alias("_same"))
    folds = locations.select("name", folded.alias("_fold")).distinct().groupBy("_fold").agg(
        F.count(F.lit(1)).alias("_variants"))
    marked = locations.withColumn("_fold", folded).join(names, "name", "left").join(folds, "_fold", "left")
    lat_ok = F.col("latitude").between(-90.0, 90.0)
    lon_ok = F.col("longitude").between(-180.0, 180.0)
    return marked.select(
        "location_id", "name",
        lat_ok.alias("lat_ok"), lon_ok.alias("lon_ok"),
        (F.col("name") == trimmed).alias("name_trimmed"),
        (F.col("_same") > 1).alias("repeated_name"),
        (F.col("_variants") > 1).alias("clashing_name"),
        (lat_ok & lon_ok).alias("valid"),
    )


def stale_locations(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Per listed location: last successful fetch, last attempt and failures since."""
    runs = raw.groupBy("city", "batch_ts").agg(
        F.max(F.col("body").isNotNull()).alias("ok"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.col("payload_seq"))).alias("failures"))
    # a city has one row per run from here on
    last_success = F.max(F.when(F.col("ok"), F.col("batch_ts"))).over(Window.partitionBy("city"))
    since = F.col("last_success").isNull() | (F.col("batch_ts") > F.col("last_success"))
    per = runs.withColumn("last_success", last_success).groupBy("city").agg(
        F.max("last_success").alias("last_success"),
        F.max("batch_ts").alias("last_attempt"),
        F.sum(F.when(since, F.col("failures")).otherwise(0)).alias("failures_since"))
    out = locations.join(per, locations["name"] == per["city"], "left")
    return out.select(
        "location_id", "name", "last_success", "last_attempt",
        F.coalesce(F.col("failures_since"), F.lit(0)).cast("long").alias("failures_since"))


def request_table(locations: DataFrame) -> DataFrame:
    """Per-location request parameters for the forecast endpoint."""
    return locations.select(
        "location_id", "name", "latitude", "longitude",
        F.lit(",".join(S.HOURLY_VARIABLES)).alias("hourly"),
        F.lit(S.PAST_DAYS).cast("int").alias("past_days"),
        F.lit(S.FORECAST_DAYS).cast("int").alias("forecast_days"),
        F.lit("UTC").alias("timezone"),
        city_slug(F.col("name")).alias("city_slug"),
    )




# DuckDB statements stating the audits above over views named like the tables.
# Rows with the same payload_seq are identical copies; DISTINCT ON keeps one.
_ONCE = "WITH f AS (SELECT DISTINCT ON (payload_seq) * FROM raw_payloads)"
_POINTS = "coalesce(json_array_length(body, '$.hourly.time'), 0)"
_UTC_BATCH_DAY = "CAST(timezone('UTC', batch_ts) AS DATE)"

EXTRACT_SUMMARY_SQL = f"""
{_ONCE}
SELECT count(*) FILTER (WHERE body IS NOT NULL) AS payloads,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       CAST(coalesce(sum({_POINTS}) FILTER (WHERE body IS NOT NULL), 0) AS BIGINT) AS time_points,
       count(DISTINCT city) FILTER (WHERE body IS NOT NULL) AS cities_fetched,
       (SELECT count(*) FROM locations) AS locations_listed
FROM f
"""

EXTRACT_SUMMARY_PER_RUN_SQL = f"""
{_ONCE}
SELECT to_timestamp(floor(epoch(batch_ts) / 21600) * 21600) AS run_ts,
       count(*) FILTER (WHERE body IS NOT NULL) AS ok,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       CAST(coalesce(sum({_POINTS}) FILTER (WHERE body IS NOT NULL), 0) AS BIGINT) AS time_points,
       count(DISTINCT city) FILTER (WHERE body IS NOT NULL) AS cities
FROM f GROUP BY 1
"""

FAILED_FETCHES_SQL = f"""
{_ONCE},
l AS (SELECT city, error AS last_error, batch_ts AS last_failure FROM f WHERE error IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY batch_ts DESC, payload_seq DESC) = 1)
SELECT f.city, count(*) FILTER (WHERE f.error IS NOT NULL) AS failures, count(*) AS fetches,
       CAST(sum(f.attempts) FILTER (WHERE f.error IS NOT NULL) AS BIGINT) AS attempts,
       any_value(l.last_error) AS last_error, any_value(l.last_failure) AS last_failure
FROM f JOIN l USING (city) GROUP BY f.city
"""

LATE_READING_AUDIT_SQL = f"""
{_ONCE}
SELECT payload_seq, city, batch_ts, ingest_date,
       CAST(ingest_date - {_UTC_BATCH_DAY} AS INTEGER) AS days_late,
       CAST({_POINTS} AS INTEGER) AS readings
FROM f WHERE body IS NOT NULL AND ingest_date - {_UTC_BATCH_DAY} >= 1
"""

REPEATED_DELIVERIES_SQL = """
WITH g AS (SELECT payload_seq, count(*) AS copies,
                  count(DISTINCT {'c': city, 'b': batch_ts, 'a': attempts, 'e': error, 'y': body, 'd': ingest_date}) = 1
                    AS identical
           FROM raw_payloads GROUP BY payload_seq HAVING count(*) > 1),
h AS (SELECT payload_seq, city, ingest_date FROM raw_payloads
      QUALIFY row_number() OVER (PARTITION BY payload_seq ORDER BY ingest_date, batch_ts) = 1)
SELECT g.payload_seq, copies, identical, h.city, h.ingest_date FROM g JOIN h USING (payload_seq)
"""

LOCATION_VALIDATION_SQL = r"""
WITH t AS (SELECT *, regexp_replace(name, '^\s+|\s+$', '', 'g') AS trimmed FROM locations),
n AS (SELECT name, count(*) AS same FROM locations GROUP BY name),
v AS (SELECT lower(trimmed) AS fold, count(DISTINCT name) AS variants FROM t GROUP BY 1)
SELECT location_id, t.name,
       latitude BETWEEN -90 AND 90 AS lat_ok, longitude BETWEEN -180 AND 180 AS lon_ok,
       t.name = trimmed AS name_trimmed, same > 1 AS repeated_name, variants > 1 AS clashing_name,
       (latitude BETWEEN -90 AND 90) AND (longitude BETWEEN -180 AND 180) AS valid
FROM t JOIN n USING (name) JOIN v ON v.fold = lower(t.trimmed)
"""

REQUEST_TABLE_SQL = """
SELECT location_id, name, latitude, longitude,
       'temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation,weathercode' AS hourly,
       7 AS past_days, 1 AS forecast_days, 'UTC' AS timezone, replace(lower(name), ' ', '_') AS city_slug
FROM locations
"""

STALE_LOCATIONS_SQL = f"""
{_ONCE},
s AS (SELECT city, max(batch_ts) FILTER (WHERE body IS NOT NULL) AS last_success, max(batch_ts) AS last_attempt
      FROM f GROUP BY city),
c AS (SELECT f.city, count(*) FILTER (WHERE f.error IS NOT NULL
                                      AND (s.last_success IS NULL OR f.batch_ts > s.last_success)) AS failures_since
      FROM f JOIN s USING (city) GROUP BY f.city)
SELECT l.location_id, l.name, s.last_success, s.last_attempt,
       CAST(coalesce(c.failures_since, 0) AS BIGINT) AS failures_since
FROM locations l LEFT JOIN s ON s.city = l.name LEFT JOIN c ON c.city = l.name
"""

# Audit name -> DuckDB statement of its exact result.
SQL = {
    "extract_summary": EXTRACT_SUMMARY_SQL,
    "extract_summary_per_run": EXTRACT_SUMMARY_PER_RUN_SQL,
    "failed_fetches": FAILED_FETCHES_SQL,
    "late_reading_audit": LATE_READING_AUDIT_SQL,
    "repeated_deliveries": REPEATED_DELIVERIES_SQL,
    "location_validation": LOCATION_VALIDATION_SQL,
    "request_table": REQUEST_TABLE_SQL,
    "stale_locations": STALE_LOCATIONS_SQL,
}
