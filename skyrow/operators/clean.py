"""Typing and cleaning of readings: rename, cast, drop incomplete, keep first, flag.

Order matters and follows the stored table's rules: incomplete readings are
dropped before de-duplication, so the first *complete* reading of a key wins,
anomalous or not; the flag is added afterwards and no row is removed for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.functions import integer_part, lenient_number, utc_time
from skyrow.operators.payloads import decode, distinct_payloads, explode_readings, landed_bodies, mark_exponent_texts, spread

PAYLOAD_ORDER = ("payload_seq", "pos")
FETCH_ORDER = ("batch_ts", "payload_seq", "pos")
ARRIVAL_ORDER = ("ingest_date", "payload_seq", "pos")


def checked_time(text: Column, payload_seq: Column) -> Column:
    """UTC instant of a time text; a text that is not ISO-8601 fails the job, naming the payload.

    The message names the partition too.  That keeps the optimizer from moving a filter
    ahead of the check, which would let an invalid time pass on a row that is dropped.
    """
    ts = utc_time(text)
    bad = F.raise_error(F.concat(
        F.lit("payload "), payload_seq.cast("string"), F.lit(" has an invalid time: "), text,
        F.lit(" (partition "), F.spark_partition_id().cast("string"), F.lit(")")))
    return F.when(text.isNotNull() & ts.isNull(), bad).otherwise(ts)


def rename_and_cast(readings: DataFrame) -> DataFrame:
    """Canonical names, UTC timestamps and lenient numbers; every reading is kept."""
    keep = [c for c in readings.columns if c not in S.RENAMES]
    measures = [
        lenient_number(F.col("temperature_2m")).alias("temperature_c"),
        lenient_number(F.col("relative_humidity_2m")).alias("humidity_pct"),
        lenient_number(F.col("wind_speed_10m")).alias("wind_speed_kmh"),
        lenient_number(F.col("precipitation")).alias("precipitation_mm"),
        integer_part(lenient_number(F.col("weathercode"))).alias("weather_code"),
    ]
    ts = checked_time(F.col("time"), F.col("payload_seq")).alias("timestamp")
    typed = readings.select(*keep, ts, *measures)
    front = [c for c in ("payload_seq", "pos") if c in keep]
    rest = [c for c in keep if c not in front and c != "city"]
    return typed.select(*front, "city", "timestamp", *S.MEASURES, *rest)


def is_complete() -> Column:
    return F.col("temperature_c").isNotNull() & F.col("wind_speed_kmh").isNotNull()


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Remove readings lacking temperature or wind; other nulls stay."""
    return typed.filter(is_complete())


def keep_newest(df: DataFrame, key: Sequence[str] = S.KEY, order: Sequence[str] = FETCH_ORDER) -> DataFrame:
    """One row per key: the row that comes last in ``order``, pre-aggregated like :func:`keep_first`."""
    values = [c for c in df.columns if c not in key and c not in order]
    last = F.max(F.struct(*order, *values)).alias("_last")
    return df.groupBy(*key).agg(last).select(*key, "_last.*").select(*df.columns)


def keep_first(
    df: DataFrame,
    key: Sequence[str] = S.KEY,
    order: Sequence[str] = PAYLOAD_ORDER,
) -> DataFrame:
    """One row per key: the row that comes first in ``order``.

    Written as ``min(struct(order..., values...))`` per key instead of a
    row_number window, so each task pre-aggregates its rows before the shuffle
    and a key seen in many overlapping fetches moves one row per task.
    """
    values = [c for c in df.columns if c not in key and c not in order]
    first = F.min(F.struct(*order, *values)).alias("_first")
    return df.groupBy(*key).agg(first).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *values)]
    ).select(*df.columns)


def flag_anomalies(
    df: DataFrame, lo: float = S.MIN_VALID_TEMP, hi: float = S.MAX_VALID_TEMP
) -> DataFrame:
    """``anomaly_flag`` is true when temperature_c < lo or > hi; rows are kept."""
    t = F.col("temperature_c")
    return df.withColumn("anomaly_flag", (t < lo) | (t > hi))


def typed_readings(raw: DataFrame, keep: tuple[str, ...] = ("payload_seq",), distinct: bool = True) -> DataFrame:
    """Decoded, exploded and typed readings of the landed payloads.

    With ``distinct=False`` repeated deliveries are not removed first; that is
    safe wherever a later keep-first step collapses identical copies.
    """
    bodies = distinct_payloads(raw) if distinct else spread(landed_bodies(raw))
    return rename_and_cast(explode_readings(decode(mark_exponent_texts(bodies)), keep=keep))


def clean_batch(
    raw: DataFrame,
    order: Sequence[str] = PAYLOAD_ORDER,
    lo: float = S.MIN_VALID_TEMP,
    hi: float = S.MAX_VALID_TEMP,
) -> DataFrame:
    """The clean batch the load takes: complete, first per (city, timestamp), flagged.

    Repeated deliveries need no separate pass: copies share payload_seq and
    position, so keep-first collapses them with everything else.
    """
    keep = tuple(dict.fromkeys(("payload_seq", *[c for c in order if c != "pos"])))
    return clean_from_typed(typed_readings(raw, keep=keep, distinct=False), order, lo, hi)


def clean_from_typed(
    typed: DataFrame,
    order: Sequence[str] = PAYLOAD_ORDER,
    lo: float = S.MIN_VALID_TEMP,
    hi: float = S.MAX_VALID_TEMP,
) -> DataFrame:
    """Drop incomplete readings, keep the first per key in ``order`` and flag anomalies."""
    first = keep_first(drop_incomplete(typed), S.KEY, order)
    return flag_anomalies(first, lo, hi).select(*S.CLEAN_COLUMNS)


def payload_counts(raw: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Per payload with readings: city, readings and incomplete readings.

    Counted on the readings of every landed row, then divided by the number of
    copies of that payload_seq: copies are identical, so this is exact and
    needs no pass that moves bodies to drop them.
    """
    typed = typed_readings(raw, distinct=False) if typed is None else typed
    per = typed.groupBy("payload_seq", "city").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~is_complete()).alias("_bad"))
    copies = landed_bodies(raw).groupBy("payload_seq").agg(F.count(F.lit(1)).alias("_copies"))
    return per.join(copies, "payload_seq").select(
        "payload_seq", "city",
        (F.col("_n") / F.col("_copies")).cast("long").alias("readings"),
        (F.col("_bad") / F.col("_copies")).cast("long").alias("incomplete"),
    )


def payload_total(raw: DataFrame) -> int:
    """Distinct payloads that landed with a body."""
    return landed_bodies(raw).select("payload_seq").distinct().count()


def cleaning_summary(raw: DataFrame, lo: float = S.MIN_VALID_TEMP, hi: float = S.MAX_VALID_TEMP) -> DataFrame:
    """Per city: raw readings, incomplete, duplicate, clean and anomalous counts.

    Readings are decoded once and counted per city and hour beside the first complete one.
    """
    first = F.min(F.when(is_complete(), F.struct(*PAYLOAD_ORDER, "temperature_c")))
    per_hour = typed_readings(raw).groupBy(*S.KEY).agg(
        F.count("*").alias("readings"), F.count_if(~is_complete()).alias("bad"), first.alias("first"))
    return per_hour.groupBy("city").agg(
        F.sum("readings").alias("raw_rows"), F.sum("bad").alias("incomplete"),
        (F.sum("readings") - F.sum("bad") - F.count("first")).alias("duplicate"), F.count("first").alias("clean"),
        F.count_if(~F.col("first.temperature_c").between(lo, hi)).alias("anomalous"))


def clean_batch_summary(clean: DataFrame) -> DataFrame:
    """Rows of the clean batch and the exact number of distinct cities among them."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("city").alias("cities"),
    )


# DuckDB statements stating the clean batch over a view named raw_payloads.
def _sql_number(cell: str) -> str:
    """The lenient number rule in DuckDB: a JSON number other than NaN, or exactly decimal text."""
    return (
        f"(CASE WHEN json_type({cell}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST({cell} AS DOUBLE))"
        f" THEN CAST({cell} AS DOUBLE)"
        f" WHEN json_type({cell}) = 'VARCHAR'"
        f" AND regexp_full_match(json_extract_string({cell}, '$'), '[+-]?[0-9]+(\\.[0-9]+)?')"
        f" THEN CAST(json_extract_string({cell}, '$') AS DOUBLE) END)"
    )


def _sql_cell(field: str) -> str:
    return f"json_extract(b, '$.hourly.{field}[' || pos || ']')"


# Array positions of the distinct landed payloads, as CTEs ending in `p`.
_POSITIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (payload_seq) payload_seq, CAST(body AS JSON) AS b
           FROM raw_payloads WHERE body IS NOT NULL),
p AS (SELECT payload_seq, json_extract_string(b, '$._city') AS city, b,
             unnest(range(CAST(coalesce(json_array_length(b, '$.hourly.time'), 0) AS BIGINT))) AS pos FROM f)
"""

# Typed readings at those positions, as one more CTE `n`.
READINGS_SQL = f"""{_POSITIONS_SQL},
n AS (SELECT payload_seq, CAST(pos AS INTEGER) AS pos, city,
             CAST(json_extract_string(b, '$.hourly.time[' || pos || ']') AS TIMESTAMPTZ) AS "timestamp",
             {_sql_number(_sql_cell('temperature_2m'))} AS temperature_c,
             {_sql_number(_sql_cell('relative_humidity_2m'))} AS humidity_pct,
             {_sql_number(_sql_cell('wind_speed_10m'))} AS wind_speed_kmh,
             {_sql_number(_sql_cell('precipitation'))} AS precipitation_mm,
             CAST(trunc({_sql_number(_sql_cell('weathercode'))}) AS INTEGER) AS weather_code
      FROM p)
"""
_TYPED = ('payload_seq, pos, city, "timestamp", temperature_c, humidity_pct, wind_speed_kmh, '
          'precipitation_mm, weather_code')
_COMPLETE = "temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL"
_FIRST = 'QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY payload_seq, pos) = 1'

RENAME_AND_CAST_SQL = f"{READINGS_SQL} SELECT {_TYPED} FROM n"

DROP_INCOMPLETE_SQL = f"{READINGS_SQL} SELECT {_TYPED} FROM n WHERE {_COMPLETE}"

DEDUP_KEEP_FIRST_SQL = f"{READINGS_SQL} SELECT {_TYPED} FROM n WHERE {_COMPLETE} {_FIRST}"

CLEAN_OBSERVATIONS_SQL = f"""{READINGS_SQL}
SELECT city, "timestamp", temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       temperature_c < -90 OR temperature_c > 60 AS anomaly_flag
FROM n WHERE {_COMPLETE} {_FIRST}
"""

FLAG_ANOMALIES_SQL = f"""
SELECT city, "timestamp", temperature_c, anomaly_flag FROM ({CLEAN_OBSERVATIONS_SQL})
"""

CLEAN_BATCH_SUMMARY_SQL = f"""
SELECT count(*) AS clean_rows, count(DISTINCT city) AS cities FROM ({CLEAN_OBSERVATIONS_SQL})
"""

CLEANING_SUMMARY_SQL = f"""{READINGS_SQL},
r AS (SELECT city, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ({_COMPLETE})) AS incomplete
      FROM n GROUP BY city),
k AS (SELECT city, count(*) AS clean,
             count(*) FILTER (WHERE temperature_c < -90 OR temperature_c > 60) AS anomalous
      FROM (SELECT * FROM n WHERE {_COMPLETE} {_FIRST}) GROUP BY city)
SELECT r.city, raw_rows, incomplete, raw_rows - incomplete - coalesce(clean, 0) AS duplicate,
       coalesce(clean, 0) AS clean, coalesce(anomalous, 0) AS anomalous
FROM r LEFT JOIN k USING (city)
"""

PARSE_TIME_UTC_SQL = f"""{_POSITIONS_SQL},
t AS (SELECT json_extract_string(b, '$.hourly.time[' || pos || ']') AS "time" FROM p)
SELECT "time", CAST("time" AS TIMESTAMPTZ) AS "timestamp", count(*) AS n FROM t GROUP BY 1
"""
