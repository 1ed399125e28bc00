"""Table-level entry points: each takes a session and a data folder and returns a DataFrame.

A data folder holds ``locations.parquet``, ``raw_payloads.parquet`` and
``observations.parquet`` (one file or a day-partitioned folder).  Functions
here only read those tables; what they write (archives, snapshots, exports)
goes to a folder passed in, or to a fresh folder below the session's
``spark.checkpoint.dir``.  Nothing is collected to the driver except small
scalars such as a maximum id or the list of days a batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.operators import clean as C, load
from skyrow.operators.export import observations_as_text, read_clean_snapshot, write_clean_snapshot
from skyrow.operators.load import max_stored_id, new_keys, stable, with_audit_columns
from skyrow.operators import revisions as V
from skyrow.operators.payloads import flatten_payloads as flatten
from skyrow.plans import analytics as A
from skyrow.plans import audits as U
from skyrow.plans import locations as P
from skyrow.plans import outliers as O
from skyrow.plans import reports as R
from skyrow.plans import spans as N
from skyrow.plans.jobs import clean_run, outcomes_frame, report_batch as run_reports
from skyrow.session import scratch_dir
from skyrow.sources.archive import latest_landing_day, latest_per_city, read_archive, write_archive
from skyrow.sources.fetch import extract_all, fetch_payloads, union_landings
from skyrow.sources.tables import (
    ensure_table as open_table,
    read_endpoint_answers,
    read_locations,
    read_observations,
    read_raw_payloads,
    read_relay_payloads,
    table_path,
)


def _obs(spark, data_dir):
    return read_observations(spark, data_dir)


def _raw(spark, data_dir):
    return read_raw_payloads(spark, data_dir)


def default_load_time(raw: DataFrame) -> dt.datetime:
    """When no load time is given: the second after the latest landed fetch."""
    latest = raw.agg(F.unix_seconds(F.max("batch_ts"))).first()[0]
    return dt.datetime.fromtimestamp(0 if latest is None else latest + 1, dt.timezone.utc)


# The six fixed reports.

def avg_daily_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_daily_temp(_obs(spark, data_dir))


def hottest_coldest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hottest_coldest_hours(_obs(spark, data_dir))


def windiest_city_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.windiest_city_per_day(_obs(spark, data_dir))


def monthly_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_temp_trend(_obs(spark, data_dir))


def hourly_temp_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_temp_rank(_obs(spark, data_dir))


def high_variance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.high_variance_days(_obs(spark, data_dir))


def report_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run and export the six reports; one row per report with its row count and success."""
    out = out_dir or scratch_dir(spark, "exports")
    return outcomes_frame(spark, run_reports(_obs(spark, data_dir), out))


# Further reports over the stored table.

def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_weather_summary(_obs(spark, data_dir))


def dominant_weather_code_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dominant_weather_code_per_day(_obs(spark, data_dir))


def hottest_city_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hottest_city_per_day(_obs(spark, data_dir))


def monthly_city_temp_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_city_temp_rank(_obs(spark, data_dir))


def city_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.city_latest_reading(_obs(spark, data_dir))


def hourly_temp_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_temp_change(_obs(spark, data_dir))


def rolling_24h_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_24h_mean_temp(_obs(spark, data_dir))


def monthly_extremes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_extremes_per_city(_obs(spark, data_dir))


def anomaly_rate_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.anomaly_rate_by_city_month(_obs(spark, data_dir))


def hourly_wind_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_wind_rank(_obs(spark, data_dir))


def missing_hours_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_hours_by_city_day(_obs(spark, data_dir))


def load_lag_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.load_lag_by_city(_obs(spark, data_dir))


def data_freshness_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.data_freshness_by_city(_obs(spark, data_dir))


def cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cold_spells(_obs(spark, data_dir))


def precip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.precip_events(_obs(spark, data_dir))


def top_windiest_readings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_windiest_readings_per_day(_obs(spark, data_dir))


def weekly_temp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekly_temp_summary(_obs(spark, data_dir))


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_temp_quantiles(_obs(spark, data_dir))


def approx_temp_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_temp_percent_rank(_obs(spark, data_dir))


def approx_distinct_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_cities_per_day(_obs(spark, data_dir))


def gap_filled_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.gap_filled_hourly_series(_obs(spark, data_dir))


def observations_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations_as_text(_obs(spark, data_dir))


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, table_path(data_dir, "observations"))


# Cleaning of the landed payloads.

def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(_raw(spark, data_dir))


def rename_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_readings(_raw(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete(C.typed_readings(_raw(spark, data_dir)))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = C.drop_incomplete(C.typed_readings(_raw(spark, data_dir), distinct=False))
    return C.keep_first(complete)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_batch(_raw(spark, data_dir)).select("city", "timestamp", "temperature_c", "anomaly_flag")


def clean_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stamp: dt.datetime | None = None
) -> DataFrame:
    """The clean batch of all landed payloads, written as a stamped CSV snapshot and read back.

    The cleaning counts (incomplete, duplicate, anomalous) are logged.
    """
    raw = _raw(spark, data_dir)
    out = out_dir or scratch_dir(spark, "processed")
    return clean_run(spark, raw, out, stamp or default_load_time(raw)).clean


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_summary(_raw(spark, data_dir))


def clean_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_batch_summary(C.clean_batch(_raw(spark, data_dir)))


def parse_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.parse_time_utc(_raw(spark, data_dir))


def clean_snapshot_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stamp: dt.datetime | None = None
) -> DataFrame:
    """Write the clean batch as a stamped header CSV and return it read back."""
    raw = _raw(spark, data_dir)
    path = write_clean_snapshot(C.clean_batch(raw), out_dir or scratch_dir(spark, "processed"),
                                stamp or default_load_time(raw))
    return read_clean_snapshot(spark, path)


# Landing area and location checks.

def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.extract_summary(_raw(spark, data_dir), read_locations(spark, data_dir))


def extract_summary_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.extract_summary_per_run(_raw(spark, data_dir))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.failed_fetches(_raw(spark, data_dir))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.late_reading_audit(_raw(spark, data_dir))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.repeated_deliveries(_raw(spark, data_dir))


def payload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.payload_coverage(_raw(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.validate_payloads(_raw(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.payload_field_census(_raw(spark, data_dir))


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.forecast_revision_drift(_raw(spark, data_dir))


def stale_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.stale_stored_forecasts(_obs(spark, data_dir), _raw(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.forecast_error_by_lead(_obs(spark, data_dir), _raw(spark, data_dir))


def location_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.location_validation(read_locations(spark, data_dir))


def stale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.stale_locations(read_locations(spark, data_dir), _raw(spark, data_dir))


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.request_table(read_locations(spark, data_dir))


def union_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing rows of both collectors, matched by column name, for one cleaning run."""
    return union_landings(_raw(spark, data_dir), read_relay_payloads(spark, data_dir))


def reconcile_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.reconcile_collectors(_raw(spark, data_dir), read_relay_payloads(spark, data_dir))


# Fetch runs, repeated from the recorded answers of the endpoint.

#: Number of the repeated run, which its ``payload_seq`` values begin with.
REPLAYED_RUN = 9


def fetch_with_retry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The outcome of one request per location, with up to three tries each, as landed."""
    landed = out_dir or scratch_dir(spark, "fetched")
    requests = U.request_table(read_locations(spark, data_dir))
    fetch_payloads(requests, default_load_time(_raw(spark, data_dir)), REPLAYED_RUN,
                   answers=read_endpoint_answers(spark, data_dir)).write.parquet(landed)
    return spark.read.schema(S.RAW_PAYLOADS).parquet(landed)


def extract_all_locations(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Fetch all locations, land every outcome and archive the successes, which are returned."""
    return extract_all(spark, read_locations(spark, data_dir), landing_dir or scratch_dir(spark, "landing"),
                       archive_dir or scratch_dir(spark, "archive"), default_load_time(_raw(spark, data_dir)), REPLAYED_RUN,
                       answers=read_endpoint_answers(spark, data_dir))


# Raw archive.

def raw_archive_write(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the successful fetches as JSON by landing day; return the archive read back."""
    path = archive_dir or scratch_dir(spark, "raw-archive")
    write_archive(spark, _raw(spark, data_dir), path)
    return read_archive(spark, path)


def raw_archive_replay(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Each city's latest payload of landing day ``day`` (default: the latest landing day)."""
    raw = _raw(spark, data_dir)
    return latest_per_city(raw, day or latest_landing_day(raw))


# The load, computed against the stored table without writing to it.

def new_keys_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_keys(C.clean_batch(_raw(spark, data_dir)), _obs(spark, data_dir))


def load_audit_columns(
    spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """The rows a load would insert, with fresh ids above every stored id, load time and day."""
    raw = _raw(spark, data_dir)
    obs = _obs(spark, data_dir)
    batch = C.clean_batch(raw)
    fresh = stable(new_keys(batch, obs).select(*S.CLEAN_COLUMNS))
    return with_audit_columns(fresh, loaded_at or default_load_time(raw), max_stored_id(obs) + 1)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one load of the clean batch would do to the stored table."""
    return load.load_counts(C.clean_batch(_raw(spark, data_dir)), _obs(spark, data_dir))


# Reports by location, and fetched readings over time.

def merge_location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.merge_location_variants(_obs(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.backfill_requests(read_locations(spark, data_dir), _obs(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.local_hour_profile(_obs(spark, data_dir), read_locations(spark, data_dir))


def wind_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.wind_anomalies(_obs(spark, data_dir))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.reading_history(_raw(spark, data_dir))


def fallback_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.fallback_conditions(_raw(spark, data_dir))


def reporting_cities_by_span(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Cities that reported in the week, month and year up to each day, from daily summaries stored for it."""
    summaries = summaries or scratch_dir(spark, "day-summaries")
    N.summarise_days(_obs(spark, data_dir), summaries)
    return N.reporting_cities(spark, summaries, (7, 30, 365))
