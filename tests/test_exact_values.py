"""Values that must survive unchanged, and bodies that must be reported, on inputs made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from skyrow import catalog
from skyrow import schema as S
from skyrow.operators import clean as C
from skyrow.operators.export import observations_as_text, read_clean_snapshot, snapshot_name, write_clean_snapshot
from skyrow.operators.payloads import flatten_payloads
from skyrow.plans.audits import validate_payloads
from skyrow.sources.archive import read_archive, write_archive
from skyrow.streaming.monitors import anomaly_counts, stream_anomaly_counts
from tests.helpers import landed, ts


def body(city="Alpha", time="2024-01-31T22:00", temp=1.0):
    return {"_city": city, "hourly": {"time": [time], "temperature_2m": [temp], "wind_speed_10m": [2.0]}}


def test_numbers_stay_as_written(spark):
    text = ('{"_city": "A \\"1, 2\\\\", "n": -7, "hourly": {"time": ["2024-01-31T22:00", "2024-01-31T23:00"],'
            ' "temperature_2m": [3.50, -1.25e1], "relative_humidity_2m": ["4, 5.0", null], "precipitation":[NaN,12345678.50]}}')
    got = flatten_payloads(landed(spark, [{}], raw_text=[text])).orderBy("pos").collect()
    assert [tuple(r)[2:] for r in got] == [
        ('A "1, 2\\', "2024-01-31T22:00", "3.50", "4, 5.0", None, "NaN", None),
        ('A "1, 2\\', "2024-01-31T23:00", "-1.25e1", None, None, "12345678.50", None)]


def test_long_bodies_keep_their_numbers(spark):
    n = 60_000
    long = {"_city": "x" * n, "hourly": {"time": ["2024-01-31T22:00"] * n, "temperature_2m": [1.5] * n}}
    assert flatten_payloads(landed(spark, [long])).where("temperature_2m = '1.5'").count() == n


def test_invalid_time_of_an_incomplete_reading_fails(spark):
    with pytest.raises(Exception, match="payload 1 has an invalid time: 12:30"):
        C.clean_batch(landed(spark, [body(), body(time="12:30", temp=None)])).collect()


def test_snapshot_keeps_odd_names_and_fractions(spark, workdir):
    names = ["a\nb", "c\r\nd", "e\rf", "", None, ' "q", ', "\\"]
    rows = [(n, dt.datetime(2024, 1, 1, 5, 0, i, 120000 * i), 1.5, None, 2.0, None, 3, False) for i, n in enumerate(names)]
    frame = spark.createDataFrame(rows, S.CLEAN)
    path = write_clean_snapshot(frame, workdir, ts("2024-02-01 06:00"))
    assert sorted(map(tuple, read_clean_snapshot(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_stamps_are_utc():
    east = dt.timezone(dt.timedelta(hours=2))
    assert snapshot_name(dt.datetime(2024, 2, 1, 1, tzinfo=east)) == "cleaned_20240131_230000"
    assert snapshot_name(dt.datetime(2024, 2, 1, 1)) == "cleaned_20240201_010000"


def test_counts_add_up_without_a_city(spark):
    nameless = {"hourly": body()["hourly"]}
    got = {r.city: tuple(r)[1:] for r in C.cleaning_summary(landed(spark, [nameless, body()])).collect()}
    assert got == {None: (1, 0, 0, 1, 0), "Alpha": (1, 0, 0, 1, 0)}


def test_malformed_bodies_are_reported(spark):
    texts = ["{broken", '{"_city": "B", "hourly": 5}', json.dumps(body())]
    got = {r.payload_seq: (r.has_hourly, r.n_times) for r in validate_payloads(landed(spark, [{}] * 3, raw_text=texts)).collect()}
    assert got == {0: (False, 0), 1: (False, 0), 2: (True, 1)}


def test_archive_keeps_microseconds(spark, workdir):
    at = dt.datetime(2024, 2, 1, 6, 0, 0, 123456)
    write_archive(spark, landed(spark, [body()], batch_ts=at), f"{workdir}/archive")
    assert read_archive(spark, f"{workdir}/archive").first().batch_ts == at


def test_anomaly_monitor_starts_with_an_unusable_batch(spark, workdir):
    for seq, payload in enumerate([{"_city": "Alpha"}, body(temp=99.0)]):
        landed(spark, [payload], start_seq=seq).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
    stream_anomaly_counts(spark, f"{workdir}/landing", f"{workdir}/state", f"{workdir}/check", 1).awaitTermination()
    assert [tuple(r) for r in anomaly_counts(spark.read.parquet(f"{workdir}/state")).collect()] == [
        ("Alpha", dt.date(2024, 1, 31), 1, 1)]


def test_both_collectors_land_in_one_frame(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw, relay = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("raw_payloads", "relay_payloads"))
    both = catalog.union_payloads(spark, folder)
    assert both.count() == raw.count() + relay.count()
    assert both.select(relay.columns).exceptAll(relay).exceptAll(
        raw.select([F.col(c) if c in raw.columns else F.lit(None).alias(c) for c in relay.columns])).count() == 0


def test_text_export(spark):
    at = ts("2024-01-01 05:00")
    row = spark.createDataFrame([(1, "A", at, 1.5, None, 2.0, None, 3, True, at, at.date())], S.OBSERVATIONS)
    assert tuple(observations_as_text(row).first()) == (
        1, "A", "2024-01-01 05:00:00+00:00", 1.5, None, 2.0, None, 3, 1, "2024-01-01 05:00:00", "2024-01-01")
