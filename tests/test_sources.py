import datetime as dt
import json
import os

import pytest

from skyrow import catalog, schema as S
from skyrow.operators.clean import clean_batch
from skyrow.operators.export import read_clean_snapshot, write_clean_snapshot
from skyrow.plans import audits as U
from skyrow.sources.archive import read_archive, replay_archive_day, write_archive
from skyrow.sources.fetch import fetch_payloads
from skyrow.sources.tables import read_endpoint_answers, read_locations
from tests.helpers import landed, ts

BODY = {"_city": "ignored", "hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1.0],
                                       "wind_speed_10m": [2.0]}}


def test_archive_round_trip_is_byte_exact_and_idempotent(spark, workdir):
    # Made-up bodies: an indented one with escapes and a compact one with non-ASCII text.
    texts = ['{\n  "_city": "S\\u00e3o",\n  "hourly": {"time": []}\n}', '{"_city":"Zürich Süd","x":"a,\\"b\\""}']
    raw = landed(spark, [{"_city": "São"}, {"_city": "Zürich Süd"}], raw_text=texts)
    path = os.path.join(workdir, "archive")
    assert write_archive(spark, raw, path) == 2
    assert write_archive(spark, raw.unionByName(raw), path) == 0
    back = {r["payload_seq"]: r for r in read_archive(spark, path).collect()}
    assert [back[i]["body"] for i in (0, 1)] == texts
    assert back[1]["city_slug"] == "zürich_süd"


def test_replay_takes_latest_payload_per_city(spark, workdir):
    day = dt.date(2024, 2, 1)
    early = landed(spark, [{"_city": "A"}, {"_city": "B"}], batch_ts=ts("2024-02-01 00:05"), ingest_date=day)
    late = landed(spark, [{"_city": "A"}], batch_ts=ts("2024-02-01 06:05"), ingest_date=day, start_seq=10)
    path = os.path.join(workdir, "archive")
    write_archive(spark, early.unionByName(late), path)
    got = sorted((r["city"], r["payload_seq"]) for r in replay_archive_day(spark, path, day).collect())
    assert got == [("A", 10), ("B", 1)]
    assert replay_archive_day(spark, path, dt.date(2030, 1, 1)).count() == 0
    assert replay_archive_day(spark, os.path.join(workdir, "absent"), day).count() == 0


def test_snapshot_round_trip_keeps_spaces_commas_and_quotes(spark, workdir):
    # Made-up city names that need quoting or carry edge spaces.
    names = [" Lead", "Trail ", 'Quo"te', "Com,ma"]
    payloads = [dict(BODY, _city=n) for n in names]
    clean = clean_batch(landed(spark, payloads))
    path = write_clean_snapshot(clean, workdir, dt.datetime(2024, 1, 2, 3, 4, 5))
    assert path.endswith("cleaned_20240102_030405")
    assert sorted(map(tuple, read_clean_snapshot(spark, path).collect())) == sorted(map(tuple, clean.collect()))


def test_request_table(spark):
    locations = spark.createDataFrame([(7, " New Town ", 1.0, 2.0)], S.LOCATIONS)
    r = U.request_table(locations).first()
    assert (r["hourly"], r["past_days"], r["forecast_days"], r["timezone"], r["city_slug"]) == (
        "temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation,weathercode", 7, 1, "UTC",
        "_new_town_")


def test_fetch_retries_with_backoff_and_skips_failures(spark):
    answers = {"Alpha": ["ok"], "New Beta": ["timeout", "500", "ok"], "Gamma": ["404", "404", "404"]}

    def transport(url, params, timeout_s):
        # Scripted answers chosen by latitude; no network is used.
        name = {1.0: "Alpha", 2.0: "New Beta", 3.0: "Gamma"}[params["latitude"]]
        state = transport.calls.setdefault(name, 0)
        transport.calls[name] = state + 1
        answer = answers[name][state]
        if answer != "ok":
            raise OSError(answer)
        return json.dumps(BODY)

    transport.calls = {}
    sleeps = []
    locations = spark.createDataFrame([(1, "Alpha", 1.0, 0.0), (2, "New Beta", 2.0, 0.0), (3, "Gamma", 3.0, 0.0)],
                                      S.LOCATIONS)
    fetched = fetch_payloads(U.request_table(locations).coalesce(1), dt.datetime(2024, 1, 1, 6), 5,
                             transport=transport, sleep=sleeps.append)
    got = {r["city"]: r for r in fetched.collect()}
    assert (got["Alpha"]["attempts"], got["Alpha"]["error"]) == (1, None)
    assert json.loads(got["New Beta"]["body"])["_city"] == "New Beta"
    assert got["New Beta"]["attempts"] == 3
    assert (got["Gamma"]["body"], got["Gamma"]["attempts"], got["Gamma"]["error"]) == (None, 3, "404")
    assert got["Gamma"]["payload_seq"] == 5_000_000_003


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recorded_answers_replay_a_fetch(spark, data_root, folder, workdir):
    path = f"{data_root}/{folder}"
    recorded = {(r.latitude, r.longitude, r.attempt): r for r in read_endpoint_answers(spark, path).collect()}
    want = {}
    for place in read_locations(spark, path).collect():
        for attempt in (1, 2, 3):
            answer = recorded.get((place.latitude, place.longitude, attempt))
            try:
                body = json.loads(answer.body) if answer and answer.status == 200 else None
            except ValueError:  # cut off on the way
                body = None
            if body is not None:
                break
        want[place.location_id] = (place.name, attempt, None if body is None else str(dict(body, _city=place.name)))
    got = catalog.fetch_with_retry(spark, path).collect()
    assert {r.payload_seq % 10**9: (r.city, r.attempts, None if r.body is None else str(json.loads(r.body))) for r in got} == want
    assert all((r.error is None) == (r.body is not None) for r in got)
    fetched = catalog.extract_all_locations(spark, path, archive_dir=f"{workdir}/archive")
    successes = sorted(k for k, v in want.items() if v[2])
    assert sorted(r.payload_seq % 10**9 for r in fetched.collect()) == successes
    assert read_archive(spark, f"{workdir}/archive").count() == len(successes)


def test_location_validation(spark):
    rows = [(1, "Oslo", 10.0, 10.0), (2, "Oslo", 10.0, 10.0), (3, " oslo ", 10.0, 10.0),
            (4, "Far", 123.0, 10.0), (5, "Solo", 0.0, 0.0)]
    got = {r["location_id"]: tuple(r)[2:] for r in U.location_validation(spark.createDataFrame(rows, S.LOCATIONS)).collect()}
    # lat_ok, lon_ok, name_trimmed, repeated_name, clashing_name, valid
    assert got[1] == (True, True, True, True, True, True)
    assert got[3] == (True, True, False, False, True, True)
    assert got[4] == (False, True, True, False, False, False)
    assert got[5] == (True, True, True, False, False, True)


def test_extract_all_lands_once_and_archives_successes(spark, workdir):
    def transport(url, params, timeout_s):
        # Made-up endpoint: rejects the out-of-range latitude, answers the rest.
        if abs(params["latitude"]) > 90:
            raise OSError("400 Client Error: Bad Request (latitude must be in range of -90 to 90)")
        return json.dumps(BODY)

    from skyrow.sources.fetch import extract_all
    locations = spark.createDataFrame([(1, "Alpha", 1.0, 0.0), (2, "Bad", 123.0, 0.0)], S.LOCATIONS)
    got = extract_all(spark, locations, os.path.join(workdir, "landing"), os.path.join(workdir, "archive"),
                      dt.datetime(2024, 1, 1, 6), 3, transport=transport, sleep=lambda s: None)
    assert [r["city"] for r in got.collect()] == ["Alpha"]
    landed_rows = {r["city"]: r for r in spark.read.parquet(os.path.join(workdir, "landing")).collect()}
    assert (landed_rows["Alpha"]["attempts"], landed_rows["Bad"]["attempts"]) == (1, 3)
    assert landed_rows["Bad"]["error"].startswith("400 Client Error")
    assert [r["city"] for r in read_archive(spark, os.path.join(workdir, "archive")).collect()] == ["Alpha"]
