
import pytest
from pyspark.sql import functions as F

from skyrow.operators import clean as C
from skyrow.operators.payloads import flatten_payloads
from skyrow.plans import audits as U
from skyrow.sources.tables import read_raw_payloads
from tests import brute
from tests.helpers import landed, ts

# Made-up dirty payloads: junk cells, a quoted number, NaN, duplicates within and
# across payloads, bound values and a body without hourly arrays.
DIRTY = [
    {"_city": "Alpha", "latitude": 1.5, "hourly": {
        "time": ["2024-01-31T22:00", "2024-01-31T22:00", "2024-01-31T22:00", "2024-01-31T23:00",
                 "2024-02-01T00:00", "2024-02-01T01:00", "2024-02-01T02:00", "2024-02-01T03:00",
                 "2024-02-01T04:00", "2024-02-01T05:00"],
        "temperature_2m": [None, 10.0, 11.0, "12.5", "bad", 13.0, 60.0, 60.1, -90.0, -90.1],
        "relative_humidity_2m": [50, 51, 52, "n/a", 54, 55, 56, 57, 58, 59],
        "wind_speed_10m": [5.0, 6.0, 7.0, 8.0, 9.0, None, 1.0, 2.0, 3.0, 4.0],
        "precipitation": [0.0, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        "weathercode": [0, 1, 2, 3.0, 0, 0, 0, 0, 0, None]}},
    {"_city": "New Beta", "hourly": {
        "time": ["2024-01-31T22:00", "2024-01-31T23:00"],
        "temperature_2m": [-1.5, "NaN"], "relative_humidity_2m": [80, 81],
        "wind_speed_10m": [20.0, 21.0], "weathercode": [71, 71], "unknown_field": [1, 2]}},
    {"_city": "Alpha", "hourly": {
        "time": ["2024-01-31T23:00"], "temperature_2m": [30.0], "wind_speed_10m": [30.0]}},
    {"_city": "Gamma"},
]

EXPECTED_CLEAN = [
    ("Alpha", ts("2024-01-31 22:00"), 10.0, 51.0, 6.0, 0.1, 1, False),
    ("Alpha", ts("2024-01-31 23:00"), 12.5, None, 8.0, 0.0, 3, False),
    ("Alpha", ts("2024-02-01 02:00"), 60.0, 56.0, 1.0, 0.0, 0, False),
    ("Alpha", ts("2024-02-01 03:00"), 60.1, 57.0, 2.0, 0.0, 0, True),
    ("Alpha", ts("2024-02-01 04:00"), -90.0, 58.0, 3.0, 0.0, 0, False),
    ("Alpha", ts("2024-02-01 05:00"), -90.1, 59.0, 4.0, 0.0, None, True),
    ("New Beta", ts("2024-01-31 22:00"), -1.5, 80.0, 20.0, None, 71, False),
]


def test_clean_batch_of_dirty_payloads(spark):
    raw = landed(spark, DIRTY)
    got = sorted(tuple(r) for r in C.clean_batch(raw).collect())
    assert got == EXPECTED_CLEAN


def test_cleaning_counts_of_dirty_payloads(spark):
    raw = landed(spark, DIRTY)
    got = {r["city"]: tuple(r)[1:] for r in C.cleaning_summary(raw).collect()}
    # raw_rows, incomplete, duplicate, clean, anomalous
    assert got == {"Alpha": (11, 3, 2, 6, 2), "New Beta": (2, 1, 0, 1, 0)}


def test_repeated_delivery_counts_once(spark):
    raw = landed(spark, DIRTY)
    twice = raw.unionByName(raw.filter(F.col("payload_seq") == 0))
    assert sorted(tuple(r) for r in C.clean_batch(twice).collect()) == EXPECTED_CLEAN
    got = {r["city"]: r["raw_rows"] for r in C.cleaning_summary(twice).collect()}
    assert got == {"Alpha": 11, "New Beta": 2}


def test_offsets_and_seconds_are_converted_to_utc(spark):
    payload = {"_city": "Z", "hourly": {
        "time": ["2024-01-31T22:00+02:00", "2024-01-31T22:00:30Z", "2024-01-31T22:00:00"],
        "temperature_2m": [1.0, 2.0, 3.0], "wind_speed_10m": [1.0, 1.0, 1.0]}}
    got = sorted(r["timestamp"] for r in C.clean_batch(landed(spark, [payload])).collect())
    assert got == [ts("2024-01-31 20:00"), ts("2024-01-31 22:00"), ts("2024-01-31 22:00:30")]


def test_number_like_junk_is_null(spark):
    payload = {"_city": "Z", "hourly": {
        "time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00", "2024-01-01T03:00"],
        "temperature_2m": ["1d", "2f", " 12", "-3.5"], "wind_speed_10m": [1.0, 1.0, 1.0, 1.0]}}
    got = [r["temperature_c"] for r in C.clean_batch(landed(spark, [payload])).collect()]
    assert got == [-3.5]


def test_unequal_arrays_fail_naming_the_payload(spark):
    payload = {"_city": "Z", "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"],
                                        "temperature_2m": [1.0], "wind_speed_10m": [1.0, 2.0]}}
    with pytest.raises(Exception, match="payload 0 has hourly arrays of unequal length"):
        C.clean_batch(landed(spark, [payload])).collect()


def test_invalid_time_fails_naming_the_payload(spark):
    payload = {"_city": "Z", "hourly": {"time": ["bad"], "temperature_2m": [1.0], "wind_speed_10m": [1.0]}}
    with pytest.raises(Exception, match="payload 0 has an invalid time"):
        C.clean_batch(landed(spark, [payload])).collect()


def test_flatten_keeps_text_and_restores_bare_nan(spark):
    body = ('{"_city":" Zeta ","hourly":{"time":["2024-01-01T00:00","2024-01-01T01:00"],'
            '"temperature_2m":[NaN,"12.5"],"wind_speed_10m":[3.0,null],"weathercode":[3.0,"x"]}}')
    raw = landed(spark, [{"_city": " Zeta "}], raw_text=[body])
    got = [tuple(r) for r in flatten_payloads(raw).orderBy("pos").collect()]
    assert got == [
        (0, 0, " Zeta ", "2024-01-01T00:00", "NaN", None, "3.0", None, "3.0"),
        (0, 1, " Zeta ", "2024-01-01T01:00", "12.5", None, None, None, "x"),
    ]


def _landed_rows(spark, folder):
    return [r.asDict() for r in read_raw_payloads(spark, folder).collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_batch_matches_row_by_row_rules(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = {
        (r["city"], r["timestamp"]): (r["temperature_c"], r["humidity_pct"], r["wind_speed_kmh"],
                                      r["precipitation_mm"], r["weather_code"], r["anomaly_flag"])
        for r in brute.clean(_landed_rows(spark, folder))
    }
    got = {
        (r["city"], r["timestamp"]): tuple(r)[2:]
        for r in C.clean_batch(read_raw_payloads(spark, folder)).collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_summary_adds_up(spark, data_root, scale):
    raw = read_raw_payloads(spark, f"{data_root}/{scale}")
    rows = _landed_rows(spark, f"{data_root}/{scale}")
    readings = brute.readings(rows)
    clean = brute.clean(rows)
    got = {r["city"]: r for r in C.cleaning_summary(raw).collect()}
    for city, r in got.items():
        mine = [x for x in readings if x["city"] == city]
        assert r["raw_rows"] == len(mine)
        assert r["incomplete"] == sum(x["temperature_c"] is None or x["wind_speed_kmh"] is None for x in mine)
        assert r["clean"] == sum(1 for x in clean if x["city"] == city)
        assert r["raw_rows"] == r["incomplete"] + r["duplicate"] + r["clean"]
    assert set(got) == {x["city"] for x in readings}


def test_time_texts_parse_like_the_rules(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["time"]: (r["timestamp"], r["n"]) for r in U.parse_time_utc(read_raw_payloads(spark, folder)).collect()}
    counts = {}
    for p in brute.distinct_payloads(_landed_rows(spark, folder)):
        for t in (brute.decode(p["body"]).get("hourly") or {}).get("time") or []:
            counts[t] = counts.get(t, 0) + 1
    assert got == {t: (brute.utc(t), n) for t, n in counts.items()}


def test_validation_counts_bad_cells(spark):
    body = ('{"_city":"Q","hourly":{"time":["2024-01-01T00:00","nope"],'
            '"temperature_2m":[NaN,"1d"],"wind_speed_10m":[1.0,2.0,3.0]}}')
    raw = landed(spark, [{"_city": "Q"}], raw_text=[body])
    r = U.validate_payloads(raw).first()
    assert (r["has_hourly"], r["n_times"], r["equal_lengths"], r["bad_times"], r["missing_measures"],
            r["bad_cells"]) == (True, 2, False, 1, 3, 2)


def test_no_hourly_gives_no_readings(spark):
    raw = landed(spark, [{"_city": "Gamma"}])
    assert flatten_payloads(raw).count() == 0
    r = U.validate_payloads(raw).first()
    assert (r["has_hourly"], r["n_times"], r["equal_lengths"], r["missing_measures"]) == (False, 0, True, 5)


def test_field_census_sees_unknown_fields(spark):
    got = {r["field"]: (r["payloads"], r["cells"], r["known"]) for r in
           U.payload_field_census(landed(spark, DIRTY)).collect()}
    assert got["unknown_field"] == (1, 2, False)
    assert got["time"] == (3, 13, True)
    assert got["precipitation"] == (1, 10, True)




@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed_rows(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return read_raw_payloads(spark, folder), _landed_rows(spark, folder)


def test_flatten_matches_body_text(landed_rows):
    raw, rows = landed_rows
    assert sorted(tuple(r) for r in flatten_payloads(raw).collect()) == sorted(brute.flat(rows))


def test_typed_steps_match_row_by_row_rules(landed_rows):
    raw, rows = landed_rows
    cols = ("payload_seq", "pos", "city", "timestamp", "temperature_c", "humidity_pct", "wind_speed_kmh",
            "precipitation_mm", "weather_code")
    want = sorted(tuple(r[c] for c in cols) for r in brute.readings(rows))
    typed = C.typed_readings(raw)
    assert sorted(tuple(r) for r in typed.collect()) == want
    complete = [w for w in want if w[4] is not None and w[6] is not None]
    assert sorted(tuple(r) for r in C.drop_incomplete(typed).collect()) == complete
    first = {}
    for w in sorted(complete, key=lambda w: (w[0], w[1])):
        first.setdefault((w[2], w[3]), w)
    kept = C.keep_first(C.drop_incomplete(C.typed_readings(raw, distinct=False)))
    assert sorted(tuple(r) for r in kept.collect()) == sorted(first.values())


def test_validation_and_census_match_bodies(landed_rows):
    raw, rows = landed_rows
    got = {r["payload_seq"]: tuple(r)[1:] for r in U.validate_payloads(raw).collect()}
    assert got == brute.validation(rows)
    census = {r["field"]: (r["payloads"], r["cells"]) for r in U.payload_field_census(raw).collect()}
    assert census == brute.census(rows)


@pytest.mark.parametrize("name,sql", [
    ("clean_observations", C.CLEAN_OBSERVATIONS_SQL),
    ("flag_anomalies", C.FLAG_ANOMALIES_SQL),
    ("clean_batch_summary", C.CLEAN_BATCH_SUMMARY_SQL),
    ("rename_and_cast", C.RENAME_AND_CAST_SQL),
    ("drop_incomplete", C.DROP_INCOMPLETE_SQL),
    ("dedup_keep_first", C.DEDUP_KEEP_FIRST_SQL),
    ("cleaning_summary", C.CLEANING_SUMMARY_SQL),
    ("parse_time_utc", C.PARSE_TIME_UTC_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_matches_sql(spark, data_root, scale, name, sql):
    from tests.test_reports import _normal, _oracle
    raw = read_raw_payloads(spark, f"{data_root}/{scale}")
    plans = {
        "clean_observations": lambda: C.clean_batch(raw),
        "flag_anomalies": lambda: C.clean_batch(raw).select("city", "timestamp", "temperature_c", "anomaly_flag"),
        "clean_batch_summary": lambda: C.clean_batch_summary(C.clean_batch(raw)),
        "rename_and_cast": lambda: C.typed_readings(raw),
        "drop_incomplete": lambda: C.drop_incomplete(C.typed_readings(raw)),
        "dedup_keep_first": lambda: C.keep_first(C.drop_incomplete(C.typed_readings(raw, distinct=False))),
        "cleaning_summary": lambda: C.cleaning_summary(raw),
        "parse_time_utc": lambda: U.parse_time_utc(raw),
    }
    got = plans[name]().toPandas()
    want = _oracle(f"{data_root}/{scale}", sql)
    assert list(got.columns) == list(want.columns)
    assert _normal(got) == _normal(want)
