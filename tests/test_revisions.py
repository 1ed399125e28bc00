"""Reading history, lookups at a moment and the correcting load, against plain loops and DuckDB."""

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame, functions as F

from skyrow import schema as S
from skyrow.operators import revisions
from skyrow.operators.load import insert_if_absent
from skyrow.operators.revisions import (FALLBACK_CONDITIONS_SQL, READING_HISTORY_SQL, fallback_conditions, newest_readings, reading_history,
                                        readings_as_of, upsert_latest)
from skyrow.sources.days import read_days, replace_days
from skyrow.sources.tables import read_observations, read_raw_payloads, read_table
from tests import brute
from tests.helpers import duck_rows, landed, spark_rows


def body(city, temps, hour=0, winds=None):
    """A made-up payload with a reading for each temperature."""
    times = [f"2024-01-31T{hour + i:02d}:00" for i in range(len(temps))]
    return {"_city": city, "hourly": {"time": times, "temperature_2m": temps, "wind_speed_10m": winds or [5.0] * len(temps)}}


def fetched(spark, *fetches):
    """Landed rows of (hours after midnight, payload), in a given order of arrival."""
    frames = [landed(spark, [p], dt.datetime(2024, 2, 1) + dt.timedelta(hours=h), start_seq=i) for i, (h, p) in enumerate(fetches)]
    return reduce(DataFrame.unionByName, frames)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_duckdb(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert spark_rows(reading_history(read_raw_payloads(spark, path))) == duck_rows(path, READING_HISTORY_SQL)


def test_history_ignores_arrival_order_and_merges_equal_fetches(spark):
    raw = fetched(spark, (12, body("A", [3.0])), (0, body("A", [1.0])), (6, body("A", [1.0])), (18, body("A", [None])), (24, body("A", [1.0])))
    rows = sorted((r.valid_from.day * 24 + r.valid_from.hour - 24, r.temperature_c, r.fetches, r.valid_to is None) for r in reading_history(raw).collect())
    assert rows == [(0, 1.0, 2, False), (12, 3.0, 1, False), (24, 1.0, 1, True)]


def test_lookup_at_random_moments_equals_a_plain_search(spark):
    rng = random.Random(4)
    fetches = [(h, body("A", [rng.choice([1.0, 2.0, None]) for _ in range(4)])) for h in rng.sample(range(60), 12)]
    moments = [(rng.randrange(4), rng.randrange(-2, 65)) for _ in range(60)]
    when = lambda h: dt.datetime(2024, 2, 1) + dt.timedelta(hours=h)
    asked = spark.createDataFrame([("A", dt.datetime(2024, 1, 31, k), when(m)) for k, m in moments], "city string, timestamp timestamp, moment timestamp")
    got = [(r.timestamp.hour, r.moment, r.temperature_c) for r in readings_as_of(reading_history(fetched(spark, *fetches)), asked).collect()]
    want = []
    for k, m in moments:
        known = [(h, p["hourly"]["temperature_2m"][k]) for h, p in fetches if h <= m and p["hourly"]["temperature_2m"][k] is not None]
        want.append((k, when(m), max(known)[1] if known else None))
    assert sorted(got, key=str) == sorted(want, key=str)


def stored(spark, table):
    return {(r.city, r.timestamp): r.asDict() for r in read_table(spark, table).collect()}


def test_upsert_matches_row_by_row_rules(spark, data_root, workdir):
    folder, table = f"{data_root}/sf0.01", f"{workdir}/observations"
    read_observations(spark, folder).where("obs_date >= '2024-09-20'").repartition(2).write.partitionBy("obs_date").parquet(table)
    raw = read_raw_payloads(spark, folder)
    at = raw.agg(F.max("batch_ts")).first()[0] + dt.timedelta(seconds=1)
    before, newest = stored(spark, table), {}
    landed_rows = [r.asDict() for r in raw.collect()]
    fetched_at = {r["payload_seq"]: r["batch_ts"] for r in landed_rows}
    for r in brute.readings(landed_rows):
        if r["temperature_c"] is not None and r["wind_speed_kmh"] is not None:
            order = (fetched_at[r["payload_seq"]], r["payload_seq"], r["pos"])
            key = (r["city"], r["timestamp"])
            newest[key] = max(newest.get(key, (order, r)), (order, r), key=lambda x: x[0])
    due = {k: r for k, ((fetch, *_), r) in newest.items() if k not in before or fetch > before[k]["loaded_at"]}
    result = upsert_latest(spark, raw, table, at.replace(tzinfo=dt.timezone.utc))
    after = stored(spark, table)
    assert (result.corrected, result.inserted) == (len(set(due) & set(before)), len(set(due) - set(before))) and result.corrected and result.inserted
    assert set(after) == set(before) | set(due) and read_table(spark, table).count() == len(after)
    assert len({r["id"] for r in after.values()}) == len(after)
    for key, row in after.items():
        if key not in due:
            assert row == before[key]
        else:
            assert [row[m] for m in S.MEASURES] == [due[key][m] for m in S.MEASURES]
            assert row["loaded_at"] == at and row["obs_date"] == key[1].date()
            assert row["anomaly_flag"] == (not -90 <= row["temperature_c"] <= 60)
            assert row["id"] == before[key]["id"] if key in before else row["id"] > max(r["id"] for r in before.values())
    again = upsert_latest(spark, raw, table, at.replace(tzinfo=dt.timezone.utc))
    assert (again.corrected, again.inserted) == (0, 0) and stored(spark, table) == after


def test_failed_upsert_leaves_the_table_and_plain_loads_follow_corrected_days(spark, workdir, monkeypatch):
    table, at = f"{workdir}/t", dt.datetime(2024, 2, 3, tzinfo=dt.timezone.utc)
    upsert_latest(spark, fetched(spark, (0, body("A", [1.0, 2.0])), (1, body("B", [4.0]))), table, at)
    before = stored(spark, table)
    newer = fetched(spark, (72, body("A", [9.0])), (73, body("C", [5.0])))

    def fail(rows, *_):
        rows.write.partitionBy("obs_date").parquet(f"{table}/_versions/version=half")  # written, but never published
        raise OSError("made-up failure before the rows are published")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(revisions, "replace_days", fail)
        upsert_latest(spark, newer, table, at + dt.timedelta(days=3))
    assert stored(spark, table) == before
    upsert_latest(spark, newer, table, at + dt.timedelta(days=3))
    assert {k[0]: r["temperature_c"] for k, r in stored(spark, table).items() if k[1].hour == 0} == {"A": 9.0, "B": 4.0, "C": 5.0}
    batch = newest_readings(fetched(spark, (0, body("A", [7.0] * 3)), (0, body("D", [6.0])))).withColumn("anomaly_flag", F.lit(False))
    assert insert_if_absent(spark, batch, table, at).inserted == 2
    rows = stored(spark, table)
    assert len(rows) == 6 and len({r["id"] for r in rows.values()}) == 6 and rows["A", dt.datetime(2024, 1, 31)]["temperature_c"] == 9.0


def test_days_replaced_twice_and_to_nothing(spark, workdir):
    table, schema = f"{workdir}/t", "k int, day date"
    rows = lambda *r: spark.createDataFrame([(k, dt.date(2024, 1, d)) for k, d in r], schema)
    rows((1, 1), (2, 2), (3, 3)).write.partitionBy("day").parquet(table)
    read = lambda: sorted((r.k, r.day.day) for r in read_days(spark, table, rows((0, 1)).schema, "day").collect())
    replace_days(rows((10, 1), (20, 2)), table, "day", [dt.date(2024, 1, 1), dt.date(2024, 1, 2)])
    replace_days(rows((11, 1)), table, "day", [dt.date(2024, 1, 1), dt.date(2024, 1, 3)])
    assert read() == [(11, 1), (20, 2)]
    plan = read_days(spark, table, rows((0, 1)).schema, "day").where("day = date'2024-01-02'")
    assert plan.inputFiles() and plan.collect() == [(20, dt.date(2024, 1, 2))]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_last_known_conditions_match_duckdb(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert spark_rows(fallback_conditions(read_raw_payloads(spark, path))) == duck_rows(path, FALLBACK_CONDITIONS_SQL)


def test_last_known_conditions_reach_over_long_gaps(spark):
    raw = fetched(spark, (0, body("A", [1.0, 2.0])), (20, body("A", [99.0, None])))
    when = ["2024-01-31 00:30", "2024-02-01 01:00", "2024-06-01 00:00", "2024-06-01 00:00"]
    lost = [(50 + i, c, dt.datetime.fromisoformat(t), 3, "made-up error", None, dt.date.fromisoformat(t[:10])) for i, (c, t) in enumerate(zip("AAAB", when))]
    got = sorted((r.payload_seq, r.temperature_c) for r in fallback_conditions(raw.unionByName(spark.createDataFrame(lost, S.RAW_PAYLOADS))).collect())
    assert got == [(50, None), (51, 2.0), (52, 2.0), (53, None)]


def test_last_known_conditions_keep_one_reading_an_instant(spark, monkeypatch):
    kept, stable = [], revisions.stable
    monkeypatch.setattr(revisions, "stable", lambda df: kept.append(stable(df)) or kept[-1])
    raw = fetched(spark, (0, body("A", [float(i) for i in range(20)])), (6, body("A", [float(i) for i in range(30, 50)])))
    lost = [(50 + h, "A", dt.datetime(2024, 2, 1, h), 3, "made-up error", None, dt.date(2024, 2, 1)) for h in (0, 1, 6, 7)]
    got = fallback_conditions(raw.unionByName(spark.createDataFrame(lost, S.RAW_PAYLOADS))).collect()
    assert sorted((r.payload_seq, r.temperature_c) for r in got) == [(50, None), (51, 19.0), (56, 19.0), (57, 49.0)]
    assert max(df.count() for df in kept) == 2
