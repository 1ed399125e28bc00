"""Reports by location, against DuckDB on the tables and on rows made up for the test."""

import datetime as dt
from fractions import Fraction

import pytest

from skyrow import schema as S
from skyrow.plans import locations as L
from skyrow.sources.tables import read_locations, read_observations
from tests.helpers import duck_rows, spark_rows


def readings(spark, rows):
    """Stored rows of (city, timestamp, temperature)."""
    return spark.createDataFrame([(i, c, t, x, None, 1.0, None, None, False, dt.datetime(2024, 3, 1), t.date())
                                  for i, (c, t, x) in enumerate(rows)], S.OBSERVATIONS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reports_match_duckdb(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    obs, places = read_observations(spark, path), read_locations(spark, path)
    assert spark_rows(L.merge_location_variants(obs)) == duck_rows(path, L.MERGE_LOCATION_VARIANTS_SQL)
    assert spark_rows(L.backfill_requests(places, obs)) == duck_rows(path, L.BACKFILL_REQUESTS_SQL)
    assert spark_rows(L.local_hour_profile(obs, places)) == duck_rows(path, L.LOCAL_HOUR_PROFILE_SQL)


def test_merging_votes_on_the_spelling_and_changes_nothing_twice(spark):
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    obs = readings(spark, [("Ély", hour(0), 1.0), (" ÉLY\u3000", hour(0), 2.0), ("ÉLY", hour(1), 3.0), ("ély", hour(2), 4.0), ("Ely", hour(0), 5.0)])
    once = L.merge_location_variants(obs)
    assert sorted((r.city, r.timestamp.hour, r.temperature_c, r.merged_rows) for r in once.collect()) == [
        ("Ely", 0, 5.0, 1), ("ÉLY", 0, 1.0, 2), ("ÉLY", 1, 3.0, 1), ("ÉLY", 2, 4.0, 1)]
    twice = L.merge_location_variants(once.drop("merged_rows"))
    assert spark_rows(twice.drop("merged_rows")) == spark_rows(once.drop("merged_rows"))


def test_backfill_runs_reach_both_ends(spark):
    full = [("A", dt.datetime(2024, 1, d, h), 1.0) for d in (3, 4) for h in range(24)]
    obs = readings(spark, full + [("A", dt.datetime(2024, 1, 1, 5, m), 1.0) for m in (0, 30)] + [("other", dt.datetime(2024, 1, 5), 1.0)])
    places = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "A", 1.0, 2.0), (3, "none", 1.0, 2.0), (4, "far", 91.0, 2.0), (5, None, 1.0, 1.0)], S.LOCATIONS)
    got = sorted((r.location_id, r.start_date.day, r.end_date.day, r.missing_hours) for r in L.backfill_requests(places, obs).collect())
    assert got == [(1, 1, 2, 47), (1, 5, 5, 24), (2, 1, 2, 47), (2, 5, 5, 24), (3, 1, 5, 120)]
    assert L.backfill_requests(places, obs.limit(0)).count() == 0


def test_variance_stays_exact_beside_a_large_offset(spark):
    values = [1e9 + x / 8 for x in (0, 1, 5, 2, 7, 7, 3)]
    obs = readings(spark, [("A", dt.datetime(2024, 1, 1 + i, 23), v) for i, v in enumerate(values)]).repartition(5)
    places = spark.createDataFrame([(2, "A", 0.0, 100.0), (1, "A", 0.0, 22.5)], S.LOCATIONS)  # half an hour is rounded up, to two
    row = L.local_hour_profile(obs, places).collect()[0]
    exact = [Fraction(v) for v in values]
    mean = sum(exact) / len(exact)
    assert (row.local_hour, row.readings) == (1, 7)
    assert row.avg_temp_c == pytest.approx(float(mean), rel=1e-15)
    assert row.var_temp_c2 == pytest.approx(float(sum((x - mean) ** 2 for x in exact) / len(exact)), rel=1e-6)
