import datetime as dt

import duckdb
import pandas as pd
import pytest

from skyrow import schema as S
from skyrow.plans import analytics as A
from skyrow.plans import reports as R
from skyrow.sources.tables import read_observations
from tests.helpers import ts

# Hand-made stored rows: ties, an anomaly-only city, sub-cent values and a gap month.
TABLE = [
    ("A", "2024-01-01 00:00", 10.0, 20.0, False),
    ("A", "2024-01-01 12:00", 20.0, 30.0, False),
    ("A", "2024-01-02 00:00", 5.0, 10.0, False),
    ("A", "2024-01-02 12:00", 20.0, 12.0, False),
    ("A", "2024-01-02 13:00", 75.0, 99.0, True),
    ("A", "2024-03-01 00:00", 8.0, 5.0, False),
    ("B", "2024-01-01 00:00", 0.0, 30.004, False),
    ("B", "2024-01-01 06:00", 10.004, 1.0, False),
    ("C", "2024-01-02 00:00", -3.0, 40.0, False),
    ("D", "2024-01-03 00:00", -95.0, 2.0, True),
    ("E", "2024-01-04 00:00", 1.004, 3.0, False),
    ("E", "2024-02-04 00:00", 2.006, 3.0, False),
]


@pytest.fixture()
def obs(spark):
    rows = [(i + 1, c, ts(t), temp, None, wind, None, None, flag, ts("2024-03-02 00:00"), ts(t).date())
            for i, (c, t, temp, wind, flag) in enumerate(TABLE)]
    return spark.createDataFrame(rows, S.OBSERVATIONS)


def d(text):
    return ts(text + " 00:00").date()


def test_avg_daily_temp(obs):
    assert [tuple(r) for r in R.avg_daily_temp(obs).collect()] == [
        ("A", d("2024-01-01"), 15.0, 10.0, 20.0), ("A", d("2024-01-02"), 12.5, 5.0, 20.0),
        ("A", d("2024-03-01"), 8.0, 8.0, 8.0), ("B", d("2024-01-01"), 5.0, 0.0, 10.0),
        ("C", d("2024-01-02"), -3.0, -3.0, -3.0), ("E", d("2024-01-04"), 1.0, 1.0, 1.0),
        ("E", d("2024-02-04"), 2.01, 2.01, 2.01)]


def test_hottest_coldest_hours(obs):
    assert [tuple(r) for r in R.hottest_coldest_hours(obs).collect()] == [
        ("A", ts("2024-01-02 00:00"), 5.0, "coldest"), ("A", ts("2024-01-01 12:00"), 20.0, "hottest"),
        ("B", ts("2024-01-01 00:00"), 0.0, "coldest"), ("B", ts("2024-01-01 06:00"), 10.004, "hottest"),
        ("C", ts("2024-01-02 00:00"), -3.0, "hottest"),
        ("E", ts("2024-01-04 00:00"), 1.004, "coldest"), ("E", ts("2024-02-04 00:00"), 2.006, "hottest")]


def test_windiest_city_per_day(obs):
    assert [tuple(r) for r in R.windiest_city_per_day(obs).collect()] == [
        ("A", d("2024-01-01"), 30.0), ("B", d("2024-01-01"), 30.0), ("A", d("2024-01-02"), 99.0),
        ("D", d("2024-01-03"), 2.0), ("E", d("2024-01-04"), 3.0), ("E", d("2024-02-04"), 3.0),
        ("A", d("2024-03-01"), 5.0)]


def test_monthly_temp_trend(obs):
    assert [tuple(r) for r in R.monthly_temp_trend(obs).collect()] == [
        ("A", "2024-01", 13.75, None), ("A", "2024-03", 8.0, -5.75), ("B", "2024-01", 5.0, None),
        ("C", "2024-01", -3.0, None), ("E", "2024-01", 1.0, None), ("E", "2024-02", 2.01, 1.0)]


def test_hourly_temp_rank(obs):
    assert [tuple(r) for r in R.hourly_temp_rank(obs).collect()] == [
        ("A", ts("2024-01-01 12:00"), 20.0, 1), ("A", ts("2024-01-02 12:00"), 20.0, 1),
        ("A", ts("2024-01-01 00:00"), 10.0, 3), ("A", ts("2024-03-01 00:00"), 8.0, 4),
        ("A", ts("2024-01-02 00:00"), 5.0, 5), ("B", ts("2024-01-01 06:00"), 10.004, 1),
        ("B", ts("2024-01-01 00:00"), 0.0, 2), ("C", ts("2024-01-02 00:00"), -3.0, 1),
        ("E", ts("2024-02-04 00:00"), 2.006, 1), ("E", ts("2024-01-04 00:00"), 1.004, 2)]


def test_high_variance_days(obs):
    assert [tuple(r) for r in R.high_variance_days(obs).collect()] == [("A", d("2024-01-02"), 15.0, 20.0, 5.0)]


def test_range_is_rounded_before_the_threshold(spark):
    rows = [(1, "X", ts("2024-01-01 00:00"), 16.1, None, 1.0, None, None, False, ts("2024-01-02 00:00"), d("2024-01-01")),
            (2, "X", ts("2024-01-01 01:00"), 6.1, None, 1.0, None, None, False, ts("2024-01-02 00:00"), d("2024-01-01"))]
    assert R.high_variance_days(spark.createDataFrame(rows, S.OBSERVATIONS)).count() == 0


def test_mean_ties_round_away_from_zero(spark):
    # 0.125 and -0.125 are exact ties at two decimals.
    rows = [(i, c, ts(f"2024-01-01 0{i}:00"), t, None, 1.0, None, None, False, ts("2024-01-02 00:00"), d("2024-01-01"))
            for i, (c, t) in enumerate([("P", 0.1), ("P", 0.15), ("N", -0.1), ("N", -0.15)])]
    got = {r["city"]: r["avg_temp_c"] for r in R.avg_daily_temp(spark.createDataFrame(rows, S.OBSERVATIONS)).collect()}
    assert got == {"P": 0.13, "N": -0.13}


def _oracle(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("observations", "raw_payloads", "locations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _cell(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return "null"
    if isinstance(v, float):
        v = round(v, 9)
        return str(int(v)) if v.is_integer() else repr(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    if isinstance(v, dt.datetime):
        return str(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return f"{v} 00:00:00"
    return str(v)


def _normal(df):
    return sorted(tuple(_cell(v) for v in row) for row in df.astype(object).values.tolist())


SQL_CHECKS = [
    ("avg_daily_temp", R.avg_daily_temp, R.AVG_DAILY_TEMP_SQL),
    ("hottest_coldest_hours", R.hottest_coldest_hours, R.HOTTEST_COLDEST_HOURS_SQL),
    ("windiest_city_per_day", R.windiest_city_per_day, R.WINDIEST_CITY_PER_DAY_SQL),
    ("monthly_temp_trend", R.monthly_temp_trend, R.MONTHLY_TEMP_TREND_SQL),
    ("hourly_temp_rank", R.hourly_temp_rank, R.HOURLY_TEMP_RANK_SQL),
    ("high_variance_days", R.high_variance_days, R.HIGH_VARIANCE_DAYS_SQL),
] + [(name, getattr(A, name), sql) for name, sql in A.SQL.items()]


@pytest.mark.parametrize("name,plan,sql", SQL_CHECKS, ids=[c[0] for c in SQL_CHECKS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scale, name, plan, sql):
    folder = f"{data_root}/{scale}"
    got = plan(read_observations(spark, folder)).toPandas()
    want = _oracle(folder, sql)
    assert list(got.columns) == list(want.columns)
    assert _normal(got) == _normal(want)
