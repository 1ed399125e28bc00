import pytest

from skyrow import schema as S
from skyrow.plans import analytics as A
from skyrow.sources.fetch import union_landings
from tests.helpers import landed, ts


def table(spark, rows):
    """Made-up stored rows from (city, time text, temperature[, precipitation])."""
    out = []
    for i, r in enumerate(rows):
        city, when, temp = r[:3]
        precip = r[3] if len(r) > 3 else None
        t = ts(when)
        out.append((i + 1, city, t, temp, None, 1.0, precip, None, False, ts("2025-01-01 00:00"), t.date()))
    return spark.createDataFrame(out, S.OBSERVATIONS)


def test_gap_fill_interpolates_short_gaps_only(spark):
    rows = [("A", "2024-01-01 00:00", 0.0), ("A", "2024-01-01 03:00", 3.0),
            ("A", "2024-01-01 03:30", 9.9),          # not on the hour: ignored
            ("A", "2024-01-01 11:00", 5.0)]
    got = {r["hour"]: (r["temperature_c"], r["filled"]) for r in A.gap_filled_hourly_series(table(spark, rows)).collect()}
    assert len(got) == 12
    assert got[ts("2024-01-01 00:00")] == (0.0, False)
    assert got[ts("2024-01-01 01:00")] == pytest.approx((1.0, True))
    assert got[ts("2024-01-01 02:00")] == pytest.approx((2.0, True))
    assert got[ts("2024-01-01 03:00")] == (3.0, False)
    assert got[ts("2024-01-01 07:00")] == (None, False)      # 8-hour gap is too long
    assert got[ts("2024-01-01 11:00")] == (5.0, False)


def test_previous_reading_crosses_days_and_gaps(spark):
    rows = [("A", "2024-01-01 23:00", 1.1), ("A", "2024-01-03 00:30", 1.0), ("A", "2024-01-03 01:30", 2.5)]
    got = [(r["prev_timestamp"], r["delta_c"], r["gap_minutes"]) for r in
           A.hourly_temp_change(table(spark, rows)).orderBy("timestamp").collect()]
    assert got == [(None, None, None), (ts("2024-01-01 23:00"), -0.1, 1530), (ts("2024-01-03 00:30"), 1.5, 60)]


def test_trailing_window_excludes_exactly_24_hours_back(spark):
    rows = [("A", "2024-01-01 00:00", 1.0), ("A", "2024-01-01 12:00", 2.0), ("A", "2024-01-02 00:00", 3.0)]
    got = [(r["n_24h"], r["mean_24h"]) for r in A.rolling_24h_mean_temp(table(spark, rows)).orderBy("timestamp").collect()]
    assert got == [(1, 1.0), (2, 1.5), (2, 2.5)]


def test_rain_events_chain_across_midnight(spark):
    rows = [("A", "2024-01-01 22:00", 1.0, 0.1), ("A", "2024-01-01 23:00", 1.0, 0.2),
            ("A", "2024-01-02 00:00", 1.0, 0.3), ("A", "2024-01-02 01:00", 1.0, 0.0),
            ("A", "2024-01-02 02:00", 1.0, 0.5), ("A", "2024-01-02 05:00", 1.0, 0.5)]
    got = sorted((r["start_ts"], r["end_ts"], r["readings"], r["total_mm"]) for r in
                 A.precip_events(table(spark, rows)).collect())
    assert got == [(ts("2024-01-01 22:00"), ts("2024-01-02 00:00"), 3, 0.6),
                   (ts("2024-01-02 02:00"), ts("2024-01-02 02:00"), 1, 0.5),
                   (ts("2024-01-02 05:00"), ts("2024-01-02 05:00"), 1, 0.5)]


def test_cold_spell_needs_three_consecutive_days(spark):
    rows = [("A", f"2024-01-0{d} 00:00", -1.0) for d in (1, 2, 3)] + [("A", "2024-01-05 00:00", -2.0),
                                                                      ("B", "2024-01-01 00:00", -1.0)]
    got = [tuple(r) for r in A.cold_spells(table(spark, rows)).collect()]
    assert got == [("A", ts("2024-01-01 00:00").date(), ts("2024-01-03 00:00").date(), 3, -1.0)]


def test_union_landings_fills_missing_columns(spark):
    a = landed(spark, [{"_city": "A"}])
    b = landed(spark, [{"_city": "B"}], start_seq=5).drop("error", "attempts")
    got = union_landings(a, b).orderBy("payload_seq").collect()
    assert [(r["city"], r["attempts"]) for r in got] == [("A", 1), ("B", None)]


def test_gap_fill_matches_row_by_row_rules(spark, data_root):
    import bisect
    import datetime as dt
    from collections import defaultdict

    from skyrow.sources.tables import read_observations

    obs = read_observations(spark, f"{data_root}/sf0.01")
    series = defaultdict(dict)
    for r in obs.filter("NOT anomaly_flag").select("city", "timestamp", "temperature_c").collect():
        t = r["timestamp"]
        if t.minute == 0 and t.second == 0 and t.microsecond == 0:
            series[r["city"]][t] = r["temperature_c"]
    want = {}
    hour = dt.timedelta(hours=1)
    for city, known in series.items():
        times = sorted(known)
        h = times[0]
        while h <= times[-1]:
            if h in known:
                want[(city, h)] = (known[h], False)
            else:
                i = bisect.bisect_left(times, h)
                a, b = times[i - 1], times[i]
                if b - a <= 6 * hour:
                    frac = (h - a) / (b - a)
                    want[(city, h)] = (known[a] + (known[b] - known[a]) * frac, True)
                else:
                    want[(city, h)] = (None, False)
            h += hour
    got = {(r["city"], r["hour"]): (r["temperature_c"], r["filled"]) for r in A.gap_filled_hourly_series(obs).collect()}
    assert got.keys() == want.keys()
    for k, (v, filled) in want.items():
        assert got[k][1] == filled
        assert (got[k][0] is None and v is None) or got[k][0] == pytest.approx(v, abs=1e-9)
