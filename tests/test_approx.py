import bisect
from collections import defaultdict

import pytest

from skyrow.plans import analytics as A
from skyrow.sources.tables import read_observations


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_have_rank_error_within_one_percent(spark, data_root, scale):
    obs = read_observations(spark, f"{data_root}/{scale}")
    values = defaultdict(list)
    for r in obs.filter("NOT anomaly_flag").select("city", "temperature_c").collect():
        values[r["city"]].append(r["temperature_c"])
    for r in A.approx_temp_quantiles(obs).collect():
        vs = sorted(values[r["city"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in vs
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            # some position holding this value lies within 0.01 * n of q * n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_cities_within_five_percent(spark, data_root):
    obs = read_observations(spark, f"{data_root}/sf0.1")
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in obs.select("city", "timestamp").collect():
        exact[r["timestamp"].date()].add(r["city"])
        rows[r["timestamp"].date()] += 1
    for r in A.approx_distinct_cities_per_day(obs).collect():
        assert r["readings"] == rows[r["date"]]
        assert abs(r["cities"] - len(exact[r["date"]])) <= 0.05 * len(exact[r["date"]])
