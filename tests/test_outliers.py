"""Wind limits and the comparison of collectors, against DuckDB and exact fractions on rows made up for the test."""

import datetime as dt
import random
from fractions import Fraction

import pytest

from skyrow import schema as S
from skyrow.plans import outliers as O
from skyrow.sources.tables import read_observations, read_raw_payloads, read_relay_payloads
from tests.helpers import duck_rows, landed, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_checks_match_duckdb(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert spark_rows(O.wind_anomalies(read_observations(spark, path))) == duck_rows(path, O.WIND_ANOMALIES_SQL)
    both = O.reconcile_collectors(read_raw_payloads(spark, path), read_relay_payloads(spark, path))
    assert spark_rows(both) == duck_rows(path, O.RECONCILE_COLLECTORS_SQL)


def test_wind_limits_equal_exact_quartiles(spark):
    rng = random.Random(3)
    speeds = {f"c{n}": [rng.choice([0, 1, 2.5, 3.3, 7.1, 60.7]) for _ in range(n)] for n in range(1, 12)}
    speeds["edge"] = [0.1, 0.2, 0.3, 0.4, 1.0]  # the limit is 0.4 + 3 * 0.2, equal to the last
    rows = [(c, float(v)) for c, values in speeds.items() for v in values]
    stored = [(i, c, dt.datetime(2024, 1, 1), 1.0, None, v, None, None, i % 2 == 0, dt.datetime(2024, 3, 1), dt.date(2024, 1, 1)) for i, (c, v) in enumerate(rows)]
    obs = spark.createDataFrame(stored, S.OBSERVATIONS)

    def limit(values):
        v = sorted(Fraction(str(x)) for x in values)
        at = lambda p: v[int(p)] + (v[min(int(p) + 1, len(v) - 1)] - v[int(p)]) * (p - int(p))
        low, high = at(Fraction(len(v) - 1, 4)), at(Fraction(3 * (len(v) - 1), 4))
        return high + 3 * (high - low)

    limits = {c: limit(v) for c, v in speeds.items()}
    assert {r.city: Fraction(r.limit_kmh) for r in O.wind_limits(obs).collect()} == limits
    assert limits["edge"] == 1
    assert {r.id for r in O.wind_anomalies(obs).collect()} == {i for i, (c, v) in enumerate(rows) if Fraction(str(v)) > limits[c]}
    assert O.wind_anomalies(obs.limit(0)).count() == 0


def test_collectors_compare_their_newest_measurements(spark):
    body = lambda city, temps: {"_city": city, "hourly": {"time": [f"2024-02-01T0{h}:00" for h in range(len(temps))], "temperature_2m": temps}}
    early, late = dt.datetime(2024, 2, 1, 2), dt.datetime(2024, 2, 1, 3)
    first = landed(spark, [body("A", [1.0, 2.0, 3.0, 4.0])], late).unionByName(landed(spark, [body("A", [9.0, 9.0, 9.0, 9.0])], early, start_seq=5))
    second = landed(spark, [body("A", [1.0, "2.5", None, 99.0]), body("B", [0.0])], late)
    got = {r.city: tuple(r)[1:] for r in O.reconcile_collectors(first, second).collect()}
    assert got == {"A": (2, 0, 2, 1, 0.25, 0.5), "B": (0, 1, 0, 0, None, None)}
