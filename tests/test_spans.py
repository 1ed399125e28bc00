"""Cities by span of days from stored summaries, against counting them in the observations."""

import datetime as dt

from skyrow.plans.spans import reporting_cities, summarise_days
from skyrow.sources.tables import read_observations


def test_spans_match_exact_counts(spark, data_root, workdir):
    obs = read_observations(spark, f"{data_root}/sf0.01")
    spark.sparkContext.setCheckpointDir(workdir) if not spark.sparkContext.getCheckpointDir() else None
    old = obs.where("obs_date < '2024-09-01'")
    summarise_days(old, f"{workdir}/s")
    added = sorted(r.d for r in obs.where("obs_date >= '2024-09-01'").selectExpr("obs_date as d").distinct().collect())
    summarise_days(obs, f"{workdir}/s", added)  # new days only
    by_day = {}
    for r in obs.select("city", "obs_date").collect():
        by_day.setdefault(r.obs_date, []).append(r.city)
    first, last = min(by_day), max(by_day)
    rows = {(r.date, r.span_days): (r.readings, r.cities) for r in reporting_cities(spark, f"{workdir}/s", (1, 7, 365)).collect()}
    assert len(rows) == 3 * ((last - first).days + 1)
    for (date, span), (readings, cities) in rows.items():
        covered = [c for k in range(span) for c in by_day.get(date - dt.timedelta(days=k), [])]
        assert readings == len(covered) and abs(cities - len(set(covered))) <= 0.05 * len(set(covered))
