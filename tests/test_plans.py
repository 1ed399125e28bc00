"""Plan shape: filters reach the Parquet scan, columns are pruned, no Python runs per row."""

import re

import pytest
from pyspark.sql import functions as F

from skyrow import catalog
from skyrow.operators import payloads
from skyrow.operators.clean import clean_batch, cleaning_summary
from skyrow.sources.tables import read_raw_payloads
from tests.helpers import landed

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "cleaning_summary", "avg_daily_temp", "hottest_coldest_hours",
    "windiest_city_per_day", "monthly_temp_trend", "hourly_temp_rank", "high_variance_days",
    "hourly_temp_change", "rolling_24h_mean_temp", "precip_events", "validate_payloads",
    "forecast_revision_drift", "stale_stored_forecasts", "gap_filled_hourly_series",
])
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(catalog, name)(spark, f"{data_root}/sf0.001"))
    assert not any(p in text for p in PYTHON_EVAL)


def test_flag_filter_and_pruning_reach_the_scan(spark, data_root):
    text = plan_text(catalog.avg_daily_temp(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(anomaly_flag), Not(EqualTo(anomaly_flag,true))]" in text
    assert "ReadSchema: struct<city:string,timestamp:timestamp,temperature_c:double,anomaly_flag:boolean>" in text


def test_landing_scan_reads_only_what_cleaning_needs(spark, data_root):
    text = plan_text(clean_batch(read_raw_payloads(spark, f"{data_root}/sf0.001")))
    assert not any(p in text for p in PYTHON_EVAL)
    assert "ReadSchema: struct<payload_seq:bigint,body:string>" in text
    assert "PushedFilters: [IsNotNull(body)]" in text


def test_rank_never_sorts_a_whole_city(spark, data_root):
    """The temperature rank windows over distinct temperatures, not over a city's rows."""
    df = catalog.hourly_temp_rank(spark, f"{data_root}/sf0.001")
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "rank(" not in logical


def test_load_reads_only_the_batch_days(spark, data_root, workdir):
    import os

    from skyrow.operators.load import batch_days, new_keys
    from skyrow.sources.tables import read_observations, read_table
    table = os.path.join(workdir, "observations")
    read_observations(spark, f"{data_root}/sf0.001").write.partitionBy("obs_date").parquet(table)
    batch = clean_batch(read_raw_payloads(spark, f"{data_root}/sf0.001"))
    text = plan_text(new_keys(batch, read_table(spark, table), batch_days(batch)))
    assert re.search(r"PartitionFilters: \[obs_date#\d+ (INSET|IN \()", text)


def test_only_repeated_payloads_are_shuffled(spark, monkeypatch):
    bodies = [{"_city": c, "hourly": {"time": []}} for c in "ABC"]
    raw = landed(spark, bodies).unionByName(landed(spark, bodies[:1]))
    ids = lambda: sorted(r.payload_seq for r in payloads.distinct_payloads(raw).collect())
    text = plan_text(payloads.distinct_payloads(raw))
    shuffled = text[text.index("hashpartitioning(payload_seq"):]
    assert text.count("hashpartitioning(payload_seq") == 1 and "LeftSemi" in shuffled and "LeftAnti" not in shuffled
    assert ids() == [0, 1, 2]
    monkeypatch.setattr(payloads, "MAX_KNOWN_REPEATS", 0)
    assert ids() == [0, 1, 2]


def test_tasks_decode_a_bounded_share_of_the_bodies(spark, monkeypatch):
    bodies = [{"_city": c, "hourly": {"time": ["2024-01-01T00:00"] * 50}} for c in "ABCDEFGH" * 8]
    raw = landed(spark, bodies).repartition(payloads.SMALL_SCAN)
    assert payloads.spread(raw).rdd.getNumPartitions() == payloads.SMALL_SCAN
    monkeypatch.setattr(payloads, "TASK_BYTES", 2000)
    spread = payloads.spread(raw)
    assert spread.rdd.getNumPartitions() > 20
    assert sorted(spread.collect()) == sorted(raw.collect())


def test_many_fetches_of_one_city_and_day_are_split(spark, monkeypatch):
    raw = landed(spark, [{"_city": "A", "hourly": {"time": ["2024-01-01T00:00"] * 50}}] * 400).repartition(payloads.SMALL_SCAN)
    monkeypatch.setattr(payloads, "TASK_BYTES", 20_000)
    sizes = payloads.spread(raw).groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("body")).alias("n")).collect()
    assert max(r.n for r in sizes) < 3 * payloads.TASK_BYTES


def test_cleaning_counts_decode_each_body_once(spark):
    raw = landed(spark, [{"_city": "A", "hourly": {"time": []}}])
    assert plan_text(cleaning_summary(raw)).count("Generate posexplode") <= 2  # bodies that came once, and copies
