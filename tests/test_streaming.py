import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyrow.operators.revisions import newest_readings
from skyrow.plans import reports as R
from skyrow.sources.tables import read_observations, read_raw_payloads, read_table
from skyrow.streaming import ingest, monitors
from tests import brute
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def small(spark, data_root):
    return f"{data_root}/sf0.001"


def land(spark, raw, landing, days):
    raw.filter(F.col("ingest_date").isin(days)).write.mode("append").parquet(landing)


def chunks(spark, raw):
    days = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    half = len(days) // 2
    return days[:half], days[half:]


def test_incremental_ingest_restarts_and_matches_arrival_order(spark, small, workdir):
    raw = read_raw_payloads(spark, small)
    table = os.path.join(workdir, "observations")
    read_observations(spark, small).write.partitionBy("obs_date").parquet(table)
    stored = {(r["city"], r["timestamp"]) for r in read_observations(spark, small).collect()}
    landing, ckpt, reports = (os.path.join(workdir, x) for x in ("landing", "ckpt", "reports"))
    first, second = chunks(spark, raw)
    land(spark, raw, landing, first)
    ingest.incremental_ingest(spark, landing, table, ckpt, reports).awaitTermination()
    land(spark, raw, landing, second)
    ingest.incremental_ingest(spark, landing, table, ckpt, reports).awaitTermination()
    after = read_table(spark, table)
    n = after.count()
    ingest.incremental_ingest(spark, landing, table, ckpt, reports).awaitTermination()
    assert read_table(spark, table).count() == n

    rows = [r.asDict() for r in raw.collect()]
    want = {(r["city"], r["timestamp"]): (r["temperature_c"], r["anomaly_flag"])
            for r in brute.clean(rows, arrival=True) if (r["city"], r["timestamp"]) not in stored}
    got = {(r["city"], r["timestamp"]): (r["temperature_c"], r["anomaly_flag"])
           for r in after.collect() if (r["city"], r["timestamp"]) not in stored}
    assert got == want
    ids = [r["id"] for r in after.collect()]
    assert len(ids) == len(set(ids))
    assert os.path.isdir(os.path.join(reports, "avg_daily_temp.parquet"))


def test_replayed_micro_batch_inserts_nothing_twice(spark, small, workdir):
    raw = read_raw_payloads(spark, small)
    table = os.path.join(workdir, "observations")
    ingest.ingest_micro_batch(spark, raw, table, None)
    n = read_table(spark, table).count()
    assert ingest.ingest_micro_batch(spark, raw, table, None) == 0
    assert read_table(spark, table).count() == n


def test_stream_daily_stats_and_windiest_equal_batch_reports(spark, small, workdir):
    table = os.path.join(workdir, "observations")
    read_observations(spark, small).write.partitionBy("obs_date").parquet(table)
    for start, report in ((monitors.stream_daily_stats, R.avg_daily_temp),
                          (monitors.stream_windiest_city, R.windiest_city_per_day)):
        out, ckpt = os.path.join(workdir, start.__name__), os.path.join(workdir, start.__name__ + "-ckpt")
        start(spark, table, out, ckpt, max_files_per_trigger=50).awaitTermination()
        start(spark, table, out, ckpt, max_files_per_trigger=50).awaitTermination()
        got = sorted(map(tuple, monitors.latest_result(spark, out).collect()))
        assert got == sorted(map(tuple, report(read_table(spark, table)).collect()))


def test_stream_landing_monitors(spark, small, workdir):
    raw = read_raw_payloads(spark, small)
    rows = [r.asDict() for r in raw.collect()]
    landing = os.path.join(workdir, "landing")
    summary, sckpt = os.path.join(workdir, "summary"), os.path.join(workdir, "sckpt")
    state, ackpt = os.path.join(workdir, "state"), os.path.join(workdir, "ackpt")
    first, second = chunks(spark, raw)
    for days in (first, second):
        land(spark, raw, landing, days)
        monitors.stream_extract_summary(spark, landing, summary, sckpt).awaitTermination()
        monitors.stream_anomaly_counts(spark, landing, state, ackpt).awaitTermination()

    once = {}
    for r in rows:
        once.setdefault(r["payload_seq"], r)
    want = {}
    for r in once.values():
        w = want.setdefault(r["ingest_date"], [0, 0, 0, set()])
        if r["body"] is not None:
            w[0] += 1
            w[2] += len((brute.decode(r["body"]).get("hourly") or {}).get("time") or [])
            w[3].add(r["city"])
        if r["error"] is not None:
            w[1] += 1
    got = {r["ingest_date"]: tuple(r)[1:] for r in monitors.latest_result(spark, summary).collect()}
    assert got == {k: (a, b, c, len(d)) for k, (a, b, c, d) in want.items()}

    counts = Counter()
    flags = Counter()
    for r in brute.clean(rows, arrival=True):
        counts[(r["city"], r["timestamp"].date())] += 1
        flags[(r["city"], r["timestamp"].date())] += r["anomaly_flag"]
    got = {(r["city"], r["date"]): (r["clean_rows"], r["anomalies"])
           for r in monitors.anomaly_counts(spark.read.parquet(state)).collect()}
    assert got == {k: (v, flags[k]) for k, v in counts.items()}


@pytest.mark.parametrize("newest_first", [False, True])
def test_latest_readings_do_not_depend_on_arrival(spark, data_root, workdir, newest_first):
    raw = read_raw_payloads(spark, f"{data_root}/sf0.001")
    rows = raw.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("payload_seq") if newest_first else F.asc("payload_seq"))))
    sizes = []
    for part in (1, 2, 3, None):
        if part:
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        monitors.stream_latest_readings(spark, f"{workdir}/landing", f"{workdir}/feed", f"{workdir}/checkpoint").awaitTermination()
        sizes.append(spark.read.parquet(f"{workdir}/feed").count())
    want = newest_readings(raw).withColumnRenamed("batch_ts", "fetched_at")
    assert spark_rows(monitors.current_readings(spark, f"{workdir}/feed")) == spark_rows(want)
    assert sizes[2] == sizes[3] and sizes[0] < sizes[2]  # a restart without new files writes nothing
    if newest_first:
        assert sizes[2] < 1.5 * want.count()  # older fetches that land late are not written
