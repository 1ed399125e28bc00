"""Whole runs: clean the landed payloads, load unseen readings, refresh the reports.

Every step is a Spark job over the landing rows and the stored table; only
counts and small per-run facts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.operators.clean import clean_batch, clean_from_typed, payload_counts, payload_total, typed_readings
from skyrow.operators.export import export_csv, export_parquet, write_clean_snapshot
from skyrow.operators.load import LoadResult, insert_if_absent, stable
from skyrow.plans.reports import REPORTS
from skyrow.sources.archive import latest_per_city
from skyrow.sources.tables import read_table

log = logging.getLogger(__name__)


class NothingToLoad(RuntimeError):
    """A run found no payloads or no clean rows and stopped before the load."""


@dataclass
class ReportOutcome:
    report: str
    row_count: int | None
    ok: bool
    error: str | None = None


@dataclass
class RunCounts:
    payloads: int = 0
    raw_rows: int = 0
    incomplete: int = 0
    duplicate: int = 0
    clean: int = 0
    anomalous: int = 0
    cities: int = 0
    inserted: int = 0
    snapshot: str | None = None
    reports: list[ReportOutcome] = field(default_factory=list)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        cols = ["payloads", "raw_rows", "incomplete", "duplicate", "clean", "anomalous", "cities", "inserted"]
        return spark.createDataFrame(
            [tuple(int(getattr(self, c)) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def report_batch(obs: DataFrame, out_dir: str, reports: dict | None = None) -> list[ReportOutcome]:
    """Run each report, export it as ``<name>.parquet`` and ``<name>.csv``; failures are isolated.

    The Parquet export is written first and read back for the count and the
    CSV, so each report is computed once without caching it.
    """
    spark = obs.sparkSession
    outcomes = []
    for name, report in (reports or REPORTS).items():
        base = f"{out_dir.rstrip('/')}/{name}"
        try:
            export_parquet(report(obs), base + ".parquet")
            written = spark.read.parquet(base + ".parquet")
            export_csv(written, base + ".csv")
            outcomes.append(ReportOutcome(name, written.count(), True))
        except Exception as exc:
            log.exception("report %s failed", name)
            outcomes.append(ReportOutcome(name, None, False, f"{type(exc).__name__}: {exc}"))
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: list[ReportOutcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.report, o.row_count, o.ok) for o in outcomes], "report string, row_count bigint, ok boolean")


@dataclass
class CleanRun:
    """The clean batch, where its snapshot lies, and what the cleaning did."""

    clean: DataFrame
    snapshot: str
    payloads: int
    raw_rows: int
    incomplete: int
    duplicate: int
    clean_rows: int
    anomalous: int
    cities: int


def clean_run(spark: SparkSession, raw: DataFrame, out_dir: str, stamp: dt.datetime) -> CleanRun:
    """Clean all landed payloads, write the stamped CSV snapshot and count what happened.

    The typed readings are decoded once and kept (memory, then disk) for both
    the counts and the clean batch.  The returned batch is checkpointed, so later
    steps start from written data; the CSV snapshot is an output only.
    """
    typed = typed_readings(raw, distinct=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = payload_counts(raw, typed).agg(
            F.coalesce(F.sum("readings"), F.lit(0)).alias("raw_rows"),
            F.coalesce(F.sum("incomplete"), F.lit(0)).alias("incomplete"),
        ).first()
        clean = stable(clean_from_typed(typed))
    finally:
        typed.unpersist()
    path = write_clean_snapshot(clean, out_dir, stamp)
    facts = clean.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("anomaly_flag")).alias("anomalous"),
        F.count_distinct("city").alias("cities"),
    ).first()
    run = CleanRun(
        clean=clean, snapshot=path, payloads=payload_total(raw),
        raw_rows=totals["raw_rows"], incomplete=totals["incomplete"],
        duplicate=totals["raw_rows"] - totals["incomplete"] - facts["clean"],
        clean_rows=facts["clean"], anomalous=facts["anomalous"], cities=facts["cities"],
    )
    log.info("cleaned %d payloads: %d readings, %d incomplete, %d duplicate, %d clean (%d anomalous) in %d cities",
             run.payloads, run.raw_rows, run.incomplete, run.duplicate, run.clean_rows, run.anomalous, run.cities)
    return run


def run_batch(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    out_dir: str,
    loaded_at: dt.datetime,
    analyze: bool = True,
) -> RunCounts:
    """Clean all landed payloads, snapshot them, load unseen keys and refresh the reports.

    Raises :class:`NothingToLoad` when there are no payloads or no clean rows.
    """
    if payload_total(raw) == 0:
        raise NothingToLoad("no landed payloads")
    run = clean_run(spark, raw, f"{out_dir}/processed", loaded_at)
    counts = RunCounts(
        payloads=run.payloads, raw_rows=run.raw_rows, incomplete=run.incomplete, duplicate=run.duplicate,
        clean=run.clean_rows, anomalous=run.anomalous, cities=run.cities, snapshot=run.snapshot)
    if counts.clean == 0:
        raise NothingToLoad("no clean rows")
    result: LoadResult = insert_if_absent(spark, run.clean, table, loaded_at)
    counts.inserted = result.inserted
    if analyze:
        counts.reports = report_batch(read_table(spark, table), f"{out_dir}/exports")
    return counts


def replay_day(
    spark: SparkSession, raw: DataFrame, day: dt.date, table: str, loaded_at: dt.datetime
) -> LoadResult:
    """Clean each city's latest payload of landing day ``day`` and insert its unseen readings."""
    return insert_if_absent(spark, clean_batch(latest_per_city(raw, day)), table, loaded_at)
