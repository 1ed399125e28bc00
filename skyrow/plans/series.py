"""Ordered-series building blocks that never sort a whole city in one task.

A city may hold a third of all rows, so a window partitioned by city alone
would put that third into one task.  These helpers partition by (city, UTC
day) instead and carry what crosses a day boundary through a small per-day
table: one row per city and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrow.functions import micro_units


def with_previous(
    rows: DataFrame, group: str, ts: str, carry: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<c>``: the row just before in ``ts`` order within ``group``.

    Inside a day the previous row comes from a lag over (group, day); the first
    row of a day takes the last row of the group's latest earlier day with rows.
    """
    day = F.to_date(F.col(ts))
    fields = [ts, *carry]
    packed = F.struct(*[F.col(c) for c in fields])
    bucketed = rows.withColumn("_day", day)
    last_of_day = bucketed.groupBy(group, "_day").agg(F.max(packed).alias("_last"))
    by_day = Window.partitionBy(group).orderBy("_day")
    carried = last_of_day.select(group, "_day", F.lag("_last").over(by_day).alias("_carry"))
    in_day = Window.partitionBy(group, "_day").orderBy(ts)
    lagged = bucketed.withColumn("_lag", F.lag(packed).over(in_day))
    joined = lagged.join(carried, [group, "_day"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    return joined.select(
        *rows.columns, *[prev[c].alias(prefix + c) for c in fields]
    )


def trailing_window(
    rows: DataFrame, group: str, ts: str, value: str, seconds: int = 86_400
) -> DataFrame:
    """Count and exact sum (as millionths) of ``value`` over (t - seconds, t] per group.

    Each row is also copied into the next day as context, so a window
    partitioned by (group, day) sees every row within one day before its own.
    """
    if seconds > 86_400:
        raise ValueError("trailing windows longer than a day need wider context")
    base = rows.withColumn("_day", F.to_date(F.col(ts))).withColumn("_ctx", F.lit(False))
    context = base.withColumn("_day", F.date_add("_day", 1)).withColumn("_ctx", F.lit(True))
    both = base.unionByName(context).withColumn("_us", F.unix_micros(F.col(ts)))
    w = (Window.partitionBy(group, "_day").orderBy("_us")
         .rangeBetween(-(seconds * 1_000_000 - 1), 0))
    return (
        both.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_s", F.sum(micro_units(F.col(value))).over(w))
        .filter(~F.col("_ctx"))
        .drop("_day", "_ctx", "_us")
    )


def runs_by_day(rows: DataFrame, group: str, ts: str, starts: str, run_id: str = "run_id") -> DataFrame:
    """Number runs: ``run_id`` = starts at or before the row within ``group``.

    The running count is taken per (group, day) and offset by the starts of the
    group's earlier days, summed on the small per-day table.
    """
    day = F.to_date(F.col(ts))
    bucketed = rows.withColumn("_day", day)
    per_day = bucketed.groupBy(group, "_day").agg(F.count_if(F.col(starts)).alias("_k"))
    before = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(group, "_day", F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_off"))
    in_day = Window.partitionBy(group, "_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumn("_local", F.count_if(F.col(starts)).over(in_day))
    return local.join(offsets, [group, "_day"], "left").withColumn(
        run_id, F.col("_off") + F.col("_local")).drop("_day", "_local", "_off")
