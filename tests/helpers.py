"""Builders of small landed and stored tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

from skyrow import schema as S

BATCH_TS = dt.datetime(2024, 2, 1, 6, 0, 0)


def landed(spark, payloads, batch_ts=BATCH_TS, ingest_date=None, start_seq=0, raw_text=None):
    """Made-up landing rows for payload dicts (list position is payload_seq); ``raw_text`` overrides bodies."""
    rows = []
    for i, p in enumerate(payloads):
        body = raw_text[i] if raw_text else json.dumps(p)
        rows.append((start_seq + i, p.get("_city"), batch_ts, 1, None, body, ingest_date or batch_ts.date()))
    return spark.createDataFrame(rows, S.RAW_PAYLOADS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


class Close(float):
    """A double that equals others within a small relative error."""

    __hash__ = float.__hash__

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-10, abs_tol=1e-10)

    def __str__(self):
        return f"{float(self):.5g}"

    __repr__ = __str__


def _cell(v):
    if isinstance(v, float):
        return Close(v)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _comparable(columns, rows):
    order = sorted(range(len(columns)), key=lambda i: columns[i])
    exact_first = lambda row: (str([v for v in row if not isinstance(v, Close)]), str(row))
    return [sorted(columns)] + sorted(([_cell(r[i]) for i in order] for r in rows), key=exact_first)


def spark_rows(df):
    """Rows of a DataFrame with columns by name, doubles that compare with a tolerance and times in UTC, in a fixed order."""
    return _comparable(df.columns, df.collect())


def duck_rows(folder, sql, tables=("observations", "raw_payloads", "relay_payloads", "locations")):
    """The same form of what a DuckDB statement returns over a folder of tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    found = con.execute(sql)
    return _comparable([c[0] for c in found.description], found.fetchall())
