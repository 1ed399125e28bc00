"""Fetch of hourly payloads from the forecast endpoint, one request per location.

Requests are spread over executors with ``mapInPandas``; the partition count
caps how many requests run at once.  A failed request is retried after
``backoff ** attempt`` seconds (2 s, then 4 s); after the last attempt the
location is reported with its error instead of a body.  The transport and the
sleep function are arguments, so tests need no network.  A run can also be
repeated from the endpoint's recorded answers, which Spark brings to the requests.

A fetch has side effects, so its result should be written once (see
:func:`skyrow.sources.archive.write_archive`) and read back, never recomputed
by several actions.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.session import utc

# transport(url, params, timeout_s) -> response text; raises on any request error.
Transport = Callable[[str, dict, float], str]

FETCH_SCHEMA = (
    "payload_seq bigint, city string, batch_ts timestamp, attempts int, error string, "
    "body string, ingest_date date"
)


def http_get(url: str, params: dict, timeout_s: float) -> str:
    """GET ``url`` with ``params``; HTTP errors (4xx included) raise."""
    query = urllib.parse.urlencode(params)
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
        return resp.read().decode("utf-8")


def request_params(row) -> dict:
    return {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "hourly": row["hourly"],
        "past_days": int(row["past_days"]),
        "forecast_days": int(row["forecast_days"]),
        "timezone": row["timezone"],
    }


def fetch_one(row, transport: Transport, url: str, attempts: int, backoff: float,
              timeout_s: float, sleep: Callable[[float], None]) -> tuple[int, str | None, str | None]:
    """(attempts made, last error, tagged body) for one request row."""
    error = None
    for attempt in range(1, attempts + 1):
        try:
            payload = json.loads(transport(url, request_params(row), timeout_s))
            payload["_city"] = row["name"]
            return attempt, None, json.dumps(payload, ensure_ascii=False, separators=(",", ":"))
        except Exception as exc:
            error = str(exc)
            if attempt < attempts:
                sleep(backoff ** attempt)
    return attempts, error, None


def with_answers(requests: DataFrame, answers: DataFrame, attempts: int = S.FETCH_ATTEMPTS) -> DataFrame:
    """The requests with the recorded answers to their first ``attempts`` tries, in turn.

    They meet by coordinates.  ``failures`` holds the error that a try ended with or null,
    ``bodies`` the text that came back; a try without a record counts as failed.
    """
    status = F.col("status")
    side = F.when(status < 500, " Client Error: ").otherwise(" Server Error: ")
    failure = F.when(status.isNull(), F.coalesce("reason", F.lit("no response"))).when(
        status >= 400, F.concat(status.cast("string"), side, F.coalesce("reason", F.lit(""))))
    answer = F.struct(failure.alias("failure"), F.col("body").alias("body"))
    nth = [F.max(F.when(F.col("attempt") == k, answer)).alias(f"_{k}") for k in range(1, attempts + 1)]
    place = ["latitude", "longitude"]
    recorded = answers.where(F.col("attempt").between(1, attempts)).groupBy(*place).agg(*nth)
    each = [F.col(f"_{k}") for k in range(1, attempts + 1)]
    return requests.join(recorded, place, "left").select(
        *requests.columns,
        F.array(*[F.when(t.isNull(), "no recorded answer").otherwise(t["failure"]) for t in each]).alias("failures"),
        F.array(*[t["body"] for t in each]).alias("bodies"))


def answer_in_turn(row: dict) -> Transport:
    """A transport that gives the recorded answers of one request, see :func:`with_answers`."""
    tries = iter(zip(row["failures"], row["bodies"]))

    def transport(url: str, params: dict, timeout_s: float) -> str:
        failure, body = next(tries)
        if failure is not None:
            raise OSError(failure)
        return body or ""

    return transport


def fetch_payloads(
    requests: DataFrame,
    batch_ts: dt.datetime,
    run_seq: int,
    transport: Transport = http_get,
    url: str = S.FORECAST_URL,
    attempts: int = S.FETCH_ATTEMPTS,
    backoff: float = S.FETCH_BACKOFF,
    timeout_s: float = S.FETCH_TIMEOUT_S,
    sleep: Callable[[float], None] = time.sleep,
    partitions: int = 16,
    answers: DataFrame | None = None,
) -> DataFrame:
    """One landing row per request: payload_seq = run_seq * 10^9 + location_id.

    ``requests`` is the request table (:func:`skyrow.plans.audits.request_table`).  With
    recorded ``answers`` nothing is sent and no time is spent waiting between tries.
    """
    batch_ts = utc(batch_ts)
    ingest = batch_ts.date()
    replayed = answers is not None
    asked = with_answers(requests, answers, attempts) if replayed else requests.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                send, wait = (answer_in_turn(row), lambda seconds: None) if replayed else (transport, sleep)
                n, error, body = fetch_one(row, send, url, attempts, backoff, timeout_s, wait)
                out.append({
                    "payload_seq": run_seq * 1_000_000_000 + int(row["location_id"]),
                    "city": row["name"], "batch_ts": pd.Timestamp(batch_ts),
                    "attempts": n, "error": error, "body": body, "ingest_date": ingest,
                })
            yield pd.DataFrame(out, columns=[f.split()[0] for f in FETCH_SCHEMA.split(", ")])

    return asked.mapInPandas(run, FETCH_SCHEMA)


def union_landings(*frames: DataFrame) -> DataFrame:
    """Landing rows from separate sources as one frame, matching columns by name.

    A column one source lacks is filled with NULL.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def extract_all(
    spark,
    locations: DataFrame,
    landing_dir: str,
    archive_dir: str,
    batch_ts: dt.datetime,
    run_seq: int,
    transport: Transport = http_get,
    **fetch_options,
) -> DataFrame:
    """Fetch every listed location once, land the results, archive the successes.

    The fetch runs in one job that writes the landing rows; everything after
    reads them back, so no later action repeats a request.  Returns the
    successful payloads of this run as landed.
    """
    from skyrow.plans.audits import request_table
    from skyrow.sources.archive import write_archive

    fetched = fetch_payloads(request_table(locations), batch_ts, run_seq, transport, **fetch_options)
    fetched.write.mode("append").parquet(landing_dir)
    landed = spark.read.schema(S.RAW_PAYLOADS).parquet(landing_dir).filter(
        (F.col("batch_ts") == F.lit(utc(batch_ts))) & (F.floor(F.col("payload_seq") / 1_000_000_000) == run_seq))
    write_archive(spark, landed, archive_dir)
    return landed.filter(F.col("body").isNotNull())
