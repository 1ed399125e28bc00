"""Decode landed JSON bodies and turn their parallel hourly arrays into readings.

A body holds ``_city`` and an ``hourly`` object of equal-length arrays.  The
arrays are decoded as text so one junk cell cannot null a whole array.  The
known arrays are zipped and exploded by position, which Spark compiles into
generated code; the decoded map is not carried onto the exploded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrow import schema as S
from skyrow.session import checkpoint_root

# Jackson writes bare non-numeric numbers back as quoted text when a JSON
# number is decoded into a string; this undoes that for NaN and Infinity.
QUOTED_NON_NUMBER = r'^"(NaN|[+-]?Infinity)"$'

# A JSON number, and before it all that is not one since the last match: texts as a whole, and
# other characters.  Quoting the numbers makes the decoder keep them as written, such as 3.50.
NUMBER_AFTER_REST = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-(?![0-9]))*+)(-?[0-9][0-9.eE+-]*+)'

# A text cell in the form in which the decoder writes small and large numbers, such as "5.0E-4".
EXPONENT_TEXT = r'([\[,]\s*)"-?[0-9]\.[0-9]+E-?[0-9]+"(?=\s*[,\]])'


def mark_exponent_texts(bodies: DataFrame) -> DataFrame:
    """Blank out text cells that would read as numbers once decoded; only decimal texts count as numbers."""
    body = F.col("body")
    return bodies.withColumn("body", F.when(body.rlike(r'[0-9]E-?[0-9]+"'), F.regexp_replace(body, EXPONENT_TEXT, '$1"-"')).otherwise(body))


def landed_bodies(raw: DataFrame) -> DataFrame:
    """Rows of the landing area that carry a body (failed fetches carry none)."""
    return raw.filter(F.col("body").isNotNull())


#: Up to so many repeated payloads are made known to every task (a few MB); beyond that all bodies are shuffled.
MAX_KNOWN_REPEATS = 500_000


def distinct_payloads(raw: DataFrame) -> DataFrame:
    """One row per payload_seq with a body; repeated deliveries are identical copies.

    Repeated payload_seq values are found first, without reading a body.  Only their rows
    are shuffled; all others pass straight on.
    """
    landed = landed_bodies(raw)
    checkpoint_root(raw.sparkSession)
    repeated = raw.groupBy(F.col("payload_seq").alias("_seq")).count().where("count > 1").select("_seq").checkpoint()
    if repeated.count() > MAX_KNOWN_REPEATS:
        return landed.dropDuplicates(["payload_seq"])
    known, same = F.broadcast(repeated), F.col("payload_seq").eqNullSafe(F.col("_seq"))
    copies = landed.join(known, same, "left_semi").dropDuplicates(["payload_seq"])
    return spread(landed).join(known, same, "left_anti").unionByName(copies)


def decode(bodies: DataFrame, mode: str = "FAILFAST") -> DataFrame:
    """Add ``body_city`` and ``hourly`` decoded from the body.

    Malformed JSON fails the job, or leaves NULLs if ``mode`` is PERMISSIVE.
    """
    parsed = F.from_json(F.col("body"), S.BODY, {"mode": mode})
    return bodies.withColumn("_j", parsed).select(
        *[c for c in bodies.columns if c != "body"],
        F.col("_j._city").alias("body_city"),
        F.col("_j.hourly").alias("hourly"),
    )


def n_times(hourly: Column | None = None) -> Column:
    """Length of ``hourly.time``, 0 when the body has no hourly object or no time array."""
    hourly = F.col("hourly") if hourly is None else hourly
    return F.coalesce(F.size(hourly["time"]), F.lit(0))


def equal_lengths(hourly: Column | None = None) -> Column:
    """Every array present has as many elements as ``time`` (true without hourly)."""
    hourly = F.col("hourly") if hourly is None else hourly
    n = n_times(hourly)
    return F.coalesce(F.forall(F.map_values(hourly), lambda a: F.size(a) == n), F.lit(True))


def require_equal_lengths(df: DataFrame) -> DataFrame:
    """Fail the job, naming the payload, when a body's hourly arrays differ in length."""
    bad = F.raise_error(F.concat(
        F.lit("payload "), F.col("payload_seq").cast("string"),
        F.lit(" has hourly arrays of unequal length")))
    return df.withColumn("hourly", F.when(equal_lengths(), F.col("hourly")).otherwise(bad))


# A scan of fewer partitions is spread over so many.
SMALL_SCAN, SPREAD_TO = 8, 32

#: Bytes of bodies for one task; sorting their readings takes about five times as much memory.
TASK_BYTES = 64 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of a scan so that each task decodes about ``TASK_BYTES`` of bodies at most.

    Bodies compress well: one part of a scan can hold tens of millions of readings, or a
    landing file all of them in one row group.  Fetches of a city that follow each other stay
    together, since they overlap most and keep-first drops what overlaps before it shuffles.
    A city or day with very many fetches is still split.
    """
    parts = df.rdd.getNumPartitions()
    size = df.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    if size > parts * TASK_BYTES:
        return df.repartitionByRange(max(SPREAD_TO, -(-size // TASK_BYTES)), "city", "batch_ts", "payload_seq")
    return df.repartition(SPREAD_TO) if parts < SMALL_SCAN else df


def explode_readings(decoded: DataFrame, keep: tuple[str, ...] = ("payload_seq",)) -> DataFrame:
    """One untyped row per array position: ``keep`` columns, pos, city, time and the five cells.

    The arrays are zipped and exploded by position; an absent array becomes a
    run of NULLs of the same length first, because ``arrays_zip`` of a NULL
    array is NULL.
    """
    h = F.col("hourly")
    n = F.size(h["time"])
    blank = F.array_repeat(F.lit(None).cast("string"), n)
    arrays = [h["time"].alias("time")] + [F.coalesce(h[f], blank).alias(f) for f in S.HOURLY_VARIABLES]
    checked = require_equal_lengths(decoded)
    return checked.select(
        *keep,
        F.col("body_city").alias("city"),
        F.posexplode(F.arrays_zip(*arrays)).alias("pos", "_r"),
    ).select(*keep, "pos", "city", *[F.col(f"_r.{f}").alias(f) for f in S.KNOWN_FIELDS])


def flatten_payloads(raw: DataFrame) -> DataFrame:
    """Readings of every distinct landed payload as text, as the body writes them."""
    quoted = F.regexp_replace("body", NUMBER_AFTER_REST, '$1"$2"')
    readings = explode_readings(decode(distinct_payloads(raw).withColumn("body", quoted)))
    restored = [
        F.regexp_replace(F.col(f), QUOTED_NON_NUMBER, "$1").alias(f) for f in S.HOURLY_VARIABLES
    ]
    return readings.select("payload_seq", "pos", "city", "time", *restored)
