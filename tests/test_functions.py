"""Properties of the value rules, checked against Python's decimal arithmetic."""

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyrow.functions import exact_mean, lenient_number, utc_time
from skyrow.operators.clean import typed_readings
from tests.helpers import landed
from skyrow.operators.clean import keep_first

TENTHS = st.integers(min_value=-9999, max_value=9999).map(lambda i: i / 10)
FINE = st.one_of(TENTHS, st.integers(min_value=-10**10, max_value=10**10).map(lambda i: i / 10**8))


def rounded_mean(values):
    total = sum(decimal.Decimal(repr(v)) for v in values)
    mean = total / len(values)
    return float(mean.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(FINE, min_size=1, max_size=30), min_size=1, max_size=40))
def test_exact_mean_rounds_half_away_from_zero(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, t double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean(F.col("t")).alias("m")).collect()}
    assert got == {g: rounded_mean(values) for g, values in enumerate(groups)}


CELLS = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,4}(\.[0-9]{1,3})?\Z"),
    st.sampled_from(["", " 1", "1 ", "1d", "2f", "1e3", "NaN", "n/a", "--", ".5", "5.", "+-1", "0x10"]),
    st.text(alphabet="0123456789.-+edfx ", max_size=6),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=60))
def test_lenient_number_accepts_exactly_decimal_text(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r["i"]: r["v"] for r in df.select("i", lenient_number(F.col("c")).alias("v")).collect()}
    want = {i: (float(c) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", c) else None) for i, c in enumerate(cells)}
    assert got == want


READING = st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 4), st.integers(0, 6), TENTHS)


@settings(max_examples=10, deadline=None)
@given(st.lists(READING, min_size=1, max_size=80, unique_by=lambda r: (r[2], r[3])))
def test_keep_first_picks_lowest_order(spark, readings):
    # (city, hour, payload_seq, pos, value); (payload_seq, pos) is unique as in landed payloads.
    df = spark.createDataFrame(readings, "city int, hour int, payload_seq int, pos int, v double").repartition(3)
    got = {(r["city"], r["hour"]): (r["payload_seq"], r["pos"], r["v"])
           for r in keep_first(df, key=("city", "hour")).collect()}
    want = {}
    for c, h, s, p, v in sorted(readings, key=lambda r: (r[2], r[3])):
        want.setdefault((c, h), (s, p, v))
    assert got == want


def test_means_keep_more_than_six_decimals(spark):
    df = spark.createDataFrame([(0.0049999,), (0.0049999,)], "t double")
    assert df.agg(exact_mean(F.col("t"))).first()[0] == 0.0


def test_times_are_strict_iso_8601(spark):
    texts = {"2024-03-01T12:30": "12:30", "2024-03-01T12:30:05.5Z": "12:30", "2024-03-01T12:30+0100": "11:30", "2024-03-01T12:30+01": "11:30",
             "2024-03-01T12:30-01:30": "14:00", "2024-03-01": "00:00", "12:30": None, "2024": None, "2024-03-01T12:30\n": None, "now": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.u for r in df.select("t", F.date_format(utc_time(F.col("t")), "HH:mm").alias("u")).collect()}
    assert got == texts


def test_small_and_large_json_numbers_survive_decoding(spark):
    body = '{"v": [0.0005, -0.0001, 12345678.5, 1.25e1, "1e1", "12\\n", "7.5"]}'
    df = spark.createDataFrame([(body,)], "b string").select(F.explode(F.from_json("b", "v array<string>")["v"]).alias("c"))
    assert [r[0] for r in df.select(lenient_number(F.col("c"))).collect()] == [0.0005, -0.0001, 12345678.5, 12.5, None, None, 7.5]


def test_texts_in_exponent_form_are_no_numbers(spark):
    # made-up cells: the number 0.0005 counts, the text that looks like Spark's form of it does not
    text = ('{"_city": "5.0E-4", "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"], '
            '"temperature_2m": [0.0005, "5.0E-4", "1.0E7"], "wind_speed_10m": ["5.0E-4" , 0.0001, "12.5"]}}')
    rows = typed_readings(landed(spark, [{}], raw_text=[text])).orderBy("pos").collect()
    assert [(r.city, r.temperature_c, r.wind_speed_kmh) for r in rows] == [("5.0E-4", 0.0005, None), ("5.0E-4", None, 0.0001), ("5.0E-4", None, 12.5)]
