"""Schemas, field names and thresholds shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Hourly payload fields in the order the forecast endpoint is asked for them.
HOURLY_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
    "weathercode",
)

# Payload field -> stored column name.
RENAMES = {
    "time": "timestamp",
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
    "precipitation": "precipitation_mm",
    "weathercode": "weather_code",
}

KNOWN_FIELDS = ("time",) + HOURLY_VARIABLES
MEASURES = ("temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm", "weather_code")
KEY = ("city", "timestamp")

# Plausible air temperature range in degrees C; both ends are valid readings.
MIN_VALID_TEMP = -90.0
MAX_VALID_TEMP = 60.0
# Daily temperature range above which a day is reported as wide-range.
VARIANCE_THRESHOLD = 10.0

# Fetch window and retry policy.
PAST_DAYS = 7
FORECAST_DAYS = 1
FETCH_ATTEMPTS = 3
FETCH_BACKOFF = 2.0
FETCH_TIMEOUT_S = 15
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# Hours between scheduled fetch runs.
REFRESH_HOURS = 6

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RAW_PAYLOADS = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])

# Landing rows of the second collector, which has columns of its own.
RELAY_PAYLOADS = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("relay", T.StringType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])

# Recorded answers of the forecast endpoint, by coordinates and number of the request.
ENDPOINT_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
])

# What from_json needs of a body: the city tag and every hourly array as text,
# so one bad cell cannot null a whole array.
BODY = T.StructType([
    T.StructField("_city", T.StringType()),
    T.StructField("hourly", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])

# Only the time array of a body, for jobs that count time points.
BODY_TIMES = T.StructType([
    T.StructField("hourly", T.StructType([T.StructField("time", T.ArrayType(T.StringType()))])),
])

CLEAN = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("wind_speed_kmh", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("anomaly_flag", T.BooleanType()),
])

OBSERVATIONS = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(CLEAN.fields)
    + [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("obs_date", T.DateType()),
    ]
)

# Raw archive layout: one JSON record per distinct payload, partitioned by landing day.
ARCHIVE = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("city_slug", T.StringType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])

CLEAN_COLUMNS = tuple(f.name for f in CLEAN.fields)
OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATIONS.fields)
