"""skyrow: hourly weather observations as Spark jobs.

Landed JSON payloads are flattened, typed, cleaned and de-duplicated, then
only unseen readings are appended to a Parquet observation table partitioned
by day.  Reports, audits and streaming monitors are plain DataFrame plans over
that table and over the landing area.
"""

__version__ = "0.1.0"
