"""Column expressions used across jobs; all run inside the JVM."""

from skyrow.functions.values import (
    city_slug,
    decimal_diff,
    exact_mean,
    exact_sum,
    exact_total,
    hundredths_to_double,
    integer_part,
    lenient_number,
    mean_from_micro,
    mean_hundredths,
    micro_units,
    round2,
    utc_time,
)

__all__ = [
    "city_slug",
    "decimal_diff",
    "exact_mean",
    "exact_sum",
    "exact_total",
    "hundredths_to_double",
    "integer_part",
    "lenient_number",
    "mean_from_micro",
    "mean_hundredths",
    "micro_units",
    "round2",
    "utc_time",
]
