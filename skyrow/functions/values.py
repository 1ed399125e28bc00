"""Lenient casts, UTC time parsing and exact decimal rounding.

A mean is taken exactly on decimal readings and rounded once, halves away from
zero; a double mean would land on the wrong side of a tie for some days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text cell counts as a number only when it is exactly a decimal: optional
# sign, digits and an optional fraction.  '1d', '', 'n/a' and ' 12' are not.
# JSON numbers below 0.001 or from 10^7 up in size arrive as Spark writes them
# when it decodes them to text, such as 5.0E-4 and 1.23456785E7.
DECIMAL_TEXT = r"^([+-]?[0-9]+(\.[0-9]+)?|-?[0-9]\.[0-9]+E-?[0-9]+)\z"

# ISO-8601 as the payloads write it: minutes, optional seconds, optional Z or offset.
ISO_TIME = "yyyy-MM-dd'T'HH:mm[:ss][XXX]"

# The other ISO-8601 forms: a day alone, fractions of a second, and offsets
# without a colon or minutes.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
SHORT_OFFSET = r"^(.*T.*[+-][0-9]{2})([0-9]{2})?\z"

MICRO = 1_000_000


def lenient_number(text: Column) -> Column:
    """The cell's number, or NULL for junk, NaN, empty text or JSON null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def integer_part(x: Column) -> Column:
    """Integer part of a double (toward zero), NULL when it does not fit an int."""
    return F.when(x.between(-2147483648.0, 2147483647.0), x.cast("int"))


def utc_time(text: Column) -> Column:
    """Parse an ISO-8601 time text; no offset means UTC, an offset is converted.  NULL for anything else."""
    short = F.regexp_extract(text, SHORT_OFFSET, 2)
    full = F.when(text.rlike(SHORT_OFFSET), F.concat(
        F.regexp_extract(text, SHORT_OFFSET, 1), F.lit(":"), F.when(short == "", "00").otherwise(short))).otherwise(text)
    return F.coalesce(F.try_to_timestamp(text, F.lit(ISO_TIME)), F.when(text.rlike(ISO_SHAPE), F.coalesce(
        F.try_to_timestamp(full, F.lit(ISO_TIME)), F.try_to_timestamp(full))))


def city_slug(name: Column) -> Column:
    """Lower case with each space turned into '_'; every other character kept."""
    return F.translate(F.lower(name), " ", "_")


def micro_units(x: Column) -> Column:
    """A reading as an exact decimal count of millionths, from its shortest decimal form.

    Twelve decimals of the reading are kept; one of 10^10 or more fails the job.
    """
    return (x.cast("decimal(22,12)") * MICRO).cast("decimal(22,6)")


def round2(x: Column) -> Column:
    """Two decimals, halves away from zero, from the value's shortest decimal form."""
    return F.round(x, 2)


def mean_hundredths(total_micro: Column, n: Column) -> Column:
    """Mean of readings summed as millionths, in hundredths.

    The operands' types make Spark keep 22 decimals of the quotient; a mean of n
    readings lies at least 1/(n * 10^11) from a rounding tie, far above that error.
    """
    return total_micro.cast("decimal(22,6)") / (n * F.lit(10_000)).cast("decimal(16,0)")


def hundredths_to_double(h: Column) -> Column:
    """Round hundredths half away from zero and return the 2-decimal double."""
    return F.round(h, 0).cast("double") / 100


def mean_from_micro(total_micro: Column, n: Column) -> Column:
    """Exact mean of readings summed as millionths, rounded to 2 decimals."""
    return hundredths_to_double(mean_hundredths(total_micro, n))


def exact_sum(x: Column) -> Column:
    """Aggregate: exact sum of readings, as millionths."""
    return F.sum(micro_units(x))


def exact_mean(x: Column) -> Column:
    """Aggregate: exact mean of non-null readings, rounded to 2 decimals; NULL if none."""
    n = F.count(x)
    return F.when(n > 0, mean_from_micro(F.sum(micro_units(x)), n))


def exact_total(x: Column) -> Column:
    """Aggregate: exact sum of non-null readings rounded to 2 decimals; NULL if none."""
    return hundredths_to_double(F.sum(micro_units(x)).cast("decimal(22,6)") / F.lit(10_000))


def decimal_diff(a: Column, b: Column) -> Column:
    """a - b computed in decimal, so 16.1 - 6.1 is exactly 10.0."""
    return (a.cast("decimal(22,12)") - b.cast("decimal(22,12)")).cast("double")
