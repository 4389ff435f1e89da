"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never raise on bad input, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

ColumnOrName = Column | str

# A strict ISO calendar date: four digits, dash, two digits, dash, two digits.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# White space as Python's str.strip() sees it, no-break spaces included.
WHITESPACE_CLASS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]"

MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(column: ColumnOrName, dtype: DataType) -> Column:
    """True when a value counts as missing.

    NULL is always missing; floats are also missing when NaN, and text when it reads
    ``nan`` in any letter case once surrounding white space is removed. Other types
    are missing only when NULL.
    """
    c = _col(column)
    if isinstance(dtype, (FloatType, DoubleType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, StringType):
        return c.isNull() | c.rlike(r"(?i)^\s*nan\s*$")
    return c.isNull()


def strict_date(column: ColumnOrName) -> Column:
    """The DATE a text names when it is exactly ``yyyy-MM-dd`` and a real day, else NULL."""
    c = _col(column)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_midnight(date_column: ColumnOrName) -> Column:
    """The instant of midnight UTC starting a DATE, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(date_column)).cast("long") * 86400)


def parse_timestamp(column: ColumnOrName) -> Column:
    """Review submission text to a timestamp at midnight UTC; NULL unless a strict date."""
    return utc_midnight(strict_date(column))


def utc_date(ts_column: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts_column))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def as_flag(column: ColumnOrName) -> Column:
    """Number to boolean: 0 is false, any other value (NaN included) true, NULL stays NULL."""
    return _col(column).cast("boolean")


def quote_wrap(column: ColumnOrName) -> Column:
    """Wraps text in double quotes without escaping; NULL gives two quote characters."""
    return F.concat_ws("", F.lit('"'), _col(column), F.lit('"'))


def helpfulness(positive: ColumnOrName, total: ColumnOrName) -> Column:
    """Positive feedback over total feedback as a double; NULL for a zero total."""
    return F.try_divide(_col(positive).cast("double"), _col(total).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def not_nan(column: ColumnOrName) -> Column:
    """The value with NaN turned into NULL."""
    c = _col(column)
    return F.nanvl(c, F.lit(None).cast(DoubleType()))


def cents(column: ColumnOrName) -> Column:
    """A price rounded to whole cents as an exact decimal; NULL for NULL, NaN or infinity."""
    return _col(column).try_cast("decimal(38,2)")


def order_key_low_missing(column: ColumnOrName) -> Column:
    """A double sort key where NULL and NaN rank below every number."""
    return F.coalesce(not_nan(_col(column).cast("double")), F.lit(float("-inf")))


def strip_whitespace(column: ColumnOrName) -> Column:
    """Removes leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(
        _col(column), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def normalise_profile(column: ColumnOrName) -> Column:
    """Profile text trimmed and lower-cased, so ' Oily' and 'oily' agree."""
    return F.lower(F.trim(_col(column)))
