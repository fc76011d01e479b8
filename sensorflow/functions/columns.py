"""Column → Column functions shared by batch and streaming plans.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation and
works unchanged on streaming DataFrames. Bad text never raises: it becomes NULL, and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time as landed readings write it: a date, 'T' or one space, HH:MM:SS and an
# optional fraction of 1 to 6 digits, with no zone.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# The same, but with 'T' only, as message ingest times are written.
ISO_T_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A decimal number with an optional exponent, such as 27.5, -3, .5 or 1e2.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Landed reading files: fake_weather_yyyyMMdd_HHmmss.csv, case-sensitive.
LANDED_PREFIX = "fake_weather_"
LANDED_SUFFIX = ".csv"
LANDED_STAMP_PATTERN = r"^\d{8}_\d{6}\z"
LANDED_STAMP_FORMAT = "yyyyMMdd_HHmmss"
DEFAULT_CURSOR = "2000-01-01 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, allow_space: bool = True) -> Column:
    """Parse ISO local text into a timestamp; anything else, impossible dates included, is NULL."""
    c = col_of(c)
    pattern = ISO_LOCAL_PATTERN if allow_space else ISO_T_PATTERN
    # The pattern fixes the shape; Spark's cast reads both separators and rejects impossible dates.
    return F.when(c.rlike(pattern), c.try_cast("timestamp"))


def parse_temperature(c: Column | str) -> Column:
    """Read trimmed text as a 32-bit float: decimal or exponent numbers, 'NaN' in any case."""
    t = F.trim(col_of(c))
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
            .when(F.lower(t) == "nan", F.lit(float("nan")).cast("float")))


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_number_text(c: Column | str) -> Column:
    """True when trimmed text is a decimal or exponent number or 'NaN' (any case)."""
    t = F.trim(col_of(c))
    return t.rlike(DECIMAL_PATTERN) | (F.lower(t) == "nan")


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-space text counts as missing."""
    c = col_of(c)
    return F.when(F.trim(c) != "", c)


def city_key(c: Column | str) -> Column:
    """Normalise a city for grouping: outer spaces removed, lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col_of(c)))


def base_name(c: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_of(c), "/", -1)


def gateway_of(c: Column | str) -> Column:
    """The path segment between the first and second '/' of a landing path."""
    return F.try_element_at(F.split(col_of(c), "/"), F.lit(2))


def filename_stamp_text(c: Column | str) -> Column:
    """The yyyyMMdd_HHmmss stamp of a landed file name, or NULL when the name is not landed."""
    name = base_name(c)
    stamp = F.substring(name, len(LANDED_PREFIX) + 1, 15)
    landed = (name.startswith(LANDED_PREFIX) & name.endswith(LANDED_SUFFIX)
              & (F.length(name) == len(LANDED_PREFIX) + 15 + len(LANDED_SUFFIX)) & stamp.rlike(LANDED_STAMP_PATTERN))
    return F.when(landed, stamp)


def filename_timestamp(c: Column | str) -> Column:
    """The time in a landed file's name; NULL for bad names and impossible dates, never an error."""
    return F.try_to_timestamp(filename_stamp_text(c), F.lit(LANDED_STAMP_FORMAT))


def format_timestamp(c: Column | str, style: str = "iso") -> Column:
    """Format a time as ISO text (fraction only when not zero) or as a compact file stamp."""
    c = col_of(c)
    if style == "stamp":
        return F.date_format(c, LANDED_STAMP_FORMAT)
    if style != "iso":
        raise ValueError(f"unknown timestamp style: {style}")
    return F.regexp_replace(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")


def round_measure(c: Column | str, scale: int = 2) -> Column:
    """Round a measurement half-to-even to ``scale`` decimals."""
    return F.bround(col_of(c), scale)


def truncate_to_second(ts: Column | str) -> Column:
    return F.date_trunc("second", col_of(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, with the microsecond fraction."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def hash_uniform(*cols: Column) -> Column:
    """A repeatable uniform draw in [0, 1) from the given columns, independent of partitioning."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
