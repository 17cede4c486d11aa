"""Casts from export text to typed values.

Every cast is total: bad text becomes null instead of failing the job, so one
dirty cell never stops a weekly run (ANSI mode stays on for everything else).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from concierge.schemas import NULL_MARKER

# Layout of export timestamps: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Plain or scientific notation; casts alone would also take suffixes as in '12d'.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker_to_null(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """The export's NULL marker (a cell holding exactly ``\\N``) becomes null."""
    c = _col(c)
    return F.when(c != F.lit(marker), c)


def to_int(c: Column | str) -> Column:
    """Number text to int: fractions truncate toward zero; invalid text or a
    value outside 32 bits gives null."""
    text = null_marker_to_null(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def to_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; any other text, and
    impossible dates such as zero dates, give null."""
    text = null_marker_to_null(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def micros_of_day(c: Column | str) -> Column:
    """Microseconds since midnight, whatever the session's time zone."""
    c = _col(c)
    seconds = F.date_part(F.lit("SECOND"), c) * 1_000_000
    return (F.hour(c) * 60 + F.minute(c)).cast("long") * 60_000_000 + seconds.cast("long")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from the start of 1970 to a time without zone."""
    return F.unix_date(F.to_date(_col(c))).cast("long") * 86_400_000_000 + micros_of_day(c)


def export_date_of(path: Column | str) -> Column:
    """Date of an export file: the eight digits after the last '_' of its name."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r"_(\d{8})[^_]*$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
