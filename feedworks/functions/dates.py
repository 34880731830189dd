"""Date parsing and formatting, and calendar arithmetic on ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three order date formats used by source systems.
DATE_FORMATS = {"named": "dd-MMM-yyyy", "iso": "yyyy-MM-dd", "us": "MM/dd/yyyy"}

# Month label for rows with no date.
NO_MONTH = "none"

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_YEAR = r"(?!0000)\d{4}"


def parse_date(text: Column) -> Column:
    """Parse ``5-Mar-2025``, ``2025-3-5`` or ``3/5/2025``; null for other formats or invalid dates.

    The format is detected by regex and the string is rearranged for a single cast. Trying each
    format in turn is several times slower, because every failed parse throws inside Spark.
    """
    text = F.trim(text)
    year = F.substring(text, -4, 4)
    month_index = F.find_in_set(F.upper(F.substring(text, -8, 3)), F.lit(_MONTHS))
    named_as_iso = F.concat_ws(
        "-", year, month_index.cast("string"), F.substring_index(text, "-", 1)
    )
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return (
        F.when(text.rlike(rf"\A\d\d?-[A-Za-z]{{3}}-{_YEAR}\z"), named_as_iso)
        .when(text.rlike(rf"\A{_YEAR}-\d\d?-\d\d?\z"), text)
        .when(
            text.rlike(rf"\A\d\d?/\d\d?/{_YEAR}\z"),
            F.concat_ws("-", year, month_and_day),
        )
        .try_cast("date")
    )


def date_spellings(day: Column) -> dict[str, Column]:
    """Return the date in each source format, keyed by style."""
    return {
        style: F.date_format(day, pattern) for style, pattern in DATE_FORMATS.items()
    }


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    matches_format = text.rlike(rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(matches_format, text).try_cast("timestamp_ntz")


def month_number(day: Column) -> Column:
    """Return months since year 0. This is cheap to group by and subtracts to calendar months."""
    day = day.cast("date")
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month_num: Column) -> Column:
    """Format a `month_number` as ``yyyy-MM``, or return `NO_MONTH` for null."""
    label = F.format_string(
        "%04d-%02d", F.floor(month_num / 12), F.pmod(month_num, F.lit(12)) + 1
    )
    return F.when(month_num.isNull(), NO_MONTH).otherwise(label)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between ``timestamp_ntz`` values, unaffected by daylight saving."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the second."""
    return time - F.make_dt_interval(secs=F.extract(F.lit("second"), time) % 1)


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))
