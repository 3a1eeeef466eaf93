"""Reading start and end dates from text such as ``05.06.2021`` or ``10.-12.09.2021``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions.text import anchor_pattern

SECONDS_PER_DAY = 86_400

# An optional start (D. or D.M. or D.M.Y) and a dash, then a full date.
_DATE_RANGE = anchor_pattern(
    r"(?:[0-9]{1,2}\.(?:[0-9]{1,2}\.(?:[0-9]{4})?)?-)?[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
)


class DateRange(NamedTuple):
    """The inclusive start and end dates of an event."""

    start: Column
    end: Column


def single_month_range(text: Column) -> DateRange:
    """Parse a date range, using the first two-digit month and the trailing year for both dates.

    This is the silver layer's default parser. It misparses ranges that cross a month boundary:
    ``30.04.-02.05.2021`` ends on 2 April. `cross_period_range` handles those correctly.
    """
    year = F.substring(text, -4, 4)
    month = F.regexp_extract(text, r"\.([0-9]{2})\.", 1)
    start_day = F.regexp_extract(text, r"\A([0-9]{1,2})[0-9]*+\.", 1)
    end_day = F.when(
        text.contains("-"), F.regexp_extract(text, r"-([0-9]{1,2})[0-9]*+\.", 1)
    ).otherwise(start_day)
    return DateRange(
        _try_make_date(year, month, start_day), _try_make_date(year, month, end_day)
    )


def cross_period_range(text: Column) -> DateRange:
    """Parse a date range that may span months or years. Missing start date parts default to the end date's.

    Both dates are null if the format is unrecognized, either date is invalid, or the start is after the end.
    """
    trimmed = F.trim(text)
    start_text = F.substring_index(trimmed, "-", 1)
    end_text = F.substring_index(trimmed, "-", -1)
    ymd_positions = (3, 2, 1)
    end = _try_make_date(*(_extract_date_part(end_text, pos) for pos in ymd_positions))
    start = _try_make_date(
        *(
            F.coalesce(
                _extract_date_part(start_text, pos), _extract_date_part(end_text, pos)
            )
            for pos in ymd_positions
        )
    )
    is_valid = trimmed.rlike(_DATE_RANGE) & (start <= end)
    return DateRange(F.when(is_valid, start), F.when(is_valid, end))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _extract_date_part(date_text: Column, position: int) -> Column:
    return F.nullif(F.split_part(date_text, F.lit("."), F.lit(position)), F.lit(""))


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    # The cast rejects empty parts and years shorter than four digits, but accepts year 0000, so null that explicitly.
    dash = F.lit("-")
    return F.concat(F.nullif(year, F.lit("0000")), dash, month, dash, day).try_cast(
        "date"
    )
