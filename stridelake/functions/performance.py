"""Validate and parse performances: a finish time in a distance race, or a distance covered in a timed race."""

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions.dates import SECONDS_PER_DAY
from stridelake.functions.events import DISTANCE_UNITS, KM_PER_MILE, TIMED_UNIT
from stridelake.functions.text import extract_first_group, anchor_pattern

SECONDS_PER_HOUR = 3_600


def matches_unit(performance: Column, unit: Column) -> Column:
    """Check that the performance type (time or distance) is the one expected for the race unit. Never null."""
    lowered = F.lower(performance)
    is_time = performance.contains(":")
    is_distance = lowered.contains("km") | lowered.contains("mi")
    is_match = F.when(unit.isin(*DISTANCE_UNITS), is_time).when(
        unit == TIMED_UNIT, is_distance
    )
    return is_match.eqNullSafe(True)


def strip_unit(performance: Column) -> Column:
    """Strip one lowercase unit suffix, so that ``7:41:09 h`` and ``7:41:09`` compare equal."""
    unit_length = F.when(performance.endswith("h"), 1).when(
        performance.endswith("km") | performance.endswith("mi"), 2
    )
    without_unit = F.rtrim(
        F.left(performance, F.length(performance) - unit_length),
        F.lit(string.whitespace),
    )
    return F.trim(F.coalesce(without_unit, performance))


def shape(performance: Column) -> Column:
    """Return the format pattern of a performance by replacing each run of digits with ``9``."""
    return F.regexp_replace(performance, "[0-9]+", "9")


def parse_duration_seconds(performance: Column) -> Column:
    """Parse ``H:M:S`` into total seconds. Minute and second values above 59 are accepted as is."""
    hours = F.substring_index(performance, ":", 1)
    minutes = F.substring_index(F.substring_index(performance, ":", 2), ":", -1)
    seconds = F.substring_index(performance, ":", -1)
    return F.when(
        performance.rlike(anchor_pattern("[0-9]{1,9}:[0-9]{1,9}:[0-9]{1,9}")),
        _to_seconds(hours, minutes, seconds),
    )


def finish_seconds(performance: Column) -> Column:
    """Parse ``H:MM:SS`` or ``Nd H:MM:SS`` into total seconds. Returns null for malformed or zero durations."""
    nonzero_lookahead = "(?=.*?[1-9])"
    is_valid = performance.rlike(
        anchor_pattern(
            nonzero_lookahead + "(?:[0-9]{1,4}d )?[0-9]{1,4}:[0-5][0-9]:[0-5][0-9]"
        )
    )
    days = F.when(
        performance.contains("d"),
        F.substring_index(performance, "d", 1).try_cast("bigint"),
    ).otherwise(0)
    hours = F.substring_index(F.substring_index(performance, ":", 1), " ", -1)
    hms_seconds = _to_seconds(
        hours, F.substring(performance, -5, 2), F.substring(performance, -2, 2)
    )
    return F.when(is_valid, days * SECONDS_PER_DAY + hms_seconds)


def covered_km(raw_performance: Column) -> Column:
    """Parse ``181.250 km`` or ``99.5 mi`` into kilometres, to three decimal places. Returns null for zero."""
    pattern = anchor_pattern(r"([0-9]{1,6}(?:\.[0-9]{1,3})?) *(?i:km|mi) *")
    distance = extract_first_group(raw_performance, pattern).cast("decimal(9,3)")
    km_per_unit = F.when(
        F.lower(raw_performance).contains("mi"), Decimal(str(KM_PER_MILE))
    ).otherwise(Decimal(1))
    return F.nullifzero((distance * km_per_unit).cast("decimal(12,3)"))


def speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """Return the unrounded average speed in km/h, or null if the distance or duration is zero."""
    return F.try_divide(
        (F.nullifzero(distance_km) * SECONDS_PER_HOUR).cast("double"), seconds
    )


def rounded_speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """Return the average speed as in published results: the exact quotient, rounded half up to two decimals."""
    return F.try_divide(distance_km * SECONDS_PER_HOUR, seconds).cast("decimal(18,2)")


def _to_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
    return (
        hours.try_cast("bigint") * SECONDS_PER_HOUR
        + minutes.try_cast("bigint") * 60
        + seconds.try_cast("bigint")
    )
