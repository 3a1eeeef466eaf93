"""Reading an event's name, host and length from labels such as ``Fen Loop (SWE)`` and ``100mi``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race units in match priority order: kilometres, miles, hours, days.
UNITS = ("km", "mi", "h", "d")
DISTANCE_UNITS = ("km", "mi")
TIMED_UNIT = "h"
UNKNOWN_UNIT = "unknown"

KM_PER_MILE = 1.60934
DISTANCE_TYPE = "decimal(10,1)"


def clean_event_name(label: Column) -> Column:
    """Return the trimmed text before the first ``(``, or an empty string if there is no parenthesis."""
    return F.trim(F.left(label, F.instr(label, "(") - 1))


def extract_host_code(label: Column) -> Column:
    """Return the uppercased text in the first pair of parentheses, or an empty string if there is none."""
    return F.upper(F.regexp_extract(label, r"\A[^(]*+\(([^)]*+)\)", 1))


def unit_type(label: Column, fallback: str = UNKNOWN_UNIT) -> Column:
    """Return the first of `UNITS` that is a case-insensitive substring of the label, so ``360min`` matches ``mi``."""
    lowered = F.lower(label)
    return F.coalesce(
        *(F.when(lowered.contains(unit), unit) for unit in UNITS), F.lit(fallback)
    )


def parse_distance_value(label: Column) -> Column:
    """Parse the first number in the label to one decimal place, ignoring the unit."""
    return _extract_first_number(label).try_cast(DISTANCE_TYPE)


def parse_distance_km(label: Column, unit: Column) -> Column:
    """Parse the distance in kilometres to one decimal place. Returns null for races with no fixed distance."""
    km_per_unit = F.when(unit == "km", 1.0).when(unit == "mi", KM_PER_MILE)
    return (_extract_first_number(label) * km_per_unit).try_cast(DISTANCE_TYPE)


def _extract_first_number(label: Column) -> Column:
    # Distances are defined as the nearest 32-bit float, which determines how ties round: 7.35 becomes 7.3.
    return F.regexp_extract(label, r"[0-9]+(?:\.[0-9]+)?", 0).try_cast("float")
