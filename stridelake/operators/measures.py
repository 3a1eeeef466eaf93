"""Numeric measures derived from silver's text columns: times, speeds, distances and ages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions import performance
from stridelake.functions.athletes import age_at_event, age_category
from stridelake.functions.events import DISTANCE_UNITS, TIMED_UNIT
from stridelake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    deduplicate_results,
    to_silver,
)
from stridelake.operators.reshape import select_without_pushdown


def with_finish_time(silver: DataFrame) -> DataFrame:
    """Add ``finish_seconds`` and ``speed_kmh``. Both are null except for distance races with a well-formed time."""
    is_distance_race = F.col("event_unit_type").isin(*DISTANCE_UNITS)
    seconds = F.when(
        is_distance_race, performance.finish_seconds(F.col("athlete_performance"))
    )
    speed = performance.speed_kmh(F.col("event_distance_km"), F.col("finish_seconds"))
    return silver.withColumn("finish_seconds", seconds).withColumn("speed_kmh", speed)


def finishes(
    results: DataFrame, *columns: str, measure: str = "finish_seconds"
) -> DataFrame:
    """Select `columns` and `measure` from the output of `with_finish_time`, dropping rows with a null measure."""
    return select_without_pushdown(results, *columns, measure).where(
        F.col(measure).isNotNull()
    )


def measured_results(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Build silver rows with the `with_finish_time` columns and, for timed races, ``covered_km``.

    Takes raw rows because silver strips the unit that distinguishes miles from kilometres.
    """
    covered_km = F.when(
        F.col("event_unit_type") == TIMED_UNIT,
        performance.covered_km(F.col("athlete_performance")),
    )
    return with_finish_time(
        to_silver(
            deduplicate_results(raw, rules).withColumn("covered_km", covered_km), rules
        )
    )


def with_derived_speed(silver: DataFrame) -> DataFrame:
    """Add ``derived_speed``, the expected value of the reported average speed given the distance and time."""
    seconds = performance.parse_duration_seconds(F.col("athlete_performance"))
    return silver.withColumn(
        "derived_speed",
        performance.rounded_speed_kmh(F.col("event_distance_km"), seconds),
    )


def with_age_category(silver: DataFrame) -> DataFrame:
    """Add the athlete's ``age`` in the event year and the corresponding ``derived_category``."""
    category = age_category(F.col("athlete_gender"), F.col("age"))
    return silver.withColumn("age", age_at_event()).withColumn(
        "derived_category", category
    )
