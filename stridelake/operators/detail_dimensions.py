"""Dimensions at a finer grain than the star schema's one row per event or athlete."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.text import hash_key
from stridelake.operators.dedup import keep_first
from stridelake.operators.model import ATHLETES
from stridelake.schema import RACE_KEY

RACE_ATTRIBUTES = (
    "event_name",
    "year_of_event",
    "event_distance_km",
    "event_start_date",
    "event_end_date",
    "host_country_code",
)


def races(silver: DataFrame) -> DataFrame:
    """Build the race dimension, with a separate row for each distance of an event.

    Each race takes the most frequent combination of attributes among its results. Ties go to the highest, nulls last.
    """
    variant_counts = silver.groupBy(*RACE_KEY, *RACE_ATTRIBUTES).count()
    most_frequent = variant_counts.groupBy(*RACE_KEY).agg(
        F.max(F.struct("count", *RACE_ATTRIBUTES)).alias("usual"),
        F.sum("count").alias("results"),
    )
    attributes = (f"usual.{name}" for name in RACE_ATTRIBUTES)
    return most_frequent.select(
        hash_key(*RACE_KEY).alias("race_id"), *RACE_KEY, *attributes, "results"
    )


def build_athlete_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per identified athlete and range of years with unchanged attributes.

    Each season is deduplicated by the same rule as the athlete dimension, so the current version (null
    ``valid_to_year``) matches that dimension's row. The window functions process only one row per season.
    """
    attributes = ATHLETES.attributes
    year = F.col("year_of_event")
    identified = silver.where("athlete_id IS NOT NULL").select(
        "athlete_id", year, *attributes
    )
    seasons = keep_first(
        identified,
        ["athlete_id", "year_of_event"],
        [F.desc_nulls_last(name) for name in attributes],
    )
    athlete_window = Window.partitionBy("athlete_id").orderBy(year)
    current = F.struct(*attributes)
    changes = seasons.withColumn(
        "changed", ~current.eqNullSafe(F.lag(current).over(athlete_window))
    ).where("changed")
    return changes.select(
        "athlete_id",
        F.row_number().over(athlete_window).alias("version"),
        year.alias("valid_from_year"),
        (F.lead(year).over(athlete_window) - 1).alias("valid_to_year"),
        *attributes,
    )
