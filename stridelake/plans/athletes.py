"""Athlete analytics jobs: age categories, careers, retention, segmentation and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import careers, linking, marts, measures
from stridelake.operators.segments import segment_athletes
from stridelake.plans.views import countries_view, raw_view, silver_view, timed_view
from stridelake.schema import RESULT_KEY
from stridelake.sources.store import Store
from stridelake.warehouse.rebuild import RebuiltLayers


def derive_age_category(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Derive each result's age category from the athlete's gender and age in the event year."""
    categorised_df = measures.with_age_category(silver_view(spark, data_dir, store))
    return categorised_df.select(*RESULT_KEY, "age", "derived_category")


def athlete_careers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Summarise each athlete's results, years, distance, countries and longest streak of consecutive seasons."""
    return careers.summarize_careers(silver_view(spark, data_dir, store))


def event_retention(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute athlete retention from each event edition to the next."""
    return careers.compute_retention(silver_view(spark, data_dir, store))


def athlete_segments(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Group athletes into five segments by race frequency, distance and speed."""
    return segment_athletes(timed_view(spark, data_dir, store))


def link_unidentified_results(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Link each result without an athlete id to the best-matching known athlete."""
    return linking.link_results(raw_view(spark, data_dir, store))


def top_countries_with_links(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count finishers per country and event as the mart does, including results matched by record linkage."""
    layers = RebuiltLayers(linking.with_club(raw_view(spark, data_dir, store)))
    star = layers.star()
    linked_star = marts.StarSchema(
        linking.apply_links(star.fact, linking.link_silver(layers.silver)),
        star.events,
        star.athletes,
    )
    return marts.sort_by_total_desc(
        marts.top_countries(
            marts.star_join(linked_star, countries_view(spark, data_dir, store))
        )
    )
