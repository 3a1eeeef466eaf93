"""Jobs that build the silver table or run its individual cleaning steps on the raw rows for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.text import hash_key
from stridelake.operators import cleaning, lineage
from stridelake.operators.profiling import value_counts
from stridelake.schema import RESULT_KEY
from stridelake.sources.inputs import race_results
from stridelake.sources.store import Store
from stridelake.warehouse.rebuild import RebuiltLayers


def silver_results(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the silver table of valid results, deduplicated, parsed and standardised."""
    return RebuiltLayers(race_results(spark, data_dir), store).silver


def rejected_results(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning, and return each rejection reason with the relevant fields."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish(
        "rejected_results", lineage.rejected_results(layers.raw)
    ).select(
        "reason",
        "source_file",
        "year_of_event",
        "event_name",
        "event_distance_length",
        "athlete_performance",
        "athlete_country",
        "athlete_id",
    )


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source file was ingested and how many of its rows reached silver."""
    return lineage.file_funnel(race_results(spark, data_dir))


def split_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw event name into a cleaned name and a host country code."""
    names_df = race_results(spark, data_dir).selectExpr(
        "athlete_id", "event_name AS raw_event_name", "event_name"
    )
    return cleaning.with_event_name(names_df)


def parse_event_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distance label into a unit, a numeric value and kilometres."""
    labels_df = race_results(spark, data_dir).select(
        "athlete_id", "event_distance_length"
    )
    return cleaning.with_event_distance(
        cleaning.with_event_unit(labels_df), "event_distance_length"
    )


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date string into a start date and an end date."""
    return cleaning.with_event_dates(
        race_results(spark, data_dir).select("athlete_id", "event_dates")
    )


def validate_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each performance against its race's unit type, and strip the unit from valid values."""
    is_valid = F.col("_is_valid")
    return cleaning.with_dedup_key(race_results(spark, data_dir)).select(
        "athlete_id",
        "event_unit_type",
        "athlete_performance",
        F.when(is_valid, "valid").otherwise("invalid").alias("performance_validity"),
        F.when(is_valid, F.col("_clean_performance")).alias("clean_performance"),
    )


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash key and row count for each pair of cleaned event name and raw year."""
    named_df = cleaning.with_event_name(race_results(spark, data_dir))
    counts_df = value_counts(
        named_df, "event_name", F.col("year_of_event").alias("raw_year")
    )
    return counts_df.select(
        "event_name",
        "raw_year",
        hash_key("event_name", "raw_year").alias("event_id"),
        "row_count",
    )


def dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid results, and return the retained row and the number of occurrences for each key."""
    summary_df = cleaning.summarize_duplicates(race_results(spark, data_dir))
    detail_columns = (
        "event_distance_length",
        "athlete_country",
        "athlete_year_of_birth",
        "source_file",
    )
    return summary_df.select(
        *RESULT_KEY, *(f"first.{name}" for name in detail_columns), "copies"
    )


def cast_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast event and birth years to integers, and drop results from before 1900."""
    years_df = race_results(spark, data_dir).selectExpr(
        "athlete_id",
        "year_of_event",
        "athlete_year_of_birth AS raw_year_of_birth",
        "athlete_year_of_birth",
    )
    return cleaning.since_year(cleaning.with_years(years_df))


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise athlete country codes, and drop rows with a placeholder code."""
    codes_df = race_results(spark, data_dir).selectExpr(
        "athlete_id", "athlete_country", "athlete_country AS athlete_country_code"
    )
    return cleaning.with_standard_country(codes_df)
