"""Data profiling jobs, used to design the cleaning rules and inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import profiling
from stridelake.plans.views import raw_view, silver_view
from stridelake.schema import SOURCE_COLUMNS
from stridelake.sources.inputs import late_results
from stridelake.sources.store import Store


def raw_profile_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the rows, nulls and distinct values of every source column."""
    return profiling.profile_columns(raw_view(spark, data_dir, store), SOURCE_COLUMNS)


def silver_profile_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report the data type, row count and null count of every silver column, to surface parse failures."""
    return profiling.profile_schema(silver_view(spark, data_dir, store))


def delivery_drift(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare the late delivery with the loaded results column by column, to detect data drift before ingestion."""
    return profiling.compare_delivery_to_history(
        raw_view(spark, data_dir, store), late_results(spark, data_dir), SOURCE_COLUMNS
    )


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Estimate the cardinality of every source column, for when exact distinct counts are too expensive."""
    return profiling.estimate_cardinality(
        raw_view(spark, data_dir, store), SOURCE_COLUMNS
    )


def profile_describe(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute summary statistics for every source column, as strings and as numbers where the values parse."""
    return profiling.describe_text_columns(
        raw_view(spark, data_dir, store), SOURCE_COLUMNS
    )


def age_distribution(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the results per athlete age."""
    return profiling.age_distribution(raw_view(spark, data_dir, store))


def age_summary(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of athlete age."""
    return profiling.age_summary(raw_view(spark, data_dir, store))


def unit_type_counts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the results per unit type."""
    return profiling.unit_type_counts(raw_view(spark, data_dir, store))


def top_athlete_countries(
    spark: SparkSession, data_dir: str, store: Store | None = None, how_many: int = 10
) -> DataFrame:
    """Find the most frequent raw athlete country values, without normalisation."""
    return profiling.top_values(
        raw_view(spark, data_dir, store), "athlete_country", how_many
    )


def distinct_performances(
    spark: SparkSession, data_dir: str, store: Store | None = None, how_many: int = 100
) -> DataFrame:
    """List the first distinct performance values in lexicographic order, to inspect their formatting."""
    return profiling.domain(
        raw_view(spark, data_dir, store), "athlete_performance", nulls_last=True
    ).limit(how_many)


def distance_domain(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List every distinct distance label."""
    return profiling.domain(raw_view(spark, data_dir, store), "event_distance_length")


def performance_formats(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the distinct performance formats for each unit type."""
    return profiling.performance_formats(raw_view(spark, data_dir, store))


def table_preview(
    spark: SparkSession, data_dir: str, store: Store | None = None, how_many: int = 10
) -> DataFrame:
    """Preview the earliest ingested rows."""
    preview_df = profiling.preview(
        raw_view(spark, data_dir, store), how_many, ["ingestion_timestamp"]
    )
    return preview_df.drop("ingestion_timestamp")
