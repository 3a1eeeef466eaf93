"""Jobs that compute performance metrics and compare them within races and across courses."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import forecast, measures, standings
from stridelake.operators.course_difficulty import rate_courses
from stridelake.operators.name_families import cluster_event_names
from stridelake.plans.views import raw_view, silver_view, timed_view
from stridelake.schema import RESULT_KEY
from stridelake.sources.store import Store


def parse_performance(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse each result's performance into finish seconds and speed, or into distance covered."""
    measured_df = measures.measured_results(raw_view(spark, data_dir, store))
    return measured_df.select(*RESULT_KEY, "finish_seconds", "speed_kmh", "covered_km")


def derive_average_speed(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute each result's average speed from its distance and time, rounded to two decimals."""
    speeds_df = measures.with_derived_speed(silver_view(spark, data_dir, store))
    return speeds_df.select(*RESULT_KEY, "event_distance_km", "derived_speed")


def race_rankings(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rank finishers within each race, overall and by gender."""
    return standings.rank_finishers(
        measures.measured_results(raw_view(spark, data_dir, store))
    )


def performance_outliers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Flag finish times that are outliers within their race."""
    return standings.find_time_outliers(timed_view(spark, data_dir, store))


def course_records(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute the course record progression for each event, distance and gender."""
    return standings.compute_record_progression(timed_view(spark, data_dir, store))


def approx_finish_time_percentiles(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute approximate finish time percentiles for each distance and gender."""
    return standings.estimate_percentiles(timed_view(spark, data_dir, store))


def course_difficulty(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rate the difficulty of each course, adjusting for the ability of its finishers."""
    return rate_courses(timed_view(spark, data_dir, store))


def finish_time_model(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    first_predicted_year: int = 2024,
) -> DataFrame:
    """Train a finish time model on earlier seasons and backtest it on recent races."""
    return forecast.backtest(timed_view(spark, data_dir, store), first_predicted_year)


def event_name_families(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Cluster spelling variants of each event name so that its editions can be reported together."""
    return cluster_event_names(silver_view(spark, data_dir, store))
