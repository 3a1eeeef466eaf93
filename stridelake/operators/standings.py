"""Race result analytics: rankings, outliers, course records and finish time percentiles.

All functions take silver rows with the columns that `measures` adds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.dedup import keep_first
from stridelake.operators.measures import finishes
from stridelake.operators.order_stats import WindowStats, compute_group_stats
from stridelake.operators.reshape import select_without_pushdown
from stridelake.schema import COURSE_KEY, RACE_KEY, RESULT_KEY

PERCENTILES = (10, 50, 90)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

_RACE_RESULT_KEY = (*RESULT_KEY, "event_unit_type", "event_distance_value")


def rank_finishers(results_df: DataFrame) -> DataFrame:
    """Rank results with a time or distance within each race, overall and by gender. Ties share a rank, leaving gaps."""
    score = F.coalesce("finish_seconds", (F.col("covered_km") * -1000).cast("bigint"))
    scored_df = select_without_pushdown(
        results_df, *_RACE_RESULT_KEY, "athlete_gender", score.alias("score")
    )

    def add_ranks(df: DataFrame, stats: WindowStats) -> DataFrame:
        df = stats.with_rank(df, RACE_KEY, "score", "overall_place")
        df = stats.with_rank(df, [*RACE_KEY, "athlete_gender"], "score", "gender_place")
        return stats.with_size(df, RACE_KEY, "field_size")

    ranked_df = compute_group_stats(
        scored_df.where(F.col("score").isNotNull()), RACE_KEY, add_ranks
    )
    gender_place = F.when(F.col("athlete_gender").isNotNull(), F.col("gender_place"))
    return ranked_df.withColumn("gender_place", gender_place).drop("score")


def find_time_outliers(
    results_df: DataFrame, mad_threshold: float = 5, min_finishes: int = 10
) -> DataFrame:
    """Return finish times more than `mad_threshold` median absolute deviations (MAD) from their race's median.

    Races with fewer than `min_finishes` times, or a MAD of zero, are skipped because outliers cannot be
    detected reliably.
    """
    finishes_df = finishes(results_df, *_RACE_RESULT_KEY)
    median_diff = F.col("finish_seconds") - F.col("median_seconds")

    def add_mad_stats(df: DataFrame, stats: WindowStats) -> DataFrame:
        df = stats.with_median(df, RACE_KEY, "finish_seconds", "median_seconds")
        df = stats.with_size(df, RACE_KEY, "times")
        return stats.with_median(
            df.withColumn("deviation", F.abs(median_diff)),
            RACE_KEY,
            "deviation",
            "mad_seconds",
        )

    mad = F.col("mad_seconds")
    return (
        compute_group_stats(finishes_df, RACE_KEY, add_mad_stats)
        .where(
            (F.col("times") >= min_finishes)
            & (mad > 0)
            & (F.col("deviation") > mad_threshold * mad)
        )
        .withColumn("direction", F.when(median_diff < 0, "fast").otherwise("slow"))
        .select(*RESULT_KEY, "finish_seconds", "median_seconds", mad, "direction")
    )


def compute_record_progression(results_df: DataFrame) -> DataFrame:
    """Return each year a record was set per course and gender, with the record holder and the previous record."""
    group_keys = [*COURSE_KEY, "athlete_gender"]
    finishes_df = (
        finishes(results_df, *group_keys, "year_of_event", "athlete_id")
        .where("event_name != ''")
        .dropna(subset=group_keys)
    )
    yearly_best_df = keep_first(
        finishes_df.select(
            *group_keys, "year_of_event", "finish_seconds", "athlete_id"
        ),
        [*group_keys, "year_of_event"],
        [F.asc("finish_seconds"), F.asc_nulls_last("athlete_id")],
    )
    prior_years_window = (
        Window.partitionBy(*group_keys)
        .orderBy("year_of_event")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_df = yearly_best_df.withColumn(
        "previous_record_seconds", F.min("finish_seconds").over(prior_years_window)
    )
    return with_previous_df.where(
        "previous_record_seconds IS NULL OR finish_seconds < previous_record_seconds"
    )


def estimate_percentiles(results_df: DataFrame) -> DataFrame:
    """Compute approximate finish time percentiles per distance and gender, using mergeable sketches."""
    estimates = F.percentile_approx(
        "finish_seconds",
        [percent / 100 for percent in PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return (
        finishes(results_df, "event_distance_km", "athlete_gender")
        .where(F.col("event_distance_km").isNotNull())
        .groupBy("event_distance_km", "athlete_gender")
        .agg(
            F.count("*").alias("finishes"),
            *(
                estimates[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )
