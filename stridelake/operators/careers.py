"""Athlete career and retention metrics across seasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize_careers(silver_df: DataFrame) -> DataFrame:
    """Aggregate results, events, active years, longest season streak, distance and host countries per athlete.

    Rows with a null ``athlete_id`` are excluded. Only distinct years are collected, so an athlete with many
    results does not cause skew.
    """
    totals_df = (
        silver_df.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("results"),
            F.count_distinct("event_id").alias("events"),
            F.sort_array(F.collect_set("year_of_event")).alias("years"),
            F.sum("event_distance_km").alias("total_km"),
            F.count_distinct(F.nullif("host_country_code", F.lit(""))).alias(
                "host_countries"
            ),
        )
    )
    return totals_df.select(
        "athlete_id",
        "results",
        "events",
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        _longest_streak(F.col("years")).alias("longest_streak"),
        F.zeroifnull("total_km").cast("decimal(20,1)").alias("total_km"),
        "host_countries",
    )


def compute_retention(silver_df: DataFrame) -> DataFrame:
    """For each edition of a named event, count its athletes, its newcomers and those who returned for the next edition.

    Avoids a self-join by using a window to find each athlete's next participation in the event. No athlete can
    return before the next edition, so only the cohort with the earliest return year can match that edition.
    """
    edition_keys = ["event_name", "year_of_event"]
    valid_df = silver_df.where(
        (F.col("event_name") != "") & F.col("athlete_id").isNotNull()
    )
    athlete_window = Window.partitionBy("event_name", "athlete_id").orderBy(
        "year_of_event"
    )
    participations_df = (
        valid_df.select(*edition_keys, "athlete_id")
        .distinct()
        .withColumn("is_first", F.lag("year_of_event").over(athlete_window).isNull())
        .withColumn("comes_back_in", F.lead("year_of_event").over(athlete_window))
    )
    cohorts_df = participations_df.groupBy(*edition_keys, "comes_back_in").agg(
        F.count("*").alias("size"), F.count_if("is_first").alias("new")
    )
    editions_df = cohorts_df.groupBy(*edition_keys).agg(
        F.sum("size").alias("athletes"),
        F.sum("new").alias("newcomers"),
        F.min("comes_back_in").alias("soonest_year"),
        F.min_by("size", "comes_back_in").alias("soonest_size"),
    )
    event_window = Window.partitionBy("event_name").orderBy("year_of_event")
    next_year = F.col("next_year")
    returned_count = F.when(
        F.col("soonest_year") == next_year, F.col("soonest_size")
    ).when(next_year.isNotNull(), 0)
    return (
        editions_df.withColumn("next_year", F.lead("year_of_event").over(event_window))
        .select(
            *edition_keys,
            "athletes",
            "newcomers",
            next_year,
            returned_count.alias("returned")
        )
        .withColumn("return_rate", F.col("returned") / F.col("athletes"))
    )


def _longest_streak(ascending_years: Column) -> Column:
    def build_state(
        year: Column, current_streak: Column, longest_streak: Column
    ) -> Column:
        return F.struct(
            year.alias("year"),
            current_streak.alias("run"),
            longest_streak.alias("longest"),
        )

    def update_state(acc: Column, year: Column) -> Column:
        current_streak = F.when(year - 1 == acc["year"], acc["run"] + 1).otherwise(1)
        return build_state(
            year, current_streak, F.greatest(acc["longest"], current_streak)
        )

    zero = F.lit(0)
    return F.aggregate(ascending_years, build_state(zero, zero, zero), update_state)[
        "longest"
    ]
