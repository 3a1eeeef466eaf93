"""Data quality audits for records that pass cleaning but distort the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions import dates
from stridelake.functions.text import parse_count, anchor_pattern
from stridelake.operators.measures import with_derived_speed
from stridelake.operators.profiling import value_counts
from stridelake.operators.reshape import select_without_pushdown
from stridelake.schema import RACE_KEY

SPEED_TOLERANCE_KMH = "0.05"


def audit_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Parse each distinct date string as a cross-period range and flag where silver's single-month parser ``differs``."""
    date_text = F.col("event_dates")
    cross_period = dates.cross_period_range(date_text)
    single_month = dates.single_month_range(date_text)
    parsed_df = value_counts(raw_df, date_text).withColumns(
        {"start_date": cross_period.start, "end_date": cross_period.end}
    )
    ranges_match = F.col("start_date").eqNullSafe(single_month.start) & F.col(
        "end_date"
    ).eqNullSafe(single_month.end)
    return parsed_df.select(
        date_text,
        "start_date",
        "end_date",
        (~ranges_match).alias("differs"),
        "row_count",
    )


def find_event_conflicts(silver_df: DataFrame) -> DataFrame:
    """Return events with conflicting units, courses, hosts or start dates. Null counts as a distinct value."""
    aspects = {
        "unit_types": ["event_unit_type"],
        "courses": ["event_unit_type", "event_distance_value"],
        "hosts": ["host_country_code"],
        "start_dates": ["event_start_date"],
    }
    variants_df = value_counts(
        silver_df, "event_id", "event_name", *_get_aspect_columns(aspects)
    )
    events_df = variants_df.groupBy("event_id").agg(
        F.min("event_name").alias("event_name"),
        F.sum("row_count").alias("results"),
        *(
            F.count_distinct(F.struct(*columns)).alias(aspect)
            for aspect, columns in aspects.items()
        ),
    )
    return events_df.where(F.greatest(*aspects) > 1)


def find_athlete_conflicts(silver_df: DataFrame) -> DataFrame:
    """Return athletes with conflicting birth years, genders or countries. Nulls are ignored."""
    aspects = {
        "birth_years": "athlete_year_of_birth",
        "genders": "athlete_gender",
        "countries": "athlete_country_code",
    }
    variants_df = value_counts(
        silver_df.where(F.col("athlete_id").isNotNull()),
        "athlete_id",
        *aspects.values(),
    )
    athletes_df = variants_df.groupBy("athlete_id").agg(
        F.sum("row_count").alias("results"),
        *(F.count_distinct(column).alias(aspect) for aspect, column in aspects.items()),
    )
    return athletes_df.where(F.greatest(*aspects) > 1)


def audit_finisher_counts(silver_df: DataFrame) -> DataFrame:
    """Return each race's result count, maximum declared finisher count and number of missing results."""
    races_df = silver_df.groupBy(*RACE_KEY).agg(
        F.count("*").alias("results"),
        F.max(parse_count(F.col("event_number_of_finishers"))).alias("declared"),
    )
    return races_df.withColumn("missing", F.col("declared") - F.col("results"))


def find_unmatched_countries(
    silver_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Return the athlete and host country codes that are missing from or duplicated in the lookup table."""
    codes_df = silver_df.selectExpr(
        "athlete_country_code AS athlete", "host_country_code AS host"
    )
    code_counts_df = (
        value_counts(codes_df, "athlete", "host")
        .unpivot("row_count", ["athlete", "host"], "code_role", "country_code")
        .where(F.col("country_code").isNotNull())
        .groupBy("code_role", "country_code")
        .agg(F.sum("row_count").alias("results"))
    )
    lookup_counts_df = countries_df.groupBy("country_code").agg(
        F.count("*").alias("lookup_rows")
    )
    joined_df = code_counts_df.join(lookup_counts_df, "country_code", "left").fillna(
        0, ["lookup_rows"]
    )
    return joined_df.where("lookup_rows != 1").select(
        "code_role", "country_code", "results", "lookup_rows"
    )


def audit_reported_speeds(
    silver_df: DataFrame, tolerance_kmh: str = SPEED_TOLERANCE_KMH
) -> DataFrame:
    """Per event, count reported speeds that are missing, unparseable, or within or outside tolerance of the derived speed."""
    decimal_type = "decimal(18,9)"
    speed_text = F.col("athlete_average_speed")
    reported_speed = F.when(
        speed_text.rlike(anchor_pattern(r"[0-9]{1,9}(?:\.[0-9]{1,9})?")),
        speed_text.cast(decimal_type),
    )
    compared_df = (
        select_without_pushdown(
            with_derived_speed(silver_df), "event_id", speed_text, "derived_speed"
        )
        .where(F.col("derived_speed").isNotNull())
        .withColumn(
            "agrees",
            F.abs(reported_speed - F.col("derived_speed"))
            <= F.lit(tolerance_kmh).cast(decimal_type),
        )
    )
    is_within_tolerance = F.col("agrees")
    return compared_df.groupBy("event_id").agg(
        F.count("*").alias("results"),
        F.count_if(speed_text.isNull()).alias("missing"),
        F.count_if(speed_text.isNotNull() & is_within_tolerance.isNull()).alias(
            "unreadable"
        ),
        F.count_if(is_within_tolerance).alias("agreeing"),
        F.count_if(~is_within_tolerance).alias("differing"),
    )


def _get_aspect_columns(aspects: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({column for columns in aspects.values() for column in columns})
