"""Dashboard metrics for a host country, and comparisons between hosts.

``host_results`` has one row per result, joined to its event and athlete, as returned by `marts.Star.results`.
The country lookup is not joined, because a duplicate country code would double-count results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.athletes import age_at_event, age_band
from stridelake.functions.sketches import distinct_sketch
from stridelake.operators.joins import join_lookup
from stridelake.operators.model import with_day_attributes
from stridelake.schema import DEFAULT_HOST


def events_per_year(events: DataFrame, num_years: int) -> DataFrame:
    """Count distinct event names for each of the latest `num_years` years."""
    counts = events.groupBy("year_of_event").agg(
        F.count_distinct("event_name").alias("event_names")
    )
    return counts.orderBy(F.desc("year_of_event")).limit(num_years)


def new_events_since(events: DataFrame, year: int) -> DataFrame:
    """Return the sorted names of events first held in or after `year`."""
    first_years = events.groupBy("event_name").agg(
        F.min("year_of_event").alias("first_year")
    )
    return (
        first_years.where(F.col("first_year") >= year)
        .select("event_name")
        .orderBy("event_name")
    )


def yearly_overview(host_results: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Return yearly event, result and athlete counts, mean age, and shares of women and visitors, ignoring nulls."""
    return host_results.groupBy("year_of_event").agg(
        F.count_distinct("event_name").alias("event_names"),
        F.count("*").alias("results"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.avg((F.col("athlete_gender") == "W").cast("int")).alias("women_share"),
        F.avg((F.col("athlete_country_code") != host).cast("int")).alias(
            "visitor_share"
        ),
        F.avg(age_at_event()).alias("avg_age"),
    )


def top_events(host_results: DataFrame, limit: int) -> DataFrame:
    """Return the events with the most results across all editions, ranked from 1. Ties are broken by ascending name."""
    totals = host_results.groupBy("event_name").agg(
        F.count("*").alias("results"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.count_distinct("year_of_event").alias("editions"),
        F.min("year_of_event").alias("first_year"),
        F.max("year_of_event").alias("last_year"),
    )
    order = [F.desc("results"), F.asc_nulls_last("event_name")]
    # The unpartitioned window is safe because it runs after the limit.
    rank = F.row_number().over(Window.orderBy(*order))
    return totals.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def age_gender_mix(host_results: DataFrame) -> DataFrame:
    """Count results by gender for each race unit and age band, with subtotals labelled ``all``."""
    gender = F.col("athlete_gender")
    men = F.count_if(gender == "M")
    women = F.count_if(gender == "W")
    results = F.count("*")
    return (
        host_results.withColumn("age_band", age_band(age_at_event()))
        .cube("event_unit_type", "age_band")
        .agg(
            men.alias("men"),
            women.alias("women"),
            (results - men - women).alias("other_gender"),
            results.alias("results"),
        )
        .fillna("all", ["event_unit_type", "age_band"])
    )


def travel_flows(silver: DataFrame) -> DataFrame:
    """Count results and athletes per host and home country, with each pair's share of the host's results."""
    flows = silver.groupBy("host_country_code", "athlete_country_code").agg(
        F.count("*").alias("results"), F.count_distinct("athlete_id").alias("athletes")
    )
    return _with_host_share(flows, "results")


def seasonality(events_calendar: DataFrame) -> DataFrame:
    """Count events by host, start month and start weekday, with their share of the host's dated events."""
    dated_events = events_calendar.where(F.col("month").isNotNull())
    event_counts = dated_events.groupBy(
        "host_country_code", "month", "weekday_name"
    ).agg(F.count("*").alias("events"))
    return _with_host_share(event_counts, "events")


def race_days(silver: DataFrame) -> DataFrame:
    """Return date attributes and event and result counts for every race start date, including implausible ones."""
    by_date = silver.where("event_start_date IS NOT NULL").groupBy(
        F.col("event_start_date").alias("date")
    )
    return with_day_attributes(
        by_date.agg(
            F.count_distinct("event_id").alias("events"), F.count("*").alias("results")
        )
    )


def estimate_athletes(silver: DataFrame) -> DataFrame:
    """Count results and approximate distinct athletes per host and year, per host, and overall, labelled by ``grain``.

    Each row is added to one HLL sketch. Coarser grains merge the sketches instead of rescanning the results.
    """
    sketches = (
        silver.where(F.col("athlete_id").isNotNull())
        .groupBy("host_country_code", "year_of_event")
        .agg(
            F.count("*").alias("results"),
            distinct_sketch(F.col("athlete_id")).alias("athletes"),
        )
    )
    grain = F.when(F.grouping("host_country_code") == 1, "all").when(
        F.grouping("year_of_event") == 1, "host"
    )
    merged = sketches.rollup("host_country_code", "year_of_event").agg(
        grain.otherwise("host_year").alias("grain"),
        F.sum("results").alias("results"),
        F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("athletes_estimate"),
    )
    return merged.select(
        "grain", "host_country_code", "year_of_event", "results", "athletes_estimate"
    )


def with_host_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``host_name``, using the minimum name per country code so that the join cannot duplicate rows."""
    host_names = (
        countries.groupBy("country_code")
        .agg(F.min("country_name"))
        .toDF("host_country_code", "host_name")
    )
    return join_lookup(df, host_names, ["host_country_code"])


def _with_host_share(totals: DataFrame, measure: str) -> DataFrame:
    # The window runs over aggregated rows, a few hundred per host, rather than individual results.
    host_total = F.sum(measure).over(Window.partitionBy("host_country_code"))
    return totals.withColumn("host_share", F.col(measure) / host_total)
