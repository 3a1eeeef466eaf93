"""Dashboard metrics for a single host country, and comparisons across host countries."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import dashboard
from stridelake.operators.marts import build_events_calendar, is_hosted_in
from stridelake.operators.model import calendar
from stridelake.plans.views import events_view, silver_view, get_stored_layers
from stridelake.schema import DEFAULT_HOST
from stridelake.sources.store import Store


def host_events_per_year(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
    years: int = 10,
) -> DataFrame:
    """Count the host country's events in each of its most recent years."""
    return dashboard.events_per_year(
        events_view(spark, data_dir, store).where(is_hosted_in(host)), years
    )


def new_events_since(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
    year: int = 2024,
) -> DataFrame:
    """List the host country's events that were first held in or after the given year."""
    return dashboard.new_events_since(
        events_view(spark, data_dir, store).where(is_hosted_in(host)), year
    )


def host_yearly_overview(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Summarise the host country by year: event, result and athlete counts, female and foreign shares, and mean age."""
    return dashboard.yearly_overview(
        get_stored_layers(spark, data_dir, store).host_results(host), host
    )


def host_top_events(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
    how_many: int = 10,
) -> DataFrame:
    """Rank the host country's largest events across all editions."""
    return dashboard.top_events(
        get_stored_layers(spark, data_dir, store).host_results(host), how_many
    )


def host_age_gender_mix(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Aggregate the host country's results by unit type, age band and gender, with subtotals."""
    return dashboard.age_gender_mix(
        get_stored_layers(spark, data_dir, store).host_results(host)
    )


def country_travel_flows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Break down each host country's finishers by athlete country."""
    return dashboard.travel_flows(silver_view(spark, data_dir, store))


def calendar_seasonality(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Break down each host country's events by start month and weekday."""
    return dashboard.seasonality(
        build_events_calendar(events_view(spark, data_dir, store), calendar(spark))
    )


def race_days(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count events and results per start date, with all attributes of the date dimension."""
    return dashboard.race_days(silver_view(spark, data_dir, store))


def approx_athletes_per_host(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compute approximate distinct athlete counts per host country and year, per host country, and overall."""
    return dashboard.estimate_athletes(silver_view(spark, data_dir, store))
