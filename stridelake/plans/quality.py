"""Data quality jobs: validation, reconciliation between layers, and audits of suspect data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import audits, cleaning, lineage, marts, validation
from stridelake.operators.model import with_result_id
from stridelake.operators.reshape import union_with_label
from stridelake.plans.views import (
    countries_view,
    events_view,
    fact_view,
    raw_view,
    silver_view,
    get_stored_layers,
)
from stridelake.schema import DEFAULT_HOST
from stridelake.sources.inputs import late_results, race_results
from stridelake.sources.store import Store
from stridelake.warehouse.layers import StoredLayers
from stridelake.warehouse.rebuild import RebuiltLayers


def warehouse_validation_report(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Count rows, duplicate keys, nulls in key columns and host country rows in the stored layers."""
    layers = get_stored_layers(spark, data_dir, store)
    raw_table_name = "raw_results" if store else "race_results"
    return validation.build_warehouse_report(
        layers.raw, layers.silver, layers.stored_star(), host, raw_table_name
    )


def star_integrity_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Check each foreign key of the stored star schema for orphan rows and rows with multiple matches."""
    layers = get_stored_layers(spark, data_dir, store)
    return validation.build_integrity_report(
        layers.stored_star(), layers.countries, layers.calendar
    )


def duplicate_result_keys(
    spark: SparkSession, data_dir: str, store: Store | None = None, how_many: int = 10
) -> DataFrame:
    """List the most frequent duplicate result keys in the valid raw rows, silver and the fact table.

    Only the first stage, before deduplication, should have any.
    """
    layers = get_stored_layers(spark, data_dir, store)
    valid_df = cleaning.with_result_key(cleaning.filter_valid_results(layers.raw))
    stages = {
        "valid": with_result_id(valid_df),
        "silver": with_result_id(layers.silver),
        "fact": layers.fact,
    }
    duplicates_by_stage = {
        name: validation.find_duplicate_keys(df, ["result_id"], how_many)
        for name, df in stages.items()
    }
    return union_with_label(duplicates_by_stage, "stage")


def repeat_participants(
    spark: SparkSession, data_dir: str, store: Store | None = None, how_many: int = 10
) -> DataFrame:
    """Find the athletes with the most results in one event and year."""
    return validation.find_duplicate_keys(
        fact_view(spark, data_dir, store), ["event_id", "athlete_id"], how_many
    )


def reconcile_events_per_year(
    spark: SparkSession, data_dir: str, store: Store | None = None, years: int = 10
) -> DataFrame:
    """Reconcile event counts between the stored silver table and event dimension for the latest years."""
    layers = get_stored_layers(spark, data_dir, store)
    return validation.reconcile_events_per_year(layers.silver, layers.events, years)


def reconcile_host_events(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Count the host country's distinct event names in stored silver, the event dimension and the host mart."""
    layers = get_stored_layers(spark, data_dir, store)
    tables = {
        "silver_results": layers.silver,
        "dim_events": layers.events,
        "mart_host_country_races": layers.host_mart(host),
    }
    return validation.reconcile(
        tables,
        F.count_distinct("event_name").alias("event_names"),
        marts.is_hosted_in(host),
    )


def trace_late_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Trace each event in the late delivery, or a store's latest delivery, through bronze, silver and the dimension."""
    if store:
        bronze_table = store.appended("raw_results")
        layers = StoredLayers(store)
        late_df = bronze_table.read_after(bronze_table.last_number() - 1)
    else:
        layers = RebuiltLayers(_read_both_deliveries(spark, data_dir))
        late_df = late_results(spark, data_dir)
    return lineage.trace_events(
        {
            "late_rows": cleaning.with_event_name(late_df),
            "bronze_rows": cleaning.with_event_name(layers.raw),
            "silver_rows": layers.silver,
            "dimension_rows": layers.events,
        }
    )


def ignored_corrections(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the field changes in redelivered results that deduplication keeps out of silver."""
    return lineage.ignored_corrections(
        raw_view(spark, data_dir, store)
        if store
        else _read_both_deliveries(spark, data_dir)
    )


def event_editions(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List each event's editions by year, with the number of event ids per edition."""
    return validation.event_editions(events_view(spark, data_dir, store))


def mile_conversion_audit(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the events measured in miles, with their distance in miles and kilometres."""
    return validation.get_mile_conversions(events_view(spark, data_dir, store))


def cross_period_dates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse date ranges that span months or years, and report mismatches with the dates in silver."""
    return audits.audit_date_parsing(raw_view(spark, data_dir, store))


def event_key_conflicts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find event keys shared by different races, of which the dimension keeps only one."""
    return audits.find_event_conflicts(silver_view(spark, data_dir, store))


def athlete_attribute_conflicts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find athletes with conflicting birth year, gender or country values across their results."""
    return audits.find_athlete_conflicts(silver_view(spark, data_dir, store))


def reconcile_finisher_counts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each race's declared number of finishers with its result count in silver."""
    return audits.audit_finisher_counts(silver_view(spark, data_dir, store))


def unmatched_country_codes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find country codes missing from or duplicated in the lookup, which cause null names or join fan-out in marts."""
    return audits.find_unmatched_countries(
        silver_view(spark, data_dir, store), countries_view(spark, data_dir, store)
    )


def reported_speed_audit(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Check each event's reported average speeds against distance and time."""
    return audits.audit_reported_speeds(silver_view(spark, data_dir, store))


def _read_both_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.in_deliveries(
        race_results(spark, data_dir), late_results(spark, data_dir)
    )
