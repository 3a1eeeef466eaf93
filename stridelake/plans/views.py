"""Input views for read-only jobs.

With a store, the views read its incremental warehouse and ignore the data directory. Without one, they are
derived from the raw results in the data directory, and materialised only if a job reads them more than once.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.cleaning import clean_results
from stridelake.operators.measures import with_finish_time
from stridelake.operators.model import build_event_dimension, build_fact_rows
from stridelake.sources.inputs import country_codes, race_results
from stridelake.sources.store import Store
from stridelake.warehouse.corrections import exclude_retracted
from stridelake.warehouse.layers import Layers, StoredLayers
from stridelake.warehouse.rebuild import RebuiltLayers


def get_stored_layers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> Layers:
    """Return all layers as materialised tables."""
    if store:
        return StoredLayers(store)
    return RebuiltLayers(
        race_results(spark, data_dir),
        read_countries=lambda: country_codes(spark, data_dir),
    )


def raw_view(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the raw results, excluding rows from retracted files."""
    return (
        exclude_retracted(store, StoredLayers(store).raw)
        if store
        else race_results(spark, data_dir)
    )


def silver_view(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the silver results. Columns that a job does not read are pruned and never parsed."""
    return (
        StoredLayers(store).silver
        if store
        else clean_results(race_results(spark, data_dir))
    )


def timed_view(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the silver results with finish time and speed."""
    return with_finish_time(silver_view(spark, data_dir, store))


def fact_view(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the fact table."""
    return (
        StoredLayers(store).fact
        if store
        else build_fact_rows(silver_view(spark, data_dir))
    )


def events_view(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the event dimension."""
    return (
        StoredLayers(store).events
        if store
        else build_event_dimension(race_results(spark, data_dir))
    )


def countries_view(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the country lookup table."""
    return StoredLayers(store).countries if store else country_codes(spark, data_dir)
