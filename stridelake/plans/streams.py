"""Streaming jobs over ``race_results``. Rerunning a job with the same store processes only new data."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources import inputs
from stridelake.sources.store import Store
from stridelake.streaming import monitors
from stridelake.streaming.silver import stream_fact, stream_silver


def stream_silver_results(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally update the silver table and return it."""
    store = store or Store.fresh(spark)
    stream_silver(store, _read_bronze_stream(spark, data_dir))
    return store.bucketed("silver_results").read()


def fct_results(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally update silver, stream it into the fact table, and return the fact table."""
    store = store or Store.fresh(spark)
    stream_silver(store, _read_bronze_stream(spark, data_dir))
    stream_fact(store)
    return store.bucketed("fct_results").read()


def stream_dedup(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate valid result keys across the stream, no matter how late the duplicates arrive."""
    return monitors.track_distinct_results(
        store or Store.fresh(spark), _read_bronze_stream(spark, data_dir)
    )


def stream_load_quality(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain daily counts of ingested rows, invalid performances, rejected countries and backfilled results."""
    return monitors.track_load_quality(
        store or Store.fresh(spark), _read_bronze_stream(spark, data_dir)
    )


def stream_host_finishers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain running counts of distinct results per host country and year."""
    countries_df = inputs.country_codes(spark, data_dir)
    return monitors.track_host_finishers(
        store or Store.fresh(spark), _read_bronze_stream(spark, data_dir), countries_df
    )


def _read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_parquet_stream(
        spark, inputs.table_path(data_dir, "race_results")
    )
