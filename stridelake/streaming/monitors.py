"""Stateful streaming queries over bronze, for metrics that are needed before the warehouse is refreshed.

State is kept in Spark's state store, so the cost of a micro-batch does not grow with the history.
No query uses a watermark: results from any year are accepted, however late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators import cleaning
from stridelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from stridelake.operators.dashboard import with_host_name
from stridelake.operators.lineage import load_quality
from stridelake.schema import RESULT_KEY
from stridelake.sources.store import Store
from stridelake.streaming.runner import run_available_batches, state_on_disk

_HOST_YEAR_KEY = ("host_country_code", "year_of_event")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with the minimum of each value column. Requires update mode.

    Streaming ``dropDuplicates`` would send every duplicate of a key to one task. An aggregation combines
    duplicates before the shuffle, and a key is new if and only if its first and latest batch are the same.
    """
    key_stats = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("latest_batch"),
            *(F.min(name).alias(name) for name in value_columns),
        )
    )
    return key_stats.where("first_batch = latest_batch").select(*keys, *value_columns)


def track_distinct_results(
    store: Store, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Append previously unseen valid result keys to ``distinct_results`` and return the table."""
    table = store.appended("distinct_results")
    new_keys = deduplicate_stream(
        cleaning.filter_valid_results(bronze, rules),
        cleaning.DEDUP_KEY,
        ["source_file"],
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            _advance_state(batch)
        table.append(batch, label)

    with state_on_disk(store.spark):
        results = cleaning.with_result_key(new_keys).select(*RESULT_KEY, "source_file")
        run_available_batches(results, "bronze", table, write_batch, "update")
    return table.read()


def track_host_finishers(
    store: Store,
    bronze: DataFrame,
    countries: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add previously unseen results to the counts in ``host_finishers`` and return the table."""
    table = store.snapshot("host_finishers")
    results_with_years = cleaning.with_years(
        cleaning.filter_valid_results(bronze, rules)
    )
    results = cleaning.with_event_name(
        cleaning.since_year(results_with_years, rules.earliest_year)
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        if table.label() == label:
            _advance_state(batch)
            table.register()
            return
        counts = batch.withColumn("results", F.lit(1))
        if table.exists():
            counts = counts.unionByName(table.read().drop("host_name"))
        totals = counts.groupBy(*_HOST_YEAR_KEY).agg(F.sum("results").alias("results"))
        table.replace(
            with_host_name(totals, countries).select(
                *_HOST_YEAR_KEY, "host_name", "results"
            ),
            label,
        )

    with state_on_disk(store.spark):
        new_results = deduplicate_stream(
            results, [*cleaning.DEDUP_KEY, *_HOST_YEAR_KEY]
        ).select(*_HOST_YEAR_KEY)
        run_available_batches(new_results, "bronze", table, write_batch, "update")
    return table.read()


def track_load_quality(
    store: Store, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Update the daily counts in ``load_quality`` and return the table."""
    table = store.snapshot("load_quality")
    run_available_batches(
        load_quality(bronze, rules), "bronze", table, table.replace, "complete"
    )
    return table.read()


def _advance_state(batch: DataFrame) -> None:
    # A replayed batch must be evaluated even if its output is already written, or Spark cannot commit its state.
    batch.write.format("noop").mode("append").save()
