"""Incremental loads of the silver table and the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators import cleaning
from stridelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from stridelake.operators.dedup import keep_first
from stridelake.operators.gathering import TASK_ID, apply_by_group
from stridelake.operators.joins import bloom_prefilter, prune_lookup
from stridelake.operators.model import select_fact_inputs, build_fact_rows
from stridelake.operators.reshape import union_all
from stridelake.schema import BUCKET, RESULT_KEY
from stridelake.session import run_concurrently
from stridelake.sources.buckets import collect_bucket_ids
from stridelake.sources.store import Store
from stridelake.sources.workspace import materialize
from stridelake.streaming.runner import run_available_batches
from stridelake.warehouse.corrections import clean_and_bucket_results, exclude_retracted

_IS_NEW_COLUMN = "__is_new"


def stream_silver(
    store: Store, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Clean the bronze rows that have arrived since the last run and append them to silver."""
    run_available_batches(
        bronze,
        "bronze",
        store.bucketed("silver_results"),
        partial(append_silver, store, rules=rules),
    )


def stream_fact(store: Store) -> None:
    """Append new silver rows to the fact table, then propagate any corrections made to silver."""
    silver = store.bucketed("silver_results")
    fact = store.bucketed("fct_results")
    bucket_expr = store.bucketing.of_event()

    def build_bucketed_facts(results: DataFrame) -> DataFrame:
        # Sort before generating the IDs: sorting at write time would spill them, and they dominate row size and do not compress.
        return build_fact_rows(
            results.withColumn(BUCKET, bucket_expr).sortWithinPartitions(BUCKET),
            F.col(BUCKET),
        )

    run_available_batches(
        select_fact_inputs(silver.stream()),
        "silver",
        fact,
        lambda batch, label: fact.append(build_bucketed_facts(batch), label),
    )
    for correction in silver.replacements():
        if not fact.has(label := f"correction.{correction.number}"):
            buckets = silver.buckets_of(correction)
            fact.replace(build_bucketed_facts(silver.read(buckets)), label, buckets)


def append_silver(
    store: Store, raw: DataFrame, label: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Clean `raw`, deduplicate it against earlier batches, and append it to silver. Idempotent per label.

    Duplicates can arrive arbitrarily late, so keys can never expire. They are looked up in silver itself
    and the small ``refused_keys`` table, which avoids a second copy of every key in a state store.
    Deduplicating with a batch plan also selects the same record as a full rebuild.
    """
    silver = store.bucketed("silver_results")
    rejected_table = store.bucketed("refused_keys")
    raw = exclude_retracted(store, raw)
    if any(commit.label != label for commit in silver.loads()):
        cleaned = materialize(cleaning.clean_results(raw, rules))
        seen_keys = prune_lookup(cleaned, read_seen_keys(store, raw, label), "event_id")
        results = filter_new_results(
            cleaned, bloom_prefilter(cleaned, seen_keys, RESULT_KEY)
        )
    else:
        results = clean_and_bucket_results(store, raw, rules)
    rejected_keys = cleaning.refused_keys(
        raw, rules, store.bucketing.of_event(cleaning.event_name_and_year())
    )
    run_concurrently(
        store.spark,
        lambda: silver.append(results, label),
        lambda: rejected_table.append(rejected_keys, label),
    )


def filter_new_results(results: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Return the cleaned results whose key is not in `seen_keys`, using null-safe equality.

    An anti join would shuffle the history by the full key. Grouping it by event makes the shuffle much smaller.
    """
    combined = union_all(
        [
            results.withColumn(_IS_NEW_COLUMN, F.lit(True)),
            seen_keys.withColumn(_IS_NEW_COLUMN, F.lit(False)),
        ]
    )
    deduplicate = partial(
        keep_first, keys=[*RESULT_KEY, TASK_ID], order=[F.asc(_IS_NEW_COLUMN)]
    )
    return (
        apply_by_group(
            combined, "event_id", deduplicate, folded=True, cut_by=RESULT_KEY
        )
        .where(_IS_NEW_COLUMN)
        .drop(_IS_NEW_COLUMN)
    )


def read_seen_keys(store: Store, raw: DataFrame, label: str) -> DataFrame:
    """Read the keys accepted or rejected by commits other than `label`, pruned to the buckets present in `raw`."""
    affected_buckets = collect_bucket_ids(
        raw, store.bucketing.of_event(cleaning.event_name_and_year())
    )
    history_tables = (
        store.bucketed(name) for name in ("silver_results", "refused_keys")
    )
    return union_all(
        table.read(affected_buckets, lambda commit: commit.label != label).select(
            *RESULT_KEY
        )
        for table in history_tables
    )
