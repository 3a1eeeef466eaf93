"""Corrections to historical data: file retractions and changes to the cleaning rules.

A correction is first logged, then applied by reprocessing the affected buckets from bronze,
which is never modified. If a correction is interrupted, the next refresh completes it.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators import cleaning
from stridelake.operators.cleaning import CleaningRules
from stridelake.operators.joins import join_lookup
from stridelake.schema import BUCKET
from stridelake.sources.buckets import collect_bucket_ids
from stridelake.sources.store import Store


def record_retraction(store: Store, source_file: str) -> None:
    """Log a retraction that excludes all past and future rows with this source file name."""
    correction_log = store.appended("corrections")
    if (
        not correction_log.exists()
        or correction_log.read().where(F.col("retracted_file") == source_file).isEmpty()
    ):
        _append_correction(store, retracted_file=source_file)


def record_rules(store: Store, rules: CleaningRules) -> None:
    """Log the cleaning rules to apply to all historical and future data, if they have changed."""
    if not rules_equal(get_recorded_rules(store), rules):
        _append_correction(store, rules=_serialize_rules(rules))


def get_recorded_rules(store: Store) -> CleaningRules | None:
    """Return the latest cleaning rules in the correction log, or None if there are none."""
    correction_log = store.appended("corrections")
    rules_json = (
        correction_log.exists()
        and correction_log.read()
        .where("rules IS NOT NULL")
        .agg(F.max_by("rules", "number"))
        .first()[0]
    )
    return CleaningRules(**json.loads(rules_json)) if rules_json else None


def rules_equal(left: CleaningRules | None, right: CleaningRules) -> bool:
    """Return whether two rule sets are equal, ignoring sequence types such as list versus tuple."""
    return left is not None and _serialize_rules(left) == _serialize_rules(right)


def exclude_retracted(store: Store, raw: DataFrame) -> DataFrame:
    """Filter out raw rows that come from retracted files."""
    correction_log = store.appended("corrections")
    if not correction_log.exists():
        return raw
    retracted_files = (
        correction_log.read()
        .where("retracted_file IS NOT NULL")
        .selectExpr("retracted_file AS source_file")
    )
    return join_lookup(
        raw, retracted_files, ["source_file"], "left_anti", nulls_equal=True
    )


def clean_and_bucket_results(
    store: Store, raw: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return silver rows with a bucket column, partitioned during cleaning so the write needs no extra shuffle."""
    bucket_fn = store.bucketing.of_event
    return cleaning.clean_results(raw, rules, bucket_fn).withColumn(BUCKET, bucket_fn())


def apply_corrections(store: Store, rules: CleaningRules) -> None:
    """Apply pending corrections to silver. Silver must already be up to date with bronze."""
    correction_log = store.appended("corrections")
    silver = store.bucketed("silver_results")
    rejected_table = store.bucketed("refused_keys")
    bucket_expr = store.bucketing.of_event(cleaning.event_name_and_year())
    for commit in correction_log.loads():
        if silver.has(commit.label):
            continue
        bronze = store.appended("raw_results").read()
        retracted_file = correction_log.read(commit.__eq__).first().retracted_file
        if retracted_file is None:
            buckets = store.bucketing.all()
        else:
            buckets = collect_bucket_ids(
                bronze.where(F.col("source_file") == retracted_file), bucket_expr
            )
        raw = exclude_retracted(store, bronze).where(bucket_expr.isin(*buckets))
        # Write silver last so that its commit label marks the whole correction as complete.
        rejected_table.replace(
            cleaning.refused_keys(raw, rules, bucket_expr), commit.label, buckets
        )
        silver.replace(
            clean_and_bucket_results(store, raw, rules), commit.label, buckets
        )


def _append_correction(
    store: Store, retracted_file: str | None = None, rules: str | None = None
) -> None:
    correction_log = store.appended("corrections")
    number = correction_log.last_number() + 1
    entry = store.spark.range(1, numPartitions=1).select(
        F.lit(number).alias("number"),
        F.current_timestamp().alias("recorded_at"),
        F.lit(retracted_file).cast("string").alias("retracted_file"),
        F.lit(rules).cast("string").alias("rules"),
    )
    correction_log.append(entry, f"correction.{number}")


def _serialize_rules(rules: CleaningRules) -> str:
    return json.dumps(asdict(rules), sort_keys=True)
