"""Deterministic, skew-tolerant deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.joins import split_hot_groups

_ROW_NUMBER = "__place"
_SALT = "__slice"


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal.

    Spark also applies the one-row-per-key limit before the shuffle, so each input partition
    shuffles at most one row per key.
    """
    return (
        rows.withColumn(_ROW_NUMBER, _row_number(keys, order))
        .where(F.col(_ROW_NUMBER) == 1)
        .drop(_ROW_NUMBER)
    )


def aggregate_first_and_count(
    rows: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return each key's row count as ``copies`` and the `order_columns` of its first row (nulls last) as ``first``.

    Uses a single aggregation, so duplicates are combined map-side before the shuffle.
    """
    fields = []
    for i, name in enumerate(order_columns):
        fields += [F.isnull(name).alias(f"is_null_{i}"), name]
    sort_key = F.struct(*fields)
    return rows.groupBy(*keys).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )


def flag_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], flag_column: str
) -> DataFrame:
    """Add a boolean column marking the row per key that `keep_first` would return, without dropping any rows.

    Hot keys are ranked in two stages so that no task receives all their rows. Rows are first salted by input
    partition and ranked per salt. Only the first row of each salt then moves to a shared salt for the final ranking.
    """
    non_hot_rows, hot_rows = split_hot_groups(rows, keys)
    flagged = non_hot_rows.withColumn(flag_column, _row_number(keys, order) == 1)
    if hot_rows is None:
        return flagged
    is_first_in_salt = _row_number([*keys, _SALT], order) == 1
    final_salt = -1
    return flagged.unionByName(
        hot_rows.withColumn(_SALT, F.spark_partition_id())
        .withColumn(_SALT, F.when(is_first_in_salt, final_salt).otherwise(F.col(_SALT)))
        .withColumn(flag_column, is_first_in_salt & (F.col(_SALT) == final_salt))
        .drop(_SALT)
    )


def _row_number(keys: Sequence[str], order: Sequence[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
