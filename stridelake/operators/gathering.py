"""Repartition rows so that each group, such as an event, is co-located.

Rows in a group repeat its name, dates and key. When the rows are adjacent, these values compress very well, both in
the shuffle and in the files written from it. Partitioning by a finer key scatters them, and compression worsens as
the number of tasks grows, so data size grows faster than row count.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.folding import shuffle_packed
from stridelake.operators.joins import estimate_size_bytes, get_hot_key_threshold

# The task that a row's group is assigned to. Including this in a transform's keys avoids a second shuffle.
TASK_ID = "__task"

# Sorting this many result rows takes about 150 MB, which avoids spilling.
_MAX_ROWS_PER_TASK = 400_000

# Chunks of a hot group are small relative to a task, so that hash partitioning balances the tasks.
_CHUNK_ROWS = 5_000

# Approximate size of a result row in Parquet.
_STORED_ROW_BYTES = 16

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group(
    df: DataFrame,
    group_column: str,
    transform: Transform,
    fallback_transform: Transform | None = None,
    bucket: Column | None = None,
    folded: bool = False,
    cut_by: Sequence[str] = (),
) -> DataFrame:
    """Co-locate each group, then apply a transform that aggregates or ranks by `TASK_ID`, `group_column` and other keys.

    Hot groups, which are too large for one task, take a fallback path where the transform shuffles by its full key.
    There are few of them, so they still compress well. Tables too small to be worth counting take the same path.
    If `transform` needs bounded group sizes, pass a `fallback_transform` for those rows.
    If `bucket`, an integer derived from the group, is given, the output is partitioned for writing by bucket.
    If the transform reads all string columns, set `folded` to pack them for the shuffle; see `shuffle_packed`.
    The fallback sorts whole input splits, which spills. Pass some of the transform's other keys as `cut_by` to split
    hot groups into chunks that are co-located like groups; only chunks that are still too large then fall back.
    `df` is scanned once to count groups, once to count chunks if there are any, and once per path.
    """

    def apply_fallback(subset: DataFrame) -> DataFrame:
        return (fallback_transform or transform)(
            subset.withColumn(TASK_ID, F.lit(0))
        ).drop(TASK_ID)

    if estimate_size_bytes(df) <= get_hot_key_threshold(df) * _STORED_ROW_BYTES:
        # Hot groups touch few buckets, but here every task would write a file to every bucket without a rebalance.
        result = apply_fallback(df)
        return (
            result
            if bucket is None
            else result.withColumn(TASK_ID, bucket)
            .hint("rebalance", TASK_ID)
            .drop(TASK_ID)
        )
    bucket_id = F.lit(0) if bucket is None else bucket
    key_hash = f"xxhash64(`{group_column}`)"
    bucket_sizes, hot_groups = _count_group_rows(df, key_hash, bucket_id)
    if (
        cut_by
        and (num_chunks := ceil(max(hot_groups.values(), default=0) / _CHUNK_ROWS)) > 1
    ):
        is_large = _build_in_predicate(key_hash, hot_groups)
        chunk_keys = ", ".join(f"`{name}`" for name in cut_by)
        key_hash = f"xxhash64(`{group_column}`, if({is_large}, pmod(xxhash64({chunk_keys}), {num_chunks}), NULL))"
        chunked_sizes, hot_groups = _count_group_rows(
            df.where(is_large), key_hash, bucket_id
        )
        bucket_sizes += chunked_sizes
    if not bucket_sizes:
        return apply_fallback(df)
    is_hot = F.expr(_build_in_predicate(key_hash, hot_groups))
    colocated = transform(
        _repartition_groups(
            df.where(~is_hot), key_hash, bucket_id, bucket_sizes, folded
        )
    ).drop(TASK_ID)
    return (
        colocated.unionByName(apply_fallback(df.where(is_hot)))
        if hot_groups
        else colocated
    )


def _count_group_rows(
    df: DataFrame, key_hash: str, bucket_id: Column
) -> tuple[Counter[int], dict[int, int]]:
    """Return row counts per bucket, excluding hot groups, and row counts per hot group, keyed by hash."""
    counts = df.groupBy(
        bucket_id.alias("section"), F.expr(key_hash).alias("hash")
    ).count()
    fits_task = F.col("count") <= get_hot_key_threshold(df)
    agg_exprs = F.sum(F.when(fits_task, F.col("count"))), F.collect_list(
        F.when(~fits_task, F.struct("hash", "count"))
    )
    bucket_stats = counts.groupBy("section").agg(*agg_exprs).collect()
    bucket_sizes = Counter({index: size for index, size, _ in bucket_stats if size})
    return bucket_sizes, dict(
        group for *_, hot_groups in bucket_stats for group in hot_groups
    )


def _build_in_predicate(key_hash: str, groups: Mapping[int, int]) -> str:
    return (
        f"{key_hash} IN ({', '.join(f'{group_hash}L' for group_hash in groups)})"
        if groups
        else "false"
    )


def _repartition_groups(
    df: DataFrame,
    key_hash: str,
    bucket_id: Column,
    bucket_sizes: Mapping[int, int],
    folded: bool,
) -> DataFrame:
    """Allocate each bucket its own tasks in proportion to its row count, and hash-partition its groups across them."""
    rows_per_task = min(
        _MAX_ROWS_PER_TASK,
        ceil(
            sum(bucket_sizes.values()) / df.sparkSession.sparkContext.defaultParallelism
        ),
    )
    task_counts = [
        ceil(bucket_sizes.get(index, 1) / rows_per_task)
        for index in range(max(bucket_sizes) + 1)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.expr(f"array({', '.join(map(str, values))})")[bucket_id]

    def repartition_by_task(with_task_id: DataFrame) -> DataFrame:
        return with_task_id.repartitionById(sum(task_counts), TASK_ID)

    task_id = lookup_by_bucket([0, *accumulate(task_counts)]) + F.pmod(
        F.hash(F.expr(key_hash)), lookup_by_bucket(task_counts)
    )
    with_task_id = df.withColumn(TASK_ID, task_id)
    return (
        shuffle_packed(with_task_id, repartition_by_task)
        if folded
        else repartition_by_task(with_task_id)
    )
