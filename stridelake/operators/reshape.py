"""Union, pivot and projection helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(
    tables: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union all tables, prepending a `label_column` that identifies each row's source table."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in tables.items()
    )


def pivot_totals_by_table(
    tables: Mapping[str, DataFrame], keys: Sequence[str], measure: str
) -> DataFrame:
    """Return one row per key, with each table's sum of `measure` in a column named after the table (0 if missing).

    This acts as a null-safe full outer join, but needs only one shuffle for any number of tables.
    """
    renamed = (
        df.select(*keys, F.col(measure).alias(name)) for name, df in tables.items()
    )
    return (
        union_all(renamed)
        .groupBy(*keys)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in tables))
    )


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` while blocking predicate pushdown, for expensive columns that are about to be filtered on.

    Spark pushes a filter below a projection by inlining the column's expression, so the text would be
    parsed again for each reference. Passing the row through a generator keeps the filter above the projection.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
