"""Exact ranks and medians within groups of any size.

A window function is the cheapest way to rank a group, but it sends the whole group to one task.
`compute_group_stats` uses windows for normal-sized groups and distributed value counts for hot keys.
Both strategies give identical results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.joins import join_lookup, join_null_safe, split_hot_groups
from stridelake.sources.workspace import materialize


class WindowStats:
    """Window-based statistics for groups that fit in one task. All statistics share a single shuffle."""

    def with_size(
        self, df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the number of rows in the group."""
        return df.withColumn(output_col, F.count("*").over(Window.partitionBy(*keys)))

    def with_rank(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add the row's rank: 1 plus the number of rows in the group with a smaller value."""
        return df.withColumn(
            output_col,
            F.rank().over(Window.partitionBy(*keys).orderBy(value_col)).cast("bigint"),
        )

    def with_median(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add the group's median, which for an even count is the mean of the two middle values."""
        return df.withColumn(
            output_col, F.percentile(value_col, 0.5).over(Window.partitionBy(*keys))
        )


class HistogramStats(WindowStats):
    """The same statistics, computed from value counts and joined back to the rows.

    Values must be multiples of 0.5. Cumulative counts are computed within fixed-width bands of values and then
    across bands, so for values up to a billion no window partition holds more than about 65,000 rows.
    """

    BAND_WIDTH = 2**15

    def with_size(
        self, df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        return self._attach(
            df, df.groupBy(*keys).agg(F.count("*").alias(output_col)), keys
        )

    def with_rank(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        ranks = self._positions(df, keys, value_col).select(
            *keys, value_col, (F.col("below") + 1).alias(output_col)
        )
        return self._attach(df, ranks, [*keys, value_col])

    def with_median(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        middle_values = self._positions(df, keys, value_col).where(
            "total BETWEEN 2 * below AND 2 * (below + ties)"
        )
        return self._attach(
            df,
            middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col)),
            keys,
        )

    def _positions(
        self, df: DataFrame, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        """Count, per group and value, the equal rows (``ties``), smaller rows (``below``) and all rows (``total``)."""
        counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
        counts = counts.withColumn("band", F.floor(F.col(value_col) / self.BAND_WIDTH))
        group_window = Window.partitionBy(*keys)
        band_window = Window.partitionBy(*keys, "band")
        bands = counts.groupBy(*keys, "band").agg(F.sum("ties").alias("size"))
        bands = bands.withColumns(
            {
                "below_band": F.sum("size").over(group_window.orderBy("band"))
                - F.col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
        cumulative = counts.withColumn(
            "below_in_band",
            F.sum("ties").over(band_window.orderBy(value_col)) - F.col("ties"),
        )
        joined = join_null_safe(cumulative, bands, [*keys, "band"], "inner")
        return joined.withColumn("below", F.col("below_band") + F.col("below_in_band"))

    def _attach(
        self, df: DataFrame, statistics: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return join_lookup(df, materialize(statistics), keys, nulls_equal=True)


def compute_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, WindowStats], DataFrame],
) -> DataFrame:
    """Apply `compute` to all groups, using `WindowStats` for normal-sized groups and `HistogramStats` for hot keys."""
    normal_rows, hot_rows = split_hot_groups(materialize(df), keys)
    normal_stats = compute(normal_rows, WindowStats())
    return (
        normal_stats
        if hot_rows is None
        else normal_stats.unionByName(compute(hot_rows, HistogramStats()))
    )
