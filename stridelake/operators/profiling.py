"""Data profiling for tables before cleaning. Each profile scans the table once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from stridelake.functions import events, performance
from stridelake.functions.athletes import age_at_event
from stridelake.functions.sketches import distinct_sketch
from stridelake.functions.text import parse_number
from stridelake.operators.cleaning import with_event_unit, with_years
from stridelake.operators.reshape import pivot_totals_by_table
from stridelake.sources.workspace import materialize


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with the aggregates from `build_metrics`, computed in a single aggregation.

    An empty input still yields one row per column.
    """
    metric_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(value.alias(metric) for metric, value in build_metrics(name).items()),
        )
        for name in columns
    )
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and null count."""
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "column_no": F.lit(df.columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(f"`{name}`")),
        }

    return aggregate_per_column(df, df.columns, build_metrics)


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per string column. ``place`` is the column's index in `columns`.

    Counts are partially aggregated before the shuffle, so frequent values add almost no cost.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*(f"`{name}`" for name in columns))).alias(
            "place", "value"
        )
    )
    return unpivoted.groupBy("place", "value").count()


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row, null and distinct counts for each string column. Null counts as a distinct value."""
    frequency = F.col("count")
    is_null = F.isnull("value")

    def build_metrics(name: str) -> dict[str, Column]:
        position = columns.index(name)
        is_current_column = F.col("place") == position
        return {
            "column_no": F.lit(position + 1),
            "row_count": F.zeroifnull(F.sum(F.when(is_current_column, frequency))),
            "null_count": F.zeroifnull(
                F.sum(F.when(is_current_column & is_null, frequency))
            ),
            "distinct_count": F.count_if(is_current_column),
        }

    return aggregate_per_column(
        count_value_frequencies(df, columns), columns, build_metrics
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Shuffles only HyperLogLog sketches."""

    def build_metrics(name: str) -> dict[str, Column]:
        value = F.col(f"`{name}`")
        return {
            "value_count": F.count(value),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(value)),
        }

    return aggregate_per_column(df, columns, build_metrics)


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's count, min and max, plus summary statistics of its numeric values.

    Each distinct value is parsed once and weighted by its frequency. The standard deviation takes a second
    pass over those values, which keeps it numerically stable for large ids that lie close together.
    """
    frequencies = materialize(
        count_value_frequencies(df, columns).withColumn(
            "number", parse_number(F.col("value"))
        )
    )
    text_stats = (
        frequencies.where("value IS NOT NULL")
        .groupBy("place")
        .agg(
            F.sum("count").alias("value_count"),
            F.min("value").alias("min_text"),
            F.max("value").alias("max_text"),
        )
    )
    numeric_values = frequencies.where("number IS NOT NULL")
    # Safe to broadcast: one row per column, regardless of table size.
    means = F.broadcast(
        numeric_values.groupBy("place").agg(
            F.expr("sum(number * count) / sum(count) AS mean")
        )
    )
    numeric_stats = (
        numeric_values.join(means, "place")
        .groupBy("place")
        .agg(
            F.sum("count").alias("number_count"),
            F.max("mean").alias("mean_number"),
            F.expr(
                "sqrt(try_divide(sum(count * pow(number - mean, 2)), sum(count) - 1)) AS stddev_number"
            ),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
    column_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("place", "column_name")
    )
    summary = column_names.join(text_stats, "place", "left").join(
        numeric_stats, "place", "left"
    )
    return summary.drop("place").fillna(0, ["value_count", "number_count"])


def compare_delivery_to_history(
    history: DataFrame, delivery: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report drift per string column: null rates in `history` and `delivery`, and the count and rate of new values."""
    frequencies = {
        "before": count_value_frequencies(history, columns),
        "now": count_value_frequencies(delivery, columns),
    }
    is_new = "before = 0 AND value IS NOT NULL"
    return (
        pivot_totals_by_table(frequencies, ["place", "value"], "count")
        .groupBy(F.get(F.lit(list(columns)), "place").alias("column_name"))
        .agg(
            F.expr(
                "try_divide(sum(if(value IS NULL, before, 0)), sum(before)) AS null_share_before"
            ),
            F.expr(
                "try_divide(sum(if(value IS NULL, now, 0)), sum(now)) AS null_share_now"
            ),
            F.expr(f"count_if({is_new}) AS new_values"),
            F.expr(
                f"try_divide(sum(if({is_new}, now, 0)), sum(now)) AS new_value_share"
            ),
        )
    )


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ``row_count`` of each combination of values, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent values of a column. Ties are broken by ascending value, nulls last."""
    return (
        value_counts(df, column)
        .orderBy(F.desc("row_count"), F.asc_nulls_last(column))
        .limit(limit)
    )


def domain(df: DataFrame, column: str, nulls_last: bool = False) -> DataFrame:
    """Return the distinct values of a column in ascending order."""
    sort_order = F.asc_nulls_last(column) if nulls_last else F.asc_nulls_first(column)
    return df.select(column).distinct().orderBy(sort_order)


def preview(df: DataFrame, limit: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `limit` rows, sorted by `order_by` and then all other columns for deterministic output."""
    sort_columns = dict.fromkeys([*order_by, *df.columns])
    return df.orderBy(*(F.asc_nulls_last(f"`{name}`") for name in sort_columns)).limit(
        limit
    )


def preview_cells(df: DataFrame, limit: int) -> DataFrame:
    """Unpivot a `preview` to one row per cell, so that tables with different schemas can be shown together.

    ``value_number`` holds the values of numeric columns, and ``value_text`` holds all others.
    """

    def build_cell(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        null = F.lit(None)
        text, number = (
            (null, value) if isinstance(field.dataType, NumericType) else (value, null)
        )
        column_name = F.lit(field.name).alias("column_name")
        return F.struct(
            column_name,
            text.cast("string").alias("value_text"),
            number.cast("double").alias("value_number"),
        )

    # An unpartitioned window is safe here because it runs after the limit.
    row_no = F.row_number().over(
        Window.orderBy(*(F.asc_nulls_last(f"`{name}`") for name in df.columns))
    )
    numbered = preview(df, limit).select(
        row_no.alias("row_no"), F.array(*map(build_cell, df.schema)).alias("cells")
    )
    return numbered.select("row_no", F.inline("cells"))


def age_distribution(raw: DataFrame) -> DataFrame:
    """Count raw rows per age, youngest first. Null and implausible ages are included."""
    return value_counts(with_years(raw), age_at_event().alias("athlete_age")).orderBy(
        F.asc_nulls_first("athlete_age")
    )


def age_summary(raw: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the non-null ages in the raw rows."""
    ages = with_years(raw).select(age_at_event().alias("age"))
    return ages.agg(
        F.count("age").alias("age_count"),
        F.avg("age").alias("mean_age"),
        F.stddev_samp("age").alias("stddev_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def unit_type_counts(raw: DataFrame) -> DataFrame:
    """Count raw rows per race unit, using ``Unknown`` for labels with no recognised unit."""
    unit = events.unit_type(F.col("event_distance_length"), fallback="Unknown")
    return value_counts(raw, unit.alias("event_unit_type")).orderBy("event_unit_type")


def performance_formats(raw: DataFrame) -> DataFrame:
    """Return each performance format per race unit, with its row count and its minimum value as an example."""
    return (
        with_event_unit(raw)
        .groupBy(
            "event_unit_type",
            performance.shape(F.col("athlete_performance")).alias("shape"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("athlete_performance").alias("example"),
        )
    )
