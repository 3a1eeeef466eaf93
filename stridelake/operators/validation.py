"""Data quality and reconciliation checks for the warehouse layers. Violations are reported as rows, never raised."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.text import pack_key, unpack_key
from stridelake.operators.gathering import apply_by_group
from stridelake.operators.marts import StarSchema, is_hosted_in
from stridelake.operators.reshape import (
    pivot_totals_by_table,
    union_with_label,
    union_all,
)
from stridelake.schema import DEFAULT_HOST

_HASH_KEY_SUFFIXES = (".event_id", ".result_id")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same column names, types and rows, including duplicates."""
    return (
        left_df.dtypes == right_df.dtypes
        and left_df.exceptAll(right_df).union(right_df.exceptAll(left_df)).isEmpty()
    )


def count_differences(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Diff two DataFrames, returning one row of ``left_rows``, ``right_rows``, ``only_left`` and ``only_right``.

    The comparison is null-safe and counts duplicate rows.
    """
    dfs_by_side = {"in_left": left_df, "in_right": right_df}
    combined_df = union_all(
        df.select(*left_df.columns, F.lit(1).alias(side))
        for side, df in dfs_by_side.items()
    )
    packed_df = combined_df.withColumns(
        {
            name: pack_key(F.col(name))
            for name in _get_packable_key_columns(combined_df, left_df.columns)
        }
    )

    def count_by_side(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop(*dfs_by_side).columns).agg(
            *(F.count(side).alias(side) for side in dfs_by_side)
        )

    event_column = next(
        (name for name in ("event_id", "event_name") if name in left_df.columns), None
    )
    return (
        apply_by_group(packed_df, event_column, count_by_side)
        if event_column
        else count_by_side(packed_df)
    ).selectExpr(
        "zeroifnull(sum(in_left)) AS left_rows",
        "zeroifnull(sum(in_right)) AS right_rows",
        "zeroifnull(sum(greatest(in_left - in_right, 0))) AS only_left",
        "zeroifnull(sum(greatest(in_right - in_left, 0))) AS only_right",
    )


def compute_control_totals(report_df: DataFrame) -> DataFrame:
    """Fingerprint a report as one row: its ``row_count`` and ``control_total``, the sum of all bigint columns."""
    column_sums = (
        F.zeroifnull(F.sum(name))
        for name, dtype in report_df.dtypes
        if dtype == "bigint"
    )
    return report_df.agg(
        F.count("*").alias("row_count"),
        sum(column_sums, F.lit(0).cast("bigint")).alias("control_total"),
    )


def check_table(
    table_name: str,
    df: DataFrame,
    key_column: str | None = None,
    required_columns: Sequence[str] = (),
    host: str | None = None,
) -> DataFrame:
    """Compute a table's quality metrics in one pass, as rows of ``check_name``, ``subject`` and ``observed``.

    Counts total rows, duplicates beyond the first row per `key_column` value (treating null as a value),
    nulls in each of `required_columns`, and rows for the `host` country.
    """
    checks = {("row_count", table_name): F.count("*")}
    if key_column:
        key_expr = (
            pack_key(F.col(key_column))
            if _get_packable_key_columns(df, [key_column])
            else key_column
        )
        distinct_key_count = F.count_distinct(key_expr) + F.least(
            F.count_if(F.isnull(key_column)), F.lit(1)
        )
        checks["duplicate_keys", f"{table_name}.{key_column}"] = (
            F.count("*") - distinct_key_count
        )
    for column in required_columns:
        checks["null_values", f"{table_name}.{column}"] = F.count_if(F.isnull(column))
    if host is not None:
        checks["host_rows", table_name] = F.count_if(is_hosted_in(host))
    check_structs = (
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(subject).alias("subject"),
            observed.alias("observed"),
        )
        for (check, subject), observed in checks.items()
    )
    return df.agg(F.array(*check_structs).alias("findings")).select(
        F.inline("findings")
    )


def build_warehouse_report(
    raw_df: DataFrame,
    silver_df: DataFrame,
    star: StarSchema,
    host: str = DEFAULT_HOST,
    raw_table_name: str = "raw_results",
) -> DataFrame:
    """Run `check_table` on every layer. A valid warehouse has no duplicate keys and no null hash keys."""
    required_event_columns = [
        "event_id",
        "event_name",
        "event_unit_type",
        "host_country_code",
    ]
    return union_all(
        [
            check_table(raw_table_name, raw_df),
            check_table("silver_results", silver_df, host=host),
            check_table(
                "fct_results",
                star.fact,
                "result_id",
                ["event_id", "result_id", "athlete_id"],
            ),
            check_table(
                "dim_events", star.events, "event_id", required_event_columns, host
            ),
            check_table("dim_athlete", star.athletes, "athlete_id"),
        ]
    )


def find_invariant_violations(report_df: DataFrame) -> list[str]:
    """Return a message for each violated warehouse invariant in the output of `build_warehouse_report`.

    The report has a fixed number of rows, so it is safe to collect.
    """
    metrics = {
        (row.check_name, row.subject): row.observed for row in report_df.collect()
    }
    violations = [
        f"{check} in {subject}: {count}"
        for (check, subject), count in metrics.items()
        if count
        and (
            check == "duplicate_keys"
            or (check == "null_values" and subject.endswith(_HASH_KEY_SUFFIXES))
        )
    ]
    if metrics["row_count", "silver_results"] != metrics["row_count", "fct_results"]:
        violations.append("silver_results and fct_results differ in their row counts")
    return violations


def check_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row of referential integrity metrics. Both sides are aggregated by key to avoid a join.

    Of the ``child_rows``, ``null_keys`` have a null key, ``orphan_rows`` match no parent row, and
    ``multiplied_rows`` match several. ``unused_keys`` counts the parent keys that no child row references.
    """
    child_keys_df = child_df.select(
        F.col(foreign_key).alias("key"), F.lit(True).alias("is_child")
    )
    parent_keys_df = parent_df.select(
        F.col(parent_key).alias("key"), F.lit(False).alias("is_child")
    )
    count_exprs = F.expr("count_if(is_child) AS children"), F.expr(
        "count_if(NOT is_child) AS parents"
    )
    return (
        child_keys_df.unionByName(parent_keys_df)
        .groupBy("key")
        .agg(*count_exprs)
        .selectExpr(
            "zeroifnull(sum(children)) AS child_rows",
            "zeroifnull(sum(children) FILTER (WHERE key IS NULL)) AS null_keys",
            "zeroifnull(sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0)) AS orphan_rows",
            "zeroifnull(sum(children) FILTER (WHERE key IS NOT NULL AND parents > 1)) AS multiplied_rows",
            "count_if(key IS NOT NULL AND children = 0) AS unused_keys",
        )
    )


def build_integrity_report(
    star: StarSchema, countries_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Run `check_foreign_key` for each ``foreign_key`` in the star schema."""
    country_check_df = check_foreign_key(
        star.athletes, "athlete_country_code", countries_df, "country_code"
    )
    checks = {
        "fct_results.event_id": check_foreign_key(
            star.fact, "event_id", star.events, "event_id"
        ),
        "fct_results.athlete_id": check_foreign_key(
            star.fact, "athlete_id", star.athletes, "athlete_id"
        ),
        "dim_athlete.athlete_country_code": country_check_df,
        "dim_events.event_start_date": check_foreign_key(
            star.events, "event_start_date", calendar_df, "date"
        ),
    }
    return union_with_label(checks, "foreign_key")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the most frequent duplicate keys with their count in ``amount``. Ties are broken by ascending key."""
    packable_columns = _get_packable_key_columns(df, keys)
    packed_df = df.withColumns(
        {name: pack_key(F.col(name)) for name in packable_columns}
    )
    duplicates_df = (
        packed_df.groupBy(*keys).agg(F.count("*").alias("amount")).where("amount > 1")
    )
    unpacked_df = duplicates_df.withColumns(
        {name: unpack_key(F.col(name)) for name in packable_columns}
    )
    return unpacked_df.orderBy(F.desc("amount"), *map(F.asc_nulls_last, keys)).limit(
        limit
    )


def reconcile(
    tables: Mapping[str, DataFrame], agg_expr: Column, condition: Column
) -> DataFrame:
    """Apply the same filter and aggregate to each table, returning one row per ``table_name``."""
    return union_with_label(
        {name: df.where(condition).agg(agg_expr) for name, df in tables.items()},
        "table_name",
    )


def reconcile_events_per_year(
    silver_df: DataFrame, events_df: DataFrame, num_years: int
) -> DataFrame:
    """Compare distinct event counts between silver and the event dimension for each of the latest years."""
    event_counts = {
        name: df.groupBy("year_of_event").agg(
            F.count_distinct("event_id").alias("events")
        )
        for name, df in {"silver_events": silver_df, "gold_events": events_df}.items()
    }
    latest_years_df = (
        pivot_totals_by_table(event_counts, ["year_of_event"], "events")
        .orderBy(F.desc("year_of_event"))
        .limit(num_years)
    )
    return latest_years_df.withColumn("agrees", F.expr("silver_events = gold_events"))


def event_editions(events_df: DataFrame) -> DataFrame:
    """List the event ids per event name and year. A year formatted inconsistently in the source has several ids."""
    editions_df = events_df.groupBy("event_name", "year_of_event", "event_id").agg(
        F.count("*").alias("dimension_rows")
    )
    ids_in_year = F.count("*").over(Window.partitionBy("event_name", "year_of_event"))
    return editions_df.withColumn("ids_in_year", ids_in_year).orderBy(
        F.asc_nulls_first("event_name"), "year_of_event"
    )


def get_mile_conversions(events_df: DataFrame) -> DataFrame:
    """Return the events measured in miles, with their source distance and its conversion to kilometres."""
    mile_events_df = events_df.where(F.col("event_unit_type") == "mi")
    return mile_events_df.select(
        "event_id", "event_name", "event_distance_value", "event_distance_km"
    )


def _get_packable_key_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns worth packing before a shuffle: high-cardinality hash keys stored as strings."""
    return [
        name
        for name in columns
        if name == "result_id" and (name, "string") in df.dtypes
    ]
