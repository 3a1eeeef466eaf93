"""Warehouse load jobs: full runs, incremental refreshes, upserts, retractions and backfills.

``race_results`` is the first delivery and ``late_results`` the second, regardless of their timestamps.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import marts
from stridelake.operators.lineage import changed_results
from stridelake.operators.model import ATHLETES, EVENTS, Dimension
from stridelake.operators.profiling import top_values
from stridelake.operators.reshape import pivot_totals_by_table, union_with_label
from stridelake.operators.validation import count_differences
from stridelake.schema import SILVER_COLUMNS
from stridelake.session import run_concurrently
from stridelake.sources import inputs
from stridelake.sources.store import Store
from stridelake.sources.workspace import materialize
from stridelake.streaming.silver import append_silver
from stridelake.warehouse.incremental import DERIVED_TABLES, RESULT_TABLES, Warehouse
from stridelake.warehouse.restore import restore_landing_folder, restore_lookup_file


def warehouse_full_run(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load new CSV files through bronze and silver into the star schema and marts, and return table row counts."""
    store = store or Store.fresh(spark)
    _, countries_csv = run_concurrently(
        spark,
        lambda: restore_landing_folder(
            inputs.landing_lines(spark, data_dir), store.landing_folder
        ),
        lambda: restore_lookup_file(inputs.country_codes(spark, data_dir)),
    )
    warehouse = Warehouse(store)
    warehouse.run(store.landing_folder, countries_csv)
    return warehouse.row_counts()


def incremental_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load both deliveries incrementally through all layers, and return table row counts after each."""
    warehouse = _create_warehouse_with_countries(spark, data_dir, store)
    row_counts = {}
    for label, delivery in (
        ("rows_before", "race_results"),
        ("rows_after", "late_results"),
    ):
        _load_delivery(warehouse, data_dir, delivery)
        row_counts[label] = warehouse.row_counts(RESULT_TABLES)
    return pivot_totals_by_table(row_counts, ["table_name"], "row_count")


def restart_after_stop(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stop after ingesting the second delivery into bronze, resume from the store, and return the fact table."""
    stopped_warehouse = Warehouse(store or Store.fresh(spark))
    stopped_warehouse.ingest_table(data_dir, "race_results")
    stopped_warehouse.refresh_silver()
    stopped_warehouse.refresh_fact()
    stopped_warehouse.ingest_table(data_dir, "late_results")

    resumed_warehouse = Warehouse(
        Store(spark, stopped_warehouse.store.root, stopped_warehouse.store.prefix)
    )
    for delivery in ("race_results", "late_results"):
        resumed_warehouse.ingest_table(data_dir, delivery)
    resumed_warehouse.refresh_silver()
    resumed_warehouse.refresh_fact()
    return resumed_warehouse.table("fct_results").read()


def dim_athlete_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert the second delivery into the stored athlete dimension, and report each row's change type."""
    return _upsert_dimension(
        store or Store.fresh(spark), data_dir, "dim_athlete", ATHLETES
    )


def dim_events_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert the second delivery into the stored event dimension, and report each row's change type."""
    return _upsert_dimension(
        store or Store.fresh(spark), data_dir, "dim_events", EVENTS
    )


def mart_top_countries_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the second delivery to the stored country mart, and list the totals that changed."""
    warehouse = _create_warehouse_with_countries(spark, data_dir, None)
    mart_name = "mart_top_countries"
    snapshots = []
    for read_delivery in (inputs.race_results, inputs.late_results):
        append_silver(
            warehouse.store, read_delivery(spark, data_dir), read_delivery.__name__
        )
        warehouse.refresh_gold([mart_name])
        snapshots.append(warehouse.read(mart_name))
    return marts.diff_totals(*snapshots)


def retract_delivery(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    source_file: str = "",
) -> DataFrame:
    """Load both deliveries, retract one source file, and count the rows removed from and added to each table.

    `source_file` defaults to the file with the most rows in the first delivery.
    """
    warehouse = _create_warehouse_with_countries(spark, data_dir, store)
    for delivery in ("race_results", "late_results"):
        warehouse.ingest_table(data_dir, delivery)
    warehouse.refresh()

    def read_derived_tables() -> dict[str, DataFrame]:
        tables = {name: warehouse.read(name) for name in DERIVED_TABLES}
        return tables | {
            "silver_results": tables["silver_results"].select(*SILVER_COLUMNS)
        }

    tables_before = read_derived_tables()
    if source_file:
        warehouse.retract(source_file)
    elif largest_file_row := top_values(
        inputs.race_results(spark, data_dir), "source_file", 1
    ).first():
        warehouse.retract(largest_file_row.source_file)
    # Materialize the diffs sequentially so that only one table's shuffle files are on disk at a time.
    diffs = {
        name: materialize(count_differences(tables_before[name], after_df))
        for name, after_df in read_derived_tables().items()
    }
    return union_with_label(diffs, "table_name").selectExpr(
        "table_name",
        "left_rows AS rows_before",
        "only_left AS rows_removed",
        "only_right AS rows_added",
        "right_rows AS rows_after",
    )


def backfill_rule_change(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill standardised host country codes between the two deliveries, and report the impact per year."""
    warehouse = _create_warehouse_with_countries(spark, data_dir, store)
    silver_name = "silver_results"
    mart_name = "mart_host_country_races"
    _load_delivery(warehouse, data_dir, "race_results")
    old_silver_df = warehouse.read(silver_name)
    old_mart_df = warehouse.read(mart_name)

    warehouse.change_rules(replace(warehouse.rules, standard_hosts=True))
    corrected_df = changed_results(
        old_silver_df, warehouse.read(silver_name), "host_country_code"
    )
    backfilled_mart_df = warehouse.read(mart_name)

    _load_delivery(warehouse, data_dir, "late_results")
    dfs_by_metric = {
        "silver_rows": warehouse.read(silver_name),
        "corrected_rows": corrected_df,
        "host_rows_before": old_mart_df,
        "host_rows_backfilled": backfilled_mart_df,
        "host_rows_final": warehouse.read(mart_name),
    }
    yearly_counts = {
        name: df.groupBy("year_of_event").count() for name, df in dfs_by_metric.items()
    }
    return pivot_totals_by_table(yearly_counts, ["year_of_event"], "count")


def _create_warehouse_with_countries(
    spark: SparkSession, data_dir: str, store: Store | None
) -> Warehouse:
    warehouse = Warehouse(store or Store.fresh(spark))
    warehouse.load_countries(inputs.country_codes(spark, data_dir))
    return warehouse


def _load_delivery(warehouse: Warehouse, data_dir: str, delivery: str) -> None:
    warehouse.ingest_table(data_dir, delivery)
    warehouse.refresh()


def _upsert_dimension(
    store: Store, data_dir: str, table_name: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(store)
    append_silver(store, inputs.race_results(store.spark, data_dir), "first")
    before_df = warehouse.refresh_dimension(table_name)
    append_silver(store, inputs.late_results(store.spark, data_dir), "second")
    return dimension.changes(before_df, warehouse.refresh_dimension(table_name))
