"""Jobs that preview and audit a stored warehouse and publish its quality checks and dashboard tables.

Given the store of a loaded warehouse, these jobs leave its tables unchanged and ignore the data directory.
Without a store, they first load a new warehouse from the data directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.profiling import preview_cells
from stridelake.operators.reshape import union_with_label
from stridelake.operators.validation import compute_control_totals
from stridelake.plans import deliveries, hosts, quality
from stridelake.schema import SILVER_COLUMNS, SOURCE_COLUMNS
from stridelake.session import run_concurrently
from stridelake.sources import inputs
from stridelake.sources.store import Store
from stridelake.warehouse.audit import audit_tables
from stridelake.warehouse.incremental import ALL_TABLES, Warehouse

# Columns to preview for tables that can gain extra columns through schema evolution.
_EXPECTED_COLUMNS = {
    "raw_results": (*SOURCE_COLUMNS, "rescued_line", "source_file"),
    "silver_results": SILVER_COLUMNS,
}


def warehouse_browse(
    spark: SparkSession, data_dir: str, store: Store | None = None, num_rows: int = 10
) -> DataFrame:
    """Return a deterministic preview of every table in long format, with one row per cell."""
    warehouse = Warehouse(store or _load_store_from_files(spark, data_dir))
    tables = {name: warehouse.read(name) for name in ALL_TABLES}
    for name, expected_columns in _EXPECTED_COLUMNS.items():
        tables[name] = tables[name].select(
            *(column for column in expected_columns if column in tables[name].columns)
        )
    return union_with_label(
        {name: preview_cells(df, num_rows) for name, df in tables.items()}, "table_name"
    )


def stored_warehouse_audit(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Reconcile every silver and gold table, row by row, with the output expected from its stored inputs.

    Without a store, audit a simulated partial refresh: the second refresh stops after silver and the event dimension.
    """
    if store:
        return audit_tables(Warehouse(store))
    warehouse = Warehouse(Store.fresh(spark))
    warehouse.load_countries(inputs.country_codes(spark, data_dir))
    warehouse.ingest_table(data_dir, "race_results")
    warehouse.refresh()
    warehouse.ingest_table(data_dir, "late_results")
    warehouse.refresh_silver()
    warehouse.refresh_dimension("dim_events")
    return audit_tables(warehouse)


def warehouse_reports_run(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish seven checks and five host country dashboard tables to ``reports``, and return their control totals."""
    store = store or _load_store_from_files(spark, data_dir)
    host = Warehouse(store).host
    job_groups = {
        "check": (
            partial(quality.warehouse_validation_report, host=host),
            partial(quality.duplicate_result_keys),
            partial(quality.repeat_participants),
            partial(quality.event_editions),
            partial(quality.mile_conversion_audit),
            partial(quality.reconcile_events_per_year),
            partial(quality.reconcile_host_events, host=host),
        ),
        "dashboard": (
            partial(hosts.host_events_per_year, host=host),
            partial(hosts.new_events_since, host=host),
            partial(hosts.host_yearly_overview, host=host),
            partial(hosts.host_top_events, host=host),
            partial(hosts.host_age_gender_mix, host=host),
        ),
    }

    def publish(job: partial) -> tuple[str, DataFrame]:
        name = job.func.__name__
        report_df = store.report(name, job.func.__doc__.splitlines()[0]).replace(
            job(spark, data_dir, store=store)
        )
        return name, compute_control_totals(report_df)

    def publish_all(jobs: tuple[partial, ...]) -> DataFrame:
        return union_with_label(
            dict(run_concurrently(spark, *(partial(publish, job) for job in jobs))),
            "report_name",
        )

    return union_with_label(
        {group: publish_all(jobs) for group, jobs in job_groups.items()}, "report_group"
    )


def _load_store_from_files(spark: SparkSession, data_dir: str) -> Store:
    store = Store.fresh(spark)
    deliveries.warehouse_full_run(spark, data_dir, store)
    return store
