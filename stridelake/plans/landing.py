"""Ingestion and profiling jobs for landing folder CSV files, stored in the data directory as ``landing_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import csv_lines
from stridelake.schema import SOURCE_COLUMNS
from stridelake.sources import inputs, landing
from stridelake.sources.store import Store
from stridelake.sources.workspace import materialize, create_work_folder
from stridelake.streaming.bronze import ingest_csv
from stridelake.warehouse.restore import restore_landing_folder


def bronze_results_ingest(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stream newly landed files into a string-typed bronze table, and return its source and lineage columns."""
    store = store or Store.fresh(spark)
    restore_landing_folder(inputs.landing_lines(spark, data_dir), store.landing_folder)
    ingest_csv(store, store.landing_folder)
    return (
        store.appended("raw_results")
        .read()
        .select(*SOURCE_COLUMNS, "rescued_line", "source_file")
    )


def csv_schema_evolution(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest the first file into bronze, evolve the schema with the later files, and report each column's origin."""
    store = store or Store.fresh(spark)
    lines_df = inputs.landing_lines(spark, data_dir)
    first_path = lines_df.agg(F.min("source_path")).first()[0]
    for batch_df in (lines_df.where(F.col("source_path") == first_path), lines_df):
        restore_landing_folder(batch_df, store.landing_folder)
        ingest_csv(store, store.landing_folder)
    return csv_lines.summarize_column_history(
        store.appended("raw_results").read(), store.appended("landed_files").read()
    )


def csv_rescue_malformed(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stream newly landed files into bronze, and list the malformed lines whose field count differs from the header."""
    store = store or Store.fresh(spark)
    bronze_results_ingest(spark, data_dir, store)
    return csv_lines.find_malformed_lines(store.appended("raw_results").read())


def snake_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every file's headers to snake_case column names, and flag name collisions."""
    return csv_lines.map_header_names(
        csv_lines.find_headers(inputs.landing_lines(spark, data_dir))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    lines_df = inputs.landing_lines(spark, data_dir)
    return csv_lines.infer_types(
        lines_df, materialize(csv_lines.find_headers(lines_df))
    )


def landed_files_profile(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Profile every column of the CSV files in a folder without ingesting them. Defaults to the archived files."""
    if not folder:
        folder = create_work_folder(spark, "landing")
        restore_landing_folder(inputs.landing_lines(spark, data_dir), folder)
    lines_df = landing.read_lines(spark, folder)
    return csv_lines.profile_files(
        lines_df,
        materialize(landing.with_file_name(csv_lines.find_headers(lines_df), folder)),
    )
