"""Exactly-once ingestion of new files into the bronze table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.csv_lines import parse_fields, find_headers
from stridelake.schema import DELIVERY_COLUMN
from stridelake.session import run_concurrently
from stridelake.sources import landing
from stridelake.sources.inputs import read_parquet_stream
from stridelake.sources.store import Store
from stridelake.sources.workspace import materialize
from stridelake.streaming.runner import run_available_batches

_log = logging.getLogger(__name__)


def ingest_csv(
    store: Store,
    folder: str,
    feed: str = "landing",
    max_files_per_batch: int | None = None,
) -> None:
    """Ingest the CSV files added to a landing folder since the last run.

    Each micro-batch is one delivery. Files may have different headers; new columns are added to the
    schema without a restart. `feed` names the checkpoint, so it must be unique per folder. If the
    first run finds no files, it creates an empty table. Files whose names start with ``_`` or ``.``
    are treated as still being written: they are skipped, with a warning on every run.
    """
    for path in landing.list_skipped_files(store.spark, folder):
        _log.warning(
            "Skipped %s; rename it without its first character to have it loaded", path
        )
    stream = landing.read_line_stream(store.spark, folder, max_files_per_batch)
    bronze = store.appended("raw_results")
    run_available_batches(
        stream, feed, bronze, partial(_ingest_line_batch, store, folder)
    )
    if not bronze.exists():
        _ingest_line_batch(
            store,
            folder,
            store.spark.createDataFrame([], stream.schema).limit(0),
            "empty",
        )


def ingest_parquet(store: Store, path: str, feed: str) -> None:
    """Ingest new Parquet files of raw results that already include ``source_file`` and ``ingestion_timestamp``."""
    run_available_batches(
        read_parquet_stream(store.spark, path),
        feed,
        store.appended("raw_results"),
        partial(_append_delivery, store),
    )


def _ingest_line_batch(store: Store, folder: str, batch: DataFrame, label: str) -> None:
    """Parse a micro-batch of CSV lines, append it as one delivery, and record each file's header."""
    lines = landing.number_lines(batch)
    headers = materialize(landing.with_file_name(find_headers(lines), folder))
    rows = parse_fields(lines, headers).withColumn(
        "ingestion_timestamp", F.current_timestamp()
    )
    file_metadata = headers.select("source_file", "source_path", "column_names")
    run_concurrently(
        store.spark,
        lambda: _append_delivery(store, rows, label),
        lambda: store.appended("landed_files").append(file_metadata, label),
    )


def _append_delivery(store: Store, rows: DataFrame, label: str) -> None:
    bronze = store.appended("raw_results")
    bronze.append(
        rows.withColumn(DELIVERY_COLUMN, F.lit(bronze.last_number() + 1)), label
    )
