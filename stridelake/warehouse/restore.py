"""Restore a landing area from its archive tables so that it can be re-ingested."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.csv_lines import find_headers
from stridelake.operators.joins import join_lookup
from stridelake.session import run_concurrently
from stridelake.sources import files, landing
from stridelake.sources.landing import (
    PART_NAMES_FOLDER,
    PARTS_FOLDER_COLUMN,
    RESTORE_STAGING_PREFIX,
)
from stridelake.sources.workspace import materialize, create_work_folder

LINES_PER_PART = 100_000


def restore_landing_folder(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Atomically restore the archived files missing from a landing folder, preserving every line.

    Large files are split into parts that are written in parallel, each starting with the file's header.
    """
    spark = lines.sparkSession
    run_id = uuid.uuid4().hex
    if files.list_child_names(spark, folder):
        existing_files = materialize(
            landing.list_file_names(spark, folder).toDF("source_path")
        )
        lines = join_lookup(lines, existing_files, ["source_path"], "left_anti")
    parts = (
        _split_into_parts(lines, lines_per_part)
        .withColumn(
            PARTS_FOLDER_COLUMN, landing.parts_folder_value(F.col("source_path"))
        )
        .repartition(PARTS_FOLDER_COLUMN, "part")
        .sortWithinPartitions(PARTS_FOLDER_COLUMN, "part", "line_no")
        .select(PARTS_FOLDER_COLUMN, "part", "line_text")
    )
    file_names = lines.selectExpr("source_path AS whole_file").distinct()
    staging_path = f"{folder}/{RESTORE_STAGING_PREFIX}{run_id}"
    run_concurrently(
        spark,
        lambda: parts.write.partitionBy(PARTS_FOLDER_COLUMN, "part").text(staging_path),
        lambda: file_names.write.parquet(f"{folder}/{PART_NAMES_FOLDER}/{run_id}"),
    )
    files.move_into_place(spark, staging_path, f"{folder}/restored-{run_id}")


def restore_lookup_file(countries: DataFrame) -> str:
    """Write the archived country lookup as CSV in the shared folder, and return its path."""
    path = f"{create_work_folder(countries.sparkSession, 'lookup')}/countries.csv"
    landing.write_csv(countries, path)
    return path


def _split_into_parts(lines: DataFrame, lines_per_part: int) -> DataFrame:
    part_number = F.floor(F.col("line_no") / lines_per_part)
    lines_with_part = lines.select(
        "source_path", part_number.alias("part"), "line_no", "line_text"
    )
    headers = find_headers(lines).selectExpr(
        "source_path", "header_line_no AS line_no", "header_line AS line_text"
    )
    parts = lines_with_part.select("source_path", "part").distinct()
    return lines_with_part.unionByName(
        parts.join(headers, "source_path").where(F.col("part") > part_number)
    )
