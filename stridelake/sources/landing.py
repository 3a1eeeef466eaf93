"""I/O for the landing zone: a directory of CSV result files and the country lookup CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.text import extract_first_group
from stridelake.operators.joins import join_lookup
from stridelake.sources import files
from stridelake.sources.inputs import create_file_stream_reader

# A restored file is stored as part files, each starting with the header, under ``parts_of=x<SHA-256 of its name>``.
# The original file names, which can be of any length, are stored in Parquet tables under `PART_NAMES_FOLDER`.
PARTS_FOLDER_COLUMN = "parts_of"
PART_NAMES_FOLDER = "_part_names"
RESTORE_STAGING_PREFIX = "_restored-"

_LINE_COLUMNS = (
    "_metadata.file_path AS source_path",
    "_metadata.file_block_start AS block_start",
    "value AS line_text",
)

# Embedded quotes are escaped by doubling, and values are never trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as null regardless of ``nullValue``. Setting it to Unicode noncharacters,
# which never occur in real data, preserves a quoted empty field as an empty string.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def read_line_stream(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a landing directory. Large files are split across tasks."""
    reader = create_file_stream_reader(spark)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.text(landing_dir).selectExpr(*_LINE_COLUMNS)


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory's files as one row per line for `operators.csv_lines`. Large files are split across tasks."""
    return number_lines(
        spark.read.option("recursiveFileLookup", True)
        .text(landing_dir)
        .selectExpr(*_LINE_COLUMNS)
    )


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Add a sortable ``line_no`` to a micro-batch from `read_line_stream`, as required by `operators.csv_lines`.

    A micro-batch has fixed file splits, so the numbering is deterministic across re-evaluations and task retries.
    """
    line_no = F.struct("block_start", F.monotonically_increasing_id().alias("place"))
    return batch_df.select("source_path", line_no.alias("line_no"), "line_text")


def with_file_name(paths_df: DataFrame, landing_dir: str) -> DataFrame:
    """Derive ``source_file`` from ``source_path``, resolving part files to their original file name."""
    spark = paths_df.sparkSession
    path = F.col("source_path")
    # Paths are URIs, in which "+" is a literal character rather than an encoded space.
    basename = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    lookup_paths = [
        f"{landing_dir}/{PART_NAMES_FOLDER}/{name}"
        for name in files.list_child_names(spark, f"{landing_dir}/{PART_NAMES_FOLDER}")
    ]
    if not lookup_paths:
        return paths_df.withColumn("source_file", basename)
    names_df = spark.read.schema("whole_file string").parquet(*lookup_paths).distinct()
    parts_df = paths_df.withColumn(
        PARTS_FOLDER_COLUMN,
        extract_first_group(path, rf"/{PARTS_FOLDER_COLUMN}=(x[0-9a-f]+)/"),
    )
    joined_df = join_lookup(
        parts_df,
        names_df.withColumn(
            PARTS_FOLDER_COLUMN, parts_folder_value(F.col("whole_file"))
        ),
        [PARTS_FOLDER_COLUMN],
    )
    return joined_df.withColumn("source_file", F.coalesce("whole_file", basename)).drop(
        PARTS_FOLDER_COLUMN, "whole_file"
    )


def list_file_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the distinct ``source_file`` names in a landing directory without reading file contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    paths_df = files_df.selectExpr("_metadata.file_path AS source_path")
    return with_file_name(paths_df, landing_dir).select("source_file").distinct()


def list_skipped_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the landing paths that are never ingested because Spark skips names starting with ``_`` or ``.``."""
    internal_prefixes = ("_SUCCESS", PART_NAMES_FOLDER, RESTORE_STAGING_PREFIX)
    hidden_paths = files.list_hidden_paths(spark, landing_dir)
    return [
        path
        for path in hidden_paths
        if not (
            path.rpartition("/")[2].startswith(internal_prefixes)
            or path.endswith(".crc")
        )
    ]


def parts_folder_value(file_name: Column) -> Column:
    """Hash a file name into a `PARTS_FOLDER_COLUMN` partition value that is short and safe on any file system."""
    return F.concat(F.lit("x"), F.sha2(file_name, 256))


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header, as strings or with an inferred schema.

    Large files are split across tasks unless `multi_line` is set, which allows quoted values to span lines.
    """
    options = {
        "multiLine": multi_line,
        "inferSchema": infer_types,
        "nullValue": _NULL_SENTINEL,
    }
    return spark.read.options(**_CSV_OPTIONS, **options, enforceSchema=False).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV that round-trips through `read_csv`."""
    df.write.options(**_CSV_OPTIONS).csv(path)
