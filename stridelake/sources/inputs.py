"""Batch and streaming readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw results loaded so far: source columns as strings, ``source_file`` and ``ingestion_timestamp``."""
    return spark.read.parquet(table_path(data_dir, "race_results"))


def late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next incremental batch of results, which has the same columns as `race_results`."""
    return spark.read.parquet(table_path(data_dir, "late_results"))


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained lookup of ``country_code`` and ``country_name``. Codes can be duplicated or null."""
    return spark.read.parquet(table_path(data_dir, "country_codes"))


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived landing directory with one row per line. File names serve as ``source_path``."""
    return spark.read.parquet(table_path(data_dir, "landing_lines")).withColumnRenamed(
        "source_file", "source_path"
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file under a path once, regardless of its age.

    By default Spark skips files that are a week older than the newest one it has seen, which
    would silently drop archived files that are moved in with their original modification times.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="100000d")


def read_parquet_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, or a directory that receives new Parquet files, as a stream."""
    schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    return create_file_stream_reader(spark).schema(schema).parquet(path)
