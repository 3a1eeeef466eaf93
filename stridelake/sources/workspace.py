"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this setting, Spark keeps a finished job's shuffle files until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder accessible to all executors. It is deleted when the application exits."""
    folder = f"{_get_shared_folder(spark)}/stridelake/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    The result survives executor loss, has no lineage, supports column pruning, and has a
    known size for `joins.fits_broadcast`.
    """
    spark = df.sparkSession
    folder = create_work_folder(spark, "step")
    write_parquet(df, folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def write_parquet(
    df: DataFrame, folder: str, mode: str = "error", partition_by: str | None = None
) -> None:
    """Write a DataFrame as Parquet with shuffle file cleanup enabled.

    Zstandard halves the size of the hexadecimal keys that dominate most tables; Snappy cannot compress them.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(
            folder, mode=mode, partitionBy=partition_by, compression="zstd"
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup until the session's last concurrent write ends. An explicit setting takes precedence."""
    with _active_writes_lock:
        manages_setting = (
            spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if manages_setting:
            _active_writes[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if manages_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="stridelake-")).as_uri()
