"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources import files
from stridelake.sources.tables import StoredTable

# RocksDB keeps state off-heap. Changelog checkpointing uploads only each batch's changes, and
# disabling row count tracking avoids an extra lookup per key.
_STATE_STORE = "spark.sql.streaming.stateStore"
_LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_batches(
    stream: DataFrame,
    stream_name: str,
    target: StoredTable,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Write each pending micro-batch to `target` by calling `write_batch` with the batch and a unique label.

    After a failure, Spark replays the unfinished batch with the same rows and label, which lets tables
    skip writes that are already committed. A stream that has lost its checkpoint would reuse labels
    for different rows, so this raises ``FileNotFoundError`` instead of starting it.
    """
    checkpoint = target.checkpoint(stream_name)
    has_commits = any(
        commit.label.rpartition(".")[0] == stream_name for commit in target.loads()
    )
    if has_commits and not files.list_child_names(target.spark, checkpoint):
        raise FileNotFoundError(
            f"The progress of {target.catalog_name} is missing; restore {checkpoint}"
        )
    (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{stream_name}.{batch_id}")
        )
        .start()
        .awaitTermination()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this block, so state can exceed memory. Explicit settings take precedence."""
    unset_keys = [
        key for key in _LARGE_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LARGE_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
