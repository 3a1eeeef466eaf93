"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.expressions import coalesce_empty
from stridelake.operators.joins import join_lookup
from stridelake.sources.workspace import materialize

# Applied while materializing a step: clean up its shuffle files on completion and keep Arrow batches small.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and read it back."""
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            conf.set(key, value)
        return materialize(rows)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which executors would otherwise have to import."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        coalesce_empty("text").alias("text"),
        *extra_cols,
    )


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(coalesce_empty("text")).alias("text_hash")


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected` on ``doc_id`` and ``text_hash``, preserving all input columns."""
    hash_col = f"text_hash_{uuid.uuid4().hex}"
    rejected_keys = stored(
        rejected.select("doc_id", F.col("text_hash").alias(hash_col))
    )
    return join_lookup(
        documents.withColumn(hash_col, text_hash()),
        rejected_keys,
        ["doc_id", hash_col],
        "left_anti",
        True,
    ).drop(hash_col)


def merge_spans(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Merge adjacent or overlapping ``start``/``end`` spans per key. Each key must cover at most one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = rows.withColumn(
        "opens",
        F.when(F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")),
    )
    filled_df = flagged_df.withColumn(
        "start", F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return filled_df.groupBy(*keys, "start").agg(F.max("end").alias("end"), *aggregates)
