"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch and a standard error of about 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )
