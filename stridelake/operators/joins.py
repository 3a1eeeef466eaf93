"""Skew-tolerant joins and splits for data with hot keys.

A table is broadcast only if its in-memory size is bounded, and every join has a shuffle-based
fallback for larger tables.
"""

import threading
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from stridelake.sources.workspace import materialize

# A key with more rows than this session setting is treated as hot and spread over several tasks.
HOT_KEY_SETTING = "spark.stridelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum uncompressed in-memory size of a broadcast lookup.
BROADCAST_SETTING = "spark.stridelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Per-row overhead in a hash table: null bits, lengths, a pointer and a slot.
_ROW_OVERHEAD_BYTES = 48

# Approximate cap on salt buckets per join. Beyond it, buckets grow in size rather than in number.
_MAX_SALT_BUCKETS = 100_000

# Rows are first counted in this many hash buckets, since only a bucket over the threshold can contain a hot key.
_HASH_BUCKETS = 1 << 14

_SALT = "__salt"
_KEY_HASH = "__key_hash"
_WORD, _BITS = "__word", "__bits"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes. No data is read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the maximum number of rows that one key may send to a single task."""
    return int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within ``spark.stridelake.broadcastBytes``.

    Returns False without a scan if the files already exceed the limit or the session has broadcasts disabled.
    Otherwise `df` is scanned, so call this only on stored tables or DataFrames cheaply derived from them.
    """
    limit = _get_broadcast_limit(df)
    if limit is None or estimate_size_bytes(df) > limit:
        return False
    renamed = df.toDF(*(f"field_{i}" for i in range(len(df.columns))))
    row_bytes = sum(
        map(_estimate_field_bytes, renamed.schema),
        F.lit(_ROW_OVERHEAD_BYTES).cast("long"),
    )
    return (renamed.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided join using null-safe equality. The join keys appear once in the output."""
    aliases = {key: f"__right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class LookupJoin:
    """Joins lookup tables, which have few rows per key, to a DataFrame whose keys may be heavily skewed.

    Small lookups are broadcast. Larger ones use a sort-merge join, with hot keys detected in `key_source`
    once and reused for all joins made with this instance. Hot rows are salted by input partition ID, which is
    deterministic across task retries, and only the lookup rows for hot keys are replicated.
    If the keys are already counted, pass the counts as `key_source` and the count column's name as `weight`.
    """

    def __init__(
        self,
        key_source: DataFrame,
        keys: Sequence[str],
        nulls_equal: bool = False,
        weight: str | None = None,
    ):
        self._counted = key_source
        self._keys = list(keys)
        self._nulls_equal = nulls_equal
        self._weight = weight
        self._is_counted = False
        self._slices: Column | None = None
        self._counting = threading.Lock()

    def __call__(
        self, rows: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        if fits_broadcast(lookup):
            return self._join(rows, F.broadcast(lookup), self._keys, how)
        return self.shuffled(rows, lookup, how)

    def shuffled(
        self, rows: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join without broadcasting. Use this for a lookup that is large relative to `rows` at any scale."""
        num_salts = self._slices_of_key()
        if num_salts is None:
            return self._join(rows, lookup.hint("merge"), self._keys, how)
        salted = rows.withColumn(_SALT, F.spark_partition_id() % num_salts)
        replicated = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return self._join(
            salted, replicated.hint("merge"), [*self._keys, _SALT], how
        ).drop(_SALT)

    def hot_slices(self) -> DataFrame | None:
        """Return each hot key's hash and salt bucket count, proportional to its rows, or None if no key is hot.

        Every returned key needs more than one bucket, so there are at most `_MAX_SALT_BUCKETS` keys.
        """
        hot_keys = materialize(_find_hot_keys(self._counted, self._keys, self._weight))
        hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
        if not hot_row_count:
            return None
        rows_per_salt = max(
            get_hot_key_threshold(hot_keys), hot_row_count // _MAX_SALT_BUCKETS
        )
        return hot_keys.where(F.col("count") > rows_per_salt).select(
            _KEY_HASH, F.ceil(F.col("count") / rows_per_salt)
        )

    def _slices_of_key(self) -> Column | None:
        """Return each row's salt bucket count, rounded up to a power of two so that only a few IN checks are needed."""
        with self._counting:
            if not self._is_counted:
                hot_keys = self.hot_slices()
                hashes_by_salt_count = defaultdict(list)
                for key_hash, num_salts in (
                    () if hot_keys is None else hot_keys.collect()
                ):
                    hashes_by_salt_count[1 << (num_salts - 1).bit_length()].append(
                        f"{key_hash}L"
                    )
                key_sql = ", ".join(f"`{name}`" for name in self._keys)
                cases = [
                    f"WHEN xxhash64({key_sql}) IN ({', '.join(hashes)}) THEN {n}"
                    for n, hashes in hashes_by_salt_count.items()
                ]
                self._slices = (
                    F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
                )
                self._is_counted = True
            return self._slices

    def _join(
        self, rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return (
            join_null_safe(rows, lookup, keys, how)
            if self._nulls_equal
            else rows.join(lookup, keys, how)
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Run a one-off `LookupJoin`. The join keys of `rows` may be scanned twice, so they should be cheap to read."""
    return LookupJoin(rows, keys, nulls_equal)(rows, lookup, how)


def prune_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup to the keys in a small DataFrame, so that joining them need not shuffle the full lookup.

    Only key hashes are broadcast, so false positives are possible. Nothing is pruned if there are too many hashes.
    """
    if fits_broadcast(lookup):
        return lookup
    hashes = materialize(rows.select(F.xxhash64(key).alias(_KEY_HASH)).distinct())
    if not fits_broadcast(hashes):
        return lookup
    return materialize(
        lookup.join(
            F.broadcast(hashes), F.xxhash64(key) == F.col(_KEY_HASH), "left_semi"
        )
    )


def bloom_prefilter(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most `candidates` whose key is not in `rows`, without shuffling them. Null keys are treated as equal.

    Each key in `rows` sets one bit in a Bloom filter sized to fit a broadcast. The false positive rate grows with
    the number of keys, so an exact match must follow. Nothing is filtered if the session has broadcasts disabled.
    """
    num_words = (_get_broadcast_limit(rows) or 0) // (_ROW_OVERHEAD_BYTES + 16)
    if num_words < 1:
        return candidates
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitset = materialize(
        rows.groupBy(word_index.alias(_WORD)).agg(F.bit_or(mask).alias(_BITS))
    )
    return candidates.join(
        F.broadcast(bitset),
        (word_index == F.col(_WORD)) & (F.getbit(_BITS, bit_index) == 1),
        "left_semi",
    )


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into non-hot and hot groups. The second DataFrame is None if there are no hot keys.

    A group is never split across the two outputs. `rows` is scanned once for counting and once per output.
    """
    hot_keys = materialize(_find_hot_keys(rows, keys).select(_KEY_HASH))
    if hot_keys.isEmpty():
        return rows, None
    hashed = rows.withColumn(_KEY_HASH, F.xxhash64(*keys))
    join = LookupJoin(hashed, [_KEY_HASH])
    return join(hashed, hot_keys, "left_anti").drop(_KEY_HASH), join(
        hashed, hot_keys, "left_semi"
    ).drop(_KEY_HASH)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Find hot key hashes, shuffling only those in hot buckets. A collision harmlessly marks a small group as hot."""
    hashed = rows.select(
        F.xxhash64(*keys).alias(_KEY_HASH),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    count = F.sum("weight").alias("count")
    is_hot = F.col("count") > get_hot_key_threshold(rows)
    bucket_expr = f"pmod({_KEY_HASH}, {_HASH_BUCKETS})"
    hot_buckets = [
        str(row[0])
        for row in hashed.groupBy(F.expr(bucket_expr))
        .agg(count)
        .where(is_hot)
        .collect()
    ]
    candidates = hashed.where(
        f"{bucket_expr} IN ({', '.join(hot_buckets)})" if hot_buckets else "false"
    )
    return candidates.groupBy(_KEY_HASH).agg(count).where(is_hot)


def _get_broadcast_limit(df: DataFrame) -> int | None:
    """Return the broadcast size limit in bytes, or None if the session has broadcasts disabled."""
    spark = df.sparkSession
    if spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() < 0:
        return None
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size as eight bytes plus the variable-length content of string, binary and nested values."""
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        # The smallest element takes two characters in JSON and eight bytes in a row, hence the factor of four.
        return 8 + 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)).cast(
            "long"
        )
    return F.lit(8)
