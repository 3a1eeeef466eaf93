"""Pack document pieces into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents and attention cost, which is the sum of squared piece lengths when
there is no cross-document attention. Pieces are placed longest first. Each goes into the sequence that satisfies all
three constraints and minimizes the weighted norm of the residual capacities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stridelake.llm.steps import stored

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SHARD_BITS = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a sequence. `attention` is a fraction of the attention cost of one full-length piece.

    A piece that exceeds `attention` on its own is placed in a separate sequence. `weights` apply to the residual
    tokens, documents and attention, each normalized by its capacity. With the defaults, tokens dominate.
    """

    tokens: int = 1024
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("Every capacity must be positive")

    def limits(self) -> np.ndarray:
        """Return the token, document and attention cost limits."""
        return np.array([self.tokens, self.documents, self.attention * self.tokens**2])


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign each row of `pieces` (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, so each shard reflects the corpus's length
    distribution, and the shards are packed independently. Placement is deterministic, and sequence IDs are unique but
    not consecutive. Existing placement columns are overwritten and other columns pass through. Duplicate rows are
    placed separately. Raises `ValueError` if a length is null, negative or greater than the token capacity.
    """
    pieces = stored(pieces.drop(*_PLACEMENT_COLUMNS))
    has_valid_length = F.coalesce(
        F.col("length").between(0, capacity.tokens), F.lit(False)
    )
    n_pieces, n_invalid = pieces.agg(
        F.count("*"), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces have no length from 0 to {capacity.tokens}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        local_ids, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = (shard["sequence_id"].to_numpy() << _SHARD_BITS) + local_ids
        packed = shard.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    shard_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"),
        F.lit(max(1, -(-n_pieces // shard_pieces))),
    )
    schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        pieces.withColumn("sequence_id", shard_id)
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids``, ``doc_ids`` and ``lengths``.

    The input must have an ``ids`` column.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order, returning each piece's zero-based sequence ID and its offset in that sequence."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    min_length = lengths.min(initial=capacity.tokens)
    min_demand = np.array([min_length, 1, min_length**2])
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # The first `n_open` columns hold the residual capacities of the sequences that can still fit another piece.
    residuals = np.empty((3, len(lengths)))
    open_ids = np.empty(len(lengths), np.int64)
    n_open = n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero(
            (residuals[0, :n_open] >= length) & (residuals[2, :n_open] >= length**2)
        )
        if len(feasible):
            best = feasible[
                np.argmin(weights @ (residuals[:, feasible] - demand[:, None]) ** 2)
            ]
        else:
            best, n_open = n_open, n_open + 1
            residuals[:, best], open_ids[best], n_sequences = (
                limits,
                n_sequences,
                n_sequences + 1,
            )
        sequence_ids[i], offsets[i] = (
            open_ids[best],
            capacity.tokens - residuals[0, best],
        )
        residuals[:, best] -= demand
        if (residuals[:, best] < min_demand).any():
            n_open -= 1
            residuals[:, best], open_ids[best] = residuals[:, n_open], open_ids[n_open]
    return sequence_ids, offsets
