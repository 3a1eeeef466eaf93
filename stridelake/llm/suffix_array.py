"""Byte-level substring deduplication using suffix arrays built blockwise from a difference cover.

The construction follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes are
sorted only up to the minimum match length, since any that tie at that depth are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import batches
from stridelake.llm.excerpts import (
    Windows,
    find_candidate_excerpts,
    with_repeated_spans,
)
from stridelake.llm.expressions import gaps, span
from stridelake.llm.steps import texts

# For any two positions, there is a common offset below PERIOD that shifts both into the cover, modulo PERIOD.
PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)

_COVER_OFFSET = np.array(
    [
        [
            min(
                d
                for d in range(PERIOD)
                if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, block_suffixes: int = 1 << 18
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Matches are
    found in the original input, may overlap, and never cross document boundaries. Candidate duplicate suffixes are
    partitioned into blocks of up to roughly `block_suffixes` (see `excerpts`), and tasks sort one block at a time.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the removed UTF-8 byte ranges) and ``kept``,
    the remaining bytes. ``kept`` is binary because a span boundary can split a multi-byte character.

    Null text is treated as empty. Rows with a null ``doc_id`` cannot be ordered, so they are left unchanged and
    cause no removals elsewhere. Rows that share a ``doc_id`` are treated as one document: spans found in any of them
    are removed from all of them.
    """
    corpus = texts(documents)
    windows = Windows(
        min_bytes, block_suffixes, units=lambda text: text, split=bytes, join=bytes
    )
    excerpts = find_candidate_excerpts(corpus, windows, within_documents=True)
    spans_df = with_repeated_spans(
        corpus,
        excerpts,
        windows,
        lambda blocks: _duplicate_suffix_mask(blocks, min_bytes),
    )

    n_bytes = F.col("n_bytes")
    content = F.col("content")
    valid_spans = F.filter("spans", lambda s: s["start"] < n_bytes)
    bytes_df = spans_df.withColumns(
        {
            "n_bytes": F.octet_length("text").cast("long"),
            "content": F.col("text").cast("binary"),
        }
    )
    clipped_df = bytes_df.withColumn(
        "spans",
        F.transform(
            valid_spans, lambda s: span(s["start"], F.least(s["end"], n_bytes))
        ),
    )
    kept_segments = F.transform(
        gaps(F.col("spans"), n_bytes),
        lambda gap: F.substring(
            content,
            (gap["start"] + 1).cast("int"),
            (gap["end"] - gap["start"]).cast("int"),
        ),
    )
    concatenated = F.array_join(kept_segments.cast("array<string>"), "").cast("binary")
    kept_bytes = F.when(F.size("spans") == 0, content).otherwise(concatenated)
    return clipped_df.select("doc_id", "n_bytes", "spans", kept_bytes.alias("kept"))


class SuffixSorter:
    """Sorts the given suffixes of a text by their first `depth` bytes. Each must be at least `depth` bytes long."""

    def __init__(self, text: bytes, suffixes: np.ndarray, depth: int):
        self._suffixes = suffixes
        self._ranked_bytes = max(0, depth - PERIOD)
        self._short = _substring_view(text, min(depth, PERIOD))
        self._ranks = self._rank_sample(text) if self._ranked_bytes else None

    def buckets(
        self, bucket_size: int = 1 << 14
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array one bucket at a time.

        Each bucket is a pair: sorted indices into the suffixes, and a mask of where each group of ties starts.
        """
        stride = max(1, bucket_size // 64)
        splitters = batches.distinct(
            np.sort(self._short[self._suffixes[::stride]])[64::64]
        )
        bucket_ids = np.searchsorted(splitters, self._short[self._suffixes], "right")
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            members = np.flatnonzero(bucket_ids == bucket_id)
            prefixes = self._short[self._suffixes[members]]
            prefix_order = np.argsort(prefixes, kind="stable")
            order = members[prefix_order]
            is_group_start = batches.changes(prefixes[prefix_order])
            if self._ranked_bytes:
                self._break_ties(order, is_group_start)
            yield order, is_group_start

    def _rank_sample(self, text: bytes) -> np.ndarray:
        """Rank the substrings at cover positions within one period of a suffix, indexed by period and cover index."""
        substrings = _substring_view(text, self._ranked_bytes)
        periods = batches.distinct(self._suffixes // PERIOD)
        sample = (
            np.union1d(periods, periods + 1)[:, None] * PERIOD + DIFFERENCE_COVER
        ).ravel()
        sample = sample[sample < len(substrings)]
        sample = sample[np.argsort(substrings[sample], kind="stable")]
        ranks = np.zeros((len(text) // PERIOD + 1, len(DIFFERENCE_COVER)), np.int32)
        ranks[sample // PERIOD, _COVER_INDEX[sample % PERIOD]] = np.cumsum(
            batches.changes(substrings[sample])
        )
        return ranks

    def _break_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Sort all groups with equal prefixes in place, using a vectorized three-way quicksort."""
        tied = np.arange(len(order))
        while len(
            tied := tied[~(is_group_start & np.append(is_group_start[1:], True))[tied]]
        ):
            group_starts = np.flatnonzero(is_group_start[tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(group_starts + group_sizes // 2, group_sizes)
            positions = self._suffixes[order[tied]]
            comparison = self._compare(positions, positions[pivots])
            partition_ids = 3 * pivots + comparison
            permutation = np.argsort(partition_ids, kind="stable")
            order[tied] = order[tied[permutation]]
            is_group_start[tied] = batches.changes(partition_ids[permutation])
            tied = tied[comparison[permutation] != 0]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with equal prefixes, returning -1, 0 or 1 for each pair.

        The sample ranks cover all but the last few bytes, which are compared directly to break ties.
        """
        offset = _COVER_OFFSET[left % PERIOD, right % PERIOD]
        left_rank, right_rank = (
            self._ranks[pos // PERIOD, _COVER_INDEX[pos % PERIOD]]
            for pos in (left + offset, right + offset)
        )
        left_tail = self._short[left + self._ranked_bytes]
        right_tail = self._short[right + self._ranked_bytes]
        comparison = np.sign(left_rank - right_rank)
        tail_mismatches = np.flatnonzero((comparison == 0) & (left_tail != right_tail))
        comparison[tail_mismatches] = np.where(
            left_tail[tail_mismatches] < right_tail[tail_mismatches], -1, 1
        )
        return comparison


def _substring_view(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of the `length`-byte substring at each position."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))


def _duplicate_suffix_mask(excerpts: pa.RecordBatch, depth: int) -> np.ndarray:
    """Return a mask of the suffixes that share their first `depth` bytes with a suffix earlier in the corpus."""
    text = batches.to_utf8_bytes(excerpts["content"])
    starts = excerpts["start"].to_numpy()
    counts = excerpts["end"].to_numpy() - starts
    doc_ranks = np.unique(excerpts["doc_id"].to_numpy(), return_inverse=True)[1]
    positions = batches.concat_ranges((doc_ranks << 32) + starts, counts)
    is_duplicate = np.zeros(len(positions), bool)
    for order, is_group_start in SuffixSorter(
        text.values.tobytes(), batches.concat_ranges(text.bounds[:-1], counts), depth
    ).buckets():
        first_positions = np.minimum.reduceat(
            positions[order], np.flatnonzero(is_group_start)
        )
        is_duplicate[order] = (
            positions[order] > first_positions[np.cumsum(is_group_start) - 1]
        )
    return is_duplicate
