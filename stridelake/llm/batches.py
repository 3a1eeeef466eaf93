"""Helpers for tasks that process Arrow batches: size-bounded slicing, UTF-8 byte access, and word hashing."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per slice. Keeps a task's working arrays to a few tens of megabytes.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_class_table(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class_table(rb"[^\x20\x09-\x0D]")


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def count_per_row(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def in_class(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes flagged in a `byte_class_table`."""
        return np.frombuffer(self.values.tobytes().translate(table), bool)


def slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about `target_bytes` of data in `column`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_bounds(end_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def slice_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like `slices`, but keep rows with the same key together. The input must be sorted by the integer `key`."""
    pending, pending_key = [], None
    for chunk in slices(batches, column, target_bytes):
        keys = chunk[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending_key != keys[-1]):
            yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
            pending = []
        pending.append(chunk.slice(last_group_start))
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def release_freed_memory() -> None:
    """Release unused pool memory to the OS. Spark reuses workers, whose allocators would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_run_bounds(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return [*np.flatnonzero(changes(values)).tolist(), len(values)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values from ``starts[i]`` in increments of `step`."""
    bounds = sizes_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array."""
    return pa.ListArray.from_arrays(
        sizes_to_bounds([len(row) for row in rows]).astype(np.int32),
        np.concatenate(rows),
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each string. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of maximal runs of true values, splitting runs at `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def word_hashes(
    text: RaggedArray, word_bytes: bytes = NOT_SPACE, fold_case: bool = False
) -> RaggedArray:
    """Compute a 64-bit hash of each word (a run of `word_bytes`). `fold_case` lowercases ASCII letters only."""
    starts, ends = find_true_runs(text.in_class(word_bytes), text.bounds)
    padded = text.values.tobytes() + bytes(8)
    uint64_view = np.ndarray(
        len(text.values) + 1,
        "<u8",
        padded.lower() if fold_case else padded,
        strides=(1,),
    )
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(starts, block_counts, step=8)
    bytes_left = np.repeat(ends, block_counts) - block_offsets
    block_hashes = mix_hash(
        _multiply_xorshift(
            uint64_view[block_offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        + bytes_left.view(np.uint64)
    )
    return RaggedArray(
        np.add.reduceat(block_hashes, sizes_to_bounds(block_counts)[:-1]),
        np.searchsorted(starts, text.bounds),
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64, copy=False)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = _multiply_xorshift(
            hashes[:-step],
            np.uint64(pow(int(_MULTIPLIERS[0]), current_width + step, 1 << 64)),
        )
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix_hash(hashes ^ mix_hash(np.array([width], np.uint64)))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to avalanche each 64-bit value. It is bijective, so it adds no collisions."""
    return _multiply_xorshift(
        _multiply_xorshift(values ^ (values >> np.uint64(30))), _MULTIPLIERS[1], 31
    )


def _multiply_xorshift(
    values: np.ndarray, multiplier: np.uint64 = _MULTIPLIERS[0], shift: int = 27
) -> np.ndarray:
    mixed = values * multiplier
    mixed ^= mixed >> np.uint64(shift)
    return mixed
