"""Co-locate identical windows of a corpus in blocks of bounded size, without shuffling every window.

A window is a fixed number of consecutive units (bytes or words) of one text. Its anchor is the minimum hash of the
shorter k-grams inside it, so identical windows have the same anchor and adjacent windows usually share one
(winnowing; Schleimer, Wilkerson and Aiken, 2003). A window with a unique anchor cannot be a duplicate. All other
windows are extracted as excerpts and routed to a block determined only by the anchor. Hashes are used only for
partitioning: within a block, windows are compared by content.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm import batches
from stridelake.llm.batches import RaggedArray
from stridelake.llm.expressions import SPANS_TYPE, span
from stridelake.llm.steps import merge_spans, stored
from stridelake.operators.joins import LookupJoin

# An excerpt covers the windows of a document that start in [``start``, ``end``). Its anchor is salted across
# ``slices`` blocks and occurs ``holders`` times. Null ``content`` means all its windows are known to be repeats.
EXCERPT_SCHEMA = "block long, doc_id long, start long, end long, slices long, holders long, is_first boolean, content binary"

# Takes complete blocks of excerpts, sorted by block, document and start, and returns a mask of repeated windows.
RepeatDetector = Callable[[pa.RecordBatch], np.ndarray]

_RUN_SCHEMA = "anchor long, doc_id long, start int, n int"
_FINDING_SCHEMA = "doc_id long, start long, end long, slices long, content binary"
_ANCHOR_BATCH_SIZE = 1 << 15
_DETECTION_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class Windows:
    """Configuration for sliding windows of `width` units, with about `per_block` windows in the largest block.

    `units` encodes the bytes of texts as one number per unit. `split` splits one text into units; `join` reverses it.
    """

    width: int
    per_block: int
    units: Callable[[RaggedArray], RaggedArray]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]

    def __post_init__(self):
        if self.width < 1 or self.per_block < 1:
            raise ValueError("The window length and the block size must be positive")

    def content(self, units: Sequence, start: int, end: int) -> bytes:
        """Return the text covered by the windows that start in [`start`, `end`)."""
        return self.join(units[start : end + self.width - 1])


def find_candidate_excerpts(
    texts: DataFrame, windows: Windows, within_documents: bool
) -> DataFrame:
    """Return `EXCERPT_SCHEMA` rows covering every window that may have a duplicate in another document.

    If `within_documents` is true, possible duplicates within the same document are included too.
    """
    runs = stored(
        texts.mapInArrow(
            lambda record_batches: _find_anchor_runs(record_batches, windows),
            _RUN_SCHEMA,
        )
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.count("*").alias("holders"),
        F.sum("n").alias("n_windows"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.min_by("start", "doc_id").alias("first_start"),
    )
    shared_anchors = stored(
        anchor_stats.where(
            "holders > 1" if within_documents else "first_doc < last_doc"
        ).drop("last_doc")
    )
    n_slices = F.ceil(F.col("n_windows") / windows.per_block)
    routed = (
        LookupJoin(shared_anchors, ["anchor"], weight="holders")
        .shuffled(runs, shared_anchors, "inner")
        .select(
            F.when(n_slices > 1, _salted_hash(F.col("anchor"), n_slices))
            .otherwise(_locality_key(windows))
            .alias("block"),
            "doc_id",
            F.col("start").cast("long").alias("start"),
            (F.col("start") + F.col("n")).cast("long").alias("end"),
            n_slices.alias("slices"),
            "holders",
            (F.col("doc_id") == F.col("first_doc")).alias("is_first"),
        )
    )
    metadata_cols = ("slices", "holders", "is_first")
    merged = merge_spans(
        routed.repartition("doc_id"),
        ["doc_id", "block"],
        *(F.max(c).alias(c) for c in metadata_cols),
    )
    excerpt_ranges = merged.groupBy("doc_id").agg(
        F.collect_list(
            F.struct("block", "doc_id", "start", "end", *metadata_cols)
        ).alias("wanted")
    )
    with_text = LookupJoin(texts, ["doc_id"]).shuffled(
        texts, stored(excerpt_ranges), "inner"
    )
    return with_text.mapInArrow(
        lambda record_batches: _extract_excerpts(record_batches, windows),
        EXCERPT_SCHEMA,
    )


def with_repeated_spans(
    texts: DataFrame, excerpts: DataFrame, windows: Windows, detector: RepeatDetector
) -> DataFrame:
    """Add a ``spans`` column to `texts`: the sorted, maximal ranges of units covered by repeated windows.

    An anchor with too many windows for one block is salted across several. Repeats within a block are resolved
    immediately. First occurrences are reshuffled as individual windows until each has been compared with all of
    its duplicates.
    """
    all_repeats = None
    while True:
        partitioned = excerpts.repartition("block").sortWithinPartitions(
            "block", "doc_id", "start"
        )
        findings = stored(
            partitioned.mapInArrow(
                lambda it: _detect_block_repeats(it, windows, detector), _FINDING_SCHEMA
            )
        )
        repeats = findings.where("slices = 0").selectExpr(
            "doc_id", "start", f"end + {windows.width - 1} AS end"
        )
        all_repeats = repeats if all_repeats is None else all_repeats.union(repeats)
        unresolved = findings.where("slices > 0")
        if unresolved.isEmpty():
            break
        reduced_slices = F.ceil(
            F.col("slices") / max(2, windows.per_block // windows.width)
        )
        excerpts = unresolved.withColumns(
            {
                "block": _salted_hash(F.col("content"), reduced_slices),
                "slices": reduced_slices,
            }
        )
    sorted_spans = F.sort_array(F.collect_list(span(F.col("start"), F.col("end"))))
    spans = stored(
        merge_spans(all_repeats, ["doc_id"])
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    with_spans = LookupJoin(texts, ["doc_id"]).shuffled(texts, spans)
    return with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def _salted_hash(key: Column, n_slices: Column) -> Column:
    return F.xxhash64(key, F.pmod(F.xxhash64("doc_id", "start"), n_slices))


def _locality_key(windows: Windows) -> Column:
    """Return a block key that groups anchors with nearby first occurrences, so a copied passage is shuffled whole.

    More frequent anchors are grouped over a narrower range of positions, which keeps the block size bounded.
    """
    frequency_bucket = F.pow(16, F.ceil(F.log(16.0, "holders")))
    return F.xxhash64(
        "first_doc",
        frequency_bucket,
        F.floor(F.col("first_start") * frequency_bucket / windows.per_block),
    )


def _find_anchor_runs(
    record_batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor.

    If a run contains two identical windows, its anchor is guaranteed to appear in a second run.
    """
    for chunk in batches.slices(
        batch.filter(batch["doc_id"].is_valid()) for batch in record_batches
    ):
        units = windows.units(batches.to_utf8_bytes(chunk["text"]))
        doc_ids = chunk["doc_id"].to_numpy()
        for base in range(0, len(units.values) - windows.width + 1, _ANCHOR_BATCH_SIZE):
            anchors, is_recurring = _compute_anchors(
                units.values[base : base + _ANCHOR_BATCH_SIZE + windows.width - 1],
                windows.width,
            )
            is_run_start = batches.changes(anchors)
            is_run_start[
                units.bounds[
                    (units.bounds >= base) & (units.bounds < base + len(anchors))
                ]
                - base
            ] = True
            # Split a run once if its anchor recurs inside it, so that the anchor counts as shared.
            recurring_idx = np.flatnonzero(is_recurring & ~is_run_start)
            is_run_start[
                recurring_idx[
                    batches.changes(
                        np.searchsorted(np.flatnonzero(is_run_start), recurring_idx)
                    )
                ]
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            row_idx = np.searchsorted(units.bounds, base + run_starts, "right") - 1
            run_ends = np.minimum(
                np.append(run_starts[1:], len(anchors)),
                units.bounds[row_idx + 1] - base - windows.width + 1,
            )
            runs = {
                "anchor": anchors[run_starts].view(np.int64),
                "doc_id": doc_ids[row_idx],
                "start": (base + run_starts - units.bounds[row_idx]).astype(np.int32),
                "n": (run_ends - run_starts).astype(np.int32),
            }
            yield pa.record_batch(
                {name: values[run_ends > run_starts] for name, values in runs.items()}
            )


def _compute_anchors(units: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and whether the k-gram that just slid out of the window had the same hash."""
    kgram_size = max(1, width // 3 - 1)
    hashes = batches.window_hashes(units, kgram_size)
    min_hashes, n_covered = hashes, 1
    while n_covered <= width - kgram_size:
        step = min(n_covered, width - kgram_size + 1 - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes, np.append(False, hashes[: len(min_hashes) - 1] == min_hashes[1:])


def _extract_excerpts(
    record_batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.slices(record_batches):
        ranges = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        starts = ranges["start"].to_pylist()
        ends = ranges["end"].to_pylist()
        counts = chunk["wanted"].value_lengths().to_pylist()
        contents = []
        for text, count in zip(chunk["text"].cast(pa.binary()).to_pylist(), counts):
            units = windows.split(text)
            for i in range(len(contents), len(contents) + count):
                ends[i] = min(ends[i], len(units) - windows.width + 1)
                contents.append(windows.content(units, starts[i], ends[i]))
        excerpts = ranges.set_column(
            ranges.schema.get_field_index("end"), "end", pa.array(ends, pa.int64())
        )
        yield excerpts.append_column("content", pa.array(contents, pa.binary())).filter(
            np.less(starts, ends)
        )


def _detect_block_repeats(
    record_batches: Iterator[pa.RecordBatch], windows: Windows, detector: RepeatDetector
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows (``slices`` = 0) and single windows still to be compared across slices."""
    for blocks in batches.slice_by_group(
        record_batches, "block", "content", _DETECTION_BATCH_BYTES
    ):
        known_repeats = blocks.filter(blocks["content"].is_null())
        if known_repeats.num_rows:
            yield _build_findings_batch(
                known_repeats["doc_id"], known_repeats["start"], known_repeats["end"]
            )
        blocks = blocks.filter(blocks["content"].is_valid())
        if not blocks.num_rows:
            continue
        doc_ids, starts, ends, n_slices = (
            blocks[name].to_numpy() for name in ("doc_id", "start", "end", "slices")
        )
        bounds = batches.sizes_to_bounds(ends - starts)
        shift = starts - bounds[:-1]
        is_repeated = detector(blocks)

        run_starts, run_ends = batches.find_true_runs(is_repeated, bounds)
        row_idx = np.searchsorted(bounds, run_starts, "right") - 1
        yield _build_findings_batch(
            doc_ids[row_idx], run_starts + shift[row_idx], run_ends + shift[row_idx]
        )

        unresolved = np.flatnonzero(
            ~is_repeated & np.repeat(n_slices > 1, ends - starts)
        )
        if len(unresolved):
            row_idx = np.searchsorted(bounds, unresolved, "right") - 1
            units_by_row = {
                i: windows.split(blocks["content"][i].as_py())
                for i in set(row_idx.tolist())
            }
            positions = zip(row_idx.tolist(), (unresolved - bounds[row_idx]).tolist())
            contents = [
                windows.content(units_by_row[i], offset, offset + 1)
                for i, offset in positions
            ]
            yield _build_findings_batch(
                doc_ids[row_idx],
                unresolved + shift[row_idx],
                unresolved + shift[row_idx] + 1,
                n_slices[row_idx],
                contents,
            )


def _build_findings_batch(
    doc_ids, starts, ends, slices=None, contents=None
) -> pa.RecordBatch:
    slices = np.zeros(len(doc_ids), np.int64) if slices is None else slices
    contents = (
        pa.nulls(len(doc_ids), pa.binary())
        if contents is None
        else pa.array(contents, pa.binary())
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "end": ends,
            "slices": slices,
            "content": contents,
        }
    )
