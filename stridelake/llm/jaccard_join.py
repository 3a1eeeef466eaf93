"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

Spark partitions the documents into cells of bounded size so that every similar pair shares at least one cell, and
`signature_tree` finds the pairs within each cell.

1. Prefix filtering: under any global ordering of shingles, two similar sets share several shingles in their prefixes.
2. Blocking: prefix shingles are counted across the corpus. The rarest shingle that a pair shares is enough to
   co-locate it, so each document skips its most frequent ones. For each remaining shingle, it is assigned to the
   block of the first document with that shingle. Near-duplicates agree on that document, so they are shuffled once
   or twice rather than once per shingle.
3. Skew handling: a block that is too large for one cell is hash-partitioned into slices.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm import batches, signature_tree
from stridelake.llm.components import find_min_reachable
from stridelake.llm.steps import stored, texts
from stridelake.operators.joins import LookupJoin, join_lookup

# Up to this many boilerplate shingles are sorted last, using a fixed-size hash table. The order never affects results.
_BOILERPLATE_SHINGLES = 100_000
_BOILERPLATE_SLOTS = 1 << 22
# Each document counts as at least this many shingles when sizing slices, which also bounds the documents per slice.
_MIN_LOAD = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is a single shingle.
    A null text, or one with no words, has an empty set and never matches. Shingles are compared as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 100 percent"
            )

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = batches.word_hashes(batches.to_utf8_bytes(column), fold_case=True)
        shingles = batches.window_hashes(words.values, self.shingle_words).view(
            np.int64
        )
        return [
            (
                batches.distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else batches.window_hashes(words.values[start:end], end - start).view(
                    np.int64
                )
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def prefix_size(self, size: int) -> int:
        """Return the prefix length guaranteed to contain the first `margin` shingles shared with any similar set."""
        return size - self.least_overlap(size) + self.margin(size)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of `size` and a similar set, which is also that set's minimum size."""
        return -(-size * self.percent // 100)

    def margin(self, size: int) -> int:
        """Return the number of shared shingles the prefix must cover. It grows with `size`, as chance overlap does."""
        return min(1 + size // 25, self.least_overlap(size))


class JaccardJoin:
    """Similarity self-join of `documents` (``doc_id``, ``text``), with about 2 * `slice_shingles` shingles per cell.

    Documents with identical shingle sets form an equivalence class, identified and represented by its minimum
    ``doc_id``. A row with a null ``doc_id`` never matches and has no class. Duplicate rows each produce a row in
    `classes` and `components`.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        slice_shingles: int = 1 << 19,
    ):
        self._texts = texts(documents)
        self._similarity = similarity
        self._slice_shingles = slice_shingles
        profiles = stored(_build_set_profiles(self._texts, similarity))
        self._classes = stored(_classes(profiles))
        self._members = self._shared_blocks(
            stored(_assign_blocks(profiles, self._classes))
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each input row."""
        return self._classes

    def pairs(self) -> DataFrame:
        """Return each pair of similar classes once, as ``left_id`` < ``right_id``, ``n_shared`` and ``n_union``.

        The output is quadratic in the size of a near-duplicate cluster. `components` avoids enumerating the pairs.
        """
        similarity = self._similarity

        def find_pairs(
            doc_ids: list[int], shingle_sets: list[np.ndarray]
        ) -> list[tuple]:
            matches = signature_tree.find_similar_pairs(
                shingle_sets, similarity.percent
            )
            return [
                (*sorted((doc_ids[left], doc_ids[right])), *sizes)
                for left, right, *sizes in matches
            ]

        members = self._members.withColumns(
            {"label": F.col("doc_id"), "stray_slices": F.col("slices")}
        )
        cell_pairs = self._in_cells(
            members,
            _grid_cells(F.lit(True)),
            find_pairs,
            ("left_id", "right_id", "n_shared", "n_union"),
        )
        return cell_pairs.where("left_id < right_id").distinct()

    def components(self) -> DataFrame:
        """Return `classes` with ``component_id``, the minimum ``doc_id`` in the document's connected component.

        The slices of a large block are first compared in a ring, which connects a near-duplicate cluster at linear
        cost. Only the outliers left outside the block's main component are then compared with all other members.
        """
        roots = find_min_reachable(
            self._spanning_links(
                self._members.withColumn("label", F.col("doc_id")), _ring_cells()
            )
        )
        sliced_members = self._members.where("slices > 1")
        if not sliced_members.isEmpty():
            unresolved_members = self._with_strays(
                stored(_with_component_label(sliced_members, "doc_id", roots, "label"))
            )
            extra_edges = self._spanning_links(
                unresolved_members, _grid_cells(F.col("label") != F.col("main"))
            )
            if not extra_edges.isEmpty():
                roots = find_min_reachable(roots.union(extra_edges))
        labeled = _with_component_label(
            self._classes, "class_id", roots, "component_id"
        )
        return labeled.select(*self._classes.columns, "component_id")

    def _shared_blocks(self, members: DataFrame) -> DataFrame:
        """Filter to blocks with at least two members, and add each block's number of ``slices``."""
        block_sizes = members.groupBy("block").agg(
            F.count("*").alias("size"), F.sum("load").alias("load")
        )
        n_slices = F.least("size", F.ceil(F.col("load") / self._slice_shingles)).alias(
            "slices"
        )
        return stored(
            join_lookup(
                members,
                stored(block_sizes.where("size > 1").select("block", n_slices)),
                ["block"],
                "inner",
            )
        )

    def _with_strays(self, members: DataFrame) -> DataFrame:
        """Filter to blocks with multiple labels, and add ``main`` and ``stray_slices``.

        ``main`` is the label with the largest load. ``stray_slices`` is the number of slices needed for the outliers,
        the members with any other label.
        """
        label_loads = members.groupBy("block", "label").agg(F.sum("load").alias("load"))
        block_stats = label_loads.groupBy("block").agg(
            F.max_by("label", "load").alias("main"),
            F.ceil((F.sum("load") - F.max("load")) / self._slice_shingles).alias(
                "stray_slices"
            ),
        )
        return join_lookup(
            members, stored(block_stats.where("stray_slices > 0")), ["block"], "inner"
        )

    def _spanning_links(self, members: DataFrame, cells: Column) -> DataFrame:
        percent = self._similarity.percent

        def find_edges(
            labels: list[int], shingle_sets: list[np.ndarray]
        ) -> list[tuple]:
            return signature_tree.find_spanning_links(shingle_sets, labels, percent)

        return stored(self._in_cells(members, cells, find_edges, ("node", "parent")))

    def _in_cells(
        self, members: DataFrame, cells: Column, match_fn, output_cols: tuple[str, ...]
    ) -> DataFrame:
        """Shuffle each member's text to its cells, then apply `match_fn` to each cell's labels and shingle sets."""
        similarity = self._similarity

        def join_cells(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batches.slice_by_group(record_batches, "cell", "text"):
                labels = chunk["label"].to_pylist()
                shingle_sets = [
                    shingles
                    for part in batches.slices([chunk])
                    for shingles in similarity.sets(part["text"])
                ]
                bounds = pairwise(batches.find_run_bounds(chunk["cell"].to_numpy()))
                if matches := [
                    row
                    for start, end in bounds
                    for row in match_fn(labels[start:end], shingle_sets[start:end])
                ]:
                    yield pa.record_batch(
                        list(np.array(matches, np.int64).T), names=output_cols
                    )

        assignments = stored(members.select("doc_id", "label", cells.alias("cells")))
        exploded = join_lookup(
            self._texts, assignments, ["doc_id"], "inner"
        ).withColumn("cell", F.explode("cells"))
        partitioned = (
            exploded.select("cell", "label", "text")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        return partitioned.mapInArrow(
            join_cells, ", ".join(f"{name} long" for name in output_cols)
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each connected component, preserving all input columns.

    Among rows that share a ``doc_id``, the one whose text sorts first is kept. Rows with a null ``doc_id`` are all kept.
    """
    by_doc_id = (
        JaccardJoin(documents, similarity)
        .components()
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_doc_id.agg(
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    ids_to_dedupe = stored(id_stats.where("NOT stays OR n_rows > 1"))
    join_on_doc_id = LookupJoin(documents, ["doc_id"], nulls_equal=True)
    unique_docs = join_on_doc_id(documents, ids_to_dedupe.select("doc_id"), "left_anti")
    if ids_to_dedupe.where("stays").isEmpty():
        return unique_docs
    duplicate_id_docs = join_on_doc_id(
        documents, ids_to_dedupe.where("stays").select("doc_id"), "left_semi"
    )
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_set_profiles(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, digest, prefix and minimum prefix overlap with any similar set (``needed``)."""
    broadcast_levels = corpus.sparkSession.sparkContext.broadcast(
        _estimate_boilerplate_levels(corpus, similarity)
    )

    def compute_profiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        levels = broadcast_levels.value
        for chunk in batches.slices(record_batches):
            shingle_sets = similarity.sets(chunk["text"])
            ordered_sets = (
                shingles[
                    np.argsort(
                        levels[shingles & (_BOILERPLATE_SLOTS - 1)], kind="stable"
                    )
                ]
                for shingles in shingle_sets
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "needed": [
                        similarity.margin(similarity.least_overlap(len(shingles)))
                        for shingles in shingle_sets
                    ],
                    "prefix": batches.to_list_array(
                        [
                            shingles[: similarity.prefix_size(len(shingles))]
                            for shingles in ordered_sets
                        ]
                    ),
                }
            )

    return corpus.mapInArrow(
        compute_profiles,
        "doc_id long, n_shingles long, digest binary, needed long, prefix array<long>",
    )


def _estimate_boilerplate_levels(
    corpus: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Estimate the log2 document frequency per hash slot, from shingles that recur within a batch. Most slots are 0."""

    def count_frequent_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.slices(record_batches):
            shingles, doc_counts = np.unique(
                np.concatenate(similarity.sets(chunk["text"])), return_counts=True
            )
            yield pa.record_batch(
                {
                    "token": shingles[doc_counts > 2],
                    "holders": doc_counts[doc_counts > 2],
                }
            )

    counts = corpus.select("text").mapInArrow(
        count_frequent_shingles, "token long, holders long"
    )
    totals = counts.groupBy("token").agg(F.sum("holders").alias("holders"))
    top_shingles = (
        totals.orderBy(F.desc("holders"), "token")
        .limit(_BOILERPLATE_SHINGLES)
        .toArrow()
    )
    levels = np.zeros(_BOILERPLATE_SLOTS, np.uint8)
    slots = top_shingles["token"].to_numpy() & (_BOILERPLATE_SLOTS - 1)
    np.maximum.at(
        levels, slots, np.log2(top_shingles["holders"].to_numpy()).astype(np.uint8)
    )
    return levels


def _classes(profiles: DataFrame) -> DataFrame:
    by_digest = profiles.where("n_shingles > 0").groupBy("digest")
    duplicate_sets = by_digest.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    ).where("first < last")
    joined = join_lookup(
        profiles.select("doc_id", "n_shingles", "digest"),
        stored(duplicate_sets.drop("last")),
        ["digest"],
    )
    class_id = F.when(F.isnotnull("doc_id"), F.coalesce("first", "doc_id"))
    return joined.select("doc_id", "n_shingles", class_id.alias("class_id"))


def _assign_blocks(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each class representative to its blocks, returning ``block``, ``doc_id`` and ``load``."""
    tokens = profiles.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode("prefix").alias("token")
    )
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("block")
    )
    shared_tokens = stored(token_counts.where("holders > 1"))
    postings = LookupJoin(shared_tokens, ["token"], weight="holders").shuffled(
        tokens, shared_tokens, "inner"
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    running_counts = (
        postings.groupBy("doc_id", "holders", "block")
        .count()
        .withColumn("reach", F.sum("count").over(by_frequency_desc))
    )

    min_overlaps = profiles.groupBy("doc_id").agg(
        F.min("needed").alias("needed"), F.max("n_shingles").alias("n_shingles")
    )
    representatives = min_overlaps.join(
        classes.where("doc_id = class_id").hint("merge"), "doc_id", "left_semi"
    )
    joined = running_counts.join(representatives.hint("merge"), "doc_id").where(
        "reach >= needed"
    )
    return joined.select(
        "block", "doc_id", F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
    ).distinct()


def _with_component_label(
    df: DataFrame, node_col: str, roots: DataFrame, label_col: str
) -> DataFrame:
    return join_lookup(df, roots.toDF(node_col, label_col), [node_col]).withColumn(
        label_col, F.coalesce(label_col, node_col)
    )


def _slice_index(count_col: str, shift: int = 0) -> Column:
    return (F.pmod(F.xxhash64("doc_id"), F.col(count_col)) + shift) % F.col(count_col)


def _ring_cells() -> Column:
    """Return the cell IDs for a member's own slice and the next slice in the ring."""
    return F.array_distinct(
        F.array(
            *(F.xxhash64("block", _slice_index("slices", shift)) for shift in (0, 1))
        )
    )


def _grid_cells(is_outlier: Column) -> Column:
    """Return a member's cell IDs in a ``stray_slices`` by ``slices`` grid.

    Every member is replicated across its grid column, and outliers are also replicated across their grid row.
    """
    rows, columns = (
        F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)
        for count_col in ("stray_slices", "slices")
    )
    column_cells = F.transform(
        rows, lambda row: F.xxhash64("block", row, _slice_index("slices"))
    )
    row_cells = F.transform(
        columns,
        lambda column: F.xxhash64("block", _slice_index("stray_slices"), column),
    )
    return F.when(is_outlier, F.array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
