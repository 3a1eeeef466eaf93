"""Tests for removing repeated bytes and copied passages, checked against a brute-force sliding-window reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.llm import suffix_array
from stridelake.llm.excerpts import Windows, find_candidate_excerpts
from stridelake.llm.steps import texts
from stridelake.llm.substring_dedup import SuffixAutomaton, remove_copied_passages
from stridelake.llm.suffix_array import SuffixSorter, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.brute_force import drop_positions, contiguous_ranges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    apply_random_edits,
    assign_ids,
    generate_text,
)


def corpus():
    """Build a corpus of duplicates, a shared passage, periodic texts, and matches close to the window width."""
    original = generate_text(1, 200)
    passage = generate_text(2, 70)
    boundary_text = generate_text(3, 60)
    return assign_ids(
        [
            *[original] * 8,
            *(apply_random_edits(original, seed, 2) for seed in range(8)),
            *(
                f"{generate_text(seed, seed % 30)}\n{passage}  {generate_text(-seed, 20, 9)}"
                for seed in range(100, 140)
            ),
            *(
                (generate_text(period, 30)[:period] * 200)[: 100 + period + extra]
                for period in range(1, 110, 3)
                for extra in (-1, 0)
            ),
            *(boundary_text[:length] for length in (99, 100, 101)),
            *(" ".join(boundary_text.split()[-count:]) for count in (49, 50, 51)),
            *("é" * 60 + suffix for suffix in "èê"),
            *(generate_text(seed, 150, 2) for seed in range(5)),
            *EDGE_CASE_TEXTS * 2,
        ]
    )


def assert_bytes_removed(session, rows, width=100, **options):
    removed = brute_force.find_duplicate_byte_positions(
        [row for row in rows if row[0] is not None], width
    ) | {None: set()}
    contents = (
        (doc_id, (text or "").encode(), removed[doc_id]) for doc_id, text in rows
    )
    expected = [
        (
            doc_id,
            len(raw),
            contiguous_ranges(positions),
            bytes(drop_positions(raw, positions)),
        )
        for doc_id, raw, positions in contents
    ]
    assert_rows(
        remove_repeated_bytes(documents(session, rows), width, **options), expected
    )


def assert_words_removed(session, rows, width=50, **options):
    removed = brute_force.find_duplicate_word_positions(
        [row for row in rows if row[0] is not None], width
    ) | {None: set()}
    contents = (
        (doc_id, brute_force.words(text), removed[doc_id]) for doc_id, text in rows
    )
    expected = [
        (
            doc_id,
            len(words),
            contiguous_ranges(positions),
            drop_positions(words, positions),
        )
        for doc_id, words, positions in contents
    ]
    actual_df = remove_copied_passages(documents(session, rows), width, **options)
    assert_rows(
        actual_df.withColumn("text", F.regexp_extract_all("text", F.lit(r"\S+"), 0)),
        expected,
    )


PARAMETRIZE_BYTES_AND_WORDS = pytest.mark.parametrize(
    "assert_removed", [assert_bytes_removed, assert_words_removed]
)


def test_difference_cover_generates_all_residues():
    cover = suffix_array.DIFFERENCE_COVER
    period = suffix_array.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 17, b"ab", b"\x00", b"\xff"]), min_size=1, max_size=50
    ),
    st.integers(1, 60),
    st.data(),
)
def test_concatenated_buckets_form_suffix_array(chunks, depth, data):
    text = b"".join(chunks).ljust(depth, b"a")
    suffixes = np.arange(
        0, len(text) - depth + 1, data.draw(st.sampled_from([1, 3, 40]))
    )
    buckets = list(SuffixSorter(text, suffixes, depth).buckets(bucket_size=8))
    order, is_group_start = (np.concatenate(parts).tolist() for parts in zip(*buckets))
    prefixes = [text[start : start + depth] for start in suffixes[order]]
    assert sorted(order) == list(range(len(suffixes))) and prefixes == sorted(prefixes)
    assert is_group_start == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25), max_size=5),
    st.integers(1, 5),
)
def test_suffix_automaton_flags_windows_seen_in_earlier_documents(sequences, width):
    automaton, seen = SuffixAutomaton(), set()
    for doc_id, words in enumerate(sequences, start=-2):
        automaton.add(words, doc_id)
    for doc_id, words in enumerate(sequences, start=-2):
        doc_windows = brute_force.sliding_windows(tuple(words), width)
        assert automaton.copied_windows(words, doc_id, width) == [
            window in seen for window in doc_windows
        ]
        seen.update(doc_windows)


def test_byte_dedup_is_exact_with_skewed_anchors(shuffling):
    assert_bytes_removed(shuffling, corpus(), block_suffixes=400)


@pytest.mark.parametrize("broadcast_passages", [0, 3])
def test_passage_dedup_is_exact_with_skewed_anchors(shuffling, broadcast_passages):
    assert_words_removed(
        shuffling, corpus(), shard_words=150, broadcast_passages=broadcast_passages
    )


@PARAMETRIZE_BYTES_AND_WORDS
def test_short_window_with_small_vocabulary(small, assert_removed):
    assert_removed(
        small, assign_ids(generate_text(seed, 40, 3) for seed in range(20)), 7
    )


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_long_texts_duplicate_rows_and_null_ids(small, assert_removed):
    long_text = generate_text(4, 200_000)
    duplicate_text = generate_text(5, 80)
    rows = [
        (1, long_text),
        (2, apply_random_edits(long_text[300_000:700_000], 1, 50)),
        (3, "a " * 100_000),
        (4, "a " * 60),
    ]
    assert_removed(
        small,
        [
            *rows,
            (7, duplicate_text),
            (7, duplicate_text),
            (None, duplicate_text),
            (8, duplicate_text),
            (8, duplicate_text),
        ],
    )


def test_handles_duplicate_text_exceeding_task_batch_size(session_with):
    single_partition_session = session_with(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    assert_words_removed(
        single_partition_session,
        assign_ids(generate_text(seed % 400, 500) for seed in range(1000)),
    )


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_empty_input(small, assert_removed):
    assert_removed(small, [])


def test_removal_preserves_whitespace_and_clamps_spans_for_duplicate_ids(small):
    rows = [(1, "b c d"), (2, "a\n\nb  c\td e\n"), (2, "x y")]
    actual_df = remove_copied_passages(documents(small, rows), 3).select(
        "spans", "text"
    )
    assert_rows(actual_df, [([], "b c d"), ([(1, 4)], "a\n\ne\n"), ([(1, 2)], "x ")])


def test_common_passage_does_not_skew_blocks_and_unique_text_is_not_shuffled(small):
    passage = generate_text(1, 40)
    rows = [(seed, f"{generate_text(seed, 400)} {passage}") for seed in range(2, 600)]
    excerpts = find_candidate_excerpts(
        texts(documents(small, rows)),
        Windows(100, 2000, lambda text: text, bytes, bytes),
        True,
    )
    block_sizes = [
        row[1]
        for row in excerpts.groupBy("block")
        .agg(F.sum(F.col("end") - F.col("start")))
        .collect()
    ]
    assert max(block_sizes) < 3 * 2000 < sum(block_sizes) < 2 * len(rows) * len(passage)
