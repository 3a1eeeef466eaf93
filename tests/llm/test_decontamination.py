"""Test benchmark decontamination against a brute-force lookup of every window."""

import pytest

from stridelake.llm import decontamination
from stridelake.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_rows,
    documents,
    assign_ids,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (10, f"{generate_text(2, 5)} {BENCHMARK_ITEM[:100]}"),
    (9, "Short, but WHOLE item"),
    (2, "Zebra"),
    (3, "two words"),
    (4, "straße ΟΔΟΣ École 😀"),
    (5, "a " * 12),
    (None, "an item without id"),
    (6, None),
    (7, "?! ..."),
]


def assert_contamination_matches(session, rows, items, width=10):
    result_df = find_contamination(
        documents(session, rows),
        documents(session, items, "item_id long, text string"),
        width,
    )
    expected = brute_force.contamination(rows, items, width)
    assert_rows(
        result_df.drop("text_hash"),
        [
            (
                doc_id,
                n_words,
                brute_force.contiguous_ranges(hits),
                len(hits),
                item_ids,
                bool(hits),
            )
            for doc_id, n_words, hits, item_ids in expected
        ],
    )
    return result_df


def test_finds_all_matches_and_ignores_near_misses(shuffling, monkeypatch):
    intermediate_dfs = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: intermediate_dfs.append(df) or original_stored(df),
    )
    words = BENCHMARK_ITEM.split()
    rows = assign_ids(
        [
            *(
                f"{generate_text(prefix_length, prefix_length)} {'-'.join(words[3:14]).upper()}"
                for prefix_length in range(235, 262)
            ),
            *(
                " ".join(words[start : start + count])
                for start in (0, 20)
                for count in (9, 10)
            ),
            " ".join([*words[:9], "other", *words[10:19]]),
            f"{BENCHMARK_ITEM} {BENCHMARK_ITEM}",
            *(
                "short but whole item",
                "but whole item",
                "ZEBRA",
                "zebras two",
                "x two_words",
                "An item without id",
            ),
            *("straße ΟΔΟΣ.École 😀", "STRASSE ΟΔΟΣ École 😀", "straße ΟΔΟΣ école 😀"),
            *EDGE_CASE_TEXTS,
        ]
    )
    for df in (
        assert_contamination_matches(shuffling, rows, BENCHMARK_ITEMS),
        *intermediate_dfs,
    ):
        assert_native_plan(df)


def test_handles_long_texts_duplicate_rows_and_null_ids(small):
    rows = [
        (1, f"{generate_text(3, 300_000)} {BENCHMARK_ITEM}"),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (2, "clean"),
        (None, "zebra"),
        (None, "clean"),
    ]
    assert_contamination_matches(small, [*rows, (3, "a " * 20_000)], BENCHMARK_ITEMS)


def test_handles_short_windows_with_small_vocabulary(small):
    items = [(seed, generate_text(-seed, seed % 9 + 3, 4)) for seed in range(100, 120)]
    assert_contamination_matches(
        small,
        assign_ids(generate_text(seed, 30, 4) for seed in range(40)),
        items,
        width=5,
    )


def test_empty_benchmark_flags_no_documents(small):
    assert_contamination_matches(small, assign_ids(EDGE_CASE_TEXTS), [])


def test_rejects_zero_window_size(small):
    with pytest.raises(ValueError, match="word"):
        find_contamination(small.range(0), small.range(0), window_words=0)
