"""Test the Jaccard join and its signature trees against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import signature_tree
from stridelake.llm.components import find_min_reachable
from stridelake.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    apply_random_edits,
    assign_ids,
    generate_text,
)

SETS = st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1, max_size=14)


def to_sorted_arrays(sets):
    return [np.array(sorted(tokens)) for tokens in sets]


def distinct_words(prefix, count):
    return " ".join(f"{prefix}{index}" for index in range(count))


def corpus():
    """Build a corpus for the similarity tests.

    It includes near-duplicates above and below the threshold, a chain of overlapping documents, shared
    boilerplate followed by unique text, and edge cases.
    """
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    chain_words = generate_text(3, 500).split()
    return assign_ids(
        [
            *(apply_random_edits(original, seed, seed % 6) for seed in range(60)),
            *[original.upper()] * 30,
            *(
                " ".join(chain_words[start : start + 100])
                for start in range(0, 400, 10)
            ),
            *(
                f"{boilerplate} {generate_text(seed, 10 + seed % 20)}"
                for seed in range(100, 140)
            ),
            *(distinct_words("exact", count) for count in (104, 79)),
            *(distinct_words("below", count) for count in (104, 78)),
            *("a b c", "A\tB\nC", "a b b c", "a b c d", "é b c", "É b c"),
            *EDGE_CASE_TEXTS * 2,
        ]
    )


@pytest.mark.parametrize("bits", [4, signature_tree.SIGNATURE_BITS])
@settings(deadline=None, database=None)
@given(SETS, st.sampled_from([30, 50, 75, 100]))
def test_dual_traversal_finds_all_pairs_despite_signature_collisions(
    bits, sets, percent
):
    expected = brute_force.similar_pairs(dict(enumerate(sets)), percent)
    component_ids = brute_force.connected_components(range(len(sets)), expected)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(signature_tree, "SIGNATURE_BITS", bits)
        actual = [
            (*sorted(pair[:2]), *pair[2:])
            for pair in signature_tree.find_similar_pairs(
                to_sorted_arrays(sets), percent
            )
        ]
        links = signature_tree.find_spanning_links(
            to_sorted_arrays(sets), range(len(sets)), percent
        )
    assert sorted(actual) == sorted(expected)
    assert dict(links) == {
        node: root for node, root in component_ids.items() if node != root
    }


@pytest.mark.parametrize(("own_tokens", "n_links"), [(2, 499), (30, 0)])
def test_avoids_quadratic_comparisons_for_near_duplicates_and_boilerplate(
    monkeypatch, own_tokens, n_links
):
    sets = [
        {*range(100), *range(100 * index, 100 * index + own_tokens)}
        for index in range(1, 501)
    ]
    calls = []
    original_may_be_similar = signature_tree.may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "may_be_similar",
        lambda *args: calls.append(1) or original_may_be_similar(*args),
    )
    assert (
        len(signature_tree.find_spanning_links(to_sorted_arrays(sets), range(500), 75))
        == n_links
    )
    assert len(calls) < 10 * len(sets)


@settings(deadline=None, database=None)
@given(st.integers(1, 3000), st.integers(1, 3000), st.integers(1, 100))
def test_prefixes_of_similar_sets_meet_minimum_overlap(left_size, right_size, percent):
    config = SimilarityConfig(percent=percent)
    overlap = -(-percent * (left_size + right_size) // (100 + percent))
    if overlap <= min(left_size, right_size):
        prefix_overlap = min(
            config.prefix_size(size) - (size - overlap)
            for size in (left_size, right_size)
        )
        assert (
            prefix_overlap
            >= max(
                config.margin(config.least_overlap(size))
                for size in (left_size, right_size)
            )
            >= 1
        )


def test_pairs_and_components_match_brute_force_with_sliced_blocks(shuffling):
    rows = corpus()
    join = JaccardJoin(documents(shuffling, rows), slice_shingles=6 * 1024)
    expected = brute_force.components(rows)
    assert_rows(join.components().drop("class_id"), expected)

    min_id_by_shingles = {
        brute_force.shingles(text): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    assert_rows(
        join.pairs(),
        brute_force.similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_id_by_shingles.items()}
        ),
    )
    component_by_text = {text: row[2] for (_, text), row in zip(rows, expected)}
    assert (
        component_by_text[distinct_words("exact", 104)]
        == component_by_text[distinct_words("exact", 79)]
    )
    assert (
        component_by_text[distinct_words("below", 104)]
        != component_by_text[distinct_words("below", 78)]
    )


def test_handles_long_texts_duplicate_rows_and_null_ids(small):
    long_text = generate_text(4, 300_000)
    rows = [
        (5, long_text),
        (3, apply_random_edits(long_text, 1, 1000)),
        (1, long_text[: len(long_text) // 2]),
        (8, "x y"),
        (8, "x y"),
        (9, "X Y"),
    ]
    components_df = JaccardJoin(documents(small, [*rows, (None, "x y")])).components()
    assert_rows(
        components_df.drop("class_id"), [*brute_force.components(rows), (None, 1, None)]
    )


def test_long_chain_forms_single_component(small):
    nodes = random.Random(0).sample(range(1000), 100)
    edges_df = documents(
        small,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] * 2,
        "node long, parent long",
    )
    assert_rows(
        find_min_reachable(edges_df.select("node", "parent")),
        [(node, min(nodes)) for node in sorted(nodes)[1:]],
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(percent=0)
