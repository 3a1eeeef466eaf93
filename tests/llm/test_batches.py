"""The array helpers that tasks share."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import batches
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("abAé\x00 \n\x0b\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts, fold_case):
    column = pa.array(["before", *texts], pa.string()).slice(1)
    hashes = batches.word_hashes(batches.to_utf8_bytes(column), fold_case=fold_case)
    words = [
        brute_force.words(brute_force.ascii_lower(text) if fold_case else text)
        for text in texts
    ]
    assert hashes.sizes().tolist() == list(map(len, words))
    pairs = set(
        zip((word for of_text in words for word in of_text), hashes.values.tolist())
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=60))
def test_windows_of_any_width_have_equal_hashes_exactly_if_they_are_equal(units):
    pairs = set()
    for width in range(1, 20):
        hashes = batches.window_hashes(np.array(units, np.uint8), width).tolist()
        pairs.update(
            zip(brute_force.sliding_windows(tuple(units), width), hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 5), max_size=40), st.integers(1, 9), st.integers(1, 20))
def test_groups_stay_whole_across_batches(keys, batch_rows, size):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["abc"] * len(keys), pa.string()),
        }
    )
    pieces = [
        piece["key"].to_pylist()
        for piece in batches.slice_by_group(
            table.to_batches(batch_rows), "key", "text", size
        )
    ]
    assert [key for piece in pieces for key in piece] == sorted(keys)
    assert all(pieces) and sum(len(set(piece)) for piece in pieces) == len(set(keys))
