"""Test that tokenization and sequence packing preserve token IDs and respect all capacity limits."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from stridelake.llm.queries import TOKENIZER_FILE
from stridelake.llm.tokenizing import TOKEN_ID_DTYPE, CachingEncoder, tokenize_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    assign_ids,
    generate_text,
)


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit(lengths, capacity):
    sequences, offsets = [], []
    for length in lengths:
        residuals = [
            capacity.limits()
            - [
                sum(sequence) + length,
                len(sequence) + 1,
                sum(n * n for n in sequence) + length**2,
            ]
            for sequence in sequences
        ]
        norms = {
            index: np.dot(capacity.weights, (residual / capacity.limits()) ** 2)
            for index, residual in enumerate(residuals)
            if min(residual) >= 0
        }
        best_index = min(norms, key=norms.get, default=len(sequences))
        sequences += [[]] * (best_index == len(sequences))
        offsets.append(sum(sequences[best_index]))
        sequences[best_index].append(length)
    return len(sequences), offsets


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x85",
        "\x1c",
        "the",
        "'s",
        "'",
        "12",
        "é",
        "😀",
        "!",
        "<|endoftext|>",
        "\x00",
    ]
    samples = [
        *EDGE_CASE_TEXTS,
        " ",
        "a",
        *(
            "".join(random.Random(seed).choices(parts, k=seed % 15))
            for seed in range(3000)
        ),
    ]
    encoder = CachingEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for texts in (samples, samples[::-1], [None], ["a"]):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            ids.tolist() for ids in np.split(encoded.values, encoded.bounds[1:-1])
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_tokenizes_word_once_regardless_of_trailing_punctuation():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    recorded_texts = []

    class TokenizerSpy:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **kwargs):
            recorded_texts.extend(texts)
            return tokenizer.encode_batch_fast(texts, **kwargs)

    encoder = CachingEncoder(tokenizer.to_str())
    encoder._tokenizer = TokenizerSpy()
    for text in ("a trail, trail. trail!! trail", "the trail?\nNo trail;"):
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert "".join(recorded_texts).count("trail") == 1


@pytest.mark.parametrize("added", [[], ["<a.b>"]])
def test_splitting_on_punctuation_matches_full_text_tokenization(added):
    # The invalid UTF-8 bytes are synthetic test data.
    parts = [
        b"\xc3",
        b"\xff",
        *map(
            str.encode, [*" \n.,!?;:'é1", "  ", "the", "'s", "<a.b>", "<|endoftext|>"]
        ),
    ]
    samples = [
        b"".join(random.Random(seed).choices(parts, k=seed % 15))
        for seed in range(3000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.add_special_tokens(added)
    encoded = CachingEncoder(tokenizer.to_str()).encode(
        pa.array(samples).view(pa.string())
    )
    expected = [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in samples
    ]
    assert [
        ids.tolist() for ids in np.split(encoded.values, encoded.bounds[1:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 32), max_size=30),
    st.integers(1, 6),
    st.sampled_from([0.25, 0.5, 1.0]),
)
def test_best_fit_matches_brute_force(lengths, max_documents, attention):
    capacity = SequenceCapacity(
        32, max_documents, attention, weights=(1.0, 2**0.5, 3**0.5)
    )
    sequence_ids, offsets = pack_best_fit(np.array(lengths, np.int64), capacity)
    assert (len(set(sequence_ids)), offsets.tolist()) == reference_best_fit(
        lengths, capacity
    )


def test_sequence_count_is_within_one_percent_of_lower_bound():
    lengths = np.sort(
        np.random.default_rng(0).lognormal(6.3, 1.0, 10_000).astype(np.int64) % 1024 + 1
    )[::-1]
    assert (
        pack_best_fit(lengths, SequenceCapacity())[0].max() + 1
        <= 1.01 * lengths.sum() / 1024
    )


def test_documents_round_trip_through_packed_sequences(shuffling):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    samples = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        *(generate_text(n, n) for n in range(60)),
        generate_text(1, 60_000),
    ]
    rows = [*assign_ids(samples), (None, "no id"), (999, "twice"), (999, "twice")]
    pieces_df = tokenize_pieces(
        documents(shuffling, rows), tokenizer_file(), end_id=2, max_tokens=64
    )
    packed_df = pack_pieces(
        pieces_df, SequenceCapacity(tokens=64, documents=3), shard_pieces=500
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 64 and len(row.doc_ids) <= 3
        for row in sequences.values()
    )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.piece == 0 or (row.length, row.start) == (
            64,
            len(actual[row.doc_id]),
        )
        actual[row.doc_id] += np.frombuffer(
            sequences[row.sequence_id].ids, TOKEN_ID_DTYPE
        )[row.offset :][: row.length].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    assert actual == expected
    assert_rows(
        pack_pieces(
            packed_df.repartition(5),
            SequenceCapacity(tokens=64, documents=3),
            shard_pieces=500,
        ),
        packed_df.collect(),
    )


@pytest.mark.parametrize("length", [None, 1025])
def test_rejects_null_or_oversized_piece_length(small, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            documents(small, [(1, 0, length)], "doc_id long, piece int, length long")
        )
