"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stridelake.llm import batches
from stridelake.llm.batches import RaggedArray
from stridelake.llm.steps import broadcast_object, texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits for the per-worker cache of token ids by word, which takes about 20 MB when full.
_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_BYTES = 32
# Number of uncached words to concatenate per tokenizer call, which is much cheaper than one call per word.
_JOINED_WORDS = 64

_VISIBLE = batches.byte_class_table(rb"[\x21-\x7E]")
# ASCII letters and digits, plus the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_WORD_START = batches.byte_class_table(rb"[A-Za-z0-9\xC3-\xDF]")
_LETTER = batches.byte_class_table(rb"[A-Za-z]")
_CLAUSE_END = batches.byte_class_table(rb"[.,!?;:\n]")


def tokenize_pieces(
    documents_df: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append `end_id`, and split into chunks of at most `max_tokens`.

    `tokenizer_path` points to a ``tokenizers`` library file, which is read on the driver and broadcast. Only a
    document's first chunk can be shorter than `max_tokens`. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text yields one chunk containing only `end_id`. Rows with a null or duplicate ``doc_id`` are
    processed normally.
    """
    if max_tokens < 1:
        raise ValueError("A piece must have room for a token")
    broadcast_encoder = broadcast_object(
        documents_df.sparkSession,
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches.release_freed_memory()
        for batch in batches.slices(record_batches):
            encoded = broadcast_encoder.value.encode(batch["text"])
            token_ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
            chunk_counts = encoded.sizes() // max_tokens + 1
            row_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
            chunk_indices = batches.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            end_offsets = (encoded.sizes() % max_tokens + 1)[
                row_indices
            ] + chunk_indices * max_tokens
            lengths = np.minimum(end_offsets, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": end_offsets - lengths,
                    "length": lengths,
                    "ids": _to_binary_array(
                        token_ids,
                        batches.sizes_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    return texts(documents_df).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids by word. Output matches the tokenizer's, without special tokens added.

    A byte-level tokenizer never merges across a space that follows a visible character or precedes a letter or
    digit, nor a letter with the punctuation after it, so text can safely be split at those positions. Other
    tokenizers receive the unsplit text.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        added_token_text = "".join(
            token["content"] for token in config.get("added_tokens", ())
        )
        self._cuts_at_spaces = _is_byte_level(config)
        self._cuts_at_punctuation = self._cuts_at_spaces and not any(
            added_token_text.encode().translate(_CLAUSE_END)
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text in `column`."""
        text = batches.to_utf8_bytes(column)
        is_boundary = np.zeros(len(text.values) + 1, bool)
        if self._cuts_at_spaces:
            is_adjacent_to_word = (
                text.in_class(_VISIBLE)[:-2] | text.in_class(_WORD_START)[2:]
            )
            is_boundary[1:-2] = (text.values[1:-1] == ord(" ")) & is_adjacent_to_word
        if self._cuts_at_punctuation:
            is_boundary[1:-1] |= (
                text.in_class(_LETTER)[:-1] & text.in_class(_CLAUSE_END)[1:]
            )
        is_boundary[text.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = _to_binary_array(text.values, word_bounds).dictionary_encode()
        id_bytes = batches.to_utf8_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return RaggedArray(
            id_bytes.values.view(TOKEN_ID_DTYPE),
            id_bytes.bounds[np.searchsorted(word_bounds, text.bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, tokenizing only the cache misses."""
        cache_entries = list(
            map(self._known.get, words.to_numpy(zero_copy_only=False).tolist())
        )
        cached_ids = pa.array(cache_entries, pa.large_binary())
        miss_indices = np.flatnonzero(
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        )
        if not len(miss_indices):
            return cached_ids
        is_joinable = self._joinable(batches.to_utf8_bytes(words.take(miss_indices)))
        miss_indices = np.concatenate(
            [miss_indices[is_joinable], miss_indices[~is_joinable]]
        )
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(_decode_utf8(new_words), int(is_joinable.sum()))
        if remaining_capacity := _MAX_CACHED_WORDS - len(self._known):
            cacheable_indices = np.flatnonzero(
                batches.to_utf8_bytes(new_words).sizes() <= _MAX_CACHED_WORD_BYTES
            )[:remaining_capacity]
            self._known.update(
                zip(
                    new_words.take(cacheable_indices).to_pylist(),
                    new_ids.take(cacheable_indices).to_pylist(),
                )
            )
        result_indices = np.arange(len(words))
        result_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, new_ids.cast(cached_ids.type)]).take(
            result_indices
        )

    def _joinable(self, words: RaggedArray) -> np.ndarray:
        """Return a mask of the words that are safe to concatenate because they never merge with a preceding word."""
        start_offsets = words.bounds[:-1]
        has_word_start = np.append(words.in_class(_WORD_START), False)[
            start_offsets + 1
        ] & (words.sizes() > 1)
        return (
            self._cuts_at_spaces
            & (words.values[start_offsets] == ord(" "))
            & has_word_start
        )

    def _tokenize(self, words: pa.Array, num_joinable: int) -> pa.Array:
        """Return the token ids of each word, concatenating the first `num_joinable` words into batches.

        Word boundaries within a batch are recovered from the tokens' byte lengths.
        """
        text = batches.to_utf8_bytes(words)
        segment_bounds = np.concatenate(
            [text.bounds[:num_joinable:_JOINED_WORDS], text.bounds[num_joinable:]]
        )
        segments = (
            _to_binary_array(text.values, segment_bounds).cast(pa.string()).to_pylist()
        )
        encoded = [
            self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[
                0
            ].ids
            for segment in segments
        ]
        token_ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        if num_joinable:
            bounds = np.searchsorted(
                np.cumsum(self._token_lengths[token_ids]), text.bounds, "right"
            )
        else:
            bounds = batches.sizes_to_bounds(np.array(list(map(len, encoded))))
        return _to_binary_array(token_ids, bounds * TOKEN_ID_DTYPE.itemsize)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            or _WORD_START[token["content"].encode()[0]]
            for token in config.get("added_tokens", ())
        )
    )


def _decode_utf8(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [word.decode(errors="replace") for word in words.to_pylist()], pa.string()
        )


def _to_binary_array(data: np.ndarray, byte_bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_bounds) - 1, buffers)
