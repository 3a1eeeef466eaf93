"""Cross-document passage deduplication that matches text against suffix automata built from reference shards."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import batches
from stridelake.llm.excerpts import (
    EXCERPT_SCHEMA,
    Windows,
    find_candidate_excerpts,
    with_repeated_spans,
)
from stridelake.llm.expressions import SPANS_TYPE
from stridelake.llm.steps import broadcast_object, stored, texts

# Maximum size of a passage in the broadcast shard. Together with the passage count, this bounds the broadcast size.
BROADCAST_PASSAGE_BYTES = 4096


def remove_copied_passages(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 1 << 16,
    broadcast_passages: int = 128,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly against the original input. Candidate duplicate text is
    partitioned into reference shards (see `excerpts`), each with its own suffix automaton. The `broadcast_passages`
    most frequent passages form a broadcast shard, so their duplicates are resolved map-side. The total size of the
    other shards grows with the corpus, so each is built by the task that receives its candidate duplicates.

    Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (the removed word ranges) and ``text``, with
    each span and its trailing whitespace removed.

    Null text is treated as empty. Rows with a null ``doc_id`` cannot be ordered, so they are left unchanged and
    cause no removals elsewhere. Rows that share a ``doc_id`` are treated as one document: spans found in any of them
    are removed from all of them.
    """
    corpus = texts(documents)
    windows = Windows(
        min_words,
        shard_words,
        units=batches.word_hashes,
        split=bytes.split,
        join=b" ".join,
    )
    excerpts = stored(find_candidate_excerpts(corpus, windows, within_documents=False))
    automaton_bc = broadcast_object(
        documents.sparkSession,
        _build_frequent_passage_automaton(excerpts, broadcast_passages),
    )
    prefiltered_df = excerpts.mapInArrow(
        lambda rows: _prefilter_excerpts(rows, automaton_bc.value, min_words),
        EXCERPT_SCHEMA,
    )
    partition_key = F.when(
        F.isnull("content"), F.xxhash64("doc_id", "start")
    ).otherwise(F.col("block"))
    spans_df = with_repeated_spans(
        corpus,
        prefiltered_df.withColumn("block", partition_key),
        windows,
        lambda shards: _match_shards(shards, min_words),
    )
    return spans_df.mapInArrow(
        _remove_spans, f"doc_id long, n_words long, spans {SPANS_TYPE}, text string"
    )


class SuffixAutomaton:
    """A word-level suffix automaton that tracks the first document containing each substring (Blumer et al., 1985)."""

    def __init__(self):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_docs = [0]
        self._last = 0

    def add(self, words: Sequence[bytes], doc_id: int) -> None:
        """Append `words`, followed by an empty separator word that no match can cross.

        Documents must be added in ascending ``doc_id`` order.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_docs = self._first_docs
        last = self._last
        for word in (*words, b""):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_docs.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_docs.append(first_docs[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        self._last = last

    def copied_windows(
        self, words: Sequence[bytes], doc_id: int, ngram_size: int
    ) -> list[bool]:
        """Return, for each n-gram in `words`, whether it occurs in a document before `doc_id`.

        ``match_length`` is the matching statistic: the length of the longest indexed substring ending at the current
        word. The traversal stays in the state for the last `ngram_size` words, because that n-gram may first occur
        in an earlier document than the longer match does.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_docs = self._first_docs
        state = match_length = 0
        is_copied = []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            while match_length > ngram_size and lengths[links[state]] >= ngram_size:
                state = links[state]
            is_copied.append(match_length >= ngram_size and first_docs[state] < doc_id)
        return is_copied[ngram_size - 1 :]


def _build_frequent_passage_automaton(
    excerpts: DataFrame, max_passages: int
) -> SuffixAutomaton:
    originals = excerpts.where(
        F.col("is_first") & (F.length("content") <= BROADCAST_PASSAGE_BYTES)
    )
    top_passages = (
        originals.orderBy(F.desc("holders"), "doc_id", "start")
        .limit(max_passages)
        .select("doc_id", "content")
    )
    automaton = SuffixAutomaton()
    for doc_id, content in sorted(top_passages.collect()):
        automaton.add(bytes(content).split(), doc_id)
    return automaton


def _prefilter_excerpts(
    rows: Iterator[pa.RecordBatch], automaton: SuffixAutomaton, ngram_size: int
) -> Iterator[pa.RecordBatch]:
    """Set ``content`` to null for fully duplicated excerpts. The originals remain for others to match against."""

    def is_duplicate(content: bytes, doc_id: int) -> bool:
        first_ngram = content.split(maxsplit=ngram_size)[:ngram_size]
        return automaton.copied_windows(first_ngram, doc_id, ngram_size)[0] and all(
            automaton.copied_windows(content.split(), doc_id, ngram_size)
        )

    for batch in batches.slices(rows, "content"):
        excerpts = zip(batch["content"].to_pylist(), batch["doc_id"].to_pylist())
        remaining = pa.array(
            [
                None if is_duplicate(content, doc_id) else content
                for content, doc_id in excerpts
            ],
            pa.binary(),
        )
        yield batch.drop_columns("content").append_column("content", remaining)


def _match_shards(shards: pa.RecordBatch, ngram_size: int) -> np.ndarray:
    """Return a mask of the n-grams that occur in an earlier document within the same shard.

    Excerpts are processed in order, and those with new n-grams are indexed for later excerpts to match against.
    """
    doc_ids = shards["doc_id"].to_pylist()
    contents = shards["content"].to_pylist()
    mask = []
    for start, end in pairwise(batches.find_run_bounds(shards["block"].to_numpy())):
        automaton = SuffixAutomaton()
        for doc_id, content in zip(doc_ids[start:end], contents[start:end]):
            words = content.split()
            if doc_id == doc_ids[start]:
                is_copied = [False] * (len(words) - ngram_size + 1)
            else:
                is_copied = automaton.copied_windows(words, doc_id, ngram_size)
            if doc_id < doc_ids[end - 1] and not all(is_copied):
                automaton.add(words, doc_id)
            mask += is_copied
    return np.array(mask, bool)


def _remove_spans(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slices(rows):
        text = batches.to_utf8_bytes(batch["text"])
        word_starts, _ = batches.find_true_runs(
            text.in_class(batches.NOT_SPACE), text.bounds
        )
        word_bounds = np.searchsorted(word_starts, text.bounds)
        contents, spans = (
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["spans"].to_pylist(),
        )
        for row in np.flatnonzero(batch["spans"].value_lengths()):
            offsets = np.append(
                word_starts[word_bounds[row] : word_bounds[row + 1]] - text.bounds[row],
                len(contents[row]),
            )
            n_words = len(offsets) - 1
            spans[row] = [
                {**span, "end": min(span["end"], n_words)}
                for span in spans[row]
                if span["start"] < n_words
            ]
            kept_bounds = [
                0,
                *(
                    offsets[span[field]]
                    for span in spans[row]
                    for field in ("start", "end")
                ),
                offsets[-1],
            ]
            contents[row] = b"".join(
                contents[row][start:end]
                for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_bounds),
                "spans": pa.array(spans, batch["spans"].type),
                "text": pa.array(contents, pa.binary()).view(pa.string()),
            }
        )
