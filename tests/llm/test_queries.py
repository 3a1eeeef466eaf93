"""Test each query on the sample tables against brute-force reference results."""

import os
import zlib
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from stridelake.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import drop_positions, contiguous_ranges, sha256
from tests.llm.corpora import assert_rows, read_rows


def sample(data_dir):
    return read_rows(data_dir, "documents", "doc_id", "text")


def test_near_duplicate_components(spark, medium_dir):
    expected = brute_force.components(sample(medium_dir))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_rows(
        queries.near_duplicate_components(spark, medium_dir).drop("class_id"), expected
    )


def test_benchmark_contamination(spark, medium_dir):
    reference_rows = brute_force.contamination(
        sample(medium_dir), read_rows(medium_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, medium_dir), expected)


def test_url_verdicts(spark, medium_dir):
    actual = {
        row.page_id: row for row in queries.url_verdicts(spark, medium_dir).collect()
    }
    pages = read_rows(medium_dir, "pages", "page_id", "url")
    assert len(actual) == len(pages)
    for page_id, url in pages:
        *expected_fields, verdict = brute_force.match_url_rule(url, queries.URL_RULES)
        assert [
            actual[page_id].host,
            actual[page_id].path,
            actual[page_id].rule,
        ] == expected_fields
        assert actual[page_id].verdict in ([verdict] if verdict else ["allow", "block"])


def test_secret_findings(spark, medium_dir):
    actual = {
        row.doc_id: row for row in queries.secret_findings(spark, medium_dir).collect()
    }
    assert any(row.spans for row in actual.values())
    for doc_id, text in sample(medium_dir):
        secrets = brute_force.find_secrets_by_pattern(text)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in secrets]
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        assert list(actual[doc_id][1:5]) == [*counts, sha256(",".join(expected_spans))]
        assert [
            span
            for span in actual[doc_id].spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected_spans


def test_quality_verdicts(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    expected = [
        (doc_id, *brute_force.quality(text)) for doc_id, text in sample(medium_dir)
    ]
    assert_rows(verdicts_df.select(verdicts_df.columns[:7]), expected)
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    labeled_verdicts = [
        (labels[row.doc_id], row.kept)
        for row in verdicts_df.where("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    high_quality_verdicts = [kept for label, kept in labeled_verdicts if label]
    assert sum(high_quality_verdicts) >= 0.99 * len(high_quality_verdicts)


def test_repeated_bytes_removed(spark, medium_dir):
    duplicate_positions = brute_force.find_duplicate_byte_positions(sample(medium_dir))
    docs = [
        (doc_id, (text or "").encode(), duplicate_positions[doc_id])
        for doc_id, text in sample(medium_dir)
    ]
    expected = [
        (
            doc_id,
            len(raw),
            len(positions),
            len(contiguous_ranges(positions)),
            sha256(bytes(drop_positions(raw, positions))),
        )
        for doc_id, raw, positions in docs
    ]
    assert any(duplicate_positions.values())
    assert_rows(queries.repeated_bytes_removed(spark, medium_dir), expected)


def test_copied_passages_removed(spark, medium_dir):
    duplicate_positions = brute_force.find_duplicate_word_positions(sample(medium_dir))
    docs = [
        (doc_id, brute_force.words(text), duplicate_positions[doc_id])
        for doc_id, text in sample(medium_dir)
    ]
    expected = [
        (
            doc_id,
            len(words),
            len(positions),
            sha256(" ".join(drop_positions(words, positions))),
        )
        for doc_id, words, positions in docs
    ]
    assert any(duplicate_positions.values())
    assert_rows(queries.copied_passages_removed(spark, medium_dir), expected)


def test_packed_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in sample(sample_dir):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -1024))])
        ):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    assert_rows(
        queries.packed_documents(spark, sample_dir).drop("sequence_id", "offset"),
        expected,
    )


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        read_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.7 and np.mean(clean_predictions) < 0.02
