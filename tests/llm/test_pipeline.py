"""End-to-end tests for the corpus pipeline. The texts and the credential are synthetic."""

import pytest

import corpus_pipeline
from stridelake.llm.steps import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    apply_random_edits,
    generate_text,
)

SCHEMA = "text string, doc_id long, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(0, 12)


@pytest.fixture
def data_folder(small, tmp_path):
    def write_inputs(rows):
        doc_rows = [
            (
                text,
                doc_id,
                None,
                None if text is None else "web",
                text and len(text) or None,
            )
            for doc_id, text in rows
        ]
        documents(small, doc_rows, SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        documents(
            small, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_affects_only_targeted_documents(small, data_folder):
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(10, 40)] + [
        (40, generate_text(40, 100_000))
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(10, 200)),
        (51, apply_random_edits(generate_text(11, 200), 1, 2)),
        (12, generate_text(12, 200)),
    ]
    rows += [
        (60, f"{generate_text(60, 100)} {BENCHMARK_ITEM}"),
        (70, f"{generate_text(70, 100)} password: hunter22 end"),
    ]
    rows += [
        (None, generate_text(80, 100)),
        (None, "short"),
        (None, f"{generate_text(81, 100)} {BENCHMARK_ITEM}"),
    ]
    data_dir = data_folder(rows)
    docs_df = input_df = small.read.parquet(f"{data_dir}/documents.parquet")
    clean_ids = [*range(10, 41), 70, None]
    expected_ids_per_stage = [
        [*clean_ids, 60, None, 50, 51, 12],
        [*clean_ids, 60, None],
        clean_ids,
        clean_ids,
    ]
    for (_, stage), doc_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        docs_df = stored(stage(small, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(docs_df.select("doc_id"), [(doc_id,) for doc_id in doc_ids])
    redacted_text = f"{generate_text(70, 100)} [REDACTED] end"
    assert_rows(
        docs_df.exceptAll(input_df).select("doc_id", "text", "n_chars"),
        [(70, redacted_text, len(redacted_text))],
    )
    first_pieces_df = corpus_pipeline.STAGES[-1][1](small, docs_df, data_dir).where(
        "piece = 0"
    )
    assert_rows(first_pieces_df.select("doc_id"), [(doc_id,) for doc_id in clean_ids])


def test_empty_corpus_returns_empty_output_with_expected_columns(small, data_folder):
    packed_df = corpus_pipeline.run(small, data_folder([]))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
