"""Test document quality metrics against brute force, and host-level filtering on synthetic hosts."""

import random

import pytest

from stridelake.llm.quality import evaluate_documents, evaluate_hosts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    assign_ids,
    generate_text,
)

SCHEMA = "doc_id long, text string, source string"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_brute_force(small):
    passage = generate_text(1, 15)
    samples = [
        *EDGE_CASE_TEXTS,
        *(generate_text(2, count) for count in (7, 8, 19, 20)),
        *(f"{passage} {generate_text(3, count)} {passage}" for count in (69, 70)),
        "x\nx\nx \n\n \n \nx\r\n#*$%&|<>@é\xa0\n\xa0\n\xa0",
        "a b c d e f g a b c d e f g",
        generate_text(4, 300_000, 5),
    ]
    rows = [*assign_ids(samples * 2), (None, passage), (77, passage), (77, passage)]
    evaluated_df = evaluate_documents(
        documents(small, [(*row, "host") for row in rows], SCHEMA)
    )
    assert_rows(
        evaluated_df.select("doc_id", *BASE_COLUMNS),
        [(doc_id, *brute_force.quality(text)) for doc_id, text in rows],
    )


def test_drops_entire_low_quality_host_unless_sample_is_small(shuffling):
    counts_by_host = {f"good{index}": (36, 4) for index in range(12)} | {
        "spam": (20, 180),
        "tiny": (1, 2),
        None: (5, 50),
    }
    rows = [
        (0, text, host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [generate_text(1, 30)] * n_good + ["short"] * n_bad
    ]
    # The low-quality texts are synthetic test data.
    low_quality_texts = [
        generate_text(2, 30).replace(" ", "### "),
        generate_text(2, 30).replace("w", "SHOUTING"),
        "".join(f"menu\n{n}\nmenu\nmenu\n" for n in range(9)),
    ]
    evaluated_df = evaluate_documents(
        documents(
            shuffling,
            [*rows, *((1, text, "good0") for text in low_quality_texts)],
            SCHEMA,
        )
    )
    expected = [
        (host, n_good) for host, (n_good, _) in counts_by_host.items() if host != "spam"
    ]
    assert_rows(evaluated_df.where("kept").groupBy("host").count(), expected)
    assert_rows(
        evaluated_df.where("doc_id = 1").select("base_failed", "rule_failed"),
        [(False, True)] * 3,
    )


def test_recovers_beta_prior_from_host_failure_rates(small):
    rng = random.Random(0)
    failure_rates = {f"host{index}": rng.betavariate(2, 8) for index in range(1500)}
    rows = [
        (host, rng.random() < rate)
        for host, rate in failure_rates.items()
        for _ in range(rng.randint(5, 40))
    ]
    rule_results_df = documents(
        small, [*rows, *[("probe", True)] * 10], "host string, rule_failed boolean"
    )
    assert evaluate_hosts(rule_results_df).where(
        "host = 'probe'"
    ).first().host_failure_rate == pytest.approx(12 / 20, abs=0.04)


@pytest.mark.parametrize(
    ("text", "kept"),
    [(None, False), (generate_text(1, 20), True)],
    ids=["null", "clean"],
)
def test_handles_single_document(small, text, kept):
    assert_rows(
        evaluate_documents(documents(small, [(1, text, "only")], SCHEMA)).select(
            "kept"
        ),
        [(kept,)],
    )
