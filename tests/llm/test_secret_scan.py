"""Tests for secret scanning, checked against Python regex and entropy references. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from stridelake.llm.secret_scan import (
    SecretScanner,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_rows,
    documents,
    assign_ids,
    generate_text,
)

HEX_SECRET = "9f86d081884c7d659a2feaa0"
AWS_ACCESS_KEY = "AKIA" + "Q7" * 8
HIGH_ENTROPY_SECRET = "q8Zr+Lm3/Xv0TnB7yKd2WfJ5"


def random_text(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_pattern_matches_report_code_point_offsets(small):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "toKen",
        ":",
        " = ",
        '"',
        "'",
        "abc",
        "😀é",
        " ",
        "\n",
        HEX_SECRET,
        HEX_SECRET[1:],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
    ]
    samples = [
        *(random_text(seed, fragments, 25) for seed in range(400)),
        *(
            "token: token: abcdefg",
            "token=abcde",
            "token=abcdef",
            HEX_SECRET,
            AWS_ACCESS_KEY + HEX_SECRET,
        ),
        f"😀 {generate_text(1, 200_000)} secret: {HEX_SECRET}",
        f"password={HEX_SECRET} " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*assign_ids(samples), (None, HEX_SECRET), (None, HEX_SECRET)]
    scanned_df = scan_secrets(documents(small, rows), SecretScanner(classes=()))
    assert_rows(
        scanned_df,
        [(doc_id, brute_force.find_secrets_by_pattern(text)) for doc_id, text in rows],
    )


def test_incremental_entropy_matches_brute_force(small):
    tokens = [
        random_text(seed, string.hexdigits[: seed % 22 + 1], 5 + seed)
        for seed in range(80)
    ]
    entropy_df = documents(small, assign_ids(tokens)).select(
        "text", peak_entropy(F.col("text"), string.hexdigits, 12)
    )
    for token, peak in entropy_df.collect():
        assert peak == pytest.approx(
            max(
                map(brute_force.entropy, brute_force.sliding_windows(token, 12)),
                default=None,
            ),
            abs=1e-9,
        )


def test_entropy_scan_detects_random_keys_without_false_positives(small):
    keys = [
        random_text(seed, string.ascii_letters + string.digits + "+/", 40)
        for seed in range(100)
    ]
    keys += [random_text(seed, "0123456789ABCDEF", 40) for seed in range(100)] + [
        "x" * 500 + HIGH_ENTROPY_SECRET + "x" * 500
    ]
    non_secrets = [
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "quickBrownFoxJumpsOverLazyDog",
        "docs/2024/quick-brown_fox/JUMPS",
        "8091726354536271809081",
        string.ascii_letters,
        f"sha384-{HIGH_ENTROPY_SECRET}",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
        "Ab1" * 20,
    ]
    rows = [
        (doc_id, f"see {token} here") for doc_id, token in enumerate(keys + non_secrets)
    ]
    scanned_df = scan_secrets(documents(small, rows))
    spans_by_doc = {
        row.doc_id: {(finding.start, finding.end) for finding in row.findings}
        for row in scanned_df.collect()
        if row.findings
    }
    assert spans_by_doc == {
        doc_id: {(4, 4 + len(key))} for doc_id, key in enumerate(keys)
    }
    assert_native_plan(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(small):
    cases = {
        f'😀 token = "{HEX_SECRET}" and\n\ufeff{HIGH_ENTROPY_SECRET}\ufeff.': '😀 [REDACTED]" and\n\ufeff[REDACTED]\ufeff.',
        AWS_ACCESS_KEY + HEX_SECRET: "[REDACTED]",
        f"{HEX_SECRET} secret=a.{HEX_SECRET}.tail {HEX_SECRET}": "[REDACTED] [REDACTED] [REDACTED]",
        "token=example": "[REDACTED]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    input_df = documents(small, list(enumerate(cases)))
    redacted_df = redact_secrets(input_df)
    assert redacted_df.columns == input_df.columns
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))
    assert scan_secrets(redacted_df).where("size(findings) > 0").isEmpty()
