"""Credential detection and redaction using only native Spark expressions, with no shuffle.

Known secret formats are matched by regex. Other secrets are detected by entropy: a sliding window scans each long
run of characters from one alphabet, and the run is flagged if any window's Shannon entropy reaches the threshold for
that alphabet, unless the run matches the allow-list.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.expressions import (
    let,
    cumulative_offsets,
    coalesce_empty,
    running,
    span,
    extract_span_texts,
)

_FINDINGS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that flags leftmost non-overlapping matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """An entropy rule that flags runs of characters from the ASCII `alphabet`.

    A run is flagged if any `window` consecutive characters have at least `min_bits` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# A random window has about 3.4 bits of entropy per character in hex and 4.0 in base64.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 3.0),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# Known false positives of the entropy rules. The allow-list never suppresses a SecretPattern match.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers, dates and phone numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]++(?![A-Za-z])|[/_-])++$",  # words, identifiers and paths
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity hashes of public files
    r"(?i)example|placeholder|abcdefgh|01234567|12345678",  # sample values and sequential characters
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex patterns, entropy rules and an allow-list."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST

    def findings(self, text: Column) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end`` (in code points), sorted by start, then rule order."""
        by_rule = [
            _find_pattern_secrets(text, rule, rank)
            for rank, rule in enumerate(self.shapes)
        ]
        by_rule += [
            self._random_runs(text, rule, len(self.shapes) + rank)
            for rank, rule in enumerate(self.classes)
        ]
        ordered = F.sort_array(F.concat(F.array().cast(_FINDINGS_TYPE), *by_rule))
        return F.transform(
            ordered,
            lambda x: F.struct(
                *(x[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def _random_runs(self, text: Column, rule: EntropyRule, rank: int) -> Column:
        def is_secret(run: Column) -> Column:
            is_allowed = reduce(or_, map(run.rlike, self.allow_list), F.lit(False))
            return F.when(is_allowed, False).otherwise(
                peak_entropy(run, rule.alphabet, rule.window) >= rule.min_bits
            )

        return _locate_matches(
            text,
            f"[{re.escape(rule.alphabet)}]{{{rule.window},}}",
            is_secret,
            rule.kind,
            rank,
        )


def scan_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (see `SecretScanner.findings`) per input row. Null text has no findings."""
    return documents.select(
        "doc_id", scanner.findings(coalesce_empty("text")).alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with `placeholder`. Adjacent or overlapping secrets share one placeholder.

    No rows are dropped, null text stays null, and all other columns are unchanged.
    """
    text = F.col("text")

    def redact(findings: Column) -> Column:
        def find_gaps(max_ends: Column) -> Column:
            gaps = F.transform(
                max_ends,
                lambda end, i: span(
                    end, F.coalesce(F.get(findings, i)["start"], F.length(text))
                ),
            )
            return F.filter(
                gaps,
                lambda gap, i: (gap["start"] < gap["end"])
                | (i == 0)
                | (i == F.size(findings)),
            )

        kept_spans = let(running(findings["end"], F.greatest), find_gaps)
        return F.when(F.size(findings) == 0, text).otherwise(
            F.array_join(extract_span_texts(text, kept_spans), placeholder)
        )

    return documents.withColumn(
        "text", let(scanner.findings(coalesce_empty("text")), redact)
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any `window` consecutive characters in `run`.

    `run` must consist of characters from `alphabet`. The entropy is ``log2(window) - mass / window``, where ``mass``
    is the sum of ``count * log2(count)`` over the distinct characters. Sliding the window changes only two counts,
    so the sum is updated incrementally. Returns null if `run` is shorter than the window.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(
        position: Column, counts: Column, mass: Column, min_mass: Column
    ) -> Column:
        return F.struct(
            position.alias("place"),
            counts.alias("counts"),
            mass.alias("mass"),
            min_mass.alias("least"),
        )

    def slide_window(codes: Column, acc: Column, incoming: Column) -> Column:
        def update_state(outgoing: Column) -> Column:
            counts = acc["counts"]
            mass_removed = F.coalesce(
                F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
            )
            mass_added = F.get(term_deltas, F.get(counts, incoming))
            mass = acc["mass"] + F.when(incoming == outgoing, 0.0).otherwise(
                mass_added - mass_removed
            )
            new_counts = F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            min_mass = F.least(acc["least"], F.when(acc["place"] >= window - 1, mass))
            return make_state(acc["place"] + 1, new_counts, mass, min_mass)

        return let(
            F.coalesce(F.get(codes, acc["place"] - window), F.lit(-1)), update_state
        )

    initial_state = make_state(
        F.lit(0),
        F.array_repeat(F.lit(0), len(alphabet)),
        F.lit(0.0),
        F.lit(None).cast("double"),
    )
    characters = F.regexp_extract_all(run, F.lit("."), 0)
    final_state = let(
        F.transform(
            characters, lambda character: F.position(character, F.lit(alphabet)) - 1
        ),
        lambda codes: F.aggregate(
            codes,
            initial_state,
            lambda acc, incoming: slide_window(codes, acc, incoming),
        ),
    )
    return math.log2(window) - final_state["least"] / window


def _find_pattern_secrets(text: Column, rule: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.length(captured) >= rule.min_length

    return _locate_matches(text, rule.pattern, meets_min_length, rule.kind, rank)


def _locate_matches(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    kind: str,
    rank: int,
) -> Column:
    """Return a finding for each match of `pattern` that satisfies `predicate`.

    Offsets are computed from the cumulative lengths of all matches and the gaps between them.
    """

    def to_finding(match: Column, end: Column) -> Column:
        return F.when(
            predicate(match),
            F.struct(end - F.length(match), F.lit(rank), end, F.lit(kind)),
        )

    def build_findings(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = cumulative_offsets(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        findings = F.array_compact(
            F.zip_with(matches, F.slice(ends, 2, F.size(matches)), to_finding)
        )
        return F.when(F.size(matches) > 0, findings.cast(_FINDINGS_TYPE)).otherwise(
            F.array().cast(_FINDINGS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_findings)
