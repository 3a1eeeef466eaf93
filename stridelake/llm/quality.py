"""Quality filtering at the document and host level.

If most of a host's documents fail the rules, the entire host is rejected, since its passing documents are rarely
good. Host failure rates are shrunk towards the overall mean using a beta prior fitted across all hosts, so that a
few bad pages don't cause a small host to be rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm import batches
from stridelake.llm.steps import stored, text_hash, texts, drop_rejected
from stridelake.operators.joins import LookupJoin

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = batches.byte_class_table(rb"[#*$%&|<>]")
_CAPITAL = batches.byte_class_table(rb"[A-Z]")
_SPACE_OR_CONTINUATION = batches.byte_class_table(rb"[\x20\x09-\x0D\x80-\xBF]")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, with ratios given as percentages. The first two thresholds are the base rules.

    `prior_documents` is the (min, max) strength of the prior, measured in documents. Without these bounds, very
    similar hosts would fit a prior that overwhelms the data, and very different hosts one that applies no shrinkage.
    """

    min_words: int = 20
    max_repeated_words: int = 30
    repeat_window: int = 8
    max_symbols: int = 10
    max_capitals: int = 50
    max_repeated_lines: int = 50
    max_host_failures: int = 50
    prior_documents: tuple[float, float] = (2.0, 1000.0)

    def base_failed(self) -> Column:
        """Return whether a document is too short or has too many words in repeated n-grams."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_words * n_words
        )

    def any_failed(self) -> Column:
        """Return whether a document fails a base rule or has too many symbols, capitals or duplicate lines."""
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols * F.col("word_chars"))
            | (100 * F.col("n_capitals") > self.max_capitals * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > self.max_repeated_lines * F.col("n_lines"))
        )


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Apply the quality rules to `documents`, which needs ``doc_id``, ``text`` and the column named by `host`.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``host``, the `QUALITY_METRICS`, ``base_failed``,
    ``rule_failed``, the smoothed ``host_failure_rate``, ``host_rejected``, and ``kept``, which is true when both the
    document and its host pass.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text has no words. A document with a null
    host is evaluated on its text alone. Duplicate rows are counted separately.
    """
    schema = "doc_id long, text_hash long, host string, " + ", ".join(
        f"{name} long" for name in QUALITY_METRICS
    )
    corpus = texts(documents, text_hash(), F.col(host).cast("string").alias("host"))
    ngram_size = rules.repeat_window
    metrics_df = stored(
        corpus.mapInArrow(
            lambda batch_iter: _compute_metrics(batch_iter, ngram_size), schema
        )
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
    )
    host_stats = evaluate_hosts(flagged_df, rules)
    host_lookup = host_stats.select("host", "host_failure_rate", "host_rejected")
    joined_df = LookupJoin(flagged_df, ["host"])(flagged_df, host_lookup).fillna(
        {"host_rejected": False}
    )
    is_kept = ~F.col("rule_failed") & ~F.col("host_rejected")
    return joined_df.select(
        *flagged_df.columns, "host_failure_rate", "host_rejected", is_kept.alias("kept")
    )


def evaluate_hosts(
    flagged_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` into counts, a posterior mean failure rate and a rejection flag."""
    by_host = flagged_df.where("host IS NOT NULL").groupBy("host")
    host_stats = stored(
        by_host.agg(
            F.count("*").alias("n_documents"),
            F.count_if("rule_failed").alias("n_failed"),
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats, *rules.prior_documents)
    rate = (F.col("n_failed") + prior_mean * prior_strength) / (
        F.col("n_documents") + prior_strength
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": 100 * rate > rules.max_host_failures,
        }
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass `evaluate_documents`, preserving all input columns."""
    return drop_rejected(
        documents, evaluate_documents(documents, rules, host).where("NOT kept")
    )


def _fit_beta_prior(
    host_stats: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Estimate the mean and strength of the beta prior by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the fit. For hosts with ``n`` documents, the
    variance of the failure rate is ``mean * (1 - mean) * (1 / n + (1 - 1 / n) / (strength + 1))``.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, mean_inv_n = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    if not mean or mean == 1 or mean_inv_n == 1:
        return mean or 0.0, min_strength
    overdispersion = (variance / (mean * (1 - mean)) - mean_inv_n) / (1 - mean_inv_n)
    return mean, (
        min(max(1 / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )


def _compute_metrics(
    batch_iter: Iterator[pa.RecordBatch], ngram_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slices(batch_iter):
        text = batches.to_utf8_bytes(batch["text"])
        words = batches.word_hashes(text)
        contents = batch["text"].cast(pa.binary()).to_pylist()
        lines_per_doc = [
            list(filter(bytes.strip, content.split(b"\n"))) for content in contents
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "text_hash", "host")},
                "n_words": words.sizes(),
                "word_chars": text.sizes()
                - text.count_per_row(text.in_class(_SPACE_OR_CONTINUATION)),
                "n_symbols": text.count_per_row(text.in_class(_SYMBOL)),
                "n_capitals": text.count_per_row(text.in_class(_CAPITAL)),
                "n_lines": [len(lines) for lines in lines_per_doc],
                "n_dup_lines": [
                    len(lines) - len(set(lines)) for lines in lines_per_doc
                ],
                "n_repeat_words": words.count_per_row(
                    _repeated_window_mask(words, ngram_size)
                ),
            }
        )


def _repeated_window_mask(words: batches.RaggedArray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same document."""
    row_ids = words.row_numbers()
    hashes = batches.window_hashes(words.values, ngram_size)
    starts = np.flatnonzero(row_ids[: len(hashes)] == row_ids[ngram_size - 1 :])
    keys = hashes[starts] + row_ids[starts].view(np.uint64)
    order = np.argsort(keys)
    is_group_start = batches.changes(keys[order])
    repeated_starts = starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
    mask = np.zeros(len(row_ids), bool)
    for offset in range(ngram_size):
        mask[repeated_starts + offset] = True
    return mask
