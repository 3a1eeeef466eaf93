"""Jobs that run the corpus operators on the tables in a data directory, replacing large outputs with checksums."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.decontamination import find_contamination
from stridelake.llm.expressions import total_span_length
from stridelake.llm.jaccard_join import JaccardJoin
from stridelake.llm.packing import pack_pieces
from stridelake.llm.quality import evaluate_documents
from stridelake.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from stridelake.llm.steps import texts
from stridelake.llm.substring_dedup import remove_copied_passages
from stridelake.llm.suffix_array import remove_repeated_bytes
from stridelake.llm.tokenizing import tokenize_pieces
from stridelake.llm.toxicity import fit_toxicity
from stridelake.llm.url_filter import UrlRule, filter_urls
from stridelake.operators.joins import join_lookup
from stridelake.sources.inputs import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard threshold of 0.75 on five-word shingles."""
    components = JaccardJoin(read_table(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item IDs."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 75% of the labels, holding out the rest for evaluation."""
    documents = texts(read_table(spark, data_dir, "documents"))
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    train_labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", "toxic")
    )
    scores = fit_toxicity(
        join_lookup(documents, train_labels, ["doc_id"], "inner")
    ).score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation when no rule matches."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's pattern-based findings, and list all findings, including entropy-based ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and mark it as kept if both it and its source pass the rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = (
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    )
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", *metric_cols, *result_cols
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and hash each document's remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def copied_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that occur in an earlier document, and hash each document's remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return remove_copied_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; see `build_packing_plan`."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token IDs.

    `tokenizer_dir` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_pieces(documents, tokenizer_file, END_OF_DOCUMENT_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
