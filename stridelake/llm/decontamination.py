"""Detect benchmark contamination in documents with a prefix-filtered set join, using only Spark expressions.

A document can contain a window of a benchmark item only if it contains all of that window's shingles. The prefix
filter therefore needs just one shingle, and the most selective is the one that is rarest in the corpus. Each match
on that shingle yields a candidate span in the document, which is then verified against the window word by word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.expressions import (
    SPANS_TYPE,
    ascii_lower,
    total_span_length,
    let,
    coalesce_empty,
    span,
)
from stridelake.llm.steps import merge_spans, stored, text_hash, texts, drop_rejected
from stridelake.operators.joins import LookupJoin, join_lookup

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Shingles are computed from overlapping chunks of this many words, so exploded rows never carry a long document.
_CHUNK_WORDS = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Find occurrences of `benchmark` (``item_id``, ``text``) windows in `documents` (``doc_id``, ``text``).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter, with A-Z lowercased.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (the word ranges covered by
    matches), ``n_hit`` (their total length), ``item_ids`` (distinct, sorted as strings) and ``contaminated``.

    Null text has no words, and an item with no words produces no windows. An item with a null ``item_id`` still
    counts as contamination but is omitted from ``item_ids``. Rows with a duplicate or null ``doc_id`` are each
    evaluated on their own text.
    """
    if window_words < 1 or shingle_words < 1:
        raise ValueError("Windows and shingles need a word at least")
    corpus = texts(documents, text_hash())
    windows = stored(_build_benchmark_windows(benchmark, window_words))
    shingles = stored(_build_window_shingles(windows, shingle_words))
    probes = stored(_probe_corpus(corpus, shingles))
    hits = probes.where("is_hit")

    matches = join_lookup(
        hits, stored(_select_rarest_shingles(shingles, hits)), ["shingle"], "inner"
    )
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    in_bounds = matches.where((start >= 0) & (end <= F.col("n_words")))
    candidates = in_bounds.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(span(start, end)).alias("candidates")
    )

    word_counts = probes.where("is_first").select(*_DOCUMENT_KEY, "n_words")
    join_on_document = LookupJoin(word_counts, _DOCUMENT_KEY, nulls_equal=True)
    candidate_spans = stored(
        _extract_candidate_spans(join_on_document(corpus, stored(candidates), "inner"))
    )
    results = join_on_document(
        word_counts, stored(_find_window_matches(candidate_spans, windows))
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return results.select(
        *_DOCUMENT_KEY,
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.isnotnull("spans").alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    return drop_rejected(
        documents,
        find_contamination(documents, benchmark, window_words).where("contaminated"),
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _extract_uppercase_words(text: Column) -> Column:
    """Split text into uppercased words.

    Uppercasing is much faster than `ascii_lower`, preserves word boundaries and matches at least the same words.
    """
    return _extract_words(F.upper(text))


def _shingle_hash(words: Column, position: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, position + i) for i in range(width)))


def _extract_phrase(words: Column, start: Column, length: Column) -> Column:
    return ascii_lower(
        F.array_join(F.slice(words, (start + 1).cast("int"), length.cast("int")), " ")
    )


def _start_positions(words: Column, width: int) -> Column:
    """Return the start index of each window of `width` words, or just 0 if there are fewer words than that."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    def build_phrases(words: Column) -> Column:
        return F.transform(
            _start_positions(words, width),
            lambda start: _extract_phrase(words, start, F.lit(width)),
        )

    phrase = F.explode(
        let(_extract_words(coalesce_empty("text")), build_phrases)
    ).alias("phrase")
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), phrase)
        .where("phrase != ''")
        .distinct()
    )


def _build_window_shingles(windows: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle of each distinct window.

    The hash ignores nulls, so a window with fewer than `width` words yields a single narrower shingle.
    """
    words = F.col("words")
    tokenized = (
        windows.select("phrase")
        .distinct()
        .withColumn("words", _extract_uppercase_words(F.col("phrase")))
    )
    return tokenized.withColumn(
        "offset", F.explode(_start_positions(words, width))
    ).select(
        "phrase",
        "offset",
        F.size(words).alias("length"),
        F.least(F.size(words), F.lit(width)).alias("width"),
        _shingle_hash(words, F.col("offset"), width).alias("shingle"),
    )


def _probe_corpus(corpus: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find benchmark shingles in the corpus. This is the only pass over all words.

    The first shingle of each row is also kept, whether or not it matches, to carry the row's ``n_words``.
    """
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [1]

    def split_into_chunks(words: Column) -> Column:
        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(_CHUNK_WORDS)
            ),
            lambda chunk_start: F.struct(
                F.size(words).cast("long").alias("n_words"),
                chunk_start.alias("base"),
                F.slice(words, chunk_start + 1, _CHUNK_WORDS + widths[-1] - 1).alias(
                    "words"
                ),
            ),
        )

    words, offset = F.col("words"), F.col("place")
    chunks = corpus.select(
        *_DOCUMENT_KEY,
        F.inline(let(_extract_uppercase_words(F.col("text")), split_into_chunks)),
    )
    max_offset = F.greatest(F.least(F.size(words), F.lit(_CHUNK_WORDS)) - 1, F.lit(0))
    exploded = chunks.withColumn("place", F.explode(F.sequence(F.lit(0), max_offset)))
    hash_per_width = F.posexplode(
        F.array(*(_shingle_hash(words, offset, width) for width in widths))
    ).alias("nth", "shingle")
    probes = exploded.select(
        *_DOCUMENT_KEY,
        "n_words",
        (F.col("base") + offset).alias("position"),
        hash_per_width,
    )
    shingle_lookup = stored(
        shingles.select("shingle", F.lit(True).alias("is_hit")).distinct()
    )
    flagged = join_lookup(probes, shingle_lookup, ["shingle"]).withColumn(
        "is_first", F.col("position") + F.col("nth") == 0
    )
    return flagged.where("is_hit OR is_first").drop("nth")


def _select_rarest_shingles(shingles: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the rarest shingle of each window, with its ``offset`` and the window's ``length``.

    The result is deduplicated, so each shingle has only a few rows.
    """
    with_counts = join_lookup(
        shingles, stored(hits.groupBy("shingle").count()), ["shingle"]
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "length"
    )
    rarest = (
        with_counts.groupBy("phrase")
        .agg(F.min(sort_key).alias("rarest"))
        .select("rarest.*")
    )
    return rarest.where("count > 0").drop("count").distinct()


def _extract_candidate_spans(documents: DataFrame) -> DataFrame:
    """Return one row per candidate span, with the document's ``phrase`` at that span."""

    def add_phrase(words: Column, candidate: Column) -> Column:
        return candidate.withField(
            "phrase",
            _extract_phrase(
                words, candidate["start"], candidate["end"] - candidate["start"]
            ),
        )

    candidate_spans = let(
        _extract_words(F.col("text")),
        lambda words: F.transform("candidates", lambda c: add_phrase(words, c)),
    )
    return documents.select(*_DOCUMENT_KEY, F.inline(candidate_spans)).distinct()


def _find_window_matches(candidate_spans: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each document with a candidate span that exactly matches a window."""
    join_on_phrase = LookupJoin(candidate_spans, ["phrase"])
    verified = merge_spans(
        join_on_phrase(candidate_spans, windows.select("phrase"), "left_semi"),
        _DOCUMENT_KEY,
    )
    spans = verified.select(
        *_DOCUMENT_KEY, span(F.col("start"), F.col("end")).alias("span")
    )
    items = join_on_phrase(
        candidate_spans.select(*_DOCUMENT_KEY, "phrase").distinct(), windows, "inner"
    ).drop("phrase")
    by_document = spans.unionByName(items, allowMissingColumns=True).groupBy(
        *_DOCUMENT_KEY
    )
    return by_document.agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
