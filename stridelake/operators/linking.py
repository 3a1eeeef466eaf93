"""Record linkage for results that have no athlete id.

Results are blocked on gender, birth year, country and club. A result's candidates are the known athletes
with the same blocking key (compared null-safely), weighted by how close in years they raced. Results are never
joined pairwise to candidates, since a common key has very many of both. Instead, known results are counted
per blocking key, athlete and year, and each unidentified result looks up one row aggregated from those counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    deduplicate_results,
    to_silver,
)
from stridelake.operators.joins import join_lookup, bloom_prefilter, prune_lookup
from stridelake.schema import RACE_KEY
from stridelake.session import run_concurrently
from stridelake.sources.workspace import materialize

BLOCKING_KEY = (
    "athlete_gender",
    "athlete_year_of_birth",
    "athlete_country_code",
    "club",
)
# Results within this many years get full weight. Each additional year halves the weight.
FULL_WEIGHT_YEARS = 4
MIN_CONFIDENCE = 0.6


def link_results(
    raw: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate and clean raw rows, then link them with `link_silver`."""
    return link_silver(
        to_silver(with_club(deduplicate_results(raw, rules)), rules), min_confidence
    )


def with_club(raw: DataFrame) -> DataFrame:
    """Add ``club``, the most selective blocking column. It passes through to silver as an extra column."""
    return raw.withColumn("club", F.nullif(F.trim("athlete_club"), F.lit("")))


def link_silver(silver: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Return one row per silver result without an athlete id, with the linked ``athlete_id``, if any.

    ``best_candidate`` is the athlete with the highest weighted result count. ``confidence`` is their share of
    the total candidate weight, discounted for the chance that the runner is not known yet. ``link_status`` is

    - ``no_candidate`` if no known athlete matches the blocking key,
    - ``contested`` if another result in the same race already has, or would be linked to, that athlete,
    - ``uncertain`` if the confidence is below `min_confidence`,
    - ``linked`` otherwise.

    The input must include the ``club`` column added by `with_club`.
    """
    results = materialize(
        silver.select(
            *RACE_KEY,
            "athlete_performance",
            "athlete_id",
            "year_of_event",
            *BLOCKING_KEY
        )
    )
    known = results.where("athlete_id IS NOT NULL")
    unknown = results.where("athlete_id IS NULL").drop("athlete_id")
    best_candidates, ambiguity_odds = run_concurrently(
        silver.sparkSession,
        lambda: materialize(_find_best_candidates(known, unknown)),
        lambda: materialize(_estimate_ambiguity_odds(known)),
    )
    with_candidates = join_lookup(
        unknown, best_candidates, [*BLOCKING_KEY, "year_of_event"], nulls_equal=True
    )
    with_odds = join_lookup(
        with_candidates.withColumn("gaps", _blocking_key_null_pattern()),
        ambiguity_odds,
        ["gaps"],
    )
    matches = materialize(
        with_odds.withColumn(
            "confidence", F.expr("own_results / (all_results + stranger_odds)")
        )
    )
    status = (
        F.when(F.isnull("best_candidate"), "no_candidate")
        .when(F.col("claims") > 1, "contested")
        .when(F.col("confidence") < min_confidence, "uncertain")
        .otherwise("linked")
    )
    return _with_claim_counts(matches, known).select(
        "event_id",
        "athlete_performance",
        F.when(status == "linked", F.col("best_candidate")).alias("athlete_id"),
        status.alias("link_status"),
        "best_candidate",
        "confidence",
        F.zeroifnull("candidates").alias("candidates"),
    )


def apply_links(results: DataFrame, links: DataFrame) -> DataFrame:
    """Backfill linked athlete ids into silver or fact rows, so they match the athlete dimension in the star join."""
    join_keys = ["event_id", "athlete_performance"]
    linked_ids = links.where("athlete_id IS NOT NULL").selectExpr(
        *join_keys, "athlete_id AS linked_id"
    )
    unknown = join_lookup(
        results.where("athlete_id IS NULL"), materialize(linked_ids), join_keys
    )
    backfilled = unknown.withColumn("athlete_id", F.col("linked_id")).drop("linked_id")
    return results.where("athlete_id IS NOT NULL").unionByName(backfilled)


def _find_best_candidates(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """Return the highest-weighted athlete and the candidate totals for each blocking key and year in `unknown`."""
    year = F.col("year_of_event")
    lookup_keys = materialize(unknown.select(*BLOCKING_KEY, year).distinct())
    prefiltered = bloom_prefilter(lookup_keys, known, BLOCKING_KEY)
    yearly_counts = materialize(
        prefiltered.groupBy(
            *BLOCKING_KEY, "athlete_id", year.alias("known_year")
        ).count()
    )
    weight = F.pow(
        0.5, F.greatest(F.abs(year - F.col("known_year")) - FULL_WEIGHT_YEARS, F.lit(0))
    )
    joined = join_lookup(
        yearly_counts, lookup_keys, BLOCKING_KEY, "inner", nulls_equal=True
    )
    candidates = joined.groupBy(*BLOCKING_KEY, year, "athlete_id").agg(
        F.sum(F.col("count") * weight).alias("results")
    )
    return candidates.groupBy(*BLOCKING_KEY, year).agg(
        F.min_by("athlete_id", F.struct(-F.col("results"), "athlete_id")).alias(
            "best_candidate"
        ),
        F.max("results").alias("own_results"),
        F.sum("results").alias("all_results"),
        F.count("*").alias("candidates"),
    )


def _estimate_ambiguity_odds(known: DataFrame) -> DataFrame:
    """Estimate, per null pattern, the odds that a blocking key matches multiple athletes. They rise with data size."""
    athlete_hash = F.xxhash64("athlete_id")
    blocks = known.groupBy(*BLOCKING_KEY).agg(
        (F.min(athlete_hash) != F.max(athlete_hash)).alias("is_shared")
    )
    odds = F.expr(
        "(count_if(is_shared) + 1) / (count_if(NOT is_shared) + 1) AS stranger_odds"
    )
    return blocks.groupBy(_blocking_key_null_pattern().alias("gaps")).agg(odds)


def _with_claim_counts(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``claims``, the number of results in the race that already have the candidate's id or are matched to it."""
    claim_key = [*RACE_KEY, "best_candidate"]
    proposed = matches.select(*claim_key)
    assigned = known.select(*RACE_KEY, F.col("athlete_id").alias("best_candidate"))
    assigned = prune_lookup(proposed, assigned, "best_candidate")
    conflicts = join_lookup(
        assigned, proposed.distinct(), claim_key, "left_semi", nulls_equal=True
    )
    claim_counts = (
        proposed.unionByName(conflicts)
        .groupBy(*claim_key)
        .agg(F.count("*").alias("claims"))
    )
    return join_lookup(matches, materialize(claim_counts), claim_key, nulls_equal=True)


def _blocking_key_null_pattern() -> Column:
    return F.concat(
        *(F.isnull(name).cast("int").cast("string") for name in BLOCKING_KEY)
    )
