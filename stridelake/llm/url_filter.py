"""Allow or block URLs based on rules and host reputation, using only native Spark expressions.

Rules determine the verdict for matching URLs and seed two personalized PageRanks over the host link graph. Trust
propagates forward from allowed pages (Gyöngyi et al., 2004). Distrust propagates backward from blocked pages to the
hosts that link to them (Krishnan and Raj, 2006), so a host is never penalized for its inbound links.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.expressions import ascii_lower, coalesce_empty
from stridelake.llm.steps import stored
from stridelake.operators.joins import LookupJoin, join_lookup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Rule that matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule says allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings. Each iteration propagates a `damping` fraction of the score until no delta exceeds `tolerance`.

    A host's seed scores are the fractions of its pages that the rules allow and block, so a score of 1 corresponds
    to a fully allowed or blocked host regardless of graph size. A host is blocked if its distrust is at least
    `min_distrust` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.4

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "Scores settle only with a damping below 1 and a positive tolerance"
            )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each row of `pages_df` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest match, with block winning ties; null if none),
    ``verdict`` (from the rule, falling back to host reputation) and the host's ``trust`` and ``distrust``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or lacks ``://`` has an empty
    host and path, is excluded from the graph and is allowed. Null ``html`` has no links. Rows are not deduplicated.
    """
    host, path = (
        F.regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all(coalesce_empty("html"), F.lit(_LINKED_HOST_PATTERN)),
            ascii_lower,
        )
    )
    parsed_df = pages_df.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        linked_hosts.alias("linked"),
    )
    with_rule_df = stored(
        parsed_df.withColumn("fit", _match_longest_rule(rules)).select(
            *parsed_df.columns, "fit.*"
        )
    )

    valid_host_df = with_rule_df.where("host != ''")
    verdict_by_score = {"trust": "allow", "distrust": "block"}
    seeds_df = valid_host_df.groupBy("host").agg(
        *(
            F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(name)
            for name, verdict in verdict_by_score.items()
        )
    )
    links_df = valid_host_df.select(
        F.col("host").alias("source"), F.explode("linked").alias("target")
    )
    scored_df = join_lookup(
        with_rule_df, rank_hosts(links_df, seeds_df, propagation), ["host"]
    ).fillna(0.0, list(verdict_by_score))
    is_distrusted = (F.col("distrust") >= propagation.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *verdict_by_score
    )


def rank_hosts(
    links_df: DataFrame,
    seeds_df: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Propagate the scores in `seeds_df` (``host``, ``trust``, ``distrust``) over `links_df` (``source``, ``target``).

    Returns the same three columns for every host reachable from a seed. Duplicate links and self-loops are
    removed. Each iteration propagates only the previous iteration's score deltas and is materialized.
    """
    bidirectional_edges = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(src_col).alias("host"),
                F.col(dst_col).alias("taker"),
            )
            for kind, src_col, dst_col in (
                ("trust", "source", "target"),
                ("distrust", "target", "source"),
            )
        )
    )
    join_keys = ["kind", "host"]
    edges_df = stored(
        links_df.where("source != target")
        .select("source", "target")
        .distinct()
        .select(F.inline(bidirectional_edges))
    )
    join_on_source = LookupJoin(edges_df, join_keys)
    edges_df = stored(
        join_on_source(
            edges_df,
            stored(edges_df.groupBy(*join_keys).agg(F.count("*").alias("degree"))),
            "inner",
        )
    )

    delta_dfs = [
        stored(
            seeds_df.unpivot("host", ["trust", "distrust"], "kind", "gain").where(
                "gain > 0"
            )
        )
    ]
    while not delta_dfs[-1].where(F.col("gain") > propagation.tolerance).isEmpty():
        contributions = join_on_source(edges_df, delta_dfs[-1], "inner").groupBy(
            "kind", F.col("taker").alias("host")
        )
        delta_dfs.append(
            stored(
                contributions.agg(
                    F.sum(propagation.damping * F.col("gain") / F.col("degree")).alias(
                        "gain"
                    )
                )
            )
        )
    total_scores = (
        F.sum(F.when(F.col("kind") == kind, F.col("gain")).otherwise(0.0)).alias(kind)
        for kind in ("trust", "distrust")
    )
    return stored(
        reduce(DataFrame.unionByName, delta_dfs).groupBy("host").agg(*total_scores)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dot_prefixed_host.endswith(ascii_lower(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
