"""Fuzzy clustering of event names, whose spelling varies from year to year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.components import connected_components
from stridelake.operators.joins import join_lookup
from stridelake.sources.workspace import materialize

# In shorter names, a one-character difference is too likely to mean a different event.
MIN_FUZZY_LENGTH = 8


def cluster_event_names(
    silver: DataFrame, min_fuzzy_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Return each host country's event names with their result count, canonical name and cluster size.

    Two names from the same host are linked if, ignoring case, spaces and dashes, they are equal or have a
    Levenshtein distance of 1. Each connected component is a cluster (``family``), whose canonical name is
    the one with the most results.
    """
    named_results = silver.where(F.col("event_name") != "")
    names = materialize(
        named_results.groupBy("host_country_code", "event_name")
        .agg(F.count("*").alias("results"))
        .withColumn("form", F.translate(F.lower("event_name"), " -", ""))
        .withColumn("node", _host_scoped_hash(F.col("form")))
    )
    components = connected_components(
        _find_one_edit_links(names.where(F.length("form") >= min_fuzzy_length))
    )
    members = join_lookup(names, components, ["node"]).withColumn(
        "family", F.coalesce("component", "node")
    )
    clusters = members.groupBy("family").agg(
        F.min_by("event_name", F.struct(-F.col("results"), "event_name")).alias(
            "family_name"
        ),
        F.count("*").alias("family_size"),
    )
    labelled = join_lookup(members, materialize(clusters), ["family"])
    return labelled.select(
        "host_country_code", "event_name", "results", "family_name", "family_size"
    )


def _find_one_edit_links(names: DataFrame) -> DataFrame:
    """Return enough edges to connect all normalised names that are one edit apart, without pairwise comparison.

    Each name is expanded into patterns by replacing each character with a wildcard and by inserting a wildcard
    at each position. Two names are one edit apart if and only if they share a pattern. A pattern matches at
    most one name per possible character, and each of those is linked only to the smallest node among them.
    """
    normalized_name = F.col("form")
    position = F.col("place")
    nodes = names.select("host_country_code", "form", "node").distinct()
    edit_positions = nodes.withColumn("width", F.explode(F.lit([0, 1]))).withColumn(
        "place",
        F.explode(F.sequence(F.lit(0), F.length(normalized_name) - F.col("width"))),
    )
    pattern = F.concat(
        F.left(normalized_name, position),
        F.lit("-"),
        F.substr(normalized_name, position + F.col("width") + 1),
    )
    patterns = edit_positions.select(
        "node", _host_scoped_hash(pattern).alias("pattern")
    )
    return patterns.select(
        F.col("node").alias("a"),
        F.min("node").over(Window.partitionBy("pattern")).alias("b"),
    )


def _host_scoped_hash(text: Column) -> Column:
    # Hashing keeps shuffle size linear in name length. Normalised names have no spaces, so the separator is unambiguous.
    return F.unhex(F.sha2(F.concat_ws(" ", "host_country_code", text), 256))
