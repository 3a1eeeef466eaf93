"""Test physical plans and partition balance when one hot key holds a third of all rows."""

import re

import pytest
from pyspark.sql import functions as F

from stridelake.operators import marts
from stridelake.operators.cleaning import clean_results
from stridelake.operators.dedup import flag_first
from stridelake.operators.joins import (
    BROADCAST_SETTING,
    LookupJoin,
    fits_broadcast,
    join_lookup,
    split_hot_groups,
)
from stridelake.operators.order_stats import HistogramStats, WindowStats
from stridelake.plans import profiles
from stridelake.sources.inputs import country_codes, race_results
from stridelake.sources.workspace import materialize
from stridelake.warehouse.rebuild import RebuiltLayers
from tests.compare import assert_same_table, get_physical_plan
from tests.rows import values

NUM_ROWS = 6_000


def make_skewed_df(session, hot_key="0"):
    return session.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id DIV 3 + 1) AS key"
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the DataFrame's final stage."""
    return max(df.rdd.glom().map(len).collect()) / NUM_ROWS


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_matches_plain_join_and_balances_partitions(large, hot_key):
    df = make_skewed_df(large, hot_key)
    lookup_df = large.range(1_500).selectExpr("id AS key", "-id AS label")
    duplicated_lookup_df = lookup_df.union(lookup_df)
    assert_same_table(
        join_lookup(df, duplicated_lookup_df, ["key"]),
        df.join(duplicated_lookup_df, "key", "left"),
    )
    assert largest_partition_share(join_lookup(df, lookup_df, ["key"])) < 0.25
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3


def test_lookup_is_broadcast_only_within_threshold(session_with):
    session = session_with({BROADCAST_SETTING: "20000"})
    small_df, large_df = (
        materialize(session.range(size).selectExpr("id AS key", "hash(id) AS label"))
        for size in (9, 10**5)
    )
    assert "Broadcast" in get_physical_plan(
        join_lookup(make_skewed_df(session), small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(make_skewed_df(session), large_df, ["key"])
    )


@pytest.mark.parametrize(
    ("rows", "label"),
    [
        (3_000_000, "'x'"),
        (1_000, "repeat('x', 100000)"),
        (1_000, "array_repeat(0L, 9000)"),
    ],
)
def test_large_highly_compressed_lookup_is_not_broadcast(
    spark, sample_dir, rows, label
):
    lookup_df = materialize(
        spark.range(rows).selectExpr("id DIV 1000 AS key", f"{label} AS label")
    )
    assert "Broadcast" in get_physical_plan(
        make_skewed_df(spark).join(lookup_df, "key", "left")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(make_skewed_df(spark), lookup_df, ["key"])
    )
    assert fits_broadcast(country_codes(spark, sample_dir))


def test_hot_keys_are_salted_in_proportion_to_row_count(large):
    df = large.range(150 * 40 + 400, numPartitions=16).selectExpr(
        "if(id < 6000, id % 150, -1) AS key"
    )
    join = LookupJoin(df, ["key"])
    assert sorted(row[1] for row in join.hot_slices().collect()) == [2] * 150 + [20]
    assert join(df, large.range(-1, 150).toDF("key"), "inner").count() == df.count()


def test_split_hot_groups_keeps_groups_intact(spark, large):
    non_hot_df, hot_df = split_hot_groups(make_skewed_df(large, "NULL"), ["key"])
    assert values(hot_df.groupBy("key").count()) == [(None, NUM_ROWS // 3)]
    assert non_hot_df.count() == NUM_ROWS - NUM_ROWS // 3
    assert split_hot_groups(make_skewed_df(spark), ["key"])[1] is None


def test_hot_key_duplicates_are_flagged_without_partition_skew(large):
    df = make_skewed_df(large)
    flagged_df = flag_first(df, ["key"], [F.desc("id")], "is_first")
    assert_same_table(
        flagged_df.where("is_first").select("key", "id"),
        df.groupBy("key").agg(F.max("id").alias("id")),
    )
    assert flagged_df.count() == NUM_ROWS
    assert largest_partition_share(flagged_df) < 0.2


def test_salted_partitioning_is_deterministic_after_shuffle_output_loss(large):
    joined_df = join_lookup(
        make_skewed_df(large), large.range(1_500).selectExpr("id AS key"), ["key"]
    )
    partitions_rdd = (
        flag_first(joined_df, ["key"], [F.asc("id")], "is_first").rdd.glom().map(sorted)
    )
    before = partitions_rdd.collect()
    # Simulate executor loss by unregistering the executor's shuffle outputs, as Spark does.
    spark_env = large._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert partitions_rdd.collect() == before


def test_histogram_stats_match_window_stats(spark):
    # Cover varied group sizes, a null group key, ties and values spanning several histogram bins.
    df = spark.range(500).selectExpr(
        "nullif(int(sqrt(id)), 7) AS key", "pmod(hash(id), 40) * 5000 - 70000 AS value"
    )
    df = df.where("value != 0")

    def compute_stats(stats):
        ranked_df = stats.with_rank(
            stats.with_size(df, ["key"], "size"), ["key"], "value", "rank"
        )
        return stats.with_median(ranked_df, ["key"], "value", "median")

    assert_same_table(compute_stats(HistogramStats()), compute_stats(WindowStats()))


def test_cleaning_uses_one_scan_and_one_shuffle_with_map_side_dedup(spark, sample_dir):
    plan = get_physical_plan(clean_results(race_results(spark, sample_dir)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_profile_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<event_distance_length:string>" in get_physical_plan(
        profiles.unit_type_counts(spark, sample_dir)
    )


def test_host_filter_is_pushed_down_and_large_dimensions_are_not_broadcast(
    large, sample_dir
):
    star = RebuiltLayers(race_results(large, sample_dir)).star()
    plan = get_physical_plan(
        marts.build_host_country_races(star, country_codes(large, sample_dir))
    )
    assert "EqualTo(host_country_code,SWE)" in plan
    assert "Broadcast" not in plan
