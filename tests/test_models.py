"""Test approximate aggregations, models and graph jobs against brute-force results or held-out rows."""

import itertools
import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.operators import forecast, linking
from stridelake.operators.cleaning import clean_results
from stridelake.operators.components import connected_components
from stridelake.operators.course_difficulty import rate_courses
from stridelake.operators.measures import with_finish_time
from stridelake.operators.name_families import cluster_event_names
from stridelake.operators.segments import FEATURE_COLUMNS, segment_athletes
from stridelake.plans import athletes, hosts, profiles, races
from stridelake.plans.sql import render_statement
from stridelake.sources.inputs import race_results
from tests.compare import run_sql
from tests.rows import (
    format_duration,
    make_edge_case_results,
    make_raw_df,
    result,
    make_silver_df,
    values,
    write_data_folder,
)


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("data"),
        extending=medium_dir,
        race_results=make_edge_case_results(),
    )


@pytest.fixture(scope="module")
def measured(data_dir):
    return run_sql(render_statement("measured_results"), data_dir).to_pylist()


@pytest.fixture(params=["spark", "large"])
def session(request):
    return request.getfixturevalue(request.param)


def make_timed_df(spark, rows):
    return with_finish_time(make_silver_df(spark, rows))


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_column_cardinality_is_within_five_percent(spark, data_dir):
    exact = {
        row["column_name"]: row
        for row in run_sql(render_statement("column_cardinality"), data_dir).to_pylist()
    }
    estimates = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for name, value_count, estimate in estimates:
        assert value_count == exact[name]["value_count"]
        assert estimate == pytest.approx(exact[name]["distinct_values"], rel=0.05)


def test_athletes_per_host_are_within_five_percent(spark, data_dir):
    rows = (
        tuple(row.values())
        for row in run_sql(render_statement("athletes_per_host"), data_dir).to_pylist()
    )
    exact = {row[:3]: row[3:] for row in rows}
    estimates = {
        row[:3]: row[3:]
        for row in hosts.approx_athletes_per_host(spark, data_dir).collect()
    }
    assert estimates == {
        key: (count, pytest.approx(num_ids, rel=0.05, abs=1))
        for key, (count, num_ids) in exact.items()
    }


def test_percentiles_are_observed_times_within_one_percent_rank_error(
    spark, data_dir, measured
):
    valid_rows = (
        row
        for row in measured
        if row["finish_seconds"] and row["event_distance_km"] is not None
    )
    groups = grouped(
        ((row["event_distance_km"], row["athlete_gender"]), row["finish_seconds"])
        for row in valid_rows
    )
    estimates = races.approx_finish_time_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for km, gender, finish_count, *percentiles in estimates:
        times = sorted(groups[km, gender])
        assert finish_count == len(times)
        for quantile, estimate in zip((0.1, 0.5, 0.9), percentiles):
            ranks = (
                rank for rank, time in enumerate(times, start=1) if time == estimate
            )
            assert any(
                abs(rank - quantile * finish_count) <= 0.01 * finish_count + 1
                for rank in ranks
            )


def test_course_ratings_match_python_reference(session):
    rng = random.Random(2)
    courses = list(itertools.product("ABCDEF", [50, 80]))
    finishes = [
        (rng.choice(courses), str(rng.randrange(i + 1)), seconds)
        for i, seconds in enumerate(rng.sample(range(15_000, 60_000), 400))
    ]
    finishes += [(("Lonely", 50), "hermit", 20_000), (("Lonely", 50), "hermit", 30_000)]
    rows = [
        result(
            athlete,
            event_name=f"{name} (SWE)",
            event_distance_length=f"{km}km",
            athlete_performance=format_duration(seconds),
        )
        for (name, km), athlete, seconds in finishes
    ]
    invalid_rows = [
        result(None),
        result(event_name="Bare"),
        result(event_name=None),
        result(event_distance_length="0km"),
    ]

    def mean_by_key(pairs):
        return {key: fmean(group) for key, group in grouped(pairs).items()}

    log_speeds = [
        (course, athlete, math.log(course[1] * 3600 / seconds))
        for course, athlete, seconds in finishes
    ]
    athlete_effect = defaultdict(float)
    for _ in range(10):
        course_effect = mean_by_key(
            (course, speed - athlete_effect[athlete])
            for course, athlete, speed in log_speeds
        )
        athlete_effect = mean_by_key(
            (athlete, speed - course_effect[course])
            for course, athlete, speed in log_speeds
        )
    expected = {
        course: pytest.approx(
            (
                len(course_speeds),
                math.exp(fmean(course_speeds)),
                math.exp(course_effect[course]),
            ),
            rel=1e-9,
        )
        for course, course_speeds in grouped(
            (course, speed) for course, _, speed in log_speeds
        ).items()
    }
    assert {
        row[:2]: row[2:]
        for row in rate_courses(make_timed_df(session, rows + invalid_rows)).collect()
    } == expected


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_event_name_clusters_match_all_pairs_comparison(session):
    rng = random.Random(3)
    spellings = [
        "".join(rng.choices("aaaAA🏃🏃é -", k=rng.randint(7, 13))) for _ in range(400)
    ]
    names = [(rng.choice(["SWE", ""]), rng.choice(spellings)) for _ in range(900)]
    names += [("", "-"), ("", "- -")]
    name_counts = Counter(names)

    normalized = {
        key: key[1].lower().replace(" ", "").replace("-", "") for key in name_counts
    }
    clusters = {key: {key} for key in name_counts}
    for left, right in itertools.combinations(name_counts, 2):
        a, b = normalized[left], normalized[right]
        if left[0] == right[0] and (
            a == b or (min(len(a), len(b)) >= 8 and is_one_edit_apart(a, b))
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            *key,
            name_counts[key],
            min((-name_counts[member], member[1]) for member in members)[1],
            len(members),
        )
        for key, members in clusters.items()
    ]
    silver_df = session.createDataFrame(
        [*names, ("SWE", ""), (None, None)], ["host_country_code", "event_name"]
    )
    assert max(row[-1] for row in expected) > 10
    assert values(cluster_event_names(silver_df)) == sorted(expected)


def test_long_chain_and_star_graph_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1_000, 1_001 + node) for node in range(50)
    ]
    components_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert values(components_df.groupBy("component").count(), "count") == [
        (51,),
        (301,),
    ]


def test_predictions_beat_median_speed_baseline_on_held_out_seasons(
    spark, data_dir, measured
):
    speeds_by_holdout = grouped(
        (row["year_of_event"] >= 2024, row["speed_kmh"])
        for row in measured
        if row["speed_kmh"]
    )
    baseline_error = np.abs(
        np.log(np.array(speeds_by_holdout[True]) / np.median(speeds_by_holdout[False]))
    ).mean()
    predictions_df = races.finish_time_model(spark, data_dir)
    actual, predicted = np.array(
        values(predictions_df, "finish_seconds", "predicted_seconds")
    ).T
    assert len(predicted) == len(speeds_by_holdout[True]) > 1_000
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    assert np.abs(np.log(predicted / actual)).mean() < 0.85 * baseline_error


def test_predictions_have_no_target_leakage(spark):
    def predict(train_rows, finish_time):
        null_features = dict.fromkeys(
            ["event_name", "athlete_gender", "athlete_year_of_birth"]
        )
        race = {"year_of_event": "2024", "athlete_performance": finish_time}
        holdout_rows = [result(**race), result(None, **race, **null_features)]
        return values(
            forecast.backtest(make_timed_df(spark, train_rows + holdout_rows), 2024),
            "predicted_seconds",
        )

    assert (
        predict([result()], "5:00:00")
        == predict([result()], "9:00:00")
        == [(pytest.approx(27_669),)] * 2
    )
    assert predict([], "5:00:00") == [(None,), (None,)]


def test_segments_are_compact_and_assigned_by_nearest_centroid(
    spark, data_dir, measured
):
    segmented_rows = athletes.athlete_segments(spark, data_dir).collect()
    rows_by_athlete = grouped(
        (row["athlete_id"], row) for row in measured if row["speed_kmh"]
    )
    assert len(segmented_rows) == len(rows_by_athlete.keys() - {None})
    for athlete_id, *features, _ in segmented_rows:
        athlete_rows = rows_by_athlete[athlete_id]
        means = (
            fmean(row[name] for row in athlete_rows)
            for name in ("event_distance_km", "speed_kmh")
        )
        assert all(map(math.isclose, features, [len(athlete_rows), *means]))

    points = np.log(
        [[row[feature] for feature in FEATURE_COLUMNS] for row in segmented_rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in segmented_rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


@pytest.mark.parametrize(
    ("hours", "expected"), [([7, 7, 7], [0, 0, 0]), ([7, 7, 5], [0, 0, 1])]
)
def test_athletes_with_identical_features_share_a_segment(spark, hours, expected):
    rows = [
        result(str(i), athlete_performance=f"{time}:00:00")
        for i, time in enumerate(hours)
    ]
    assert [
        row[-1] for row in values(segment_athletes(make_timed_df(spark, rows)))
    ] == expected


def test_record_linkage_recovers_masked_ids(spark, data_dir):
    raw_df = race_results(spark, data_dir).where("athlete_id IS NOT NULL")
    is_masked = (
        F.pmod(F.xxhash64("athlete_id", "event_name", "year_of_event"), F.lit(100)) == 0
    )
    ground_truth_df = clean_results(raw_df.where(is_masked)).selectExpr(
        "event_id", "athlete_performance", "athlete_id AS true_id"
    )
    links_df = linking.link_results(
        raw_df.withColumn("athlete_id", F.when(~is_masked, F.col("athlete_id")))
    )
    id_pairs = values(
        links_df.join(ground_truth_df, ["event_id", "athlete_performance"]),
        "athlete_id",
        "true_id",
    )
    is_correct = [
        linked_id == true_id for linked_id, true_id in id_pairs if linked_id is not None
    ]
    assert fmean(is_correct) > 0.85
    assert sum(is_correct) > 0.4 * len(id_pairs)


def test_results_are_linked_only_to_an_unambiguous_uncontested_candidate(session):
    def make_unidentified_result(club, minute, year_of_event="2022"):
        return result(
            None,
            athlete_club=club,
            athlete_performance=f"8:{minute}:00",
            year_of_event=year_of_event,
        )

    identified_rows = [
        result(name, athlete_club=name[0]) for name in ("a", "b1", "b2", "c", "d")
    ]
    unidentified_rows = [
        make_unidentified_result("a", "01"),
        make_unidentified_result("b", "02"),
        make_unidentified_result("c", "03", year_of_event="2021"),
        make_unidentified_result("d", "04"),
        make_unidentified_result("d", "05"),
        make_unidentified_result("a", "06", year_of_event="1990"),
        make_unidentified_result("e", "07"),
    ]
    links_df = linking.link_results(
        make_raw_df(session, identified_rows + unidentified_rows)
    )
    assert [
        row[1:]
        for row in values(links_df, "athlete_performance", "link_status", "athlete_id")
    ] == [
        ("linked", "a"),
        ("uncertain", None),
        *[("contested", None)] * 3,
        ("uncertain", None),
        ("no_candidate", None),
    ]


def test_linked_result_counts_toward_athlete_country(spark, tmp_path):
    rows = [
        result("1"),
        result(None, year_of_event="2022"),
        result(None, year_of_event="2023", athlete_gender="W"),
    ]
    mart_df = athletes.top_countries_with_links(
        spark, write_data_folder(tmp_path, race_results=rows)
    )
    assert values(mart_df, "athlete_country_code", "total_finishers") == [("SWE", 2)]
