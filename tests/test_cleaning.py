"""Tests for cleaning, the star schema and row count reconciliation on small inputs."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from stridelake.operators import marts, validation
from stridelake.operators.cleaning import CleaningRules, clean_results
from stridelake.operators.columns import snake_case_columns
from stridelake.operators.detail_dimensions import build_athlete_history, races
from stridelake.operators.marts import StarSchema
from stridelake.operators.model import ATHLETES, EVENTS, calendar, build_event_dimension
from stridelake.operators.profiling import profile_schema, describe_text_columns
from stridelake.plans.sql import render_statement
from stridelake.schema import SILVER_COLUMNS
from stridelake.sources.inputs import race_results
from stridelake.sources.landing import read_csv
from stridelake.sources.workspace import materialize
from stridelake.warehouse.rebuild import RebuiltLayers
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    HEADER,
    write_landing_file,
    make_edge_case_results,
    make_raw_df,
    result,
    make_silver_df,
    values,
)


def test_deduplication_keeps_earliest_record_and_breaks_ties_by_value(spark):
    silver_df = make_silver_df(
        spark,
        [
            result("early", day=2, athlete_country="DEN"),
            result("early", athlete_performance="7:41:09"),
            result("tied", athlete_country=None),
            result("tied", athlete_country="NOR"),
            result("tied"),
            result(None),
            result(None),
        ],
    )
    assert values(silver_df, "athlete_id", "athlete_country_code") == [
        ("early", "SWE"),
        ("tied", "NOR"),
        (None, "SWE"),
    ]


def test_rejected_earliest_record_is_not_replaced_by_later_duplicate(spark):
    assert make_silver_df(
        spark, [result(athlete_country="XXX"), result(day=2)]
    ).isEmpty()


def test_event_id_hashes_cleaned_name_and_raw_year(spark):
    rows = [
        result("1", year_of_event="2021.0"),
        result("2", event_name="No host"),
        result("3", event_name=None),
    ]
    expected = [
        hashlib.sha256(key).hexdigest()
        for key in (b"Fen Loop_2021.0", b"_2021", b"2021")
    ]
    assert values(make_silver_df(spark, rows), "athlete_id", "event_id") == list(
        zip("123", expected)
    )


def test_cleaning_is_invariant_to_row_order_and_exact_duplicates(spark):
    rows = make_edge_case_results()
    assert_same_table(
        make_silver_df(spark, rows[::-1] * 2), make_silver_df(spark, rows)
    )


def test_extra_columns_pass_through_and_break_ties(spark):
    extra_columns = {
        "bib.no": F.explode(F.lit(["8", "7"])),
        "is_valid": F.lit("no"),
        "splits": F.expr("map(1, 2)"),
    }
    silver_df = clean_results(make_raw_df(spark, [result()]).withColumns(extra_columns))
    assert silver_df.columns == [*SILVER_COLUMNS, *extra_columns]
    assert values(silver_df, "`bib.no`", "is_valid") == [("7", "no")]


def test_cleans_csv_file_without_warehouse(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "results.csv",
        HEADER,
        result("1"),
        result("1"),
        result("2", athlete_club='A, "B"'),
    )
    silver_df = clean_results(snake_case_columns(read_csv(spark, str(tmp_path))))
    assert values(silver_df, "athlete_id", "athlete_year_of_birth") == [
        ("1", 1978),
        ("2", 1978),
    ]


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="Check-point"):
        snake_case_columns(
            spark.createDataFrame([(1, 2)], ["Check-point", "Checkpoint"])
        )


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        earliest_year=1800,
        placeholder_countries=(),
        country_aliases={},
        cross_period_dates=True,
    )
    raw_df = make_raw_df(
        spark,
        [
            result(
                year_of_event="1899",
                athlete_country="xxx",
                event_dates="30.04.-02.05.1899",
            )
        ],
    )
    assert values(
        clean_results(raw_df, rules), "athlete_country_code", "event_end_date"
    ) == [("XXX", date(1899, 5, 2))]


def test_event_key_can_include_distance(spark):
    raw_df = make_raw_df(spark, [result(), result(event_distance_length="60km")])
    rules = CleaningRules(event_key_columns=("year_of_event", "event_distance_length"))
    assert values(build_event_dimension(raw_df), "event_distance_km") == [(50,)]
    assert values(build_event_dimension(raw_df, rules), "event_distance_km") == [
        (50,),
        (60,),
    ]


def test_dimension_attributes_come_from_single_silver_row(spark):
    silver_df = make_silver_df(
        spark,
        [
            result(year_of_event="2020", athlete_year_of_birth="1990"),
            result(athlete_year_of_birth=None, event_number_of_finishers="100"),
            result("2", event_distance_length="30km", event_number_of_finishers="9"),
        ],
    )
    assert values(ATHLETES.build(silver_df), "athlete_id", "athlete_year_of_birth") == [
        ("1", None),
        ("2", 1978),
    ]
    assert values(EVENTS.build(silver_df), "year_of_event", "event_distance_km") == [
        (2020, 50),
        (2021, 30),
    ]
    assert values(races(silver_df), "year_of_event", "event_distance_km") == [
        (2020, 50),
        (2021, 30),
        (2021, 50),
    ]


@pytest.mark.parametrize(
    "dimension", [EVENTS, ATHLETES], ids=lambda dimension: dimension.key
)
def test_dimension_merge_is_idempotent_and_matches_full_rebuild(
    spark, sample_dir, dimension
):
    silver_df = materialize(clean_results(race_results(spark, sample_dir)))
    is_late = F.col("athlete_performance").endswith("7")
    merged_df = dimension.build(silver_df.where(~is_late))
    for _ in range(2):
        merged_df = materialize(dimension.merge(merged_df, silver_df.where(is_late)))
        assert_same_table(merged_df, dimension.build(silver_df))


def test_athlete_history_creates_new_version_on_each_change(spark):
    country_by_year = {"2015": "SWE", "2016": "SWE", "2019": "NOR", "2022": "SWE"}
    silver_df = make_silver_df(
        spark,
        [
            result(year_of_event=year, athlete_country=code)
            for year, code in country_by_year.items()
        ],
    )
    history = values(
        build_athlete_history(silver_df),
        "version",
        "valid_from_year",
        "valid_to_year",
        "athlete_country_code",
    )
    assert history == [
        (1, 2015, 2018, "SWE"),
        (2, 2019, 2021, "NOR"),
        (3, 2022, None, "SWE"),
    ]


def test_date_dimension_covers_1900_to_2030(spark, sample_dir):
    expected = run_sql(render_statement("dim_date"), sample_dir)
    assert expected.num_rows == 47_847
    assert_same_table(calendar(spark), expected)


def test_star_join_keeps_unmatched_facts_and_fans_out_on_duplicate_lookup_keys(spark):
    star = RebuiltLayers(
        make_raw_df(
            spark, [result("1"), result("2", athlete_country="ZZZ"), result(None)]
        )
    ).star()
    lookup_rows = [("SWE", "Sweden"), ("SWE", "Sweden"), (None, "Nowhere")]
    joined_df = marts.star_join(
        star, spark.createDataFrame(lookup_rows, ["country_code", "country_name"])
    )
    expected = [
        ("1", "M", "Sweden"),
        ("1", "M", "Sweden"),
        ("2", "M", None),
        (None, None, None),
    ]
    assert values(joined_df, "athlete_id", "athlete_gender", "country_name") == expected


def test_validation_detects_injected_violations(spark):
    layers = RebuiltLayers(
        make_raw_df(spark, [result("1"), result(None, year_of_event="2022")])
    )
    valid_star = layers.star()
    assert (
        validation.find_invariant_violations(
            validation.build_warehouse_report(layers.raw, layers.silver, valid_star)
        )
        == []
    )

    null_key_events_df = valid_star.events.withColumn(
        "event_id", F.lit(None).cast("string")
    )
    invalid_star = StarSchema(
        valid_star.fact.union(valid_star.fact), null_key_events_df, valid_star.athletes
    )
    assert sorted(
        validation.find_invariant_violations(
            validation.build_warehouse_report(layers.raw, layers.silver, invalid_star)
        )
    ) == [
        "duplicate_keys in dim_events.event_id: 1",
        "duplicate_keys in fct_results.result_id: 2",
        "null_values in dim_events.event_id: 2",
        "silver_results and fct_results differ in their row counts",
    ]
    assert values(
        validation.check_foreign_key(
            invalid_star.fact, "event_id", invalid_star.events, "event_id"
        )
    ) == [(4, 0, 4, 0, 0)]
    reconciliation_df = validation.reconcile_events_per_year(
        layers.silver, valid_star.events.where("year_of_event = 2021"), 10
    )
    assert values(reconciliation_df) == [(2021, 1, 1, True), (2022, 1, 0, False)]


def test_silver_profile_reports_unparseable_values(spark):
    profile = values(
        profile_schema(
            make_silver_df(spark, [result("1"), result("2", event_dates="soon")])
        )
    )
    assert len(profile) == len(SILVER_COLUMNS)
    assert ("event_start_date", 15, "date", 2, 1) in profile


def test_stddev_is_numerically_stable_for_large_values(spark):
    ids_df = spark.createDataFrame(
        [(str(10**14 + offset),) for offset in (0, 0, 1, 2, 2)], ["id"]
    )
    assert describe_text_columns(ids_df, ["id"]).first().stddev_number == pytest.approx(
        1.0
    )
