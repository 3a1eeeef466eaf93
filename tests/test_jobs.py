"""Test each built-in job against its reference SQL on edge-case rows, empty tables and large-data query plans."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from stridelake.plans import find_jobs
from stridelake.plans.sql import has_statement, render_statement
from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.rows import (
    HEADER,
    make_landing_lines,
    csv_line,
    make_edge_case_results,
    result,
    write_data_folder,
)

JOBS = find_jobs()

STATEMENTS = {name: name for name in JOBS if has_statement(name)} | {
    "stream_silver_results": "silver_results",
    "stream_dedup": "distinct_result_keys",
    "stream_load_quality": "load_quality",
    "stream_host_finishers": "host_finishers",
}

# Approximate aggregations, models, graph jobs and stored-warehouse inspection. Other modules test these
# against hand-computed values, brute-force implementations or held-out rows.
JOBS_WITHOUT_STATEMENT = {
    "approx_athletes_per_host",
    "approx_column_cardinality",
    "approx_finish_time_percentiles",
    "athlete_segments",
    "course_difficulty",
    "event_name_families",
    "finish_time_model",
    "link_unidentified_results",
    "silver_profile_report",
    "stored_warehouse_audit",
    "top_countries_with_links",
    "warehouse_browse",
}

# Together, these jobs cover every code path that depends on table size or key skew.
SIZE_DEPENDENT_JOBS = (
    "warehouse_full_run",
    "restart_after_stop",
    "mart_top_countries_refresh",
    "dim_athlete_upsert",
    "bronze_results_ingest",
    "csv_schema_inference",
    "rejected_results",
    "star_join",
    "mart_events_calendar",
    "race_rankings",
    "performance_outliers",
)

# Sort columns for the jobs that guarantee their output order.
SORT_COLUMNS_BY_JOB = {
    "mart_gender_popularity": ["total_finishers"],
    "mart_top_countries": ["total_finishers"],
    "age_distribution": ["athlete_age"],
    "unit_type_counts": ["event_unit_type"],
    "top_athlete_countries": ["athlete_country"],
    "distance_domain": ["event_distance_length"],
    "event_editions": ["event_name", "year_of_event"],
    "repeat_participants": ["event_id", "athlete_id"],
    "reconcile_events_per_year": ["year_of_event"],
    "host_events_per_year": ["year_of_event"],
    "new_events_since": ["event_name"],
}

CASES = [
    *(("odd", name) for name in JOBS),
    *(("empty", name) for name in JOBS),
    *(("large", name) for name in SIZE_DEPENDENT_JOBS),
]


class Outcome(NamedTuple):
    table: DataFrame
    rows: pa.Table
    data_dir: str


def make_edge_case_files():
    # The malformed lines are synthetic test data.
    lines = [
        line for line in map(csv_line, make_edge_case_results()) if "\n" not in line
    ]
    return [
        *make_landing_lines(
            "_odd name+%20=é.csv",
            "",
            "  ",
            HEADER,
            *lines,
            HEADER,
            lines[0] + ",",
            "2021,cut short",
            "",
        ),
        *make_landing_lines(
            "clashes.csv",
            'Athlete ID,ATHLETE ID,,"Source file",Delivery,Straße',
            '1,2,3,"a,""b""",5,1e5',
        ),
        *make_landing_lines("å" * 123 + ".csv", HEADER, csv_line(result("long name"))),
        *make_landing_lines("header only.csv", "Never filled"),
        *make_landing_lines("blank.csv", " "),
    ]


@pytest.fixture(scope="module")
def outcomes(request, session_with, as_if_large, sample_dir, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because one small job leaves Spark mostly idle."""
    edge_case_dir = write_data_folder(
        tmp_path_factory.mktemp("odd"),
        extending=sample_dir,
        race_results=make_edge_case_results(),
        late_results=[
            result("refused"),
            result("tied", year_of_event="2022"),
            result(None, year_of_event="2030"),
        ],
        landing_lines=make_edge_case_files(),
        country_codes=[
            {"country_code": "", "country_name": ' "a",\nb '},
            {},
            {"country_code": "NOR"},
        ],
    )
    scenarios = {
        "odd": (edge_case_dir, {"spark.sql.session.timeZone": "Asia/Tokyo"}),
        "empty": (write_data_folder(tmp_path_factory.mktemp("empty")), {}),
        "large": (edge_case_dir, as_if_large),
    }

    def run_case(scenario, name):
        data_dir, spark_conf = scenarios[scenario]
        df = JOBS[name](session_with(spark_conf), data_dir)
        return Outcome(df, df.toArrow(), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["scenario"], case["name"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job(outcomes, scenario, name):
    df, actual, data_dir = outcomes[scenario, name].result()
    plan = get_physical_plan(df)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert forbidden_operator not in plan
    if scenario != "empty":
        assert actual.num_rows > 0
    if name in STATEMENTS:
        expected = run_sql(render_statement(STATEMENTS[name]), data_dir)
        assert_same_table(actual, expected)
        for column in SORT_COLUMNS_BY_JOB.get(name, ()):
            assert actual[column].to_pylist() == expected[column].to_pylist()


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in guide or not job.__doc__
    ] == []
