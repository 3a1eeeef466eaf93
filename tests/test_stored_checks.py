"""Checks and reports over a running warehouse: they see its faults and leave it as it is."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stridelake.plans import find_jobs, gold, hosts, quality, reports
from stridelake.schema import BUCKET
from stridelake.sources.store import Store
from stridelake.warehouse.incremental import Warehouse
from tests.compare import assert_same_table
from tests.rows import result, values, write_data_folder

JOBS = find_jobs()
ROWS = [
    result("1"),
    result("2", athlete_country="DEN", athlete_gender="W"),
    result(
        "1", event_name="Alv (SWE)", year_of_event="2024", event_distance_length="100mi"
    ),
    result(
        "3",
        event_name="Track Day (NOR)",
        event_distance_length="24h",
        athlete_performance="181.2 km",
    ),
]
COUNTRIES = [
    {"country_code": code, "country_name": code.title()}
    for code in ("SWE", "DEN", "DEN")
]


def get_file_mtimes(store):
    paths = Path(urlparse(store.root).path).rglob("*")
    return {
        path: path.stat().st_mtime_ns for path in paths if "reports" not in path.parts
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("data"), race_results=ROWS, country_codes=COUNTRIES
    )


def load_warehouse(spark, data_dir):
    warehouse = Warehouse(Store.fresh(spark))
    warehouse.load_countries(spark.read.parquet(f"{data_dir}/country_codes.parquet"))
    warehouse.ingest_table(data_dir, "race_results")
    warehouse.refresh()
    return warehouse


def unchanged(store):
    mtimes_before = get_file_mtimes(store)
    yield store
    assert get_file_mtimes(store) == mtimes_before


@pytest.fixture(scope="module")
def sound(spark, data_dir):
    yield from unchanged(load_warehouse(spark, data_dir).store)


@pytest.fixture(scope="module")
def damaged(spark, data_dir):
    """Yield a store with a duplicate fact row, a duplicate Fen Loop event and a missing Alv event."""
    warehouse = load_warehouse(spark, data_dir)
    fact = warehouse.table("fct_results")
    events = warehouse.table("dim_events")
    fact.append(
        fact.read().where("athlete_id = '3'").withColumn(BUCKET, F.lit(0)), "planted"
    )
    events.replace(
        events.read()
        .where("event_name != 'Alv'")
        .union(events.read().where("event_name = 'Fen Loop'"))
    )
    yield from unchanged(warehouse.store)


@pytest.mark.parametrize(
    ("job", "fault"),
    [
        (
            "warehouse_validation_report",
            "check_name = 'duplicate_keys' AND subject LIKE 'fct%' AND observed = 1",
        ),
        (
            "star_integrity_report",
            "foreign_key = 'fct_results.event_id' AND orphan_rows = 1 AND multiplied_rows = 2",
        ),
        ("duplicate_result_keys", "stage = 'fact' AND amount = 2"),
        ("repeat_participants", "athlete_id = '3' AND amount = 2"),
        ("reconcile_events_per_year", "year_of_event = 2024 AND NOT agrees"),
        ("reconcile_host_events", "table_name = 'dim_events' AND event_names = 1"),
        (
            "trace_late_events",
            "event_name = 'Alv' AND silver_rows = 1 AND dimension_rows = 0",
        ),
        ("event_editions", "event_name = 'Fen Loop' AND dimension_rows = 2"),
        (
            "stored_warehouse_audit",
            "table_name = 'dim_events' AND missing_rows = 1 AND surplus_rows = 1",
        ),
    ],
)
def test_check_detects_injected_fault_without_false_positives(
    spark, sound, damaged, job, fault
):
    assert [
        JOBS[job](spark, "", store).where(fault).count() for store in (sound, damaged)
    ] == [0, 1]


@pytest.mark.parametrize(
    "job",
    [
        "host_events_per_year",
        "new_events_since",
        "host_yearly_overview",
        "host_top_events",
        "host_age_gender_mix",
    ]
    + [
        "race_days",
        "unmatched_country_codes",
        "athlete_careers",
        "race_rankings",
        "raw_profile_report",
    ],
)
def test_report_from_stored_warehouse_matches_report_from_source_data(
    spark, sound, data_dir, job
):
    assert_same_table(JOBS[job](spark, "", sound), JOBS[job](spark, data_dir))


def test_non_default_host_is_read_from_star_schema(spark, sound):
    assert values(
        hosts.host_top_events(spark, "", sound, host="NOR"), "event_name"
    ) == [("Track Day",)]
    with pytest.raises(ValueError, match="mart of SWE"):
        quality.reconcile_host_events(spark, "", sound, host="NOR")


def test_warehouse_browse_previews_every_table(spark, sound):
    cells = values(reports.warehouse_browse(spark, "", sound))
    assert len({cell[0] for cell in cells}) == 14
    assert {
        ("dim_date", 10, "date", "1900-01-10", None),
        ("dim_country", 2, "country_code", "DEN", None),
        ("silver_results", 4, "event_distance_km", None, 160.9),
        ("raw_results", 1, "athlete_club", None, None),
    } < set(cells)
    assert (
        sum(cell[0] == "dim_date" for cell in cells) == 90
        and sum(cell[0] == "dim_athlete" for cell in cells) == 15
    )


def test_reports_are_published_and_overwritten_on_rerun(spark, sound):
    first_run, second_run = (
        values(reports.warehouse_reports_run(spark, "", sound)) for _ in range(2)
    )
    assert (
        first_run
        == second_run
        == [
            ("check", "duplicate_result_keys", 0, 0),
            ("check", "event_editions", 3, 6),
            ("check", "mile_conversion_audit", 1, 0),
            ("check", "reconcile_events_per_year", 2, 6),
            ("check", "reconcile_host_events", 3, 6),
            ("check", "repeat_participants", 0, 0),
            ("check", "warehouse_validation_report", 17, (4 + 4 + 4 + 3 + 3) + (3 + 2)),
            ("dashboard", "host_age_gender_mix", 6, 24),
            ("dashboard", "host_events_per_year", 2, 2),
            ("dashboard", "host_top_events", 2, 8),
            ("dashboard", "host_yearly_overview", 2, 8),
            ("dashboard", "new_events_since", 1, 0),
        ]
    )
    assert values(spark.table(f"{sound.prefix}reports.new_events_since")) == [("Alv",)]


@pytest.mark.parametrize("job", [gold.dim_events, gold.mart_top_countries])
def test_rebuild_rejects_incremental_warehouse(spark, sound, data_dir, job):
    with pytest.raises(ValueError, match="running warehouse"):
        job(spark, data_dir, sound)


def test_check_raises_when_store_has_no_warehouse(spark, store, data_dir):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        quality.event_editions(spark, data_dir, store)
