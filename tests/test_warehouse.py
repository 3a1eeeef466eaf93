"""The running warehouse: deliveries, reruns and crashes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from stridelake.operators import marts
from stridelake.operators.cleaning import CleaningRules
from stridelake.operators.joins import BROADCAST_SETTING
from stridelake.operators.model import calendar
from stridelake.plans import deliveries, streams
from stridelake.sources import files
from stridelake.sources.buckets import BUCKETS_SETTING, DEFAULT_BUCKETS
from stridelake.sources.store import Store
from stridelake.streaming.silver import read_seen_keys
from stridelake.warehouse.incremental import ALL_TABLES, MARTS, Warehouse
from stridelake.warehouse.rebuild import RebuiltLayers
from tests.compare import assert_same_table
from tests.rows import (
    HEADER,
    make_landing_lines,
    csv_line,
    write_landing_file,
    make_raw_df,
    result,
    values,
    write_data_folder,
    write_raw,
)

FIRST_DELIVERY = [
    result("stays"),
    result("moves"),
    result("refused", athlete_country="XXX"),
    result(None),
    result(
        "timed",
        event_name="Track Day (NOR)",
        event_distance_length="24h",
        athlete_performance="181.2 km",
    ),
]
SECOND_DELIVERY = [
    result("stays", athlete_country="DEN"),
    result("moves", year_of_event="2022", athlete_country="NOR"),
    result("refused"),
    result("refused later", athlete_country=None),
    result(None),
    result("miler", event_distance_length="50mi"),
]


class WarehouseHarness:
    """Manage a landing zone and a warehouse directory. Each run reloads state from disk, as a new process would."""

    def __init__(self, store, folder):
        self.store = store
        self.landing = folder / "landing"
        self.lookup = folder / "countries.csv"
        write_landing_file(
            folder,
            self.lookup.name,
            "country_code,country_name",
            "SWE,Sweden",
            "NOR,Norway",
        )
        write_landing_file(self.landing, "first.csv", HEADER, *FIRST_DELIVERY)

    def open(self, **options):
        return Warehouse(
            Store(self.store.spark, self.store.root, self.store.prefix), **options
        )

    def run(self, **options):
        warehouse = self.open(**options)
        warehouse.run(str(self.landing), str(self.lookup))
        return warehouse

    def writes(self):
        return {name: self.open().table(name).last_number() for name in ALL_TABLES}


@pytest.fixture
def site(store, tmp_path):
    return WarehouseHarness(store, tmp_path)


@pytest.fixture
def crash(monkeypatch):
    def run_with_crash(job, table, after_write):
        """Run a job and inject a failure just before or just after the table's new directory is published."""
        original_move = files.move_into_place

        def failing_move(spark, source, target):
            if f"/{table}/" not in target or after_write:
                original_move(spark, source, target)
            if f"/{table}/" in target:
                raise OSError("planted crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planted crash"
        ):
            patch.setattr(files, "move_into_place", failing_move)
            job()

    return run_with_crash


def assert_equals_rebuild(warehouse, raw_filter="true", rules=CleaningRules()):
    layers = RebuiltLayers(warehouse.read("raw_results").where(raw_filter), rules=rules)
    countries_df = warehouse.read("dim_country")
    star = layers.star()
    expected = {
        "silver_results": layers.silver,
        "fct_results": star.fact,
        "dim_events": star.events,
        "dim_athlete": star.athletes,
        "mart_distance_races": marts.build_distance_races(star, countries_df),
        "mart_timed_races": marts.build_timed_races(star, countries_df),
        "mart_host_country_races": marts.build_host_country_races(star, countries_df),
        "mart_events_calendar": marts.build_events_calendar(
            star.events, calendar(warehouse.spark)
        ),
        "mart_gender_popularity": marts.gender_popularity(
            marts.star_join(star, countries_df)
        ),
        "mart_top_countries": marts.top_countries(marts.star_join(star, countries_df)),
    }
    for name, expected_df in expected.items():
        assert_same_table(
            warehouse.spark.table(warehouse.table(name).catalog_name),
            expected_df.drop("delivery"),
        )


def test_incremental_loads_match_full_rebuild_and_rerun_writes_nothing(site):
    site.run()
    write_landing_file(
        site.landing,
        "second.csv",
        f"{HEADER},Athlete bib",
        *(f"{csv_line(row)},7" for row in SECOND_DELIVERY),
    )
    warehouse = site.run()

    assert values(warehouse.read("silver_results"), "athlete_id", "athlete_bib") == [
        ("miler", "7"),
        ("moves", "7"),
        ("moves", None),
        ("stays", None),
        ("timed", None),
        (None, None),
    ]
    assert_equals_rebuild(warehouse)
    versions_before = site.writes()
    site.run()
    assert site.writes() == versions_before


def test_lookup_or_host_change_rewrites_only_dependent_tables(site):
    def run_and_get_written_tables(**options):
        versions_before = site.writes()
        site.run(**options)
        return {
            name
            for name, version in site.writes().items()
            if version != versions_before[name]
        }

    assert run_and_get_written_tables() == set(ALL_TABLES)
    write_landing_file(
        site.lookup.parent, site.lookup.name, "country_code,country_name", "SWE,Sverige"
    )
    assert run_and_get_written_tables() == {"raw_countries", "dim_country", *MARTS} - {
        "mart_events_calendar"
    }
    assert run_and_get_written_tables(host="NOR") == {"mart_host_country_races"}
    host_races_df = site.open().read("mart_host_country_races")
    assert values(host_races_df, "event_name", "country_name") == [
        ("Track Day", "Sverige")
    ]


def test_small_delivery_rewrites_only_affected_buckets_and_matches_rebuild(
    session_with, tmp_path, crash
):
    session = session_with(
        {BUCKETS_SETTING: DEFAULT_BUCKETS, BROADCAST_SETTING: 100_000}
    )
    harness = WarehouseHarness(Store.fresh(session), tmp_path)
    bulk_rows = (
        result(str(i * 7919), event_name=f"Loop {i % 500} (SWE)") for i in range(20_000)
    )
    write_landing_file(
        harness.landing,
        "crowd.csv",
        HEADER,
        *bulk_rows,
        result("stays", event_name="Loop 1 (SWE)"),
    )

    def get_mart_file_sizes(warehouse):
        paths = (
            Path(urlparse(path).path)
            for name in MARTS
            for path in warehouse.read(name).inputFiles()
        )
        return {path: path.stat().st_size for path in paths}

    sizes_before = get_mart_file_sizes(harness.run())
    session.conf.set(BUCKETS_SETTING, 5)
    new_event_rows = [
        result(f"new{i}", event_name="Bog Trot (SWE)") for i in range(200)
    ]
    seen_key_files = read_seen_keys(
        harness.open().store, make_raw_df(session, new_event_rows), "next"
    ).inputFiles()
    assert len({Path(path).parent.name for path in seen_key_files}) == 1
    write_landing_file(harness.landing, "new event.csv", HEADER, *new_event_rows)
    sizes_after = get_mart_file_sizes(harness.run())
    assert (
        0
        < sum(size for path, size in sizes_after.items() if path not in sizes_before)
        < sum(sizes_after.values()) / 10
    )

    no_longer_timed = result(
        "stays", event_name="Track Day (SWE)", athlete_year_of_birth="1999"
    )
    write_landing_file(
        harness.landing, "second.csv", HEADER, *SECOND_DELIVERY, no_longer_timed
    )
    assert_equals_rebuild(harness.run())

    write_landing_file(
        harness.landing,
        "third.csv",
        HEADER,
        result("0", year_of_event="2023", athlete_country="NOR"),
    )
    crash(harness.run, "mart_timed_races", after_write=False)
    write_landing_file(
        harness.landing,
        "fourth.csv",
        HEADER,
        result("7919", event_name="Loop 0 (USA)", athlete_gender="W"),
    )
    assert_equals_rebuild(harness.run())


def test_full_run_ingests_only_new_archive_files(spark, store, tmp_path):
    first_file = make_landing_lines("a.csv", HEADER, csv_line(result("1")))
    second_file = make_landing_lines(
        "b.csv", HEADER, csv_line(result("1")), csv_line(result("2"))
    )
    for lines, expected in (
        (first_file, (1, 1)),
        (first_file + second_file, (3, 2)),
        (first_file + second_file, (3, 2)),
    ):
        report_df = deliveries.warehouse_full_run(
            spark, write_data_folder(tmp_path, landing_lines=lines), store
        )
        counts = dict(values(report_df, "table_name", "row_count"))
        assert (counts["raw_results"], counts["fct_results"]) == expected


def test_results_are_loaded_exactly_once_across_crashes(site, crash):
    crash(site.run, "silver_results", after_write=False)
    site.run()
    write_landing_file(site.landing, "second.csv", HEADER, *SECOND_DELIVERY)
    crash(site.run, "raw_results", after_write=True)
    crash(site.run, "refused_keys", after_write=False)
    write_landing_file(
        site.landing,
        "third.csv",
        HEADER,
        result("refused later"),
        result("last", year_of_event="2023"),
    )
    crash(site.run, "fct_results", after_write=True)
    crash(site.run, "mart_timed_races", after_write=False)
    warehouse = site.run()

    assert (
        warehouse.read("raw_results").count()
        == len(FIRST_DELIVERY) + len(SECOND_DELIVERY) + 2
    )
    assert_equals_rebuild(warehouse)


def test_retracting_file_promotes_later_duplicates_despite_crashes(site, crash):
    site.run()
    write_landing_file(
        site.landing,
        "second.csv",
        HEADER,
        *SECOND_DELIVERY,
        result("stays", event_name="Alv (SWE)", year_of_event="2020"),
    )
    warehouse = site.run()
    crash(lambda: warehouse.retract("first.csv"), "silver_results", after_write=False)
    write_landing_file(
        site.landing / "again", "first.csv", HEADER, result("sent again")
    )
    crash(site.run, "dim_athlete", after_write=False)
    warehouse = site.run()

    expected_athletes = [
        ("miler", "SWE"),
        ("moves", "NOR"),
        ("refused", "SWE"),
        ("stays", "DEN"),
        (None, "SWE"),
    ]
    assert (
        values(warehouse.read("dim_athlete"), "athlete_id", "athlete_country_code")
        == expected_athletes
    )
    assert_equals_rebuild(warehouse, "source_file != 'first.csv'")
    versions_before = site.writes()
    warehouse.retract("first.csv")
    assert site.writes() == versions_before
    active_dirs = {
        Path(path).parent
        for name in ALL_TABLES
        for path in warehouse.read(name).inputFiles()
    }
    assert warehouse.superseded() and active_dirs.isdisjoint(
        map(Path, warehouse.superseded())
    )


def test_rule_change_applies_to_historical_data_and_later_runs(site):
    write_landing_file(
        site.landing, "alias.csv", HEADER, result("early", event_name="Alv ( sve )")
    )
    rules = CleaningRules(standard_hosts=True)
    site.run().change_rules(rules)
    write_landing_file(
        site.landing,
        "later.csv",
        HEADER,
        result("early", event_name="Alv (NOR)"),
        result("late", event_name="Bog (SVE)"),
    )
    warehouse = site.run()

    assert values(
        warehouse.read("mart_host_country_races").select("event_name").distinct()
    ) == [("Alv",), ("Bog",), ("Fen Loop",)]
    assert_equals_rebuild(warehouse, rules=rules)
    versions_before = site.writes()
    warehouse.change_rules(rules)
    assert site.writes() == versions_before
    with pytest.raises(ValueError, match="other rules"):
        site.open(rules=CleaningRules()).refresh()


def test_event_names_whose_keys_can_collide_share_a_bucket(session_with):
    session = session_with({BUCKETS_SETTING: 1000})
    for names in (
        ["Run_1", "Run_1_2021", "Run"],
        [None, "2021", " 2021.0", "", "_2021"],
    ):
        raw_df = make_raw_df(session, [result(event_name=name) for name in names])
        assert (
            raw_df.select(Store.fresh(session).bucketing.of_event()).distinct().count()
            == 1
        )


@pytest.fixture
def feed(tmp_path):
    """Set up a data directory with a multi-file race results source and return a function that adds a file to it."""
    write_data_folder(
        tmp_path, country_codes=[{"country_code": "SWE", "country_name": "Sweden"}] * 2
    )
    (tmp_path / "race_results.parquet").unlink()

    def write_delivery(name, rows):
        write_raw(tmp_path / "race_results.parquet" / f"{name}.parquet", rows)
        return str(tmp_path)

    return write_delivery


# Maps each stateful stream's sink table to (job, columns to check, expected rows after both deliveries).
STATEFUL_STREAM_CASES = {
    "distinct_results": (
        streams.stream_dedup,
        ["athlete_id", "source_file"],
        [("1", "day2.csv"), (None, "day1.csv")],
    ),
    "host_finishers": (
        streams.stream_host_finishers,
        ["host_name", "results"],
        [("Sweden", 2)],
    ),
    "load_quality": (
        streams.stream_load_quality,
        ["raw_rows", "backfill_rows"],
        [(2, 2), (3, 3)],
    ),
}


@pytest.mark.parametrize("table", STATEFUL_STREAM_CASES)
@pytest.mark.parametrize("after_write", [False, True])
def test_stateful_streams_process_exactly_once_across_restarts(
    spark, store, feed, crash, table, after_write
):
    job, columns, expected = STATEFUL_STREAM_CASES[table]
    job(spark, feed("first", [result("1", day=2)] * 2), store)
    data_dir = feed("second", [result("1"), result(None), result(None)])
    crash(lambda: job(spark, data_dir, store), table, after_write)
    assert values(job(spark, data_dir, store), *columns) == expected
