"""Test each job on a small dataset against hand-computed expected values. All race results are synthetic."""

import datetime
import hashlib
from decimal import Decimal

import pytest

from stridelake.plans import find_jobs
from tests.rows import (
    HEADER,
    make_landing_lines,
    format_duration,
    csv_line,
    write_landing_file,
    result,
    values,
    write_data_folder,
)

JOBS = find_jobs()
COUNTRIES = [
    {"country_code": code, "country_name": name}
    for code, name in (
        ("SWE", "Sweden"),
        ("NOR", "Norway"),
        ("DEN", "Denmark"),
        ("DEN", "Danmark"),
    )
]
JUNE_5 = datetime.date(2021, 6, 5)
FIXED_TIME_EVENT_FIELDS = {
    "event_name": "Track Day (NOR)",
    "event_distance_length": "24h",
    "athlete_performance": "99.5 km",
}


def key(*parts):
    return hashlib.sha256("_".join(parts).encode()).hexdigest()


FEN = key("Fen Loop", "2021")
TRACK = key("Track Day", "2021")


def make_timed_result(athlete_id, seconds, **overrides):
    return result(athlete_id, athlete_performance=format_duration(seconds), **overrides)


@pytest.fixture
def run(session_with, tmp_path_factory):
    spark = session_with({"spark.sql.shuffle.partitions": "2"})

    def run_job(name, rows=(), late_rows=(), lines=(), **job_params):
        tables = {
            "race_results": list(rows),
            "late_results": list(late_rows),
            "landing_lines": list(lines),
        }
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("data"), country_codes=COUNTRIES, **tables
        )
        return JOBS[name](spark, data_dir, **job_params)

    return run_job


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


class TestProfiles:
    def test_null_and_empty_string_count_as_distinct_values(self, run):
        rows = [result(athlete_club=club) for club in (None, None, "", "A", "a", "A")]
        report = values(run("raw_profile_report", rows))
        assert len(report) == 13 and {
            ("athlete_club", 7, 6, 2, 4),
            ("athlete_id", 13, 6, 0, 1),
        } < set(report)

    def test_age_profiles_keep_null_and_negative_ages(self, run):
        rows = [
            result(athlete_year_of_birth=year)
            for year in ("2001", "2001.0", "2031", "19??", None)
        ]
        assert collect_tuples(run("age_distribution", rows)) == [
            (None, 2),
            (-10, 1),
            (20, 2),
        ]
        assert values(run("age_summary", rows)) == [
            (3, 10.0, pytest.approx(300**0.5), -10, 20)
        ]
        assert values(run("age_summary", rows[:1])) == [(1, 20.0, None, 20, 20)]

    def test_counts_unit_types_and_lists_distinct_distance_labels(self, run):
        rows = [
            result(event_distance_length=label)
            for label in ("50km", "50KM", "50km", "360min", "6d", "9 laps", None)
        ]
        assert collect_tuples(run("unit_type_counts", rows)) == [
            ("Unknown", 2),
            ("d", 1),
            ("km", 3),
            ("mi", 1),
        ]
        assert collect_tuples(run("distance_domain", rows)) == [
            (None,),
            ("360min",),
            ("50KM",),
            ("50km",),
            ("6d",),
            ("9 laps",),
        ]

    def test_top_countries_breaks_ties_by_code_with_nulls_last(self, run):
        rows = [
            result(athlete_country=code) for code in (None, "z", "z", *"JIHGFEDCBA")
        ]
        assert collect_tuples(run("top_athlete_countries", rows)) == [
            ("z", 2),
            *((code, 1) for code in "ABCDEFGHI"),
        ]

    def test_distinct_performances_returns_first_100_non_null_values(self, run):
        rows = [
            result(athlete_performance=performance)
            for performance in (None, *(f"{n % 101:03d}" for n in range(202)))
        ]
        assert collect_tuples(run("distinct_performances", rows)) == [
            (f"{n:03d}",) for n in range(100)
        ]

    def test_performances_are_grouped_by_format_pattern(self, run):
        rows = [
            result(athlete_performance=performance)
            for performance in ("7:41:09 h", "10:00:00 h", "1d 02:03:04 h", None)
        ]
        assert values(
            run("performance_formats", [*rows, result(**FIXED_TIME_EVENT_FIELDS)])
        ) == [
            ("h", "9.9 km", 1, "99.5 km"),
            ("km", "9:9:9 h", 2, "10:00:00 h"),
            ("km", "9d 9:9:9 h", 1, "1d 02:03:04 h"),
            ("km", None, 1, None),
        ]

    def test_preview_sorts_by_load_time_and_keeps_duplicates(self, run):
        rows = [
            *(result(athlete_id, day=2) for athlete_id in "hgfedcba"),
            result(None),
            result("z"),
            result("z"),
        ]
        assert collect_tuples(run("table_preview", rows).select("athlete_id")) == [
            (n,) for n in ("z", "z", None, *"abcdefg")
        ]

    def test_drift_reports_new_values_and_increased_null_rate(self, run):
        baseline_rows = [
            result(athlete_gender=gender) for gender in ("M", "M", "W", None)
        ]
        late_rows = [
            result(athlete_gender=gender) for gender in ("M", "F", "F", None, None)
        ]
        assert ("athlete_gender", 0.25, 0.4, 1, 0.4) in values(
            run("delivery_drift", baseline_rows, late_rows)
        )

    def test_landing_files_are_profiled_using_inferred_types(self, run, tmp_path):
        write_landing_file(
            tmp_path,
            "a.csv",
            "Bib,Speed,Note,Big",
            "07,1.0,07,3000000000",
            "7,1,7",
            "10,4e0,x,",
            ",,,,surplus",
        )
        write_landing_file(tmp_path, "empty.csv", "Bib")
        assert values(run("landed_files_profile", folder=str(tmp_path))) == [
            (
                "a.csv",
                1,
                "bib",
                "int",
                4,
                1,
                3,
                None,
                None,
                7.0,
                10.0,
                8.0,
                pytest.approx(3**0.5),
            ),
            (
                "a.csv",
                2,
                "speed",
                "double",
                4,
                1,
                3,
                None,
                None,
                1.0,
                4.0,
                2.0,
                pytest.approx(3**0.5),
            ),
            ("a.csv", 3, "note", "string", 4, 1, 4, "07", "x", 7.0, 7.0, 7.0, 0.0),
            ("a.csv", 4, "big", "bigint", 4, 3, 2, None, None, 3e9, 3e9, 3e9, None),
            (
                "empty.csv",
                1,
                "bib",
                "string",
                0,
                0,
                0,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ]


class TestChecks:
    def test_duplicate_keys_appear_only_at_the_valid_stage(self, run):
        rows = [
            result(),
            result(day=2),
            result(athlete_performance="7:41:09"),
            result("2"),
            result(athlete_performance="DNF"),
        ]
        assert values(run("duplicate_result_keys", rows)) == [
            ("valid", key(FEN, "1", "7:41:09"), 3)
        ]

    def test_repeat_participants_breaks_ties_by_athlete_id_with_nulls_last(self, run):
        rows = [
            make_timed_result(athlete_id, seconds)
            for athlete_id in (None, *"abcdefghij")
            for seconds in (100, 200)
        ] + [make_timed_result("j", 300), make_timed_result("k", 1)]
        assert collect_tuples(run("repeat_participants", rows)) == [
            (FEN, "j", 3),
            *((FEN, athlete_id, 2) for athlete_id in "abcdefghi"),
        ]

    def test_silver_counts_event_that_dimension_assigns_to_another_host(self, run):
        rows = [
            result(),
            result("2", event_name="Border (SWE)"),
            result("3", event_name="Border (USA)"),
        ]
        expected = [
            ("dim_events", 1),
            ("mart_host_country_races", 1),
            ("silver_results", 2),
        ]
        assert values(run("reconcile_host_events", rows)) == expected

    def test_late_events_are_traced_even_if_cleaning_drops_them(self, run):
        late_rows = [
            result(),
            result(year_of_event="2022"),
            result(event_name="Lost (SWE)", athlete_country="XXX"),
        ]
        trace_df = run(
            "trace_late_events",
            [result(), result("2"), result(**FIXED_TIME_EVENT_FIELDS)],
            [*late_rows, result(event_name=None)],
        )
        assert values(trace_df) == [("Fen Loop", 2, 4, 3, 2), ("Lost", 1, 1, 0, 0)]

    def test_inconsistent_year_formats_produce_two_ids_for_one_edition(self, run):
        editions_df = run(
            "event_editions",
            [result(year_of_event=year) for year in ("2021", "2021.0", "2022")],
        )
        expected = [
            (2021, FEN, 1, 2),
            (2021, key("Fen Loop", "2021.0"), 1, 2),
            (2022, key("Fen Loop", "2022"), 1, 1),
        ]
        assert values(editions_df.drop("event_name")) == sorted(expected)

    def test_miles_are_converted_to_km_and_minutes_are_misparsed_as_miles(self, run):
        rows = [
            result(event_name=f"{label} (USA)", event_distance_length=label)
            for label in ("100mi", "360min", "mi", "5km")
        ]
        assert values(run("mile_conversion_audit", rows).drop("event_id")) == [
            ("100mi", Decimal("100.0"), Decimal("160.9")),
            ("360min", Decimal("360.0"), Decimal("579.4")),
            ("mi", None, None),
        ]

    def test_null_date_counts_as_event_key_conflict(self, run):
        rows = [
            result(),
            result("2", event_distance_length="100km"),
            result("3", event_dates=None),
            result(**FIXED_TIME_EVENT_FIELDS),
        ]
        assert values(run("event_key_conflicts", rows)) == [
            (FEN, "Fen Loop", 3, 1, 2, 1, 2)
        ]

    def test_null_attribute_does_not_count_as_athlete_conflict(self, run):
        overrides_by_athlete = {
            "case": {"athlete_gender": "m"},
            "gap": {"athlete_year_of_birth": None},
            None: {"athlete_gender": "W"},
        }
        rows = [
            row
            for athlete_id, overrides in overrides_by_athlete.items()
            for row in (
                make_timed_result(athlete_id, 100),
                make_timed_result(athlete_id, 200, **overrides),
            )
        ]
        assert values(run("athlete_attribute_conflicts", rows)) == [
            ("case", 2, 1, 2, 1)
        ]

    def test_declared_finisher_count_is_max_parseable_value(self, run):
        declared_counts = (
            ("50km", "9"),
            ("50km", "10"),
            ("50km", " 99"),
            ("60km", "0"),
            ("70km", "many"),
        )
        rows = [
            result(count, event_distance_length=label, event_number_of_finishers=count)
            for label, count in declared_counts
        ]
        counts_df = run("reconcile_finisher_counts", rows).drop(
            "event_id", "event_unit_type"
        )
        assert values(counts_df) == [
            (50, 3, 10, 7),
            (60, 1, 0, -1),
            (70, 1, None, None),
        ]

    def test_reports_country_codes_missing_or_duplicated_in_lookup(self, run):
        rows = [
            result(code, athlete_country=code) for code in ("SWE", "DAN", "DEN", " ")
        ] + [result(event_name="A (SVE)")]
        expected = [
            ("athlete", "", 1, 0),
            ("athlete", "DEN", 2, 2),
            ("host", "SVE", 1, 0),
        ]
        assert (
            values(run("unmatched_country_codes", [*rows, result(event_name=None)]))
            == expected
        )

    def test_speed_tolerance_is_inclusive(self, run):
        speeds = ("10", "10.05", "9.950", "10.051", "9.949", "10,0", " 10", None)
        rows = [
            make_timed_result(str(speed), 5 * 3600, athlete_average_speed=speed)
            for speed in speeds
        ]
        assert values(
            run("reported_speed_audit", [*rows, result(**FIXED_TIME_EVENT_FIELDS)])
        ) == [(FEN, 8, 1, 2, 3, 2)]

    def test_later_duplicates_are_compared_with_retained_record(self, run):
        rows = [
            result(day=day, athlete_country=code)
            for day, code in enumerate(("SWE", "NOR", "DEN", "NOR", "SWE"), start=1)
        ]
        rows += [
            result("same load"),
            result("same load", athlete_country="USA"),
            result("2", **FIXED_TIME_EVENT_FIELDS),
        ]
        corrections_df = run(
            "ignored_corrections",
            rows,
            [
                result(
                    "2", **FIXED_TIME_EVENT_FIELDS | {"athlete_performance": "99.5 mi"}
                )
            ],
        )
        assert values(corrections_df.drop("event_id")) == [
            ("1", "7:41:09", "athlete_country", "SWE", "DEN", "day3.csv"),
            ("1", "7:41:09", "athlete_country", "SWE", "NOR", "day4.csv"),
            ("2", "99.5", "athlete_performance", "99.5 km", "99.5 mi", "day1.csv"),
        ]


class TestDashboard:
    FIELD = (
        result("1", athlete_year_of_birth="1981"),
        make_timed_result("1", 100, athlete_year_of_birth="1981"),
        result(
            "2", athlete_year_of_birth="1922", athlete_gender="W", athlete_country="DEN"
        ),
        result(
            "3",
            athlete_year_of_birth="1921",
            athlete_gender="X",
            event_name="Alv (SWE)",
            event_distance_length="9mi",
        ),
        result(None),
        result(None, year_of_event="2023"),
        result("4", **FIXED_TIME_EVENT_FIELDS),
    )

    def test_counts_distinct_event_names_for_latest_ten_years(self, run):
        rows = [
            result(year_of_event=year)
            for year in ("2021.0", *map(str, range(2001, 2022, 2)))
        ]
        counts_df = run(
            "host_events_per_year",
            [*rows, result(event_name="(SWE)"), result(**FIXED_TIME_EVENT_FIELDS)],
        )
        assert collect_tuples(counts_df) == [
            (2021, 2),
            *((year, 1) for year in range(2019, 2002, -2)),
        ]

    def test_new_events_ignores_earlier_editions_hosted_abroad_or_filtered_out(
        self, run
    ):
        earlier_rows = [
            result(),
            result(event_name="Moved (NOR)"),
            result(event_name="Dropped (SWE)", athlete_country="XXX"),
        ]
        recent_rows = [
            result(event_name=f"{name} (SWE)", year_of_event="2024")
            for name in ("Fen Loop", "fen loop", "Moved", "Dropped")
        ]
        assert collect_tuples(run("new_events_since", earlier_rows + recent_rows)) == [
            ("Dropped",),
            ("Moved",),
            ("fen loop",),
        ]

    def test_shares_exclude_nulls_and_count_duplicate_country_once(self, run):
        expected = [
            (2021, 2, 5, 3, 0.25, 0.25, (40 + 40 + 99 + 100) / 4),
            (2023, 1, 1, 0, None, None, None),
        ]
        assert values(run("host_yearly_overview", self.FIELD)) == expected

    def test_top_events_breaks_ties_by_name(self, run):
        top_events_df = run(
            "host_top_events",
            [
                *self.FIELD,
                *(result(event_name=f"{name} (SWE)") for name in "JIHGFEDCB"),
            ],
        )
        expected_ties = [
            (rank, name, 1, 1, 1, 2021, 2021)
            for rank, name in enumerate(["Alv", *"BCDEFGHI"], start=2)
        ]
        assert values(top_events_df) == [
            (1, "Fen Loop", 5, 2, 2, 2021, 2023),
            *expected_ties,
        ]

    def test_ages_are_bucketed_by_decade_up_to_99_with_subtotals(self, run):
        assert values(run("host_age_gender_mix", self.FIELD)) == [
            ("all", "40-49", 2, 0, 0, 2),
            ("all", "90-99", 0, 1, 0, 1),
            ("all", "all", 2, 1, 3, 6),
            ("all", "unknown", 0, 0, 3, 3),
            ("km", "40-49", 2, 0, 0, 2),
            ("km", "90-99", 0, 1, 0, 1),
            ("km", "all", 2, 1, 2, 5),
            ("km", "unknown", 0, 0, 2, 2),
            ("mi", "all", 0, 0, 1, 1),
            ("mi", "unknown", 0, 0, 1, 1),
        ]

    def test_travel_flow_shares_are_computed_per_host_country(self, run):
        expected = [
            ("NOR", "SWE", 1, 1, 1.0),
            ("SWE", "DEN", 1, 1, 1 / 6),
            ("SWE", "SWE", 5, 2, 5 / 6),
        ]
        assert values(run("country_travel_flows", self.FIELD)) == expected

    def test_dates_outside_calendar_are_excluded_from_seasonality_but_kept_in_race_days(
        self, run
    ):
        dates = ("05.06.2021", "12.06.2021", "03.01.2021", "05.06.2091", None)
        rows = [
            result(athlete_id, event_name=f"{day} (SWE)", event_dates=day)
            for day in dates
            for athlete_id in "12"
        ]
        assert values(run("calendar_seasonality", rows)) == [
            ("SWE", 1, "Sunday", 1, 1 / 3),
            ("SWE", 6, "Saturday", 2, 2 / 3),
        ]
        race_days = values(run("race_days", [*rows, result()]))
        assert [day[-2:] for day in race_days] == [(1, 2), (2, 3), (1, 2), (1, 2)]
        assert race_days[-1][:-2] == (
            datetime.date(2091, 6, 5),
            2091,
            6,
            5,
            2,
            2,
            "Tuesday",
            "June",
            20910605,
        )


class TestRaces:
    def test_ties_share_a_rank_and_miles_are_compared_as_kilometres(self, run):
        finishers = (
            ("a", 100, "M"),
            ("b", 100, "W"),
            ("c", 200, "M"),
            ("d", 300, None),
        )
        rows = [
            make_timed_result(athlete_id, seconds, athlete_gender=gender)
            for athlete_id, seconds, gender in finishers
        ]
        rows += [
            make_timed_result("e", 900, event_distance_length="9km"),
            result("f", **FIXED_TIME_EVENT_FIELDS),
        ]
        rows += [
            result("g", **FIXED_TIME_EVENT_FIELDS | {"athlete_performance": "70 mi"})
        ]
        assert values(
            run("race_rankings", rows),
            "athlete_id",
            "overall_place",
            "gender_place",
            "field_size",
        ) == [
            ("a", 1, 1, 4),
            ("b", 1, 1, 4),
            ("c", 3, 2, 4),
            ("d", 4, None, 4),
            ("e", 1, 1, 1),
            ("f", 2, 2, 2),
            ("g", 1, 1, 2),
        ]

    def test_outlier_requires_ten_finish_times_and_more_than_five_deviations(self, run):
        typical_times = [990] * 4 + [1010] * 4
        times_by_distance = {
            "1km": [949, *typical_times, 1050],
            "2km": [950, *typical_times, 1051],
            "3km": [*typical_times, 9000],
            "4km": [1000] * 9 + [9000],
        }
        rows = [
            make_timed_result(f"{label}{i}", seconds, event_distance_length=label)
            for label, times in times_by_distance.items()
            for i, seconds in enumerate(times)
        ]
        outliers_df = run("performance_outliers", rows).drop(
            "event_id", "athlete_performance"
        )
        assert values(outliers_df) == [
            ("1km0", 949, 1000.0, 10.0, "fast"),
            ("2km9", 1051, 1000.0, 10.0, "slow"),
        ]

    def test_tying_a_course_record_does_not_set_a_new_record(self, run):
        finish_times = (
            (2018, None, 500),
            (2018, "b", 500),
            (2019, "c", 500),
            (2020, "d", 600),
            (2021, "e", 550),
            (2023, "f", 499),
        )
        rows = [
            make_timed_result(athlete_id, seconds, year_of_event=str(year))
            for year, athlete_id, seconds in finish_times
        ] + [make_timed_result("w", 700, athlete_gender="W")]
        records_df = run("course_records", rows).drop("event_name", "event_distance_km")
        assert values(records_df) == [
            ("M", 2018, 500, "b", None),
            ("M", 2023, 499, "f", 500),
            ("W", 2021, 700, "w", None),
        ]

    def test_year_gap_ends_streak_and_fixed_time_races_add_no_distance(self, run):
        rows = [
            result(year_of_event=str(year)) for year in (2015, 2016, 2019, 2020)
        ] + [make_timed_result("1", 9, year_of_event="2020")]
        rows += [
            result(**FIXED_TIME_EVENT_FIELDS),
            result("2", **FIXED_TIME_EVENT_FIELDS | {"event_name": "No host"}),
            result(None),
        ]
        assert values(run("athlete_careers", rows)) == [
            ("1", 6, 5, 2015, 2021, 3, 250, 2),
            ("2", 1, 1, 2021, 2021, 1, 0, 0),
        ]

    def test_retention_uses_next_edition_regardless_of_year_gap(self, run):
        athletes_by_year = {"2010": "abcd", "2015": "abe", "2016": "ac"}
        rows = [
            result(athlete_id, year_of_event=year)
            for year, athlete_ids in athletes_by_year.items()
            for athlete_id in athlete_ids
        ]
        rows += [
            make_timed_result("a", 9, year_of_event="2010"),
            result(None, year_of_event="2012"),
        ]
        expected = [
            (2010, 4, 4, 2015, 2, 0.5),
            (2015, 3, 1, 2016, 1, 1 / 3),
            (2016, 2, 0, None, None, None),
        ]
        assert values(run("event_retention", rows).drop("event_name")) == expected

    def test_single_candidate_confidence_decreases_with_year_gap(self, run):
        year_by_club = {"near": "2017", "five": "2016", "far": "1990"}
        identified_rows = [
            result(club, athlete_club=club, year_of_event=year)
            for club, year in year_by_club.items()
        ]
        unidentified_rows = [
            make_timed_result(None, seconds, athlete_club=club)
            for seconds, club in enumerate(year_by_club, start=100)
        ]
        links_df = run("link_unidentified_results", identified_rows + unidentified_rows)
        assert values(links_df, "best_candidate", "link_status", "confidence") == [
            ("far", "uncertain", pytest.approx(0, abs=1e-6)),
            ("five", "linked", 0.5 / (0.5 + 1 / 4)),
            ("near", "linked", 1 / (1 + 1 / 4)),
        ]


class TestWarehouse:
    STAR = (
        result("1"),
        result("2", athlete_country="DEN", athlete_year_of_birth=None),
        result(None),
        result("1", **FIXED_TIME_EVENT_FIELDS),
    )

    def test_lineage_reports_row_counts_per_file_and_stage(self, run):
        rows = [
            result(),
            result(),
            result("2", athlete_country="XXX"),
            result("3", athlete_performance="DNF"),
            result(day=2),
        ]
        expected = [
            ("day1.csv", datetime.date(2024, 1, 1), 4, 3, 2, 1),
            ("day2.csv", datetime.date(2024, 1, 2), 1, 1, 0, 0),
        ]
        assert values(run("ingest_lineage", rows)) == expected

    def test_result_marts_fan_out_on_duplicate_country_code_and_keep_null_athlete_id(
        self, run
    ):
        shared_values = ("7:41:09", "Fen Loop", "km", JUNE_5, JUNE_5, 2021, "10")
        assert set(values(run("mart_distance_races", self.STAR))) == {
            (
                key(FEN, "1", "7:41:09"),
                *shared_values,
                "1",
                "M",
                "SWE",
                "Sweden",
                "M40",
                1978,
            ),
            (
                key(FEN, "2", "7:41:09"),
                *shared_values,
                "2",
                "M",
                "DEN",
                "Danmark",
                "M40",
                None,
            ),
            (
                key(FEN, "2", "7:41:09"),
                *shared_values,
                "2",
                "M",
                "DEN",
                "Denmark",
                "M40",
                None,
            ),
            (key(FEN, "7:41:09"), *shared_values, None, None, None, None, None, None),
        }
        expected_timed_row = (
            key(TRACK, "1", "99.5"),
            "99.5",
            "Track Day",
            2021,
            "10",
            JUNE_5,
            JUNE_5,
            1978,
            "M",
            "SWE",
            "M40",
            "Sweden",
        )
        assert values(run("mart_timed_races", self.STAR)) == [expected_timed_row]

    def test_calendar_mart_keeps_events_outside_calendar_range(self, run):
        rows = [
            result(),
            result(year_of_event="2021.0"),
            result(**FIXED_TIME_EVENT_FIELDS, event_dates="05.06.2091"),
        ]
        out_of_range_date = JUNE_5.replace(2091)
        assert values(run("mart_events_calendar", rows)) == [
            ("Fen Loop", "SWE", JUNE_5, JUNE_5, 2021, 2, 6, "June", "Saturday"),
            (
                "Track Day",
                "NOR",
                out_of_range_date,
                out_of_range_date,
                None,
                None,
                None,
                None,
                None,
            ),
        ]

    def test_finishers_with_null_birth_year_are_counted_but_excluded_from_average_age(
        self, run
    ):
        rows = [
            *self.STAR,
            result("1", year_of_event="2022"),
            result("3", athlete_year_of_birth=None),
        ]
        assert values(run("mart_gender_popularity", rows)) == [
            ("h", "Track Day", "M", "SWE", "Sweden", 1, 43.0),
            ("km", "Fen Loop", "M", "DEN", "Danmark", 1, None),
            ("km", "Fen Loop", "M", "DEN", "Denmark", 1, None),
            ("km", "Fen Loop", "M", "SWE", "Sweden", 3, 43.5),
        ]

    def test_country_total_drops_to_zero_when_its_only_athlete_changes_country(
        self, run
    ):
        refreshed_df = run(
            "mart_top_countries_refresh",
            self.STAR,
            [result("1", year_of_event="2022", athlete_country="NOR")],
        )
        assert values(refreshed_df) == [
            ("NOR", "h", "Track Day", "Norway", 0, 1),
            ("NOR", "km", "Fen Loop", "Norway", 0, 2),
            ("SWE", "h", "Track Day", "Sweden", 1, 0),
            ("SWE", "km", "Fen Loop", "Sweden", 1, 0),
        ]

    def test_athlete_upsert_updates_only_for_later_event_year(self, run):
        year_by_athlete = {
            "again": "2021",
            "earlier": "2020",
            "later": "2022",
            None: "2020",
        }
        late_rows = [
            result(athlete_id, year_of_event=year, athlete_country="NOR")
            for athlete_id, year in {**year_by_athlete, "new": "2021"}.items()
        ]
        assert values(
            run("dim_athlete_upsert", map(result, year_by_athlete), late_rows),
            "athlete_id",
            "athlete_country_code",
            "change_type",
        ) == [
            ("again", "SWE", "unchanged"),
            ("earlier", "SWE", "unchanged"),
            ("later", "NOR", "updated"),
            ("new", "NOR", "inserted"),
            (None, "SWE", "unchanged"),
        ]

    def test_event_upsert_updates_only_for_new_result_with_greater_values(self, run):
        cases = (
            ("again", "1", "99km"),
            ("longer", "2", "99km"),
            ("shorter", "2", "5km"),
            ("new", "1", "5km"),
        )
        late_rows = [
            result(athlete_id, event_name=f"{name} (SWE)", event_distance_length=label)
            for name, athlete_id, label in cases
        ]
        events_df = run(
            "dim_events_upsert",
            [result(event_name=row["event_name"]) for row in late_rows[:3]],
            late_rows,
        )
        expected = [
            ("again", 50, "unchanged"),
            ("longer", 99, "updated"),
            ("new", 5, "inserted"),
            ("shorter", 50, "unchanged"),
        ]
        assert (
            values(events_df, "event_name", "event_distance_km", "change_type")
            == expected
        )

    def test_audit_attributes_mismatches_to_skipped_step(self, run):
        late_rows = [
            result("2"),
            result(
                "1", event_name="Alv (SWE)", year_of_event="2022", athlete_country="NOR"
            ),
        ]
        late_rows += [result("3", event_number_of_finishers="99")]
        assert values(run("stored_warehouse_audit", [result("1")], late_rows)) == [
            ("dim_athlete", 1, 3, 3, 1),
            ("dim_events", 2, 2, 0, 0),
            ("fct_results", 1, 4, 3, 0),
            ("mart_distance_races", 1, 1, 1, 1),
            ("mart_events_calendar", 1, 1, 0, 0),
            ("mart_gender_popularity", 1, 1, 0, 0),
            ("mart_host_country_races", 1, 1, 1, 1),
            ("mart_timed_races", 0, 0, 0, 0),
            ("mart_top_countries", 1, 1, 0, 0),
            ("silver_results", 4, 4, 0, 0),
        ]

    @pytest.mark.parametrize(
        "job", ["bronze_results_ingest", "csv_schema_evolution", "csv_rescue_malformed"]
    )
    def test_long_file_name_is_preserved(self, run, job):
        file_name = "å" * 123 + ".csv"
        output_df = run(
            job,
            lines=make_landing_lines(
                file_name, HEADER, csv_line(result()) + ",surplus"
            ),
        )
        assert file_name in tuple(output_df.first())
