"""Tests for the CLI, run in the test suite's Spark session."""

import pytest

from stridelake.cli import main
from stridelake.sources.inputs import country_codes
from stridelake.sources.store import Store
from tests.rows import HEADER, write_landing_file, result


def test_validate_detects_corrupt_dimension_and_refresh_repairs_it(
    spark, tmp_path, capsys
):
    write_landing_file(tmp_path / "landing", "a.csv", HEADER, result())
    write_landing_file(
        tmp_path, "countries.csv", "country_code,country_name", "SWE,Sweden"
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse", "--prefix", "cli_"]
    input_args = [
        "--landing",
        f"{tmp_path}/landing",
        "--countries",
        f"{tmp_path}/countries.csv",
    ]

    assert main(["refresh", *warehouse_args, *input_args]) == 0
    assert spark.table("cli_gold.mart_top_countries").first().country_name == "Sweden"
    assert main(["validate", *warehouse_args]) == 0

    events_table = Store(spark, f"{tmp_path}/warehouse", "cli_").bucketed("dim_events")
    events_table.replace(events_table.read().union(events_table.read()))
    assert main(["validate", *warehouse_args]) == 1
    assert "duplicate_keys in dim_events.event_id" in capsys.readouterr().err
    assert main(["superseded", *warehouse_args]) == 0
    assert capsys.readouterr().out.splitlines() == events_table.superseded()
    assert main(["audit", *warehouse_args]) == 1

    assert main(["refresh", *warehouse_args, *input_args]) == 0
    assert main(["validate", *warehouse_args]) == 0

    assert main(["change-rules", *warehouse_args, "--earliest-year", "2000"]) == 0
    capsys.readouterr()
    assert main(["show", "dim_events", *warehouse_args]) == 0
    assert main(["run", "host_top_events", "--store", f"{tmp_path}/warehouse"]) == 0
    assert capsys.readouterr().out.count("Fen Loop") == 2
    with pytest.raises(SystemExit, match="No loaded row"):
        main(["retract", "b.csv", *warehouse_args])
    assert main(["retract", "a.csv", *warehouse_args]) == 0
    assert spark.table("cli_gold.mart_top_countries").isEmpty()


def test_run_accepts_parameters_and_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "top_athlete_countries",
            "--data",
            sample_dir,
            "--set",
            "how_many=3",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_run_persists_tables_to_store(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "dim_country",
            "--data",
            sample_dir,
            "--store",
            str(tmp_path),
            "--prefix",
            "kept_",
        ]
    )
    assert (
        spark.table("kept_gold.dim_country").count()
        == country_codes(spark, sample_dir).count()
    )


@pytest.mark.parametrize("setting", ["colour=red", "how_many=few"])
def test_invalid_parameter_exits_with_usage_message(sample_dir, setting):
    with pytest.raises(SystemExit, match="takes"):
        main(["run", "top_athlete_countries", "--data", sample_dir, "--set", setting])


def test_jobs_are_listed_with_their_parameters(capsys):
    main(["jobs"])
    assert "new_events_since host=SWE year=2024" in capsys.readouterr().out
