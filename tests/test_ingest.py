"""Tests for ingesting landing CSV files into the bronze layer. All malformed lines are synthetic."""

import gzip
import os

import pytest

from stridelake.operators import csv_lines
from stridelake.sources.landing import read_csv, read_lines, with_file_name, write_csv
from stridelake.sources.store import Store
from stridelake.streaming.bronze import ingest_csv
from stridelake.warehouse.restore import restore_landing_folder
from tests.compare import assert_same_table, get_physical_plan
from tests.rows import HEADER, write_landing_file, result, values


def bronze(store):
    return store.appended("raw_results").read()


def test_ingests_each_file_exactly_once_regardless_of_age(store, tmp_path):
    write_landing_file(tmp_path, "a b+c%.csv", HEADER, result("1"))
    ingest_csv(store, str(tmp_path))
    write_landing_file(tmp_path / "archive", "old.csv", HEADER, result("2"))
    os.utime(tmp_path / "archive" / "old.csv", (10**9, 10**9))
    for _ in range(2):
        ingest_csv(store, str(tmp_path))

    ingested_rows = values(bronze(store), "athlete_id", "source_file", "delivery")
    assert ingested_rows == [("1", "a b+c%.csv", 1), ("2", "old.csv", 2)]
    assert (
        bronze(store)
        .where("ingestion_timestamp IS NULL OR source_path NOT LIKE 'file:%'")
        .isEmpty()
    )


def test_maps_columns_by_name_and_evolves_schema(spark, store, tmp_path):
    write_landing_file(tmp_path, "1.csv", "Athlete ID,Athlete country", "1,SWE")
    ingest_csv(store, str(tmp_path))
    write_landing_file(
        tmp_path,
        "2.csv",
        "\N{BYTE ORDER MARK}ATHLETE COUNTRY,Check-point,Checkpoint,Athlete ID\r",
        "NOR,a,b,2\r",
    )
    ingest_csv(store, str(tmp_path))

    catalog_df = spark.table(store.appended("raw_results").catalog_name)
    for df in (bronze(store), catalog_df):
        assert values(df, "athlete_id", "athlete_country", "checkpoint") == [
            ("1", "SWE", None),
            ("2", "NOR", "a"),
        ]


def test_malformed_lines_are_preserved_in_rescued_column(store, tmp_path):
    write_landing_file(
        tmp_path,
        "a.csv",
        " ",
        "Athlete ID,Athlete club",
        '1," A, ""B"""',
        "",
        "2,A,B",
        "3",
        "4,",
    )
    ingest_csv(store, str(tmp_path))

    ingested_rows = values(bronze(store), "athlete_id", "athlete_club", "rescued_line")
    assert ingested_rows == [
        ("1", ' A, "B"', None),
        ("2", "A", "2,A,B"),
        ("3", None, "3"),
        ("4", None, None),
    ]
    assert values(csv_lines.find_malformed_lines(bronze(store))) == [
        ("a.csv", "2,A,B", 2, 3),
        ("a.csv", "3", 2, 1),
    ]


def test_header_applies_to_all_partitions_of_large_file(session_with, tmp_path):
    store = Store.fresh(session_with({"spark.sql.files.maxPartitionBytes": "2000"}))
    write_landing_file(
        tmp_path, "large.csv", HEADER, *(result(f"{i:03d}") for i in range(200))
    )
    ingest_csv(store, str(tmp_path))

    assert values(bronze(store), "athlete_id") == [(f"{i:03d}",) for i in range(200)]
    assert len(bronze(store).inputFiles()) > 5


def test_ingests_backlog_of_compressed_files_in_batches(store, tmp_path):
    for i in range(2):
        (tmp_path / f"{i}.csv.gz").write_bytes(
            gzip.compress(f"Athlete ID\n{i}\n".encode())
        )
    ingest_csv(store, str(tmp_path), max_files_per_batch=1)

    assert values(bronze(store), "athlete_id") == [("0",), ("1",)]
    assert values(bronze(store), "delivery") == [(1,), (2,)]


def test_very_wide_file_does_not_block_current_or_next_batch(store, tmp_path):
    write_landing_file(
        tmp_path,
        "wide.csv",
        ",".join(f"Lap {i}" for i in range(5_001)),
        "," * 5_000 + "last",
    )
    write_landing_file(tmp_path, "beside.csv", HEADER, result("1"))
    ingest_csv(store, str(tmp_path))
    write_landing_file(tmp_path, "next.csv", HEADER, result("2"))
    ingest_csv(store, str(tmp_path))
    assert values(bronze(store), "athlete_id", "lap_5000") == [
        ("1", None),
        ("2", None),
        (None, "last"),
    ]


def test_headerless_file_uses_first_line_as_header(store, tmp_path):
    write_landing_file(tmp_path, "headless.csv", result("1"), result("2"))
    ingest_csv(store, str(tmp_path))
    assert values(bronze(store), "athlete_id", "fen_loop_swe") == [
        (None, "Fen Loop (SWE)")
    ]


def test_logs_hidden_files_skipped_by_spark(store, tmp_path, caplog):
    for folder, name in (
        ("", "a.csv"),
        ("", "_SUCCESS"),
        ("", "_draft.csv"),
        ("2021/june", ".partial.csv"),
        ("_old", "b.csv"),
    ):
        write_landing_file(tmp_path / folder, name, HEADER, result(name))
    ingest_csv(store, str(tmp_path))
    assert values(bronze(store), "athlete_id") == [("a.csv",)]
    skipped_paths = [
        record.args[0] for record in caplog.records if record.msg.startswith("Skipped")
    ]
    assert skipped_paths == [
        f"file:{tmp_path}/{name}"
        for name in ("2021/june/.partial.csv", "_draft.csv", "_old")
    ]


def test_find_headers_plan_has_no_sort(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", HEADER, result())
    headers_df = csv_lines.find_headers(read_lines(spark, str(tmp_path)))
    assert "Sort" not in get_physical_plan(with_file_name(headers_df, str(tmp_path)))


def test_read_csv_splits_large_file_into_partitions(session_with, tmp_path):
    write_landing_file(
        tmp_path, "large.csv", HEADER, *(result(str(i)) for i in range(200))
    )
    df = read_csv(
        session_with({"spark.sql.files.maxPartitionBytes": "2000"}),
        str(tmp_path),
        infer_types=True,
    )
    assert df.rdd.getNumPartitions() > 5
    assert values(df, "Athlete ID") == [(i,) for i in range(200)]


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, store, tmp_path):
    store.appended("raw_results").append(spark.range(1), "landing.0")
    write_landing_file(tmp_path, "new.csv", HEADER, result())
    with pytest.raises(FileNotFoundError, match="progress"):
        ingest_csv(store, str(tmp_path))


def test_infers_narrowest_column_type(spark):
    expected = {
        "-2147483648": "int",
        "+000000000007": "int",
        "2147483648": "bigint",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "9" * 50: "double",
        "1.e-5": "double",
        ".5": "string",
        " 1": "string",
        "": "string",
    }
    lines = [("a.csv", line_no, ",".join(expected)) for line_no in (1, 2)]
    archive_df = spark.createDataFrame(lines, ["source_path", "line_no", "line_text"])
    types_df = csv_lines.infer_types(archive_df, csv_lines.find_headers(archive_df))
    assert values(types_df, "column_no", "inferred_type") == list(
        enumerate(expected.values(), start=1)
    )


def test_archived_file_restored_in_parts_is_fully_ingested(spark, store, tmp_path):
    texts = ["", " ", "", "", "Athlete ID", *"0123456789"]
    lines = [("a.csv", line_no, text) for line_no, text in enumerate(texts, start=1)]
    archive_df = spark.createDataFrame(
        lines[::-1], ["source_path", "line_no", "line_text"]
    )
    restore_landing_folder(archive_df, str(tmp_path), lines_per_part=3)
    ingest_csv(store, str(tmp_path))

    assert values(bronze(store), "source_file", "athlete_id") == [
        ("a.csv", digit) for digit in "0123456789"
    ]


def test_lookup_table_round_trips_through_csv(spark, tmp_path):
    rows = [
        (" SWE ", 'a, "b"'),
        ("", None),
        (None, None),
        ("#", "two\nlines"),
        ("\\", '""'),
        ("swe", "null"),
    ]
    lookup_df = spark.createDataFrame(rows * 2, ["country_code", "country_name"])
    write_csv(lookup_df, str(tmp_path / "lookup"))
    assert_same_table(
        read_csv(spark, str(tmp_path / "lookup"), multi_line=True), lookup_df
    )


def test_read_csv_infers_column_types(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", "year,speed,name", "2021,8.4,Fen")
    assert [
        dtype for _, dtype in read_csv(spark, str(tmp_path), infer_types=True).dtypes
    ] == ["int", "double", "string"]
