"""Test stored tables and the shared working directory."""

import pytest
from pyspark.errors import PySparkException

from stridelake.session import run_concurrently
from stridelake.sources.store import SHARED_PROPERTIES, TABLES, Store
from stridelake.sources.workspace import SHARED_FOLDER_SETTING, materialize
from tests.rows import values


def test_append_is_idempotent_per_label(spark, store):
    table = store.appended("raw_results")
    for label in ("first", "first", "second-try"):
        table.append(spark.range(1), label)
    assert [load.label for load in table.loads()] == ["first", "second-try"]
    assert spark.table(table.catalog_name).count() == 2
    assert table.read_after(1).count() == 1


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, store):
    table = store.snapshot("dim_country")
    previous_df = table.replace(spark.range(2))
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert values(spark.table(table.catalog_name)) == [(10,), (11,)]
    assert values(previous_df) == [(0,), (1,)]
    assert table.superseded() == [table.loads()[0].path]


def test_replace_updates_catalog_schema(spark, store):
    table = store.snapshot("dim_country")
    table.replace(spark.sql("SELECT 1 AS code, 'x' AS note"))
    table.replace(spark.sql("SELECT 'SWE' AS code"))
    assert values(spark.table(table.catalog_name)) == [("SWE",)]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.snapshot("dim_country")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="planted"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('planted')) AS id")
        )
    assert values(table.read()) == values(spark.table(table.catalog_name)) == [(0,)]


def test_append_only_table_cannot_be_replaced(spark, store):
    store.appended("silver_results").append(spark.range(1), "first")
    with pytest.raises(ValueError, match="SnapshotTable"):
        store.snapshot("silver_results").replace(spark.range(1))


def test_table_is_registered_with_comment_and_shared_properties(spark, tmp_path):
    table = Store(spark, str(tmp_path / "o'clock table"), prefix="described_").snapshot(
        "dim_date"
    )
    table.replace(spark.range(1))
    assert table.catalog_name == "described_gold.dim_date"
    assert spark.table(table.catalog_name).count() == 1
    assert (
        spark.catalog.getTable(table.catalog_name).description
        == TABLES["dim_date"].comment
    )
    assert (
        SHARED_PROPERTIES.items()
        <= dict(spark.sql(f"SHOW TBLPROPERTIES {table.catalog_name}").collect()).items()
    )


def test_unrelated_table_with_same_name_is_not_overwritten(spark, store):
    table = store.snapshot("dim_country")
    spark.sql(f"CREATE NAMESPACE {store.prefix}gold")
    spark.range(3).write.saveAsTable(table.catalog_name)
    with pytest.raises(ValueError, match="another namespace prefix"):
        table.replace(spark.sql("SELECT 'SWE' AS code"))
    assert spark.table(table.catalog_name).count() == 3


def test_read_before_first_write_raises_with_table_name(store):
    with pytest.raises(FileNotFoundError, match="dim_events"):
        store.snapshot("dim_events").read()


def test_prefix_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Store(spark, str(tmp_path), prefix="a b")


def test_materialize_writes_to_shared_directory(spark):
    written_files = materialize(spark.range(10)).inputFiles()
    assert written_files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in written_files
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
