"""Warehouse table definitions and the storage locations of tables and stream checkpoints."""

import re
import uuid
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

from stridelake.schema import CHANGED_IN, DELIVERY_COLUMN, EVENT_BUCKETS
from stridelake.sources import files
from stridelake.sources.buckets import BucketedTable, Bucketing
from stridelake.sources.catalog import CatalogEntry
from stridelake.sources.tables import AppendTable, SnapshotTable, StoredTable
from stridelake.sources.workspace import create_work_folder


class TableInfo(NamedTuple):
    """A table's layer, its catalog comment, and the internal columns used only for loading."""

    layer: str
    comment: str
    working_columns: tuple[str, ...] = ()


TABLES = {
    "raw_results": TableInfo(
        "bronze", "Result lines as they were delivered, all text, with lineage"
    ),
    "landed_files": TableInfo("bronze", "The column names of every loaded result file"),
    "raw_countries": TableInfo("bronze", "The country lookup as it was delivered"),
    "load_quality": TableInfo(
        "bronze", "Arrived, invalid and backfilled rows per load day"
    ),
    "silver_results": TableInfo(
        "silver", "Valid results, parsed and stored once each", (DELIVERY_COLUMN,)
    ),
    "refused_keys": TableInfo(
        "silver", "Keys of valid results that came with a refused year or country"
    ),
    "corrections": TableInfo(
        "silver", "The files taken back and the changes of cleaning rules, in order"
    ),
    "rejected_results": TableInfo(
        "silver", "Raw rows that cleaning dropped, with the reason"
    ),
    "distinct_results": TableInfo(
        "silver", "Every valid result key, with the file that first brought it"
    ),
    "fct_results": TableInfo(
        "gold", "One row per result, with its keys and measures", (DELIVERY_COLUMN,)
    ),
    "dim_events": TableInfo("gold", "One row per event name and year"),
    "dim_athlete": TableInfo(
        "gold",
        "One row per athlete, as of their latest season",
        ("latest_year_of_event", EVENT_BUCKETS, CHANGED_IN),
    ),
    "dim_races": TableInfo("gold", "One row per event, unit and length"),
    "dim_athlete_history": TableInfo(
        "gold", "One row per athlete and span of years with the same attributes"
    ),
    "dim_country": TableInfo("gold", "Country codes and names"),
    "dim_date": TableInfo("gold", "One row per calendar day"),
    "mart_distance_races": TableInfo("gold", "Results of races over a fixed distance"),
    "mart_timed_races": TableInfo(
        "gold", "Results of races over a fixed number of hours"
    ),
    "mart_host_country_races": TableInfo(
        "gold", "Results of races in the host country"
    ),
    "mart_events_calendar": TableInfo(
        "gold", "Events that have results, with calendar attributes"
    ),
    "mart_gender_popularity": TableInfo(
        "gold", "Finishers and mean age per event, gender and country"
    ),
    "mart_top_countries": TableInfo("gold", "Finishers per event and country"),
    "host_finishers": TableInfo(
        "gold", "Running result counts per host country and year"
    ),
}

SHARED_PROPERTIES = {"stridelake.domain": "race results", "stridelake.layout": "2"}

_Table = TypeVar("_Table", bound=StoredTable)


class Store:
    """A warehouse root directory whose layers map to catalog namespaces such as ``<prefix>bronze``.

    The file system must support atomic directory renames, which stream checkpoints also require.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A namespace prefix may hold only letters, digits and '_', not {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.bucketing = Bucketing(spark, self.root)
        self._opened: dict[tuple[type, str], StoredTable] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Store":
        """Create an empty store with unique namespaces in the shared directory. It lasts until the application exits."""
        return cls(
            spark,
            create_work_folder(spark, "warehouse"),
            prefix=f"run_{uuid.uuid4().hex[:12]}_",
        )

    def appended(self, name: str) -> AppendTable:
        """Open the named table as an append-only table."""
        return self._open(AppendTable, name, TABLES[name])

    def snapshot(self, name: str) -> SnapshotTable:
        """Open the named table as a snapshot table, which each write fully replaces."""
        return self._open(SnapshotTable, name, TABLES[name])

    def bucketed(self, name: str) -> BucketedTable:
        """Open the named table as a bucketed table."""
        bucket_fn = (
            self.bucketing.of_athlete
            if name == "dim_athlete"
            else self.bucketing.of_event
        )
        return self._open(BucketedTable, name, TABLES[name], self.bucketing, bucket_fn)

    def report(self, name: str, comment: str) -> SnapshotTable:
        """Open a report table in the ``<prefix>reports`` namespace."""
        return self._open(SnapshotTable, name, TableInfo("reports", comment))

    def is_running(self) -> bool:
        """Return whether this store is loaded incrementally, as opposed to being rebuilt in batch or empty."""
        table_dirs = (
            self.appended(name).folder for name in ("raw_results", "silver_results")
        )
        commit_names = (
            name
            for table_dir in table_dirs
            for name in files.list_child_names(self.spark, table_dir)
        )
        return any(not name.startswith(SnapshotTable.KINDS) for name in commit_names)

    @property
    def landing_folder(self) -> str:
        """The directory that archived result files are restored to for this store."""
        return f"{self.root}/landing"

    def _open(
        self, table_cls: type[_Table], name: str, info: TableInfo, *args: object
    ) -> _Table:
        if (table_cls, name) not in self._opened:
            layer, comment, working_columns = info
            properties = {**SHARED_PROPERTIES, "stridelake.layer": layer}
            entry = CatalogEntry(
                self.prefix + layer,
                f"{self.root}/{layer}",
                name,
                comment,
                properties,
                working_columns,
            )
            self._opened[table_cls, name] = table_cls(self.spark, entry, *args)
        return self._opened[table_cls, name]
