"""Parquet-backed tables with atomic commits and catalog registration.

Plain Parquet has no transactions, so every write goes to a staging folder and is then renamed to
``<table>/<kind>-<number>-<label>``. Readers never see a partial write, nothing is overwritten, and
the label makes retries idempotent. Concurrent writers to the same table are not supported.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from stridelake.sources import files
from stridelake.sources.catalog import CatalogEntry
from stridelake.sources.inputs import create_file_stream_reader
from stridelake.sources.workspace import write_parquet

_log = logging.getLogger(__name__)


class TableCommit(NamedTuple):
    """Metadata for one committed write to a table."""

    number: int
    label: str
    path: str
    kind: str


class StoredTable:
    """Base class for append-only and snapshot tables."""

    KINDS: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, entry: CatalogEntry):
        self.spark = spark
        self.catalog_name = entry.full_name
        self.folder = entry.folder
        self._entry = entry
        self._schemas: dict[TableCommit, StructType] = {}

    def loads(self) -> list[TableCommit]:
        """Return the table's commits, oldest first."""
        parsed_names = [
            name.split("-", 2)
            for name in files.list_child_names(self.spark, self.folder)
        ]
        if any(parts[0] not in self.KINDS for parts in parsed_names):
            raise ValueError(
                f"{self.folder} holds something other than the writes of one {type(self).__name__}"
            )
        return sorted(
            self._load(int(number), label, kind) for kind, number, label in parsed_names
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(self.loads())

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.loads()), default=0)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.loads())

    def label(self) -> str | None:
        """Return the latest commit's label, or None if there are no commits."""
        commits = self.loads()
        return commits[-1].label if commits else None

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream into this table. Keep or move it together with the table."""
        return f"{self._entry.namespace_folder}/_checkpoints/{self._entry.name}/{stream_name}"

    def _load(self, number: int, label: str, kind: str) -> TableCommit:
        return TableCommit(
            number, label, f"{self.folder}/{kind}-{number:09d}-{label}", kind
        )

    def _latest(self) -> TableCommit:
        commits = self.loads()
        if not commits:
            raise FileNotFoundError(
                f"{self.catalog_name} has not been written to {self.folder} yet"
            )
        return commits[-1]

    def _schema(self, commit: TableCommit) -> StructType:
        if commit not in self._schemas:
            self._schemas[commit] = (
                self.spark.read.option("recursiveFileLookup", True)
                .parquet(commit.path)
                .schema
            )
        return self._schemas[commit]

    def _write(self, rows: DataFrame, label: str) -> None:
        with self._staged(rows.schema, label, self.KINDS[0]) as staging_path:
            write_parquet(rows, staging_path)

    @contextmanager
    def _staged(self, schema: StructType, label: str, kind: str) -> Iterator[str]:
        """Yield a staging path and commit its contents if the block exits without an error."""
        commit = self._load(self.last_number() + 1, label, kind)
        staging_path = f"{self._entry.namespace_folder}/_staging/{uuid.uuid4().hex}"
        yield staging_path
        files.move_into_place(self.spark, staging_path, commit.path)
        self._schemas[commit] = StructType(
            [StructField(field.name, field.dataType) for field in schema.toNullable()]
        )
        _log.info("Stored write %d of %s", commit.number, self.catalog_name)

    def _with_earlier_columns(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        empty_df = (
            self.spark.read.schema(self._schema(self._latest())).parquet().limit(0)
        )
        return empty_df.unionByName(rows, allowMissingColumns=True)

    def _register(self, location: str) -> None:
        self._entry.point_at(self.spark, location, self._schema(self._latest()))


class AppendTable(StoredTable):
    """An append-only table with additive schema evolution."""

    KINDS = ("load",)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append the rows, unless a commit with this label already exists.

        New columns are added to the schema and read as null in earlier rows. Each commit includes all
        existing columns, so the latest one defines the schema and no Parquet footers need merging.
        """
        if not self.has(label):
            self._write(self._with_earlier_columns(rows), label)
        self.register()

    def read(
        self, keep: Callable[[TableCommit], bool] = lambda commit: True
    ) -> DataFrame:
        """Read the rows committed so far, optionally only from commits that match `keep`."""
        paths = [commit.path for commit in self.loads() if keep(commit)]
        return self.spark.read.schema(self._schema(self._latest())).parquet(*paths)

    def read_after(self, commit_number: int) -> DataFrame:
        """Read the rows appended after the given commit."""
        return self.read(lambda commit: commit.number > commit_number)

    def stream(self) -> DataFrame:
        """Read the table as a stream. Commits are atomic, so none is split across micro-batches."""
        return (
            create_file_stream_reader(self.spark)
            .schema(self._schema(self._latest()))
            .parquet(self.folder)
        )

    def register(self) -> None:
        """Register the table in the catalog as `catalog_name`."""
        self._register(self.folder)


class SnapshotTable(StoredTable):
    """A versioned table that each write fully replaces. Readers of earlier versions are unaffected."""

    KINDS = ("version",)

    def replace(self, rows: DataFrame, label: str = "rebuild") -> DataFrame:
        """Commit the rows as a new version and read it back. The rows may derive from the previous version."""
        self._write(rows, label)
        self.register()
        return self.read()

    def keep_current(self, label: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, rebuilding it first unless its latest label is `label`, which identifies the input state."""
        if self.label() != label:
            return self.replace(build_fn(), label)
        self.register()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self._latest()
        return self.spark.read.schema(self._schema(version)).parquet(version.path)

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions, which are safe to delete once their readers have finished."""
        return [commit.path for commit in self.loads()[:-1]]

    def register(self) -> None:
        """Register the current version in the catalog as `catalog_name`."""
        self._register(self._latest().path)
