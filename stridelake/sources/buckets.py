"""Tables partitioned by hash bucket, so that an incremental load reads and rewrites only the affected buckets."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.text import anchor_pattern
from stridelake.operators.folding import shuffle_packed
from stridelake.schema import BUCKET
from stridelake.sources import files
from stridelake.sources.catalog import CatalogEntry
from stridelake.sources.inputs import create_file_stream_reader
from stridelake.sources.tables import TableCommit, StoredTable
from stridelake.sources.workspace import write_parquet

# Number of buckets for a new warehouse. Aim for roughly 1 GB of results per bucket.
BUCKETS_SETTING = "spark.stridelake.buckets"
DEFAULT_BUCKETS = 16

_ADDED, _REPLACED = "added", "replaced"


class Bucketing:
    """Assigns rows to hash buckets. The first write sets the bucket count for the lifetime of the warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_buckets"
        stored_counts = files.list_child_names(spark, self._folder)
        self.count = int(
            stored_counts[0]
            if stored_counts
            else spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def fix(self) -> None:
        """Persist the bucket count so that later sessions use it regardless of their configuration."""
        files.make_folder(self._spark, f"{self._folder}/{self.count}")

    def all(self) -> set[int]:
        """Return all bucket IDs."""
        return set(range(self.count))

    def of_athlete(self) -> Column:
        """Return the bucket ID expression for ``athlete_id``."""
        return self._of(F.col("athlete_id"))

    def of_event(self, name: Column | str = "event_name") -> Column:
        """Return the bucket ID expression that co-locates all editions of an event and their aggregates.

        A name and its key string with a year map to the same bucket, as do all names whose keys can collide.
        Only the prefix before the first ``_`` is hashed, and it is blanked if it could be an unnamed event's year.
        """
        prefix = F.substring_index(F.coalesce(name, F.lit("")), "_", 1)
        return self._of(
            F.when(prefix.rlike(anchor_pattern("[0-9+. -]*+")), "").otherwise(prefix)
        )

    def _of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")


class BucketedTable(StoredTable):
    """A table where each commit appends to or overwrites a subset of buckets, leaving the rest unchanged.

    Input that already has a `BUCKET` column is written without a shuffle. Other input is first rebalanced by the
    `bucket` expression; Spark splits a large bucket across multiple tasks.
    """

    KINDS = (_ADDED, _REPLACED)

    def __init__(
        self,
        spark: SparkSession,
        entry: CatalogEntry,
        bucketing: Bucketing,
        bucket: Callable[[], Column],
    ):
        super().__init__(spark, entry)
        self._bucketing = bucketing
        self._bucket = bucket
        self._buckets: dict[TableCommit, set[int]] = {}

    def append(self, rows: DataFrame, label: str) -> None:
        """Append the rows unless a commit with this label already exists. New columns are added to the schema."""
        if not self.has(label):
            self._write_buckets(self._with_earlier_columns(rows), label, _ADDED, ())
        self.register()

    def replace(
        self,
        rows: DataFrame,
        label: str = "rebuild",
        buckets: Collection[int] | None = None,
    ) -> None:
        """Overwrite the given buckets, or all by default. The rows may be derived from the data being overwritten."""
        self._write_buckets(
            rows,
            label,
            _REPLACED,
            self._bucketing.all() if buckets is None else buckets,
        )
        self.register()

    def read(
        self,
        buckets: Collection[int] | None = None,
        keep: Callable[[TableCommit], bool] = bool,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by bucket and commit. Pruned partitions are never listed."""
        partitions = (
            part
            for part in self._current()
            if keep(part[0]) and (buckets is None or part[1] in buckets)
        )
        return self.spark.read.schema(self._schema(self._latest())).parquet(
            *(_folder(*part) for part in partitions)
        )

    def read_after(self, commit_number: int) -> DataFrame:
        """Read the rows written after the given commit."""
        return self.read(keep=lambda commit: commit.number > commit_number)

    def written_after(self, commit_number: int) -> set[int]:
        """Return the buckets appended to or overwritten after the given commit."""
        return {
            bucket
            for commit in self.loads()
            if commit.number > commit_number
            for bucket in self.buckets_of(commit)
        }

    def replacements(self, after: int = 0) -> list[TableCommit]:
        """Return the commits that overwrote buckets, optionally only those after a given commit number."""
        return [
            commit
            for commit in self.loads()
            if commit.kind == _REPLACED and commit.number > after
        ]

    def buckets_of(self, commit: TableCommit) -> set[int]:
        """Return the buckets affected by a commit."""
        if commit not in self._buckets:
            partition_specs = (
                name.partition("=")
                for name in files.list_child_names(self.spark, commit.path)
            )
            self._buckets[commit] = {
                int(value) for column, _, value in partition_specs if column == BUCKET
            }
        return self._buckets[commit]

    def stream(self) -> DataFrame:
        """Read appended rows as a stream. Commits are atomic, so none is ever split across micro-batches."""
        return (
            create_file_stream_reader(self.spark)
            .schema(self._schema(self._latest()))
            .parquet(f"{self.folder}/{_ADDED}-*")
        )

    def superseded(self) -> list[str]:
        """Return the paths of overwritten partitions. They are safe to delete once their readers have finished."""
        all_partitions = {
            (commit, bucket)
            for commit in self.loads()
            for bucket in self.buckets_of(commit)
        }
        return [
            _folder(*part) for part in sorted(all_partitions - set(self._current()))
        ]

    def register(self) -> None:
        """Register the table in the catalog as `catalog_name`."""
        partition_paths = {
            (commit.number, bucket): _folder(commit, bucket)
            for commit, bucket in self._current()
        }
        self._entry.point_at_partitions(
            self.spark, partition_paths, self._schema(self._latest())
        )

    def _current(self) -> list[tuple[TableCommit, int]]:
        partitions, replaced_buckets = [], set()
        for commit in reversed(self.loads()):
            if len(replaced_buckets) == self._bucketing.count:
                break
            partitions += [
                (commit, bucket)
                for bucket in sorted(self.buckets_of(commit) - replaced_buckets)
            ]
            if commit.kind == _REPLACED:
                replaced_buckets |= self.buckets_of(commit)
        return partitions

    def _write_buckets(
        self, rows: DataFrame, label: str, kind: str, replaced_buckets: Collection[int]
    ) -> None:
        if BUCKET not in rows.columns:
            rows = shuffle_packed(
                rows.withColumn(BUCKET, self._bucket()),
                lambda df: df.hint("rebalance", BUCKET),
            )
        self._bucketing.fix()
        with self._staged(rows.drop(BUCKET).schema, label, kind) as staging_path:
            write_parquet(rows, staging_path, partition_by=BUCKET)
            written_partitions = files.list_child_names(self.spark, staging_path)
            if not written_partitions:
                rows.drop(BUCKET).limit(0).write.parquet(f"{staging_path}/columns")
            for empty_partition in {
                f"{BUCKET}={bucket}" for bucket in replaced_buckets
            }.difference(written_partitions):
                files.make_folder(self.spark, f"{staging_path}/{empty_partition}")


def collect_bucket_ids(rows: DataFrame, bucket: Column) -> set[int]:
    """Collect the distinct bucket IDs of the given rows."""
    return {row[0] for row in rows.select(bucket).distinct().collect()}


def _folder(commit: TableCommit, bucket: int) -> str:
    return f"{commit.path}/{BUCKET}={bucket}"
