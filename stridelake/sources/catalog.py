"""Registration of stored tables in the Spark SQL catalog."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stridelake.schema import BUCKET, WRITE

_FOLDER_PROPERTY = "stridelake.folder"


@dataclass(frozen=True)
class CatalogEntry:
    """An external Parquet table in a namespace. Because it is external, dropping it never deletes its files."""

    namespace: str
    namespace_folder: str
    name: str
    comment: str
    properties: Mapping[str, str]
    working_columns: Collection[str] = ()

    @property
    def full_name(self) -> str:
        """The namespace-qualified table name."""
        return f"{self.namespace}.{self.name}"

    @property
    def folder(self) -> str:
        """The table's storage directory."""
        return f"{self.namespace_folder}/{self.name}"

    def point_at(self, spark: SparkSession, location: str, schema: StructType) -> None:
        """Create or update the entry, creating its namespace if needed. Raises if another table owns the name."""
        if self._keeps(spark, self.full_name, schema):
            spark.sql(
                f"ALTER TABLE {self.full_name} SET LOCATION {_quote_sql_literal(location)}"
            )
            spark.catalog.refreshTable(self.full_name)
        else:
            self._create(
                spark,
                self.full_name,
                schema,
                "OPTIONS (recursiveFileLookup true)",
                location,
            )

    def point_at_partitions(
        self,
        spark: SparkSession,
        partition_paths: Mapping[tuple[int, int], str],
        schema: StructType,
    ) -> None:
        """Create or update a table partitioned by commit and bucket, altering only the partitions that changed.

        The table is registered as ``<name>_stored``, and ``<name>`` is a view of it that hides `working_columns`.
        """
        table = f"{self.full_name}_stored"
        select_list = ", ".join(
            f"`{name}`" for name in schema.names if name not in self.working_columns
        )
        partitioned_schema = (
            StructType(list(schema)).add(WRITE, "integer").add(BUCKET, "integer")
        )
        has_view = self._is_own(spark, self.full_name)
        has_table = self._keeps(spark, table, partitioned_schema)
        existing_keys = set()
        if has_table:
            partition_rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
            existing_keys = {
                tuple(int(part.partition("=")[2]) for part in row.partition.split("/"))
                for row in partition_rows
            }
        else:
            self._create(
                spark,
                table,
                partitioned_schema,
                f"PARTITIONED BY ({WRITE}, {BUCKET})",
                self.folder,
            )
        if stale_keys := existing_keys - partition_paths.keys():
            spark.sql(
                f"ALTER TABLE {table} DROP {', '.join(map(_format_partition_spec, stale_keys))}"
            )
        if new_specs := [
            f"{_format_partition_spec(key)} LOCATION {_quote_sql_literal(partition_paths[key])}"
            for key in partition_paths.keys() - existing_keys
        ]:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(new_specs)}")
        if not (has_view and has_table):
            spark.sql(
                f"CREATE OR REPLACE VIEW {self.full_name} {self._description()} AS SELECT {select_list} FROM {table}"
            )

    def _keeps(self, spark: SparkSession, table: str, schema: StructType) -> bool:
        """Return whether the table exists with this schema. Drops the catalog entry if the schema differs."""
        if not self._is_own(spark, table):
            return False
        if spark.table(table).schema == schema:
            return True
        spark.sql(f"DROP TABLE {table}")
        return False

    def _is_own(self, spark: SparkSession, table: str) -> bool:
        if not spark.catalog.tableExists(table):
            return False
        if (
            spark.sql(
                f"SHOW TBLPROPERTIES {table} ({_quote_sql_literal(_FOLDER_PROPERTY)})"
            )
            .first()
            .value
            != self.folder
        ):
            raise ValueError(
                f"{table} is not the table in {self.folder}; choose another namespace prefix"
            )
        return True

    def _create(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        layout_clause: str,
        location: str,
    ) -> None:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_literal(self.namespace_folder)}"
        )
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {_quote_sql_literal(location)} {self._description()}"
        )

    def _description(self) -> str:
        properties = {**self.properties, _FOLDER_PROPERTY: self.folder}
        properties_sql = ", ".join(
            f"{_quote_sql_literal(key)} = {_quote_sql_literal(value)}"
            for key, value in properties.items()
        )
        return f"COMMENT {_quote_sql_literal(self.comment)} TBLPROPERTIES ({properties_sql})"


def _format_partition_spec(key: tuple[int, int]) -> str:
    return f"PARTITION ({WRITE} = {key[0]}, {BUCKET} = {key[1]})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
