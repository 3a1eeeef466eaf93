"""The running warehouse: carrying each new delivery from bronze through to the marts."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from stridelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from stridelake.operators.marts import MARTS, StarSchema
from stridelake.operators.model import calendar
from stridelake.operators.reshape import union_with_label
from stridelake.operators.validation import (
    row_counts,
    has_same_rows,
    build_warehouse_report,
)
from stridelake.schema import DEFAULT_HOST
from stridelake.session import run_concurrently
from stridelake.sources.buckets import BucketedTable
from stridelake.sources.inputs import table_path
from stridelake.sources.landing import read_csv
from stridelake.sources.store import TABLES, Store
from stridelake.sources.tables import AppendTable, SnapshotTable
from stridelake.streaming.bronze import ingest_csv, ingest_parquet
from stridelake.streaming.silver import stream_fact, stream_silver
from stridelake.warehouse import corrections
from stridelake.warehouse.dimensions import refresh_athletes, refresh_events
from stridelake.warehouse.serving import refresh_marts, get_served_host

DERIVED_TABLES = ("silver_results", "fct_results", "dim_events", "dim_athlete", *MARTS)
RESULT_TABLES = ("raw_results", *DERIVED_TABLES)
LOOKUP_TABLES = ("raw_countries", "dim_country", "dim_date")
ALL_TABLES = (*RESULT_TABLES, *LOOKUP_TABLES)


class Warehouse:
    """Incrementally maintains the bronze, silver and gold tables of a store.

    All progress is persisted in the store, not in this object. Any step can be interrupted and rerun,
    in the same session or a new one, and a step with no new input writes nothing. The host defaults to
    the one the store already serves, and the rules default to those last set by `change_rules`.
    """

    def __init__(
        self, store: Store, host: str | None = None, rules: CleaningRules | None = None
    ):
        self.store = store
        self.spark = store.spark
        self._host = host
        self._rules = rules

    @cached_property
    def host(self) -> str:
        """The country that the host mart is built for."""
        return next(
            host
            for host in (self._host, get_served_host(self.store), DEFAULT_HOST)
            if host is not None
        )

    @property
    def rules(self) -> CleaningRules:
        """The cleaning rules in effect."""
        recorded_rules = corrections.get_recorded_rules(self.store)
        if (
            recorded_rules
            and self._rules
            and not corrections.rules_equal(recorded_rules, self._rules)
        ):
            raise ValueError(
                f"The history in {self.store.root} follows other rules; use change_rules to change them"
            )
        return recorded_rules or self._rules or DEFAULT_RULES

    def run(
        self,
        landing_folder: str,
        countries_csv: str,
        max_files_per_batch: int | None = None,
    ) -> None:
        """Ingest new result files and the country lookup, then refresh all downstream tables."""
        run_concurrently(
            self.spark,
            lambda: ingest_csv(
                self.store, landing_folder, max_files_per_batch=max_files_per_batch
            ),
            lambda: self.load_countries(
                read_csv(self.spark, countries_csv, multi_line=True)
            ),
        )
        self.refresh()

    def ingest_table(self, data_dir: str, name: str) -> None:
        """Ingest new files from a Parquet table of raw results into bronze as one delivery."""
        ingest_parquet(self.store, table_path(data_dir, name), feed=name)

    def load_countries(self, countries: DataFrame) -> None:
        """Write the country lookup to bronze if it has changed, and publish it as is to the country dimension."""
        bronze = self.store.snapshot("raw_countries")
        if not (bronze.exists() and has_same_rows(bronze.read(), countries)):
            bronze.replace(countries)
        self.store.snapshot("dim_country").keep_current(
            f"lookup.{bronze.last_number()}", bronze.read
        )

    def refresh(self) -> None:
        """Propagate new bronze rows to silver, the fact table, the dimensions and the marts."""
        self.refresh_silver()
        self.refresh_gold()

    def retract(self, source_file: str) -> None:
        """Permanently remove a file's rows from silver and gold, replacing each with its next duplicate, if any.

        The rows remain in bronze. A corrected file must be delivered under a different name.
        """
        corrections.record_retraction(self.store, source_file)
        self.refresh()

    def change_rules(self, rules: CleaningRules) -> None:
        """Reprocess all history from bronze with new cleaning rules, which also apply to future deliveries."""
        corrections.record_rules(self.store, rules)
        self._rules = rules
        self.refresh()

    def refresh_silver(self) -> None:
        """Clean and deduplicate new bronze rows, append them to silver, and apply pending corrections."""
        rules = self.rules
        stream_silver(self.store, self.store.appended("raw_results").stream(), rules)
        corrections.apply_corrections(self.store, rules)

    def refresh_gold(self, marts: Sequence[str] = MARTS) -> None:
        """Refresh the fact table, the dimensions and the given marts from silver."""
        run_concurrently(
            self.spark,
            self.refresh_fact,
            lambda: refresh_events(self.store),
            lambda: refresh_athletes(self.store),
            lambda: self.store.snapshot("dim_date").keep_current(
                "calendar", lambda: calendar(self.spark)
            ),
        )
        refresh_marts(self.store, self.host, marts)

    def refresh_fact(self) -> None:
        """Append the new silver rows to the fact table."""
        stream_fact(self.store)

    def refresh_dimension(self, name: str) -> DataFrame:
        """Merge unprocessed silver rows into ``dim_events`` or ``dim_athlete`` and return the dimension."""
        {"dim_events": refresh_events, "dim_athlete": refresh_athletes}[name](
            self.store
        )
        return self.read(name)

    def table(self, name: str) -> AppendTable | BucketedTable | SnapshotTable:
        """Return the table for a name in `ALL_TABLES`."""
        if name in DERIVED_TABLES:
            return self.store.bucketed(name)
        return (
            self.store.snapshot(name)
            if name in LOOKUP_TABLES
            else self.store.appended(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table without its internal columns. Later refreshes do not affect the result."""
        return self.table(name).read().drop(*TABLES[name].working_columns)

    def star(self) -> StarSchema:
        """Return the star schema over the stored fact and dimension tables."""
        return StarSchema(*map(self.read, ("fct_results", "dim_events", "dim_athlete")))

    def row_counts(self, names: Sequence[str] = ALL_TABLES) -> DataFrame:
        """Return the ``layer``, ``table_name`` and current ``row_count`` of each given table."""
        tables_by_layer: dict[str, dict[str, DataFrame]] = {}
        for name in names:
            tables_by_layer.setdefault(TABLES[name].layer, {})[name] = self.read(name)
        return union_with_label(
            {layer: row_counts(tables) for layer, tables in tables_by_layer.items()},
            "layer",
        )

    def validate(self) -> DataFrame:
        """Count the rows, duplicate keys and missing keys in the stored layers; see `build_warehouse_report`."""
        return build_warehouse_report(
            self.read("raw_results"),
            self.read("silver_results"),
            self.star(),
            self.host,
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded data that can be deleted. The library itself never deletes stored data."""
        tables = (
            *map(self.table, (*DERIVED_TABLES, *LOOKUP_TABLES)),
            self.store.bucketed("refused_keys"),
        )
        return [folder for table in tables for folder in table.superseded()]

    def register(self) -> None:
        """Register existing tables in the catalog, for a new session without a persistent metastore."""
        for table in map(self.table, ALL_TABLES):
            if table.exists():
                table.register()
