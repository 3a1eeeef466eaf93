"""A common interface to the warehouse layers for data quality checks and reports."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.dedup import keep_first
from stridelake.operators.marts import StarSchema, is_hosted_in
from stridelake.sources.store import Store
from stridelake.warehouse.incremental import Warehouse
from stridelake.warehouse.serving import get_served_host


class Layers(Protocol):
    """`StoredLayers` reads these from a running warehouse, and `rebuild.Rebuild` builds them from raw rows."""

    raw: DataFrame
    silver: DataFrame
    fact: DataFrame
    events: DataFrame
    athletes: DataFrame
    countries: DataFrame
    calendar: DataFrame

    def stored_star(self) -> StarSchema:
        """Return the star schema over the stored fact and dimension tables."""

    def host_mart(self, host: str) -> DataFrame:
        """Return the stored mart for a host country."""

    def host_results(self, host: str) -> DataFrame:
        """Return one row per result in a host country, with its event and athlete attributes."""


class StoredLayers:
    """The tables of a running warehouse as they are stored, faults included. Nothing is derived again or written."""

    def __init__(self, store: Store):
        if not store.is_running():
            raise FileNotFoundError(f"No warehouse has been loaded in {store.root}")
        self._warehouse = Warehouse(store)

    raw = property(lambda self: self._warehouse.read("raw_results"))
    silver = property(lambda self: self._warehouse.read("silver_results"))
    fact = property(lambda self: self._warehouse.read("fct_results"))
    events = property(lambda self: self._warehouse.read("dim_events"))
    athletes = property(lambda self: self._warehouse.read("dim_athlete"))
    countries = property(lambda self: self._warehouse.read("dim_country"))
    calendar = property(lambda self: self._warehouse.read("dim_date"))

    def stored_star(self) -> StarSchema:
        """Return the star schema over the stored fact and dimension tables."""
        return self._warehouse.star()

    def host_mart(self, host: str) -> DataFrame:
        """Return the stored host mart. Raise ``ValueError`` if the warehouse serves a different host."""
        if not self._serves(host):
            raise ValueError(
                f"The warehouse keeps the mart of {get_served_host(self._warehouse.store)}, not of {host}"
            )
        return self._warehouse.read("mart_host_country_races")

    def host_results(self, host: str) -> DataFrame:
        """Return the mart without duplicates from the country lookup join. For other hosts, query the star schema."""
        if not self._serves(host):
            return self.stored_star().results(is_hosted_in(host))
        mart = self.host_mart(host).where(is_hosted_in(host)).drop("country_name")
        return keep_first(mart, ["result_id"], [F.asc_nulls_last("athlete_id")])

    def _serves(self, host: str) -> bool:
        return get_served_host(self._warehouse.store) in (host, None)
