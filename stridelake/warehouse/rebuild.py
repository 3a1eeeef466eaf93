"""Batch rebuild of the warehouse layers from a raw table."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from stridelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_results
from stridelake.operators.marts import (
    StarSchema,
    build_host_country_races,
    is_hosted_in,
)
from stridelake.operators.model import ATHLETES, EVENTS, calendar, build_fact_rows
from stridelake.session import run_concurrently
from stridelake.sources.store import Store


class RebuiltLayers:
    """Lazily rebuilds silver, the fact table and the dimensions, replacing each in the store on first access.

    Silver is written once and read with column pruning, so cleaning is never repeated. A store that holds
    an incremental warehouse is rejected, since its tables may contain deliveries missing from the raw table.
    """

    def __init__(
        self,
        raw: DataFrame,
        store: Store | None = None,
        rules: CleaningRules = DEFAULT_RULES,
        read_countries: Callable[[], DataFrame] | None = None,
    ):
        if store and store.is_running():
            raise ValueError(
                f"{store.root} holds a running warehouse; rebuild into a store of its own"
            )
        self.raw = raw
        self.store = store or Store.fresh(raw.sparkSession)
        self._rules = rules
        self._read_countries = read_countries or self.store.snapshot("dim_country").read

    @cached_property
    def silver(self) -> DataFrame:
        """The stored silver table."""
        return self.publish("silver_results", clean_results(self.raw, self._rules))

    @cached_property
    def fact(self) -> DataFrame:
        """The stored fact table."""
        return self.publish("fct_results", build_fact_rows(self.silver))

    @cached_property
    def events(self) -> DataFrame:
        """The stored event dimension."""
        return self.publish("dim_events", EVENTS.build(self.silver))

    @cached_property
    def athletes(self) -> DataFrame:
        """The stored athlete dimension."""
        return self.publish(
            "dim_athlete", ATHLETES.published(ATHLETES.build(self.silver))
        )

    @cached_property
    def countries(self) -> DataFrame:
        """The country lookup, read from the store's ``dim_country`` by default."""
        return self._read_countries()

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension."""
        return calendar(self.store.spark)

    def star(self) -> StarSchema:
        """Return the star schema over the stored dimensions, with the fact rows as a view of silver."""
        fact = build_fact_rows(self.silver)
        return StarSchema(
            fact,
            *run_concurrently(
                self.store.spark, lambda: self.events, lambda: self.athletes
            ),
            just_hashed=True,
        )

    def stored_star(self) -> StarSchema:
        """Return the star schema over the stored fact and dimension tables."""
        silver = self.silver
        return StarSchema(
            *run_concurrently(
                silver.sparkSession,
                lambda: self.fact,
                lambda: self.events,
                lambda: self.athletes,
            )
        )

    def host_mart(self, host: str) -> DataFrame:
        """Build, store and return the mart for a host country."""
        return self.publish(
            "mart_host_country_races",
            build_host_country_races(self.star(), self.countries, host),
        )

    def host_results(self, host: str) -> DataFrame:
        """Return one row per result in a host country, with its event and athlete attributes."""
        return self.star().results(is_hosted_in(host))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with `df` and read it back."""
        return self.store.snapshot(name).replace(df)
