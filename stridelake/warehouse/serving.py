"""Incrementally refresh the six marts from the stored star schema.

All editions of an event share a bucket, so each mart bucket depends only on the same bucket of the fact table
and the event dimension, plus the athlete dimension. A refresh joins the stale buckets once and overwrites them
in every mart. An initial load or a lookup change uses the same code path, with every bucket treated as stale.
"""

from collections.abc import Sequence

from stridelake.operators import marts
from stridelake.operators.joins import prune_lookup
from stridelake.operators.marts import MARTS, RESULT_MARTS, StarSchema
from stridelake.operators.model import ATHLETES, restore_result_id
from stridelake.schema import BUCKET, RESULT_KEY
from stridelake.session import run_concurrently
from stridelake.sources.store import Store
from stridelake.sources.workspace import materialize
from stridelake.warehouse.dimensions import get_changed_athlete_buckets

_CALENDAR = "mart_events_calendar"
_HOSTED = "mart_host_country_races"


def refresh_marts(store: Store, host: str, mart_names: Sequence[str] = MARTS) -> None:
    """Overwrite the stale buckets of the marts. The fact and dimension tables must be up to date.

    A mart's label is the number of the last silver write it processed, followed by its build signature.
    """
    latest_write = store.bucketed("silver_results").last_number()
    labels = {
        name: f"{latest_write}.{_get_build_signature(store, name, host)}"
        for name in mart_names
    }
    stale_marts = [
        name for name in mart_names if store.bucketed(name).label() != labels[name]
    ]
    for name in set(mart_names).difference(stale_marts):
        store.bucketed(name).register()
    if not stale_marts:
        return

    buckets = _get_changed_buckets(
        store,
        min(
            _parse_last_processed_write(store.bucketed(name).label(), labels[name])
            for name in stale_marts
        ),
    )
    fact_df, events_df = (
        store.bucketed(name).read(buckets) for name in ("fct_results", "dim_events")
    )
    athletes_df = ATHLETES.published(store.bucketed("dim_athlete").read())
    if buckets != store.bucketing.all():
        athletes_df = prune_lookup(fact_df, athletes_df, ATHLETES.key)
    star = StarSchema(fact_df.select("result_id", *RESULT_KEY), events_df, athletes_df)
    results_df = marts.with_country_name(
        star.folded_results(), store.snapshot("dim_country").read()
    )
    if set(stale_marts) & set(RESULT_MARTS):
        results_df = materialize(
            results_df.withColumn(BUCKET, store.bucketing.of_event()).hint(
                "rebalance", BUCKET
            )
        )
    star_df = restore_result_id(results_df)

    def refresh_mart(name: str) -> None:
        if name == _CALENDAR:
            mart_df = marts.build_events_calendar(
                star.events_with_results(), store.snapshot("dim_date").read()
            )
        else:
            mart_df = marts.build_mart_from_star_rows(name, star_df, host)
        if name in RESULT_MARTS:
            mart_df = mart_df.withColumn(BUCKET, store.bucketing.of_event())
        store.bucketed(name).replace(mart_df, labels[name], buckets)

    run_concurrently(
        store.spark, *(lambda name=name: refresh_mart(name) for name in stale_marts)
    )


def get_served_host(store: Store) -> str | None:
    """Return the host country the stored host mart was built for, or None if no refresh has written it."""
    _, marker, host_hex = (store.bucketed(_HOSTED).label() or "").partition("-host")
    return bytes.fromhex(host_hex).decode() if marker else None


def _get_build_signature(store: Store, mart_name: str, host: str) -> str:
    if mart_name == _CALENDAR:
        return "calendar"
    lookup_version = f"lookup{store.snapshot('dim_country').last_number()}"
    return (
        f"{lookup_version}-host{host.encode().hex()}"
        if mart_name == _HOSTED
        else lookup_version
    )


def _parse_last_processed_write(current_label: str | None, target_label: str) -> int:
    """Return the number of the last silver write a mart processed, or 0 if its build signature differs."""
    write_number, _, build_signature = (current_label or "").partition(".")
    return int(write_number) if build_signature == target_label.partition(".")[2] else 0


def _get_changed_buckets(store: Store, since: int) -> set[int]:
    if not since:
        return store.bucketing.all()
    return store.bucketed("silver_results").written_after(
        since
    ) | get_changed_athlete_buckets(store, since)
