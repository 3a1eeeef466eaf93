"""Incremental merges from silver into the dimensions. A dimension's label is the last silver commit it processed."""

from pyspark.sql import functions as F

from stridelake.operators.model import ATHLETES, EVENTS
from stridelake.schema import CHANGED_IN, EVENT_BUCKETS
from stridelake.sources.buckets import collect_bucket_ids
from stridelake.sources.store import Store


def refresh_events(store: Store) -> None:
    """Rewrite the event dimension buckets whose silver data has changed."""
    silver = store.bucketed("silver_results")
    events = store.bucketed("dim_events")
    last_processed = _parse_last_processed_write(events.label())
    latest_commit = silver.last_number()
    if not last_processed:
        events.replace(EVENTS.build(silver.read()), str(latest_commit))
    elif last_processed < latest_commit:
        affected_buckets = silver.written_after(last_processed)
        retained_events = events.read(
            affected_buckets.difference(
                *map(silver.buckets_of, silver.replacements(last_processed))
            )
        )
        events.replace(
            EVENTS.merge(retained_events, silver.read_after(last_processed)),
            str(latest_commit),
            affected_buckets,
        )
    else:
        events.register()


def refresh_athletes(store: Store) -> None:
    """Rewrite the athlete dimension buckets that contain athletes with new results.

    A correction to silver can remove the result that supplied an athlete's attributes, so it triggers a full refresh.
    """
    silver = store.bucketed("silver_results")
    athletes = store.bucketed("dim_athlete")
    last_processed = _parse_last_processed_write(athletes.label())
    latest_commit = silver.last_number()
    if last_processed and last_processed == latest_commit:
        athletes.register()
        return
    full_refresh = not last_processed or bool(silver.replacements(last_processed))
    results = silver.read() if full_refresh else silver.read_after(last_processed)
    affected_buckets = (
        store.bucketing.all()
        if full_refresh
        else collect_bucket_ids(results, store.bucketing.of_athlete())
    )
    existing_athletes = athletes.read(affected_buckets) if last_processed else None
    athletes.replace(
        ATHLETES.merge_tracked(
            existing_athletes,
            results,
            store.bucketing.of_event(),
            latest_commit,
            full_refresh,
        ),
        str(latest_commit),
        affected_buckets,
    )


def get_changed_athlete_buckets(store: Store, since_commit: int) -> set[int]:
    """Return the event buckets with results for athletes whose attributes changed after the given silver commit."""
    rewritten_athletes = store.bucketed("dim_athlete").read(
        keep=lambda commit: _parse_last_processed_write(commit.label) > since_commit
    )
    return collect_bucket_ids(
        rewritten_athletes.where(F.col(CHANGED_IN) > since_commit),
        F.explode(EVENT_BUCKETS),
    )


def _parse_last_processed_write(label: str | None) -> int:
    """Parse the last processed silver commit number. Return 0 if the label is missing or was set by another writer."""
    return int(label) if label and label.isdigit() else 0
