"""The star join and the six serving marts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.athletes import age_at_event
from stridelake.functions.events import DISTANCE_UNITS, TIMED_UNIT
from stridelake.operators.folding import shuffle_packed
from stridelake.operators.joins import (
    LookupJoin,
    fits_broadcast,
    join_lookup,
    bloom_prefilter,
)
from stridelake.operators.model import (
    ATHLETES,
    EVENTS,
    compress_result_id,
    restore_result_id,
)
from stridelake.operators.reshape import pivot_totals_by_table
from stridelake.schema import DEFAULT_HOST
from stridelake.sources.workspace import materialize

# Output columns of the marts that have one row per result.
RESULT_MARTS = {
    "mart_distance_races": (
        "result_id",
        "athlete_performance",
        "event_name",
        "event_unit_type",
        "event_start_date",
        "event_end_date",
        "year_of_event",
        "event_number_of_finishers",
        "athlete_id",
        "athlete_gender",
        "athlete_country_code",
        "country_name",
        "athlete_age_category",
        "athlete_year_of_birth",
    ),
    "mart_timed_races": (
        "result_id",
        "athlete_performance",
        "event_name",
        "year_of_event",
        "event_number_of_finishers",
        "event_start_date",
        "event_end_date",
        "athlete_year_of_birth",
        "athlete_gender",
        "athlete_country_code",
        "athlete_age_category",
        "country_name",
    ),
    "mart_host_country_races": (
        "result_id",
        "athlete_performance",
        "event_name",
        "event_unit_type",
        "event_distance_km",
        "host_country_code",
        "year_of_event",
        "event_number_of_finishers",
        "athlete_id",
        "event_start_date",
        "event_end_date",
        "athlete_gender",
        "athlete_country_code",
        "country_name",
        "athlete_age_category",
        "athlete_year_of_birth",
    ),
}
MARTS = (
    *RESULT_MARTS,
    "mart_events_calendar",
    "mart_gender_popularity",
    "mart_top_countries",
)

TOP_COUNTRIES_KEY = (
    "athlete_country_code",
    "event_unit_type",
    "event_name",
    "country_name",
)

_EVENT_CODE = "__event_code"

# If a filter keeps at most this fraction of events, prefiltering athletes moves less data than shuffling them all.
_LOW_EVENT_CARDINALITY_RATIO = 0.25


class StarSchema:
    """The fact table and the two dimensions that scale with it. For `just_hashed`, see `compress_result_id`."""

    def __init__(
        self,
        fact: DataFrame,
        events: DataFrame,
        athletes: DataFrame,
        just_hashed: bool = False,
    ):
        self.fact = fact
        self.events = events
        self.athletes = athletes
        self._just_hashed = just_hashed
        self._by_event = LookupJoin(fact, [EVENTS.key])
        self._by_athlete = LookupJoin(fact, [ATHLETES.key])

    def results(self, event_filter: Column | None = None) -> DataFrame:
        """Return one row per result, joined to its event and athlete dimension attributes.

        Each dimension is broadcast only if it is small. Skewed keys (very large events, null athlete ids) are salted.
        """
        return restore_result_id(self.folded_results(event_filter))

    def folded_results(self, event_filter: Column | None = None) -> DataFrame:
        """Return `results` with ids compressed by `compress_result_id`, for callers that shuffle the rows again.

        If the athlete join needs a shuffle, fact rows carry only a short event code through it. Events are joined
        last, which co-locates each event's results. `event_filter` is applied first, using a Bloom filter if the
        matching events are too large to broadcast. If they are a small fraction of all events, most athletes with
        no result in them are pruned before the shuffle.
        """
        fact = compress_result_id(self.fact, self._just_hashed)
        athletes = ATHLETES.published(self.athletes)
        events, how = (
            (self.events, "left")
            if event_filter is None
            else (self.events.where(event_filter), "inner")
        )
        if fits_broadcast(athletes):
            return self._by_event(fact, events, how).join(
                F.broadcast(athletes), ATHLETES.key, "left"
            )

        encoded_fact = fact.withColumn(_EVENT_CODE, self._event_code).drop(EVENTS.key)
        event_join = LookupJoin(encoded_fact, [_EVENT_CODE], nulls_equal=True)
        if event_filter is not None:
            if fits_broadcast(
                selected_codes := events.select(self._event_code.alias(_EVENT_CODE))
            ):
                encoded_fact = encoded_fact.join(
                    F.broadcast(selected_codes), _EVENT_CODE, "left_semi"
                )
            else:
                encoded_fact = bloom_prefilter(
                    selected_codes, encoded_fact, [_EVENT_CODE]
                )
            if (
                selected_codes.count()
                <= _LOW_EVENT_CARDINALITY_RATIO * self.events.count()
            ):
                athletes = bloom_prefilter(encoded_fact, athletes, [ATHLETES.key])
        event_lookup = self._event_ids.join(events.hint("merge"), EVENTS.key, how)
        with_athletes = self._by_athlete.shuffled(encoded_fact, athletes)
        joined = event_join.shuffled(
            with_athletes,
            event_lookup.withColumn(_EVENT_CODE, self._event_code),
            "inner",
        )
        return joined.drop(_EVENT_CODE)

    def events_with_results(self) -> DataFrame:
        """Return the events that have a fact row. The fact table's event ids are deduplicated before the join."""
        return self.events.join(
            self.fact.select("event_id").distinct(), "event_id", "left_semi"
        )

    @cached_property
    def _event_ids(self) -> DataFrame:
        """The distinct event ids in the fact table, including those missing from the dimension."""
        return materialize(self.fact.select(EVENTS.key).distinct())

    @cached_property
    def _event_code(self) -> Column:
        """An 8-byte hash of the event id, or the full id if any of the fact table's events have a hash collision."""
        event_hash = F.xxhash64(EVENTS.key)
        is_unique = (
            self._event_ids.groupBy(event_hash).count().where("count > 1").isEmpty()
        )
        return event_hash if is_unique else F.col(EVENTS.key)


def is_hosted_in(host: str = DEFAULT_HOST) -> Column:
    """Return a predicate matching events and results whose host country code is exactly `host`."""
    return F.col("host_country_code") == host


def with_country_name(results: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the athlete's ``country_name``. Unknown codes yield null; duplicate codes in `countries` duplicate rows."""
    country_names = countries.select(
        F.col("country_code").alias("athlete_country_code"), "country_name"
    )
    return join_lookup(results, country_names, ["athlete_country_code"])


def star_join(star: StarSchema, countries: DataFrame) -> DataFrame:
    """Join every fact row to all of its event, athlete and country attributes."""
    return with_country_name(star.results(), countries).select(
        "result_id",
        "athlete_performance",
        "athlete_average_speed",
        EVENTS.key,
        *EVENTS.attributes,
        ATHLETES.key,
        *ATHLETES.attributes,
        "country_name",
    )


def build_distance_races(star: StarSchema, countries: DataFrame) -> DataFrame:
    """Build the mart of results for events measured in kilometres or miles."""
    return with_country_name(star.results(_is_distance_race()), countries).select(
        *RESULT_MARTS["mart_distance_races"]
    )


def build_timed_races(star: StarSchema, countries: DataFrame) -> DataFrame:
    """Build the mart of results for events measured in hours."""
    return with_country_name(star.results(_is_timed_race()), countries).select(
        *RESULT_MARTS["mart_timed_races"]
    )


def build_host_country_races(
    star: StarSchema, countries: DataFrame, host: str = DEFAULT_HOST
) -> DataFrame:
    """Build the mart of results for events held in `host`. ``country_name`` is the athlete's country."""
    return with_country_name(star.results(is_hosted_in(host)), countries).select(
        *RESULT_MARTS["mart_host_country_races"]
    )


def build_mart_from_star_rows(
    name: str, star_rows: DataFrame, host: str = DEFAULT_HOST
) -> DataFrame:
    """Build any mart except the calendar from the output of `star_join`, so the marts can share one join."""
    if name not in RESULT_MARTS:
        return {
            "mart_gender_popularity": gender_popularity,
            "mart_top_countries": top_countries,
        }[name](star_rows)
    mart_filters = dict(
        zip(RESULT_MARTS, (_is_distance_race(), _is_timed_race(), is_hosted_in(host)))
    )
    return star_rows.where(mart_filters[name]).select(*RESULT_MARTS[name])


def gender_popularity(star_rows: DataFrame) -> DataFrame:
    """Aggregate finisher count and mean age by unit, event name, non-null gender and country, across all years."""
    return (
        star_rows.where(F.col("athlete_gender").isNotNull())
        .groupBy(
            "event_unit_type",
            "event_name",
            "athlete_gender",
            "athlete_country_code",
            "country_name",
        )
        .agg(
            F.count("*").alias("total_finishers"),
            F.avg(age_at_event()).alias("avg_age"),
        )
    )


def top_countries(star_rows: DataFrame) -> DataFrame:
    """Count finishers by non-null country code, unit and event name, across all years."""
    return (
        star_rows.where(F.col("athlete_country_code").isNotNull())
        .groupBy(*TOP_COUNTRIES_KEY)
        .agg(F.count("*").alias("total_finishers"))
    )


def diff_totals(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the country mart groups whose total changed, with old and new totals. A missing group counts as 0."""
    versions = {"finishers_before": old_mart, "finishers_after": new_mart}
    return pivot_totals_by_table(versions, TOP_COUNTRIES_KEY, "total_finishers").where(
        "finishers_before != finishers_after"
    )


def cluster_by_event_name(totals_mart: DataFrame) -> DataFrame:
    """Sort partitions by event name for writing. Once dictionary encoding overflows, only adjacent names compress."""
    return totals_mart.sortWithinPartitions("event_name")


def sort_by_total_desc(totals_mart: DataFrame) -> DataFrame:
    """Sort either aggregate mart into serving order. Stored tables do not preserve order, so apply this on read.

    Most totals are small and tied. String columns break ties; otherwise one task would sort all rows sharing a total.
    """

    def sort(df: DataFrame) -> DataFrame:
        return df.orderBy(
            F.desc("total_finishers"),
            *(name for name, dtype in df.dtypes if dtype == "string"),
        )

    return shuffle_packed(totals_mart, sort)


def build_events_calendar(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each distinct event name, host and date range with its start date attributes (null if out of range)."""
    event_columns = [
        "event_name",
        "host_country_code",
        "event_start_date",
        "event_end_date",
    ]
    attributes = ["year", "quarter", "month", "month_name", "weekday_name"]
    dates = calendar.select(F.col("date").alias("event_start_date"), *attributes)
    return join_lookup(
        events.select(*event_columns).distinct(), dates, ["event_start_date"]
    ).select(*event_columns, *attributes)


def _is_distance_race() -> Column:
    return F.col("event_unit_type").isin(*DISTANCE_UNITS)


def _is_timed_race() -> Column:
    return F.col("event_unit_type") == TIMED_UNIT
