"""Clean and deduplicate raw results to build the silver table.

Cleaning requires one shuffle. Before it, only the deduplication key is computed and invalid rows are
dropped. Other columns are parsed after deduplication, and only if the query reads them. Large inputs
are first counted by event so that each event is processed by one task and stored contiguously; very
large events are split across tasks. Every step except deduplication also supports streaming DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions import athletes, dates, events, performance
from stridelake.functions.text import hash_key, concat_key, read_year
from stridelake.operators.columns import conform_columns
from stridelake.operators.dedup import aggregate_first_and_count, keep_first
from stridelake.operators.gathering import TASK_ID, apply_by_group
from stridelake.schema import (
    BUCKET,
    DELIVERY_COLUMN,
    LOAD_METADATA_COLUMNS,
    RESULT_KEY,
    SILVER_COLUMNS,
    SOURCE_COLUMNS,
)

# Deduplication key for raw rows. ``_event_key`` is the string that is hashed to produce ``event_id``.
# Temporary columns start with an underscore to avoid collisions with extra columns in the source files.
DEDUP_KEY = ("athlete_id", "_clean_performance", "_event_key")

# Raw columns that describe the event rather than the athlete.
_EVENT_LABEL_COLUMNS = (
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distance_length",
    "event_number_of_finishers",
)

_SORT_KEY = "__sort_key"

# Takes the name of a column holding an event name or key string and returns the event's bucket expression.
BucketFn = Callable[[str], Column]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options that can be configured per warehouse.

    `event_key_columns` are the raw columns that identify an event together with its cleaned name.
    `standard_hosts` trims host codes and resolves their aliases, as is always done for athlete country codes.
    """

    earliest_year: int = 1900
    placeholder_countries: Sequence[str] = athletes.PLACEHOLDER_COUNTRIES
    country_aliases: Mapping[str, str] = field(
        default_factory=athletes.COUNTRY_ALIASES.copy
    )
    event_key_columns: Sequence[str] = ("year_of_event",)
    cross_period_dates: bool = False
    standard_hosts: bool = False

    def host(self, code: Column) -> Column:
        """Return the host country code, standardized if `standard_hosts` is set. Host codes are never rejected."""
        return (
            athletes.standard_country(code, (), self.country_aliases)
            if self.standard_hosts
            else code
        )

    def country(self, code: Column) -> Column:
        """Return the standardized athlete country code, or null if the code is rejected."""
        return athletes.standard_country(
            code, self.placeholder_countries, self.country_aliases
        )

    def refusal(self) -> Column:
        """Return the reason a valid raw row is rejected from silver (``year`` or ``country``), or null if accepted."""
        is_year_accepted = (
            read_year(F.col("year_of_event")) >= self.earliest_year
        ).eqNullSafe(True)
        return F.when(~is_year_accepted, "year").when(
            self.country(F.col("athlete_country")).isNull(), "country"
        )


DEFAULT_RULES = CleaningRules()


def clean_results(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    bucket_fn: BucketFn | None = None,
) -> DataFrame:
    """Build the silver table by deduplicating, parsing and standardizing the valid results.

    Only the earliest record of each result is considered. If its year or country is rejected, the result is
    dropped even if a later duplicate would pass, so loading more data never changes an earlier outcome.
    With `bucket_fn`, the output is laid out for writing by bucket.
    """
    return to_silver(deduplicate_results(raw_df, rules, bucket_fn), rules)


def clean_events(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the event columns of `clean_results`, parsed once per distinct set of labels instead of once per result."""
    accepted_df = deduplicate_results(raw_df, rules).where(rules.refusal().isNull())
    labels_df = accepted_df.select(
        "_event_key", "event_unit_type", *_EVENT_LABEL_COLUMNS
    ).distinct()
    keyed_df = labels_df.withColumns(
        {
            "event_id": hash_key("_event_key"),
            "year_of_event": read_year(F.col("year_of_event")),
        }
    )
    return _with_event_attributes(conform_columns(keyed_df), rules).drop(
        "_event_key", "event_distance", "event_dates"
    )


def filter_valid_results(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep raw rows whose performance matches the race's unit, adding ``event_unit_type`` and the `DEDUP_KEY` columns."""
    return with_dedup_key(raw_df, rules).where("_is_valid").drop("_is_valid")


def deduplicate_results(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    bucket_fn: BucketFn | None = None,
) -> DataFrame:
    """Filter as in `filter_valid_results`, then keep the earliest-arriving record of each result."""

    def deduplicate(keyed_df: DataFrame) -> DataFrame:
        valid_df = _with_sort_key(keyed_df.where("_is_valid").drop("_is_valid"))
        return keep_first(
            valid_df, [_SORT_KEY, *DEDUP_KEY, TASK_ID], arrival_order(raw_df)
        ).drop(_SORT_KEY)

    bucket = bucket_fn("_event_key") if bucket_fn else None
    return apply_by_group(
        with_dedup_key(raw_df, rules),
        "_event_key",
        deduplicate,
        bucket=bucket,
        folded=True,
        cut_by=DEDUP_KEY,
    )


def refused_keys(raw_df: DataFrame, rules: CleaningRules, bucket: Column) -> DataFrame:
    """Return the keys of valid results that have any record with a rejected year or country, rebalanced by bucket.

    ``event_id`` is longer than the event key string and does not compress, so it is computed after the shuffles.
    """
    rejected_df = filter_valid_results(raw_df, rules).where(rules.refusal().isNotNull())
    keys_df = (
        rejected_df.select(*DEDUP_KEY, bucket.alias(BUCKET))
        .distinct()
        .hint("rebalance", BUCKET)
    )
    return with_result_key(keys_df).select(*RESULT_KEY, BUCKET)


def event_name_and_year() -> Column:
    """Concatenate a raw row's cleaned event name and unparsed year into a key."""
    return concat_key(events.clean_event_name(F.col("event_name")), "year_of_event")


def summarize_duplicates(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each valid result's key, record count (``copies``) and earliest record's raw columns (``first``)."""
    summary_df = aggregate_first_and_count(
        _with_sort_key(filter_valid_results(raw_df, rules)),
        [_SORT_KEY, *DEDUP_KEY],
        _get_arrival_columns(raw_df),
    )
    return with_result_key(summary_df.drop(_SORT_KEY))


def arrival_order(raw_df: DataFrame) -> list[Column]:
    """Return the sort order by delivery and ingestion time. Row values break ties, so storage order never matters."""
    arrival_columns = _get_arrival_columns(raw_df)
    sort_order = [F.asc_nulls_last(name) for name in arrival_columns]
    if extra_columns := [
        f"`{name}`"
        for name in raw_df.columns
        if name not in (*arrival_columns, *LOAD_METADATA_COLUMNS)
    ]:
        # JSON gives one sort key for any number and type of columns, and adding an all-null column does not change it.
        sort_order.append(F.to_json(F.struct(*extra_columns)).asc())
    return sort_order


def to_silver(
    deduplicated_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the output of `deduplicate_results` and drop rows that the rules reject. Extra columns pass through."""
    parsed_df = (
        conform_columns(with_result_key(deduplicated_df))
        .transform(with_years)
        .transform(since_year, rules.earliest_year)
        .transform(with_standard_country, rules)
        .transform(_with_event_attributes, rules)
    )
    known_columns = {
        *SILVER_COLUMNS,
        *LOAD_METADATA_COLUMNS,
        "event_distance",
        "event_dates",
    }
    return parsed_df.select(
        *SILVER_COLUMNS,
        *(f"`{name}`" for name in parsed_df.columns if name not in known_columns),
    )


def with_dedup_key(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``event_unit_type``, ``_is_valid`` and the `DEDUP_KEY` columns, leaving the raw columns unchanged."""
    raw_performance = F.col("athlete_performance")
    return with_event_unit(raw_df).withColumns(
        {
            "_is_valid": performance.matches_unit(
                raw_performance, F.col("event_unit_type")
            ),
            "_clean_performance": performance.strip_unit(raw_performance),
            "_event_key": concat_key(
                events.clean_event_name(F.col("event_name")), *rules.event_key_columns
            ),
        }
    )


def with_result_key(keyed_df: DataFrame) -> DataFrame:
    """Convert `DEDUP_KEY` to the key stored in silver: ``event_id`` and the performance without its unit."""
    key_columns = {
        "event_id": hash_key("_event_key"),
        "athlete_performance": F.col("_clean_performance"),
    }
    return keyed_df.withColumns(key_columns).drop("_event_key", "_clean_performance")


def with_event_unit(raw_df: DataFrame) -> DataFrame:
    """Add ``event_unit_type``, parsed from the distance label."""
    return raw_df.withColumn(
        "event_unit_type", events.unit_type(F.col("event_distance_length"))
    )


def with_event_name(results: DataFrame) -> DataFrame:
    """Move the bracketed host code from ``event_name`` into ``host_country_code``."""
    label = F.col("event_name")
    return results.withColumns(
        {
            "event_name": events.clean_event_name(label),
            "host_country_code": events.extract_host_code(label),
        }
    )


def with_event_distance(results: DataFrame, label_column: str) -> DataFrame:
    """Add the distance label's numeric value and its equivalent in kilometers. Requires ``event_unit_type``."""
    label = F.col(label_column)
    return results.withColumns(
        {
            "event_distance_value": events.parse_distance_value(label),
            "event_distance_km": events.parse_distance_km(
                label, F.col("event_unit_type")
            ),
        }
    )


def with_event_dates(results: DataFrame, cross_period: bool = False) -> DataFrame:
    """Add ``event_start_date`` and ``event_end_date``, parsed from ``event_dates``."""
    parse_range = dates.cross_period_range if cross_period else dates.single_month_range
    start, end = parse_range(F.col("event_dates"))
    return results.withColumns({"event_start_date": start, "event_end_date": end})


def with_years(results: DataFrame) -> DataFrame:
    """Parse the event year and birth year as integers."""
    return results.withColumns(
        {
            name: read_year(F.col(name))
            for name in ("year_of_event", "athlete_year_of_birth")
        }
    )


def since_year(
    results: DataFrame, earliest_year: int = DEFAULT_RULES.earliest_year
) -> DataFrame:
    """Keep results whose integer event year is non-null and at least `earliest_year`."""
    return results.where(F.col("year_of_event") >= earliest_year)


def with_standard_country(
    results: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Standardize ``athlete_country_code`` and drop rows where it is missing or a placeholder."""
    code = F.col("athlete_country_code")
    return results.withColumn("athlete_country_code", rules.country(code)).where(
        code.isNotNull()
    )


def _with_event_attributes(conformed: DataFrame, rules: CleaningRules) -> DataFrame:
    with_host_df = with_event_name(conformed).withColumn(
        "host_country_code", rules.host(F.col("host_country_code"))
    )
    return with_event_dates(
        with_event_distance(with_host_df, "event_distance"), rules.cross_period_dates
    )


def _with_sort_key(valid_df: DataFrame) -> DataFrame:
    """Add a sort key shared by duplicates, with the event hash in the upper 32 bits and the result hash in the lower 32.

    Sorting by it first avoids nearly all string comparisons and clusters each event's rows, which improves
    compression in the shuffle and in silver. A very large event is still spread across tasks by the full key.
    """
    event_hash = F.xxhash64("_event_key")
    result_hash = F.xxhash64("athlete_id", "_clean_performance")
    return valid_df.withColumn(
        _SORT_KEY,
        F.shiftleft(event_hash, 32).bitwiseOR(F.shiftrightunsigned(result_hash, 32)),
    )


def _get_arrival_columns(raw_df: DataFrame) -> list[str]:
    available_columns = set(raw_df.columns)
    return [
        name
        for name in (
            DELIVERY_COLUMN,
            "ingestion_timestamp",
            *SOURCE_COLUMNS,
            "source_file",
        )
        if name in available_columns
    ]
