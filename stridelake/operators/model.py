"""The fact table and the dimensions of the star schema."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.text import hash_key
from stridelake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_events
from stridelake.operators.dedup import keep_first
from stridelake.operators.joins import join_null_safe
from stridelake.schema import CHANGED_IN, DELIVERY_COLUMN, EVENT_BUCKETS, RESULT_KEY

CALENDAR_START = datetime.date(1900, 1, 1)
CALENDAR_END = datetime.date(2030, 12, 31)

_MISMATCHED_ID = "_odd_result_id"


@dataclass(frozen=True)
class Dimension:
    """A dimension that keeps the highest-ranked silver row for each key.

    Rows are ranked by `recency` and then by `attributes`, with nulls lowest. Values from different rows are never
    combined. Taking the maximum is order-independent and idempotent, so merging deliveries in any order, or twice,
    gives the same table as a full rebuild. To support this, `recency` columns are stored as ``latest_<name>``.
    """

    key: str
    attributes: Sequence[str]
    recency: Sequence[str] = ()
    mostly_repeats: bool = False

    def build(self, silver: DataFrame) -> DataFrame:
        """Build the dimension in its storage schema, with one row per key, including the null key."""
        return self._greatest(self._candidates(silver))

    def merge(self, stored: DataFrame, new_silver: DataFrame) -> DataFrame:
        """Upsert new silver rows into the stored dimension without rereading earlier silver rows."""
        return self._greatest(stored.unionByName(self._candidates(new_silver)))

    def merge_tracked(
        self,
        stored: DataFrame | None,
        silver: DataFrame,
        bucket: Column,
        write_id: int,
        full_refresh: bool = False,
    ) -> DataFrame:
        """Upsert like `merge`, also tracking each key's result buckets and the `write_id` that last changed it.

        With `full_refresh`, `silver` is the complete dataset and the stored rows are used only for change detection.
        """
        row_struct = F.struct(*self._compared()).alias("row")
        recency = {f"latest_{name}": F.col(name) for name in self.recency}
        candidates = silver.withColumns(recency).select(
            self.key, row_struct, bucket.alias("bucket")
        )
        tracking = {CHANGED_IN: F.lit(write_id)}
        aggregates = [
            F.max("row").alias("row"),
            F.collect_set("bucket").alias(EVENT_BUCKETS),
        ]
        if stored is not None:
            retained_columns = (
                ()
                if full_refresh
                else (row_struct, F.explode(EVENT_BUCKETS).alias("bucket"))
            )
            previous = stored.select(
                self.key,
                F.struct(*self.attributes).alias("before"),
                CHANGED_IN,
                *retained_columns,
            )
            candidates = candidates.unionByName(previous, allowMissingColumns=True)
            aggregates += [
                F.max("before").alias("before"),
                F.max(CHANGED_IN).alias(CHANGED_IN),
            ]
            is_unchanged = F.col("before") == F.struct(
                *(f"row.{name}" for name in self.attributes)
            )
            tracking = {
                CHANGED_IN: F.when(is_unchanged, F.col(CHANGED_IN)).otherwise(write_id)
            }
        merged = (
            candidates.groupBy(self.key)
            .agg(*aggregates)
            .where("row IS NOT NULL")
            .withColumns(tracking)
        )
        return merged.select(
            self.key,
            *(f"row.{name}" for name in (*self.attributes, *recency)),
            EVENT_BUCKETS,
            CHANGED_IN,
        )

    def published(self, stored: DataFrame) -> DataFrame:
        """Select the key and attributes, dropping the metadata columns used only for merging."""
        return stored.select(self.key, *self.attributes)

    def changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the rows of `new` with a ``change_type`` of ``inserted``, ``updated`` or ``unchanged``."""
        current = F.struct(*self.attributes)
        before = F.col("before")
        previous = old.select(self.key, current.alias("before"))
        joined = join_null_safe(self.published(new), previous, [self.key], "left")
        change_type = (
            F.when(before.isNull(), "inserted")
            .when(before == current, "unchanged")
            .otherwise("updated")
        )
        return joined.withColumn("change_type", change_type).drop("before")

    def _candidates(self, silver: DataFrame) -> DataFrame:
        recency = (F.col(name).alias(f"latest_{name}") for name in self.recency)
        candidates = silver.select(self.key, *self.attributes, *recency)
        # Removing duplicates with a hash aggregate is much cheaper than sorting them.
        return candidates.distinct() if self.mostly_repeats else candidates

    def _compared(self) -> list[str]:
        return [*(f"latest_{name}" for name in self.recency), *self.attributes]

    def _greatest(self, df: DataFrame) -> DataFrame:
        return keep_first(
            df, [self.key], [F.desc_nulls_last(name) for name in self._compared()]
        )


EVENTS = Dimension(
    key="event_id",
    attributes=(
        "event_unit_type",
        "event_name",
        "event_start_date",
        "event_end_date",
        "year_of_event",
        "event_number_of_finishers",
        "event_distance_value",
        "event_distance_km",
        "host_country_code",
    ),
    mostly_repeats=True,
)

ATHLETES = Dimension(
    key="athlete_id",
    attributes=(
        "athlete_year_of_birth",
        "athlete_gender",
        "athlete_country_code",
        "athlete_age_category",
    ),
    recency=("year_of_event",),
)


def build_event_dimension(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the event dimension directly from raw rows, which is cheaper than going through silver."""
    return replace(EVENTS, mostly_repeats=False).build(clean_events(raw, rules))


def with_result_id(results: DataFrame) -> DataFrame:
    """Add ``result_id``, the hash of the result's key."""
    return results.withColumn("result_id", hash_key(*RESULT_KEY))


def compress_result_id(results: DataFrame, just_hashed: bool = False) -> DataFrame:
    """Drop ``result_id``, which is larger than the rest of a fact row, wherever it can be recomputed from the key.

    An id that does not match the hash of its key, as in a corrupted table, is kept so that `restore_result_id`
    is lossless. Set `just_hashed` to skip this check when the ids were just computed from the keys.
    """
    is_mismatched = (
        F.lit(False)
        if just_hashed
        else ~F.col("result_id").eqNullSafe(hash_key(*RESULT_KEY))
    )
    return results.withColumn(
        _MISMATCHED_ID, F.when(is_mismatched, F.struct("result_id"))
    ).drop("result_id")


def restore_result_id(compressed: DataFrame) -> DataFrame:
    """Reverse `compress_result_id`, restoring ``result_id`` as the first column."""
    result_id = F.when(F.isnull(_MISMATCHED_ID), hash_key(*RESULT_KEY)).otherwise(
        F.col(_MISMATCHED_ID)["result_id"]
    )
    return compressed.select(result_id.alias("result_id"), "*").drop(_MISMATCHED_ID)


def select_fact_inputs(silver: DataFrame) -> DataFrame:
    """Select only the columns needed for `build_fact_rows` and bucketing. Micro-batches read every selected column."""
    lineage = [DELIVERY_COLUMN] if DELIVERY_COLUMN in silver.columns else []
    return silver.select(*RESULT_KEY, "athlete_average_speed", "event_name", *lineage)


def build_fact_rows(silver: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build one fact row per silver row, keeping the delivery column if present. Supports streaming DataFrames."""
    lineage = [DELIVERY_COLUMN] if DELIVERY_COLUMN in silver.columns else []
    return with_result_id(silver).select(
        "result_id", *RESULT_KEY, "athlete_average_speed", *lineage, *extra_columns
    )


def calendar(
    spark: SparkSession,
    start: datetime.date = CALENDAR_START,
    end: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, with one row per day from `start` to `end` inclusive."""
    epoch = datetime.date(1970, 1, 1)
    epoch_days = spark.range(
        (start - epoch).days, (end - epoch).days + 1, numPartitions=1
    )
    return with_day_attributes(
        epoch_days.selectExpr("date_from_unix_date(int(id)) AS date")
    )


def with_day_attributes(dates: DataFrame) -> DataFrame:
    """Add calendar attributes directly after the ``date`` column. Weekdays are numbered from Monday = 1."""
    return dates.selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day_of_month",
        "quarter(date) AS quarter",
        "weekday(date) + 1 AS weekday_number",
        "date_format(date, 'EEEE') AS weekday_name",
        "date_format(date, 'MMMM') AS month_name",
        "year(date) * 10000 + month(date) * 100 + day(date) AS date_id",
        *(name for name in dates.columns if name != "date"),
    )
