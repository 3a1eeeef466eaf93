"""Pack a row's string columns into one delimited string to reduce shuffle size.

In a shuffle, each string has its own offset, length and padding. For the short strings in a result row, this
overhead is about as large as the content itself after compression.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns whose values repeat across adjacent rows come first, so that they compress as a common prefix.
_PACKED_COLUMNS = (
    "source_file",
    "event_id",
    "_event_key",
    "event_name",
    "host_country_code",
    "year_of_event",
    "event_dates",
    "event_unit_type",
    "event_distance_length",
    "event_number_of_finishers",
    "athlete_country",
    "athlete_country_code",
    "country_name",
    "athlete_gender",
    "athlete_age_category",
    "athlete_year_of_birth",
    "athlete_club",
    "athlete_id",
    "athlete_average_speed",
    "_clean_performance",
    "athlete_performance",
)

_SEPARATOR, _NULL = "\x1f", "\x1e"
_LINE, _APART = "__line", "__apart"


def shuffle_packed(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the known string columns, apply `shuffle`, and unpack. `shuffle` must repartition or sort by other columns.

    Packing is lossless: rows whose strings would not round-trip carry them in a fallback struct instead.
    Packed columns cannot be pruned, so use this only when whole rows are read downstream.
    """
    dtypes = dict(df.dtypes)
    names = [name for name in _PACKED_COLUMNS if dtypes.get(name) == "string"]
    if len(names) < 2:
        return shuffle(df)
    content = f"concat_ws(' ', {', '.join(names)})"
    is_packable = f"is_valid_utf8({content}) AND NOT (contains({content}, '{_SEPARATOR}') OR contains({content}, '{_NULL}'))"
    fields = ", ".join(f"coalesce({name}, '{_NULL}')" for name in names)
    packed = (
        df.withColumn(
            _APART, F.expr(f"if({is_packable}, NULL, struct({', '.join(names)}))")
        )
        .withColumn(
            _LINE,
            F.expr(f"if({_APART} IS NULL, concat_ws('{_SEPARATOR}', {fields}), NULL)"),
        )
        .drop(*names)
    )
    unpack_exprs = {
        name: F.expr(
            f"if({_APART} IS NULL, nullif({_LINE}[{i}], '{_NULL}'), {_APART}.{name})"
        )
        for i, name in enumerate(names)
    }
    unpacked = (
        shuffle(packed)
        .withColumn(_LINE, F.split(_LINE, _SEPARATOR))
        .withColumns(unpack_exprs)
    )
    return unpacked.select(*(f"`{name.replace('`', '``')}`" for name in df.columns))
