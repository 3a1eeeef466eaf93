"""Normalize column names to the warehouse's naming conventions."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.csv_text import NAME_NOISE, NAME_SEPARATORS

# Bronze columns that are renamed or dropped in silver.
RENAMED_COLUMNS = {
    "event_distance_length": "event_distance",
    "athlete_country": "athlete_country_code",
}
DROPPED_COLUMNS = (
    "athlete_club",
    "_rescued_data",
    "ingestion_timestamp",
    "source_file",
)


def to_snake_case(header: str) -> str:
    """Convert a schema field name to snake case, using the same rules as `csv_text.column_name`."""
    underscored = re.sub(NAME_SEPARATORS, "_", header.casefold())
    return re.sub(NAME_NOISE, "", underscored)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case. Raises ValueError if the new names collide."""
    names = [to_snake_case(header) for header in df.columns]
    name_counts = Counter(names)
    if colliding_headers := [
        header for header, name in zip(df.columns, names) if name_counts[name] > 1
    ]:
        raise ValueError(f"These headers collide in snake case: {colliding_headers}")
    return df.toDF(*names)


def conform_columns(
    df: DataFrame,
    rename_map: Mapping[str, str] = RENAMED_COLUMNS,
    drop_columns: Sequence[str] = DROPPED_COLUMNS,
) -> DataFrame:
    """Drop and rename columns if present. A renamed column overwrites any existing column with its new name."""
    overwritten_columns = [new for old, new in rename_map.items() if old in df.columns]
    return df.drop(*drop_columns, *overwritten_columns).withColumnsRenamed(
        dict(rename_map)
    )


def conformed_name(name: Column) -> Column:
    """Map a column name to its name after `conform_columns`, or to null if the column is dropped."""
    new_names = (F.when(name == old, new) for old, new in RENAMED_COLUMNS.items())
    return F.when(~name.isin(*DROPPED_COLUMNS), F.coalesce(*new_names, name))
