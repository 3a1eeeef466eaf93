"""Column expressions for athlete country codes, ages and age groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that organisers use for an unknown country.
PLACEHOLDER_COUNTRIES = ("XXX", "ACT")

# Maps local or mistyped country codes to their Olympic codes.
COUNTRY_ALIASES = {"DAN": "DEN", "IRE": "IRL", "GRB": "GBR", "SVE": "SWE", "MAD": "MDG"}

# Upper bounds of the age categories.
AGE_CATEGORY_BOUNDS = (23, 35, 40, 45, 50, 55, 60, 65, 70)


def standard_country(
    code: Column,
    placeholders: Sequence[str] = PLACEHOLDER_COUNTRIES,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
) -> Column:
    """Trim and uppercase a country code, resolve aliases, and map placeholders to null."""
    normalized = F.upper(F.trim(code))
    replacements = {**aliases, **dict.fromkeys(placeholders)}
    lookup = F.create_map(
        *(F.lit(item) for pair in replacements.items() for item in pair)
    )
    return F.when(
        normalized.isin(*replacements), lookup.cast("map<string,string>")[normalized]
    ).otherwise(normalized)


def age_at_event() -> Column:
    """Return the athlete's age as event year minus birth year. Both columns must be integers."""
    return F.col("year_of_event") - F.col("athlete_year_of_birth")


def age_category(
    gender: Column, age: Column, bounds: Sequence[int] = AGE_CATEGORY_BOUNDS
) -> Column:
    """Concatenate the gender with the smallest bound above the age, falling back to the largest bound."""
    bounds_above = (F.when(age < bound, str(bound)) for bound in sorted(bounds))
    return F.concat(
        gender, F.coalesce(*bounds_above, F.when(age.isNotNull(), str(max(bounds))))
    )


def age_band(age: Column) -> Column:
    """Bucket the age by decade, from ``0-9`` to ``90-99``. Null and out-of-range ages map to ``unknown``."""
    decade = age - age % 10
    return F.when(age.between(0, 99), F.concat_ws("-", decade, decade + 9)).otherwise(
        "unknown"
    )
