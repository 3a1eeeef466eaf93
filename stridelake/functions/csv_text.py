"""Column expressions that split CSV lines into fields and normalize headers into column names.

Spark's built-in CSV functions need the field count up front and do not report how many fields they
parsed. Both counts vary across landed files, so their lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In headers, NAME_SEPARATORS matches are replaced with "_" and NAME_NOISE matches are removed.
NAME_SEPARATORS = "[ /]+"
NAME_NOISE = "[^a-z0-9_]"

# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Commas inside quotes are not treated as delimiters."""
    quote_aware_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1), _unquote
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def column_name(header: Column) -> Column:
    """A header in snake case: ``Event distance/length`` gives ``event_distance_length``."""
    # Spark has no case folding. An uppercase round trip is equivalent for Latin letters (U+00DF becomes "ss"), except
    # for dotless i, which is first mapped to a character stripped later. The optimizer would merge adjacent case calls.
    uppercased = F.upper(
        F.translate(F.lower(header), "\N{LATIN SMALL LETTER DOTLESS I}", "-")
    )
    return F.regexp_replace(
        F.lower(F.regexp_replace(uppercased, NAME_SEPARATORS, "_")), NAME_NOISE, ""
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
