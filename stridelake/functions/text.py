"""Strict numeric parsing and hash key helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def read_year(text: Column) -> Column:
    """Parse a year as an integer. Exports often format years as ``1978.0``, so any fraction is truncated."""
    is_year = text.rlike(anchor_pattern(r" *[+-]?[0-9]{1,9}(?:\.[0-9]*)? *"))
    return F.when(is_year, F.substring_index(text, ".", 1).cast("int"))


def parse_count(text: Column) -> Column:
    """Parse a string of one to nine digits as a bigint. Returns null for anything else."""
    return F.when(text.rlike(anchor_pattern("[0-9]{1,9}")), text.cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double. Returns null for exponents, decimal commas and ``NaN``."""
    return F.when(
        text.rlike(anchor_pattern(r" *[+-]?[0-9]{1,18}(?:\.[0-9]*)? *")),
        text.cast("double"),
    )


def concat_key(*parts: Column | str) -> Column:
    """Join the key parts with ``_``. Null parts are skipped along with their separator."""
    return F.concat_ws("_", *parts)


def hash_key(*parts: Column | str) -> Column:
    """Return the SHA-256 of `concat_key`, a deterministic surrogate key that needs no sequence generator."""
    return F.sha2(concat_key(*parts), 256)


def pack_key(key: Column) -> Column:
    """Encode a `hash_key` as 32 raw bytes. Other strings are prefixed with 33 zero bytes to avoid collisions."""
    fallback = F.concat(F.lit(bytes(33)), key.cast("binary"))
    return F.when(key.rlike(anchor_pattern("[0-9a-f]{64}")), F.unhex(key)).otherwise(
        fallback
    )


def unpack_key(packed: Column) -> Column:
    """Decode a key encoded by `pack_key`."""
    return F.when(F.length(packed) == 32, F.lower(F.hex(packed))).otherwise(
        F.substr(packed, F.lit(34)).cast("string")
    )
