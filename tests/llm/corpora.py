"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.sources.workspace import materialize
from tests.compare import get_physical_plan

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b \x00",
    "ÉCOLE École K İ ΟΔΟΣ. ß ﻿😀 x",
    "a " * 300,
)

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = "words spans count start end block shingle host score length content text_hash label findings a.b".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def assign_ids(texts) -> list[tuple[int, str | None]]:
    """Pair the texts with shuffled IDs, including negative IDs and IDs that exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(len(texts)).sample(range(-3, len(texts)), len(texts))
    return [
        (doc_id << 33 if doc_id % 5 == 0 else doc_id, text)
        for doc_id, text in zip(ids, texts)
    ]


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a DataFrame from the rows, with extra columns named after `CONFLICTING_COLUMN_NAMES`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return materialize(df.coalesce(3)).withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def frozen(value):
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(frozen, df.collect()))
    expected_counts = Counter(map(frozen, expected))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
