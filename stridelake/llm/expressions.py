"""Column expressions for text, arrays and spans. A span is a zero-based, half-open (``start``, ``end``) struct."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark would otherwise re-evaluate it on every use inside a higher-order array function.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def coalesce_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def span(start: Column, end: Column) -> Column:
    """Build a span struct from `start` and `end`."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of `values`: element ``i`` combines 0 and the first ``i`` values.

    The result has one more element than the input. The stride doubles on each pass, because appending to an array
    one element at a time would take quadratic time.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    return let(
        F.array_prepend(values.cast("array<bigint>"), F.lit(0).cast("long")),
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            scan_step,
        ),
    )


def cumulative_offsets(lengths: Column) -> Column:
    """Return the start offset of each segment after concatenation, followed by the total length."""
    return running(lengths, lambda left, right: left + right)


def gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, non-overlapping spans. Gaps may be empty."""

    def gap_before(i: Column) -> Column:
        return span(
            F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)),
            F.coalesce(F.get(spans, i)["start"], length),
        )

    return F.transform(F.sequence(F.lit(0), F.size(spans)), gap_before)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each span, with offsets in code points.

    Encoding to fixed-width UTF-32 avoids scanning from the start of the text for every span.
    """

    def decode_span(utf32: Column, s: Column) -> Column:
        span_bytes = F.substring(
            utf32,
            (4 * s["start"] + 1).cast("int"),
            (4 * (s["end"] - s["start"])).cast("int"),
        )
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: decode_span(utf32, s)),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
