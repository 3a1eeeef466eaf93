"""Parse many CSV files with different headers at once from a DataFrame of raw lines.

Spark's CSV source applies one schema to all files and maps fields by position, so a reordered header
silently shifts values. This module finds each file's header by aggregation, joins it to the file's lines
and maps fields by name. A file's lines may span any number of partitions.

The input DataFrame has the columns ``source_path`` (identifies the file), ``line_no`` (any value that
orders the lines of a file) and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.csv_text import column_name, split_line
from stridelake.functions.text import anchor_pattern
from stridelake.operators.columns import conformed_name
from stridelake.operators.joins import join_lookup
from stridelake.schema import (
    BUCKET,
    DELIVERY_COLUMN,
    LOAD_METADATA_COLUMNS,
    SOURCE_COLUMNS,
    WRITE,
)
from stridelake.sources.workspace import materialize

# Ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Prefix for source columns that collide with a load metadata column. Snake-case names never contain a dash.
_COLLISION_PREFIX = "csv-"
_METADATA_COLUMNS = (*LOAD_METADATA_COLUMNS, DELIVERY_COLUMN, WRITE, BUCKET)


def find_headers(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file that has one, parsed into ``headers`` and ``column_names``.

    ``source_file``, the file name shown in reports, is initialized to the file's path.
    """
    # Including a collect aggregate makes Spark use hash aggregation, keeping one candidate per file.
    # With only ``min_by`` on a string column, it would sort all lines.
    source_file = F.collect_set("source_path")[0].alias("source_file")
    return (
        _drop_blank_lines(lines)
        .groupBy("source_path")
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.min_by("line_text", "line_no").alias("header_line"),
            source_file,
        )
        .withColumn("headers", split_line(F.col("header_line")))
        .withColumns(
            {
                "source_path": F.col("source_file"),
                "column_names": F.transform("headers", column_name),
            }
        )
    )


def parse_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line into string columns, one per source column and per additional header name.

    Empty and missing fields become null. For duplicate names, the leftmost field is used. A line whose field
    count differs from its header's is parsed as far as possible and also preserved in ``rescued_line``.
    """
    names = _collect_column_names(headers)
    layouts = headers.select(
        "source_path",
        "source_file",
        "header_line_no",
        F.size("column_names").alias("expected_fields"),
        F.transform(
            F.lit(names),
            lambda name: F.array_position("column_names", name).cast("int") - 1,
        ).alias("places"),
    )
    return _split_data_lines(lines, layouts).selectExpr(
        *(
            f"nullif(get(fields, places[{i}]), '') AS `{_escape_reserved_name(name)}`"
            for i, name in enumerate(names)
        ),
        "if(size(fields) = expected_fields, NULL, line_text) AS rescued_line",
        "expected_fields",
        "source_file",
        "source_path",
    )


def map_header_names(headers: DataFrame) -> DataFrame:
    """Map each file's header fields to their bronze and silver column names, and flag name collisions."""
    name = F.col("column_name")
    return _explode_header_fields(headers).select(
        "source_file",
        (F.col("place") + 1).alias("column_no"),
        F.get("headers", "place").alias("header"),
        name,
        (
            F.size("column_names") - F.size(F.array_remove("column_names", name)) > 1
        ).alias("collides"),
        conformed_name(name).alias("conformed_name"),
    )


def infer_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header field."""
    type_ranks = (
        _split_data_lines(lines, headers.select("source_path", "header_line_no"))
        .select("source_path", F.posexplode("fields").alias("place", "value"))
        .where(F.col("value") != "")
        .groupBy("source_path", "place")
        .agg(
            F.max(_type_rank(F.col("value"))).alias("type_rank"),
            F.count("*").alias("value_count"),
        )
    )
    return (
        _explode_header_fields(headers)
        .join(type_ranks, ["source_path", "place"], "left")
        .select(
            "source_file",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.coalesce(
                F.get(F.lit(list(INFERRED_TYPES)), "type_rank"), F.lit("string")
            ).alias("inferred_type"),
            F.zeroifnull("value_count").alias("value_count"),
        )
    )


def profile_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the inferred type, row, null and distinct counts, and summary statistics per file name and header field.

    Distinct values are counted after casting to the inferred type, and null counts as one value. String columns get
    a min and max. Numeric values get a min, max, mean and standard deviation, regardless of the column's type.
    Lines are scanned once and aggregated into value counts, so each is parsed only once.
    """
    keys = ["source_file", "place"]
    value = F.col("value")
    rank = INFERRED_TYPES.index
    fields = _split_data_lines(
        lines, headers.select("source_path", "source_file", "header_line_no")
    )
    cells = fields.select("source_file", F.posexplode("fields").alias("place", "value"))
    ranked = (
        cells.groupBy(*keys, value).count().withColumn("type_rank", _type_rank(value))
    )
    value_counts = materialize(
        ranked.withColumn(
            "number", F.when(F.col("type_rank") < rank("string"), value.cast("double"))
        )
    )

    non_empty = value_counts.where(value != "")
    numeric_count = F.sum(F.when(F.isnotnull("number"), F.col("count")))
    summary = non_empty.groupBy(*keys).agg(
        F.max("type_rank").alias("widest"),
        (F.sum(F.col("number") * F.col("count")) / numeric_count).alias("mean"),
    )
    is_text = F.col("widest") == rank("string")
    is_double = F.col("widest") == rank("double")
    text = F.when(is_text, value)
    deviation = F.col("number") - F.col("mean")
    typed = F.struct(
        text,
        F.when(is_double, F.col("number")),
        F.when(~is_text & ~is_double, value.try_cast("bigint")),
    )
    column_stats = (
        join_lookup(non_empty, materialize(summary), keys)
        .groupBy(*keys)
        .agg(
            F.get(F.lit(list(INFERRED_TYPES)), F.max("widest")).alias("inferred_type"),
            F.sum("count").alias("value_count"),
            F.count_distinct(typed).alias("distinct_values"),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max("mean").alias("mean_number"),
            F.sqrt(
                F.try_divide(F.sum(F.col("count") * deviation**2), numeric_count - 1)
            ).alias("stddev_number"),
        )
    )
    row_counts = (
        value_counts.where("place = 0")
        .groupBy("source_file")
        .agg(F.sum("count").alias("row_count"))
    )
    names = (
        _explode_header_fields(headers)
        .groupBy(*keys)
        .agg(F.min("column_name").alias("column_name"))
    )
    null_count = F.zeroifnull("row_count") - F.zeroifnull("value_count")
    return (
        names.join(row_counts, "source_file", "left")
        .join(column_stats, keys, "left")
        .select(
            "source_file",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
            F.zeroifnull("row_count").alias("row_count"),
            null_count.alias("null_count"),
            (F.zeroifnull("distinct_values") + F.least(null_count, F.lit(1))).alias(
                "distinct_count"
            ),
            *(
                "min_text",
                "max_text",
                "min_number",
                "max_number",
                "mean_number",
                "stddev_number",
            ),
        )
    )


def find_malformed_lines(bronze: DataFrame) -> DataFrame:
    """Return the rescued lines of a bronze table with their expected and actual field counts."""
    line = F.col("rescued_line")
    found_fields = F.size(split_line(line)).alias("found_fields")
    return bronze.where(line.isNotNull()).select(
        "source_file", line, "expected_fields", found_fields
    )


def summarize_column_history(bronze: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the first file, file count, and non-null and null row counts for each column found in a header."""
    data_columns = [name for name in bronze.columns if name not in _METADATA_COLUMNS]
    count_exprs = ", ".join(
        f"'{name.removeprefix(_COLLISION_PREFIX)}', count(`{name}`)"
        for name in data_columns
    )
    completeness = (
        bronze.selectExpr(f"map({count_exprs}) AS filled", "count(*) AS all_rows")
        .select(F.explode("filled").alias("column_name", "filled_rows"), "all_rows")
        .selectExpr("column_name", "filled_rows", "all_rows - filled_rows AS null_rows")
    )
    column_sources = (
        _explode_header_fields(headers)
        .groupBy("column_name")
        .agg(
            F.min("source_file").alias("first_file"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )
    return column_sources.join(completeness, "column_name")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.trim("line_text") != "")


def _split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    with_layout = join_lookup(
        _drop_blank_lines(lines), layouts, ["source_path"], "inner"
    )
    return with_layout.where("line_no != header_line_no").withColumn(
        "fields", split_line(F.col("line_text"))
    )


def _explode_header_fields(headers: DataFrame) -> DataFrame:
    return headers.select(
        "*", F.posexplode("column_names").alias("place", "column_name")
    )


def _collect_column_names(headers: DataFrame) -> list[str]:
    """Return the load's column names. Snake-case names contain no quotes, so they are safe in SQL expressions."""
    name_rows = headers.select(F.explode("column_names")).distinct().collect()
    extra_columns = {name for (name,) in name_rows} - {"", *SOURCE_COLUMNS}
    return [*SOURCE_COLUMNS, *sorted(extra_columns)]


def _escape_reserved_name(name: str) -> str:
    return _COLLISION_PREFIX + name if name in _METADATA_COLUMNS else name


def _type_rank(value: Column) -> Column:
    """Return the `INFERRED_TYPES` index of a value's narrowest type. Uses range checks, as failed casts are slow."""
    number = value.try_cast("decimal(38,0)")
    rank = INFERRED_TYPES.index
    integer_rank = (
        F.when(
            (F.length(value) < 10) | number.between(-(2**31), 2**31 - 1), rank("int")
        )
        .when(number.between(-(2**63), 2**63 - 1), rank("bigint"))
        .otherwise(rank("double"))
    )
    return (
        F.when(
            ~value.rlike(
                anchor_pattern(r"[+-]?[0-9]++(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]+)?")
            ),
            rank("string"),
        )
        .when(value.rlike(anchor_pattern("[+-]?[0-9]++")), integer_rank)
        .otherwise(rank("double"))
    )
