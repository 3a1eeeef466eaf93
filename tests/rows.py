"""Helpers for building small test inputs. All names, clubs and results, including malformed ones, are synthetic."""

import csv
import datetime
import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stridelake.operators.cleaning import clean_results
from stridelake.schema import SOURCE_COLUMNS

HEADER = (
    "Year of event,Event dates,Event name,Event distance/length,Event number of finishers,Athlete performance,"
    "Athlete club,Athlete country,Athlete year of birth,Athlete gender,Athlete age category,Athlete average speed,"
    "Athlete ID"
)

RAW_SCHEMA = pa.schema(
    dict.fromkeys([*SOURCE_COLUMNS, "source_file"], pa.string())
    | {"ingestion_timestamp": pa.timestamp("us", "UTC")}
)
SCHEMAS = {
    "race_results": RAW_SCHEMA,
    "late_results": RAW_SCHEMA,
    "landing_lines": pa.schema(
        [
            ("source_file", pa.string()),
            ("line_no", pa.int64()),
            ("line_text", pa.string()),
        ]
    ),
    "country_codes": pa.schema(
        [("country_code", pa.string()), ("country_name", pa.string())]
    ),
}

EDGE_CASE_VALUES = {
    "year_of_event": [
        "2021.0",
        " 2021",
        "1899",
        "1900",
        "2021/22",
        "+2024",
        "9" * 9,
        "9" * 10,
        "2021\n",
        "٢٠٢١",
    ],
    "event_dates": [
        "31.02.2021",
        "30.04.-2.05.2021",
        "31.12.2020-01.01.2021",
        "5.6.2021",
        "01.01.0000",
        "105.06.2091",
    ],
    "event_name": [
        "No Host",
        "A (Night) (SWE)",
        "A (SWE",
        "(SWE)",
        " Pad ( swe )",
        "A\nB (ß)",
        "🏃 (SWE)",
        "ｚ (SWE)",
    ],
    "event_distance_length": [
        "0km",
        "7.35km",
        "52,7KM",
        "360min",
        "24h",
        "6d",
        "km",
        "999999999mi",
        "9" * 60 + "km",
    ],
    "athlete_performance": [
        "0:00:00",
        "1d 02:03:04 h",
        "7:61:61",
        "7:41:09 h ",
        "7:41:09\th",
        ":",
        "9" * 12 + ":1:1",
    ],
    "event_number_of_finishers": ["0", " 7", "1000000000", "9"],
    "athlete_club": ['Club "A", B', "x" * 20_000],
    "athlete_country": [" sve ", "xxx", "ACT", "   ", "\N{NO-BREAK SPACE}SWE", "NOR"],
    "athlete_year_of_birth": ["1978.9", "19??", "-999999999", "1e3", "0.0", "2078"],
    "athlete_gender": ["W", "m", " M"],
    "athlete_age_category": ["WU23"],
    "athlete_average_speed": ["8,42", "00:07:08", "6.56", "NaN"],
    "athlete_id": ["1_7:41:09", "99999999999999999", " 1"],
}


def result(athlete_id="1", day=1, **changes):
    """Return a valid raw row ingested on the given day of January 2024, with optional field overrides."""
    defaults = {
        "year_of_event": "2021",
        "event_dates": "05.06.2021",
        "event_name": "Fen Loop (SWE)",
        "event_distance_length": "50km",
        "event_number_of_finishers": "10",
        "athlete_performance": "7:41:09 h",
        "athlete_club": None,
        "athlete_country": "SWE",
        "athlete_year_of_birth": "1978.0",
        "athlete_gender": "M",
        "athlete_age_category": "M40",
        "athlete_average_speed": "6.505",
        "athlete_id": athlete_id,
        "source_file": f"day{day}.csv",
        "ingestion_timestamp": datetime.datetime(
            2024, 1, day, 23, 30, tzinfo=datetime.UTC
        ),
    }
    return defaults | changes


def make_edge_case_results():
    """Return one row per edge-case, empty or null value, plus an all-null row and exact and conflicting duplicates."""
    overrides = [
        (name, value)
        for name, edge_values in EDGE_CASE_VALUES.items()
        for value in [*edge_values, "", None]
    ]
    rows = [
        result(f"odd{i}") | {name: value} for i, (name, value) in enumerate(overrides)
    ]
    timed_performances = [
        "181.250 km",
        "99.5 mi",
        "181.2 KM",
        "0.000 km",
        "12 mi ",
        "km",
        "24:00:00",
    ]
    rows += [
        result(f"timed{text}", event_distance_length="24h", athlete_performance=text)
        for text in timed_performances
    ]
    rows += [result() | dict.fromkeys(SOURCE_COLUMNS), *[result("copied")] * 50]
    rows += [result("refused", athlete_country="XXX"), result("refused", day=2)]
    return rows + [
        result("tied", athlete_country=code) for code in (None, "SWE", "NOR")
    ]


def csv_line(row, columns=SOURCE_COLUMNS):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([row[name] for name in columns])
    return buffer.getvalue()


def write_landing_file(folder, file_name, *lines):
    """Write a CSV file from any mix of raw text lines and row dicts."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else csv_line(line)}\n" for line in lines
    )
    Path(folder, file_name).write_text(text, encoding="utf-8")


def make_landing_lines(file_name, *lines):
    """Return the ``landing_lines`` rows for one file."""
    return [
        {"source_file": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def write_raw(path, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, RAW_SCHEMA), path)


def write_data_folder(folder, extending=None, **tables):
    """Write all four input tables as Parquet, appending the given rows to those in the ``extending`` folder, if set."""
    for name, schema in SCHEMAS.items():
        existing_rows = (
            pq.read_table(f"{extending}/{name}.parquet").to_pylist()
            if extending
            else []
        )
        pq.write_table(
            pa.Table.from_pylist(existing_rows + tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def make_raw_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, RAW_SCHEMA))


def make_silver_df(spark, rows):
    return clean_results(make_raw_df(spark, rows))


def format_duration(seconds):
    return f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def values(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
