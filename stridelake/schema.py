"""Column names and keys shared across the warehouse layers."""

# Columns of a result file, in their default order. Bronze stores all of them as strings.
SOURCE_COLUMNS = (
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distance_length",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "athlete_id",
)

# Metadata columns added to each CSV row during ingestion.
LOAD_METADATA_COLUMNS = (
    "rescued_line",
    "expected_fields",
    "source_file",
    "source_path",
    "ingestion_timestamp",
)

# Sequence number of a bronze load, starting at 1. It is propagated to silver and the fact table.
DELIVERY_COLUMN = "delivery"

# Partition columns of the silver and gold tables in an incremental warehouse.
WRITE, BUCKET = "storage_write", "storage_bucket"

# Stored per athlete: the buckets holding their results, and the silver commit that last changed their attributes.
EVENT_BUCKETS = "event_buckets"
CHANGED_IN = "changed_in"

SILVER_COLUMNS = (
    "year_of_event",
    "event_name",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_country_code",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "athlete_id",
    "host_country_code",
    "event_unit_type",
    "event_distance_value",
    "event_distance_km",
    "event_start_date",
    "event_end_date",
    "event_id",
)

RESULT_KEY = ("event_id", "athlete_id", "athlete_performance")

# An event is identified by name and year. It can include several races, which differ in unit or length.
RACE_KEY = ("event_id", "event_unit_type", "event_distance_value")

# A course is identified by event name and distance, across all years.
COURSE_KEY = ("event_name", "event_distance_km")

# Default host country for the dashboard.
DEFAULT_HOST = "SWE"
