"""Gold layer jobs, each of which rebuilds one dimension or mart from the raw results."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import detail_dimensions, marts
from stridelake.operators.cleaning import clean_results
from stridelake.operators.model import ATHLETES, calendar, build_event_dimension
from stridelake.schema import DEFAULT_HOST
from stridelake.sources.inputs import country_codes, race_results
from stridelake.sources.landing import read_csv
from stridelake.sources.store import Store
from stridelake.warehouse.incremental import Warehouse
from stridelake.warehouse.rebuild import RebuiltLayers
from stridelake.warehouse.restore import restore_lookup_file


def dim_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the event dimension: one row per event name and year."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish("dim_events", build_event_dimension(layers.raw))


def dim_athlete(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the athlete dimension: one row per athlete, as of their latest season."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish(
        "dim_athlete", ATHLETES.published(ATHLETES.build(clean_results(layers.raw)))
    )


def dim_races(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the race dimension, which has a finer grain than the event dimension: each distance is a separate row."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish(
        "dim_races", detail_dimensions.races(clean_results(layers.raw))
    )


def dim_athlete_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the athlete history dimension, for point-in-time reporting of results by country and age group."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish(
        "dim_athlete_history",
        detail_dimensions.build_athlete_history(clean_results(layers.raw)),
    )


def dim_country(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the country lookup from its CSV file into bronze, and publish it unchanged as a dimension."""
    warehouse = Warehouse(store or Store.fresh(spark))
    warehouse.load_countries(
        read_csv(
            spark, restore_lookup_file(country_codes(spark, data_dir)), multi_line=True
        )
    )
    return warehouse.read("dim_country")


def star_join(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Denormalise the fact table by joining it to the event, athlete and country dimensions."""
    return marts.star_join(
        RebuiltLayers(race_results(spark, data_dir), store).star(),
        country_codes(spark, data_dir),
    )


def mart_distance_races(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the mart of fixed-distance race results."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish(
        "mart_distance_races",
        marts.build_distance_races(layers.star(), country_codes(spark, data_dir)),
    )


def mart_timed_races(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the mart of results in races over a fixed number of hours."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    return layers.publish(
        "mart_timed_races",
        marts.build_timed_races(layers.star(), country_codes(spark, data_dir)),
    )


def mart_host_country_races(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Rebuild the mart of results in one host country, which feeds the dashboard."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    mart_df = marts.build_host_country_races(
        layers.star(), country_codes(spark, data_dir), host
    )
    return layers.publish("mart_host_country_races", mart_df)


def mart_events_calendar(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the mart of events with the calendar attributes of their start date."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    # Every event just built from silver has results, so there is no need to filter against the fact table.
    return layers.publish(
        "mart_events_calendar",
        marts.build_events_calendar(build_event_dimension(layers.raw), calendar(spark)),
    )


def mart_gender_popularity(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the mart of finishers and mean age per event, gender and country. Returns rows by descending total."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    mart_df = marts.gender_popularity(
        marts.star_join(layers.star(), country_codes(spark, data_dir))
    )
    return marts.sort_by_total_desc(
        layers.publish("mart_gender_popularity", marts.cluster_by_event_name(mart_df))
    )


def mart_top_countries(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the mart of finishers per country and event. Returns rows by descending total."""
    layers = RebuiltLayers(race_results(spark, data_dir), store)
    mart_df = marts.top_countries(
        marts.star_join(layers.star(), country_codes(spark, data_dir))
    )
    return marts.sort_by_total_desc(
        layers.publish("mart_top_countries", marts.cluster_by_event_name(mart_df))
    )
