"""Estimate course speed while controlling for athlete ability."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import LookupJoin
from stridelake.operators.measures import finishes
from stridelake.schema import COURSE_KEY
from stridelake.session import run_concurrently
from stridelake.sources.workspace import materialize

ITERATIONS = 10

# Sorting this many links takes about 150 MB, which avoids spilling.
_MAX_LINKS_PER_TASK = 2_000_000

_SUM_EXPRS = ("sum(finishes) AS finishes", "sum(total) AS total")


def rate_courses(timed_results: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each course's finish count and geometric mean speed, both raw and adjusted for athlete ability.

    Log speed is modelled as a course effect plus an athlete effect. Athlete effects start at zero, then each
    set of effects is alternately updated to the mean residual of the other. Course effects are materialized to
    the shared workspace after every iteration, so losing an executor costs at most one iteration.
    """
    valid_finishes = finishes(
        timed_results, *COURSE_KEY, "athlete_id", measure="speed_kmh"
    )
    pair_totals = materialize(
        valid_finishes.where("event_name != '' AND athlete_id IS NOT NULL")
        .groupBy(*COURSE_KEY, "athlete_id")
        .agg(F.count("*").alias("finishes"), F.sum(F.log("speed_kmh")).alias("total"))
    )
    courses, multi_course_athletes = run_concurrently(
        timed_results.sparkSession,
        lambda: _with_surrogate_id(
            pair_totals.groupBy(*COURSE_KEY).agg(*map(F.expr, _SUM_EXPRS)), "course"
        ),
        lambda: _with_surrogate_id(
            pair_totals.groupBy("athlete_id").count().where("count > 1").drop("count"),
            "athlete",
        ),
    )
    links = _links(pair_totals, courses, multi_course_athletes)
    by_course = LookupJoin(links, ["course"])
    by_athlete = LookupJoin(links, ["athlete"])
    course_effects = courses.selectExpr("course", "total / finishes AS effect")
    with _cache_by_athlete(links, by_athlete) as cached_links:
        for _ in range(iterations - 1):
            athlete_effects = _mean_residual(
                by_course(cached_links, course_effects), "athlete"
            )
            course_effects = materialize(
                _mean_residual(
                    by_athlete.shuffled(cached_links, athlete_effects), "course"
                )
            )
    return courses.join(course_effects, "course").selectExpr(
        *COURSE_KEY,
        "finishes",
        "exp(total / finishes) AS raw_speed_kmh",
        "exp(effect) AS adjusted_speed_kmh",
    )


def _with_surrogate_id(df: DataFrame, id_column: str) -> DataFrame:
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def _links(
    pair_totals: DataFrame, courses: DataFrame, multi_course_athletes: DataFrame
) -> DataFrame:
    """Build the course-athlete link table that each iteration reads, with four numeric columns per pair.

    Most athletes have run only one course, so their effect absorbs the whole residual. Collapsing them into
    one synthetic athlete per course gives the same course effects from far fewer rows.
    """
    with_course = LookupJoin(pair_totals, COURSE_KEY)(
        pair_totals, courses.select(*COURSE_KEY, "course")
    )
    with_ids = LookupJoin(pair_totals, ["athlete_id"])(
        with_course, multi_course_athletes
    )
    athlete = F.coalesce("athlete", -1 - F.col("course")).alias("athlete")
    return materialize(
        with_ids.groupBy("course", athlete).agg(*map(F.expr, _SUM_EXPRS))
    )


@contextmanager
def _cache_by_athlete(links: DataFrame, by_athlete: LookupJoin) -> Iterator[DataFrame]:
    """Cache the links partitioned by athlete, so that iterations do not repeat that shuffle.

    If any athlete is a hot key, yield the links unchanged and let the salted join handle the skew.
    """
    if by_athlete.hot_slices() is not None:
        yield links
        return
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        links.count() // _MAX_LINKS_PER_TASK + 1,
    )
    cached_links = (
        links.repartition(num_partitions, "athlete")
        .sortWithinPartitions("athlete")
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning and sort order once the cache is materialized.
        cached_links.count()
        yield cached_links
    finally:
        cached_links.unpersist()


def _mean_residual(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy(key).agg(
        F.expr("sum(total - finishes * effect) / sum(finishes) AS effect")
    )
