import pytest


@pytest.fixture(scope="session")
def small(session_with):
    """A session with few shuffle partitions, for small hand-written datasets."""
    return session_with({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def shuffling(session_with, as_if_large):
    """Like ``small``, but with large-table plans: no broadcast joins, and keys with more than 20 rows are salted."""
    return session_with({**as_if_large, "spark.sql.shuffle.partitions": "3"})
