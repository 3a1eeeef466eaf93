"""Built-in jobs. Each takes a SparkSession and a data directory (see `sources.inputs`) and returns a DataFrame.

Jobs that write tables also accept a `Store`, defaulting to a new store in the shared folder. Checks, profiles
and reports accept the `Store` of an existing warehouse and read it instead of the data directory (see `views`).
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "deliveries",
    "landing",
    "silver",
    "streams",
    "gold",
    "profiles",
    "quality",
    "reports",
    "hosts",
    "races",
    "athletes",
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
