"""Predefined jobs that run on a directory of fleet tables.

Each job takes a Spark session and that directory, and returns a flat report with images represented
as digests and arrays as strings. Output tables and files are written to a new directory under
``spark.checkpoint.dir``. Jobs that can be expressed in SQL have a matching ``*_SQL`` constant with
a DuckDB reference query, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "tables"] and not name.startswith("_"):
                jobs[name] = function
    return jobs
