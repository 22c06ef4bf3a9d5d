"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that depend on configuration also accept ``settings``.
Queries that write or publish data also accept an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "dashboard",
    "exports",
    "rows",
    "learners",
    "timelines",
    "companies",
    "courses",
    "zero_progress",
    "quality",
    "updates",
    "streams",
    "estimates",
    "predictions",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
