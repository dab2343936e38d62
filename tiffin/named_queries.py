"""Registry of named queries: functions that take a session and an input directory and can be run from the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is a named query.
QUERY_MODULES = (
    "tiffin.plans.queries",
    "tiffin.quality.queries",
    "tiffin.incremental.queries",
    "tiffin.streaming.queries",
    "tiffin.analytics.queries",
    "tiffin.graph.queries",
    "tiffin.ml.queries",
    "tiffin.synthetic.queries",
    "tiffin.steps.publishing",
    "tiffin.steps.cleaning",
    "tiffin.steps.derivations",
    "tiffin.steps.metrics",
    "tiffin.steps.dimensions",
)


def get_named_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
