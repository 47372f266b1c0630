"""The named queries, for the command line and for tests. Each takes a session and a folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starload.insights import queries as insights
from starload.plans import queries as plans
from starload.quality import queries as quality
from starload.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """The library's jobs, checks, reports and insights by name."""
    return discover_queries(plans, quality, reports, insights)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Every public function that the modules define, under its own name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
