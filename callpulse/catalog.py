"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable
from difflib import get_close_matches
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "callpulse.plans.reports.queries",
    "callpulse.plans.reports.steps",
    "callpulse.plans.quality.queries",
    "callpulse.plans.trends.queries",
    "callpulse.plans.companies.queries",
    "callpulse.plans.calls.queries",
    "callpulse.plans.topics.queries",
    "callpulse.plans.models.queries",
    "callpulse.plans.maintenance.queries",
    "callpulse.streaming.queries",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all company call queries, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in get_module_queries(import_module(module)).items()
    }


def find_query(name: str) -> Query:
    """Look up a query by name. Raise `ValueError` listing the closest matches if the name is unknown."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; the closest are {', '.join(get_close_matches(name, queries, 3, 0))}"
        )
    return queries[name]


def get_query_defaults(query: Query) -> dict[str, str | None]:
    """Return a query's optional parameters (those after the session and data directory) with their defaults."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(query).parameters.values())[2:]
    }
