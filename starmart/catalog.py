"""Query registry, built from the public functions in each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "warehouse plans quality incremental reports identity streaming models".split()
)


def _discover_queries(package: str) -> dict[str, Query]:
    module = import_module(f"starmart.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for package in QUERY_PACKAGES
    for name, query in _discover_queries(package).items()
}
