"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fivestack.plans import (
    archiving,
    audits,
    estimates,
    heroes,
    leagues,
    matches,
    models,
    players,
    reports,
    streams,
)

QUERY_MODULES = (
    reports,
    archiving,
    audits,
    matches,
    heroes,
    players,
    models,
    estimates,
    streams,
    leagues,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
