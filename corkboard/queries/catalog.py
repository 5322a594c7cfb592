"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corkboard.queries import (
    archive,
    audience,
    columns,
    ingest,
    models,
    quality,
    source,
    streams,
    tags,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    archive,
    topic,
    source,
    columns,
    quality,
    audience,
    tags,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
