"""Registry of built-in queries and the reference SQL they are tested against.

Each topic package has a ``queries`` module of functions that take a session and a dataset folder.
If a query can be expressed in SQL, its DuckDB definition is in ``sql/NAME.sql`` next to the module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = ("plans", "steps", "quality", "climate", "network", "models", "streaming")
# Queries that compute the same result as another query, and so share its SQL definition.
_EQUIVALENT_QUERIES = {
    "ingest_and_close": "close_previous_month",
    "ingest_and_refresh": "refresh_monthly",
    "ingest_and_list_due": "filter_since_checkpoint",
    "stream_monthly_amendments": "stream_monthly_refresh",
}


def all_queries() -> dict[str, Query]:
    """Return all built-in queries by name, in topic order."""
    modules = [import_module(f"skyledger.{topic}.queries") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the dataset's tables, or None if undefined."""
    if query.__name__ in _EQUIVALENT_QUERIES:
        query = all_queries()[_EQUIVALENT_QUERIES[query.__name__]]
    package = query.__module__.removesuffix(".queries")
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(select_sql: str) -> str:
    """Prepend the views in ``sql/shared_views.sql`` to a SELECT statement."""
    views_file = resources.files("skyledger") / "sql" / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{select_sql}\n)"
