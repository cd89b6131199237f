"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from loanflow.queries import (
    controls,
    disclosures,
    jobs,
    models,
    risk,
    streams,
    workings,
)

QUERY_MODULES = (jobs, workings, controls, disclosures, risk, models, streams)
SQL_FOLDER = resources.files("loanflow.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file. Only queries with exact results do."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's reference SQL as a self-contained DuckDB statement over the source tables.

    Reference SQL is used to cross-check the Spark code and is not optimized for scale. Each
    `{other}` placeholder is expanded recursively to the statement in `other.sql`.
    """
    template = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"({load_reference_sql(match[1])})", template
    )
