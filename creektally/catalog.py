"""Query discovery: public functions that take ``(spark, folder)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "steps",
    "edits",
    "quality",
    "analytics",
    "streaming",
    "models",
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by function name, in package order."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"creektally.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name)).items()
            queries |= {
                name: member
                for name, member in members
                if _is_query(member, module.name)
            }
    return queries


def get_query_summary(query: Callable) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    return (
        not member.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
