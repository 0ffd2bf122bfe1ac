"""Catalog of built-in queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "ingest",
    "models",
    "quality",
    "analytics",
    "streaming",
    "ml",
    "functions",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Map names to queries. Each takes a session and an input directory and returns a DataFrame."""
    modules = [import_module(f"forgemart.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
