"""The ready-made queries by name. Each is a function of a session and a data folder that returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "model",
    "reports",
    "ingest",
    "generate",
    "maintenance",
    "analytics",
    "learning",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a module defines."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of every package."""
    modules = [import_module(f"ridelake.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
