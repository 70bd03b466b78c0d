"""All queries by name. Each is a function of a session and a folder of raw tables."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = "timetable carbon stations poi tourism search network models streaming plans".split()


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a `queries` module defines."""
    return {
        name: value
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of every package."""
    modules = (import_module(f"railreach.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
