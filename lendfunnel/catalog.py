"""Every named query, for the command line and for tests that cover them all."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "reports", "jobs", "analysis", "models", "streaming")


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the ``queries`` module of some packages, by default of all.

    Each takes a session and a source folder, and optionally a campaign.
    """
    queries = {}
    for package in packages or QUERY_PACKAGES:
        module = importlib.import_module(f"lendfunnel.{package}.queries")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                if not name.startswith("_"):
                    queries[name] = member
    return queries
