"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Pass ``Workspace.current()`` instead of a directory to query an archive's current state. Queries
that run a job use a scratch workspace, so their inputs are never modified.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from packhouse.queries import (
    archive,
    arrivals,
    donations,
    holdings,
    jurisdictions,
    layers,
    uploads,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            uploads,
            archive,
            holdings,
            donations,
            layers,
            jurisdictions,
            arrivals,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
