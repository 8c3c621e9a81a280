"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    archives,
    audits,
    counting,
    decoding,
    demand,
    merges,
    period_streams,
    predictions,
    trailing_streams,
    visitors,
)

QUERY_MODULES = (
    counting,
    trailing_streams,
    period_streams,
    decoding,
    archives,
    merges,
    audits,
    demand,
    visitors,
    predictions,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and inspect.getmodule(member) is module
        if not name.startswith("_")
    }
