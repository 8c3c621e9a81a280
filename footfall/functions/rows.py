"""Expand one row into a fixed number of rows."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(*rows: tuple[Column | str, ...]) -> Column:
    """Return a generator expression emitting one row per tuple. Name its columns with ``alias``."""
    return F.stack(F.lit(len(rows)), *chain.from_iterable(rows))
