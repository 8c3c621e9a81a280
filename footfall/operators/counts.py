"""View count aggregations, as DataFrame functions and as SQL over temporary views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.schemas import FLAT_EVENT_FIELDS

# The table names that existing SQL statements use for flat views and lookup rows.
VIEWS_TABLE = "MT_EVENT_INCREMENT"
LOOKUP_TABLE = "MT_TABLE_PRODUCTLOCATION"

STATISTICS_SQL = f"""
WITH counted AS (
    SELECT genreId AS genre_id, genre, products, count(*) AS cnt
    FROM {VIEWS_TABLE}
    GROUP BY ALL
)
SELECT genre_id, genre, products, cnt, location
FROM counted LEFT JOIN {LOOKUP_TABLE} ON products = product
"""


def count_views(views: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows per key as ``cnt``. Null and "" are distinct keys."""
    return views.groupBy(*keys).agg(F.count("*").alias("cnt"))


def sum_counts(counts: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Sum the ``counters`` columns, grouping by all other columns. Null keys group together."""
    keys = [name for name in counts.columns if name not in counters]
    return counts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counters])


def register_tables(flat_views: DataFrame, lookup: DataFrame) -> None:
    """Register the flat views (with archive field names) and the lookup as SQL temporary views."""
    flat_views.withColumnsRenamed(FLAT_EVENT_FIELDS).createOrReplaceTempView(
        VIEWS_TABLE
    )
    lookup.createOrReplaceTempView(LOOKUP_TABLE)
