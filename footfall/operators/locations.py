"""Enrich product counts with locations from a lookup table.

Counts are joined after aggregation: a product that is listed twice yields two
rows with the full count, and a hot product reaches the join as a single row. No
join forces a broadcast; Spark broadcasts the lookup while its measured size is
below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty


def parse_lookup(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its first two comma-separated fields, ``product`` and ``location``.

    Fields are literal: no header, quoting or trimming. Without a comma, the location is null.
    """
    fields = F.split("line", ",", 3)
    parsed = lines.withColumns(
        {"product": F.get(fields, 0), "location": F.get(fields, 1)}
    )
    return parsed.drop("line")


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Drop duplicate product-location pairs and entries with a null or empty location."""
    return lookup.filter(non_empty("location")).select("product", "location").distinct()


def _left_join_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return df.join(lookup, F.col("products") == F.col("product"), "left")


def with_location(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the lookup on ``products``: one row per match, or one with a null location."""
    return _left_join_lookup(df, lookup).drop("product")


def get_located_rows(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join the lookup on ``products``, keeping one row per match with a non-empty location."""
    return with_location(df, lookup).filter(non_empty("location"))


def get_unlocated_rows(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows that ``get_located_rows`` drops.

    The added ``reason`` column is ``not_listed`` or ``empty_location``.
    """
    reason = F.when(F.col("product").isNull(), "not_listed").otherwise("empty_location")
    unlocated = _left_join_lookup(df, lookup).filter(~non_empty("location"))
    return unlocated.select(*df.columns, reason.alias("reason"))


def format_count_message() -> Column:
    """Serialize a located count as the published JSON: five string fields, nulls omitted."""
    payload = F.struct(
        F.col("genre_id").alias("genreId"),
        "genre",
        "products",
        F.col("cnt").cast("string").alias("count"),
        "location",
    )
    return F.to_json(payload, {"ignoreNullFields": "true"})


def parse_count_messages(messages: DataFrame) -> DataFrame:
    """Parse the published JSON in the ``message`` column back into located counts."""
    fields = F.json_tuple(
        "message", "genreId", "genre", "products", "count", "location"
    )
    return messages.select(
        fields.alias("genre_id", "genre", "products", "cnt", "location"), "message"
    ).withColumn("cnt", F.col("cnt").cast("bigint"))
