"""Spark helpers shared by the corpus operators: tokenization, hashing and deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import digest

# In Spark regular expressions, whitespace is exactly U+0020 and U+0009 to U+000D.
SPACE = r"\s"
NON_SPACE = r"\S"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text into tokens on ASCII whitespace. Null produces an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"{NON_SPACE}+"), 0)


def fingerprint(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a key in place of the text."""
    return F.substring(digest(value), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def deduplicate_texts(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate rows by ``data`` and ``keys``, with partial aggregation before the shuffle.

    Each output row has a ``fingerprint``, the number of ``copies``, their minimum ``owner``
    and a unique ``text_id``. The IDs are only stable once the result is materialized.
    """
    return (
        df.groupBy(*keys, "data")
        .agg(F.count("*").alias("copies"), F.min("owner").alias("owner"))
        .withColumns(
            {
                "fingerprint": fingerprint("data"),
                "text_id": F.monotonically_increasing_id(),
            }
        )
    )
