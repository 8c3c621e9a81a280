"""String column helpers. Null and "" count as empty; whitespace does not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor "". The result is never null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def count_distinct_non_empty(text: Column | str) -> Column:
    """Aggregate to the exact count of distinct non-empty values."""
    return F.count_distinct(empty_to_null(text))


def digest(text: Column | str) -> Column:
    """Return the SHA-256 of text or bytes, a compact key for long values in shuffles or state."""
    return F.unhex(F.sha2(text, 256))
