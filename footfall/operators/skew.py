"""Salted joins for skewed data, where a few keys may account for a large share of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import quoted, unique_column_name
from footfall.session import get_shuffle_partitions

_MAX_HOT_KEYS = 2048
# Keys with more rows than this are split into salt buckets of about this size.
HOT_KEY_ROW_THRESHOLD = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key, salting hot keys across many tasks.

    The lookup's ``count_col`` estimates how many rows of ``df`` have each key.
    Rows with the hottest keys are salted with a hash of ``salt_cols``, and the matching
    lookup rows are replicated once per salt. At most 2,048 key hashes are collected
    to the driver, so any key beyond that limit has under 1/2,048 of the rows. The lookup
    is read twice and should be materialized. ``how`` is inner, left, semi or anti.
    """
    num_salts = _salt_bucket_count(lookup, keys, count_col)
    if num_salts is None:
        return df.join(lookup, list(keys), how)
    salt_name = unique_column_name("salt", df, lookup)
    salted = df.withColumn(
        salt_name, F.pmod(F.xxhash64(*salt_cols), num_salts).cast("int")
    )
    replicated = lookup.withColumn(
        salt_name, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_name], how).drop(salt_name)


def _salt_bucket_count(
    lookup: DataFrame, keys: Sequence[str], count_col: str
) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if there are no hot keys."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_keys = (
        lookup.filter(F.col(count_col) > HOT_KEY_ROW_THRESHOLD)
        .select(F.expr(key_hash), count_col)
        .orderBy(F.desc(count_col))
        .take(_MAX_HOT_KEYS)
    )
    split_limit = 2 * get_shuffle_partitions(lookup.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in hot_keys:
        hashes_by_salt_count[
            1 << min(count // HOT_KEY_ROW_THRESHOLD, split_limit).bit_length()
        ].append(f"{hash_value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
