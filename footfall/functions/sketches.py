"""Mergeable, bounded-size HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def hll_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Aggregate sketches by union and estimate their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
