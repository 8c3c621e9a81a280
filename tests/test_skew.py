"""Test that a salted join matches a regular join and spreads hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators.skew import salted_join
from tests.comparing import collect_multiset


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_spreads_hot_key_across_partitions(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "if(id % 3 = 0, 0, id % 1000) AS key"
    facts_df = session.range(30_000, numPartitions=4).selectExpr(
        "id", key_expr, "1 AS _salt"
    )
    lookup_df = facts_df.filter("key < 900").groupBy("key").count()
    joined_df = salted_join(facts_df, lookup_df, ["key"], "count", ["id"], how)

    assert collect_multiset(joined_df) == collect_multiset(
        facts_df.join(lookup_df, "key", how)
    )
    rows_per_partition = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < 6000
