"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from footfall.models import recommendations
from footfall.plans import audits, counting, demand
from footfall.sources.topic import ParquetMessageSource
from tests import builders


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query", [counting.sliding_counts, counting.unlocated_products]
)
def test_messages_are_parsed_once_without_python_udfs(spark, data_dirs, query):
    plan = get_query_plan(query(spark, data_dirs["sf0.001"]))
    assert plan.count('{"items":[') == 1
    assert "Python" not in plan


def test_unused_columns_and_nested_fields_are_pruned(spark, data_dirs):
    plan = get_query_plan(counting.sliding_counts(spark, data_dirs["sf0.001"]))
    assert "ReadSchema: struct<arrived_at:timestamp,msg_value:binary>" in plan
    assert "userAgent" not in plan
    plan = get_query_plan(counting.statistics_from_sql(spark, data_dirs["sf0.001"]))
    assert (
        "ReadSchema: struct<events:array<struct<properties:map<string,string>>>>"
        in plan
    )
    plan = get_query_plan(audits.partition_offset_audit(spark, data_dirs["sf0.001"]))
    assert "ReadSchema: struct<log_partition:bigint,log_offset:bigint>" in plan


def test_messages_without_view_flag_are_filtered_before_parsing(spark, data_dirs):
    plan = get_query_plan(counting.core_view_total(spark, data_dirs["sf0.001"]))
    assert ", productView)" in plan.partition("from_json")[0]


def test_lookup_is_broadcast_only_below_threshold(spark, data_dirs):
    assert "BroadcastHashJoin Inner" in get_query_plan(
        counting.render_messages(spark, data_dirs["sf0.1"])
    )
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert "Broadcast" not in get_query_plan(
        counting.render_messages(low_threshold_session, data_dirs["sf0.1"])
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dirs):
    assert "20, Partial" in get_query_plan(
        demand.trending_products(spark, data_dirs["sf0.001"])
    )


def test_candidates_are_scored_and_ranked_without_shuffle(spark, monkeypatch):
    history = [
        builders.make_envelope(
            n, 0, builders.view(f"p{n % 23}"), visitorId=f"v{n % 20}"
        )
        for n in range(60)
    ]
    monkeypatch.setattr(
        recommendations, "materialize", lambda df, _: get_query_plan(df)
    )
    plan = recommendations.recommend_products(
        builders.make_df(spark, "envelope_history", history)
    )
    assert "explode(sequence(" in plan and "row_number()" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_parquet_source_repartitions_only_on_request_and_accepts_globs(
    spark, data_dirs, scale
):
    path = f"{data_dirs[scale]}/tracking_m*.parquet"
    assert "Exchange" not in get_query_plan(ParquetMessageSource(path).read(spark))
    assert "RoundRobinPartitioning(3)" in get_query_plan(
        ParquetMessageSource(path, partitions=3).read(spark)
    )
    assert not ParquetMessageSource(path).read(spark).isEmpty()
    assert ParquetMessageSource(path).read_stream(spark).isStreaming
