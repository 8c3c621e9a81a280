"""Join-based iterative graph algorithms. Each pass is materialized to shared storage."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import estimate_num_partitions
from footfall.storage.scratch import cached, materialize, temporary_tables

_STEPS_PER_PASS = 8
_ORDERED_PASSES = 2
_EDGES_PER_PARTITION = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node, its ``component``.

    Each pass merges every node into its neighbour with the smallest hash. This
    removes a constant fraction of the nodes, so even a long chain takes a logarithmic
    number of passes, and the edge list shrinks with each one (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The first passes order by node id
    instead, which immediately collapses star subgraphs centred on a group's smallest
    member. Nodes that have only self-loops are excluded.
    """
    with temporary_tables(edges.sparkSession) as save_temp:
        edges = save_temp(_normalize_edges(edges))
        mappings = []
        while not edges.isEmpty():
            mapping = save_temp(_find_min_neighbours(edges, seed=len(mappings)))
            mappings.append(mapping)
            relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
                mapping.toDF("b", "new_b"), "b"
            )
            edges = save_temp(
                _normalize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))
            )
        labels = (mappings.pop() if mappings else edges).toDF("node", "component")
        for mapping in reversed(mappings):
            parent_labels = labels.withColumnRenamed("node", "into")
            labels = mapping.join(parent_labels, "into", "left").select(
                "node", F.coalesce("component", "into").alias("component")
            )
        return materialize(labels, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = F.lit(0) if seed < _ORDERED_PASSES else F.xxhash64(F.lit(seed), node_col)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    endpoints = sort_key("a"), sort_key("b")
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("smaller"),
        )
        .groupBy("node")
        .agg(F.min("smaller")["node"].alias("into"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges ``(source, target, weight)``.

    The random walk teleports to any node with probability ``1 - damping``, and always
    from a dangling node. The scores are proportional to the solution of
    ``x = 1 + damping * inflow(x)``, and the relative error of each ``x`` is bounded by the
    largest residual of that equation. Iteration continues until this bound guarantees
    that every score is within the relative ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must lie in [0, 1) and the tolerance must be positive"
        )
    score = F.col("score")
    prev_score = F.col("before")
    with temporary_tables(nodes.sparkSession) as save_temp, ExitStack() as stack:
        links = save_temp(_build_transition_edges(nodes, save_temp(edges), damping))
        # Partition the links by source once, so that each iteration shuffles only the scores.
        # That shuffle is all-to-all, so derive the partition count from the graph size. The
        # session's setting is tuned for the graph's source data, which is far larger.
        num_partitions = estimate_num_partitions(links, _EDGES_PER_PARTITION)
        scores = (
            links.filter("share = 0").select("source", F.lit(1.0)).toDF("node", "score")
        )
        links = stack.enter_context(
            cached(_partition_by_node(links, "source", num_partitions))
        )
        # Spark knows a cache's partitioning only after it has been materialized.
        links.count()
        while True:
            scores = _partition_by_node(scores, "node", num_partitions)
            for _ in range(_STEPS_PER_PASS):
                scores = _propagate_scores(links, scores, num_partitions)
            scores = save_temp(scores.drop("part"))
            num_nodes, total, total_delta, residual = scores.agg(
                F.count("*"),
                F.sum(score),
                F.sum(score - prev_score),
                F.max(F.abs(score - prev_score)),
            ).first()
            # Normalizing by the total can double the error.
            if not num_nodes or residual <= tolerance / 2.1:
                return materialize(
                    scores.select("node", (score / total).alias("score")), "ranks"
                )
            # The total converges slowest, so rescale directly to the total that balances teleports.
            scores = scores.withColumn(
                "score", 1 + (score - 1) * num_nodes / (num_nodes - total_delta)
            )


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its source's score that each edge propagates.

    A zero-weight self-loop keeps every node in the result.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = (
        edges.filter("weight > 0")
        .join(totals, "source")
        .select(
            "source",
            "target",
            (F.col("weight") / F.col("total") * damping).alias("share"),
        )
    )
    return shares.union(nodes.select("node", "node", F.lit(0.0)))


def _partition_by_node(df: DataFrame, node_col: str, num_partitions: int) -> DataFrame:
    """Hash-partition the rows by node, storing the partition id in ``part``."""
    partition_id = F.pmod(F.xxhash64(node_col), F.lit(num_partitions)).cast("int")
    return df.withColumn("part", partition_id).repartitionById(num_partitions, "part")


def _propagate_scores(
    links: DataFrame, scores: DataFrame, num_partitions: int
) -> DataFrame:
    """Run one iteration with a single shuffle, pre-aggregating by target within each partition."""
    score, share = F.col("score"), F.col("share")
    source_scores = scores.select("part", F.col("node").alias("source"), score)
    contributions = (
        links.join(source_scores.hint("shuffle_hash"), ["part", "source"])
        .groupBy("part", F.col("target").alias("node"))
        .agg(
            F.sum(score * share).alias("inflow"),
            F.max(F.when(share == 0, score)).alias("before"),
        )
    )
    return (
        _partition_by_node(contributions, "node", num_partitions)
        .groupBy("part", "node")
        .agg((1 + F.sum("inflow")).alias("score"), F.max("before").alias("before"))
    )
