"""Cluster near-duplicate documents using LSH banding of HyperMinHash registers.

Texts that share a band are candidates, but a band can contain a third of the corpus, so
candidate pairs are never enumerated. Instead, texts are shuffled into *tiles* of bounded
size, and each task compares only pairs that are not yet connected. Each text is first
compared with a *pivot* from its bands, which connects most of a cluster at linear cost.
Then, in bands that still span multiple components, the remaining texts are compared with
all others, so no candidate pair that could merge two components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import quoted, unique_column_name
from footfall.llm import hyperminhash
from footfall.llm.hyperminhash import SimilarityConfig
from footfall.llm.texts import deduplicate_texts, fingerprint, to_utf8_bytes
from footfall.operators.graphs import connected_components
from footfall.operators.skew import salted_join
from footfall.storage.scratch import materialize, temporary_tables

# Below this many unresolved pairs per text, comparing them all is cheaper than another pivot pass.
_PARTNERS_WORTH_A_PASS = 1000


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the row's cluster) and ``kept``.

    Each text is represented by its set of word shingles, with A-Z lowercased; a text shorter
    than the shingle size yields one shingle. Two texts are linked if the similarity of their
    full sets is at least the threshold, and clusters are the connected components. ``kept``
    is true if the row's id equals its ``component_id``.

    Null texts and texts with no words are never linked. Long texts are not truncated.
    Duplicate rows get the same result; ``drop_near_duplicates`` keeps one. A cluster's id is
    null only if all of its ids are null. Other columns pass through, except that those named
    like an output column are overwritten. Empty input produces empty output.
    """
    owner_id = F.col(doc_id).cast("long")

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return hyperminhash.compute_sketches(batches, config)

    with temporary_tables(docs.sparkSession) as temp_table:
        texts = temp_table(
            deduplicate_texts(
                docs.select(to_utf8_bytes(text).alias("data"), owner_id.alias("owner"))
            )
        )
        sketches = temp_table(
            texts.select("text_id", "owner", "data").mapInArrow(
                sketch_batches, hyperminhash.SKETCH_SCHEMA
            )
        )
        members = temp_table(_find_band_members(sketches, temp_table))
        labels = _BandLinker(
            texts, members, config, block_bytes, temp_table
        ).components()
        clusters = materialize(
            _assign_component_ids(texts, sketches, labels, temp_table), "near-copies"
        )

    key_col, copies_col, size_col, min_id_col = (
        unique_column_name(name, docs) for name in clusters.columns
    )
    keyed = docs.withColumn(key_col, fingerprint(to_utf8_bytes(text)))
    joined = salted_join(
        keyed,
        clusters.toDF(key_col, copies_col, size_col, min_id_col),
        [key_col],
        copies_col,
        [doc_id],
    )
    component_id = F.when(F.col(size_col) > 0, F.col(min_id_col)).otherwise(owner_id)
    output_cols = {
        "n_shingles": F.col(size_col),
        "component_id": component_id,
        "kept": owner_id.eqNullSafe(component_id),
    }
    return joined.withColumns(output_cols).drop(
        key_col, copies_col, size_col, min_id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, unchanged and deduplicated on id and text."""
    payload_col = unique_column_name("row", docs)
    payload = F.struct(*map(quoted, docs.drop(doc_id, text).columns)).alias(payload_col)
    packed = docs.select(doc_id, text, payload)
    representatives = group_near_duplicates(
        packed, config, text=text, doc_id=doc_id
    ).filter("kept")
    deduplicated = representatives.dropDuplicates([doc_id, text]).select(
        doc_id, text, f"{payload_col}.*"
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _find_band_members(sketches: DataFrame, temp_table: Callable) -> DataFrame:
    """Return the members of each multi-text ``band``, with the lowest-owner text as ``pivot``."""
    entries = sketches.select(
        "text_id", "owner", "bytes", F.explode("bands").alias("band")
    )
    shared_bands = temp_table(
        entries.groupBy("band")
        .agg(
            F.count("*").alias("texts"),
            F.min_by("text_id", "owner").alias("pivot"),
            F.min("owner").alias("priority"),
        )
        .filter("texts > 1")
    )
    return salted_join(
        entries.drop("owner"), shared_bands, ["band"], "texts", ["text_id"]
    )


def _assign_component_ids(
    texts: DataFrame, sketches: DataFrame, labels: DataFrame, temp_table: Callable
) -> DataFrame:
    component_stats = temp_table(
        labels.join(texts, "text_id")
        .groupBy("component")
        .agg(F.count("*").alias("texts"), F.min("owner").alias("first"))
    )
    assignments = salted_join(
        labels, component_stats, ["component"], "texts", ["text_id"]
    )
    return (
        texts.join(sketches.select("text_id", "n_shingles"), "text_id")
        .join(assignments, "text_id", "left")
        .select(
            "fingerprint",
            "copies",
            "n_shingles",
            F.coalesce("first", "owner").alias("first"),
        )
    )


class _BandLinker:
    """Iteratively merges near duplicates that share a band into connected components."""

    def __init__(
        self,
        texts: DataFrame,
        members: DataFrame,
        config: SimilarityConfig,
        block_bytes: int,
        temp_table: Callable,
    ) -> None:
        self._members, self._likeness = members, config
        self._block_bytes = block_bytes
        self._table = temp_table
        self._texts = temp_table(
            texts.select("text_id", "data").join(members, "text_id", "semi")
        )
        self._labels = self._texts.select(
            "text_id", F.col("text_id").alias("component")
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``text_id`` that shares a band with another text."""
        members, prev_num_pairs = self._members, math.inf
        for seed in count():
            self._link(self._tiles_around_pivots(members))
            members, num_texts, num_pairs = self._open_bands(members, seed)
            if not num_pairs:
                break
            if (
                num_pairs <= _PARTNERS_WORTH_A_PASS * num_texts
                or 2 * num_pairs > prev_num_pairs
            ):
                self._link(self._tiles_of_open_pairs(members))
                break
            prev_num_pairs = num_pairs
        return self._labels

    def _link(self, tiles: DataFrame) -> None:
        """Merge components connected by a near-duplicate pair within a tile."""
        config = self._likeness

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return hyperminhash.find_edges_in_tiles(batches, config)

        edges = (
            tiles.join(self._labels, "text_id")
            .join(self._texts, "text_id")
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(find_edges, "a long, b long")
        )
        merged = connected_components(edges).toDF("component", "merged")
        self._labels = self._table(
            self._labels.join(merged, "component", "left").select(
                "text_id", F.coalesce("merged", "component").alias("component")
            )
        )

    def _open_bands(
        self, members: DataFrame, seed: int
    ) -> tuple[DataFrame, int, float]:
        """Return the members of multi-component bands, their count and the unresolved pair count.

        Each band gets a new random pivot. Members outside their band's largest component
        are flagged as ``stray``.
        """
        labelled = members.select("band", "text_id", "bytes").join(
            self._labels, "text_id"
        )
        size = F.col("size").cast("double")
        priority = F.xxhash64(F.lit(seed), "text_id")
        bands = self._table(
            labelled.groupBy("band", "component")
            .agg(
                F.count("*").alias("size"),
                F.min_by("text_id", priority).alias("pivot"),
                F.min(priority).alias("priority"),
            )
            .groupBy("band")
            .agg(
                F.sum("size").alias("texts"),
                ((F.sum(size) ** 2 - F.sum(size**2)) / 2).alias("pairs"),
                F.min(F.struct((-size).alias("rank"), "component")).alias("largest"),
                F.min_by("pivot", "priority").alias("pivot"),
                F.min("priority").alias("priority"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        num_texts, num_pairs = bands.agg(F.sum("texts"), F.sum("pairs")).first()
        unresolved = salted_join(labelled, bands, ["band"], "texts", ["text_id"])
        unresolved = unresolved.withColumn(
            "stray", F.expr("component <> largest.component")
        )
        return (
            self._table(unresolved) if num_pairs else unresolved,
            num_texts,
            num_pairs,
        )

    def _blocks(self, members: DataFrame, kind: Column) -> DataFrame:
        """Assign each text its top-priority ``pivot`` and a hash ``block`` per pivot and kind."""
        assignments = self._table(
            members.groupBy("text_id", "bytes").agg(
                F.min_by("pivot", "priority").alias("pivot"), F.max(kind).alias("kind")
            )
        )
        group_sizes = self._table(
            assignments.groupBy("pivot", "kind").agg(
                F.count("*").alias("texts"),
                F.ceil(F.sum("bytes") / self._block_bytes).alias("blocks"),
            )
        )
        return salted_join(
            assignments, group_sizes, ["pivot", "kind"], "texts", ["text_id"]
        ).select(
            "text_id",
            "pivot",
            "kind",
            F.pmod(F.xxhash64("text_id"), "blocks").alias("block"),
        )

    def _tiles_around_pivots(self, members: DataFrame) -> DataFrame:
        """Build one tile per block, including its pivot and its two children in a binary tree."""
        blocks = self._blocks(members, F.lit(False))
        block = F.col("block")
        own_tile, parent_tile = (
            F.xxhash64("pivot", index) for index in (block, F.floor(block / 2))
        )
        tile_entries = F.array(
            *(
                F.struct(tile.alias("tile"), F.col(id_col).alias("text_id"))
                for tile, id_col in (
                    (own_tile, "text_id"),
                    (own_tile, "pivot"),
                    (parent_tile, "text_id"),
                )
            )
        )
        return blocks.select(F.inline(tile_entries)).distinct()

    def _tiles_of_open_pairs(self, members: DataFrame) -> DataFrame:
        """Build one tile per pair of blocks sharing a band in which either has a ``stray`` member.

        Texts are blocked by the largest component in any of their bands. The ``stray`` members
        near a large component therefore fit in few blocks, and the component is replicated
        once for each of those blocks.
        """
        pivot_cols = {"pivot": F.col("largest.component"), "priority": F.col("largest")}
        blocks = self._table(
            self._blocks(members.withColumns(pivot_cols), F.col("stray")).select(
                "text_id", F.xxhash64("pivot", "kind", "block").alias("block")
            )
        )
        member_blocks = members.join(blocks, "text_id")
        band_blocks = member_blocks.groupBy("band", "block").agg(
            F.max("stray").alias("stray")
        )
        unresolved_blocks = band_blocks.filter("stray").select(
            "band", F.col("block").alias("other")
        )
        block_pair = F.array(F.least("block", "other"), F.greatest("block", "other"))
        return (
            band_blocks.join(unresolved_blocks, "band")
            .select(F.array_distinct(block_pair).alias("blocks"))
            .distinct()
            .select(
                F.xxhash64("blocks").alias("tile"), F.explode("blocks").alias("block")
            )
            .join(blocks, "block")
            .select("tile", "text_id")
        )
