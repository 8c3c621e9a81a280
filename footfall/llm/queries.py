"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

``documents`` has doc_id, text, lang, source and n_chars; ``embeddings`` has vec_id and embedding.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.boilerplate import remove_boilerplate
from footfall.llm.class_model import score_texts, train_class_model
from footfall.llm.hyperminhash import SimilarityConfig
from footfall.llm.lattice import Vocabulary
from footfall.llm.mixing import MixConfig, cyclic_weights, mix_sources
from footfall.llm.near_dedup import group_near_duplicates
from footfall.llm.passage_dedup import remove_repeated_passages
from footfall.llm.pieces import load_vocabulary, sample_segmentations
from footfall.llm.quality import evaluate_quality
from footfall.llm.search import search_inner_products
from footfall.llm.sharding import assign_shards
from footfall.llm.suffix_dedup import remove_repeated_bytes
from footfall.llm.texts import to_utf8_bytes, split_on_whitespace

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_MODEL_FILE
    )


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that appear on over 2% of its source's pages."""
    cleaned = remove_boilerplate(documents(spark, sf_dir), site="source")
    return cleaned.select("doc_id", "source", "n_lines", "n_lines_removed", "text")


BOILERPLATE_FREE_TEXTS_SQL = """
WITH pages AS (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT source, text, site_pages, unnest(string_split(text, chr(10))) AS line
          FROM (SELECT *, count(*) OVER (PARTITION BY source) AS site_pages FROM pages))
),
common AS (
    SELECT source, unnest(list(DISTINCT line)) AS line FROM lines WHERE content <> ''
    GROUP BY source, site_pages, content
    HAVING count(DISTINCT text) >= 4 AND count(DISTINCT text) / site_pages > 0.02
),
cleaned AS (
    SELECT doc_id, documents.source, string_split(text, chr(10)) AS all_lines,
           list_filter(all_lines, lambda line: line IN coalesce(dropped, []) IS FALSE) AS kept
    FROM documents LEFT JOIN (SELECT source, list(line) AS dropped FROM common GROUP BY ALL) sites
        ON documents.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source, coalesce(len(all_lines), 0) AS n_lines,
       coalesce(len(all_lines) - len(kept), 0) AS n_lines_removed,
       if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text
FROM cleaned
"""


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return removed spans and a hash of the remainder."""
    return remove_repeated_bytes(documents(spark, sf_dir), min_length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document, each with a round-trip decoding check."""
    return sample_segmentations(documents(spark, sf_dir), load_production_vocabulary())


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on an 80% split."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = documents(spark, sf_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = train_class_model(docs.filter(~F.col("held_out")))
    return score_texts(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return their spans and a hash of the remainder."""
    return remove_repeated_passages(documents(spark, sf_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(split_on_whitespace("kept_text"), " "), 256).alias(
            "kept_sha256"
        ),
        "spans",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and ``kept`` flag."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    docs = documents(spark, sf_dir).withColumn(
        "text_crc32", F.crc32(to_utf8_bytes("text"))
    )
    return assign_shards(docs, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 80% of their four-word shingles."""
    grouped = group_near_duplicates(
        documents(spark, sf_dir), SimilarityConfig(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a corpus-sized mix of the sources."""
    config = MixConfig(SOURCE_WEIGHTS, max_epochs=3, whole_documents=False)
    return (
        mix_sources(documents(spark, sf_dir), config, keep_unused=True)
        .groupBy("source", "serial", "doc_id", "size", "source_size", "target")
        .agg(
            F.sum("taken").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        .select("doc_id", "size", "source_size", "target", "taken", "source", "shards")
    )
