"""Tests for the predefined corpus queries and the pipeline on stored, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import queries
from footfall.storage.scratch import materialize
from tests.comparing import collect_multiset
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

EXPECTED_SCHEMAS = {
    queries.boilerplate_free_texts: "doc_id:bigint,source:string,n_lines:bigint",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint",
    queries.sampled_segmentations: "doc_id:bigint,sample:int,ids:array<int>",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int",
    queries.best_inner_products: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    corpus_pipeline.run: "doc_id:bigint,sample:int,ids:array<int>",
}


def make_documents_table(spark, docs):
    return make_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    make_documents_table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    embeddings_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    def assert_empty_result(query) -> None:
        result = query(spark.newSession(), str(tmp_path))
        assert result.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        )
        assert result.collect() == []

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_empty_result, EXPECTED_SCHEMAS))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.boilerplate_free_texts, queries.BOILERPLATE_FREE_TEXTS_SQL),
        (queries.best_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["lines", "search"],
)
def test_query_matches_reference_sql(spark, data_dirs, query, statement):
    data_dir = data_dirs["sf0.01"]
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    assert collect_multiset(query(spark, data_dir)) == Counter(
        connection.sql(statement).fetchall()
    )


def test_every_stage_handles_edge_case_documents(spark):
    docs = make_edge_case_documents()

    def count_output_rows(stage) -> int:
        session = spark.newSession()
        docs_df = with_conflicting_columns(
            make_documents_table(session, docs), "kept", "size", "ids"
        )
        return stage(session, docs_df, "").count()

    with ThreadPoolExecutor() as pool:
        *row_counts, sample_count = pool.map(
            count_output_rows, dict(corpus_pipeline.STAGES).values()
        )
    assert row_counts == [9, 18, 12, 14]
    assert len(docs) < sample_count < 2 * len(docs)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(4)
    clean_texts = [generate_text(rng, 120) for _ in range(60)]
    # Two deliberately low-quality texts, followed by an exact duplicate and a near duplicate.
    injected_texts = [
        clean_texts[0].upper(),
        "too short",
        clean_texts[1],
        apply_random_edits(rng, clean_texts[2], 1),
    ]
    docs = [
        (n, f"{text}\nfooter", "en", f"s{n % 3}")
        for n, text in enumerate(clean_texts + injected_texts)
    ]
    make_documents_table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")

    stage_outputs = []
    current_df = queries.documents(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            result := stage(spark, current_df, str(tmp_path))
        ).dtypes == current_df.dtypes
        current_df = materialize(result, name)
        stage_outputs.append(current_df.collect())
    filtered, cleaned, deduplicated, mixed = stage_outputs
    assert sorted(row.doc_id for row in filtered) == [*range(60), 62, 63]
    assert all(
        "footer" not in row.text and row.n_chars == len(row.text) for row in cleaned
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated) == list(
        enumerate(clean_texts)
    )
    assert Counter(row.source for row in mixed) == {"s0": 38, "s1": 15, "s2": 8}

    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).filter("round_trip")
    expected = Counter((row.doc_id, sample) for row in mixed for sample in (1, 2))
    assert collect_multiset(encoded_df.select("doc_id", "sample")) == expected
