"""Tests that quality rules keep prose and reject deliberately generated low-quality text."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.llm import quality, queries
from footfall.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_brute_force_on_edge_case_documents(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    boundary_texts = [
        " ".join(distinct_words),
        " ".join(distinct_words[:49]),
        " ".join(["r"] * 50 + distinct_words),
        " ".join(["r"] * 51 + distinct_words),
        "a b c a b c a b",
        "a#\n \na#\n \na#\r\n<*$%&|>",
    ]
    docs_df = make_documents_df(
        spark, make_edge_case_documents() + list(enumerate(boundary_texts, 100))
    )
    result = evaluate_quality(with_conflicting_columns(docs_df, "kept")).collect()
    assert len(result) == docs_df.count()
    for row in result:
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force.compute_quality_metrics(row.text)
        assert row.kept is not row.base_failed
    assert {row.text for row in result if row.kept} & set(boundary_texts) == {
        boundary_texts[0],
        boundary_texts[2],
    }
    assert_columns_preserved(result)


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_documents_are_evaluated_against_their_language_reference(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(quality, "_MOST_WORDS_TO_BROADCAST", broadcast_words)
    rng = Random(1)
    clean_docs = [
        (generate_text(rng, rng.randint(50, 400), lang), lang)
        for lang in ["en", "de"] * 40
    ]
    clean_docs += [
        (generate_text(rng, 200), None),
        (generate_text(rng, 200, "de"), "rare"),
    ]
    low_quality_docs = [
        (generate_text(rng, 300).upper(), "en"),
        (generate_text(rng, 300).upper(), None),
        (generate_text(rng, 300).replace(" ", "### "), "en"),
        (" ".join(str(rng.random()) for _ in range(300)), "de"),
        (generate_text(rng, 300, "de"), "en"),
    ]
    result = evaluate_quality(
        make_documents_df(
            spark, [(n, *doc) for n, doc in enumerate(clean_docs + low_quality_docs)]
        )
    )
    kept_df = result.filter("kept").select("doc_id")
    assert sorted(doc_id for (doc_id,) in kept_df.collect()) == list(
        range(len(clean_docs))
    )
    assert "Python" not in get_executed_plan(kept_df)


@pytest.mark.parametrize("buckets", [1, 4096])
def test_most_common_words_are_exact_regardless_of_word_length(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(quality, "_LONG_WORD_BUCKETS", buckets)
    rng = Random(3)
    vocabularies = {
        "short": [f"s{n}" for n in range(300)],
        "long": [f"длинное{n}" for n in range(300)],
        "mixed": [f"m{n}" * (1 + n % 4) for n in range(300)],
        "few": ["a", "lengthy"],
    }
    docs = []
    word_counts = {language: Counter() for language in vocabularies}
    for language, vocabulary in [*vocabularies.items()] * 12:
        words = rng.choices(
            vocabulary, [1 / (n + 1) for n in range(len(vocabulary))], k=64
        )
        docs.append((len(docs), " ".join(words), language))
        word_counts[language].update(words)
    references = build_language_references(
        make_documents_df(spark, docs), QualityRules(), "text", "lang"
    ).collect()
    expected = [
        sorted(counts, key=lambda word: (-counts[word], word))[:24]
        for counts in word_counts.values()
    ]
    assert sorted(row.common for row in references) == sorted(map(sorted, expected))
    assert {row.documents for row in references} == {12}


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, about twenty pairs collide on their 33-bit hashes.
    text = " ".join(f"w{n}" for n in [*range(600_000), 7, 8, 9])
    empty_df = make_documents_df(spark, [])
    evaluated_df = evaluate_quality(
        make_documents_df(spark, [(1, text)]), reference_docs=empty_df
    )
    assert evaluated_df.select("n_repeat_words").first()[0] == 6


def test_jensen_shannon_distance(spark):
    pairs = [([1, 0], [0, 1]), ([0.5, 0.5], [0.5, 0.5]), ([1, 0], [0.5, 0.5])]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    assert list(distances_df.first()) == pytest.approx([1, 0, 0.5579230452841438])


def test_quality_verdicts_match_held_out_labels(spark, data_dirs):
    labels_df = spark.read.parquet(f"{data_dirs['sf0.01']}/labels.parquet")
    evaluated_df = queries.quality_verdicts(spark, data_dirs["sf0.01"]).filter(
        "NOT base_failed"
    )
    keep_rates_df = (
        evaluated_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.05
