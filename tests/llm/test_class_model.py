"""Tests that the class model is normalized, has exact counts and outperforms a unigram model."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import class_counts, exchange, queries
from footfall.llm.class_model import score_texts, train_class_model
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(1).poisson(1.5, (14, 14)).astype(float) ** 2
    assignments = exchange.cluster_words(bigrams, classes=3, fixed=2)
    best_likelihood = exchange.log_likelihood(
        exchange.count_class_bigrams(bigrams, assignments, 5)
    )
    assert assignments[-2:].tolist() == [3, 4]
    for word, target_class in np.ndindex(12, 3):
        reassigned = np.where(np.arange(14) == word, target_class, assignments)
        assert (
            exchange.log_likelihood(
                exchange.count_class_bigrams(bigrams, reassigned, 5)
            )
            <= best_likelihood + 1e-5
        )


def test_sums_neighbour_counts_across_batches():
    texts = pa.record_batch({"data": [b"a b a c", b"b a"]})
    classes = class_counts.Classes(1)
    known_words = pa.array([class_counts.END_TOKEN])
    partial_counts = class_counts.count_neighbours(
        [texts] * 3, known_words, np.array([1, 2]), classes
    )
    batches = pa.Table.from_batches(partial_counts).sort_by("word").to_batches(2)
    lexicon = class_counts.choose_classes(batches, np.zeros((6, 1)), np.zeros(1))
    assert pa.Table.from_batches(lexicon).to_pydict()["count"] == [9, 6, 3]


def test_edge_case_document_scores_match_model_counts(spark):
    docs = make_edge_case_documents()
    training_docs = docs[::2]
    # Keep resident_words small so that most words are looked up through the join.
    model = train_class_model(
        make_documents_df(spark, training_docs), 4, shaping_words=20, resident_words=200
    )
    lexicon = {
        bytes(word).decode(): (n, class_id)
        for word, n, class_id in model.lexicon.collect()
    }
    transitions = model.steps()
    end_class = model.classes.end
    unknown_entry = (1, model.classes.unknown)

    def get_class_bigrams(text):
        entries = [
            lexicon.get(token, unknown_entry)
            for token in [*brute_force.split_lowercase_words(text), ""]
        ]
        return [
            (a, b, n) for (_, a), (n, b) in zip([(0, end_class), *entries], entries)
        ]

    expected_counts = Counter(
        (a, b) for _, text in training_docs for a, b, _ in get_class_bigrams(text)
    )
    assert expected_counts == {
        class_pair: n for class_pair, n in np.ndenumerate(model.pairs) if n
    }
    for row in transitions:
        total_probability = (
            sum(n * row[class_id] for n, class_id in lexicon.values()) + model.unknown
        )
        assert total_probability == pytest.approx(1)

    keep_columns = ["doc_id", "text", "score", *CONFLICTING_COLUMNS]
    result = score_texts(
        with_conflicting_columns(make_documents_df(spark, docs), "score"),
        model,
        keep_columns,
    ).collect()
    scored_docs = [(row.doc_id, row.text) for row in result]
    assert Counter(scored_docs) == Counter(docs)
    for row, (_, n_tokens, n_known, base_score) in zip(
        result, brute_force.compute_unigram_scores(training_docs, scored_docs)
    ):
        score = sum(
            math.log10(n * transitions[a, b]) for a, b, n in get_class_bigrams(row.text)
        )
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert (row.base_score, row.score) == pytest.approx((base_score, score))
    assert_columns_preserved(result)


def test_clusters_frequent_and_rare_words_by_part_of_speech(spark):
    rng = Random(3)
    word_groups = [
        [f"{pos}{n}" for n in range(30)] for pos in ("article", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(group) for group in word_groups * 10) for _ in range(200)
    ]
    model = train_class_model(
        make_documents_df(spark, list(enumerate(texts))), 3, shaping_words=45
    )
    class_by_word = {
        bytes(row.word).decode(): row["class"] for row in model.lexicon.collect()
    }
    assert sorted(
        list({class_by_word[word] for word in group}) for group in word_groups
    ) == [[0], [1], [2]]


def test_outperforms_unigram_model_on_held_out_documents(spark, data_dirs):
    scores_df = queries.language_model_scores(spark, data_dirs["sf0.01"]).filter(
        "held_out"
    )
    gain_per_token = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert scores_df.agg(gain_per_token).first()[0] > 0.1


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_model(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
