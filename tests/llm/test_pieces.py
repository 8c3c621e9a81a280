"""Tests that sampled segmentations follow the expected distribution and decode to the input text."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from footfall.llm import queries
from footfall.llm.lattice import Lattice, Trie, Vocabulary, sample_paths
from footfall.llm.pieces import decode_pieces, sample_segmentations
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

ALPHA = 0.15


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


def all_segmentations(vocabulary, text: bytes) -> dict[tuple, float]:
    """Return the probability of every possible segmentation of the text."""
    piece_ids = {
        vocabulary.spelled[piece].as_py(): piece
        for piece in vocabulary.ordinary.tolist()
    }

    def enumerate_paths(suffix: bytes) -> list[tuple]:
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_ids
        ]
        return (
            [
                (piece_ids[p], *path)
                for p in prefixes
                for path in enumerate_paths(suffix[len(p) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(ALPHA * vocabulary.log_probs[list(path)].sum())
        for path in enumerate_paths(text)
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def draw(vocabulary, text: bytes, num_rows: int, num_samples: int):
    lattice = Lattice(pa.array([text] * num_rows), vocabulary, Trie(vocabulary), ALPHA)
    return sample_paths(lattice, np.arange(num_rows, dtype=np.uint64), num_samples)


def test_requesting_too_many_samples_returns_each_segmentation_once(vocabulary):
    expected = all_segmentations(vocabulary, b" the cat")
    samples = draw(vocabulary, b" the cat", 1, len(expected) + 5)
    assert len(samples) == len(expected) > 50
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert {sample.log_inclusion for sample in samples} == {0}


def test_unigram_segmentations_and_scores_match_sentencepiece():
    # The pieces and their log probabilities are synthetic test data.
    scores = {
        "▁": -2.5,
        "a": -1.5,
        "b": -2.25,
        "▁a": -1.75,
        "ab": -3.5,
        "ba": -2.75,
        "▁ab": -4.5,
    }
    model = ModelProto(trainer_spec={"model_type": "UNIGRAM", "byte_fallback": True})
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )
    segmentations = processor.nbest_encode_as_ids("abab aba", 100)
    weights = {
        tuple(ids): math.exp(ALPHA * sum(processor.get_score(ids)))
        for ids in segmentations
    }

    samples = draw(Vocabulary(model.SerializeToString()), b" abab aba", 1, 100)
    assert 20 < len(samples) == len(segmentations) < 100
    sampled_weights = {
        tuple(s.ids): math.exp(s.log_prob) * sum(weights.values()) for s in samples
    }
    assert sampled_weights == pytest.approx(weights)


def test_sampling_is_without_replacement_and_weights_are_unbiased(vocabulary):
    probabilities = all_segmentations(vocabulary, b" to a")
    num_rows = 20_000
    samples = draw(vocabulary, b" to a", num_rows, 3)
    pair_counts = Counter(
        (tuple(a.ids), tuple(b.ids)) for a, b in zip(samples[::3], samples[1::3])
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = num_rows * p * q / (1 - p) if first != second else 0
            assert abs(pair_counts[first, second] - expected) <= 5 * math.sqrt(expected)
    estimates = Counter()
    for sample in samples:
        estimates[tuple(sample.ids)] += (
            math.exp(sample.log_prob - sample.log_inclusion) / num_rows
        )
    assert estimates == pytest.approx(probabilities, abs=0.01)


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark, vocabulary):
    docs = [
        *make_edge_case_documents(),
        (30, "  two  spaces "),
        (31, "<s> <0x41> </s>"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs), "ids", "seed")
    sampled_df = sample_segmentations(docs_df, vocabulary, samples=3)
    result = sampled_df.withColumn("text", decode_pieces("ids", vocabulary)).collect()

    first_samples = Counter((row.doc_id, row.text) for row in result if row.sample == 1)
    assert first_samples == Counter((doc_id, text or "") for doc_id, text in docs)
    model_path = Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_MODEL_FILE
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    samples_by_doc = defaultdict(set)
    for row in result:
        assert (
            row.round_trip and row.n_pieces == len(row.ids) and row.log_inclusion <= 0
        )
        assert (processor.decode(row.ids) or "") == row.text
        samples_by_doc[row.doc_id, row.text].add(tuple(row.ids))
    accented_samples = samples_by_doc.pop((2**63 - 1, "é" * 700))
    assert (
        len(accented_samples)
        == len(all_segmentations(vocabulary, " éééé".encode()))
        == 2
    )
    assert {
        len(samples) for (_, text), samples in samples_by_doc.items() if len(text) > 10
    } == {3}
    assert samples_by_doc[1, ""] == {()}

    def to_sample_multiset(rows) -> Counter:
        return Counter((row.doc_id, row.sample, tuple(row.ids)) for row in rows)

    for seed, should_match in ((0, True), (1, False)):
        resampled_df = sample_segmentations(
            docs_df.coalesce(1), vocabulary, samples=3, seed=seed
        )
        assert (
            to_sample_multiset(resampled_df.collect()) == to_sample_multiset(result)
        ) is should_match
