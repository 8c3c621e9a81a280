"""Encode texts as several distinct, sampled SentencePiece segmentations, and decode them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm import arrays
from footfall.llm.lattice import Lattice, Trie, Vocabulary, sample_paths
from footfall.llm.texts import to_utf8_bytes

_SAMPLES_SCHEMA = (
    "sample int, ids array<int>, n_pieces long, log_prob double, log_inclusion double, "
    "round_trip boolean"
)
_SLICE_BYTES = 1 << 20


def load_vocabulary(model_file: str | Path) -> Vocabulary:
    """Load a SentencePiece model. Only the driver needs the file; tasks receive the vocabulary."""
    return Vocabulary(Path(model_file).read_bytes())


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``samples`` segmentations of each text without replacement, or all if it has fewer.

    A segmentation's probability is proportional to the product of its piece probabilities,
    raised to the power ``alpha``. Each output row has the key, a 1-based ``sample`` number,
    ``ids``, ``n_pieces`` and ``log_prob``. ``log_inclusion`` is the log inclusion probability,
    so weighting by ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of a mean over
    all segmentations. ``round_trip`` is true if the ids decode back to the text, which is not
    normalized. Sampling is deterministic given the seed, key and text.

    A null or empty text has a single, empty segmentation, and long texts are never truncated.
    Null keys are allowed. Duplicate rows get identical samples, and equally likely
    segmentations are sampled equally often. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("there must be a sample, and alpha cannot be negative")
    trie = Trie(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "data", _SLICE_BYTES):
            yield _encode_batch(batch, vocabulary, trie, samples, alpha)

    input_df = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(F.lit(seed), key).alias("seed"),
        to_utf8_bytes(text).alias("data"),
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(_SAMPLES_SCHEMA)])
    return input_df.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null or empty array decodes to an empty string."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return decode(ids).cast("string")


def _encode_batch(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    trie: Trie,
    samples: int,
    alpha: float,
) -> pa.RecordBatch:
    texts = batch["data"]
    prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
    lattice = Lattice(
        pc.if_else(pc.equal(texts, b""), texts, prefixed), vocabulary, trie, alpha
    )
    sampled = sample_paths(lattice, batch["seed"].to_numpy().view(np.uint64), samples)
    text_indices, ranks, paths, log_prob, log_inclusion = zip(*sampled)
    lengths = np.array([len(path) for path in paths])
    ids = arrays.build_list_array(
        np.concatenate(paths), arrays.lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(list(text_indices)),
            "sample": pa.array(ranks, pa.int32()),
            "ids": ids,
            "n_pieces": lengths,
            "log_prob": np.array(log_prob),
            "log_inclusion": np.array(log_inclusion),
            "round_trip": pc.equal(
                vocabulary.decode(ids), texts.take(list(text_indices))
            ),
        }
    )
