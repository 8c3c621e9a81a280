"""Score texts with a class-based bigram model (Brown and others, 1992).

``P(word | previous) = P(class | previous class) * P(word | class)``

Tokens are words with A-Z lower-cased, and one end per text. Every training word gets a
count and a class. The most frequent words shape the classes by exchange clustering on
their bigram counts, a matrix of fixed size. All other words are then exchanged into those
classes in parallel, each on the evidence of all its neighbours in the corpus.

The lexicon grows with the corpus and stays a table. Only a bounded, frequent part is
sent to every task, and the other words are looked up by a join, which has no hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.names import quoted
from footfall.llm import class_counts, exchange
from footfall.llm.class_counts import END_TOKEN, Classes
from footfall.llm.texts import to_utf8_bytes
from footfall.storage.scratch import materialize, temporary_tables

_MAX_CLASSES = 125
_MAX_BROADCAST_WORD_LENGTH = 64
# Transitions out of a class are smoothed with this many tokens per class, spread as all are.
_PRIOR_TOKENS = 50


@dataclass(frozen=True)
class ClassModel:
    """A trained model."""

    lexicon: DataFrame
    """Each training ``word`` as bytes, with its ``count`` and ``class``."""
    pairs: np.ndarray
    """How often each class follows each class."""
    vocabulary_size: int
    resident_words: int

    @property
    def classes(self) -> Classes:
        """The numbering of the classes."""
        return Classes(len(self.pairs) - 2)

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.pairs.sum())

    @property
    def unknown(self) -> float:
        """The probability of an unseen token: its share if half is added to every count."""
        return 0.5 / (self.tokens + 0.5 * (self.vocabulary_size + 1))

    def steps(self) -> np.ndarray:
        """By previous class and class, a token's probability divided by its count, if any."""
        sizes = self.pairs.sum(axis=0)
        prior = _PRIOR_TOKENS * self.classes.of_words
        smoothed = self.pairs + prior * sizes / max(self.tokens, 1)
        transitions = smoothed / (self.pairs.sum(axis=1, keepdims=True) + prior)
        steps = (1 - self.unknown) * transitions / np.maximum(sizes, 1)
        return np.where(sizes > 0, steps, self.unknown)


def train_class_model(
    docs: DataFrame,
    classes: int = 32,
    *,
    text: str = "text",
    shaping_words: int = 1024,
    resident_words: int = 1 << 21,
) -> ClassModel:
    """Learn a model from all whole texts.

    ``shaping_words`` is how many of the most frequent words shape the classes. Words with
    at least ``1 / resident_words`` of all tokens, so no more than that many, go to every task.

    A null text is an empty one, which has only its end. Repeated rows all count, equally
    frequent words rank by their bytes, and other columns are ignored. An empty table gives a
    model to which every token is unknown and has probability 1.
    """
    if not 1 <= classes <= _MAX_CLASSES or min(shaping_words, resident_words) < 1:
        raise ValueError(f"there must be 1 to {_MAX_CLASSES} classes, and some words")
    numbering = Classes(classes)
    texts = docs.select(to_utf8_bytes(text).alias("data"))
    lexicon = materialize(_build_lexicon(texts, numbering, shaping_words), "lexicon")
    with temporary_tables(docs.sparkSession) as table:
        rows = texts.withColumn("carried", F.lit(0))
        encoded = _encode_texts(rows, lexicon, numbering, resident_words, table)
        counted = _map_in_arrow(
            encoded, class_counts.count_class_pairs, _CELL_COUNTS_SCHEMA, numbering
        )
        pairs = _collect_count_matrix(counted, numbering.total, table)
    return ClassModel(lexicon, pairs, lexicon.count(), resident_words)


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    keep: Sequence[str] = ("doc_id",),
    *,
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of each row, and the ``score`` of its text, a log10 probability.

    Rows also get the ``perplexity``, ``n_tokens``, ``n_known`` (seen in training) and, to
    compare with, the ``base_score`` of a unigram model that adds a half to every count.

    A null text is an empty one, and texts of any length are scored whole. Rows are scored
    one by one, so ids may be null or repeated. Other columns are ignored, and a kept one
    with a result's name is replaced. An empty table gives an empty result.
    """
    carried = F.struct(*map(quoted, keep)).alias("carried")
    rows = docs.select(carried, to_utf8_bytes(text).alias("data"))
    encoded = _encode_texts(
        rows,
        model.lexicon,
        model.classes,
        model.resident_words,
        lambda r: materialize(r, "tokens"),
    )
    schema = _schema_with_passthrough(encoded, class_counts.SCORE_SUMS_SCHEMA)
    sums = _map_in_arrow(
        encoded, class_counts.sum_logs, schema, np.log10(model.steps())
    )
    tokens = F.col("n_tokens")
    known = F.col("n_known")
    score = F.col("log_steps") + F.col("log_counts")
    above_unknown = F.col("log_padded_counts") - known * math.log10(0.5)
    results = {
        "n_tokens": tokens,
        "n_known": known,
        "base_score": tokens * math.log10(model.unknown) + above_unknown,
        "score": score,
        "perplexity": F.pow(10, -score / tokens),
    }
    kept = {
        name: F.col("carried")[name] for name in keep if name.lower() not in results
    }
    return sums.select(
        *(column.alias(name) for name, column in (kept | results).items())
    )


_CELL_COUNTS_SCHEMA = "cell long, count long"


def _map_in_arrow(
    rows: DataFrame, step: Callable, schema: str | StructType, *arguments
) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return step(batches, *arguments)

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def _schema_with_passthrough(rows: DataFrame, schema: str) -> StructType:
    return StructType([rows.schema["carried"], *StructType.fromDDL(schema)])


def _collect_count_matrix(cells: DataFrame, size: int, table: Callable) -> np.ndarray:
    """Sum the partial counts of a square matrix of fixed size."""
    summed = table(cells.groupBy("cell").agg(F.sum("count").alias("count"))).toArrow()
    matrix = np.zeros(size**2, np.int64)
    matrix[summed["cell"].to_numpy()] = summed["count"].to_numpy()
    return matrix.reshape(size, size)


def _build_lexicon(texts: DataFrame, classes: Classes, shaping_words: int) -> DataFrame:
    spark = texts.sparkSession
    with temporary_tables(spark) as table:
        counts = table(
            _map_in_arrow(texts, class_counts.count_words, "word binary, count long")
            .filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        order = F.col("word") != F.lit(END_TOKEN), F.desc("count"), "word"
        frequent = {
            bytes(word): n for word, n in counts.orderBy(*order).take(shaping_words + 1)
        }
        frequent[END_TOKEN] = frequent.pop(END_TOKEN, 0)
        words = pa.array(frequent.keys(), pa.binary())
        counted = _map_in_arrow(
            texts, class_counts.count_word_pairs, _CELL_COUNTS_SCHEMA, words
        )
        bigrams = _collect_count_matrix(counted, len(words) + 1, table).astype(float)

    assigned = exchange.cluster_words(bigrams, classes.of_words, fixed=2)
    pairs = exchange.count_class_bigrams(bigrams, assigned, classes.total)
    gains = exchange.rare_word_gains(pairs, classes.of_words)
    # With little evidence, a word belongs where most words do.
    prior = np.log(np.bincount(assigned)[: classes.of_words] + 0.5)
    neighbours = _map_in_arrow(
        texts,
        class_counts.count_neighbours,
        class_counts.NEIGHBOURS_SCHEMA,
        words,
        assigned,
        classes,
    )
    by_word = neighbours.repartition("word").sortWithinPartitions("word")
    rest = _map_in_arrow(
        by_word, class_counts.choose_classes, class_counts.LEXICON_SCHEMA, gains, prior
    )
    shaping = {
        "word": words,
        "count": list(frequent.values()),
        "class": assigned[:-1].astype("i4"),
    }
    return rest.union(spark.createDataFrame(pa.table(shaping)).filter("count > 0"))


def _encode_texts(
    rows: DataFrame,
    lexicon: DataFrame,
    classes: Classes,
    resident_words: int,
    table: Callable,
) -> DataFrame:
    """The rows as ``class_counts.ENCODED``, with what was ``found`` for their missing words."""
    tokens = lexicon.agg(F.sum("count")).first()[0] or 0
    resident = lexicon.filter(
        (F.col("count") >= tokens / resident_words)
        & (F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    schema = _schema_with_passthrough(rows, class_counts.ENCODED_SCHEMA)
    encoded = _map_in_arrow(rows, class_counts.encode, schema, resident.toArrow())
    encoded = table(encoded.withColumn("row", F.monotonically_increasing_id()))
    entry = F.struct(
        "at",
        F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("class", F.lit(classes.unknown)).alias("class"),
    )
    found = (
        encoded.select("row", F.posexplode("missing").alias("at", "word"))
        .join(lexicon, "word", "left")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(entry)).alias("found"))
    )
    return encoded.drop("missing").join(found, "row", "left").drop("row")
