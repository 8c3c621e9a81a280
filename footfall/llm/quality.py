"""Filter out documents whose character or word distribution is atypical for their language.

Each document has two histograms: one over character classes, and one over its language's
most common words, with an extra bin for all other words. Both are compared with the
language's reference distribution by Jensen-Shannon distance, which ranges from 0 to 1.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.names import unique_column_name
from footfall.llm.texts import (
    NON_SPACE,
    SPACE,
    fingerprint,
    let,
    null_to_empty,
    split_on_whitespace,
)
from footfall.operators.ranking import top_k
from footfall.operators.skew import salted_join
from footfall.storage.scratch import materialize, temporary_tables

SYMBOLS = r"[#*$%&|<>]"
_LOWER_OR_CASELESS_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
# Character classes other than whitespace, lowercase or caseless letters, and the catch-all class.
_CHAR_CLASS_PATTERNS = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[.,]", SYMBOLS)
_NUM_CHAR_CLASSES = len(_CHAR_CLASS_PATTERNS) + 3

_FIXED_POINT_SCALE = 1 << 24
_MAX_COMMON_WORD_LENGTH = 32
_MAX_SHORT_WORD_LENGTH = 5
_LONG_WORD_BUCKETS = 4096
_MOST_WORDS_TO_BROADCAST = 100_000
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter."""

    min_words: int = 50
    """Shorter documents always fail and are excluded from the reference distributions."""
    max_repeated_percent: int = 50
    """Maximum percentage of words covered by trigrams that occur more than once in the text."""
    max_character_distance: float = 0.25
    max_word_distance: float = 0.35
    common_words: int = 24
    min_reference_documents: int = 10
    """Documents of at least ``min_words`` words that a language needs for its own reference."""


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference_docs: DataFrame | None = None,
    *,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is ``kept``.

    Reference distributions are built from all of ``reference_docs``, which defaults to
    ``docs``. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words``;
    - ``base_failed``: the text is too short or too repetitive for reliable histograms;
    - ``character_distance`` and ``word_distance``;
    - ``kept``: the base checks passed and neither distance exceeds its threshold. Thresholds
      are widened by the expected sampling noise for a document of that length.

    Thresholds are inclusive, and word frequency ties are broken lexicographically. A null
    text is treated as empty, so it fails and has null distances. Long texts are never
    truncated. If the language is null or has no reference, characters are compared with the
    distribution pooled over all languages and ``word_distance`` is null. Duplicate rows are
    all counted and get the same result. Other columns pass through, unless an output column
    of the same name overwrites them. Empty input returns an empty DataFrame.
    """
    reference_corpus = docs if reference_docs is None else reference_docs
    references = build_language_references(reference_corpus, rules, text, language)
    pooled_freqs = _pooled_char_frequencies(references, rules)
    key_col, doc_count_col, reference_col, metrics_col = (
        unique_column_name(name, docs)
        for name in ("language", "documents", "reference", "measures")
    )
    valid_references = references.filter(
        F.col("documents") >= rules.min_reference_documents
    ).select(
        F.col("language").alias(key_col),
        F.col("documents").alias(doc_count_col),
        F.struct("characters", "common", "word_shares").alias(reference_col),
    )
    keyed = docs.withColumn(key_col, _language_key(language))
    if valid_references.count() * rules.common_words <= _MOST_WORDS_TO_BROADCAST:
        joined = keyed.join(F.broadcast(valid_references), key_col, "left")
    else:
        null_salted = keyed.withColumn(
            key_col, F.coalesce(key_col, F.sha1(null_to_empty(text)).cast("binary"))
        )
        joined = salted_join(
            null_salted, valid_references, [key_col], doc_count_col, [text], "left"
        )

    # Wrap the metrics in explode() so they are computed once, whatever filter is applied downstream.
    metrics = _compute_metrics(null_to_empty(text), F.col(reference_col), pooled_freqs)
    return (
        joined.withColumn(metrics_col, F.explode(F.array(metrics)))
        .withColumns(_apply_quality_rules(F.col(metrics_col), rules))
        .drop(key_col, doc_count_col, reference_col, metrics_col)
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules, text: str, language: str
) -> DataFrame:
    """Build each ``language``'s reference: ``characters``, ``common`` words and ``word_shares``.

    All of its ``documents`` are weighted equally, so long ones do not dominate the distributions.
    """
    docs = docs.select(
        _language_key(language).alias("language"), null_to_empty(text).alias("text")
    )
    docs = docs.filter(F.col("language").isNotNull())
    with temporary_tables(docs.sparkSession) as temp_table:
        references = _mean_word_frequencies(docs, rules, temp_table).join(
            _median_char_frequencies(docs, rules), "language"
        )
        return materialize(references, "references")


def _language_key(language: str) -> Column:
    return fingerprint(F.col(language).cast("string"))


def _mean_word_frequencies(
    docs: DataFrame, rules: QualityRules, temp_table: Callable
) -> DataFrame:
    """Compute mean word frequencies, using fixed-point sums so that row order has no effect."""
    eligible_docs = docs.select(
        "language", F.explode(F.array(split_on_whitespace("text"))).alias("words")
    ).filter(F.size("words") >= max(rules.min_words, 1))
    # Real words are never empty, so an empty-string sentinel per document gives the document count.
    is_word = F.col("word") != ""
    occurrences = (
        eligible_docs.withColumn("weight", F.ceil(_FIXED_POINT_SCALE / F.size("words")))
        .select(
            "language", "weight", F.explode(F.array_append("words", "")).alias("word")
        )
        .filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        .withColumn("weight", F.when(is_word, F.col("weight")).otherwise(1))
    )
    top_words = (
        _top_words_by_language(occurrences, rules.common_words + 1, temp_table)
        .groupBy("language")
        .agg(
            F.max(F.when(~is_word, F.col("weight"))).alias("documents"),
            F.sort_array(
                F.collect_list(F.when(is_word, F.struct("word", "weight")))
            ).alias("bins"),
        )
    )
    freqs = F.transform(
        "bins.weight", lambda weight: weight / F.col("documents") / _FIXED_POINT_SCALE
    )
    return top_words.select(
        "language",
        "documents",
        F.col("bins.word").alias("common"),
        F.array_append(freqs, F.greatest(1 - _array_sum(freqs), F.lit(0.0))).alias(
            "word_shares"
        ),
    )


def _top_words_by_language(
    occurrences: DataFrame, count: int, temp_table: Callable
) -> DataFrame:
    """Return the exact top ``count`` words per language by total ``weight``, empty sentinel first.

    Common words tend to be short, while long words make up most of a vocabulary. Long words are
    therefore aggregated into a fixed number of hash buckets, whose totals are upper bounds on
    their words' weights. Only buckets that could contain a top word are rescanned and
    aggregated per word.
    """

    def select_top_words(totals: DataFrame) -> DataFrame:
        return top_k(
            totals, ["language"], [F.col("word") != "", F.desc("weight"), "word"], count
        )

    is_short = F.octet_length("word") <= _MAX_SHORT_WORD_LENGTH
    total_weight = F.sum("weight")
    short_word = F.when(is_short, F.col("word")).alias("word")
    bucket = F.when(~is_short, F.pmod(F.xxhash64("word"), F.lit(_LONG_WORD_BUCKETS)))
    totals = temp_table(
        occurrences.groupBy("language", short_word, bucket.alias("bucket")).agg(
            total_weight.alias("weight")
        )
    )
    top_short_words = select_top_words(totals.filter("bucket IS NULL").drop("bucket"))
    cutoffs = top_short_words.filter(F.col("rank") == count).select(
        "language", F.col("weight").alias("needed")
    )
    candidate_buckets = (
        totals.join(cutoffs, "language", "left")
        .filter("bucket IS NOT NULL AND weight >= coalesce(needed, 0)")
        .agg(F.collect_set("bucket"))
        .first()[0]
    )
    if not candidate_buckets:
        return top_short_words
    long_words = (
        occurrences.filter(bucket.isin(candidate_buckets))
        .groupBy("language", "word")
        .agg(total_weight)
    )
    return select_top_words(top_short_words.drop("rank").union(long_words))


def _median_char_frequencies(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute median character class frequencies per language.

    Medians are robust to outliers. Rounding the inputs bounds the size of the aggregation state.
    """
    freqs = let(_count_char_classes(F.col("text")), _normalize_counts)
    medians = (
        F.median(F.round(F.col("shares")[i], 4)) for i in range(_NUM_CHAR_CLASSES)
    )
    return (
        docs.filter(F.length("text") >= max(2 * rules.min_words - 1, 1))
        .select("language", F.explode(F.array(freqs)).alias("shares"))
        .groupBy("language")
        .agg(F.array(*medians).alias("characters"))
        .withColumn("characters", _normalize_counts(F.col("characters")))
    )


def _pooled_char_frequencies(references: DataFrame, rules: QualityRules) -> Column:
    """Return character class frequencies over all languages, or null with too few documents."""
    class_totals = (
        references.select(
            "documents", F.posexplode("characters").alias("class", "share")
        )
        .groupBy("class")
        .agg(
            F.sum(
                F.floor(F.col("share") * F.col("documents") * _FIXED_POINT_SCALE)
            ).alias("weight"),
            F.sum("documents").alias("documents"),
        )
        .filter(F.col("documents") >= rules.min_reference_documents)
        .collect()
    )
    freqs = [
        weight / doc_count / _FIXED_POINT_SCALE
        for _, weight, doc_count in sorted(class_totals)
    ]
    return F.lit(freqs or None).cast("array<double>")


def _compute_metrics(text: Column, reference: Column, pooled_freqs: Column) -> Column:
    def build_metrics(words: Column, counts: Column) -> Column:
        expected = F.coalesce(reference["characters"], pooled_freqs)
        histogram = _count_common_words(words, reference["common"])
        columns = {
            "n_words": F.size(words),
            "n_chars": F.length(text),
            "n_spaces": counts[0],
            "n_symbols": counts[2 + _CHAR_CLASS_PATTERNS.index(SYMBOLS)],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
            "character_distance": jensen_shannon_distance(
                _normalize_counts(counts), expected
            ),
            "word_distance": jensen_shannon_distance(
                let(histogram, _normalize_counts), reference["word_shares"]
            ),
        }
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    return let(
        split_on_whitespace(text),
        lambda words: let(
            _count_char_classes(text), lambda counts: build_metrics(words, counts)
        ),
    )


def _apply_quality_rules(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    def get_count(name: str) -> Column:
        return metrics[name].cast("long")

    def exceeds_threshold(
        name: str, threshold: float, num_bins: int, sample_size: Column
    ) -> Column:
        # A sample's expected divergence from its source distribution is about (bins - 1) / (8 n ln 2).
        sampling_noise = F.try_divide(
            F.lit((num_bins - 1) / 8) / F.ln(F.lit(2)), sample_size
        )
        return F.coalesce(
            F.pow(metrics[name], 2) > threshold**2 + sampling_noise, F.lit(False)
        )

    n_words = get_count("n_words")
    is_repetitive = (
        100 * get_count("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold(
        "character_distance",
        rules.max_character_distance,
        _NUM_CHAR_CLASSES,
        get_count("n_chars"),
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1, n_words
    )
    return {
        "n_words": n_words,
        "word_chars": get_count("n_chars") - get_count("n_spaces"),
        "n_symbols": get_count("n_symbols"),
        "n_dup_lines": get_count("n_dup_lines"),
        "n_repeat_words": get_count("n_repeat_words"),
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        "character_distance": metrics["character_distance"],
        "word_distance": metrics["word_distance"],
    }


def jensen_shannon_distance(observed: Column, expected: Column) -> Column:
    """Return the base-2 distance between two probability arrays, or null if either is null."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    """Convert counts to relative frequencies, or null if they sum to zero."""
    return let(
        _array_sum(counts),
        lambda total: F.when(total > 0, F.transform(counts, lambda n: n / total)),
    )


def _count_char_classes(text: Column) -> Column:
    """Count code points per class: whitespace, lowercase or caseless, each pattern, and other.

    Spaces and a-z make up most of a text, so they are stripped before the slower patterns run.
    """

    def remove_matches(column: Column, pattern: str) -> Column:
        return F.regexp_replace(column, f"{pattern}++", "")

    def build_counts(remainder: Column, n_spaces: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.length(remainder) - F.length(remove_matches(remainder, pattern))

        return F.array(
            n_spaces + count_matches(SPACE),
            F.length(text)
            - F.length(remainder)
            - n_spaces
            + count_matches(_LOWER_OR_CASELESS_PATTERN),
            *map(count_matches, _CHAR_CLASS_PATTERNS),
            F.length(
                remove_matches(
                    remainder,
                    f"[{SPACE}{_LOWER_OR_CASELESS_PATTERN}{''.join(_CHAR_CLASS_PATTERNS)}]",
                )
            ),
        )

    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    remainder = remove_matches(text, f"[ {string.ascii_lowercase}]")
    return let(
        remainder,
        lambda stripped: let(n_spaces, lambda count: build_counts(stripped, count)),
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Count occurrences of each common word, with a final bin for all other words."""

    def build_histogram(candidates: Column) -> Column:
        word_counts = F.transform(
            common_words,
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )
        return let(
            word_counts,
            lambda n: F.array_append(n, F.size(words) - _array_sum(n).cast("int")),
        )

    def filter_by_length(max_length: Column) -> Column:
        return F.filter(words, lambda word: F.octet_length(word) <= max_length)

    max_length = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    return let(let(max_length, filter_by_length), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram's hash and position are packed into a long. Sorting these finds the few
    candidate duplicates, and only those are compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*trigram_at(pos)), _POSITION_BITS).bitwiseOR(
            pos.cast("long")
        )

    def unpack_trigram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at")
        )

    packed_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
    )
    candidates = _filter_duplicates_by_key(
        packed_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = F.flatten(
        F.transform(duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, i: Column) -> Column:
            prev_item = F.get(sorted_items, i - 1)
            next_item = F.get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, matches_neighbor)

    return let(F.sort_array(items), keep_duplicates)
