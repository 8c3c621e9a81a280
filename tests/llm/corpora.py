"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
STOPWORDS = {
    "en": "the of and to a is in that".split(),
    "de": "der die und zu ein ist im das".split(),
}

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *"data owner key copies count row word line page part band home text_id fingerprint".split(),
    *"_key _copies _spans _salt _size _removal _row _page _measures _place _fingerprint".split(),
    *["a.b", "two words"],
)


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    """Generate random sentences in which about a third of the words are stopwords."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(STOPWORDS[language])
        return "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))

    return " ".join(
        generate_word() + rng.choice([""] * 11 + ["."]) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(long_text_words: int = 30_000) -> list[tuple]:
    """Return (id, text) pairs with nulls, duplicates, unusual whitespace and one very long text."""
    rng = Random(5)
    article = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, "ONE"),
        (6, "Ä b \U0001f3ab\x00 ▁"),
        (10, article),
        (10, article),
        (7, article),
        (11, article.replace(" ", " \n\t")),
        (12, apply_random_edits(rng, article, 2)),
        (12, f"{generate_text(rng, 80)} {passage}"),
        (None, f"{passage} {generate_text(rng, 80)}"),
        (None, article),
        (None, None),
        (-(2**63), "ab " * 400),
        (2**63 - 1, "é" * 700),
        (20, f"{generate_text(rng, long_text_words)} {passage}"),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``DOCUMENT_SCHEMA``; omitted trailing columns are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, filled with a sentinel value."""
    return docs_df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMNS, *output_columns)
        ],
    )


def assert_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
