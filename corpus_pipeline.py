"""Turn raw documents into sampled token ids: filter, clean, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All but the last return the document
columns. Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.boilerplate import remove_boilerplate
from footfall.llm.mixing import MixConfig, mix_sources
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.pieces import sample_segmentations
from footfall.llm.quality import evaluate_quality
from footfall.storage.scratch import materialize, temporary_tables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or atypical for their language."""
    return evaluate_quality(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars``. No rows are dropped."""
    cleaned_df = remove_boilerplate(docs.select(*COLUMNS), site="source")
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to match the target source weights."""
    return mix_sources(docs.select(*COLUMNS), MixConfig(queries.SOURCE_WEIGHTS)).select(
        *COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations for each row of the mixed corpus."""
    return sample_segmentations(docs, queries.load_production_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared storage.

    Columns outside the document schema are dropped. Each stage's operator defines how nulls,
    ties and duplicate rows are handled. An empty input produces an empty result.
    """
    docs = queries.documents(spark, sf_dir)
    *upstream_stages, (final_name, final_stage) = STAGES
    with temporary_tables(spark) as write_temp_table:
        for _, stage in upstream_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_folder", help="holds documents.parquet")
    parser.add_argument("output_folder", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
