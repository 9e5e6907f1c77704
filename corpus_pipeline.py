"""Five-stage pipeline that turns raw documents into a training data mix.

    spark-submit --py-files practice_marts.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the Parquet tables ``documents`` and ``benchmark``. Each stage consumes the
previous stage's output and is materialized in the shared checkpoint directory, so losing an
executor requires recomputing at most one stage.

Every stage preserves extra columns regardless of name, processes text without truncation, and
returns an empty DataFrame for empty input. All stages except the last return their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_marts.llm.columns import word_count
from practice_marts.llm.decontamination import Benchmark, remove_leaks
from practice_marts.llm.jaccard import drop_near_duplicates
from practice_marts.llm.language import filter_by_language, train_language_model
from practice_marts.llm.pii import mask_personal_data
from practice_marts.llm.recipe import TRAINING_MIX
from practice_marts.session import build_session, materialize
from practice_marts.sources.scan import read_input


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` labels.

    Rows whose text is null or has no letters are dropped. Unlabelled documents are classified like
    any other, but if no document has a label, no language is learned and all rows are dropped.
    Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Rows with no id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Null and empty texts are unchanged, and duplicate rows are treated identically.
    """
    return remove_leaks(docs, Benchmark(read_input(spark, sf_dir, "benchmark")))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept; null and empty texts are unchanged."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to approximate its target weight.

    Texts with no words are dropped, and duplicate rows are sampled the same number of times. Adds
    ``copy`` and ``mixed_as``, overwriting any existing columns with those names.
    """
    return TRAINING_MIX.apply(docs, F.array("source"), word_count())


STAGES = [
    ("language_id", identify_language),
    ("jaccard_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--master", help="such as local[8]; by default spark-submit decides"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
