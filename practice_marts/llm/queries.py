"""Predefined queries that run the corpus operators over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from practice_marts.llm.class_model import score_texts, train_class_model
from practice_marts.llm.columns import word_count
from practice_marts.llm.decontamination import Benchmark, find_leaks
from practice_marts.llm.extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from practice_marts.llm.jaccard import JaccardJoin
from practice_marts.llm.language import identify_languages, train_language_model
from practice_marts.llm.licenses import scan_licenses
from practice_marts.llm.line_cleaning import clean_lines
from practice_marts.llm.pii import find_personal_data
from practice_marts.llm.recipe import TRAINING_MIX, URL_RULES
from practice_marts.llm.url_filter import RuleIndex, apply_url_rules
from practice_marts.session import materialize, create_small_dataframe
from practice_marts.sources.scan import read_input

# PII types that get their own count column and are included in the digest.
_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's raw host and path, the matching rule, and its allow or block verdict."""
    schema = StructType.fromDDL("verdict string, host string, path string")
    rules = create_small_dataframe(
        spark, (dict(zip(schema.names, rule)) for rule in URL_RULES), schema
    )
    pages = read_input(spark, data_dir, "pages")
    verdicts = apply_url_rules(pages, RuleIndex.build(rules), host_as_written=True)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at 75% Jaccard similarity over 5-word shingles."""
    return JaccardJoin.of(_read_documents(spark, data_dir)).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and full language list, training on a 3/4 split."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    languages = F.array_join("languages.lang", ",").alias("languages")
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", languages)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model trained on a 6/7 split."""
    docs = _read_documents(spark, data_dir)
    docs = docs.select("doc_id", _is_held_out(folds=7).alias("held_out"), "text")
    model = train_class_model(docs.filter(~F.col("held_out")))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    score_cols = "base_score", "score", "perplexity"
    return score_texts(docs, model).select(
        "doc_id", "held_out", *count_cols, *score_cols
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from page markup."""
    pages = read_input(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match a benchmark 10-gram or an entire shorter item."""
    benchmark = Benchmark(read_input(spark, data_dir, "benchmark"))
    return find_leaks(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the common PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in _COUNTED_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*_COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category, and the evidence."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics, and ``kept`` flag."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    loss_cols = (
        "n_bad_lines",
        "lost_chars",
        F.array_join("line_faults", ",").alias("line_faults"),
    )
    cleaned = clean_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", *metric_cols, "base_failed", "kept", *loss_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    allotted = TRAINING_MIX.allot(
        materialize(docs, "sizes"), F.array("source"), F.col("size")
    )
    allotment = F.col("allotments")[0]
    return allotted.select(
        "doc_id",
        "size",
        allotment["source_size"].alias("source_size"),
        allotment["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Hold out one fold by the CRC32 of ``doc_id``. Rows with a null ID are used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
