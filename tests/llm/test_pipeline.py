"""Per-stage and end-to-end tests for the corpus pipeline. The email address is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    collect_sorted,
    generate_sentence,
    table,
    add_conflicting_columns,
)

RNG = random.Random(1)
ITEM, COPIED, LEAKING, PRIVATE, CLEAN = (
    generate_sentence(RNG, count) for count in (20, 200, 100, 50, 80)
)
ROWS = [
    (0, CLEAN, "en", "web", len(CLEAN)),
    (1, COPIED, "en", "web", 0),
    (2, f"{COPIED} And more.", "en", "web", 0),
    (3, COPIED.upper(), "en", "web", 0),
    (4, f"{LEAKING} {ITEM}", None, "web", 0),
    (5, f"{PRIVATE} ann@example.org", "en", None, None),
    (5, f"{PRIVATE} ann@example.org", "en", None, None),
    (6, "12 34", "en", "web", 5),
    (7, None, None, None, None),
    (8, "", "en", "web", 0),
    (9, generate_sentence(RNG, 300_000), "en", "books", 0),
    (None, generate_sentence(RNG, 30), "en", "web", 0),
]
ALL_IDS = [row[0] for row in ROWS]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, DOCUMENT_SCHEMA, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("name", "kept", "changed"),
    [
        ("language_id", [0, 1, 2, 3, 4, 5, 5, 9, None], {}),
        ("jaccard_dedup", [0, 1, 4, 5, 6, 7, 8, 9, None], {}),
        ("decontamination", ALL_IDS, {4: LEAKING}),
        ("pii", ALL_IDS, {5: f"{PRIVATE} [EMAIL]"}),
    ],
)
def test_each_cleaning_stage_affects_only_expected_rows(
    spark, data_dir, name, kept, changed
):
    docs = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, ROWS), "score", "component_id", "n_hit", "spans"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(result_df)
    expected_texts = {row[0]: row[1] for row in ROWS} | changed
    actual = [(row["doc_id"], row["text"]) for row in collect_sorted(result_df)]
    assert actual == [(doc_id, expected_texts[doc_id]) for doc_id in kept]


def test_mix_sources_drops_null_and_empty_text(spark, data_dir):
    docs = add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, ROWS), "copy")
    mixed_df = corpus_pipeline.mix_sources(spark, docs, data_dir)
    assert_conflicting_columns_preserved(mixed_df)
    assert {row.doc_id for row in mixed_df.collect()} == set(ALL_IDS) - {7, 8}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, table(spark, DOCUMENT_SCHEMA, []), data_dir).isEmpty()


def test_end_to_end_run_applies_every_stage(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir).filter("doc_id < 9")
    expected = {0: CLEAN, 1: COPIED, 4: LEAKING, 5: f"{PRIVATE} [EMAIL]"}
    assert sorted(mixed_df.select("doc_id", "copy", "text").collect()) == [
        (doc_id, copy, text) for doc_id, text in expected.items() for copy in (0, 1)
    ]
