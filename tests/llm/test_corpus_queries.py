"""Tests for the built-in queries on sample data, against SQL, brute force or held-out labels."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import duckdb
import pytest

from practice_marts.llm import queries
from practice_marts.registry import equivalent_sql
from tests.llm.corpora import collect_sorted, lower, stored, split_words
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_line_cleaning import compute_text_metrics
from tests.llm.test_pii import pattern_spans


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return sorted(stored(data_dir, "documents"), key=lambda doc: doc["doc_id"])


@pytest.fixture
def results(spark, data_dir, docs):
    """Return a function that runs a query and pairs each document with its result row."""
    return lambda query: list(
        zip(docs, collect_sorted(query(spark, data_dir)), strict=True)
    )


def is_held_out(doc, num_folds) -> bool:
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds == 2


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.jaccard_components])
def test_queries_match_equivalent_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(equivalent_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert Counter(result_df.collect()) == Counter(expected.fetchall())


def test_language_accuracy_on_held_out_documents(results):
    doc_rows = results(queries.document_languages)
    assert all(row["held_out"] == is_held_out(doc, 4) for doc, row in doc_rows)
    is_correct = [
        row["lang_pred"] == doc["lang"] for doc, row in doc_rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(results, docs):
    tokens = {doc["doc_id"]: [*split_words(lower(doc["text"])), ""] for doc in docs}
    train_docs = [doc for doc in docs if not is_held_out(doc, 7)]
    word_counts = Counter(word for doc in train_docs for word in tokens[doc["doc_id"]])
    total = word_counts.total()
    doc_rows = results(queries.class_model_scores)
    for doc, row in doc_rows:
        token_freqs = [word_counts[word] for word in tokens[doc["doc_id"]]]
        assert (row["held_out"], row["train_tokens"]) == (is_held_out(doc, 7), total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
        )
        unigram_score = sum(
            math.log10((count + 1) / (total + len(word_counts) + 1))
            for count in token_freqs
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)
    assert (
        sum(row["score"] - row["base_score"] for _, row in doc_rows if row["held_out"])
        > 0
    )


def test_page_texts_match_article_blocks(spark, data_dir):
    text_by_page_id = {
        row["page_id"]: row["text"]
        for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in stored(data_dir, "pages"):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert text_by_page_id.pop(page["page_id"]) == "\n".join(filter(None, lines))
    assert not text_by_page_id


def test_benchmark_leaks_match_brute_force(results, docs, data_dir):
    items = [(item["item_id"], item["text"]) for item in stored(data_dir, "benchmark")]
    expected = compute_expected_contamination([doc["text"] for doc in docs], items)
    assert any(hit_positions for _, hit_positions, _ in expected)
    for (_, row), (n_words, hit_positions, item_ids) in zip(
        results(queries.benchmark_leaks), expected
    ):
        assert list(row.values())[1:6] == [
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(item_ids),
            bool(hit_positions),
        ]


def test_pii_spans_match_full_scan(results):
    for doc, row in results(queries.personal_data):
        spans = pattern_spans(doc["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(span_strings) and row["spans"].startswith(
            ",".join(span_strings)
        )
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)


def test_detected_licenses_match_notices_in_text(results):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    for doc, row in results(queries.document_licenses):
        assert row["licenses"] == ",".join(
            license_id for license_id in notices if notices[license_id] in doc["text"]
        )


def test_quality_verdicts_match_labels(results, data_dir):
    labels = {label["doc_id"]: label["quality"] for label in stored(data_dir, "labels")}
    doc_rows = results(queries.quality_verdicts)
    assert all(
        compute_text_metrics(doc["text"]).items() <= row.items()
        for doc, row in doc_rows
    )
    eval_rows = [
        row for _, row in doc_rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) / len(eval_rows)
        > 0.99
    )


def test_source_mix_is_within_half_a_document_of_each_target(results):
    doc_rows = results(queries.source_mix)
    assert all(row["size"] == len(split_words(doc["text"])) for doc, row in doc_rows)
    targets, unweighted_targets = [], set()
    for index, source in enumerate(sorted({doc["source"] for doc, _ in doc_rows})):
        rows = [row for doc, row in doc_rows if doc["source"] == source]
        sizes = [row["size"] for row in rows]
        target = rows[0]["target"]
        assert {(row["source_size"], row["target"]) for row in rows} == {
            (sum(sizes), target)
        }
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert abs(sum(row["taken"] for row in rows) - target) <= max(sizes) / 2 + 1
        targets.append(target)
        if target < 2 * sum(sizes):
            unweighted_targets.add(round(target / (3, 1, 2)[index % 3], 3))
    assert len(unweighted_targets) == 1
    assert sum(targets) == pytest.approx(1.5 * sum(row["size"] for _, row in doc_rows))
