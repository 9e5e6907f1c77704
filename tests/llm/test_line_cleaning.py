"""Tests for the line-cleaning quality rules. The low-quality lines are synthetic test data."""

import random
import re
from collections import Counter

from practice_marts.llm.line_cleaning import clean_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_sentence,
    add_conflicting_columns,
    split_words,
)

BOILERPLATE_LINES = {
    "Home | News | Sport | Contact.": "navigation",
    "» Read more...": "navigation",
    "This site uses cookies to serve you.": "boilerplate",
    "BUY!! THIS!! NOW!! OK.": "overpunctuated",
    "one### two$$$ three*** four.": "overpunctuated",
    "So So So it it it goes. goes.": "stuttering",
    "Ok. a heading without an end": "unfinished",
}


def compute_text_metrics(text) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def run_line_cleaning(spark, texts, **options) -> list[dict]:
    return collect_sorted(clean_lines(documents(spark, texts), **options))


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\t", "😀|<", "\n", "\n", "\r\n", " ", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a"]
    for text, row in zip(texts, run_line_cleaning(spark, texts), strict=True):
        assert compute_text_metrics(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_each_rule_removes_matching_line_and_preserves_prose(spark):
    valid_lines = [
        generate_sentence(random.Random(2), 40),
        'She said: "It costs $5 & more - really!?"',
        "No, no, no. It ends like this. aside",
        "It.",
        "这是一个句子。",
    ]
    rows = run_line_cleaning(
        spark,
        [
            "\n".join([valid_lines[0], "", line, *valid_lines[1:], valid_lines[3]])
            for line in BOILERPLATE_LINES
        ],
    )
    for (line, rule_name), row in zip(BOILERPLATE_LINES.items(), rows, strict=True):
        assert (row["line_faults"], row["n_bad_lines"], row["n_dup_lines"]) == (
            [rule_name],
            1,
            1,
        )
        assert row["lost_chars"] == len(line.replace(" ", "")) + len(valid_lines[3])
        assert row["clean_text"] == "\n".join(valid_lines) and row["kept"]


def test_rejects_document_when_removed_chars_exceed_threshold(spark):
    sentence = "a b c d e f g h i j k."
    rows = run_line_cleaning(
        spark, [f"{sentence}\n{'x' * removed_chars}" for removed_chars in (8, 9)]
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_supports_custom_rules(spark):
    (row,) = run_line_cleaning(
        spark, ["one\ntwo words"], rules={"lonely": lambda line: line.n_words < 2}
    )
    assert (row["clean_text"], row["line_faults"]) == ("two words", ["lonely"])


def test_plan_has_no_shuffle_or_python_udfs(spark, sample_dir):
    filtered_df = clean_lines(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)


def test_handles_long_texts_duplicate_rows_empty_input_and_conflicting_columns(spark):
    text = generate_sentence(random.Random(3), 200_000)
    text += " " + " ".join(text.split()[:7])
    docs = add_conflicting_columns(documents(spark, [text]), "kept", "n_words")
    result_df = clean_lines(docs.union(docs))
    assert_conflicting_columns_preserved(result_df)
    assert (
        result_df.select("n_words", "n_repeat_words", "kept").collect()
        == [(200_007, 14, True)] * 2
    )
    assert run_line_cleaning(spark, []) == []
    for row in run_line_cleaning(spark, [None, ""]):
        assert (row["clean_text"], row["kept"]) == ("", False)
