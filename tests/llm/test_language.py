"""Tests for language identification, using synthetic languages with different alphabets."""

import random

import pytest

from practice_marts.llm import language
from practice_marts.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    generate_sentence,
    table,
    add_conflicting_columns,
)

ALPHABETS = {
    "north": "aeiklmnst",
    "south": "aeobdgrsv",
    "west": "eiuchpqtz",
    "east": "абвгдежзи",
}
LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_sentence(rng, 200, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for _ in range(30)
    ]
    invalid_rows = [(None, "north"), ("123", "digits"), ("unlabelled text", None)]
    return train_language_model(table(spark, LABELLED_TEXT_SCHEMA, rows + invalid_rows))


def generate_multilingual_text(rng, **words):
    return "\n".join(
        generate_sentence(rng, count, ALPHABETS[lang]) for lang, count in words.items()
    )


def test_learns_only_labels_with_alphabetic_text(model):
    assert model.languages == sorted(ALPHABETS)


def test_identifies_single_language_in_unseen_monolingual_texts(spark, model):
    rng = random.Random(2)
    langs = list(ALPHABETS) * 25
    texts = [
        generate_multilingual_text(rng, **{lang: rng.randint(8, 300)}).upper()
        for lang in langs
    ]
    rows = collect_sorted(
        identify_languages(documents(spark, texts, lang="east"), model)
    )
    assert [row["languages"] for row in rows] == [
        [{"lang": lang, "share": 1}] for lang in langs
    ]
    assert [row["lang_pred"] for row in rows] == langs
    assert all(0.99 < row["score"] <= 1 for row in rows)


def test_identifies_languages_and_shares_in_multilingual_texts(spark, model):
    rng = random.Random(3)
    texts = [
        generate_multilingual_text(rng, south=300, north=700),
        generate_multilingual_text(rng, north=200, west=500, south=300),
        generate_multilingual_text(rng, north=1000, south=1),
    ]
    rows = collect_sorted(identify_languages(documents(spark, texts), model))
    shares = [
        {entry["lang"]: entry["share"] for entry in row["languages"]} for row in rows
    ]
    assert shares[0] == pytest.approx({"north": 0.7, "south": 0.3}, abs=0.03)
    assert shares[1] == pytest.approx(
        {"west": 0.5, "south": 0.3, "north": 0.2}, abs=0.03
    )
    assert list(shares[1]) == ["west", "south", "north"]
    assert shares[2] == {"north": 1}
    assert [row["score"] for row in rows] == pytest.approx([0.7, 0.5, 1], abs=0.03)


def test_scores_long_text_without_truncation(spark, model):
    text = generate_multilingual_text(random.Random(4), south=100_000, west=400_000)
    (row,) = collect_sorted(identify_languages(documents(spark, [text]), model))
    assert (row["lang_pred"], row["score"]) == ("west", pytest.approx(0.8, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3",
        "😀 ½ … \u0301",
        "x",
        "½日本",
        "γεια σου κόσμε " * 500,
    ]
    rows = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [(row["lang_pred"], row["score"]) for row in rows[:5]] == [("und", 0)] * 5
    assert all(
        row["lang_pred"] in ALPHABETS and 0 <= row["score"] < 0.5 for row in rows[5:]
    )


def test_breaks_ties_by_document_count_then_language_name(spark):
    for labels, expected in ((["b", "a"], "a"), (["b", "a", "b"], "b")):
        tied_model = train_language_model(
            table(spark, LABELLED_TEXT_SCHEMA, [("same text", lang) for lang in labels])
        )
        assert (
            identify_languages(documents(spark, ["same"]), tied_model).first().lang_pred
            == expected
        )


def test_filters_by_score_and_language(spark, model):
    rng = random.Random(5)
    mixed_text = generate_multilingual_text(rng, north=50, south=50, west=50)
    texts = [
        generate_multilingual_text(rng, north=50),
        generate_multilingual_text(rng, east=50),
        mixed_text,
        None,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "score", "languages")
    assert collect_sorted(filter_by_language(docs, model)) == collect_sorted(docs)[:2]
    filtered_df = filter_by_language(docs.union(docs), model, wanted=["east"])
    assert collect_sorted(filtered_df) == collect_sorted(docs)[1:2] * 2
    assert_conflicting_columns_preserved(identify_languages(docs, model))


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["text"]), empty_model).first().lang_pred
        == "und"
    )


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            table(spark, LABELLED_TEXT_SCHEMA, [("text", lang) for lang in "abc"])
        )
