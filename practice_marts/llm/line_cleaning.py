"""Line-level quality filters that clean a text and reject it if too little remains.

All logic uses per-row column expressions, so there are no shuffles or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.columns import WORD_PATTERN, sanitize_text, with_struct_fields

_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# Separators in menus and breadcrumbs, and lines that consist of a single menu entry.
_MENU_SEPARATOR = r"[|·•›]| [>/] "
_MENU_ENTRY = (
    r"(?i)^\W*(home|menu|next|previous|log ?in|sign (in|up)|read more|share|back to top"
    r"|skip to (main )?content)\W*$"
)
# Phrases common in site-wide notices, and the maximum word count of a boilerplate line.
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|cookie policy|(uses?|accept( all)?) cookies"
    r"|terms of (use|service)|enable javascript|lorem ipsum|subscribe to our|click here"
)
_MAX_BOILERPLATE_WORDS = 30
_UP_TO_LAST_SENTENCE_END = r"(?s)^.*(?:[.!?…:][\"'”’»)\]]{0,3}(?=\s|$)|[。！？।؟])"


@dataclass(frozen=True)
class Line:
    """A line that has at least one word."""

    text: Column
    words: Column

    @property
    def n_words(self) -> Column:
        return F.size(self.words).cast("long")

    def count(self, pattern: str) -> Column:
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")


def _is_navigation(line: Line) -> Column:
    is_menu_entry = (line.n_words <= 4) & line.text.rlike(_MENU_ENTRY)
    return is_menu_entry | (5 * line.count(_MENU_SEPARATOR) >= line.n_words)


def _is_boilerplate(line: Line) -> Column:
    return (line.n_words <= _MAX_BOILERPLATE_WORDS) & line.text.rlike(
        _BOILERPLATE_PATTERN
    )


def _has_excess_punctuation(line: Line) -> Column:
    """Flag lines with at least one run of symbols, ``!`` or ``?`` per three words."""
    return 3 * line.count(r"[#*$%&<>!?]{2,}") >= F.greatest(line.n_words, F.lit(3))


def _is_unfinished(line: Line) -> Column:
    """Flag lines where complete sentences make up less than half of the characters."""
    complete_sentences = F.regexp_extract(line.text, _UP_TO_LAST_SENTENCE_END, 0)
    return 2 * F.length(complete_sentences).cast("long") < F.length(line.text)


def _has_consecutive_repeats(line: Line) -> Column:
    """Flag lines where at least 40% of the words, and at least three, repeat the previous word."""
    n_repeats = F.size(
        F.filter(line.words, lambda word, i: word == F.get(line.words, i - 1))
    )
    return 5 * n_repeats.cast("long") >= F.greatest(2 * line.n_words, F.lit(15))


# Maps each reason for removing a line to its predicate. The first matching rule is reported.
LINE_RULES: Mapping[str, Callable[[Line], Column]] = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "overpunctuated": _has_excess_punctuation,
    "stuttering": _has_consecutive_repeats,
    "unfinished": _is_unfinished,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Line], Column]] = LINE_RULES,
    max_lost_percent: int = 40,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag, computed from the full ``text``.

    ``clean_text`` omits lines that are blank, duplicate an earlier line (``n_dup_lines``) or fail
    one of ``rules`` (``n_bad_lines``, with the distinct reasons in ``line_faults``). ``word_chars``
    counts the code points in the text's ``n_words`` words, and ``lost_chars`` counts those removed.
    ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_repeat_words`` counts the words
    covered by any duplicate 5-gram.

    ``base_failed`` is true if the text has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in duplicate 5-grams. A text is kept if it passes both checks
    and loses at most ``max_lost_percent`` of its ``word_chars``; values exactly at a limit pass.

    A null or empty text gets zero counts and an empty ``clean_text``, and is not kept. Duplicate
    rows are preserved, and empty input gives empty output. Input columns with these names are
    overwritten; others pass through.
    """

    def compute_metrics(text: Column, words: Column, lines: Column) -> Column:
        classified = F.transform(
            F.array_distinct(lines), lambda line: _classify_line(line, rules)
        )
        return _bind_once(
            partial(_compute_text_metrics, text, words, lines),
            classified,
            _count_chars(words),
        )

    metrics = _bind_once(
        lambda text: _bind_once(
            compute_metrics, text, _split_words(text), _split_lines(text)
        ),
        sanitize_text(),
    )
    metrics_df = with_struct_fields(docs, metrics)
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("lost_chars") <= max_lost_percent * F.col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & within_loss_limit}
    )


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, judged: Column, chars: Column
) -> Column:
    valid_lines = F.filter(judged, lambda line: line["fault"].isNull())
    failed_rules = F.array_compact(judged["fault"])
    return F.struct(
        _count(words).alias("n_words"),
        chars.alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        (_count(lines) - _count(judged)).alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
        _count(failed_rules).alias("n_bad_lines"),
        F.sort_array(F.array_distinct(failed_rules)).alias("line_faults"),
        (chars - _array_sum(valid_lines["chars"])).alias("lost_chars"),
        F.array_join(valid_lines["text"], "\n").alias("clean_text"),
    )


def _classify_line(
    text: Column, rules: Mapping[str, Callable[[Line], Column]]
) -> Column:
    def apply_rules(words: Column) -> Column:
        checks = (
            F.when(predicate(Line(text, words)), name)
            for name, predicate in rules.items()
        )
        failed_rule = F.coalesce(*checks, F.lit(None).cast("string"))
        return F.struct(
            text.alias("text"),
            _count_chars(words).alias("chars"),
            failed_rule.alias("fault"),
        )

    return _bind_once(apply_rules, _split_words(text))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting only if the text has a duplicate."""

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )

    def with_position(text: Column, start: Column) -> Column:
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered(ngrams: Column) -> Column:
        starts = _bind_once(
            _duplicate_window_starts, F.sort_array(F.transform(ngrams, with_position))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, _bind_once(_count_covered_words, F.sort_array(starts))
        )

    last_start = F.size(words) - _WINDOW_WORDS
    n_repeated = _bind_once(
        count_covered, F.transform(F.sequence(F.lit(0), last_start), ngram_at)
    )
    return F.coalesce(F.when(last_start > 0, n_repeated), F.lit(0))


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            F.get(ordered, index + offset)["text"] for offset in (-1, 1)
        )
        return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

    return F.filter(ordered, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""

    def non_overlapping_length(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS))

    return _array_sum(F.transform(starts, non_overlapping_length))


def _bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, evaluating each value only once.

    Otherwise, an expression referenced inside an array function is re-evaluated for each element.
    """
    names = [f"value{i}" for i in range(len(values))]
    record = F.struct(*(value.alias(name) for value, name in zip(values, names)))
    return F.transform(
        F.array(record), lambda bound: func(*(bound[name] for name in names))
    )[0]


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _split_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words)).cast("long")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )
