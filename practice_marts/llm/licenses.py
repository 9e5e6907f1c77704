"""Licence detection by matching sequences of sentences.

Each sentence is normalised and mapped to the ids of the known licence sentences it contains.
Ordered rules then match licences against the id sequence (based on German, Manabe and
Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code Files",
2010). No shuffle is needed, and a vectorised prefilter skips texts without licensing keywords.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from practice_marts.llm import license_rules
from practice_marts.llm.blocks import map_blocks
from practice_marts.llm.columns import with_struct_fields
from practice_marts.llm.license_rules import (
    CATEGORIES,
    NEUTRAL_SENTENCE_IDS,
    NO_NOTICE,
    UNKNOWN,
    Rule,
)

UNKNOWN_LICENSE = "LicenseRef-unknown"

# Placeholder id for sentences unrelated to licensing.
_PROSE_ID = "-"
# Notices are often wrapped, so a single line break does not end a sentence; nor does an initial.
_SENTENCE_END = re.compile(r"[.!?](?<!\b[a-z]\.)[\"')]*\s|\n[^\w\n]*\n")
_NON_WORD_CHARS = re.compile(r"(?:[^\w.]|_|\.(?![0-9])|(?<![0-9])\.)+")
_LICENSING = re.compile(rf"\b(?:{license_rules.LICENSING_PATTERN})\b")
_NEGATION = re.compile(rf"\b{license_rules.NEGATION_PATTERN}\Z")
_MAX_NEGATION_LENGTH = 64

_LICENSE_RESULT_TYPE = pa.struct(
    [
        ("licenses", pa.list_(pa.string())),
        ("license_category", pa.string()),
        ("license_sentences", pa.list_(pa.string())),
    ]
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[Rule] = license_rules.RULES,
    keywords: str = license_rules.KEYWORD_PATTERN,
) -> DataFrame:
    """Add columns describing the licence notices found anywhere in each ``text``.

    ``licenses`` lists the distinct licence names, sorted. Licensing sentences that match no rule
    add ``LicenseRef-unknown``. ``license_category`` is the most restrictive category found, or
    "none". ``license_sentences`` lists the matched sentence ids, in order, as evidence.
    Custom ``sentences`` must each contain one of the ``keywords``.

    Null or empty text has no licence. Duplicate rows are kept, and empty input produces empty
    output. Existing columns with the three output names are overwritten; others pass through.
    """
    scanner = _LicenseScanner(sentences, rules, keywords)

    def scan_block(texts: pa.Array) -> pa.Array:
        results = [([], NO_NOTICE, [])] * len(texts)
        has_keyword = pc.match_substring_regex(texts, f"(?is){keywords}")
        for row in np.flatnonzero(has_keyword.to_numpy(zero_copy_only=False)):
            results[row] = scanner.scan(texts[row].as_py())
        return pa.array(results, _LICENSE_RESULT_TYPE)

    return with_struct_fields(
        docs, map_blocks(scan_block, _LICENSE_RESULT_TYPE, "text")
    )


class _LicenseScanner:
    def __init__(
        self, sentences: Mapping[str, str], rules: Sequence[Rule], keywords: str
    ) -> None:
        self._identifiers = {
            f"s{index}": sentence_id for index, sentence_id in enumerate(sentences)
        }
        alternatives = (
            f"(?P<{group}>{sentences[sentence_id]})"
            for group, sentence_id in self._identifiers.items()
        )
        self._known = re.compile(rf"\b(?=\w)(?:{'|'.join(alternatives)})\b")
        self._keywords = re.compile(keywords, re.DOTALL)
        self._rules = [(rule, _sequence_pattern(rule)) for rule in rules]

    def scan(self, text: str) -> tuple[list[str], str, list[str]]:
        sentences = _SENTENCE_END.split(text.lower())
        raw_ids = (
            sentence_id
            for sentence in sentences
            for sentence_id in self._identify(sentence)
        )
        sentence_ids = [sentence_id for sentence_id, _ in groupby(raw_ids)]

        sequence = "".join(f" {sentence_id}" for sentence_id in sentence_ids)
        categories = {}
        for rule, pattern in self._rules:
            sequence, n_matches = pattern.subn(f" {_PROSE_ID}", sequence)
            if n_matches:
                categories[rule.license] = rule.category
        if set(sequence.split()) - NEUTRAL_SENTENCE_IDS - {_PROSE_ID}:
            categories[UNKNOWN_LICENSE] = UNKNOWN
        category = max(categories.values(), key=CATEGORIES.index, default=NO_NOTICE)
        return (
            sorted(categories),
            category,
            [sentence_id for sentence_id in sentence_ids if sentence_id != _PROSE_ID],
        )

    def _identify(self, sentence: str) -> Iterator[str]:
        """Yield the ids for a sentence. Run-on or multi-licence sentences can have several."""
        if not self._keywords.search(sentence):
            yield from [_PROSE_ID] if any(map(str.isalpha, sentence)) else []
            return
        canonical_spelling = sentence.replace("licenc", "licens").replace(
            "©", " copyright "
        )
        normalised = _NON_WORD_CHARS.sub(" ", canonical_spelling).strip()
        matches = list(self._known.finditer(normalised))
        for match in matches:
            start = match.start()
            is_negated = _NEGATION.search(
                normalised, max(0, start - _MAX_NEGATION_LENGTH), start
            )
            yield UNKNOWN if is_negated else self._identifiers[match.lastgroup]
        if not matches:
            yield UNKNOWN if _LICENSING.search(normalised) else _PROSE_ID


def _sequence_pattern(rule: Rule) -> re.Pattern:
    token_patterns = (
        rf"(?: {re.escape(token.removesuffix('?'))}(?!\S)){'?' * token.endswith('?')}"
        for token in rule.sentences.split()
    )
    return re.compile(
        f"(?: copyright(?: {_PROSE_ID})? reserved)?" + "".join(token_patterns)
    )
