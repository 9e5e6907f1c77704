"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds anchors that may indicate PII: at signs, plus signs, digits, URL
schemes and cue words. A small parser for each PII type expands its anchor in both directions and
validates the match. Text without anchors is never parsed, and no shuffle is needed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from practice_marts.llm.blocks import map_blocks, strings
from practice_marts.llm.columns import (
    temp_column_name,
    with_column_computed_once,
    with_text,
)


class _Candidate(NamedTuple):
    """A span matching a PII type's format. It is never reparsed for that type, even if invalid."""

    start: int
    end: int
    is_valid: bool = True


# Takes the ASCII-lowercased text, the anchor's start and end, and ``floor``: the end of the
# previous candidate of the same type, which limits expansion to the left.
_Parser = Callable[[str, int, int, int], _Candidate | None]

_MAILBOX_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_HEX_CHARS = frozenset(string.hexdigits)

_MAIL_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)+")
_IPV4 = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_IPV6 = re.compile(r"(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Major card network prefixes, with digits grouped as 4-4-4-4 or 4-6-5.
_STANDARD_CARD = re.compile(
    r"(?<![0-9])(?:2[2-7]|[3-6][0-9])[0-9]{2}([ -]?)"
    r"(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])"
)
_GAP_BETWEEN_DIGITS = re.compile(r"(?<=[0-9])[ -][0-9]")
_PHONE_UP_TO_SPACE = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?=[.)]? )")
# Prefix of the PII types for numbers adjacent to other digits. They share their base type's tag.
_RUN_ON_PREFIX = "run_on_"
_CREDENTIALS = re.compile(r"[^\s/:@]{1,256}:[^\s/@]{1,256}(?=@)")
_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[a-z]? (?:[^\W\d_]{2,20}\.? ){0,2}[^\W\d_]{2,20}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 72
# Text allowed between a cue word and its value, as in "account no. 123" or "IBAN: DE12".
_AFTER_CUE = r"(?: (?:number|no\.?|nr\.?))?(?: is)?[ :#=]{1,3}"
_IBAN = re.compile(_AFTER_CUE + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_MIN_IBAN_LENGTH = 15
# A secret is either a quoted value or a long token containing a digit.
_SECRET = (
    r"""["']? {0,2}[:=] {0,2}["']?"""
    r"""((?<=["'])[^\s"']{6,4096}+(?=["'])|(?=[^\s"'0-9]{0,64}[0-9])[^\s"',;]{8,4096})"""
)
# Words that rule out an address when they appear between a number and a suffix such as "street".
_STREET_STOPWORDS = frozenset(
    "a across along by down from in of off on the to up".split()
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each PII match in the full ``text``.

    Offsets are zero-based code points, with an exclusive end. Spans are sorted in ``PII_TYPES``
    order, then by start. Spans of the same type never overlap (the leftmost is kept); spans of
    different types may.

    A null or empty text has no spans. Duplicate rows are preserved, and empty input gives empty
    output. An existing ``spans`` column is overwritten; others pass through.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_find_spans, strings(pc.ascii_lower(texts))), _SPANS_TYPE)

    return with_column_computed_once(
        docs, "spans", map_blocks(detect_batch, _SPANS_TYPE, "text")
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, and update ``n_chars`` if present.

    Overlapping spans are merged and use the tag of the earliest, with ties going to the longest.
    All rows are preserved, and rows without PII are unchanged, including those with null text.
    Other columns pass through.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, map(_find_spans, strings(pc.ascii_lower(texts))))
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(masked, pa.string())

    masked_col = temp_column_name()
    df = with_column_computed_once(
        docs, masked_col, map_blocks(mask_batch, pa.string(), "text")
    )
    return with_text(df, df[masked_col]).drop(masked_col)


def _find_spans(text: str) -> list[tuple[str, int, int]]:
    spans, parsed_to = [], defaultdict(int)
    for last_index, (length, parsers) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - length
        end = last_index + 1
        for pii_type, parse in parsers:
            if start >= parsed_to[pii_type] and (
                candidate := parse(text, start, end, parsed_to[pii_type])
            ):
                parsed_to[pii_type] = candidate.end
                if candidate.is_valid:
                    spans.append((pii_type, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: PII_TYPES.index(span[0]))


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += (
                text[cursor:start],
                f"[{pii_type.removeprefix(_RUN_ON_PREFIX).upper()}]",
            )
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _parse_email(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    mailbox_start = _find_run_start(text, start, floor, _MAILBOX_CHARS)
    domain = _MAIL_DOMAIN.match(text, end)
    return (
        _Candidate(mailbox_start, domain.end())
        if domain and mailbox_start < start
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if not (match := _IPV4.match(text, start)):
        return None
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return _Candidate(
        *match.span(), all(len(octet) < 4 and int(octet or 0) < 256 for octet in octets)
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if not (
        match := _IPV6.match(text, _find_run_start(text, start, floor, _HEX_CHARS))
    ):
        return None
    try:
        # Short forms such as "a::b" are far more often code than addresses.
        is_valid = (
            ipaddress.IPv6Address(match[0]) and len(_extract_digits(match[0])) >= 3
        )
    except ValueError:
        is_valid = False
    return _Candidate(*match.span(), is_valid)


def _parse_card(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    if not (match := _DIGIT_GROUPS.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    return _Candidate(*match.span(), 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    match = _PHONE.match(text, start)
    return match and _Candidate(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_run_on_card(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    """Use standard digit grouping to separate a card from an adjacent expiry date or number."""
    if not (match := _STANDARD_CARD.match(text, start)) or not _passes_luhn(
        _extract_digits(match[0])
    ):
        return None
    edges = max(0, start - 1), match.end()
    return _Candidate(
        *match.span(), any(_GAP_BETWEEN_DIGITS.match(text, edge) for edge in edges)
    )


def _parse_run_on_phone(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    """Truncate an overlong digit sequence at the last space that leaves a valid phone number."""
    if not (match := _PHONE_UP_TO_SPACE.match(text, start)):
        return None
    return _Candidate(*match.span(), not _parse_phone(text, start, end, floor).is_valid)


def _parse_credentials(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    match = _CREDENTIALS.match(text, end)
    return match and _Candidate(*match.span())


def _parse_iban(text: str, start: int, end: int, floor: int) -> _Candidate | None:
    """Parse an IBAN up to the first word boundary with a valid checksum, as words may follow it."""
    if not (match := _IBAN.match(text, end)):
        return None
    iban_start, max_end = match.span(1)
    for stop in range(iban_start + _MIN_IBAN_LENGTH, max_end + 1):
        iban = text[iban_start:stop].replace(" ", "")
        is_word_end = text[stop - 1] != " " and not text[stop : stop + 1].isalnum()
        if is_word_end and len(iban) >= _MIN_IBAN_LENGTH and _passes_mod_97(iban):
            return _Candidate(iban_start, stop)
    return None


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> _Candidate | None:
    prefix = _ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    if not prefix or text[end : end + 1].isalnum():
        return None
    return _Candidate(
        prefix.start(), end, _STREET_STOPWORDS.isdisjoint(prefix[0].split())
    )


def _make_cue_parser(pattern: str) -> _Parser:
    """Build a parser that extracts group 1 of ``pattern`` after a cue at the start of a word."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> _Candidate | None:
        if text[max(0, start - 1) : start].isalpha() or not (
            match := regex.match(text, end)
        ):
            return None
        return _Candidate(*match.span(1))

    return parse


def _find_run_start(text: str, end: int, floor: int, chars: frozenset[str]) -> int:
    while end > floor and text[end - 1] in chars:
        end -= 1
    return end


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


# Maps each PII type to its anchors and parser.
_RECOGNIZERS: dict[str, tuple[list[str], _Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (list(string.digits), _parse_ipv4),
    "card": (list(string.digits), _parse_card),
    "phone": (["+"], _parse_phone),
    f"{_RUN_ON_PREFIX}card": (list("23456"), _parse_run_on_card),
    f"{_RUN_ON_PREFIX}phone": (["+"], _parse_run_on_phone),
    "ipv6": ([":"], _parse_ipv6),
    "login": (["://"], _parse_credentials),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_cue_parser(
            _AFTER_CUE + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"
        ),
    ),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct"],
        _make_cue_parser(_AFTER_CUE + r"([0-9](?:[ -]?[0-9]){5,19})(?![0-9])"),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_cue_parser(
            _AFTER_CUE
            + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?[0-9]{4})(?![0-9])"
        ),
    ),
    "address": (
        [" street", " avenue", " road", " lane", " boulevard"],
        _parse_street_address,
    ),
    "secret": (
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _make_cue_parser(_SECRET),
    ),
}
PII_TYPES = tuple(_RECOGNIZERS)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for pii_type, (anchors, parse) in _RECOGNIZERS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((pii_type, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton
