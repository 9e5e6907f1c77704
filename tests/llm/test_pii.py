"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import random
import re

from practice_marts.llm.pii import find_personal_data, mask_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    add_conflicting_columns,
)


def digits(text) -> list[int]:
    return [int(char) for char in re.findall("[0-9]", text)]


def is_card(text) -> bool:
    luhn_products = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text)))
    )
    return (
        13 <= len(digits(text)) <= 19
        and sum(digits(str(list(luhn_products)))) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def pattern_spans(text) -> list[tuple]:
    """Return reference spans for the four common PII types, using a full regex scan per type."""
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans(spark, texts) -> list[list[tuple]]:
    rows = collect_sorted(find_personal_data(documents(spark, texts)))
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_anchor_based_detection_matches_full_scan(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..--++  ()aZ0179é😀İ٣_\n",
        "4111111111111111",
        "255.",
        "256.",
        "1.2.3",
        "x@y.z",
    ]
    texts = [
        "".join(rng.choices([*fragments, "+44 20 7946"], k=25)) for _ in range(6000)
    ] + EDGE_CASE_TEXTS
    expected = list(map(pattern_spans, texts))
    assert {span[0] for doc_spans in expected for span in doc_spans} == set(PATTERNS)
    actual = [
        [span for span in doc_spans if span[0] in PATTERNS]
        for doc_spans in spans(spark, texts)
    ]
    assert actual == expected


def test_url_schemes_and_context_keywords_detect_additional_pii_types(spark):
    cases = {
        "See ftp://ann:made-up@localhost/x": "See ftp://[LOGIN]@localhost/x",
        "From 2001:DB8::8a2e:370:7334, at 12:30:45.": "From [IPV6], at 12:30:45.",
        "IBAN: GB82 WEST 1234 5698 7654 32 is hers": "IBAN: [IBAN] is hers",
        "Account no. 12-345678, SSN 123-45-6789": "Account no. [ACCOUNT], SSN [SSN]",
        "Tel: (555) 555-0100 at 221B Baker Street.": "Tel: [LOCAL_PHONE] at [ADDRESS].",
        'AUTH_TOKEN = "0f0f0f0f";': 'AUTH_TOKEN = "[SECRET]";',
        "password: made4thetest": "password: [SECRET]",
        "😀 4111111111111111@example.org or 192.0.2.1": "😀 [EMAIL] or [IP]",
    }
    masked = collect_sorted(mask_personal_data(documents(spark, cases)))
    assert [row["text"] for row in masked] == list(cases.values())
    assert all(row["n_chars"] == len(row["text"]) for row in masked)


def test_masks_phone_and_card_numbers_adjacent_to_other_digits(spark):
    cases = {
        "Call +1 (202) 555-0172 192.0.2.17 now": "Call [PHONE] [IP] now",
        "+44 20 7946 0958. 20240101 was the day": "[PHONE]. 20240101 was the day",
        "4111 1111 1111 1111 12/28": "[CARD] 12/28",
        "4111111111111111 5555-5555-5555-4444": "[CARD] [CARD]",
        "Order 20241 3782 822463 10005.": "Order 20241 [CARD].",
        "+1 202-555-0172 4111111111111111": "[PHONE] [CARD]",
    }
    masked = collect_sorted(mask_personal_data(documents(spark, cases)))
    assert [row["text"] for row in masked] == list(cases.values())
    standalone_spans = spans(spark, ["4111 1111 1111 1111 or +1 202 555 0172 then"])
    assert standalone_spans == [[("card", 0, 19), ("phone", 23, 38)]]


def test_text_without_pii_is_unchanged(spark):
    texts = [
        "IBAN GB82 WEST 1234 5698 7654 33 is wrong, like 4111 1111 1111 1112 and 1.2.3.400.",
        "The token is: important. Hotel 1234567 had 3 cars on the road and an account of 1999.",
        "Use std::add or a::b, see https://example.org:8080/a@b, and meet @noon for 1+1.",
        " ".join(map(str, range(1900, 2100))),
        "Neither 4111 1111 1111 1112 2028 nor 94111111111111111000 1 is a card.",
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "spans")
    assert collect_sorted(mask_personal_data(docs)) == collect_sorted(docs)


def test_long_adversarial_texts_are_scanned_in_linear_time(spark):
    prefixes = [
        fragment * 200_000
        for fragment in ("1", "1.", "a", "@", "a:", "+1", "://", "token=", "-")
    ]
    prefixes += ["+" + "4 " * 200_000, "4112 " * 50_000]
    actual = spans(spark, [f"{prefix}\nann@example.org" for prefix in prefixes])
    for prefix, doc_spans in zip(prefixes, actual, strict=True):
        assert doc_spans[0] == ("email", len(prefix) + 1, len(prefix) + 16)


def test_handles_duplicate_rows_empty_input_and_conflicting_columns(spark):
    docs = add_conflicting_columns(documents(spark, ["a@b.c"]), "spans")
    result_df = find_personal_data(docs.union(docs))
    assert_conflicting_columns_preserved(result_df)
    assert [row.spans for row in result_df.collect()] == [[("email", 0, 5)]] * 2
    assert spans(spark, []) == [] and mask_personal_data(documents(spark, [])).isEmpty()
