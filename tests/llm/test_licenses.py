"""Tests for license notice detection."""

import re

from practice_marts.llm.license_rules import PERMISSIVE, RULES, SENTENCE_PATTERNS, Rule
from practice_marts.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    add_conflicting_columns,
)

BSD_CLAUSES = [
    "Copyright (c) 2020 A. Nobody. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above\n * copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software, subject to the following conditions:\n\n"
    "The above copyright notice and this permission notice "
    'shall be included in all copies.\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.'
)
GPL_HEADER = (
    "# You can redistribute it and/or modify it under the terms of the GNU General\n# Public "
    "License as published by the Free Software Foundation; either version 2 of the License, or\n"
    "# (at your option) any later version.\n#\n# It is distributed in the hope that it will be "
    "useful. See the GNU General Public License for more details."
)


def make_bsd_header(*clause_indices: int) -> str:
    return (
        "/* " + "\n *\n * ".join(BSD_CLAUSES[index] for index in clause_indices) + " */"
    )


def run_license_scan(spark, texts, **options) -> list[tuple[str, str]]:
    rows = collect_sorted(scan_licenses(documents(spark, texts), **options))
    return [(" ".join(row["licenses"]), row["license_category"]) for row in rows]


def test_detects_license_notices(spark):
    cases = {
        "Some prose\nReleased under the MIT License.": ("MIT", "permissive"),
        "Licensed under the Apache Licence, Version 2.0.": ("Apache-2.0", "permissive"),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
        "Under a Creative Commons Attribution-ShareAlike 3.0 licence": (
            "CC-BY-SA-3.0",
            "copyleft",
        ),
        "Licensed under the GNU General Public License, version 3.": (
            "GPL-3.0-only",
            "copyleft",
        ),
        "Subject to the terms of the Mozilla Public License, v. 2.0.": (
            "MPL-2.0",
            "copyleft",
        ),
        "SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0 MIT", "permissive"),
        "SPDX-License-Identifier: LGPL-2.1-or-later": ("LGPL-2.1-or-later", "copyleft"),
        "Dedicated to the public domain.": (
            "LicenseRef-public-domain",
            "public-domain",
        ),
        "© 2021 Nobody. ALL RIGHTS RESERVED": (
            "LicenseRef-all-rights-reserved",
            "restricted",
        ),
        MIT: ("MIT", "permissive"),
        GPL_HEADER: ("GPL-2.0-or-later", "copyleft"),
        f"{MIT}\n\nSome prose.\n\n{GPL_HEADER}": ("GPL-2.0-or-later MIT", "copyleft"),
    }
    assert run_license_scan(spark, cases) == list(cases.values())


def test_sentence_sequence_determines_license(spark):
    texts = [
        make_bsd_header(0, 1, 2, 3, 4, 5),
        make_bsd_header(0, 1, 2, 3, 5),
        make_bsd_header(1, 3, 2),
        make_bsd_header(1, 2),
    ]
    license_ids = [license_id for license_id, _ in run_license_scan(spark, texts)]
    assert license_ids == [
        "BSD-3-Clause",
        "BSD-2-Clause",
        "LicenseRef-unknown",
        "LicenseRef-unknown",
    ]


def test_ignores_mentions_and_marks_unrecognised_grants_unknown(spark):
    mentions = [
        "She lost her driving licence at MIT.",
        "The GPL is a licence.",
        "Copyright 2020.",
    ]
    assert set(run_license_scan(spark, mentions + EDGE_CASE_TEXTS)) == {("", "none")}
    unrecognised_grants = [
        "Licensed under the Tea Licence.",
        "This is not released under the MIT License.",
    ]
    assert set(run_license_scan(spark, unrecognised_grants)) == {
        ("LicenseRef-unknown", "unknown")
    }


def test_supports_custom_sentence_patterns_and_rules(spark):
    options = {
        "sentences": {"tea": "buy me a tea", "free": "take this tea"},
        "rules": [Rule("Tea", PERMISSIVE, "free tea?")],
        "keywords": "tea",
    }
    assert run_license_scan(spark, ["Take this tea! Buy me a tea."], **options) == [
        ("Tea", "permissive")
    ]


def test_rules_reference_only_defined_sentence_patterns():
    for rule in RULES:
        assert set(re.findall(r"[^ ?]+", rule.sentences)) <= set(SENTENCE_PATTERNS)


def test_handles_long_texts_duplicate_rows_empty_input_and_conflicting_columns(spark):
    text = (
        "Some prose. " * 200_000
        + "under software or " * 20_000
        + "\nLicensed under MIT"
    )
    docs = add_conflicting_columns(documents(spark, [text]), "licenses")
    result_df = scan_licenses(docs.union(docs))
    assert_conflicting_columns_preserved(result_df)
    assert (
        result_df.select("licenses", "license_sentences").collect()
        == [(["MIT"], ["MIT-grant"])] * 2
    )
    assert run_license_scan(spark, []) == []
