"""Sentence patterns from well-known licence notices, and the sequences that identify each licence.

Patterns match normalised text: lowercased, spelt "license", single-spaced, and with no punctuation
except the dots in version numbers. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
)
NO_NOTICE, PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, UNKNOWN, RESTRICTED = CATEGORIES


class Rule(NamedTuple):
    """A licence rule. ``sentences`` lists consecutive sentence ids; a "?" suffix means optional."""

    license: str
    category: str
    sentences: str


def _grant(name_pattern: str) -> str:
    """Build a regex for statements that a work is under the licence matching ``name_pattern``."""
    prefix = "under|subject to|governed by|covered by|license(?: identifier)?|or"
    return rf"(?:{prefix}) (?:the terms (?:and conditions )?of )?(?:the |an? )?(?:{name_pattern})"


def _gnu_pattern(name_pattern: str, version: str) -> str:
    """Build a GNU licence grant regex, with an optional publisher clause before the version."""
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    return _grant(
        rf"(?:gnu )?(?:{name_pattern}) ?{publisher}(?:version |v ?)?{version}(?:\.0)?(?!\.)"
    )


def _or_later(pattern: str) -> str:
    return rf"{pattern} (?:of the license )?or (?:at your option )?(?:any )?later"


def _creative_commons_pattern(terms: str) -> str:
    return _grant(rf"(?:cc|creative commons) (?:by|attribution){terms}")


_GNU_LICENSES = {
    "AGPL-3.0": _gnu_pattern("affero general public license|agpl", "3"),
    "LGPL-3.0": _gnu_pattern("lesser general public license|lgpl", "3"),
    "LGPL-2.1": _gnu_pattern("lesser general public license|lgpl", r"2\.1"),
    "GPL-3.0": _gnu_pattern("general public license|gpl", "3"),
    "GPL-2.0": _gnu_pattern("general public license|gpl", "2"),
}

_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv[a-z]*)"
_SA = " (?:sa|share ?alike)"
_CC_TERMS = {
    "CC-BY-NC-ND": (_NC + _ND, RESTRICTED),
    "CC-BY-NC-SA": (_NC + _SA, RESTRICTED),
    "CC-BY-NC": (_NC, RESTRICTED),
    "CC-BY-ND": (_ND, RESTRICTED),
    "CC-BY-SA": (_SA, COPYLEFT),
    "CC-BY": ("", PERMISSIVE),
}
_CC_LICENSES = {
    name + suffix: (_creative_commons_pattern(terms + version), category)
    for name, (terms, category) in _CC_TERMS.items()
    for suffix, version in (("-4.0", r" 4\.0"), ("-3.0", r" 3\.0"), ("", ""))
}

# Maps each known sentence id to its pattern. If several patterns match, the first takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"{name}-or-later-grant": _or_later(pattern)
        for name, pattern in _GNU_LICENSES.items()
    },
    **{f"{name}-grant": pattern for name, pattern in _GNU_LICENSES.items()},
    "LGPL-grant": _grant("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"),
    "GPL-grant": _grant("(?:gnu )?(?:(?:affero )?general public license|a?gpl)"),
    "GNU-warranty": "distributed in the hope that it will be useful",
    "GNU-details": "see the gnu (?:[a-z]+ )?general public license for more details",
    "GNU-copy": "should have received a copy of the gnu",
    **{f"{name}-grant": pattern for name, (pattern, _) in _CC_LICENSES.items()},
    "CC0-grant": _grant("cc0|cc zero|creative commons zero"),
    "Apache-grant": _grant(
        r"apache (?:software )?(?:license )?(?:version |v ?)?2(?:\.0)?"
    ),
    "Apache-copy": "you may obtain a copy of the license at",
    "Apache-warranty": "software distributed under the license is distributed on an as is basis",
    "Apache-details": "see the license for the specific language governing permissions",
    "MPL-grant": _grant(r"(?:mozilla public license|mpl) (?:version |v ?)?2(?:\.0)?"),
    "MPL-copy": "if a copy of the mpl was not distributed with this file",
    "MIT-grant": _grant("mit license")
    + "|(?:licensed under|license(?: identifier)?) mit",
    "MIT-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT-notice": "the above copyright notice and this permission notice shall be included",
    "ISC-grant": _grant("isc license") + "|license identifier isc",
    "ISC-permission": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "BSD-3-grant": _grant("bsd 3 clause|3 clause bsd|(?:new|modified) bsd license"),
    "BSD-2-grant": _grant("bsd 2 clause|2 clause bsd|simplified bsd license"),
    "BSD-permission": "redistribution and use in source and binary forms",
    "BSD-source": "redistributions of source code must retain the above copyright notice",
    "BSD-binary": "redistributions in binary form must reproduce the above copyright notice",
    "BSD-advertising": "all advertising materials mentioning features or use of this software",
    "BSD-endorsement": "be used to endorse or promote products derived from this software",
    "as-is": "software is provided (?:[a-z]+ ){0,12}as is",
    "Unlicense-grant": "free and unencumbered software released into the public domain",
    "dedication": "(?:this work is in|(?:released|placed|dedicated) (?:in|into|to)) "
    "the public domain",
    "reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "forbidden": "may (?:not )?be reproduced (?:[a-z]+ ){0,24}without (?:[a-z]+ ){0,4}permission"
    "|unauthori[sz]ed (?:copying|reproduction) (?:[a-z]+ ){0,12}prohibited",
    "copyright": "copyright (?:c |copyright )?[12][0-9]{3}",
}

# Prefilter keywords: every licensing sentence, known or not, contains at least one.
KEYWORD_PATTERN = (
    "licen[cs]|copyright|©|gpl|gnu|apache|bsd|creative.{1,3}commons|public.{1,9}domain|permission"
    "|software|distribut|reserv|vorbehalten|réservés|unauthori"
    r"|\bmpl\b|\bcc(?:0|.{1,3}(?:by|zero))\b"
)
# An unrecognised sentence that matches this pattern is reported as an unknown licence.
LICENSING_PATTERN = (
    r"licensed (?:under|to|for)|(?:under|subject to|governed by) (?:[^ ]+ ){1,8}license"
    r"|license identifier"
)
# Matches wording that negates the grant following it.
NEGATION_PATTERN = r"(?:not|never|no longer) (?:[a-z]+ ){0,2}"

_GNU_OPTIONAL_SENTENCES = "GNU-warranty? GNU-details? GNU-copy?"
_BSD_OPENING_SENTENCES = "BSD-permission BSD-source BSD-binary"

# Rules are applied in order, and each consumes its sentences so later rules cannot match them.
# A rule also consumes a copyright line and "all rights reserved" directly before the licence text.
RULES = (
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_OPENING_SENTENCES} BSD-advertising BSD-endorsement as-is?",
    ),
    Rule(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_OPENING_SENTENCES} BSD-endorsement as-is?"
    ),
    Rule("BSD-2-Clause", PERMISSIVE, f"{_BSD_OPENING_SENTENCES} as-is?"),
    Rule("BSD-3-Clause", PERMISSIVE, "BSD-3-grant"),
    Rule("BSD-2-Clause", PERMISSIVE, "BSD-2-grant"),
    Rule("MIT", PERMISSIVE, "MIT-permission MIT-notice as-is?"),
    Rule("MIT-0", PERMISSIVE, "MIT-permission as-is"),
    Rule("MIT", PERMISSIVE, "MIT-grant"),
    Rule("ISC", PERMISSIVE, "ISC-permission as-is?"),
    Rule("ISC", PERMISSIVE, "ISC-grant"),
    Rule(
        "Apache-2.0",
        PERMISSIVE,
        "Apache-grant Apache-copy? Apache-warranty? Apache-details?",
    ),
    Rule("MPL-2.0", COPYLEFT, "MPL-grant MPL-copy?"),
    *(
        Rule(
            f"{name}-{scope}",
            COPYLEFT,
            f"{name}{infix}-grant {_GNU_OPTIONAL_SENTENCES}",
        )
        for name in _GNU_LICENSES
        for scope, infix in (("or-later", "-or-later"), ("only", ""))
    ),
    Rule("LGPL-2.0-or-later", COPYLEFT, f"LGPL-grant {_GNU_OPTIONAL_SENTENCES}"),
    Rule("GPL-1.0-or-later", COPYLEFT, f"GPL-grant {_GNU_OPTIONAL_SENTENCES}"),
    *(
        Rule(name, category, f"{name}-grant")
        for name, (_, category) in _CC_LICENSES.items()
    ),
    Rule("CC0-1.0", PUBLIC_DOMAIN, "CC0-grant"),
    Rule("Unlicense", PUBLIC_DOMAIN, "Unlicense-grant"),
    Rule("LicenseRef-public-domain", PUBLIC_DOMAIN, "dedication"),
    Rule("LicenseRef-proprietary", RESTRICTED, "reserved? forbidden"),
    Rule("LicenseRef-all-rights-reserved", RESTRICTED, "reserved"),
)

# Sentences that do not indicate a licence on their own.
NEUTRAL_SENTENCE_IDS = frozenset({"copyright", "as-is"})
