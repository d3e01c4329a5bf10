"""Sentence patterns for common licence notices, and the rules that combine them to identify a licence.

Patterns are Java regular expressions matched against normalised sentences: lower case, American spelling,
runs of punctuation and whitespace collapsed to one space, and versions as bare numbers such as `2.0`.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A licence and the ordered sequence of sentence ids that identifies it."""

    licence: str
    sentences: tuple[str, ...]


UNKNOWN = "unknown"

_GRANT_VERBS = "licensed|released|distributed|published|provided|available|covered|governed|subject|modify it"
_GRANT = (
    rf"(?:\b(?:{_GRANT_VERBS}) "
    r"(?:\w+ ){0,6}?(?:under|by|to)|^license|\blicense identifier) (?:\w+ ){0,6}?"
)

# Name pattern and versions of each GNU licence family.
_GNU = {
    "AGPL": (r"affero general public license|agpl", ("3.0",)),
    "LGPL": (r"(?:lesser|library) general public license|lgpl", ("2.1", "2.0", "3.0")),
    "GFDL": (r"free documentation license|gfdl", ("1.2", "1.3")),
    "GPL": (r"general public license|gpl", ("2.0", "3.0")),
}

# Creative Commons conditions, their valid combinations, and the licence versions.
_CONDITIONS = {
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w*",
    "SA": "sa|share ?alike",
}
_COMBINATIONS = (("NC", "ND"), ("NC", "SA"), ("NC",), ("ND",), ("SA",), ())
_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return version.replace(".0", "(?:.0)?").replace(".", r"\.") + r"(?![\w.])"


def _gnu_name_patterns() -> dict[str, str]:
    patterns = {}
    for family, (pattern, versions) in _GNU.items():
        patterns |= {
            f"{family}-{v}": rf"(?:{pattern}) (?:[a-z]+ ){{0,12}}?{_version_pattern(v)}"
            for v in versions
        }
        patterns[family] = pattern
    return patterns


def _commons_name_patterns() -> dict[str, str]:
    patterns = {}
    for conditions in _COMBINATIONS:
        family = "-".join(["CC", "BY", *conditions])
        pattern = " ".join(
            [
                "(?:cc by|creative commons attribution)",
                *(f"(?:{_CONDITIONS[c]})" for c in conditions),
            ]
        )
        patterns |= {
            f"{family}-{v}": f"{pattern} (?:license )?{_version_pattern(v)}"
            for v in _COMMONS_VERSIONS
        }
        patterns[family] = pattern
    return patterns


# Licences that a single sentence can grant by name, keyed by SPDX identifier; more specific names come first.
NAME_PATTERNS = {
    "Apache-2.0": r"apache (?:software )?(?:license )?" + _version_pattern("2.0"),
    "Apache": r"apache (?:software )?license",
    "MIT": r"mit(?: license|$)|expat license",
    "BSD-3-Clause": r"bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    "BSD-2-Clause": r"bsd 2 clause|(?:2 clause|simplified) bsd",
    "BSD": r"bsd(?: style)? license",
    "ISC": r"isc(?: license|$)",
    "Zlib": r"zlib(?: license|$)",
    "BSL-1.0": r"boost software license|bsl 1\.0",
    "MPL-2.0": r"(?:mozilla public license|mpl) " + _version_pattern("2.0"),
    "MPL-1.1": r"(?:mozilla public license|mpl) 1\.1",
    "EPL-2.0": r"(?:eclipse public license|epl) " + _version_pattern("2.0"),
    "EPL-1.0": r"(?:eclipse public license|epl) " + _version_pattern("1.0"),
    "Unlicense": r"unlicense",
    "CC0-1.0": r"cc0|creative commons zero",
    **_commons_name_patterns(),
    **_gnu_name_patterns(),
}

# Sentences from licence texts and standard notices, keyed by sentence id. The first matching pattern is used.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|available) under",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense-grant": r"free and unencumbered software released into the public domain",
    "no-warranty": r"\b(?:software|work) is provided (?:\w+ ){0,8}?as is\b",
    **{
        f"{family}-{v}-or-later": _GRANT
        + NAME_PATTERNS[f"{family}-{v}"]
        + r".{0,50}\bor .{0,25}later\b"
        for family, (_, versions) in _GNU.items()
        for v in versions
    },
    **{
        licence: rf"{_GRANT}(?:{pattern})\b"
        for licence, pattern in NAME_PATTERNS.items()
    },
    "public-domain": r"\b(?:released|placed|dedicated|work is|file is) (?:in|into|to) the public domain",
    "rights-reserved": r"\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados)",
    "other-grant": r"\blicensed under\b|\bspdx license identifier\b",
}

# An unknown sentence counts as a gap in a notice only if it contains one of these legal keywords.
LEGAL_WORDING = (
    "licen",
    "under",
    "permission",
    "redistribution",
    "software",
    "provided",
    "domain",
    "reserv",
    "réserv",
    "vorbehalten",
    "gpl",
    "commons",
)

# Prefilter: every sentence above contains one of these substrings, so texts and sentences with none can be skipped.
_VERB_CUES = [verb.split()[0] for verb in _GRANT_VERBS.split("|")]
CUES = (
    *LEGAL_WORDING,
    *(
        verb
        for verb in _VERB_CUES
        if not any(keyword in verb for keyword in LEGAL_WORDING)
    ),
)

# Applied in order. A rule consumes the sentences it matches, so a longer rule must precede any that it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    LicenceRule(
        "BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")
    ),
    LicenceRule(
        "BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "no-warranty")
    ),
    LicenceRule("MIT", ("mit-grant", "mit-notice")),
    LicenceRule("MIT-0", ("mit-grant", "no-warranty")),
    LicenceRule("ISC", ("isc-grant", "no-warranty")),
    LicenceRule("Zlib", ("zlib-grant", "zlib-origin")),
    LicenceRule("Unlicense", ("unlicense-grant",)),
    *(
        LicenceRule(name, (name,))
        for name in SENTENCE_PATTERNS
        if name.removesuffix("-or-later") in NAME_PATTERNS
    ),
    LicenceRule("Public-Domain", ("public-domain",)),
    LicenceRule("Unrecognised", ("other-grant",)),
    LicenceRule("All-Rights-Reserved", ("rights-reserved",)),
)

# Reuse categories, as patterns over the licence identifier. A document gets the first matching category,
# so "all rights reserved", which many open notices contain, applies only when no licence is granted.
CATEGORY_PATTERNS = {
    "non_commercial": r"-NC\b",
    "no_derivatives": r"-ND\b",
    "copyleft": r"GPL|GFDL|MPL|EPL|-SA\b",
    "unrecognised": r"^Unrecognised$",
    "permissive": r"^(?:Apache|MIT|BSD|ISC|Zlib|BSL|CC-BY)",
    "public_domain": r"^(?:Unlicense|CC0|Public-Domain)",
    "proprietary": r"^All-Rights-Reserved$",
}
