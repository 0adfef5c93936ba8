"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Patterns apply to normalised sentences: lower case, American spelling, and single spaces in place of all punctuation
except the dot in a version number.
"""

from typing import NamedTuple

# Ordered from least to most restrictive. "unknown" is legal text that matches no rule.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "unknown",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A license detection rule. ``sequence`` lists sentence identifiers in order; a trailing ``?`` means optional."""

    license: str
    category: str
    sequence: str


_BOUND_BY_PATTERN = "under|subject to|governed by|covered by"
_UNDER_PATTERN = rf"(?:{_BOUND_BY_PATTERN}|license)(?: the terms(?: and conditions)? of)?(?: either| both)?(?: the| an?)?"
_NEGATION_PATTERN = r"(?:not|never|no longer)(?: be| been)?(?: licensed| released| distributed| available| published)?"
_SPDX_PATTERN = "spdx license identifier"
_VERSION_PATTERN = r"(?: as published by the free software foundation)?(?: either)?(?: version| ver)? ?v? ?"
_GPL_PATTERN = r"(?:gnu general public license|(?:gnu )?gpl)"
_CREATIVE_COMMONS_PATTERN = (
    r"(?:cc by|creative commons(?: license)? (?:attribution|by))"
)
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"

# Licenses that a single sentence can grant, as (SPDX identifier, category, name pattern). Longer names come first.
_NAMED_LICENSES = (
    (
        "AGPL-3.0",
        "copyleft",
        r"(?:gnu affero general public license|(?:gnu )?agpl(?:v3)?)",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        rf"(?:gnu lesser general public license|(?:gnu )?lgpl){_VERSION_PATTERN}3",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        rf"(?:gnu lesser general public license|(?:gnu )?lgpl){_VERSION_PATTERN}2\.1",
    ),
    (
        "LGPL",
        "copyleft",
        r"(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)",
    ),
    ("GPL-3.0", "copyleft", rf"{_GPL_PATTERN}{_VERSION_PATTERN}3"),
    ("GPL-2.0", "copyleft", rf"{_GPL_PATTERN}{_VERSION_PATTERN}2"),
    ("GPL", "copyleft", _GPL_PATTERN),
    ("MPL-2.0", "copyleft", rf"(?:mozilla public license|mpl){_VERSION_PATTERN}2"),
    ("EPL-2.0", "copyleft", rf"(?:eclipse public license|epl){_VERSION_PATTERN}2"),
    (
        "Apache-2.0",
        "permissive",
        rf"apache(?: software)?(?: license)?{_VERSION_PATTERN}2",
    ),
    ("MIT-0", "permissive", r"mit (?:0|no attribution)"),
    ("MIT", "permissive", r"mit"),
    ("ISC", "permissive", r"isc"),
    ("BSD-4-Clause", "permissive", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD", "permissive", r"bsd"),
    (
        "CC-BY-NC-SA-4.0",
        "restricted",
        rf"{_CREATIVE_COMMONS_PATTERN} {_NON_COMMERCIAL} {_SHARE_ALIKE} 4",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "restricted",
        rf"{_CREATIVE_COMMONS_PATTERN} {_NON_COMMERCIAL} {_NO_DERIVATIVES} 4",
    ),
    ("CC-BY-NC-4.0", "restricted", rf"{_CREATIVE_COMMONS_PATTERN} {_NON_COMMERCIAL} 4"),
    ("CC-BY-NC", "restricted", rf"{_CREATIVE_COMMONS_PATTERN} {_NON_COMMERCIAL}"),
    ("CC-BY-ND-4.0", "restricted", rf"{_CREATIVE_COMMONS_PATTERN} {_NO_DERIVATIVES} 4"),
    ("CC-BY-ND", "restricted", rf"{_CREATIVE_COMMONS_PATTERN} {_NO_DERIVATIVES}"),
    ("CC-BY-SA-4.0", "copyleft", rf"{_CREATIVE_COMMONS_PATTERN} {_SHARE_ALIKE} 4"),
    ("CC-BY-SA", "copyleft", rf"{_CREATIVE_COMMONS_PATTERN} {_SHARE_ALIKE}"),
    ("CC-BY-4.0", "permissive", rf"{_CREATIVE_COMMONS_PATTERN} 4"),
    ("CC-BY", "permissive", _CREATIVE_COMMONS_PATTERN),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons (?:zero|cc0))"),
    ("Unlicense", "public_domain", r"unlicense"),
)

# Components of a declaration such as "under the MIT or GPL licenses": prefix, license name and name separator.
DECLARATION_PREFIX_PATTERN = (
    rf"\b(?:(?:{_NEGATION_PATTERN} )?{_UNDER_PATTERN}|{_SPDX_PATTERN}) "
)
LICENSE_NAME_PATTERN = (
    rf"\b(?:{'|'.join(pattern for _, _, pattern in _NAMED_LICENSES)})(?: ?[\d.]++)?\b"
)
NAME_SEPARATOR_PATTERN = (
    r" (?:(?:licenses?|international|only|and|or|nor|at your option|any|later|version|the|an?"
    r"|with \w+(?: \w+)? (?:exception|note)(?: [\d.]++)?) )*+"
)

# Identifier and pattern of every known sentence. A sentence gets the identifier of the first pattern that matches.
SENTENCE_PATTERNS = {
    "denial": rf"{_NEGATION_PATTERN}(?: dedicated| placed)? (?:{_BOUND_BY_PATTERN}|(?:in|into|to) the public domain)",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"software distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_hope": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "as_is": r"software is provided (?:by .{1,80} )?as is",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    **{
        f"spdx_{name}": f"{_SPDX_PATTERN} {name.lower().replace('-', ' ')}"
        for name, _, _ in _NAMED_LICENSES
    },
    **{
        f"grant_{name}": f"{_UNDER_PATTERN} {pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
    "public_domain": r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "no_copying": r"(?:unauthorized copying|may not be (?:copied|reproduced)).{0,120} (?:prohibited|permission)",
    "non_commercial": r"(?:for non ?commercial (?:use|purposes) only|not for commercial use)",
    "rights_reserved": r"(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados)",
    "copyright": r"copyright (?:c|\d{4})",
}

# A sentence containing one of these stems counts as legal text, even if it matches no known pattern.
LEGAL_STEMS = (
    "licens",
    "licenc",
    r"\b[al]?gpl",
    "copyright",
    "permission",
    "redistribut",
    "warrant",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "public domain",
    "rights reserved",
    "advertising materials",
    "unauthorized",
    "commercial",
    "vorbehalten",
    "réservés",
    "reservados",
)

# Word prefixes for known sentences that may have no legal stem. These also occur in ordinary prose, so a sentence with
# only a hint must match a known pattern to count. "mit" is ignored in unrelated phrases such as "under the MIT dome".
LEGAL_HINTS = (
    "apache",
    "bsd",
    "cc by",
    "cc0",
    "creative commons",
    "[em]pl",
    "gnu",
    "[al]?gpl",
    "isc",
    r"mit(?![a-z])(?!\s++(?!(?:and|or|no|terms|with|for|by|to|in|on|as|at|since|unless|except|but|only)\b)\p{L})",
    "endorse",
    "software is provided",
    "prohibited",
)

# Rules are applied in order and each consumes the sentences it matches, so longer variants come first.
# An "all rights reserved" directly before a license is consumed with it, and doesn't make the document proprietary.
RULES = (
    *(
        LicenseRule(name, category, f"rights_reserved? {sequence}")
        for name, category, sequence in (
            (
                "BSD-4-Clause",
                "permissive",
                "grant_BSD? bsd_permission bsd_source bsd_binary bsd_advertising",
            ),
            (
                "BSD-3-Clause",
                "permissive",
                "grant_BSD? bsd_permission bsd_source bsd_binary bsd_endorsement",
            ),
            (
                "BSD-2-Clause",
                "permissive",
                "grant_BSD? bsd_permission bsd_source bsd_binary",
            ),
            ("MIT", "permissive", "mit_permission mit_notice"),
            ("MIT-0", "permissive", "mit_permission as_is"),
            ("ISC", "permissive", "isc_permission"),
            ("Unlicense", "public_domain", "unlicense_release"),
            *(
                (name, category, f"{form}_{name}")
                for name, category, _ in _NAMED_LICENSES
                for form in ("spdx", "grant")
            ),
        )
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("Non-Commercial", "restricted", "non_commercial"),
    LicenseRule("Proprietary", "proprietary", "no_copying"),
    LicenseRule("Proprietary", "proprietary", "rights_reserved"),
)
