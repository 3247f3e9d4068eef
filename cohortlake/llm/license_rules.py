"""Sentence patterns and sequence rules used by the licence scanner to recognise licence notices."""

from __future__ import annotations

from typing import NamedTuple

# Maps equivalent spellings and phrases to a canonical form. Substitutions are applied in this order to lowercased
# text in which all punctuation, except dots in version numbers, has been replaced with spaces.
SYNONYMS = {
    r"licen[cs]es?": "license",
    r"(?:licen[cs]ed|released|distributed|published|provided|(?:made )?available) under": "licensed under",
    r"the terms (?:and conditions )?of (?:the )?": "the ",
    r"(?:gnu )?affero general public license|(?:gnu )?agpl(?=v?\d|\b)": "agpl ",
    r"(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl(?=v?\d|\b)": "lgpl ",
    r"(?:gnu )?general public license|(?:gnu )?gpl(?=v?\d|\b)": "gpl ",
    r"mozilla public license": "mpl",
    r"eclipse public license": "epl",
    r"creative commons": "cc",
    r"(?<=cc )attribution": "by",
    r"non ?commercial": "nc",
    r"share ?alike": "sa",
    r"no ?deriv(?:ative works|atives|s)": "nd",
    r"as published by the free software foundation (?:either )?": "",
    r"(?:version|ver|v) ?(?=\d)": "",
}

# Words that negate a sentence when they appear shortly before the matched pattern.
NEGATION = r"\b(?:not|never|no longer|isn t|wasn t|aren t|cannot)(?: \w+){0,2} $"

_GRANT_PATTERN = r"(?:(?:licensed|modify it) under|subject to|(?:governed|covered) by|license identifier|^license)"
_OR_LATER_PATTERN = r"(?: of the license)? or (?:at your option )?(?:any )?later"
_VERSION_END_PATTERN = r"(?![\d.])"

# Licences that a sentence can grant by name: SPDX identifier -> (family, name pattern).
_NAMED_LICENSES = {
    "AGPL-3.0-or-later": ("copyleft", rf"agpl 3(?:\.0)?{_OR_LATER_PATTERN}"),
    "AGPL-3.0": ("copyleft", rf"agpl 3(?:\.0)?{_VERSION_END_PATTERN}"),
    "GPL-3.0-or-later": ("copyleft", rf"gpl 3(?:\.0)?{_OR_LATER_PATTERN}"),
    "GPL-3.0": ("copyleft", rf"gpl 3(?:\.0)?{_VERSION_END_PATTERN}"),
    "GPL-2.0-or-later": ("copyleft", rf"gpl 2(?:\.0)?{_OR_LATER_PATTERN}"),
    "GPL-2.0": ("copyleft", rf"gpl 2(?:\.0)?{_VERSION_END_PATTERN}"),
    "GPL": ("copyleft", r"gpl"),
    "LGPL-3.0-or-later": ("weak-copyleft", rf"lgpl 3(?:\.0)?{_OR_LATER_PATTERN}"),
    "LGPL-3.0": ("weak-copyleft", rf"lgpl 3(?:\.0)?{_VERSION_END_PATTERN}"),
    "LGPL-2.1-or-later": ("weak-copyleft", rf"lgpl 2\.1{_OR_LATER_PATTERN}"),
    "LGPL-2.1": ("weak-copyleft", r"lgpl 2\.1"),
    "MPL-2.0": ("weak-copyleft", rf"mpl 2(?:\.0)?{_VERSION_END_PATTERN}"),
    "EPL-2.0": ("weak-copyleft", rf"epl 2(?:\.0)?{_VERSION_END_PATTERN}"),
    "Apache-2.0": (
        "permissive",
        rf"apache(?: software)?(?: license)? 2(?:\.0)?{_VERSION_END_PATTERN}",
    ),
    "MIT": ("permissive", r"mit"),
    "ISC": ("permissive", r"isc"),
    "BSD-3-Clause": ("permissive", r"(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "CC0-1.0": ("public-domain", r"(?:cc )?(?:cc0|cc zero)"),
    "Unlicense": ("public-domain", r"unlicense"),
} | {
    f"CC-{terms}{version}": (
        family,
        f"cc {terms}{version}".lower().replace("-", " ").replace(".", r"\."),
    )
    for terms, family in {
        "BY-NC-SA": "non-commercial",
        "BY-NC-ND": "non-commercial",
        "BY-NC": "non-commercial",
        "BY-ND": "no-derivatives",
        "BY-SA": "copyleft",
        "BY": "permissive",
    }.items()
    for version in ("-4.0", "-3.0", "")
}

# Sentence ID -> regex over normalised text. If two patterns match at the same position, the first listed is used.
SENTENCE_PATTERNS = {
    f"grant:{name}": f"{_GRANT_PATTERN} (?:the |an? )?{pattern}"
    for name, (_, pattern) in _NAMED_LICENSES.items()
} | {
    "rights-reserved": r"all rights reserved",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "as-is": r"software is provided (?:by (?:\w+ ){1,12})?as is",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "gnu-hope": r"distributed in the hope that it will be useful but without any warranty",
    "gnu-copy": r"you should have received a copy of the [al]?gpl",
    "unencumbered": r"free and unencumbered software released into the public domain",
    "dedication": r"(?:dedicated to|released into|placed in(?:to)?|this work is in) the public domain",
    "grant:unknown": r"licensed under (?:[\w.]+ ){1,6}license",
}

# Case-insensitive prefilter: every known sentence contains one of these before normalisation, so others can be skipped.
KEYWORDS = (
    "licen",
    "under",
    "subject",
    "governed",
    "covered",
    "reserved",
    "permission",
    "redistribution",
    "software",
    "warranty",
    "received",
    "domain",
)

# Ordered from least to most restrictive.
FAMILIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence IDs that make up its notice. A ``?`` suffix marks an optional sentence."""

    license: str
    family: str
    sequence: str


# Rules consume sentences in order, so a BSD notice's leading "all rights reserved" is not matched as proprietary.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary as-is?",
    ),
    LicenseRule(
        "MIT", "permissive", "rights-reserved? mit-permission mit-notice as-is?"
    ),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-permission as-is"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-permission as-is"),
    LicenseRule("Unlicense", "public-domain", "unencumbered as-is?"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "rights-reserved? grant:Apache-2.0 apache-compliance apache-copy?",
    ),
    *(
        LicenseRule(name, family, f"rights-reserved? grant:{name} gnu-hope gnu-copy?")
        for name, (family, _) in _NAMED_LICENSES.items()
        if "GPL" in name
    ),
    *(
        LicenseRule(name, family, f"grant:{name}")
        for name, (family, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public-domain", "dedication"),
    LicenseRule("Unknown", "unknown", "grant:unknown"),
    LicenseRule("Unknown", "unknown", "mit-permission"),
    LicenseRule("Unknown", "unknown", "bsd-permission"),
    LicenseRule("Proprietary", "proprietary", "rights-reserved"),
)
