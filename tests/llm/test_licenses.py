"""Tests for detecting common licence notices. Copyright holders are fictional; the notices quote public licences."""

from cohortlake.llm.license_rules import FAMILIES, RULES, SENTENCE_PATTERNS
from cohortlake.llm.licenses import scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows

BSD = [
    "Copyright (c) 2020 Example Ltd. All rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions.",
    "2. Redistributions in binary form must reproduce the above\n *    copyright notice in the documentation.",
    "3. Neither the name of the holder may be used to endorse or promote products derived from this software.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.

The above copyright notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS".
"""
GNU = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version.
"""

NOTICES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Some words Licensed under the Apache License, Version 2.0. More words": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPLv2.": (["GPL-2.0"], "copyleft"),
    "Licenced under the GNU Lesser General Public Licence v2.1 or later": (
        ["LGPL-2.1-or-later"],
        "weak-copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": (["CC-BY-NC-4.0"], "non-commercial"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "All rights reserved.": (["Proprietary"], "proprietary"),
    "Licensed under the Example Community License.": (["Unknown"], "unknown"),
    "Licensed under CC0. Licensed under CC BY-ND 4.0. License: CC0": (
        ["CC0-1.0", "CC-BY-ND-4.0"],
        "no-derivatives",
    ),
    "\n * ".join(BSD): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD[:4] + BSD[5:]): (["BSD-2-Clause"], "permissive"),
    "\n".join([BSD[1], BSD[3], BSD[2]]): (["Unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    GNU: (["GPL-2.0-or-later"], "copyleft"),
    f"{LONG_TEXT}\nReleased under the MIT License.": (["MIT"], "permissive"),
    "This file is not licensed under the MIT License.": ([], None),
    "She studied at MIT, under a tree. Komm mit! The GPL is a subject of debate.": (
        [],
        None,
    ),
}


def test_detects_licenses_by_sentence_sequence(spark):
    scanned_df = scan_licenses(create_documents_df(spark, list(enumerate(NOTICES))))
    actual = {
        doc_id: tuple(values)
        for doc_id, *values in collect_rows(
            scanned_df, "doc_id", "licenses", "license_family"
        )
    }
    assert actual == dict(enumerate(NOTICES.values()))


def test_rules_reference_only_known_sentence_patterns_and_families():
    for rule in RULES:
        assert (
            rule.family in FAMILIES
            and {step.rstrip("?") for step in rule.sequence.split()}
            <= SENTENCE_PATTERNS.keys()
        )


def test_edge_case_rows_are_preserved_and_have_no_license(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS), "licenses", "license_sentences"
        )
    )
    assert collect_rows(
        scanned_df, "license_sentences", "licenses", "license_family"
    ) == [([], [], None)] * len(EDGE_CASE_ROWS)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
