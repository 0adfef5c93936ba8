"""Tests for license detection. The notices quote well-known licenses with fictional copyright holders."""

import re

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tradeloom.llm import queries
from tradeloom.llm.license_rules import RULES
from tradeloom.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020 Example Corp.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example may be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
GPL = """// You can redistribute it under the terms of the GNU General Public
// License as published by the Free Software Foundation; either version 2 of the License."""
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display a note.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

NOTICES = {
    BSD: ("BSD-2-Clause", "permissive"),
    BSD + BSD_ENDORSEMENT_CLAUSE: ("BSD-3-Clause", "permissive"),
    BSD
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ("BSD-4-Clause", "permissive"),
    MIT_PERMISSION + MIT_NOTICE + WARRANTY_DISCLAIMER: ("MIT", "permissive"),
    MIT_PERMISSION + WARRANTY_DISCLAIMER: ("MIT-0", "permissive"),
    MIT_NOTICE + MIT_PERMISSION: ("", "unknown"),
    GPL: ("GPL-2.0", "copyleft"),
    "Distributed under the GNU Lesser General Public Licence v2.1": (
        "LGPL-2.1",
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "# Copyright 2021 Example\n# SPDX-License-Identifier: Apache-2.0\nimport os": (
        "Apache-2.0",
        "permissive",
    ),
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License": (
        "CC-BY-NC-SA-4.0",
        "restricted",
    ),
    "Licensed under CC BY 4.0.": ("CC-BY-4.0", "permissive"),
    "Released under the MIT License. Some text. The data is licensed under GPLv3.": (
        "GPL-3.0,MIT",
        "copyleft",
    ),
    "This work is dedicated to the public domain.": ("Public-Domain", "public_domain"),
    "Copyright 2024 Example, all rights reserved": ("Proprietary", "proprietary"),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "Er kam mit dem Zug, under the mit sign.": ("", "none"),
    f"{generate_prose(1, 100_000)}\nAll rights reserved.": (
        "Proprietary",
        "proprietary",
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ("", "none")),
}


def test_detects_licenses_by_sentence_sequence(spark):
    report = scan_licenses(documents(spark, list(enumerate(NOTICES))))
    assert collect_rows(
        report.selectExpr("array_join(licenses, ',')", "category")
    ) == list(NOTICES.values())


def test_detects_multiple_licenses_in_one_sentence(spark):
    spdx = "// SPDX-License-Identifier:"
    notices = {
        f"{spdx} MIT AND GPL-3.0-or-later": ("GPL-3.0,MIT", "copyleft"),
        f"{spdx} (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause": (
            "BSD-3-Clause,GPL-2.0",
            "copyleft",
        ),
        f"{spdx} CC0-1.0 OR MIT-0 OR AGPL-3.0": ("AGPL-3.0,CC0-1.0,MIT-0", "copyleft"),
        "The code is under the MIT License and the data under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0,MIT",
            "restricted",
        ),
        "Licensed under either the Apache License, Version 2.0, or the MIT license.": (
            "Apache-2.0,MIT",
            "permissive",
        ),
        "Released under the MIT, BSD, and GPL Licenses.": ("BSD,GPL,MIT", "copyleft"),
        "It is no longer licensed under the MIT License, but under the AGPL.": (
            "AGPL-3.0",
            "copyleft",
        ),
        "It is not licensed under the MIT License or the ISC License.": ("", "unknown"),
        "Released under the MIT License, which is shorter than the GPL.": (
            "MIT",
            "permissive",
        ),
        "Compare the MIT License and the GPL.": ("", "unknown"),
        "This was never released into the public domain.": ("", "unknown"),
        "This file is covered by the GPLv3.": ("GPL-3.0", "copyleft"),
        "This file is not covered by the GPLv3.": ("", "unknown"),
        "Slice the eggplant.": ("", "none"),
        "Licensed under " + "MIT or " * 50_000 + "GPL": ("GPL,MIT", "copyleft"),
    }
    report = scan_licenses(documents(spark, list(enumerate(notices))))
    assert collect_rows(
        report.selectExpr("array_join(licenses, ',')", "category")
    ) == list(notices.values())


def test_detects_known_phrases_without_legal_keywords(spark):
    grant_rules = [
        rule for rule in RULES if rule.sequence.endswith(f"grant_{rule.license}")
    ]
    notices = {
        f"{prefix} {rule.license}.": (rule.license, rule.category)
        for rule in grant_rules
        for prefix in (
            "Provided under",
            "This file is subject to the",
            "It is governed by",
            "It is covered by the",
        )
    }
    notices |= {
        "Photo shared under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
        "Shared under Creative Commons Attribution-ShareAlike 4.0.": (
            "CC-BY-SA-4.0",
            "copyleft",
        ),
        "Provided under MIT for everyone.": ("MIT", "permissive"),
        "It may not be copied, and resale is prohibited.": (
            "Proprietary",
            "proprietary",
        ),
        "This software is provided as is.": ("", "unknown"),
        "This is not under Apache 2.0.": ("", "unknown"),
        "The Apache helicopter landed. The EPL season began. Smoking is prohibited.": (
            "",
            "none",
        ),
        "The Apache was not under fire.": ("", "none"),
    }
    report = scan_licenses(documents(spark, list(enumerate(notices))))
    assert grant_rules and collect_rows(
        report.selectExpr("array_join(licenses, ',')", "category")
    ) == list(notices.values())


def test_detects_all_licenses_in_stored_documents(spark, medium_dir):
    markers = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public": "GPL-3.0",
    }
    markers |= {"MIT License": "MIT", "All rights reserved": "Proprietary"}
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, ",".join(name for marker, name in markers.items() if marker in text))
        for doc_id, text in docs
    ]
    assert_same_rows(
        queries.license_report(spark, medium_dir).select("doc_id", "licenses"), expected
    )
    assert {names for _, names in expected} > set(markers.values())


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, "A license. All rights reserved."), (1, None), (1, None)]
        )
    )
    expected = [
        (None, ["Proprietary"], "proprietary", ["unknown", "rights_reserved"]),
        *[(1, [], "none", [])] * 2,
    ]
    assert collect_rows(scan_licenses(docs)) == expected
    assert scan_licenses(docs.limit(0)).count() == 0


def test_scan_uses_no_python_udf_or_shuffle(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert not re.search("Python|Exchange", get_physical_plan(scan_licenses(docs)))
