"""The license notices in this module are synthetic, with fictional copyright holders."""

from cartsignal.llm import queries
from cartsignal.llm.license_rules import RULES, SENTENCE_PATTERNS
from cartsignal.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus, read_table_rows
from tests.support import collect_dicts, frame, get_physical_plan, collect_sorted_tuples

BSD_NOTICE_PARTS = [
    " * Copyright (c) 2020 Nobody. All rights reserved.\n *\n * Redistribution and use in source and\n * binary forms"
    " are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. No name may be used to endorse or promote products derived\n * from this software without permission.\n",
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software:\n\n"
    "The above copyright notice and this permission notice shall be included in all copies."
)
GPL_NOTICE = (
    "# You can modify it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
)
LICENSES_BY_NOTICE = {
    "".join(BSD_NOTICE_PARTS): ["BSD-3-Clause"],
    "".join(BSD_NOTICE_PARTS[:3]): ["BSD-2-Clause"],
    "".join([BSD_NOTICE_PARTS[2], BSD_NOTICE_PARTS[1], BSD_NOTICE_PARTS[3]]): [],
    MIT: ["MIT"],
    MIT.replace("\n\n", "\n\nThe weather was fine. "): [],
    GPL_NOTICE: ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "no full stop\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "This is not licensed under the MIT License.": [],
    "They studied under MIT professors, right? Her driving license was in the Apache helicopter.": [],
    "Some words. " * 30_000 + "All rights reserved. " * 2000: ["All-Rights-Reserved"],
    **{text: [] for text in EDGE_CASE_TEXTS},
}
DATASET_LICENSE_LINES = {
    "Licensed under CC BY-NC": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "All-Rights-Reserved",
}


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in rule.sentences
    } <= SENTENCE_PATTERNS.keys()


def test_detects_licenses_by_sentence_content_and_order(spark):
    scanned_df = scan_licenses(create_corpus(spark, LICENSES_BY_NOTICE))
    assert collect_sorted_tuples(scanned_df, "doc_id", "licenses") == list(
        enumerate(LICENSES_BY_NOTICE.values())
    )
    assert "Python" not in get_physical_plan(scanned_df)


def test_selects_strictest_license_with_duplicate_rows_and_column_collisions(spark):
    multi_license_text = (
        "Released under the MIT License. Pictures are licensed under CC BY-NC 4.0."
    )
    docs_df = frame(
        spark,
        "text string, license int",
        [(multi_license_text, 1), (multi_license_text, 1), (None, None)],
    )
    assert collect_sorted_tuples(scan_licenses(docs_df).drop("text")) == [
        (None, "none", [], []),
        *[
            (
                "CC-BY-NC",
                "restricted",
                ["CC-BY-NC", "MIT"],
                ["mit_name", "cc_by_nc_name"],
            )
        ]
        * 2,
    ]
    assert collect_sorted_tuples(scan_licenses(docs_df.limit(0))) == []


def test_document_licenses_query_matches_dataset_license_lines(spark, data_root):
    licenses_by_doc_id = {
        row["doc_id"]: row["licenses"]
        for row in collect_dicts(
            queries.document_licenses(spark, f"{data_root}/sf0.01")
        )
    }
    assert any(licenses_by_doc_id.values())
    assert licenses_by_doc_id == {
        row["doc_id"]: sorted(
            name for line, name in DATASET_LICENSE_LINES.items() if line in row["text"]
        )
        for row in read_table_rows(f"{data_root}/sf0.01", "documents")
    }
