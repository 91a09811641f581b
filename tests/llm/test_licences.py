import pytest

from furrow.llm import jobs
from furrow.llm.licences import scan_licences
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

# Abridged standard licence notices with fictional copyright holders.
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD_CLAUSES = [
    "Copyright (c) 2001 Example Ltd. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted:",
    "1. Redistributions of source code must retain the above copyright\n *    notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software\n"
    " * without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
LGPL_HEADER = """# This library is free software; you can redistribute it and/or modify it under the terms
# of the GNU Lesser General Public License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""

LICENCE_CASES = {
    "\n\n".join(MIT): ["MIT"],
    " ".join([MIT[0], MIT[2]]): ["MIT-0"],
    " ".join(reversed(MIT)): [],
    " ".join([MIT[0], "It may only be used for good.", *MIT[1:]]): [],
    "\n * ".join(BSD_CLAUSES): ["BSD-3-Clause"],
    "\r\n".join(BSD_CLAUSES[:4] + BSD_CLAUSES[5:]): ["BSD-2-Clause"],
    LGPL_HEADER: ["LGPL-2.1-or-later"],
    "Released under the GPLv2.": ["GPL-2.0-only"],
    "Distributed under the GNU Affero General Public Licence": ["AGPL"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Text is available under CC BY 4.0. Code is released under the 3-clause BSD license.": [
        "CC-BY-4.0",
        "BSD-3-Clause",
    ],
    "This is not licensed under the MIT License.": [],
    "She lost her driving licence.": [],
    "Released under the MIT License. " * 500: ["MIT"],
    f"{prose(1, 40_000)}\nAll rights reserved.": ["All-Rights-Reserved"],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licences(
        with_conflicting_columns(
            documents(spark, [*enumerate(LICENCE_CASES), *make_edge_case_rows()]),
            "ids",
            "licences",
        )
    )


def test_ordered_rules_identify_licences(scanned):
    expected = [
        *LICENCE_CASES.items(),
        *[(text, []) for _, text in make_edge_case_rows()],
    ]
    assert_same_rows(scanned.where("ids = 'mine'").select("text", "licences"), expected)


def test_identifies_sentences_when_no_rule_matches(scanned):
    sentences_by_text = dict(scanned.select("text", "licence_sentences").collect())
    assert sentences_by_text[" ".join(reversed(MIT))] == [
        "as_is",
        "mit_notice",
        "mit_permission",
    ]
    assert sentences_by_text["She lost her driving licence."] == ["unknown"]
    assert sentences_by_text[None] == []


def test_plan_has_no_python_udfs_or_shuffles(scanned):
    assert not any(
        node in get_physical_plan(scanned) for node in ("Python", "Arrow", "Exchange")
    )


def test_custom_rules_and_empty_table(spark):
    custom_rules = (
        {"house=$1": r"house terms (\d+)"},
        [("House-$1", "house=")],
        ["terms"],
    )
    result_df = scan_licences(
        documents(spark, [(1, "See House-Terms 7.")]), *custom_rules
    )
    assert result_df.first().licences == ["House-7"]
    assert scan_licences(documents(spark, []), *custom_rules).count() == 0


def test_job_detects_licences_in_sample_data(spark, medium_data):
    licence_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    actual = {
        row.doc_id: set(row.licences)
        for row in jobs.stated_licences(spark, medium_data).collect()
    }
    for row in jobs.read_table(spark, medium_data, "documents").collect():
        assert actual[row.doc_id] == {
            name for notice, name in licence_by_notice.items() if notice in row.text
        }
    assert set().union(*actual.values()) == set(licence_by_notice.values())
