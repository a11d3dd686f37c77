"""Tests for licence detection. All copyright holders are fictitious."""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pytest

from tallylake.llm import queries
from tallylake.llm.licences import load_known_licences, scan_licences
from tests.llm.corpus import read_supplied_rows, texts, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    create_df,
    physical_plan,
    settings,
    supplied,
)

CATALOGUE_SCHEMA = "licence string, category string, text string"
NOTICES = {
    "All rights reserved.": "Proprietary",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


@pytest.fixture(scope="module")
def catalogue(spark) -> list:
    return load_known_licences(spark).collect()


def run_licence_scan(spark, cases: list[str | None], catalogue=None) -> list[tuple]:
    docs = with_conflicting_columns(
        texts(spark, list(enumerate(cases))), "key", "lines", "licence"
    )
    results = scan_licences(docs, catalogue).drop("canonical_sha256").collect()
    return [row[1:] for row in sorted(results)]


def test_detects_every_catalogue_licence(spark, catalogue):
    results = run_licence_scan(spark, [row.text for row in catalogue])
    assert results == [([row.licence], row.category, True) for row in catalogue]


def test_ignores_only_cosmetic_differences(spark, catalogue):
    full_texts = {row.licence: row.text for row in reversed(catalogue)}
    mit = full_texts["MIT"]
    bsd = full_texts["BSD-3-Clause"]
    equivalent_texts = [
        textwrap.fill(mit, 30).upper().replace('"', "”"),
        "# Copyright (c) 2020 Example Ltd\r\n"
        + textwrap.indent(mit, "# ").replace("\n", "\r\n"),
        "© Example\n"
        + mit.replace("sublicense", "sub-licence").replace(" and ", " & "),
    ]
    modified_texts = [
        mit.replace("free of charge", "for a fee"),
        mit + "Not for resale.",
    ]
    bsd_variant = "Copyright 1999 Example\nAll rights reserved.\n\n" + bsd.replace(
        "HOLDER", "OWNER"
    )
    assert run_licence_scan(
        spark, [*equivalent_texts, *modified_texts, bsd_variant]
    ) == [
        *[(["MIT"], "permissive", True)] * 3,
        *[([], "unknown", False)] * 2,
        (["BSD-3-Clause"], "permissive", True),
    ]


def test_matches_long_licence_by_stored_digest(spark):
    """If this fails after a change to the canonical form, recompute all stored digests."""
    published = (Path(__file__).parent / "licence_texts" / "cc0-1.0.txt").read_text(
        "utf-8"
    )
    reflowed = "(c) 2021 Example\n" + textwrap.fill(published, 200).replace(
        "License", "LICENCE"
    )
    assert run_licence_scan(
        spark, [published, reflowed, published.replace("irrevocably", "")]
    ) == [
        *[(["CC0-1.0"], "public_domain", True)] * 2,
        (["CC0-1.0"], "public_domain", False),
    ]


def test_matches_lines_and_paragraphs_and_selects_most_restrictive_category(
    spark, catalogue
):
    header = textwrap.fill(
        next(row.text for row in catalogue if row.licence == "MPL-2.0"), 50
    )
    cases = [
        "words " * 200_000 + "\nReleased under the MIT Licence\nAll rights reserved.",
        f"code\n\n{header}\n \ncode",
        "It was never released under the MIT License.",
    ]
    assert run_licence_scan(spark, cases) == [
        (["MIT", "Proprietary"], "proprietary", False),
        (["MPL-2.0"], "copyleft", False),
        ([], "unknown", False),
    ]


def test_ignores_notice_quoted_in_known_licence(spark):
    licence_text = "Do as you like. Never write:\nAll rights reserved."
    rows = [
        ("Open", "permissive", licence_text),
        ("Closed", "proprietary", "All rights reserved."),
    ]
    assert run_licence_scan(
        spark,
        [licence_text, f"Mine. {licence_text}"],
        create_df(spark, CATALOGUE_SCHEMA, rows),
    ) == [
        (["Open"], "permissive", True),
        (["Closed"], "proprietary", False),
    ]


def test_handles_edge_case_documents_and_catalogue_entries(spark):
    rows = [
        ("A", "copyleft", "Terms"),
        ("B", None, "terms!"),
        ("C", "x", "..."),
        ("D", "x", None),
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        results = run_licence_scan(
            spark,
            [None, "", "TERMS"],
            create_df(spark, CATALOGUE_SCHEMA, [*rows, rows[0]]),
        )
    assert results == [
        ([], "unknown", False),
        ([], "unknown", False),
        (["A", "B"], "copyleft", True),
    ]
    duplicate_docs = texts(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "b")]
    )
    assert (
        scan_licences(duplicate_docs, create_df(spark, CATALOGUE_SCHEMA, [])).count()
        == 4
    )
    assert scan_licences(texts(spark, [])).count() == 0


def test_query_detects_supplied_notices_without_python_udfs(spark):
    licences_df = queries.document_licences(spark, supplied("sf0.01"))
    assert not re.search(
        "Python|Arrow|Pandas|RDD", physical_plan(licences_df, "simple")
    )
    assert dict(licences_df.select("doc_id", "licences").collect()) == {
        row["doc_id"]: ",".join(
            sorted(map(NOTICES.get, NOTICES.keys() & row["text"].split("\n")))
        )
        for row in read_supplied_rows("documents")
    }
