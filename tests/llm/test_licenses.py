"""Tests for license detection and inheritance in a synthetic directory tree."""

import random
import textwrap

import pytest

from sitelens.llm import licenses
from sitelens.llm.license_templates import TEMPLATES
from sitelens.llm.licenses import scan_licenses
from tests.llm.corpora import collect_sorted_rows, in_order, generate_text

FILES_SCHEMA = "doc_id long, path string, text string"
LICENSE_GRANTS = dict(reversed(TEMPLATES))
DISCLAIMER = f'THE SOFTWARE IS PROVIDED "AS IS", {generate_text(0, 90).upper()}'
# Fictional licenses for testing.
CUSTOM_TEMPLATES = [
    ("Frei", "Frei für jeden Zweck"),
    ("Svoboda", "СВОБОДНО ДЛЯ ВСЕХ"),
    ("X", "X 1.2"),
]


def format_as_comment(*paragraphs):
    return "\n#\n".join(
        textwrap.indent(textwrap.fill(paragraph, 70), "# ") for paragraph in paragraphs
    )


def test_files_use_own_notice_or_inherit_nearest_license_file(spark):
    bsd_header = format_as_comment(
        "Copyright 2020 Someone.",
        "All rights reserved.",
        *LICENSE_GRANTS["BSD-3-Clause"].split(": "),
    )
    cases = [
        (
            "LICENSE",
            f"Copyright (c) Someone\n\n{LICENSE_GRANTS['MIT']}\n\n{DISCLAIMER}",
            "MIT",
            "licence_file",
            None,
        ),
        ("main.py", "print('licence to print')", "MIT", "inherited", "LICENSE"),
        ("a/b/c/d.py", None, "MIT", "inherited", "LICENSE"),
        ("a/license.py", "", "MIT", "inherited", "LICENSE"),
        (
            "lib/COPYING.txt",
            textwrap.fill(LICENSE_GRANTS["GPL-2.0"]),
            "GPL-2.0",
            "licence_file",
            None,
        ),
        ("lib/x/y.c", generate_text(1, 50), "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("lib/x/y.c", generate_text(1, 50), "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("library/z.c", generate_text(2, 50), "MIT", "inherited", "LICENSE"),
        (
            "lib/x/bsd.py",
            f"{bsd_header}\n#\n# {DISCLAIMER}\n\n{generate_text(3, 500)}",
            "BSD-3-Clause",
            "header",
            None,
        ),
        (
            "lib/gnu.py",
            f"{format_as_comment(LICENSE_GRANTS['LGPL-3.0'])}\n\n{generate_text(4, 500)}",
            "LGPL-3.0",
            "header",
            None,
        ),
        (
            "lib/t.c",
            f"// SPDX-License-Identifier: Apache-2.0\n{generate_text(5, 50)}",
            "Apache-2.0",
            "header",
            None,
        ),
        (
            "book.txt",
            f"{generate_text(6, 30_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        ("lib/odd/LICENSE", "Ask before use.", "NOASSERTION", "licence_file", None),
        ("lib/odd/f", "x", "NOASSERTION", "inherited", "lib/odd/LICENSE"),
        ("two/LICENSE.MIT", LICENSE_GRANTS["MIT"], "MIT", "licence_file", None),
        ("two/LICENSE-ISC", LICENSE_GRANTS["ISC"], "ISC", "licence_file", None),
        ("two/f", "x", "ISC", "inherited", "two/LICENSE-ISC"),
        (None, "All rights reserved.", "LicenseRef-Proprietary", "header", None),
        (None, "x", None, "none", None),
    ]
    files = spark.createDataFrame(
        [(None, path, text) for path, text, *_ in cases], FILES_SCHEMA
    )
    result = scan_licenses(files.selectExpr("*", "1 AS license", "2 AS file"))
    assert collect_sorted_rows(
        result, "path", "license", "origin", "declared_in"
    ) == in_order(
        (path, spdx, origin, declared_in or path)
        for path, _, spdx, origin, declared_in in cases
    )


def test_each_template_is_its_own_best_match(spark):
    files = spark.createDataFrame(
        [(n, f"{n}/LICENSE", text) for n, (_, text) in enumerate(TEMPLATES)],
        FILES_SCHEMA,
    )
    assert collect_sorted_rows(
        scan_licenses(files), "doc_id", "license", "score"
    ) == in_order((n, spdx, 1.0) for n, (spdx, _) in enumerate(TEMPLATES))


@pytest.mark.parametrize("templates", [TEMPLATES, CUSTOM_TEMPLATES])
def test_detects_each_template_in_header_line(spark, templates):
    rows = [
        (n, f"{n}.py", f"# {text}\n{generate_text(n, 50)}")
        for n, (_, text) in enumerate(templates)
    ]
    result = scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA), templates)
    assert collect_sorted_rows(
        result, "doc_id", "license", "score", "origin"
    ) == in_order((n, spdx, 1.0, "header") for n, (spdx, _) in enumerate(templates))


@pytest.mark.parametrize("min_score", [0.4, 0.75])
def test_prefilter_does_not_change_results_for_partial_notices(
    spark, monkeypatch, min_score
):
    rng = random.Random(0)
    # Synthetic notices with words dropped at random.
    texts = [
        " ".join(word for word in text.split() if rng.random() < 0.7)
        for _, text in TEMPLATES * 5
    ]
    files = spark.createDataFrame(
        [(n, f"{n}.py", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    prefiltered = sorted(scan_licenses(files, min_score=min_score).collect())
    monkeypatch.setattr(
        licenses,
        "_cues",
        lambda vocabulary, *_: [row.term for row in vocabulary.collect()],
    )
    assert prefiltered == sorted(scan_licenses(files, min_score=min_score).collect())


def test_stripping_disclaimer_preserves_license_notice(spark):
    apache_notice = "This software is provided under the Apache License, Version 2.0."
    # Synthetic BSD-style disclaimer.
    bsd_disclaimer = (
        f'THIS SOFTWARE IS PROVIDED BY SOMEONE, INC. AND OTHERS "AS IS" AND {generate_text(1, 90)}. '
        f"IN NO EVENT SHALL SOMEONE, INC. BE LIABLE FOR {generate_text(2, 400)}."
    )
    cases = [
        ("a.py", f"# {apache_notice}", "Apache-2.0"),
        ("b/LICENSE", apache_notice, "Apache-2.0"),
        ("b/f", "x", "Apache-2.0"),
        ("c.py", f"{DISCLAIMER}. Released under the MIT License.", "MIT"),
        (
            "d.py",
            format_as_comment(DISCLAIMER, *LICENSE_GRANTS["BSD-3-Clause"].split(". ")),
            "BSD-3-Clause",
        ),
        (
            "e.py",
            format_as_comment(f"{bsd_disclaimer} {LICENSE_GRANTS['BSD-2-Clause']}"),
            "BSD-2-Clause",
        ),
    ]
    files = spark.createDataFrame(
        [(None, path, text) for path, text, _ in cases], FILES_SCHEMA
    )
    assert collect_sorted_rows(scan_licenses(files), "path", "license") == [
        (path, spdx) for path, _, spdx in cases
    ]


def test_matches_template_containing_disclaimer(spark):
    # Fictional license for testing.
    notice = 'This software is provided "as is" to all friends of Someone.'
    files = spark.createDataFrame([(1, "a.py", f"# {notice}")], FILES_SCHEMA)
    assert collect_sorted_rows(
        scan_licenses(files, [("Friends", notice)]), "license", "score"
    ) == [("Friends", 1.0)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []
