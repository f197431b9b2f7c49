"""Test license detection. The copyright holders named here are fictional."""

import textwrap
from importlib import resources

from coverloom.llm.license_texts import LICENSE_TEXTS
from coverloom.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_document_rows, make_edge_case_rows
from tests.support.compare import assert_rows_equal

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def assert_licenses_detected(spark, cases, known_licenses=None):
    result_df = scan_licenses(
        documents(spark, make_document_rows(text for text, *_ in cases)), known_licenses
    )
    assert_rows_equal(
        result_df, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    )


def test_full_texts_match_regardless_of_line_wrapping(spark):
    def format_as_header(text, width):
        paragraphs = [
            textwrap.fill(paragraph, width) for paragraph in text.strip().split("\n\n")
        ]
        return textwrap.indent(
            "\n\n".join(["Copyright (c) 2031 Nobody & Sons", *paragraphs]), " * "
        )

    widths = range(40, 100, 3)
    cases = [
        (format_as_header(text, width), [name], True)
        for name, text in LICENSE_TEXTS.items()
        for width in widths
    ]
    assert_licenses_detected(spark, cases)


def test_long_licenses_match_as_full_texts(spark):
    cases = []
    license_dir = resources.files("coverloom.llm") / "license_files"
    for name in (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ):
        text = (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        wrapped_texts = [textwrap.fill(text, width) for width in (50, 72, 100)]
        cases += [(variant, [name], True) for variant in (text, terms, *wrapped_texts)]
    # These altered terms are fictional and exist only for this test.
    altered_text = (
        (license_dir / "GPL-3.0.txt")
        .read_text(encoding="utf-8")
        .replace("may not", "may")
    )
    assert_licenses_detected(spark, [*cases, (altered_text, [], False)])


def test_ignores_only_non_substantive_differences(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    cases = [
        (f"MIT LICENSE\n© 2031 Nobody\n{mit.upper()}", ["MIT"], True),
        (mit.replace("sublicense", "sub-licence").replace('"', "“"), ["MIT"], True),
        (
            bsd.replace("HOLDER", "OWNER").replace("\n2.", "\nb)"),
            ["BSD-3-Clause"],
            True,
        ),
        (mit.replace("free of charge", "for a fee"), [], False),
        (mit[:-200], [], False),
        ("Not licensed under the MIT License.", [], False),
        ("Licensed under the GPL v30", [], False),
    ]
    assert_licenses_detected(spark, cases)


def test_notices_match_only_as_standalone_lines_or_paragraphs(spark):
    cases = [
        (
            "Intro.\nReleased under the MIT licence!\nAll rights reserved.",
            [ALL_RIGHTS_RESERVED, "MIT"],
            False,
        ),
        (f"Intro.\n{LICENSE_TEXTS['MPL-2.0']}\nOutro.", ["MPL-2.0"], False),
        ("x = 1\n# SPDX-License-Identifier: GPL-3.0\n", ["GPL-3.0"], False),
        ("This work is licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"], True),
        ("They said that all rights reserved is a phrase.", [], False),
    ]
    assert_licenses_detected(spark, cases)


def test_accepts_custom_license_table(spark, as_if_huge):
    known_licenses = spark.sql(
        """VALUES ('b', 'Do as you like'), ('a', 'do as you LIKE.'), ('c', NULL), ('d', '!'),
        (NULL, 'other') AS t(license, text)"""
    )
    cases = [
        ("x\nDo as you like", ["a", "b"], False),
        ("!", [], False),
        ("other", [], False),
    ]
    assert_licenses_detected(spark, cases, known_licenses)


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udfs(spark, capsys):
    result_df = scan_licenses(documents(spark, make_edge_case_rows()))
    assert_rows_equal(result_df, [(row[0], [], False) for row in make_edge_case_rows()])
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
