import textwrap

from gamekin.llm.licence_templates import NOTICES
from gamekin.llm.licences import UNKNOWN, scan_licences
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_same_rows

CODE = "\n".join(f"value_{n} = compute({n})" for n in range(30))


def make_files_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id bigint, path string, text string"
    )


def header(licence):
    # The copyright holder is fictional.
    copyright_line = "Copyright (c) 2019 Ada Example. All rights reserved."
    return textwrap.indent(
        f"{copyright_line}\n\n{textwrap.fill(NOTICES[licence], 72)}", "# "
    )


def test_detects_licence_notices_at_any_position(spark):
    cases = [(licence, f"{header(licence)}\n\n{CODE}") for licence in NOTICES]
    cases += [
        ("Apache-2.0", f"// SPDX-License-Identifier: Apache-2.0\n{CODE}"),
        ("MIT", f"{random_text(30_000, 1)}\nReleased under the MIT Licence."),
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("GPL-2.0", "Licensed under the GNU General Public License version 2.0"),
        (
            "CC-BY-NC-4.0",
            f"{random_text(90, 2)}\nLicensed under CC BY-NC 4.0.\n{random_text(90, 3)}",
        ),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        (None, "The club lost its fishing licence after a dispute about water rights."),
        (None, CODE),
    ]
    scanned = scan_licences(
        make_files_df(spark, [("a.txt", text) for _, text in cases])
    )
    expected = [(doc_id, licence) for doc_id, (licence, _) in enumerate(cases)]
    assert_same_rows(scanned.select("doc_id", "licence"), expected)


def test_files_inherit_from_nearest_licence_file(spark):
    cases = [
        ("app/LICENSE", NOTICES["MIT"], "MIT", "app/LICENSE", False),
        ("app/LICENSE.md", NOTICES["MIT"], "MIT", "app/LICENSE.md", False),
        *[("app/src/deep/a.py", CODE, "MIT", "app/LICENSE", True)] * 2,
        ("/app//./b.py", None, "MIT", "app/LICENSE", True),
        ("app/license.py", "", "MIT", "app/LICENSE", True),
        ("app/own.py", header("MPL-2.0"), "MPL-2.0", "app/own.py", False),
        ("app/lib/COPYING", NOTICES["ISC"], "ISC", "app/lib/COPYING", False),
        ("app/lib/x/c.py", CODE, "ISC", "app/lib/COPYING", True),
        ("app/library/d.py", CODE, "MIT", "app/LICENSE", True),
        ("app/odd/LICENCE.txt", "Ask us first.", UNKNOWN, "app/odd/LICENCE.txt", False),
        ("app/odd/e.py", CODE, UNKNOWN, "app/odd/LICENCE.txt", True),
        ("other/f.py", CODE, None, None, None),
        ("", CODE, None, None, None),
        (None, CODE, None, None, None),
        (None, NOTICES["ISC"], "ISC", None, False),
    ]
    scanned = scan_licences(
        with_clashing_columns(make_files_df(spark, [row[:2] for row in cases]))
    )
    expected = [(path, *result) for path, _, *result in cases]
    assert_same_rows(
        scanned.select("path", "licence", "stated_in", "inherited"), expected
    )


def test_supports_custom_templates_and_root_licence_file(spark):
    rows = [("LICENSE", "Share it with the house only."), ("a/b.txt", ""), (None, "")]
    scanned = scan_licences(
        make_files_df(spark, rows), [("House", "Share it with the house only")]
    )
    expected = [(0, "House", 1.0), (1, "House", 1.0), (2, None, None)]
    assert_same_rows(scanned.select("doc_id", "licence", "similarity"), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_files_df(spark, [])).isEmpty()
