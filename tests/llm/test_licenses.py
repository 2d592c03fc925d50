"""Test license matching and inheritance on a synthetic file tree."""

import math
from random import Random

import pytest

from gaugebook.llm.license_templates import ALL_RIGHTS_RESERVED, PASSAGES
from gaugebook.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, column, random_text, collect_records

LICENSE_PASSAGES = dict(PASSAGES)
WRAPPED_HEADER = """# Copyright 2020 Someone
#
# This library is free software; you can redistribute it and/or modify it under
# the terms of the GNU Lesser General Public License as published by the Free
# Software Foundation; either version 2.1 of the License, or any later version.
#
import this"""


def create_files_df(spark, rows):
    """Create a DataFrame from (path, text) rows, with extra columns whose names collide with the result's."""
    rows_with_ids = [(doc_id, *row, "x", "x") for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids,
        "doc_id long, path string, text string, license string, row string",
    )


def test_detects_license_notices_anywhere_and_ignores_incidental_mentions(spark):
    filler = random_text(Random(1), 100_000)
    expected = {
        f"{filler}\nReleased under the MIT License.": "MIT",
        f"Licensed under the Apache License, Version 2.0. {filler}": "Apache-2.0",
        "Intro.\nThis work is licensed under the GNU General Public License, version 3.\nMore.": "GPL-3.0",
        "Distributed under the GNU General Public License version 2": "GPL-2.0",
        "LICENSED UNDER CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "// SPDX-License-Identifier: MPL-2.0\nint main() {}": "MPL-2.0",
        WRAPPED_HEADER: "LGPL-2.1",
        "(c) Someone. All rights reserved.": ALL_RIGHTS_RESERVED,
        f"All rights reserved.\n\n{LICENSE_PASSAGES['BSD-2-Clause']}": "BSD-2-Clause",
        f"{LICENSE_PASSAGES['BSD-2-Clause']}\n\n{LICENSE_PASSAGES['BSD-3-Clause'].replace('holder', 'owner')}": "BSD-3-Clause",
        "They lost their driving license and drove without permission.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    result_df = scan_licenses(
        create_files_df(spark, [("a/b.txt", text) for text in expected])
    )
    assert column(result_df, "license") == list(expected.values())


def test_cosine_similarity_matches_manual_tf_idf_calculation(spark):
    templates_df = spark.createDataFrame(
        [("A", "license alpha"), ("B", "license beta")], "license string, text string"
    )
    (row,) = collect_records(
        scan_licenses(
            create_files_df(spark, [("f", "license alpha alpha other")]),
            templates_df,
            min_cosine=0.1,
        )
    )
    alpha_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    alpha_tf = 1 + math.log(2)
    expected_cosine = (
        (1 + alpha_tf * alpha_idf**2)
        / math.hypot(1, alpha_tf * alpha_idf, unseen_idf)
        / math.hypot(1, alpha_idf)
    )
    assert (row["license"], row["cosine"]) == ("A", pytest.approx(expected_cosine))


def test_file_inherits_license_from_nearest_ancestor(spark):
    expected = [
        (
            "repo/LICENSE",
            f"MIT License\n\n{LICENSE_PASSAGES['MIT']}",
            "MIT",
            "repo/LICENSE",
            "license_file",
        ),
        ("repo/a/b/c/deep.py", "", "MIT", "repo/LICENSE", "inherited"),
        ("repo/a/b/c/deep.py", "", "MIT", "repo/LICENSE", "inherited"),
        ("./repo//license.py", None, "MIT", "repo/LICENSE", "inherited"),
        (
            "repo/own.py",
            "Released under the ISC License",
            "ISC",
            "repo/own.py",
            "notice",
        ),
        (
            "repo/lib/COPYING",
            LICENSE_PASSAGES["GPL-3.0"],
            "GPL-3.0",
            "repo/lib/COPYING",
            "license_file",
        ),
        (
            "repo/lib/licence.md",
            LICENSE_PASSAGES["ISC"],
            "ISC",
            "repo/lib/licence.md",
            "license_file",
        ),
        ("repo/lib/x/y.c", "", "GPL-3.0", "repo/lib/COPYING", "inherited"),
        ("repo/library/y.c", "", "MIT", "repo/LICENSE", "inherited"),
        (
            "repo/odd/LICENSE.txt",
            "Ask us first.",
            UNRECOGNISED,
            "repo/odd/LICENSE.txt",
            "license_file",
        ),
        ("repo/odd/z.c", "", UNRECOGNISED, "repo/odd/LICENSE.txt", "inherited"),
        ("repository/z.c", "", None, None, "none"),
        ("", "", None, None, "none"),
        (None, None, None, None, "none"),
    ]
    actual = collect_records(
        scan_licenses(create_files_df(spark, [row[:2] for row in expected]))
    )
    assert [(row["license"], row["license_path"], row["origin"]) for row in actual] == [
        row[2:] for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(scan_licenses(create_files_df(spark, []))) == []
