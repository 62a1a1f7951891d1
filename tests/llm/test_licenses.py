"""Licence notices and their inheritance through folders."""

from __future__ import annotations

from vitalspark.llm.licenses import TEMPLATES, scan_licenses

FILES = [
    ("a/LICENSE", "Released under the MIT License."),
    ("a/b/COPYING.txt", TEMPLATES["GPL-3.0"][1]),
    ("a/b/LICENSE-2", "Copyright. All kinds of words that are no licence at all."),
    ("a/x.txt", "plain text"),
    ("a/b/c/d/y.txt", None),
    ("a/b/c/z.txt", "Some words.\nLicensed under CC BY-NC 4.0.\nMore words " + "and more " * 5_000),
    ("ab/w.txt", ""),
    ("top.txt", "This work is licensed under the GNU General Public License, version 2."),
    ("top.txt", "repeated path"),
    (None, "Licensed under the Apache License, Version 2.0."),
    ("a/v.txt", "The licence of a fisherman is a card that he must carry at the lake."),
]


def test_own_notices_win_over_the_nearest_licence_file_above(spark):
    table = spark.createDataFrame([(*f, 1) for f in FILES], "path string, text string, folder int")
    rows = scan_licenses(table).collect()
    assert len(rows) == len(FILES)
    found = {r.path: (r.license, r.origin) for r in rows}
    assert found == {
        "a/LICENSE": ("MIT", "own"),
        "a/b/COPYING.txt": ("GPL-3.0", "own"),
        "a/b/LICENSE-2": ("GPL-3.0", "inherited"),
        "a/x.txt": ("MIT", "inherited"),
        "a/b/c/d/y.txt": ("GPL-3.0", "inherited"),
        "a/b/c/z.txt": ("CC-BY-NC-4.0", "own"),
        "ab/w.txt": (None, "none"),
        "top.txt": ("GPL-2.0", "own"),
        None: ("Apache-2.0", "own"),
        "a/v.txt": ("MIT", "inherited"),
    }
    assert all(r.similarity is None or r.similarity < 1.0 + 1e-9 for r in rows)
    assert scan_licenses(table.limit(0)).count() == 0


def test_every_template_finds_its_own_licence(spark):
    rows = [(f"{name}/{i}", text) for name, texts in TEMPLATES.items() for i, text in enumerate(texts)]
    for row in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect():
        assert row.license == row.path.split("/")[0] and row.similarity > 0.999


def test_notices_are_found_among_other_words(spark):
    notices = {
        "Licensed under the MIT License. See LICENSE in the project root for license information.": "MIT",
        "Copyright (c) 2020 Jane Doe. Released under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE.md file for details": "MIT",
        "/* SPDX-License-Identifier: MIT */ int x;": "MIT",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This library is distributed under the terms of the GNU General Public License, version 3.": "GPL-3.0",
        "Copyright 2019 Jane Doe. Licensed under the BSD 2-Clause License, see LICENSE.": "BSD-2-Clause",
        "This tool is available under the ISC license (see COPYING).": "ISC",
        "Released under the Eclipse Public License 2.0, copyright Jane Doe": "EPL-2.0",
        "This is free and unencumbered software released into the public domain. Enjoy it.": "Unlicense",
        "Text is available under CC BY-SA 4.0; pictures are not.": "CC-BY-SA-4.0",
        "The driver lost his license. He was released under the condition that he pay.": None,
        "All rights reserved. Copyright 2020 Jane Doe.": None,
    }
    table = spark.createDataFrame([(f"{i}/x", text) for i, text in enumerate(notices)], "path string, text string")
    found = {int(r.path.split("/")[0]): r.license for r in scan_licenses(table).collect()}
    assert found == dict(enumerate(notices.values()))
