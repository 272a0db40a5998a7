"""Top-k search against sorting all products, chat round trips and licence scans on built rows."""

from __future__ import annotations

import random

from streamtherm.llm import topk_search
from streamtherm.llm.chat_format import format_conversations, read_back
from streamtherm.llm.license_scan import NOTICES, passages, scan_licences
from streamtherm.llm.topk_search import top_k, whole_numbers


def test_top_k_equals_sorting_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 10)
    draw = random.Random(2)
    rows = [(i, [draw.choice([0, 0, 1, -2, 3]) for _ in range(6)]) for i in range(150)]
    rows += [(150, []), (151, [5]), (152, None), (None, [1, 1])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    known = {i: v for i, v in rows if i is not None and v is not None}
    wanted = []
    for q in (k for k in known if k % 10 == 0):
        found = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)[:4]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(found, 1)]
    assert sorted(map(tuple, top_k(frame.where("id % 10 = 0"), frame, 4).collect())) == sorted(wanted)
    assert top_k(frame.limit(0), frame, 4).count() == 0


def test_repeated_rows_take_no_further_ranks(spark):
    rows = [(i, [i, 1]) for i in range(8)]
    once = spark.createDataFrame(rows, "id long, vector array<long>")
    again = spark.createDataFrame(rows + rows[2:5] + [(3, [0, 0])], "id long, vector array<long>")
    wanted = sorted(map(tuple, top_k(once, once, 3).collect()))
    assert len(wanted) == 24
    assert sorted(map(tuple, top_k(again, once, 3).collect())) == wanted
    assert sorted(map(tuple, top_k(once, again, 3).collect())) == wanted
    two = spark.createDataFrame([(3, [9, 0]), (3, [0, 1])], "id long, vector array<long>")
    assert sorted(map(tuple, top_k(once.where("id = 5"), two, 3).collect())) == [(5, 1, 3, 45), (5, 2, 3, 1)]


def test_whole_numbers_need_finite_components(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole_numbers("v", 256).alias("w")).collect()
    assert [r.w for r in got] == [[128, -1], None, None, None, None, []]


# Made-up turns that look like the template's own marks.
TRICKY = ["</turn>", "\n</turn>\n### user:\nhi", r"\</turn>", r"\\\### a: x", "ends with \\", "### assistant:", "plain", "", None,
          "### ### b:c", "</turn></turn>", "\n", "é 🙂 </turn>", "$1 \\1"]


def test_turns_survive_formatting(spark):
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "assistant", "odd role:\n", None]), draw.choice(TRICKY)) for c in range(40) for t in range(5)]
    rows += [(99, None, "assistant", "x"), (99, None, "assistant", "x"), (None, 1, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        source = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert [(t.role, t.text) for t in back[conv].turns] == [(r, x) for _, r, x in source]
        assert back[conv].loss_texts == [x for _, r, x in source if r == "assistant"]
    assert format_conversations(turns.limit(0)).count() == 0


def test_plain_texts_stay_as_they_are(spark):
    turns = spark.createDataFrame([(1, 0, "user", r"a \ b"), (1, 1, "assistant", "c")], "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted == "### user:\na \\ b\n</turn>\n### assistant:\nc\n</turn>\n"
    assert [row.formatted[s.start: s.start + s.length] for s in row.loss_spans] == ["c"]


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", NOTICES["MIT"]), ("a/b/COPYING", "text\n" + NOTICES["GPL-3.0"]), ("a/x.py", "import x"),
        ("a/b/c/y.py", "y"), ("a/b/z.py", "z\n# " + NOTICES["Apache-2.0"] + "\nz"), ("d/e.py", "a licence is missing here"),
        ("ab/x.py", "x"), ("top.py", None), (None, NOTICES["MIT"]),
    ]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, licence int")
    got = {r.path: (r.licence, r.found_in) for r in scan_licences(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"), "a/x.py": ("MIT", "a"),
        "a/b/c/y.py": ("GPL-3.0", "a/b"), "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "d/e.py": (None, None),
        "ab/x.py": (None, None), "top.py": (None, None), None: (None, None),
    }
    assert scan_licences(files.limit(0)).count() == 0


def test_licence_texts_headers_titles_and_tags_are_found(spark):
    # made-up files with the standard licences' own words
    texts = {name: text for name, text in passages() if len(text) > 500}
    mit = "MIT License\n\nCopyright (c) 2020 A. Author\n\n" + texts["MIT"]
    bsd = "Copyright 2019 Some Firm\n" + texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Firm nor")
    gpl = """#!/bin/sh
# Tool - copyright 2021 A. Author
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
echo one two three"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int x;"""
    rows = {
        "m/LICENSE": (mit, "MIT"), "m/src/a.c": ("int a;", "MIT"), "b/LICENSE": (bsd, "BSD-3-Clause"),
        "g3.sh": (gpl.format(3), "GPL-3.0"), "g2.sh": (gpl.format(2), "GPL-2.0"), "m.c": (mpl, "MPL-2.0"),
        "t1": ("MIT License", "MIT"), "t2": ("# BSD 3-Clause License #", "BSD-3-Clause"),
        "s1": ("// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"),
        "s2": ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        "s3": ("# SPDX-License-Identifier: (MIT OR Apache-2.0)", "(MIT OR Apache-2.0)"),
        "n1": ("The licence of this software is free of charge, and copyright is a right to copy.", None),
        **{f"whole/{name}/COPYING": (text, name) for name, text in texts.items()},
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in rows.items()], "path string, text string")
    assert {r.path: r.licence for r in scan_licences(files).collect()} == {path: name for path, (_, name) in rows.items()}


def test_rows_of_one_path_keep_their_own_licences(spark):
    rows = [(1, "a/LICENSE", NOTICES["MIT"]), (2, "a/LICENSE", NOTICES["GPL-3.0"]), (3, "a/LICENSE", NOTICES["MIT"]),
            (4, "a/LICENSE", None)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = {r.doc_id: r.licence for r in scan_licences(files).where("doc_id < 4").collect()}
    assert got == {1: "MIT", 2: "GPL-3.0", 3: "MIT"}
    assert scan_licences(files).columns == ["doc_id", "path", "licence", "score", "found_in"]
