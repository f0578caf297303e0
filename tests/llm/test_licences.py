"""Licences of an invented file tree, stated and inherited."""

import math
import re
from collections import Counter

from tidemark.llm.licences import NOTICES, RESERVED, file_licences, stated_licences

PROSE = "Some other words stand here.\n" * 5


def test_stated_and_inherited_licences(spark):
    files = [
        ("a/LICENSE", "MIT License\n\n" + NOTICES[1][1] + ", including without limitation the rights to use"),
        ("a/x.py", PROSE),
        ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\n" + PROSE),
        ("a/b/c/z.py", None),
        ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/d/e/f.py", ""),
        ("ab/g.py", "A licence to fish is no software licence."),
        (None, PROSE + "Licensed under CC BY-NC 4.0."),
        (None, PROSE),
        ("h.py", PROSE),
        ("h.py", PROSE),
    ]
    df = spark.createDataFrame([(i, *f, "x") for i, f in enumerate(files)], "id int, path string, text string, licence string")
    found = {r["row"]["id"]: (r["licence"], r["licensed_by"]) for r in file_licences(df, ["id", "licence"]).collect()}
    assert found == {
        0: ("MIT", None),
        1: ("MIT", "a"),
        2: ("Apache-2.0", None),
        3: ("MIT", "a"),
        4: ("GPL-3.0", None),
        5: ("GPL-3.0", "a/d"),
        6: (None, None),
        7: ("CC-BY-NC-4.0", None),
        8: (None, None),
        9: (None, None),
        10: (None, None),
    }


def test_own_notices_win_over_the_folder(spark):
    files = {
        "LICENSE": ("Released under the MIT License.", "MIT"),
        "a.py": (PROSE + "All rights reserved.", RESERVED),
        "b.py": ("# Copyright 2020 Some Invented Company. All rights\nreserved.\n" + PROSE, RESERVED),
        "c.py": ("Copyright 2020 X. All rights reserved.\n\n" + dict(NOTICES)["BSD-3-Clause"], "BSD-3-Clause"),
        "d.py": ("# SPDX-License-Identifier: Apache-2.0\n" + PROSE, "Apache-2.0"),
        "e.c": ("/* SPDX-License-Identifier: (Zlib OR GPL-2.0-only) */", "(Zlib OR GPL-2.0-only)"),
        "f.py": ("Licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        "g.py": ("Copyright 2020 X.", "MIT"),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in files.items()], "path string, text string")
    assert {r["path"]: r["licence"] for r in file_licences(df, ["path"]).collect()} == {k: v[1] for k, v in files.items()}


def cosine(text, notices):
    """The best cosine by dense arithmetic over term counts."""
    terms = lambda t: Counter(re.findall("[a-z0-9]+", t.lower()))
    n = len(notices)
    rare = lambda t: math.log((n + 1) / (sum(t in terms(x) for _, x in notices) + 1)) + 1
    vector = lambda t: {k: c * rare(k) for k, c in terms(t).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    a = vector(text)
    return max(sum(a.get(k, 0) * x for k, x in vector(t).items()) / norm(a) / norm(vector(t)) for _, t in notices)


def test_scores_equal_a_plain_cosine(spark):
    texts = ["Released, again, under this licence", "the GNU license and the GNU manual", "license"]
    df = spark.createDataFrame(list(enumerate(texts)), "path string, text string")
    notices = spark.createDataFrame(NOTICES, "licence string, text string")
    rows = stated_licences(df, notices, alike=0.0).collect()
    assert {int(r["path"]): r["score"] for r in rows} == {i: round(cosine(t, NOTICES), 6) for i, t in enumerate(texts)}


def test_empty_tree(spark):
    assert file_licences(spark.createDataFrame([], "path string, text string"), ["path"]).count() == 0
