"""The licence scan on a small made-up source tree."""

from __future__ import annotations

from collections import Counter
from math import log, sqrt
import re
import textwrap

from devpulse.llm import licenses


def plain_best(notices):
    """TF-IDF cosine of each notice with each template, by plain loops."""
    count = lambda text: Counter(re.findall("[a-z0-9]+", text.lower()))
    ours, theirs = [count(n) for n in notices], [(name, count(t)) for name, t in licenses.TEMPLATES]
    everything = [*ours, *(t for _, t in theirs)]
    idf = {w: log((1 + len(everything)) / (1 + sum(w in x for x in everything))) + 1 for x in everything for w in x}
    norm = lambda v: sqrt(sum((n * idf[w]) ** 2 for w, n in v.items()))
    out = {}
    for text, vector in zip(notices, ours):
        scores = [(-round(sum(vector[w] * n * idf[w] ** 2 for w, n in t.items()) / norm(vector) / norm(t), 6), name) for name, t in theirs]
        score, name = min(scores)
        if -score >= licenses.MIN_COSINE:
            out[text] = name, -score
    return out


TREE = {
    "LICENSE": "Released under the MIT License.",
    "main.py": "print()",
    "lib/a.c": "int x;\n// Licensed under the Apache License, Version 2.0.\nint y;",
    "lib/b.c": "int z;",
    "lib/deep/down/c.c": None,
    "vendor/COPYING": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nEveryone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    "vendor/x/y.c": "",
    "vendors/x.c": "the driving license office was closed on that rainy monday and nobody knew why",
}


def test_scan(spark):
    rows = [(p, t, "x") for p, t in TREE.items()] + [("lib/b.c", "int z;", "y"), (None, "Released under the MIT License.", "x")]
    files = spark.createDataFrame(rows, "path string, text string, license string")
    rows = licenses.scan(files).collect()
    got = {r.path: (r.license, r.origin) for r in rows}
    assert len(rows) == len(got) == len(TREE) + 1
    assert got == {
        "LICENSE": ("MIT", "notice"),
        "main.py": ("MIT", "folder"),
        "lib/a.c": ("Apache-2.0", "notice"),
        "lib/b.c": ("MIT", "folder"),
        "lib/deep/down/c.c": ("MIT", "folder"),
        "vendor/COPYING": ("GPL-3.0", "notice"),
        "vendor/x/y.c": ("GPL-3.0", "folder"),
        "vendors/x.c": ("MIT", "folder"),
        None: (None, None),
    }
    assert licenses.scan(files.limit(0)).count() == 0


def test_reserved_and_unknown_licences_end_the_search(spark):
    tree = {
        "LICENSE": "Released under the MIT License.",
        "shut/COPYING.txt": "All rights reserved.",
        "shut/deep/a.c": "int x;",
        "odd/LICENSE": "Ask Jo before you copy any of this.",
        "odd/deep/b.c": "int x;",
        "empty/LICENSE": None,
        "empty/c.c": "int x;",
        "open/own.c": "int x;\n// All rights reserved.",
        "open/both.c": "// Copyright Jo. All rights reserved.\n// Licensed under the Apache License, Version 2.0",
        "open/d.c": "int x;",
    }
    rows = licenses.scan(spark.createDataFrame(list(tree.items()), "path string, text string")).collect()
    assert {r.path: (r.license, r.origin) for r in rows} == {
        "LICENSE": ("MIT", "notice"),
        "shut/COPYING.txt": ("Proprietary", "notice"),
        "shut/deep/a.c": ("Proprietary", "folder"),
        "odd/LICENSE": (None, "folder"),
        "odd/deep/b.c": (None, "folder"),
        "empty/LICENSE": (None, "folder"),
        "empty/c.c": (None, "folder"),
        "open/own.c": ("Proprietary", "notice"),
        "open/both.c": ("Apache-2.0", "notice"),
        "open/d.c": ("MIT", "folder"),
    }


HEADERS = {
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "GPL-3.0": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
    "LGPL-2.1": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""",
    "Unlicense": "// This is free and unencumbered software released into the public domain.",
    "Proprietary": "// Copyright Jo. All rights\n// reserved.",
}


def test_headers_that_wrap(spark):
    code = "import os\n{}\nprint('the river ran past an old stone mill')\n"
    rows = [(f"headers/{name}", code.format(text)) for name, text in HEADERS.items()]
    # Every template is found wherever its lines break.
    rows += [(f"{width}/{i}/{name}", code.format("\n".join(f"# {x}" for x in textwrap.wrap(text, width)))) for width in (40, 75) for i, (name, text) in enumerate(licenses.TEMPLATES)]
    rows.append(("files/LICENSE", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n" + "Everyone is permitted to copy and distribute verbatim copies\nof this license document, but changing it is not allowed.\n" + "the river ran past an old stone mill\n" * 300))
    got = {r.path: r.license for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {p: "GPL-2.0" if p == "files/LICENSE" else p.split("/")[-1] for p, _ in rows}


def test_scores_equal_plain_cosine(spark):
    notices = ["// Licensed under the Apache License, Version 2.0", "released under the mit licence, 2019", "License: see file", "GPL version 3 license, GPL"]
    frame = spark.createDataFrame([(n, n) for n in notices], "notice_id string, notice string")
    got = {r.notice_id: (r.license, round(r.score, 5)) for r in licenses.match(frame).collect()}
    assert got == {k: (n, round(s, 5)) for k, (n, s) in plain_best(notices).items()}
