"""Find each file's licence: from a notice in it, or from the nearest licence file above it.

Notices and licence files are compared with templates by the cosine of sparse TF-IDF
vectors.  Everything is a DataFrame operation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.common import saved

MIN_COSINE = 0.5
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
RESERVED = "Proprietary"
# Each template holds one of these; a line break may part their words.
NAMES_LICENCE = r"(?i)licen[cs]e|copyleft|free\W+software|unencumbered\W+software|redistribut|\bCC[ -]BY|\ball\W+rights\W+reserved"
# The longest templates fill about so many lines.
NOTICE_LINES = 8
GNU_HEADER = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
GNU_TITLE = "GNU {} Version {}, {} Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"
GNU = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]

# Licence id and the words of a notice or licence file that grants it.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", 'MIT License Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    *[(name, GNU_HEADER.format(title, version)) for name, title, version, _ in GNU],
    *[(name, GNU_TITLE.format(title, version, date)) for name, title, version, date in GNU],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (RESERVED, "All rights reserved"),
]
VOCABULARY = sorted({t for _, text in TEMPLATES for t in re.split("[^a-z0-9]+", text.lower()) if t})


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def folder_of(path: Column) -> Column:
    """The part before the last slash; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def likest() -> Column:
    """The group's licence with the highest score, or null if none has one.

    Free licences reserve rights too, so reserved rights count only without another licence.
    Ties go to the licence that comes first in the alphabet.
    """
    order = F.struct((F.col("license") == RESERVED).alias("reserved"), (-F.col("score")).alias("less"), "license")
    return F.min(F.when(F.col("license").isNotNull(), order)).alias("best")


def notices(files: DataFrame) -> DataFrame:
    """``path, notice``: passages of a text that name a licence, and licence files as a whole.

    A passage is one line, or up to eight that follow each other and consist mostly of
    words of the templates, as a notice that wraps does.  Lines without words are passed
    over.  Of licence files only the passages that start in the first eight lines count,
    since later ones may speak of other works.
    """
    whole = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    found = files.where(whole | F.col("text").rlike(NAMES_LICENCE)).select("path", "text", whole.alias("whole"))
    lines = found.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike("[A-Za-z0-9]")))
    known = lambda x: F.size(F.filter(terms(x), lambda t: t.isin(VOCABULARY))) * 2 >= F.size(terms(x))
    marked = lines.select("path", "whole", "lines", F.transform("lines", known).alias("known"))
    # Each line with those after it, and whether they may belong to one notice.
    ahead = lambda name, i: [F.get(F.col(name), i + F.lit(n)) for n in range(NOTICE_LINES)]
    each = F.transform("lines", lambda _, i: F.struct(i.alias("at"), F.array(*ahead("lines", i)).alias("next"), F.array(*[F.coalesce(k, F.lit(False)) for k in ahead("known", i)], F.lit(False)).alias("fits")))
    starts = marked.select("path", "whole", F.explode(each).alias("line")).select("path", "whole", "line.*").where(~F.col("whole") | (F.col("at") < NOTICE_LINES))
    lengths = F.sequence(F.lit(1), F.greatest(F.array_position("fits", False) - 1, F.lit(1)).cast("int"))
    passages = starts.select("path", F.explode(F.transform(lengths, lambda n: F.array_join(F.slice("next", F.lit(1), n), "\n"))).alias("notice"))
    return passages.where(F.col("notice").rlike(NAMES_LICENCE)).union(found.where("whole and text is not null").select("path", "text")).distinct()


def match(texts: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The likest template of each distinct ``notice``: ``notice_id, license, score``.

    Inverse document frequencies come from all distinct notices and the templates.
    """
    spark = texts.sparkSession
    templates = spark.createDataFrame([(-i, name, text) for i, (name, text) in enumerate(TEMPLATES)], "template int, license string, notice string")
    tokens = saved(texts.select("notice_id", F.explode(terms(F.col("notice"))).alias("term")).groupBy("notice_id", "term").agg(F.count("*").alias("tf")), "terms")
    wanted = templates.select("template", "license", F.explode(terms(F.col("notice"))).alias("term")).groupBy("template", "license", "term").agg(F.count("*").alias("tf"))
    every = tokens.select("term").union(wanted.select("term"))
    total = texts.count() + len(TEMPLATES)
    idf = (F.log((1 + F.lit(total)) / (1 + F.count("*"))) + 1).alias("idf")
    weights = saved(every.groupBy("term").agg(idf), "weights")
    ours = saved(tokens.join(weights, "term").select("notice_id", "term", (F.col("tf") * F.col("idf")).alias("w")), "vectors")
    norms = ours.groupBy("notice_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    theirs = wanted.join(weights, "term").withColumn("v", F.col("tf") * F.col("idf"))
    theirs = theirs.withColumn("size", F.sqrt(F.sum(F.col("v") * F.col("v")).over(Window.partitionBy("template"))))
    # A few hundred rows, whatever the input.
    dots = ours.join(F.broadcast(theirs), "term").groupBy("notice_id", "template", "license").agg(F.sum(F.col("w") * F.col("v") / F.col("size")).alias("dot"))
    scored = dots.join(norms, "notice_id").withColumn("score", F.round(F.col("dot") / F.col("norm"), 6)).where(F.col("score") >= min_cosine)
    return scored.groupBy("notice_id").agg(likest()).select("notice_id", "best.license", (-F.col("best.less")).alias("score"))


def scan(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per distinct ``path``: ``path, license, origin, score``.

    ``origin`` is ``notice`` for a licence stated in the file, ``folder`` for one taken
    from the nearest folder above that holds a licence file, and null without either.
    A file's likest notice counts.  A licence file that is like no template still ends the
    search: files below it have the origin ``folder`` and no licence.  Null texts and null paths have no licence, and rows
    with equal paths count as one file.  Other columns are ignored.
    """
    files = files.select("path", "text")
    key = F.sha2("notice", 256).alias("notice_id")
    # Notices that many files repeat are compared once.
    held = saved(notices(files).select("path", key, "notice"), "notices")
    licences = saved(match(saved(held.groupBy("notice_id").agg(F.first("notice").alias("notice")), "texts"), min_cosine), "licences")
    own = saved(held.select("path", "notice_id").join(licences, "notice_id").groupBy("path").agg(likest()).select("path", "best.license", (-F.col("best.less")).alias("score")), "own")
    paths = files.select("path").distinct()
    granted = paths.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).join(own, "path", "left")
    granted = saved(granted.groupBy(folder_of(F.col("path")).alias("above")).agg(likest()), "granted")
    # Each folder, not each file, looks for its nearest ancestor with a licence file.
    folders = paths.where("path is not null").select(folder_of(F.col("path")).alias("folder")).distinct()
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))
    reached = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
    nearest = saved(reached.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "best")).alias("near")), "nearest")
    out = paths.withColumn("folder", folder_of(F.col("path"))).join(own, "path", "left").join(nearest, "folder", "left")
    origin = F.when(F.col("license").isNotNull(), "notice").when(F.col("near").isNotNull(), "folder")
    return out.select(
        "path",
        F.coalesce("license", "near.best.license").alias("license"),
        origin.alias("origin"),
        F.coalesce("score", -F.col("near.best.less")).alias("score"),
    )
