"""Find the licence of each file of a tree: its own notice, or that of the nearest directory above.

Passages that speak of a licence are compared with known notices by the cosine of
sparse TF-IDF vectors.  A file without a notice takes the licence of the licence
file in its directory, or else in the nearest directory above that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard notices and opening words of widespread licences, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "Licensed under the GNU Library General Public License, version 2."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
# An SPDX tag names the licence, or several joined by AND, OR or WITH.
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)"
RESERVED = "LicenseRef-All-Rights-Reserved"
RIGHTS_RESERVED = r"(?i)all\s+rights\s+reserved|alle\s+rechte\s+vorbehalten|tous\s+droits\s+r[ée]serv[ée]s|todos\s+los\s+derechos\s+reservados"
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|permission|redistribut|public domain|free software"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
ALIKE = 0.7


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _rarity(n: int, having: Column) -> Column:
    """The inverse document frequency of a term that ``having`` of ``n`` notices have."""
    return F.log(F.lit(n + 1.0) / (having + 1)) + 1


def notice_vectors(notices: DataFrame, n: int) -> DataFrame:
    """notice, licence, term, weight, rare: unit TF-IDF vectors of the ``n`` ``notices`` (licence, text).

    ``rare`` is the term's inverse document frequency among the notices.
    """
    terms = notices.select(F.xxhash64("text").alias("notice"), "licence", F.explode(_terms(F.col("text"))).alias("term"))
    counts = terms.groupBy("notice", "licence", "term").count()
    frequency = counts.groupBy("term").agg(_rarity(n, F.count("notice")).alias("rare"))
    weights = counts.join(frequency, "term").withColumn("weight", F.col("count") * F.col("rare"))
    length = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weights.join(length, "notice").select("notice", "licence", "term", (F.col("weight") / F.col("length")).alias("weight"), "rare")


def stated_licences(files: DataFrame, notices: DataFrame, alike: float = ALIKE) -> DataFrame:
    """path, copy, licence, score: the licence that each file's own text states.

    Lines and paragraphs that speak of a licence are compared with all notices, and
    the best match counts if its cosine is at least ``alike``.  Ties go to the
    licence that comes first by name.  An SPDX tag goes before any such match.  A text
    that grants no licence but reserves all rights has the licence ``RESERVED``.
    ``copy`` is a hash of the text.
    """
    n = notices.count()
    vectors = notice_vectors(notices, n)
    text = F.col("text")
    units = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n")))
    spoken = files.where(text.rlike(SPEAKS_OF_LICENCE)).select(
        "path", F.xxhash64("text").alias("copy"), F.explode(F.filter(units, lambda u: u.rlike(SPEAKS_OF_LICENCE))).alias("unit")
    )
    unit = ["path", "copy", "unit"]
    spoken = spoken.select("path", "copy", F.xxhash64("unit").alias("unit"), F.explode(_terms(F.col("unit"))).alias("term"))
    counts = spoken.groupBy(*unit, "term").count()
    entry = F.struct("notice", "licence", "weight")
    known = vectors.groupBy("term").agg(F.first("rare").alias("rare"), F.collect_list(entry).alias("notices"))
    # A term of no notice is as rare as can be.
    weighted = counts.join(known, "term", "left").withColumn("weight", F.col("count") * F.coalesce("rare", _rarity(n, F.lit(0))))
    length = F.sqrt(F.sum(F.col("weight") ** 2))
    by_unit = weighted.groupBy(*unit).agg(length.alias("length"))
    products = weighted.select(*unit, "weight", F.explode("notices").alias("n"))
    products = products.groupBy(*unit, "n.notice", "n.licence").agg(F.sum(F.col("weight") * F.col("n.weight")).alias("product"))
    by_unit = by_unit.withColumnsRenamed({"path": "p", "copy": "c", "unit": "u"})
    scores = products.join(by_unit, F.expr("path <=> p AND copy = c AND unit = u"))
    score = F.round(F.col("product") / F.col("length"), 6)
    alike_ones = scores.select("path", "copy", F.lit(1).alias("rank"), "licence", score.alias("score")).where(F.col("score") >= alike)
    tag = F.regexp_extract(text, SPDX_TAG, 1)
    said = F.when(tag != "", F.struct(F.lit(0).alias("rank"), tag.alias("licence")))
    said = said.when(text.rlike(RIGHTS_RESERVED), F.struct(F.lit(2).alias("rank"), F.lit(RESERVED).alias("licence")))
    exact = files.select("path", F.xxhash64("text").alias("copy"), said.alias("said")).where("said IS NOT NULL")
    both = alike_ones.union(exact.select("path", "copy", "said.*", F.lit(1.0).alias("score")))
    best = both.groupBy("path", "copy").agg(F.min(F.struct("rank", (-F.col("score")).alias("minus"), "licence")).alias("best"))
    return best.select("path", "copy", "best.licence", (-F.col("best.minus")).alias("score"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def nearest_licences(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """directory, licence, licensed_by: for each directory, the licence of the nearest licensed one.

    ``licensed`` has directory and licence.  A directory is its own nearest one, and
    the root, '', is above all.
    """
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    pairs = directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
    found = pairs.join(licensed.withColumnRenamed("directory", "above"), "above")
    return found.groupBy("directory").agg(
        F.max_by("licence", F.length("above")).alias("licence"), F.max_by("above", F.length("above")).alias("licensed_by")
    )


def file_licences(files: DataFrame, keep: list[str], notices: DataFrame | None = None) -> DataFrame:
    """row struct, path, licence, score, licensed_by: the licence of every file.

    ``files`` needs path and text.  ``row`` has the columns ``keep``.  ``score`` is the
    likeness of the file's own notice, and null where the licence comes from the
    directory ``licensed_by``.  A file under no licence has null in all three; so
    has one with a null path, unless its text states a licence.  If a directory has
    several licence files, the best match counts.
    """
    notices = files.sparkSession.createDataFrame(NOTICES, "licence string, text string") if notices is None else notices
    own = stated_licences(files, notices)
    in_files = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("directory"))
    licensed = in_files.agg(F.max_by("licence", F.struct("score", "licence")).alias("licence"))
    rows = files.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        "path",
        F.xxhash64("text").alias("copy"),
        _directory(F.col("path")).alias("directory"),
    )
    above = nearest_licences(rows.where("directory IS NOT NULL").select("directory").distinct(), licensed)
    above = above.withColumnRenamed("licence", "from_above")
    own = own.withColumnsRenamed({"path": "p", "copy": "c"})
    both = rows.join(own, F.expr("path <=> p AND copy = c"), "left").join(above, "directory", "left")
    return both.select(
        "row",
        "path",
        F.coalesce("licence", "from_above").alias("licence"),
        "score",
        F.when(F.col("licence").isNull(), F.col("licensed_by")).alias("licensed_by"),
    )
