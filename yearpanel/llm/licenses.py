"""Find the licence of every file from its text or from the folders above it.

Licence files are compared as a whole with full licence texts, and the lines and
paragraphs of all files with the notices that usually head a file, by the cosine
of their TF-IDF vectors. A file without a notice of its own takes the licence of
the nearest folder above it that has a licence file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved, shared_folder

#: Usual notices of common licences: identifier and text. A licence may have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

#: The most frequent English words, in that order. They only decide which texts are looked at twice.
COMMON = "the of and to a in is it that was for on with as by at this be or from not you".split()

#: Names of files that hold the licence of their folder.
LICENSE_FILES = r"(?i)(^|/)(un)?licen[cs]e[^/]*$|(^|/)copying[^/]*$"

_FOLDER = r"(^|/)[^/]*$"


def license_templates(spark: SparkSession) -> DataFrame:
    """The notices (``whole`` is false) and the full licence texts that come with the library."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"), True) for f in resources("yearpanel.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return spark.createDataFrame([(*n, False) for n in NOTICES] + sorted(texts), "license string, text string, whole boolean")


def _terms(text: Column) -> Column:
    """Lower-case words and numbers of a text; an empty one may stand at either end."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _term_counts(texts: DataFrame, *key: str) -> DataFrame:
    counts = texts.select(*key, F.explode(_terms(F.col("text"))).alias("term")).where("term != ''").groupBy(*key, "term").agg(F.count("*").alias("n"))
    return counts.select(*key, "term", (1 + F.log("n")).alias("tf"))


def _weighed(templates: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Unit vectors of the templates, the number of templates with each term, and of all."""
    known = templates.where("text is not null").distinct()
    known = known.select("license", "whole", "text", F.xxhash64("license", "whole", "text").alias("template"))
    counts, total = _term_counts(known, "template", "license", "whole"), known.count()
    spread = counts.groupBy("term").agg(F.count("*").alias("df"))
    weights = counts.join(spread, "term").withColumn("w", F.col("tf") * _rarity(F.col("df"), total))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("template")))
    return weights.select("template", "license", "whole", "term", (F.col("w") / norm).alias("part")), spread, total


def _rarity(templates_with_term: Column, total: int) -> Column:
    return F.log(1 + total / F.greatest(templates_with_term, F.lit(1)))


def _telling_terms(vectors: DataFrame, least: float) -> list[str]:
    """Terms of which any text must hold one to come as close as ``least`` to a notice.

    Terms of a notice are left out, those common in prose first, as long as their
    part of its vector is shorter than ``least``: a text that shares only these has
    a smaller cosine. Any order of terms is right; this one finds fewer texts to compare.
    """
    commoner = Window.partitionBy("template").orderBy(F.coalesce(F.nullif(F.array_position(F.lit(COMMON), F.col("term")), F.lit(0)), F.lit(99)), "part", "term").rowsBetween(Window.unboundedPreceding, 0)
    reach = vectors.where("not whole").withColumn("reach", F.sum(F.col("part") * F.col("part")).over(commoner))
    return sorted(r.term for r in reach.where(F.col("reach") >= least * least - 1e-6).select("term").distinct().collect())


def _closest(texts: DataFrame, vectors: DataFrame, spread: DataFrame, total: int, least: float) -> DataFrame:
    """``id`` of each text that is close to a template of its kind, with ``license`` and ``cosine``."""
    counts = _term_counts(texts, "id", "whole").join(F.broadcast(spread), "term", "left")
    own = counts.select("id", "whole", "term", (F.col("tf") * _rarity(F.coalesce("df", F.lit(0)), total)).alias("w"))
    norm = own.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dot = own.join(F.broadcast(vectors), ["whole", "term"]).groupBy("id", "template", "license").agg(F.sum(F.col("w") * F.col("part")).alias("dot"))
    near = dot.join(norm, "id").select("id", "license", F.round(F.col("dot") / F.col("norm"), 6).alias("cosine")).where(F.col("cosine") >= least)
    best = near.groupBy("id").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best"))
    return best.select("id", F.col("best.license").alias("license"), (-F.col("best.c")).alias("cosine"))


def _passages(text: Column) -> Column:
    """All lines and paragraphs of a text. A paragraph ends at an empty line and where comments begin or end."""
    mark = r"[ \t]*(?:#|//|/\*|\*|;|--)"
    text = F.regexp_replace(text, r"\r\n?", "\n")
    parted = F.regexp_replace(text, rf"(?m)^({mark}.*)\n(?!{mark})", "$1\n\n")
    parted = F.regexp_replace(parted, rf"(?m)^(?!{mark})(.+)\n(?={mark})", "$1\n\n")
    return F.array_union(F.split(text, "\n"), F.split(parted, r"\n[^\p{L}\p{N}\n]*\n"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, *, keep: list[str], path: str = "path", text: str = "text", least: float = 0.6) -> DataFrame:
    """Columns ``keep`` of files with ``license``, ``cosine`` and ``license_from``.

    ``templates`` has columns license, text and whole, by default those of
    :func:`license_templates`. Files named like licence files are compared as a
    whole with templates that are ``whole``; every line and paragraph of every file
    with the others. Terms count the more, the fewer templates have them, so a
    file's result doesn't depend on the other files. Its own licence is that of the
    closest template with a cosine of at least ``least`` (ties: the first by name).
    A file without one takes the licence from the nearest folder that has a licence
    file with one; ``license_from`` is that file's path, or the file's own.

    Null and empty texts have no notice but may take one from a folder. Files
    without a path have no licence. Rows that share a path count as one file. Where
    nothing is found the three columns are null. Columns of ``keep`` may have any
    names but these.
    """
    spark = files.sparkSession
    folder = shared_folder(spark)
    vectors, spread, total = _weighed(templates if templates is not None else license_templates(spark))
    vectors, spread = saved(vectors, folder), saved(spread, folder)
    telling = F.array(*map(F.lit, _telling_terms(vectors, least))).cast("array<string>")
    tells = lambda text: F.arrays_overlap(_terms(text), telling)
    rows = files.select(F.struct(F.lit(0), *keep).alias("row"), F.col(path).alias("path"), F.col(text).alias("text"))
    texts = rows.where("path is not null and text is not null").select("path", "text")
    passages = texts.where(tells(F.col("text"))).select("path", F.explode(_passages(F.col("text"))).alias("text"), F.lit(False).alias("whole"))
    wholes = texts.where(F.col("path").rlike(LICENSE_FILES)).select("path", "text", F.lit(True).alias("whole"))
    judged = passages.where(tells(F.col("text"))).union(wholes).select("path", "text", "whole", F.sha2(F.concat(F.col("whole").cast("string"), "text"), 256).alias("id"))
    judged = saved(judged, folder)
    found = judged.select("path", "id").join(_closest(judged.dropDuplicates(["id"]), vectors, spread, total, least), "id")
    found = found.groupBy("path").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best"))
    own = saved(found.select("path", F.col("best.license").alias("license"), (-F.col("best.c")).alias("cosine")), folder)

    # Folders inherit first, then their files: there are far fewer folders.
    of_folder = own.where(F.col("path").rlike(LICENSE_FILES)).groupBy(F.regexp_replace("path", _FOLDER, "").alias("above"))
    of_folder = of_folder.agg(F.min(F.struct((-F.col("cosine")).alias("c"), "path", "license")).alias("best"))
    folders = rows.where("path is not null").select(F.regexp_replace("path", _FOLDER, "").alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
    above = above.select("folder", "depth", F.array_join(F.slice(F.split("folder", "/"), F.lit(1), F.col("depth")), "/").alias("above"))
    nearest = above.join(of_folder, "above").groupBy("folder").agg(F.max_by("best", "depth").alias("best"))
    inherited = nearest.select("folder", F.col("best.license").alias("above_license"), (-F.col("best.c")).alias("above_cosine"), F.col("best.path").alias("above_path"))

    placed = rows.select("row", "path", F.regexp_replace("path", _FOLDER, "").alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
    return placed.select(
        *(F.col("row")[c].alias(c) for c in keep),
        F.coalesce("license", "above_license").alias("license"),
        F.coalesce("cosine", "above_cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above_path")).alias("license_from"),
    )
