"""Whole licence files, wrapped headers, and the cosines behind them."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import SparkSession

from yearpanel.llm import licenses

MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int main() { return lookup(table, 42) + offset; }
"""

APACHE = """#!/bin/sh
echo start
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
run --all && stop --now
"""


def full(name: str) -> str:
    return resources("yearpanel.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def terms(text: str) -> dict[str, float]:
    return {t: 1 + math.log(n) for t, n in Counter(re.findall(r"[^\W_]+", text.lower())).items()}


def test_whole_files_and_wrapped_headers(spark: SparkSession) -> None:
    mit = full("MIT").replace("<year> <copyright holders>", "2019 Jo Doe and others").removeprefix("MIT License\n\n")
    rows = [
        ("mit/LICENSE", mit),
        ("mit/src/deep/a.c", "int a;"),
        ("bsd/LICENSE.txt", full("BSD-3-Clause").replace("\n", "\r\n")),
        ("bsd/two/COPYING", full("BSD-2-Clause")),
        ("bsd/two/b.c", None),
        ("bsd/one.c", ""),
        ("bsd/mpl.c", MPL),
        ("bsd/run.sh", APACHE),
        ("gpl/COPYING", full("GPL-3.0")),
        ("gpl/old/COPYING", full("GPL-2.0")),
        ("long/LICENSE", "word " * 300_000 + "\nReleased under the MIT License."),
        ("twice.txt", "Released under the MIT License."),
        ("twice.txt", "Released under the MIT License."),
    ]
    # Columns called like those used within must not matter.
    files = spark.createDataFrame([(p, t, i, "x", "y") for i, (p, t) in enumerate(rows)], "path string, text string, id int, term string, whole string")
    found = licenses.scan_licenses(files, keep=["path", "id", "term", "whole"]).collect()
    assert len(found) == len(rows) and {(r.term, r.whole) for r in found} == {("x", "y")}
    assert {r.path: (r.license, r.license_from) for r in found} == {
        "mit/LICENSE": ("MIT", "mit/LICENSE"),
        "mit/src/deep/a.c": ("MIT", "mit/LICENSE"),
        "bsd/LICENSE.txt": ("BSD-3-Clause", "bsd/LICENSE.txt"),
        "bsd/two/COPYING": ("BSD-2-Clause", "bsd/two/COPYING"),
        "bsd/two/b.c": ("BSD-2-Clause", "bsd/two/COPYING"),
        "bsd/one.c": ("BSD-3-Clause", "bsd/LICENSE.txt"),
        "bsd/mpl.c": ("MPL-2.0", "bsd/mpl.c"),
        "bsd/run.sh": ("Apache-2.0", "bsd/run.sh"),
        "gpl/COPYING": ("GPL-3.0", "gpl/COPYING"),
        "gpl/old/COPYING": ("GPL-2.0", "gpl/old/COPYING"),
        "long/LICENSE": ("MIT", "long/LICENSE"),
        "twice.txt": ("MIT", "twice.txt"),
    }
    assert licenses.scan_licenses(files.limit(0), keep=["path"]).count() == 0


def test_cosines_equal_all_comparisons(spark: SparkSession) -> None:
    """The terms that a match must hold leave out no line that is close enough."""
    templates = [("A", "the code is free to use by anyone"), ("B", "the code is not free to use"), ("B", "ask before use of the code"), ("C", "free as the wind")]
    pool = "the code is free to use by anyone not ask before of as wind other words".split()
    lines = [" ".join(pool[(i * k + k) % len(pool)] for k in range(1 + i % 7)) for i in range(200)]
    spread = Counter(t for _, text in templates for t in terms(text))
    weigh = lambda text: {t: tf * math.log(1 + len(templates) / max(1, spread[t])) for t, tf in terms(text).items()}
    norm = lambda v: math.sqrt(sum(w * w for w in v.values()))

    def closest(line: str) -> tuple[str, float] | tuple[None, None]:
        own = weigh(line)
        cosines = [(-round(sum(w * known.get(t, 0) for t, w in own.items()) / norm(own) / norm(known), 6), name) for name, known in ((n, weigh(x)) for n, x in templates)]
        best, name = min(cosines)
        return (name, -best) if -best >= 0.6 else (None, None)

    files = spark.createDataFrame([(f"{i}.txt", line) for i, line in enumerate(lines)], "path string, text string")
    known = spark.createDataFrame([(*t, False) for t in templates], "license string, text string, whole boolean")
    found = {r.path: (r.license, r.cosine) for r in licenses.scan_licenses(files, known, keep=["path"]).collect()}
    expected = {f"{i}.txt": closest(line) for i, line in enumerate(lines)}
    assert {p: r[0] for p, r in found.items()} == {p: r[0] for p, r in expected.items()}
    assert all(r[1] is None or abs(r[1] - expected[p][1]) < 1e-5 for p, r in found.items())
    assert 20 < sum(r[0] is not None for r in expected.values()) < 180
