"""Trend phases against trying all cuts, and matches of unknown codes against comparing all names.

All names and codes in this file are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import SparkSession

from yearpanel.operators.matching import near_names, orphan_matches
from yearpanel.operators.phases import TIE, cut_in_phases
from yearpanel.plans import checks
from yearpanel.plans.star import Star


def line_error(x: np.ndarray, y: np.ndarray) -> float:
    return float(((y - np.polyval(np.polyfit(x - x[0], y, 1), x - x[0])) ** 2).sum())


def best_cut(x: np.ndarray, y: np.ndarray, shortest: int = 5) -> list[int]:
    """The earliest of the best cuts into three, by trying all."""
    n = x.size
    total = {
        (i, j): line_error(x[:i], y[:i]) + line_error(x[i:j], y[i:j]) + line_error(x[j:], y[j:])
        for i in range(shortest, n - 2 * shortest + 1)
        for j in range(i + shortest, n - shortest + 1)
    }
    least = min(total.values())
    return [0, *min(c for c, t in total.items() if t <= least + TIE), n]


def test_cuts_equal_trying_all() -> None:
    draw = np.random.default_rng(5)
    for n in (15, 16, 22, 30):
        x = 1960.0 + np.sort(draw.choice(64, n, replace=False))
        for y in (draw.normal(3, 1, n).round(2), np.full(n, 2.5), 7 - 0.05 * (x - 1960), np.where(x > 1980, 2.0, 6.0)):
            assert cut_in_phases(x, y, 3, 5) == best_cut(x, y)
    assert cut_in_phases(np.arange(14.0), np.zeros(14), 3, 5) is None


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_comparing_all(spark: SparkSession) -> None:
    draw = random.Random(8)
    names = {"", "a", "é", "ab", "aaaa", "aaaaaaaa", "aaaaaaa", "abababab", "babababa", "\U0001f600x"}
    while len(names) < 260:
        word = draw.choice(sorted(names)) if draw.random() < 0.6 else "".join(draw.choices("abcé ", k=draw.randint(1, 16)))
        at = draw.randrange(len(word) + 1)
        names.add(word[:at] + draw.choice("abc") + word[at + draw.randrange(2) :])
    left, right = sorted(names)[::2] + ["", "aaaa"], sorted(names)[1::2] + ["", "aaaa"]
    table = lambda x: spark.createDataFrame([(n,) for n in sorted(set(x))], "name string")
    got = {tuple(r) for r in near_names(table(left), table(right)).collect()}
    assert got == {(a, b, edits(a, b)) for a in set(left) for b in set(right) if 4 * edits(a, b) <= max(len(a), len(b))}
    assert len(got) > 40


def expected_matches(raw: list, countries: list, dim: list) -> set[tuple]:
    codes = {d.country_code: d.country_name for d in dim}
    groups = {c.country_code.strip() for c in countries if c.is_aggregate}
    lost: dict[tuple, int] = {}
    for r in raw:
        if r.country_code and r.country_code.strip() and r.country_code not in codes and r.country_code.strip() not in groups:
            lost[r.country_code, r.country_name] = lost.get((r.country_code, r.country_name), 0) + 1
    out = set()
    for (code, name), n in lost.items():
        if code.strip() in codes:
            out.add((code, name, n, code.strip(), codes[code.strip()], "code", None, None))
            continue
        small = name.strip().lower()
        near = [(d, c) for c, other in codes.items() if other is not None and 4 * (d := edits(small, other.lower())) <= max(len(small), len(other))]
        if near:
            best = min(near)
            out.add((code, name, n, best[1], codes[best[1]], "name", best[0], sum(d == best[0] for d, _ in near)))
        else:
            out.add((code, name, n, None, None, None, None, None))
    return out


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_matches_of_unknown_codes(spark: SparkSession, request: pytest.FixtureRequest, name: str) -> None:
    folder = request.getfixturevalue(name)
    star = Star(spark, folder)
    raw = star.source.indicators_raw.select("country_code", "country_name").collect()
    got = [tuple(r) for r in checks.orphan_matches(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_matches(raw, star.source.countries_raw.collect(), star.dim.collect())


def test_matches_of_made_up_codes(spark: SparkSession) -> None:
    countries = [("A1", "Northland", False), ("A2", "northlane", False), ("A3", "Northland", False), ("G1 ", "World", True), ("A4", None, False)]
    raw = [("A1 ", "x"), ("G1", "World"), (" ", "y"), (None, "z"), ("B1", " NORTHLAND"), ("B1", " NORTHLAND"), ("B2", "Northlant"), ("B3", "far away"), ("A1", "fine")]
    table = spark.createDataFrame(countries, "country_code string, country_name string, is_aggregate boolean")
    dim = table.where("not is_aggregate").select("country_code", "country_name")
    got = orphan_matches(spark.createDataFrame(raw, "country_code string, country_name string"), table, dim)
    assert {tuple(r) for r in got.collect()} == {
        ("A1 ", "x", 1, "A1", "Northland", "code", None, None),
        ("B1", " NORTHLAND", 2, "A1", "Northland", "name", 0, 2),
        ("B2", "Northlant", 1, "A1", "Northland", "name", 1, 3),
        ("B3", "far away", 1, None, None, None, None, None),
    }
