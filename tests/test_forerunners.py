"""Forerunners against comparing every entity with the past of all others."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from yearpanel.operators.forerunners import AT_ONCE, _cut, forerunner_entities
from yearpanel.plans.star import Star
from yearpanel.schemas import AGE_SHARES


def all_distances(fact: DataFrame) -> dict[str, dict[tuple[str, int], float]]:
    """Every valid comparison of an entity with another one's past."""
    rows: dict[str, dict[tuple[int, str], list[float]]] = {}
    for r in fact.select("country_code", "year", *AGE_SHARES).collect():
        own = rows.setdefault(r.country_code, {})
        for m in AGE_SHARES:
            if r[m] is not None:
                own.setdefault((r.year, m), []).append(r[m])
    means = {code: {at: float(np.mean(v)) for at, v in own.items()} for code, own in rows.items()}
    out: dict[str, dict[tuple[str, int], float]] = {}
    for code, own in means.items():
        recent = [(at, v) for at, v in own.items() if at[0] >= 2004]
        for other, past in means.items():
            for lead in range(25, 45) if other != code else ():
                gaps = [v - past[y - lead, m] for (y, m), v in recent if (y - lead, m) in past]
                if len(gaps) >= 30:
                    out.setdefault(code, {})[other, lead] = math.sqrt(sum(g * g for g in gaps) / len(gaps))
    return out


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_forerunners_are_exact_and_near_the_best(spark: SparkSession, name: str, request: pytest.FixtureRequest) -> None:
    fact = Star(spark, request.getfixturevalue(name)).fact()
    want, got = all_distances(fact), {r.country_code: r for r in forerunner_entities(fact).collect()}
    assert got.keys() == want.keys()
    near = 0
    for code, r in got.items():
        assert r.distance == pytest.approx(want[code][r.forerunner_code, r.lead_years], abs=1e-9)
        near += r.distance <= 1.2 * min(want[code].values()) + 1e-9
    assert near >= 0.95 * len(want)


def test_a_history_repeated_thirty_years_later_is_found(spark: SparkSession) -> None:
    rows = []
    for year in range(1960, 2024):
        for code, shift in (("A", 0), ("B", 30), ("C", 500)):
            children = 45 - 0.4 * (year - shift - 1960)
            rows.append((code, year, children, 95 - children, 5.0 if (year + shift) % 7 else None))
    fact = spark.createDataFrame(rows, "country_code string, year int, pct_age_0_14 double, pct_age_15_64 double, pct_age_65_plus double")
    got = {r.country_code: (r.forerunner_code, r.lead_years, r.distance) for r in forerunner_entities(fact).collect()}
    assert got["B"] == ("A", 30, pytest.approx(0, abs=1e-9))
    assert forerunner_entities(fact.limit(0)).count() == 0
    assert forerunner_entities(fact.where("country_code = 'A'")).count() == 0
    assert forerunner_entities(fact.where("year > 1990")).count() == 0


def test_stretches_are_cut_for_some_entities_at_a_time() -> None:
    points = [{"year": y, "shares": [20.0, 70.0, 10.0]} for y in range(2000, 2010)]
    batch = pa.RecordBatch.from_pydict({"country_code": [str(i) for i in range(3 * AT_ONCE + 1)], "points": [points] * (3 * AT_ONCE + 1)})
    sizes = [b.num_rows for b in _cut(iter([batch]), 2000, 2009, 5, range(3, 6), 1)]
    assert sizes == [4 * AT_ONCE] * 3 + [4]
