"""The dashboard's table against the single findings, and peers against comparing all entities."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import dashboard, peers
from yearpanel.operators.model import region_slice
from yearpanel.operators import analytics as A
from yearpanel.plans import findings
from yearpanel.plans.star import Star

LABELS = {
    "fertility_by_decade": "decade",
    "life_expectancy_by_region": "region",
    "ageing_by_decade": "decade",
    "growth_by_income_group": "income_group",
    "fastest_fertility_transition": "country",
    "entity_decade_profile": "decade",
}


def numbers(finding: str, rows: list) -> set[tuple]:
    """A finding's rows as the dashboard lists them."""
    out = set()
    for position, row in enumerate(rows, 1):
        for metric, value in row.asDict().items():
            if metric not in ("decade", "region", "income_group", "country"):
                out.add((finding, position, str(row[LABELS[finding]]), metric, None if value is None else float(value)))
    return out


@pytest.fixture(params=["sf001", "odd"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def test_every_selection_has_the_findings_of_its_regions(spark: SparkSession, folder: str) -> None:
    star = Star(spark, folder)
    every = star.dim.where("region is not null").select(F.lit(-1).alias("slice_id"), F.lit("all").alias("slice_name"), "region").distinct()
    slices = star.source.saved_slices.select("slice_id", "slice_name", "region").union(every)
    name = findings.DEFAULT_PROFILE_ENTITY
    rows = star.fact_dim(("region", "income_group", "country_name"))
    got: dict[int, set] = {}
    for r in dashboard.dashboard_dataset(rows, star.fact(years=(1960, 2023)), star.dim, slices, name).collect():
        got.setdefault(r.slice_id, set()).add(tuple(r)[1:])
    whole = set()
    for finding in LABELS:
        whole |= numbers(finding, getattr(findings, finding)(spark, folder).collect())
    assert got[-1] == whole

    regions: dict[int, list[str]] = {}
    for r in slices.collect():
        regions.setdefault(r.slice_id, []).append(r.region)
    for slice_id in sorted(regions)[1:4]:
        fact = region_slice(star.fact(), star.dim, [r for r in regions[slice_id] if r is not None])
        joined = fact.join(star.dim, "country_code")
        parts = {
            "fertility_by_decade": A.fertility_by_decade(fact),
            "life_expectancy_by_region": A.life_expectancy_by_region(joined),
            "ageing_by_decade": A.ageing_by_decade(fact),
            "growth_by_income_group": A.growth_by_income_group(joined),
            "fastest_fertility_transition": A.fastest_transition(fact, star.dim),
            "entity_decade_profile": A.entity_decade_profile(fact, star.dim, name),
        }
        want = set().union(*(numbers(finding, df.collect()) for finding, df in parts.items()))
        assert got.get(slice_id, set()) == want


def nearest(points: dict[str, list[float]], k: int) -> dict[str, list[float]]:
    """Distances to the k nearest others, by comparing with all."""
    codes, x = list(points), np.array(list(points.values()))
    out = {}
    for i, code in enumerate(codes):
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        out[code] = np.sort(np.delete(distance, i))[:k].tolist()
    return out


def check_peers(profiles: DataFrame, found: DataFrame, k: int) -> float:
    """Check what must hold for every entity; return the share whose peers are near enough."""
    points = {r.country_code: r.profile for r in profiles.collect()}
    got: dict[str, list] = {c: [] for c in points}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.country_code].append(r)
        gap = np.array(points[r.country_code]) - np.array(points[r.peer_code])
        assert r.distance == pytest.approx(float(np.sqrt((gap**2).sum())), abs=1e-12)
    near = 0
    for code, best in nearest(points, k).items():
        own = got[code]
        assert [r["rank"] for r in own] == list(range(1, len(best) + 1))
        assert len({r.peer_code for r in own} | {code}) == len(own) + 1
        near += all(r.distance <= 1.2 * d + 1e-9 for r, d in zip(own, best, strict=True))
    return near / len(points) if points else 1.0


def test_peers_of_many_entities_with_a_large_group_of_equals(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(peers, "BLOCK", 100)
    draw = random.Random(4)
    rows = []
    for i in range(3000):
        stage, wealth = draw.random(), draw.random()  # profiles vary along few axes, with noise on each
        point = [0.0] * 10 if i % 3 == 0 else [stage * (j + 1) + wealth * (j % 3) + draw.gauss(0, 0.2) for j in range(10)]
        rows.append((f"E{i}", point))
    profiles = spark.createDataFrame(rows, "country_code string, profile array<double>")
    assert check_peers(profiles, peers.peer_entities(profiles), 5) >= 0.95


@pytest.mark.parametrize("n", [0, 1, 4])
def test_few_entities_have_few_peers(spark: SparkSession, n: int) -> None:
    profiles = spark.createDataFrame([(str(i), [float(i), 0.0]) for i in range(n)], "country_code string, profile array<double>")
    assert check_peers(profiles, peers.peer_entities(profiles), 5) == 1.0
