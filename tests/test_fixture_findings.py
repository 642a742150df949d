"""Hand-worked fixture: small made-up raw tables with every tricky case.

The entities, names and values below are invented for the test.  The
expected rows were worked out by hand from the cleaning and rounding rules.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yearpanel.operators import analytics as A
from yearpanel.operators import quality as Qc
from yearpanel.operators.model import build_dim, build_fact, fact_with_dim, region_slice, sorted_dim
from yearpanel.schemas import COUNTRIES_RAW, INDICATORS_RAW

COUNTRIES = [
    ("AAA", "Alphaland", "North, East ", "High income", "Alpha City", False),
    ("BBB", " Betaland ", "South ", "Low income", None, False),
    ("CCC", "Gamma, Rep.", "South", "Not classified", "Gam'ma", False),
    ("WWW", "Everywhere", "Aggregates", "Aggregates", None, True),
]

N = None
INDICATORS = [
    ("AAA", "Alphaland", 1960.0, 2000000.5, N, 6.125, 50.0, 40.0, 15.0, 40.0, 55.0, 5.0, 20.0, 81.818),
    ("AAA", "Alphaland", 2015.0, 4000000.0, 0.5, 2.2, 78.0, 12.0, 8.0, 20.0, 65.0, 15.0, 70.0, 53.846),
    ("AAA", "Alphaland", 2023.0, 4500000.0, -0.25, 1.625, 80.0, 10.0, 9.0, 16.0, 64.0, 20.0, 75.0, 56.25),
    ("BBB", "Betaland", 1960.0, 1000001.5, N, 7.0, 40.0, 48.0, 22.0, 45.0, 52.0, 3.0, 10.0, 92.308),
    ("BBB", "Betaland", 2023.0, 9000000.0, 2.5, 2.5, 64.5, 30.0, 7.0, 40.0, 54.0, 3.0, 40.0, 79.63),
    ("CCC", "Gamma, Rep.", 1960.0, N, N, N, N, N, N, N, N, N, N, N),
    ("CCC", "Gamma, Rep.", 2023.0, 3000000.0, 1.0, 3.0, 70.0, 20.0, 6.0, 30.0, 69.0, N, 50.0, N),
    ("WWW", "Everywhere", 2023.0, 16500000.0, 1.0, 2.0, 70.0, 20.0, 8.0, 30.0, 60.0, 10.0, 50.0, 66.667),
    (N, "High income", 2023.0, 4500000.0, 1.0, 2.0, 70.0, 20.0, 8.0, 30.0, 60.0, 10.0, 50.0, 66.667),
    (N, "Low income", 2023.0, 9000000.0, 1.0, 2.0, 70.0, 20.0, 8.0, 30.0, 60.0, 10.0, 50.0, 66.667),
]


@pytest.fixture(scope="module")
def star(spark):
    countries = spark.createDataFrame(COUNTRIES, COUNTRIES_RAW)
    raw = spark.createDataFrame(INDICATORS, INDICATORS_RAW)
    dim = build_dim(countries)
    return countries, raw, dim, build_fact(raw, dim), fact_with_dim(raw, dim, ("country_name", "region", "income_group"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimension(star):
    _, _, dim, _, _ = star
    got = rows(sorted_dim(dim))
    assert got == [
        ("AAA", "Alphaland", "North, East", "High income", "Alpha City"),
        ("BBB", "Betaland", "South", "Low income", None),
        ("CCC", "Gamma, Rep.", "South", "Not classified", "Gam'ma"),
    ]


def test_fact_rounding(star):
    _, _, _, fact, _ = star
    got = {(r.country_code, r.year): r for r in fact.collect()}
    assert len(got) == 7
    assert [got[("AAA", y)].fertility_rate for y in (1960, 2015, 2023)] == [6.12, 2.2, 1.62]
    assert got[("AAA", 1960)].population_total == 2000000
    assert got[("BBB", 1960)].population_total == 1000002
    assert got[("CCC", 1960)].population_total is None


def test_fertility_by_decade(star):
    fact = star[3]
    assert rows(A.fertility_by_decade(fact)) == [(1960, 6.56, 2), (2010, 2.2, 1), (2020, 2.37, 3)]


def test_life_expectancy_by_region(star):
    fd = star[4]
    assert rows(A.life_expectancy_by_region(fd)) == [("North, East", 80.0, 1), ("South", 67.3, 2)]


def test_ageing_by_decade(star):
    fact = star[3]
    assert rows(A.ageing_by_decade(fact)) == [
        (1960, 42.5, 4.0, 38.5),
        (2010, 20.0, 15.0, 5.0),
        (2020, 28.0, 11.5, 16.5),
    ]


def test_growth_by_income_group(star):
    fd = star[4]
    assert rows(A.growth_by_income_group(fd)) == [
        ("Low income", 2.5, 1),
        ("Not classified", 1.0, 1),
        ("High income", 0.13, 2),
    ]


def test_fastest_transition_tie_broken_by_code(star):
    _, _, dim, fact, _ = star
    assert rows(A.fastest_transition(fact, dim)) == [
        ("Alphaland", "North, East", 6.12, 1.62, 4.5),
        ("Betaland", "South", 7.0, 2.5, 4.5),
    ]


def test_entity_profiles(star):
    _, _, dim, fact, _ = star
    assert rows(A.entity_decade_profile(fact, dim, "Alphaland")) == [
        (1960, 6.12, 50.0, 55.0, 5.0, 2.0),
        (2010, 2.2, 78.0, 65.0, 15.0, 4.0),
        (2020, 1.62, 80.0, 64.0, 20.0, 5.0),
    ]
    assert rows(A.entity_decade_profile(fact, dim, "Gamma, Rep.")) == [
        (1960, None, None, None, None, None),
        (2020, 3.0, 70.0, 69.0, None, 3.0),
    ]
    assert rows(A.entity_decade_profile(fact, dim, "Nowhere")) == []


def test_most_populous(star):
    fd = star[4]
    assert rows(A.most_populous(fd)) == [
        ("Betaland", 2023, 9000000),
        ("Alphaland", 2023, 4500000),
        ("Gamma, Rep.", 2023, 3000000),
    ]


def test_quality_checks(star):
    _, raw, dim, fact, _ = star
    assert rows(Qc.age_share_check(fact)) == [(2, 1)]
    assert rows(Qc.orphan_rows(fact, dim)) == [(0,)]
    assert rows(Qc.orphan_rows(raw, dim)) == [(3,)]
    assert rows(Qc.coverage_summary(fact)) == [(3, 1960, 2023)]
    assert rows(Qc.duplicate_rows(raw, ["country_code", "country_name", "year"])) == [(0,)]
    missing = dict(rows(Qc.missing_profile(fact)))
    assert missing["population_growth_pct"] == 42.86
    assert missing["pct_age_65_plus"] == 28.57
    assert missing["dependency_ratio"] == 28.57
    assert missing["fertility_rate"] == 14.29


def test_quality_report_on_empty_fact(star):
    _, _, dim, fact, _ = star
    report = {(r.metric, r.subject): r.value for r in Qc.quality_report(fact.where(F.lit(False)), dim).collect()}
    assert report[("duplicate_country_years", None)] == 0
    assert report[("countries_covered", None)] == 0
    assert report[("first_year", None)] is None
    assert report[("missing_pct", "fertility_rate")] is None


def test_region_slice_laws(star):
    _, _, dim, fact, _ = star
    whole = fact.count()
    assert region_slice(fact, dim, ["North, East", "South"]).count() == whole
    assert region_slice(fact, dim, []).count() == 0
    north = region_slice(fact, dim, ["North, East"]).count()
    south = region_slice(fact, dim, ["South"]).count()
    assert north + south == whole


def test_duplicates_counted_with_null_keys(spark):
    raw = spark.createDataFrame(INDICATORS + INDICATORS[-2:] + INDICATORS[-1:], INDICATORS_RAW)
    assert rows(Qc.duplicate_rows(raw, ["country_code", "country_name", "year"])) == [(3,)]


def test_missing_year_fails_the_job(spark, star):
    _, _, dim, _, _ = star
    bad = spark.createDataFrame([("AAA", "Alphaland", None) + (1.0,) * 11], INDICATORS_RAW)
    with pytest.raises(Exception, match="missing year"):
        build_fact(bad, dim).collect()
