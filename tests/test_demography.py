"""Population reports, histories and the rebuild from pages, on hand-worked rows and by their laws."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from yearpanel.operators import demography as D
from yearpanel.plans import demography, ingest, jobs
from yearpanel.plans.star import Star
from yearpanel.sources import payloads as P

FACT = (
    "country_code string, year int, population_total long, population_growth_pct double, fertility_rate double, "
    "pct_age_0_14 double, pct_age_15_64 double, pct_age_65_plus double, dependency_ratio double"
)
DIM = "country_code string, country_name string, region string, income_group string"


def test_derived_measures_may_miss_by_the_tolerance(spark):
    rows = [
        ("A", 2000, 100, None, None, 30.0, 60.0, 6.0, 61.0),  # implied 60: a gap of exactly 1 passes
        ("A", 2001, 110, 8.99, None, 30.0, 60.0, 6.0, 61.01),  # growth of 10 missed by 1.01
        ("A", 2003, 500, 1.0, None, 30.0, 0.0, 6.0, 9.0),  # no year before, divisor 0
        ("B", 2000, 100, None, None, 30.0, 60.0, 6.0, 90.0),
        ("B", 2000, 100, None, None, 30.0, 60.0, 6.0, 80.0),  # disagrees with the row above
    ]
    found = {(r.country_code, r.year, r.measure): (r.reported, r.implied) for r in D.derived_measure_check(spark.createDataFrame(rows, FACT)).collect()}
    assert set(found) == {("A", 2001, "dependency_ratio"), ("A", 2001, "population_growth_pct")}
    assert found["A", 2001, "dependency_ratio"] == (61.01, 60.0)
    assert found["A", 2001, "population_growth_pct"] == pytest.approx((8.99, 10.0))


def test_dividend_window_takes_the_latest_peak(spark):
    rows = [
        ("A", 2000, 100, None, 2.1, None, 60.0, None, None),
        ("A", 2001, 200, None, None, None, 60.0, None, None),
        ("A", 2001, 150, None, None, None, 50.0, None, None),
        ("A", 2002, 300, None, None, None, None, None, None),
        ("B", 2000, None, None, 1.5, None, 65.0, None, None),
        ("B", 2001, None, None, None, None, 64.0, None, None),
        ("C", 2000, 5, None, None, None, None, None, None),
    ]
    dim = spark.createDataFrame([(c, c.lower(), "R", "I") for c in "ABC"], DIM)
    found = {r.country_code: tuple(r)[3:] for r in D.dividend_window(spark.createDataFrame(rows, FACT), dim).collect()}
    assert found == {"A": (2001, 60.0, 2001, 60.0, True, 120.0, False), "B": (2001, 64.0, 2000, 65.0, False, None, True)}


def test_population_cube_adds_up(spark, sf001, odd):
    for folder in (sf001, odd):
        star = Star(spark, folder)
        cube = demography.population_cube(spark, folder).toPandas()
        people = ["entities", "people_0_14", "people_15_64", "people_65_plus"]
        whole = cube[cube.region.isna() & cube.income_group.isna()].set_index("year")[people].sort_index()
        for part in (cube.region.notna() & cube.income_group.notna(), cube.region.notna() & cube.income_group.isna(), cube.region.isna() & cube.income_group.notna()):
            assert cube[part].groupby("year")[people].sum().sub(whole).abs().max().max() < 1
        known = D.yearly(star.fact(), ["population_total"]).groupBy("year").agg(F.sum("population_total")).toPandas().set_index("year").iloc[:, 0]
        total = cube[cube.region.isna() & cube.income_group.isna()].set_index("year").population_total
        assert (known.sort_index().fillna(0) == total.sort_index().fillna(0)).all()


def test_delivered_totals_against_members(spark):
    dim = spark.createDataFrame([("A", "a", "North", "High income"), ("B", "b", "North", "Low income"), ("C", "c", "South", "Low income")], DIM)
    rows = [("A", 2000, 10), ("A", 2000, 8), ("B", 2000, 5), ("C", 2000, None)]
    fact = spark.createDataFrame(rows, "country_code string, year int, population_total long")
    raw = [
        ("A", "North", 2000.0, 1.0),  # a member's own row is no total
        ("N", " North ", 2000.0, 30.0),
        ("N", "North", 2000.0, 20.0),
        (None, "Low income", 2000.0, 6.0),
        (None, "North (excluding high income)", 2000.0, 5.0),
        (None, "South (excluding Low income)", 2000.0, 1.0),
        (None, "South", 2001.0, 4.0),
        (None, "North (excluding West)", 2000.0, 5.0),
        (None, "North", 2001.0, float("nan")),
    ]
    raw = spark.createDataFrame(raw, "country_code string, country_name string, year double, population_total double")
    found = {(r.country_code, r.group_name, r.year): tuple(r)[3:] for r in D.aggregate_totals_check(raw, fact, dim).collect()}
    assert found == {
        ("N", "North", 2000): (30.0, 15, 0, 100.0),
        (None, "Low income", 2000): (6.0, 5, 1, 20.0),
        (None, "North (excluding high income)", 2000): (5.0, 5, 0, 0.0),
        (None, "South (excluding Low income)", 2000): (1.0, None, 0, None),
        (None, "South", 2001): (4.0, None, 1, None),
    }


def test_projection_beats_the_last_value(spark, sf001):
    fact = Star(spark, sf001).fact()
    projected = demography.workforce_projection(spark, sf001)
    assert projected.where("least(children, working_age_people, elderly_people) < 0").isEmpty()
    back = projected.where("origin_year = 2013").unpivot(["country_code", "year"], list(D.AGE_GROUPS), "age_group", "projected")
    known = D.people_by_age(fact)
    last = known.where("year <= 2013").groupBy("country_code", "age_group").agg(F.max_by("value", "year").alias("last"))
    scored = back.join(known.where("value > 0"), ["country_code", "year", "age_group"]).join(last, ["country_code", "age_group"])
    miss = lambda c: F.avg(F.abs(F.col(c) - F.col("value")) / F.col("value"))
    ratio = {r.age_group: r.ratio for r in scored.groupBy("age_group").agg((miss("projected") / miss("last")).alias("ratio")).collect()}
    assert ratio["children"] <= 1.2 and ratio["working_age_people"] <= 0.8 and ratio["elderly_people"] <= 0.8, ratio
    later = fact.withColumn("population_total", F.when(F.col("year") <= 2013, F.col("population_total")).otherwise(1))
    again = D.workforce_projection(later, {2013: 2023})
    assert again.count() == projected.where("origin_year = 2013").count()
    pair = again.alias("a").join(projected.where("origin_year = 2013").alias("b"), ["country_code", "year"])
    assert pair.where("abs(a.children - b.children) > 1e-6 * b.children").isEmpty()


def test_attribute_versions(spark):
    def page(*records):  # made up for the test
        entries = [{"id": c, "name": n, "region": {"value": r}, "incomeLevel": {"value": "Low income"}, "capitalCity": " "} for c, n, r in records]
        return json.dumps([{"page": 1}, entries])

    day = lambda n: dt.datetime(2024, 1, n)
    north, south = page(("A", "Aland ", "North"), ("B", "Bland", "North")), page(("A", "Aland", "South"))
    landed = [(1, day(1), north), (2, day(2), south), (3, day(3), north), (4, day(4), page(("A", "Aland", "Aggregates"))), (5, day(5), "[")]
    pages = spark.createDataFrame(landed, "payload_id long, landed_at timestamp, body string").withColumn("endpoint", F.lit("country"))
    raw = spark.createDataFrame([("A", " Aland", "North", "Low income", None, False), ("Z", "Zland", None, None, None, False)], "country_code string, country_name string, region string, income_group string, capital_city string, is_aggregate boolean")
    rows = ingest.attribute_versions(raw, P.dated_country_records(P.parsed_pages(pages))).collect()
    found = {(r.country_code, r.version): (r.valid_from, r.valid_to, r.region, r.is_aggregate) for r in rows}
    assert found == {
        ("A", 1): (None, day(2), "North", False),
        ("A", 2): (day(2), day(4), "South", False),
        ("A", 3): (day(4), None, "Aggregates", True),
        ("B", 1): (day(1), None, "North", False),
        ("Z", 1): (None, None, None, False),
    }


def test_rebuild_holds_the_ingested_facts(spark, sf001):
    fact = jobs.rebuild_star_from_payloads(spark, sf001)
    real = {r.country_code.strip() for r in ingest.ingest_country_payloads(spark, sf001).where("not is_aggregate").collect()}
    rows = ingest.ingest_indicator_payloads(spark, sf001).where(F.col("country_code").isin(real))
    assert fact.count() == rows.count() > 0
    assert spark.table("rebuilt_fact_demographics").count() == fact.count()
