"""Physical plan shape, rounding traps, approximate bounds and model quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from yearpanel.functions.expressions import clean_rate, percent_half_even, strip_text
from yearpanel.operators import analytics as A
from yearpanel.plans import checks, findings
from yearpanel.plans.star import Star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        findings.fertility_by_decade,
        findings.life_expectancy_by_region,
        findings.fastest_fertility_transition,
        findings.saved_slice_leaderboards,
        findings.top_populous_per_region,
        checks.quality_report,
    ],
)
def test_no_python_udf_and_no_cartesian(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan_text(findings.life_expectancy_by_region(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2023.0), LessThan(year,2024.0)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(findings.fertility_by_decade(spark, sf001))
    scans = [line for line in text.splitlines() if "indicators_raw" in line and "ReadSchema" in line]
    assert scans and all("life_expectancy" not in s for s in scans)


def test_yearly_changes_read_the_facts_once(spark, sf001):
    text = plan_text(checks.year_over_year_change(spark, sf001))
    assert sum("FileScan" in line and "life_expectancy" in line for line in text.splitlines()) == 1


def test_cleaning_rounding_traps(spark):
    xs = [0.125, 0.545, 1.005, 1.015, -0.001, 2.125, float("nan")]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(clean_rate("x")).collect()]
    assert got[:6] == [0.12, 0.55, 1.0, 1.01, 0.0, 2.12]
    assert math.copysign(1.0, got[4]) == 1.0
    assert got[6] is None


def test_percent_half_even_ties(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (125, 100000), (135, 100000)], "p long, w long")
    got = [r[0] for r in df.select(percent_half_even(F.col("p"), F.col("w"))).collect()]
    assert got == [12.5, 33.33, None, 0.12, 0.14]


def test_strip_unicode_spaces(spark):
    df = spark.createDataFrame([("  a b\t　",), (None,), ("\x1fc",)], "t string")
    assert [r[0] for r in df.select(strip_text("t")).collect()] == ["a b", None, "c"]


def test_endpoint_pairs_multiply_repeats(spark):
    rows = [("A", 1960, 5.0), ("A", 1960, 5.0), ("A", 2023, 2.0), ("A", 2023, 2.0), ("A", 2023, 2.0), ("B", 1960, 4.0)]
    fact = spark.createDataFrame(rows, "country_code string, year int, fertility_rate double")
    dim = spark.createDataFrame([("A", "Aland", "R"), ("B", "Bland", "R")], "country_code string, country_name string, region string")
    got = A.endpoint_leaderboard(fact, dim, "fertility_rate", 1960, 2023, k=10).collect()
    assert len(got) == 6 and all(r.drop == 3.0 for r in got)
    assert len(A.endpoint_leaderboard(fact, dim, "fertility_rate", 1960, 2023, k=4).collect()) == 4


def test_sliced_leaderboard_with_all_regions_is_the_whole(spark, sf001):
    whole = [tuple(r) for r in findings.fastest_fertility_transition(spark, sf001).collect()]
    regions = [r[0] for r in Star(spark, sf001).dim.select("region").distinct().collect()]
    sliced = [tuple(r) for r in findings.sliced_transition_leaderboard(spark, sf001, regions).collect()]
    assert sliced == whole


def test_group_decade_means_sum_to_decade_trend(spark, sf001):
    groups = findings.group_decade_means(spark, sf001).where("grouping = 'region'")
    per = groups.groupBy("decade", "measure").agg(F.sum("rows_used").alias("n"))
    trend = findings.decade_trend_all_measures(spark, sf001).select("decade", "measure", F.col("rows_used").alias("n"))
    assert per.exceptAll(trend).count() == 0 and trend.exceptAll(per).count() == 0


def test_profiles_agree_with_single_entity(spark, sf001):
    star = Star(spark, sf001)
    code = star.dim.where(F.col("country_name") == "Meridia, Grand Rep. of").select("country_code").first()[0]
    many = findings.entity_decade_profiles(spark, sf001).where(F.col("country_code") == code).drop("country_code")
    one = findings.entity_decade_profile(spark, sf001)
    assert sorted(tuple(r) for r in many.collect()) == sorted(tuple(r) for r in one.collect())


def test_slopes_brute_force(spark, sf001):
    import numpy as np

    fact = Star(spark, sf001).fact()
    got = {r[0]: (r[1], r[2]) for r in checks.fertility_trend_slopes(spark, sf001).collect()}
    pdf = fact.select("country_code", "year", "fertility_rate").where("fertility_rate is not null").toPandas()
    for code, g in pdf.groupby("country_code"):
        if g["year"].nunique() < 2:
            assert code not in got
            continue
        slope = np.polyfit(g["year"], g["fertility_rate"], 1)[0] * 10
        assert got[code][0] == len(g) and abs(got[code][1] - slope) < 1e-9


def test_forecast_shape(spark, sf001):
    rows = checks.life_expectancy_forecast(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.country_code, []).append(r.year - r.last_year)
    assert per and all(sorted(v) == [1, 2, 3, 4, 5] for v in per.values())
    known = Star(spark, sf001).fact().where("life_expectancy is not null").select("country_code").distinct()
    assert {r.country_code for r in known.collect()} == set(per)
    assert all(r.forecast is not None for r in rows)
