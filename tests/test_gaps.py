"""Estimates for missing values: which rows there are, the straight lines, and how near the estimates come."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators.gaps import missing_value_estimates
from yearpanel.plans.star import Star
from yearpanel.schemas import MEASURES

Key = tuple[str, str, int]


def expected(fact: DataFrame) -> dict[Key, tuple[str, float | None, float]]:
    """Kind, actual and interpolated value by entity, measure and year, one series after the other."""
    series: dict[str, dict[int, list]] = {}
    for r in fact.collect():
        series.setdefault(r.country_code, {}).setdefault(r.year, []).append(r)
    out = {}
    for code, years in series.items():
        for m in MEASURES:
            found = {y: [r[m] for r in rows if r[m] is not None] for y, rows in years.items()}
            value = {y: float(np.mean(v)) for y, v in found.items() if v}
            outside = {y: v for y, v in value.items() if not 1990 <= y <= 1999}
            for y in years:
                known = value if y not in value else outside
                if known and (y not in value or 1990 <= y <= 1999):
                    line = np.interp(y, sorted(known), [known[k] for k in sorted(known)])
                    out[code, m, y] = ("test" if y in value else "gap", value.get(y), float(line))
    return out


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_rows_lines_and_quality(spark: SparkSession, name: str, request: pytest.FixtureRequest) -> None:
    fact = Star(spark, request.getfixturevalue(name)).fact()
    rows = missing_value_estimates(fact).collect()
    want = expected(fact)
    assert len(rows) == len(want)
    for r in rows:
        kind, actual, line = want[r.country_code, r.measure, r.year]
        assert r.kind == kind and r.actual == pytest.approx(actual) and r.interpolated == pytest.approx(line)
        assert r.estimate is not None and np.isfinite(r.estimate)
    for measure, share in (("fertility_rate", 0.5), ("life_expectancy", 0.9)):
        tests = [r for r in rows if r.measure == measure and r.kind == "test"]
        assert len(tests) >= 100
        assert sum(abs(r.estimate - r.actual) for r in tests) <= share * sum(abs(r.interpolated - r.actual) for r in tests)


def test_hidden_values_leave_the_estimates_alone(spark: SparkSession, sf001: str) -> None:
    fact = Star(spark, sf001).fact()
    code = fact.agg(F.min("country_code")).first()[0]
    for measure in ("fertility_rate", "population_total"):
        hidden = (F.col("country_code") == code) & F.col("year").between(1990, 1999)
        other = fact.withColumn(measure, F.when(hidden, F.col(measure) * 3).otherwise(F.col(measure)).cast(fact.schema[measure].dataType))
        tests = F.expr(f"country_code = '{code}' and measure = '{measure}' and kind = 'test'")
        before, after = ({r.year: r.estimate for r in missing_value_estimates(f).where(tests).collect()} for f in (fact, other))
        assert before and before == pytest.approx(after, rel=1e-9)


def test_few_values(spark: SparkSession) -> None:
    empty = {m: None for m in MEASURES}
    rows = [{"country_code": "A", "year": y, **empty, "fertility_rate": v} for y, v in ((1970, 4.0), (1971, None), (1995, 2.0), (1995, 3.0))]
    fact = spark.createDataFrame(rows, "country_code string, year int, population_total long, " + ", ".join(f"{m} double" for m in MEASURES[1:]))
    got = {(r.year, r.kind): (r.actual, r.interpolated, r.estimate) for r in missing_value_estimates(fact).collect()}
    assert got == {(1971, "gap"): (None, pytest.approx(4 - 1.5 / 25), pytest.approx(4 - 1.5 / 25)), (1995, "test"): (2.5, 4.0, 4.0)}
    assert missing_value_estimates(fact.limit(0)).count() == 0
