"""Reports on people, age groups and groups of entities of a panel folder.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.operators import demography as D
from yearpanel.plans.star import Star


def derived_measure_check(spark: SparkSession, source_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Entity-years whose dependency ratio or growth contradicts shares or populations."""
    return D.derived_measure_check(Star(spark, source_dir).fact(), tolerance)


def dividend_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak of each entity's working-age share, and whether it is still there."""
    star = Star(spark, source_dir)
    return D.dividend_window(star.fact(), star.dim)


def population_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """People by age group per year, region and income group, with all totals."""
    star = Star(spark, source_dir)
    return D.population_cube(star.fact(), star.dim)


def aggregate_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered population totals of whole groups against the sums of their members."""
    star = Star(spark, source_dir)
    return D.aggregate_totals_check(star.source.indicators_raw, star.fact(), star.dim)


def workforce_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age groups 25 years past 2023, and 2014 to 2023 as seen from 2013."""
    return D.workforce_projection(Star(spark, source_dir).fact(), {2013: 2023, 2023: 2048})
