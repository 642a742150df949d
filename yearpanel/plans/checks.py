"""Quality checks and per-entity series reports of a panel folder.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.operators import dependencies, matching
from yearpanel.operators import quality as Qc
from yearpanel.operators import series as S
from yearpanel.plans.star import Star
from yearpanel.session import new_work_dir


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw indicator rows whose code matches no dimension entity."""
    star = Star(spark, source_dir)
    return Qc.orphan_rows(star.source.indicators_raw, star.dim)


def orphan_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The entity that each unknown code most likely stands for."""
    star = Star(spark, source_dir)
    return matching.orphan_matches(star.source.indicators_raw, star.source.countries_raw, star.dim)


def dependency_rules(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Which raw columns determine which others, and how many rows break each rule.

    The rows that disagree are written to ``<work_dir>/disagreeing``, by default in a
    new folder below the checkpoint folder.
    """
    source = Star(spark, source_dir).source
    table = dependencies.raw_with_attributes(source.indicators_raw, source.countries_raw)
    keys = ["country_code", "country_name", "year", "region", "income_group", "capital_city", "is_aggregate"]
    rules = dependencies.find_rules(table, keys)
    if rules:
        work = work_dir or new_work_dir(spark, "dependency_rules")
        dependencies.disagreeing_rows(table, list(rules)).write.parquet(f"{work}/disagreeing")
    rows = [(",".join(d), r, n) for (d, r), n in rules.items()]
    return spark.createDataFrame(rows, "determinants string, dependent string, violations bigint")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus raw indicator rows per (code, name, year)."""
    star = Star(spark, source_dir)
    return Qc.duplicate_rows(star.source.indicators_raw, ["country_code", "country_name", "year"])


def age_share_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose age shares miss 100 by more than one point."""
    return Qc.age_share_check(Star(spark, source_dir).fact())


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of fact rows missing each measure, worst first."""
    return Qc.missing_profile(Star(spark, source_dir).fact())


def coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities covered and first and last year of the fact."""
    return Qc.coverage_summary(Star(spark, source_dir).fact())


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full quality report of the star schema."""
    star = Star(spark, source_dir)
    return Qc.quality_report(star.fact(), star.dim)


RAW_TABLES = ("countries_raw", "indicators_raw", "observation_feed", "landed_payloads")


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw input table."""
    star = Star(spark, source_dir)
    return Qc.row_counts({t: star.source.table(t) for t in RAW_TABLES})


def count_real_vs_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real entities and aggregates in the raw entity table."""
    return Qc.count_real_vs_aggregate(Star(spark, source_dir).source.countries_raw)


def year_gap_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years missing inside each entity's span of fact years."""
    return Qc.year_gaps(Star(spark, source_dir).fact())


def entity_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and filled share of measure cells per dimension entity."""
    star = Star(spark, source_dir)
    return Qc.entity_completeness(star.fact(), star.dim)


def most_recent_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent year with a value, per entity and measure."""
    return S.most_recent_values(Star(spark, source_dir).fact())


def year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each measure from the previous year, per entity."""
    return S.year_over_year_change(Star(spark, source_dir).fact())


def replacement_fertility_crossing(
    spark: SparkSession, source_dir: str, threshold: float = 2.1
) -> DataFrame:
    """First year each entity's fertility was at or below replacement."""
    star = Star(spark, source_dir)
    return S.replacement_crossing(star.fact(), star.dim, threshold)


def population_doubling_time(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Years to double at each entity's growth rate of ``year``."""
    return S.doubling_time(Star(spark, source_dir).fact(years=(year,)), year)


def fertility_trend_slopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fertility trend per entity, per decade."""
    return S.trend_slopes(Star(spark, source_dir).fact(), "fertility_rate", 10)


def life_expectancy_forecast(spark: SparkSession, source_dir: str, horizon: int = 5) -> DataFrame:
    """Five-year damped-trend life-expectancy forecast per entity."""
    return S.damped_trend_forecast(Star(spark, source_dir).fact(), "life_expectancy", horizon)


def life_expectancy_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the life-expectancy forecast on each entity's last five years."""
    return S.forecast_accuracy(Star(spark, source_dir).fact(), "life_expectancy")
