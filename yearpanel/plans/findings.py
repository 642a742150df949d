"""The panel findings, each a function of ``(spark, source_dir)``.

``source_dir`` is a folder of landed Parquet tables (``countries_raw``,
``indicators_raw``, ...).  Every function builds the star schema lazily and
returns an unevaluated DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import analytics as A
from yearpanel.operators import dashboard
from yearpanel.operators.model import region_slice as slice_fact
from yearpanel.operators.model import sorted_dim
from yearpanel.plans.star import Star
from yearpanel.schemas import MEASURES


def fertility_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fertility rate and rows used per decade, oldest first."""
    return A.fertility_by_decade(Star(spark, source_dir).fact())


def life_expectancy_by_region(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Mean life expectancy and entities counted per region in ``year``."""
    star = Star(spark, source_dir)
    return A.life_expectancy_by_region(star.fact_dim(("region",), year, year), year)


def ageing_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child and elderly shares and their gap per decade."""
    return A.ageing_by_decade(Star(spark, source_dir).fact())


def growth_by_income_group(spark: SparkSession, source_dir: str, from_year: int = 2015) -> DataFrame:
    """Mean annual population growth per income group from ``from_year``."""
    star = Star(spark, source_dir)
    return A.growth_by_income_group(star.fact_dim(("income_group",), from_year), from_year)


def fastest_fertility_transition(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` entities with the largest fertility fall, 1960 to 2023."""
    star = Star(spark, source_dir)
    return A.fastest_transition(star.fact(years=(1960, 2023)), star.dim, k)


DEFAULT_PROFILE_ENTITY = "Meridia, Grand Rep. of"


def entity_decade_profile(
    spark: SparkSession, source_dir: str, name: str = DEFAULT_PROFILE_ENTITY
) -> DataFrame:
    """Decade profile of one named entity, oldest decade first."""
    star = Star(spark, source_dir)
    return A.entity_decade_profile(star.fact(), star.dim, name)


def entity_decade_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decade profile of every real entity at once."""
    return A.decade_profiles(Star(spark, source_dir).fact())


def most_populous(spark: SparkSession, source_dir: str, year: int = 2023, k: int = 5) -> DataFrame:
    """The ``k`` largest populations of ``year`` with entity names."""
    star = Star(spark, source_dir)
    return A.most_populous(star.fact_dim(("country_name",), year, year), year, k)


def top_entities_by_measure(
    spark: SparkSession,
    source_dir: str,
    measure: str = "population_total",
    year: int = 2023,
    k: int = 5,
) -> DataFrame:
    """The ``k`` largest values of ``measure`` in ``year``."""
    _check_measure(measure)
    star = Star(spark, source_dir)
    fd = star.fact_dim(("country_name",), year, year)
    return A.top_entities(fd, measure, year, k).select(
        "country_name", "year", F.col("value").cast("double").alias("value")
    )


def endpoint_change_leaderboard(
    spark: SparkSession,
    source_dir: str,
    measure: str = "fertility_rate",
    start_year: int = 1960,
    end_year: int = 2023,
    k: int = 10,
    descending: bool = True,
) -> DataFrame:
    """The ``k`` largest (or smallest) changes of a measure between two years."""
    _check_measure(measure)
    star = Star(spark, source_dir)
    fact = star.fact(years=(start_year, end_year)).withColumn(measure, F.col(measure).cast("double"))
    return A.endpoint_leaderboard(fact, star.dim, measure, start_year, end_year, k, descending)


def endpoint_change_all_measures(
    spark: SparkSession, source_dir: str, start_year: int = 1960, end_year: int = 2023
) -> DataFrame:
    """Exact change of every measure per entity between two years."""
    star = Star(spark, source_dir)
    return A.endpoint_change_all_measures(star.fact(years=(start_year, end_year)), start_year, end_year)


def region_slice(
    spark: SparkSession, source_dir: str, regions: Iterable[str] | None = None
) -> DataFrame:
    """Fact rows of the entities in ``regions`` (default: every region)."""
    star = Star(spark, source_dir)
    return slice_fact(star.fact(), star.dim, regions)


def sliced_transition_leaderboard(
    spark: SparkSession, source_dir: str, regions: Iterable[str] | None = None, k: int = 10
) -> DataFrame:
    """The fertility-drop leaderboard ranked within ``regions``."""
    star = Star(spark, source_dir)
    fact = slice_fact(star.fact(years=(1960, 2023)), star.dim, regions)
    return A.fastest_transition(fact, star.dim, k)


def saved_slice_leaderboards(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The sliced fertility-drop leaderboard of every saved selection."""
    star = Star(spark, source_dir)
    return A.sliced_leaderboards(star.fact(years=(1960, 2023)), star.dim, star.source.saved_slices, k)


def saved_slice_fertility_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fertility by decade within every saved region selection."""
    star = Star(spark, source_dir)
    members = (
        star.source.saved_slices.where(F.col("region").isNotNull())
        .select("slice_id", "region")
        .distinct()
    )
    rows = star.fact_dim(("region",)).join(members, "region")
    return A.period_trend(
        rows,
        {"avg_children_per_woman": ("fertility_rate", 2)},
        complete_cases=("fertility_rate",),
        count_as="rows_used",
        group_by=("slice_id",),
    ).select("slice_id", "decade", "avg_children_per_woman", "rows_used")


def dashboard_dataset(spark: SparkSession, source_dir: str, name: str = DEFAULT_PROFILE_ENTITY) -> DataFrame:
    """All six findings for every saved region selection, one row a number."""
    star = Star(spark, source_dir)
    rows = star.fact_dim(("region", "income_group", "country_name"))
    return dashboard.dashboard_dataset(rows, star.fact(years=(1960, 2023)), star.dim, star.source.saved_slices, name)


def decade_trend_all_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact decade means and counts of all eleven measures."""
    return A.decade_trend_all_measures(Star(spark, source_dir).fact())


def group_decade_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded decade means of every measure per region and income group."""
    star = Star(spark, source_dir)
    return A.group_decade_means(star.fact_dim(("region", "income_group")))


def group_year_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact yearly means of every measure per region and income group."""
    star = Star(spark, source_dir)
    return A.group_year_means(star.fact_dim(("region", "income_group")))


def top_populous_per_region(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most populous entities of each region in each year."""
    return A.top_populous_per_region(Star(spark, source_dir).fact_dim(("region",)), k)


def region_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions ranked by mean life expectancy in every year."""
    return A.region_rank_by_year(Star(spark, source_dir).fact_dim(("region",)))


def youngest_oldest_regions(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Regions ranked by child share and by elderly share in ``year``."""
    star = Star(spark, source_dir)
    return A.youngest_oldest_regions(star.fact_dim(("region",), year, year), year)


def population_weighted_region_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population-weighted fertility and life expectancy per region and year."""
    return A.population_weighted_region_means(Star(spark, source_dir).fact_dim(("region",)))


def wide_to_long_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per entity, year and measure with a value."""
    return A.wide_to_long(Star(spark, source_dir).fact())


def build_dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The entity dimension, ordered by name."""
    return sorted_dim(Star(spark, source_dir).dim)


def _check_measure(measure: str) -> None:
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")
