"""All findings for many region selections at once.

Selections overlap, so the fact isn't aggregated once for each. One pass sums it
up by region, income group and decade; every mean of every selection is then put
together from these few partial sums, which are exact whole numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import decade, round_half_away_ratio, scale_of, unit_sum
from yearpanel.operators.analytics import PROFILE_MEASURES, sliced_leaderboards


def _partial_sums(fact_dim: DataFrame, name: str, year: int, from_year: int) -> DataFrame:
    """Sums and counts behind all means: structs of ``total`` and ``n`` by region, income group, decade and ``named``."""
    both = F.col("pct_age_0_14").isNotNull() & F.col("pct_age_65_plus").isNotNull()
    parts = {
        "fertility": ("fertility_rate", F.lit(True)),
        "life": ("life_expectancy", F.col("year") == year),
        "children": ("pct_age_0_14", both),
        "elderly": ("pct_age_65_plus", both),
        "growth": ("population_growth_pct", F.col("year") >= from_year),
        **{f"profile_{out}": (m, F.col("named")) for out, (m, _) in PROFILE_MEASURES.items()},
        "profile_population": ("population_total", F.col("named")),
    }

    def part(measure: str, where: Column) -> Column:
        value = F.when(where, F.col(measure))
        return F.struct(unit_sum(value, scale_of(measure)).alias("total"), F.count(value).alias("n"))

    rows = fact_dim.withColumn("named", F.col("country_name").eqNullSafe(F.lit(name)))
    return rows.groupBy("region", "income_group", decade("year").alias("decade"), "named").agg(*(part(*p).alias(c) for c, p in parts.items()))


def _mean(part: str, digits: int, scale: int = 100) -> Column:
    return round_half_away_ratio(F.sum(f"{part}.total").cast("decimal(38,0)"), F.sum(f"{part}.n"), scale, digits)


def _as_rows(finding: str, found: DataFrame, label: str, order: str) -> DataFrame:
    """One row for each numeric column of a finding, numbered in the finding's own order."""
    metrics = [c for c in found.columns if c not in ("slice_id", "decade", "rank", "country", "region", "income_group", "slice_name")]
    placed = found.select(
        "slice_id",
        F.lit(finding).alias("finding"),
        F.expr(f"row_number() over (partition by slice_id order by {order})").alias("position"),
        F.col(label).cast("string").alias("label"),
        *(F.col(c).cast("double").alias(c) for c in metrics),
    )
    return placed.unpivot(["slice_id", "finding", "position", "label"], metrics, "metric", "value")


def dashboard_dataset(
    fact_dim: DataFrame, endpoints: DataFrame, dim: DataFrame, slices: DataFrame, name: str, year: int = 2023, from_year: int = 2015, k: int = 10
) -> DataFrame:
    """Six findings for each selection in ``slices`` (slice_id, slice_name, region), one row a number.

    ``fact_dim`` is the fact with region, income group and name; ``endpoints``
    needs only the first and last year. The findings are those on the whole
    fact, over the entities of the selected regions alone: the two decade trends,
    regions in ``year``, income groups from ``from_year``, the ``k`` largest falls
    in fertility, and the profile of the entities called ``name``. Selections
    without an entity have no rows.
    """
    members = slices.where("region is not null").select("slice_id", "region").distinct()
    sums = _partial_sums(fact_dim, name, year, from_year).join(members, "region")
    used = lambda part: F.sum(f"{part}.n")
    gap = F.sum("children.total").cast("decimal(38,0)") - F.sum("elderly.total").cast("decimal(38,0)")
    profile = [_mean(f"profile_{out}", digits).alias(out) for out, (_, digits) in PROFILE_MEASURES.items()]
    people = round_half_away_ratio(F.sum("profile_population.total").cast("decimal(38,0)"), F.sum("profile_population.n"), 1_000_000, 0)

    trend = sums.where("fertility.n > 0").groupBy("slice_id", "decade").agg(_mean("fertility", 2).alias("avg_children_per_woman"), used("fertility").alias("rows_used"))
    regions = sums.where("life.n > 0").groupBy("slice_id", "region").agg(_mean("life", 1).alias("avg_life_expectancy"), used("life").alias("countries_counted"))
    ageing = sums.where("children.n > 0").groupBy("slice_id", "decade").agg(
        _mean("children", 1).alias("pct_children_0_14"),
        _mean("elderly", 1).alias("pct_elderly_65_plus"),
        round_half_away_ratio(gap, used("children"), 100, 1).alias("child_minus_elderly_gap"),
    )
    growth = sums.where("growth.n > 0").groupBy("slice_id", "income_group").agg(_mean("growth", 2).alias("avg_annual_growth_pct"), used("growth").alias("rows_used"))
    falls = sliced_leaderboards(endpoints, dim, slices, k)
    profiles = sums.where("named").groupBy("slice_id", "decade").agg(*profile, people.alias("population_millions"))
    findings = [
        _as_rows("fertility_by_decade", trend, "decade", "decade"),
        _as_rows("life_expectancy_by_region", regions, "region", "avg_life_expectancy desc, region"),
        _as_rows("ageing_by_decade", ageing, "decade", "decade"),
        _as_rows("growth_by_income_group", growth, "income_group", "avg_annual_growth_pct desc, income_group"),
        _as_rows("fastest_fertility_transition", falls, "country", "rank"),
        _as_rows("entity_decade_profile", profiles, "decade", "decade"),
    ]
    return reduce(DataFrame.union, findings)
