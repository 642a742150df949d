"""Analytical shapes over the panel fact.

Every mean weighs each entity-year equally (not by population) and is the
exact mean of the stored 2-place values, rounded half away from zero where a
report asks for rounding.  All shapes are plain aggregations and joins;
top-k selections keep only ``k`` rows per task before the final merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions.expressions import (
    decade,
    mean_exact,
    mean_rounded,
    round2_away,
    round_half_away_ratio,
    scale_of,
    to_decimal2,
    unit_sum,
)
from yearpanel.schemas import MEASURES


# --------------------------------------------------------------------------
# Period trends: means per decade.
# --------------------------------------------------------------------------


def period_trend(
    fact: DataFrame,
    measures: Mapping[str, tuple[str, int]],
    complete_cases: Iterable[str] = (),
    count_as: str | None = None,
    group_by: Iterable[str] = (),
    gap: tuple[str, str, str, int] | None = None,
) -> DataFrame:
    """Decade means of several measures in one pass.

    ``measures`` maps an output column to ``(measure, digits)``.  Rows lacking
    any of ``complete_cases`` are left out of every mean.  ``count_as`` adds
    the number of rows used.  ``gap`` adds ``(name, a, b, digits)``: the
    difference of the two unrounded means, rounded afterwards.
    """
    rows = fact
    for c in complete_cases:
        rows = rows.where(F.col(c).isNotNull())
    keys = [*group_by, decade("year").alias("decade")]
    aggs: list[Column] = []
    for out, (m, digits) in measures.items():
        aggs.append(mean_rounded(m, scale_of(m), digits).alias(out))
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if gap:
        # Rows lacking either measure are already gone, so both means share
        # one count and their difference is one exact fraction.
        name, a, b, digits = gap
        if a not in complete_cases or b not in complete_cases:
            raise ValueError("gap measures must be listed in complete_cases")
        diff = unit_sum(a, 100) - unit_sum(b, 100)
        aggs.append(round_half_away_ratio(diff, F.count(F.lit(1)), 100, digits).alias(name))
    return rows.groupBy(*keys).agg(*aggs)


def fertility_by_decade(fact: DataFrame) -> DataFrame:
    """Mean fertility rate and rows used per decade, oldest first."""
    return period_trend(
        fact,
        {"avg_children_per_woman": ("fertility_rate", 2)},
        complete_cases=("fertility_rate",),
        count_as="rows_used",
    ).orderBy("decade")


def ageing_by_decade(fact: DataFrame) -> DataFrame:
    """Child and elderly shares and their gap per decade, complete rows only."""
    return (
        period_trend(
            fact,
            {
                "pct_children_0_14": ("pct_age_0_14", 1),
                "pct_elderly_65_plus": ("pct_age_65_plus", 1),
            },
            complete_cases=("pct_age_0_14", "pct_age_65_plus"),
            gap=("child_minus_elderly_gap", "pct_age_0_14", "pct_age_65_plus", 1),
        )
        .select("decade", "pct_children_0_14", "pct_elderly_65_plus", "child_minus_elderly_gap")
        .orderBy("decade")
    )


PROFILE_MEASURES: dict[str, tuple[str, int]] = {
    "fertility_rate": ("fertility_rate", 2),
    "life_expectancy": ("life_expectancy", 1),
    "pct_working_age": ("pct_age_15_64", 1),
    "pct_elderly": ("pct_age_65_plus", 1),
}


def _profile_aggs() -> list[Column]:
    aggs = [mean_rounded(m, 100, d).alias(out) for out, (m, d) in PROFILE_MEASURES.items()]
    pop = F.col("population_total")
    aggs.append(
        round_half_away_ratio(unit_sum(pop, 1), F.count(pop), 1_000_000, 0).alias(
            "population_millions"
        )
    )
    return aggs


def decade_profiles(fact: DataFrame, by: Iterable[str] = ("country_code",)) -> DataFrame:
    """Decade means of the profile measures per entity; no null filter."""
    return fact.groupBy(*by, decade("year").alias("decade")).agg(*_profile_aggs())


def entity_decade_profile(fact: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    """Decade profile of every entity with this exact (stripped) name, pooled."""
    codes = dim.where(F.col("country_name") == F.lit(name)).select("country_code")
    rows = fact.join(codes, "country_code", "left_semi")
    return rows.groupBy(decade("year").alias("decade")).agg(*_profile_aggs()).orderBy("decade")


def decade_trend_all_measures(fact: DataFrame) -> DataFrame:
    """Exact decade means and counts of all eleven measures in one pass."""
    aggs = []
    for m in MEASURES:
        aggs.append(mean_exact(m, scale_of(m)).alias(f"mean__{m}"))
        aggs.append(F.count(m).alias(f"n__{m}"))
    wide = fact.groupBy(decade("year").alias("decade")).agg(*aggs)
    return _measures_to_rows(wide, ["decade"], ["mean_value", "rows_used"], ["mean", "n"])


def _measures_to_rows(
    wide: DataFrame, ids: list[str], outputs: list[str], prefixes: list[str]
) -> DataFrame:
    """Turn ``<prefix>__<measure>`` columns into one row per measure."""
    pairs = ", ".join(
        f"'{m}', " + ", ".join(f"`{p}__{m}`" for p in prefixes) for m in MEASURES
    )
    stack = f"stack({len(MEASURES)}, {pairs}) as (measure, {', '.join(outputs)})"
    return wide.selectExpr(*[f"`{c}`" for c in ids], stack)


# --------------------------------------------------------------------------
# Group summaries: one measure averaged per dimension attribute.
# --------------------------------------------------------------------------


def group_summary(
    fact_dim: DataFrame,
    by: str,
    measure: str,
    digits: int,
    mean_as: str,
    count_as: str,
    where: Column | None = None,
) -> DataFrame:
    """Mean of one non-null measure and matched rows per group, highest first."""
    rows = fact_dim.where(F.col(measure).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return (
        rows.groupBy(by)
        .agg(
            mean_rounded(measure, scale_of(measure), digits).alias(mean_as),
            F.count(F.lit(1)).alias(count_as),
        )
        .orderBy(F.desc(mean_as), F.asc(by))
    )


def life_expectancy_by_region(fact_dim: DataFrame, year: int = 2023) -> DataFrame:
    return group_summary(
        fact_dim,
        "region",
        "life_expectancy",
        1,
        "avg_life_expectancy",
        "countries_counted",
        F.col("year") == year,
    )


def growth_by_income_group(fact_dim: DataFrame, from_year: int = 2015) -> DataFrame:
    return group_summary(
        fact_dim,
        "income_group",
        "population_growth_pct",
        2,
        "avg_annual_growth_pct",
        "rows_used",
        F.col("year") >= from_year,
    )


def _by_group_long(rows: DataFrame, time_key: Column, time_name: str, rounded: bool) -> DataFrame:
    """Means of every measure per region and per income group in one scan."""
    aggs = []
    for m in MEASURES:
        s = scale_of(m)
        mean = mean_rounded(m, s, 2) if rounded else mean_exact(m, s)
        aggs.append(mean.alias(f"mean__{m}"))
        aggs.append(F.count(m).alias(f"n__{m}"))
    keyed = rows.select(
        F.col("region"), F.col("income_group"), time_key.alias(time_name), *MEASURES
    )
    wide = (
        keyed.groupingSets([["region", time_name], ["income_group", time_name]], "region", "income_group", time_name)
        .agg(F.grouping("region").alias("g_region"), *aggs)
        .select(
            F.when(F.col("g_region") == 0, F.lit("region")).otherwise(F.lit("income_group")).alias("grouping"),
            F.when(F.col("g_region") == 0, F.col("region")).otherwise(F.col("income_group")).alias("group_value"),
            time_name,
            *[F.col(f"mean__{m}") for m in MEASURES],
            *[F.col(f"n__{m}") for m in MEASURES],
        )
    )
    return _measures_to_rows(
        wide, ["grouping", "group_value", time_name], ["mean_value", "rows_used"], ["mean", "n"]
    )


def group_decade_means(fact_dim: DataFrame) -> DataFrame:
    """Rounded decade means of every measure per region and income group."""
    return _by_group_long(fact_dim, decade("year"), "decade", rounded=True)


def group_year_means(fact_dim: DataFrame) -> DataFrame:
    """Exact yearly means of every measure per region and income group."""
    return _by_group_long(fact_dim, F.col("year"), "year", rounded=False)


# --------------------------------------------------------------------------
# Endpoint change leaderboards.
# --------------------------------------------------------------------------


def _endpoint_values(fact: DataFrame, measure: str, year: int, largest: bool, k: int) -> DataFrame:
    """Distinct values of one measure per entity in one year, with counts.

    Only the ``k`` most extreme distinct values of each entity can reach a
    top-``k`` list of differences, so at most ``k`` are kept per entity.
    """
    counted = (
        fact.where((F.col("year") == year) & F.col(measure).isNotNull())
        .groupBy("country_code", F.col(measure).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = F.desc("v") if largest else F.asc("v")
    w = Window.partitionBy("country_code").orderBy(order)
    return counted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def endpoint_pairs(
    fact: DataFrame,
    measure: str,
    start_year: int,
    end_year: int,
    k: int,
    descending: bool = True,
) -> DataFrame:
    """Candidate (start, end) value pairs per entity with their multiplicity.

    Every start row pairs with every end row of the same entity.  Pairs of
    equal values are identical output rows, so they are counted rather than
    emitted, and a multiplicity above ``k`` can never show beyond the top
    ``k``.  Rows: country_code, start_value, end_value, drop, copies.
    """
    start = _endpoint_values(fact, measure, start_year, descending, k).select(
        "country_code", F.col("v").alias("start_value"), F.col("n").alias("n_start")
    )
    end = _endpoint_values(fact, measure, end_year, not descending, k).select(
        "country_code", F.col("v").alias("end_value"), F.col("n").alias("n_end")
    )
    pairs = start.join(end, "country_code")
    return pairs.select(
        "country_code",
        "start_value",
        "end_value",
        round2_away(to_decimal2("start_value") - to_decimal2("end_value")).alias("drop"),
        F.least(F.col("n_start") * F.col("n_end"), F.lit(k)).alias("copies"),
    )


def expand_copies(pairs: DataFrame) -> DataFrame:
    """One row per copy of each counted pair (at most ``k`` per pair)."""
    return pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(
        "_copy", "copies"
    )


def endpoint_leaderboard(
    fact: DataFrame,
    dim: DataFrame,
    measure: str = "fertility_rate",
    start_year: int = 1960,
    end_year: int = 2023,
    k: int = 10,
    descending: bool = True,
) -> DataFrame:
    """The ``k`` largest (or smallest) start-minus-end changes of a measure."""
    pairs = expand_copies(endpoint_pairs(fact, measure, start_year, end_year, k, descending))
    named = pairs.join(dim.select("country_code", "country_name", "region"), "country_code")
    order = F.desc("drop") if descending else F.asc("drop")
    return (
        named.orderBy(order, F.asc("country_code"))
        .limit(k)
        .select(
            F.col("country_name").alias("country"),
            "region",
            "start_value",
            "end_value",
            "drop",
        )
    )


def fastest_transition(fact: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    return endpoint_leaderboard(fact, dim, "fertility_rate", 1960, 2023, k).select(
        "country",
        "region",
        F.col("start_value").alias("fertility_1960"),
        F.col("end_value").alias("fertility_2023"),
        F.col("drop").alias("fertility_drop"),
    )


def sliced_leaderboards(
    fact: DataFrame, dim: DataFrame, slices: DataFrame, k: int = 10
) -> DataFrame:
    """The fertility-drop top ``k`` within each saved region selection.

    ``slices`` has (slice_id, slice_name, region); the leaderboard of every
    slice is computed in one plan, ranked per slice.
    """
    pairs = expand_copies(endpoint_pairs(fact, "fertility_rate", 1960, 2023, k))
    named = pairs.join(dim.select("country_code", "country_name", "region"), "country_code")
    members = slices.where(F.col("region").isNotNull()).select("slice_id", "slice_name", "region").distinct()
    per_slice = named.join(members, "region")
    w = Window.partitionBy("slice_id").orderBy(F.desc("drop"), F.asc("country_code"))
    return (
        per_slice.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "slice_id",
            "slice_name",
            F.col("rank").cast("int").alias("rank"),
            F.col("country_name").alias("country"),
            "region",
            F.col("start_value").alias("fertility_1960"),
            F.col("end_value").alias("fertility_2023"),
            F.col("drop").alias("fertility_drop"),
        )
    )


def endpoint_change_all_measures(
    fact: DataFrame, start_year: int = 1960, end_year: int = 2023
) -> DataFrame:
    """Exact change of every measure per entity between two years.

    An entity whose rows of one endpoint disagree on a measure gives no row
    for that measure.
    """
    long = wide_to_long(fact.where(F.col("year").isin(start_year, end_year)))
    per_year = long.groupBy("country_code", "measure", "year").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    ).where(F.col("lo") == F.col("hi"))
    both = per_year.groupBy("country_code", "measure").agg(
        F.max(F.when(F.col("year") == start_year, F.col("lo"))).alias("start_value"),
        F.max(F.when(F.col("year") == end_year, F.col("lo"))).alias("end_value"),
    )
    return both.where(F.col("start_value").isNotNull() & F.col("end_value").isNotNull()).select(
        "country_code",
        "measure",
        "start_value",
        "end_value",
        exact_difference(F.col("end_value"), F.col("start_value")).alias("change"),
    )


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` of two stored 2-place (or whole) values, without binary noise."""
    return (a.cast("decimal(38,2)") - b.cast("decimal(38,2)")).cast("double") + F.lit(0.0)


# --------------------------------------------------------------------------
# Top entities in one year.
# --------------------------------------------------------------------------


def top_entities(
    fact_dim: DataFrame, measure: str = "population_total", year: int = 2023, k: int = 5
) -> DataFrame:
    """The ``k`` largest values of a measure in a year, nulls last."""
    return (
        fact_dim.where(F.col("year") == year)
        .orderBy(F.desc_nulls_last(measure), F.asc("country_code"))
        .limit(k)
        .select("country_name", "year", F.col(measure).alias("value"))
    )


def most_populous(fact_dim: DataFrame, year: int = 2023, k: int = 5) -> DataFrame:
    return top_entities(fact_dim, "population_total", year, k).select(
        "country_name", "year", F.col("value").alias("population_total")
    )


def top_populous_per_region(fact_dim: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most populous entities of each region in each year."""
    candidates = (
        fact_dim.where(F.col("population_total").isNotNull())
        .select("region", "year", "country_code", "population_total")
        .distinct()
    )
    w = Window.partitionBy("region", "year").orderBy(F.desc("population_total"), F.asc("country_code"))
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "year", F.col("rank").cast("int"), "country_code", "population_total")
    )


# --------------------------------------------------------------------------
# Region rankings and weighted means.
# --------------------------------------------------------------------------


def region_rank_by_year(fact_dim: DataFrame) -> DataFrame:
    """Regions ranked by exact mean life expectancy in every year."""
    means = (
        fact_dim.where(F.col("life_expectancy").isNotNull())
        .groupBy("year", "region")
        .agg(mean_exact("life_expectancy", 100).alias("avg_life_expectancy"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("avg_life_expectancy"))
    return means.withColumn("region_rank", F.rank().over(w).cast("int"))


def youngest_oldest_regions(fact_dim: DataFrame, year: int = 2023) -> DataFrame:
    """Regions ranked by their mean child share and mean elderly share."""
    means = (
        fact_dim.where(F.col("year") == year)
        .groupBy("region")
        .agg(
            mean_exact("pct_age_0_14", 100).alias("mean_pct_0_14"),
            mean_exact("pct_age_65_plus", 100).alias("mean_pct_65_plus"),
        )
    )
    whole = Window.partitionBy(F.lit(0))

    def rank_of(c: str) -> Column:
        w = whole.orderBy(F.desc_nulls_last(c))
        return F.when(F.col(c).isNotNull(), F.rank().over(w)).cast("int")

    return means.select(
        "region",
        "mean_pct_0_14",
        "mean_pct_65_plus",
        rank_of("mean_pct_0_14").alias("youngest_rank"),
        rank_of("mean_pct_65_plus").alias("oldest_rank"),
    )


def population_weighted_region_means(fact_dim: DataFrame) -> DataFrame:
    """Population-weighted fertility and life expectancy per region and year."""
    pop = F.col("population_total")

    def weighted(m: str) -> Column:
        ok = pop.isNotNull() & F.col(m).isNotNull()
        num = F.sum(F.when(ok, pop.cast("decimal(38,0)") * F.rint(F.col(m) * 100).cast("decimal(38,0)")))
        den = F.sum(F.when(ok, pop.cast("decimal(38,0)")))
        return F.when(den > 0, num.cast("double") / (den.cast("double") * F.lit(100.0)))

    return fact_dim.groupBy("region", "year").agg(
        weighted("fertility_rate").alias("weighted_fertility"),
        weighted("life_expectancy").alias("weighted_life_expectancy"),
        F.sum(pop).cast("long").alias("population_covered"),
    )


# --------------------------------------------------------------------------
# Reshaping.
# --------------------------------------------------------------------------


def wide_to_long(fact: DataFrame) -> DataFrame:
    """One row per fact row and measure with a non-null value.

    Unpivoting is a row expansion inside each task; it needs no shuffle.
    """
    present = [m for m in MEASURES if m in fact.columns]
    long = fact.select(
        "country_code",
        "year",
        *[F.col(m).cast("double").alias(m) for m in present],
    ).unpivot(["country_code", "year"], present, "measure", "value")
    return long.where(F.col("value").isNotNull())
