"""Findings about people rather than rates: age groups, groups of entities, projections.

An entity counts once a year here.  :func:`yearly` reduces its repeated rows
first, while all measures still stand side by side, so every later step works
on one row per entity and year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions.expressions import nan_to_null, strict_int_year, strip_text
from yearpanel.operators.series import damped_forecast, fitted_trend
from yearpanel.schemas import AGE_SHARES

AGE_GROUPS = dict(zip(("children", "working_age_people", "elderly_people"), AGE_SHARES, strict=True))


def yearly(fact: DataFrame, measures: Iterable[str], settled: bool = False) -> DataFrame:
    """One row per entity and year with the largest value of each measure.

    With ``settled``, a measure on which repeated rows disagree is null.
    """
    value = lambda m: F.when(F.min(m) == F.max(m), F.max(m)) if settled else F.max(m)
    return fact.groupBy("country_code", "year").agg(*[value(m).alias(m) for m in measures])


def derived_measure_check(fact: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Dependency ratios and growth rates that contradict what they derive from.

    The gap is compared with ``tolerance`` in whole numbers (people and
    hundredths), so a gap of exactly the tolerance passes.  Growth is checked
    only where the year before has a population.
    """
    young, working, old = AGE_SHARES
    rows = yearly(fact, ["population_total", "population_growth_pct", "dependency_ratio", *AGE_SHARES], settled=True)
    w = Window.partitionBy("country_code").orderBy("year")
    before = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("population_total").over(w))
    whole = lambda c: F.rint(F.col(c) * 100).cast("decimal(20,0)")
    people = lambda c: F.col(c).cast("decimal(20,0)")

    def entry(measure: str, part: Column, base: Column, implied: Column) -> Column:
        # reported - 100 * part / base, times 100 * base
        gap = F.abs(whole(measure) * base - part * 10_000)
        wrong = (base != 0) & (gap > F.abs(base) * F.lit(round(tolerance * 100)))
        return F.when(wrong, F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("reported"), implied.alias("implied")))

    dependency = F.try_divide(100 * (F.col(young) + F.col(old)), F.col(working))
    growth = 100 * (F.try_divide(F.col("population_total").cast("double"), F.col("before").cast("double")) - 1)
    found = F.array(
        entry("dependency_ratio", whole(young) + whole(old), whole(working), dependency),
        entry("population_growth_pct", people("population_total") - people("before"), people("before"), growth),
    )
    return rows.withColumn("before", before).select("country_code", "year", F.inline(F.array_compact(found)))


def dividend_window(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """When each entity's working-age share peaked, and whether it still does.

    The window is open while the latest share is the highest ever reached.
    """
    share, fertility = F.col("pct_age_15_64"), F.col("fertility_rate")
    ends = yearly(fact, ["population_total", "pct_age_15_64", "fertility_rate"]).groupBy("country_code").agg(
        F.max(F.when(share.isNotNull(), F.struct("year", share.alias("share"), "population_total"))).alias("latest"),
        F.max(F.when(share.isNotNull(), F.struct(share.alias("share"), "year"))).alias("peak"),
        F.max(F.when(fertility.isNotNull(), F.struct("year", fertility.alias("rate")))).alias("fertility"),
    )
    return ends.where("latest is not null").join(dim.select("country_code", "country_name", "region"), "country_code").select(
        "country_code",
        "country_name",
        "region",
        F.col("latest.year").alias("latest_year"),
        F.col("latest.share").alias("latest_share"),
        F.col("peak.year").alias("peak_year"),
        F.col("peak.share").alias("peak_share"),
        (F.col("peak.year") == F.col("latest.year")).alias("window_open"),
        (F.col("latest.population_total") * F.col("latest.share") / 100).alias("working_age_people"),
        (F.col("fertility.rate") < 2.1).alias("below_replacement"),
    )


def population_cube(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """People by age group per year for regions, income groups, their pairs and the world.

    A null region or income group means all of them.  Entities are summed per
    pair first; the other groupings add up these few rows.
    """
    population = F.col("population_total")
    complete = population.isNotNull()
    for share in AGE_SHARES:
        complete = complete & F.col(share).isNotNull()
    parts = {f"people_{share.removeprefix('pct_age_')}": share for share in AGE_SHARES}
    # Ten-thousandths of a person, as shares have two places: sums are exact in any order.
    people = [F.sum(F.when(complete, population.cast("decimal(20,0)") * F.rint(F.col(s) * 100).cast("decimal(6,0)"))).alias(p) for p, s in parts.items()]
    rows = yearly(fact, ["population_total", *AGE_SHARES]).join(dim.select("country_code", "region", "income_group"), "country_code")
    pairs = rows.groupBy("year", "region", "income_group").agg(F.count(population).alias("entities"), F.sum(population).alias("population_total"), *people)
    groups = [["year", "region", "income_group"], ["year", "region"], ["year", "income_group"], ["year"]]
    total = pairs.groupingSets(groups, "year", "region", "income_group").agg(*[F.sum(c).alias(c) for c in ("entities", "population_total", *parts)])
    young, working, old = parts
    return total.select(
        "year",
        "region",
        "income_group",
        "entities",
        "population_total",
        *[(F.col(p).cast("double") / 10_000).alias(p) for p in parts],
        F.try_divide(100 * (F.col(young) + F.col(old)).cast("double"), F.col(working).cast("double")).alias("dependency_ratio"),
    )


def aggregate_totals_check(indicators_raw: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Delivered totals of regions and income groups beside the sums of their members.

    A total bears the name of a region, of an income group, or
    ``<region> (excluding <income group>)``, the latter group in any letter case.
    """
    raw = indicators_raw.where(nan_to_null("population_total").isNotNull())
    raw = raw.join(dim.select("country_code"), "country_code", "left_anti")
    delivered = raw.groupBy("country_code", strip_text("country_name").alias("group_name"), strict_int_year("year").alias("year")).agg(
        F.max("population_total").alias("delivered_total")
    )
    pairs = dim.groupBy("region", "income_group").agg(F.count(F.lit(1)).alias("members"))
    names = raw.select(strip_text("country_name").alias("group_name")).distinct()
    part = lambda n: F.regexp_extract("group_name", r"(?s)^(.*) \(excluding (.*)\)$", n)
    without = names.select("group_name", part(1).alias("region"), F.lower(part(2)).alias("left_out")).where("left_out <> ''")
    without = without.join(pairs.select(F.lower("income_group").alias("left_out")).distinct(), "left_out").join(pairs, "region")
    pair = ["group_name", "region", "income_group", "members"]
    groups = (
        names.join(pairs, F.col("group_name") == F.col("region")).select(*pair, F.lit(True).alias("counted"))
        .union(names.join(pairs, F.col("group_name") == F.col("income_group")).select(*pair, F.lit(True)))
        .union(without.select(*pair, ~F.lower("income_group").eqNullSafe(F.col("left_out"))))
    )
    sums = yearly(fact, ["population_total"]).join(dim.select("country_code", "region", "income_group"), "country_code")
    sums = sums.groupBy("year", "region", "income_group").agg(F.sum("population_total").alias("total"), F.count("population_total").alias("known"))
    counted = lambda c: F.sum(F.when(F.col("counted"), F.col(c)))
    found = (
        delivered.join(groups, "group_name")
        .join(sums, ["year", "region", "income_group"], "left")
        .groupBy("country_code", "group_name", "year", "delivered_total")
        .agg(counted("total").alias("members_total"), (F.coalesce(counted("members"), F.lit(0)) - F.coalesce(counted("known"), F.lit(0))).alias("members_missing"))
    )
    gap = F.try_divide(100 * (F.col("delivered_total") - F.col("members_total")), F.col("members_total").cast("double"))
    return found.select("country_code", "group_name", "year", "delivered_total", "members_total", "members_missing", gap.alias("gap_pct"))


def people_by_age(fact: DataFrame) -> DataFrame:
    """People of each age group per entity and year, repeated rows averaged: (country_code, year, age_group, value)."""
    people = [F.avg(F.col("population_total") * F.col(share) / 100).alias(group) for group, share in AGE_GROUPS.items()]
    wide = fact.groupBy("country_code", "year").agg(*people)
    return wide.unpivot(["country_code", "year"], list(AGE_GROUPS), "age_group", "value").where("value is not null")


def workforce_projection(fact: DataFrame, spans: dict[int, int], fading: float = 0.8, damping: float = 0.97) -> DataFrame:
    """Children, workforce and elderly of each entity, projected from each origin year.

    ``spans`` maps an origin to the last year projected from it; only years up
    to the origin are used.  Each group follows its recent relative growth,
    which fades out with time.  Entities need one value of each group.
    """
    runs = F.array(*[F.struct(F.lit(o).alias("origin_year"), F.lit(last).alias("end_year")) for o, last in spans.items()])
    keys = ["origin_year", "end_year", "country_code", "age_group"]
    known = people_by_age(fact).select("*", F.inline(runs)).where(F.col("year") <= F.col("origin_year"))
    fit = fitted_trend(known.select(*keys, "year", F.log1p("value").alias("value")), fading, keys)
    ahead = fit.select("*", F.explode(F.sequence(F.col("origin_year") + 1, F.col("end_year"))).alias("year"))
    people = F.greatest(F.lit(0.0), F.expm1(damped_forecast(F.col("year"), damping)))
    wide = ahead.withColumn("people", people).groupBy("origin_year", "country_code", "year").agg(
        *[F.max(F.when(F.col("age_group") == g, F.col("people"))).alias(g) for g in AGE_GROUPS]
    )
    return wide.dropna(subset=list(AGE_GROUPS))
