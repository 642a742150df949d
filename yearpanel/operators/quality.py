"""Data-quality checks of the raw tables and the star schema.

Each check is a small aggregation that returns a one-row (or one row per
measure) DataFrame; :func:`quality_report` stacks them into
``(metric, subject, value)`` rows.  Checks report, they never stop a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import percent_half_even, to_decimal2
from yearpanel.schemas import AGE_SHARES, MEASURES


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated and null rows included."""
    out = None
    for name, df in tables.items():
        one = row_count(df, name)
        out = one if out is None else out.unionByName(one)
    return out


def count_real_vs_aggregate(countries_raw: DataFrame) -> DataFrame:
    """Real entities and aggregates, as the flag says."""
    flag = F.col("is_aggregate")
    return countries_raw.agg(
        F.count_if(~flag).alias("real_entities"),
        F.count_if(flag).alias("aggregates"),
    )


def orphan_rows(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows whose code, as given, is null or no dimension code."""
    orphans = rows.select("country_code").join(dim.select("country_code"), "country_code", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))


def duplicate_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Surplus rows per key (three copies count two); null keys are equal."""
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def age_share_sum() -> Column:
    """Sum of the three age shares as an exact decimal, nulls taken as 0."""
    total = None
    for c in AGE_SHARES:
        term = F.coalesce(to_decimal2(c), F.lit(0).cast("decimal(20,2)"))
        total = term if total is None else total + term
    return total


def bad_age_flag(tolerance: float = 1.0) -> Column:
    return F.abs(age_share_sum() - F.lit(100)) > F.lit(tolerance).cast("decimal(20,2)")


def age_share_check(fact: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Rows whose age shares miss 100 by more than ``tolerance``.

    As coded, a null share counts as 0, so a row with all three missing
    fails; ``bad_rows_complete_only`` counts only rows with all three.
    """
    bad = bad_age_flag(tolerance)
    complete = F.col(AGE_SHARES[0]).isNotNull()
    for c in AGE_SHARES[1:]:
        complete = complete & F.col(c).isNotNull()
    return fact.agg(
        F.count_if(bad).alias("bad_rows_as_coded"),
        F.count_if(bad & complete).alias("bad_rows_complete_only"),
    )


def missing_counts(fact: DataFrame) -> DataFrame:
    """One row: total rows and null count of every measure."""
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"null__{m}") for m in MEASURES],
    )


def missing_profile(fact: DataFrame) -> DataFrame:
    """Percent of rows missing each measure, worst first."""
    counts = missing_counts(fact)
    pairs = ", ".join(f"'{m}', `null__{m}`" for m in MEASURES)
    long = counts.selectExpr("rows", f"stack({len(MEASURES)}, {pairs}) as (indicator, nulls)")
    return long.select(
        "indicator", percent_half_even(F.col("nulls"), F.col("rows")).alias("missing_pct")
    ).orderBy(F.desc_nulls_last("missing_pct"), F.asc("indicator"))


def coverage_summary(fact: DataFrame) -> DataFrame:
    """Distinct entities and first and last year of the fact."""
    return fact.agg(
        F.count_distinct("country_code").alias("countries_covered"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def year_gaps(fact: DataFrame) -> DataFrame:
    """Years missing inside each entity's span of fact years.

    The set of years per entity is bounded by the calendar span, not by the
    number of rows, so collecting it per entity stays small.
    """
    spans = fact.groupBy("country_code").agg(
        F.min("year").alias("lo"),
        F.max("year").alias("hi"),
        F.collect_set("year").alias("present"),
    )
    return spans.select(
        "country_code",
        F.explode(F.array_except(F.sequence("lo", "hi"), F.col("present"))).alias("missing_year"),
    )


def entity_completeness(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per dimension entity: fact rows and percent of measure cells filled."""
    filled = None
    for m in MEASURES:
        term = F.col(m).isNotNull().cast("long")
        filled = term if filled is None else filled + term
    per_code = fact.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum(filled).alias("filled_cells")
    )
    joined = dim.select("country_code").join(per_code, "country_code", "left")
    rows = F.coalesce(F.col("fact_rows"), F.lit(0))
    return joined.select(
        "country_code",
        rows.cast("long").alias("fact_rows"),
        F.when(
            rows > 0, F.col("filled_cells").cast("double") * 100.0 / (rows.cast("double") * len(MEASURES))
        ).alias("filled_pct"),
    )


def quality_report(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Duplicates, orphans, bad age sums, missing rates and coverage.

    ``(metric, subject, value)`` rows; ``subject`` names the measure of a
    ``missing_pct`` row and is null otherwise.  The per-row checks share one
    aggregation pass over the fact; the distinct counts come from one narrow
    shuffle of the key columns and enter as scalar subqueries.
    """
    summary = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_age_flag()).alias("bad_age_sums"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *[F.count_if(F.col(m).isNull()).alias(f"null__{m}") for m in MEASURES],
    )
    keys = (
        fact.groupBy("country_code", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.count(F.lit(1)).alias("key_pairs"),
            F.count_distinct("country_code").alias("countries_covered"),
        )
    )
    key_pairs = keys.select("key_pairs").scalar()
    covered = keys.select("countries_covered").scalar()
    orphans = orphan_rows(fact, dim).select("orphan_rows").scalar()
    rows = F.col("rows")
    metrics: list[tuple[str, str | None, Column]] = [
        ("duplicate_country_years", None, rows - key_pairs),
        ("orphan_facts", None, orphans),
        ("bad_age_sums", None, F.col("bad_age_sums")),
    ]
    metrics += [
        ("missing_pct", m, percent_half_even(F.col(f"null__{m}"), rows)) for m in MEASURES
    ]
    metrics += [
        ("countries_covered", None, covered),
        ("first_year", None, F.col("first_year")),
        ("last_year", None, F.col("last_year")),
    ]
    entries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(subject).cast("string").alias("subject"),
            value.cast("double").alias("value"),
        )
        for metric, subject, value in metrics
    ]
    return summary.select(F.inline(F.array(*entries)))
