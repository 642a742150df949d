"""Star-schema modelling: the entity dimension, the yearly fact, slicing.

The dimension keeps real entities only (aggregates are pre-totalled groups
that would double count).  The fact keeps raw rows whose code, exactly as
given, is a dimension code; this one semi-join drops coded aggregates,
codeless aggregates, retired codes and padded codes alike.

Joins against the dimension are left to the planner: it broadcasts the
dimension when its measured size is below ``autoBroadcastJoinThreshold``
and otherwise uses a sort-merge join, which adaptive execution can still
turn into a broadcast or split when one entity is skewed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import (
    clean_headcount,
    clean_rate,
    strict_int_year,
    strip_text,
)
from yearpanel.schemas import DIM_COLUMNS, HEADCOUNT, RATE_MEASURES


def build_dim(countries_raw: DataFrame) -> DataFrame:
    """Real entities only, five text columns stripped; no deduplication.

    Sorting by name is an export concern: see :func:`sorted_dim`.
    """
    return countries_raw.where(~F.col("is_aggregate")).select(
        *[strip_text(c).alias(c) for c in DIM_COLUMNS]
    )


def sorted_dim(dim: DataFrame) -> DataFrame:
    return dim.orderBy(F.asc_nulls_last("country_name"), F.asc_nulls_last("country_code"))


def clean_fact_columns(raw: DataFrame) -> DataFrame:
    """Cast the year, round the measures and drop the entity name."""
    return raw.select(
        F.col("country_code"),
        strict_int_year("year").alias("year"),
        clean_headcount(HEADCOUNT).alias(HEADCOUNT),
        *[clean_rate(m).alias(m) for m in RATE_MEASURES],
    )


def build_fact(indicators_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows of real entities, cleaned; repeated rows are kept."""
    codes = dim.select("country_code")
    kept = indicators_raw.join(codes, "country_code", "left_semi")
    return clean_fact_columns(kept)


def sorted_fact(fact: DataFrame) -> DataFrame:
    return fact.orderBy("country_code", "year")


def fact_with_dim(
    indicators_raw: DataFrame, dim: DataFrame, attributes: Iterable[str] = ("region",)
) -> DataFrame:
    """Cleaned fact rows with dimension attributes, in one inner join.

    An inner join on the dimension code gives exactly the fact rows matched
    to the dimension, so the separate semi-join is not needed.
    """
    attrs = list(attributes)
    d = dim.select("country_code", *attrs)
    joined = indicators_raw.drop("country_name").join(d, "country_code", "inner")
    return joined.select(
        F.col("country_code"),
        strict_int_year("year").alias("year"),
        clean_headcount(HEADCOUNT).alias(HEADCOUNT),
        *[clean_rate(m).alias(m) for m in RATE_MEASURES],
        *[F.col(a) for a in attrs],
    )


def region_dim(dim: DataFrame, regions: Iterable[str] | None) -> DataFrame:
    """Dimension rows whose stripped region is in ``regions`` (None: all)."""
    if regions is None:
        return dim
    wanted = list(regions)
    if not wanted:
        return dim.where(F.lit(False))
    return dim.where(F.col("region").isin(wanted))


def region_slice(
    fact: DataFrame, dim: DataFrame, regions: Iterable[str] | None
) -> DataFrame:
    """Fact rows of entities in the chosen regions; columns unchanged."""
    codes = region_dim(dim, regions).select("country_code")
    return fact.join(codes, "country_code", "left_semi")
