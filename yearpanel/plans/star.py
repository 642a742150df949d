"""Building the star schema of a panel folder, lazily.

Queries that only need some years push an exact, equivalent year range
onto the raw scan (``cast(year as int) = y`` holds exactly when
``y <= year < y + 1`` for the whole positive years of the panel), so the
Parquet reader skips row groups and, on a year-partitioned table,
whole folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators.model import build_dim, build_fact, fact_with_dim
from yearpanel.sources.tables import PanelSource


def raw_years(raw: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Raw rows whose integer year lies in ``[lo, hi]`` (either end open)."""
    year = F.col("year")
    if lo is not None:
        raw = raw.where(year >= float(lo))
    if hi is not None:
        raw = raw.where(year < float(hi + 1))
    return raw


def raw_year_in(raw: DataFrame, years: Iterable[int]) -> DataFrame:
    """Raw rows whose integer year is one of ``years``."""
    year = F.col("year")
    cond = None
    for y in sorted(set(years)):
        one = (year >= float(y)) & (year < float(y + 1))
        cond = one if cond is None else cond | one
    return raw.where(cond)


class Star:
    """Dimension and fact of one panel folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.source = PanelSource(spark, source_dir)

    @property
    def dim(self) -> DataFrame:
        return build_dim(self.source.countries_raw)

    def fact(
        self, lo: int | None = None, hi: int | None = None, years: Iterable[int] | None = None
    ) -> DataFrame:
        raw = raw_years(self.source.indicators_raw, lo, hi)
        if years is not None:
            raw = raw_year_in(raw, years)
        return build_fact(raw, self.dim)

    def fact_dim(
        self,
        attributes: Iterable[str] = ("region",),
        lo: int | None = None,
        hi: int | None = None,
    ) -> DataFrame:
        raw = raw_years(self.source.indicators_raw, lo, hi)
        return fact_with_dim(raw, self.dim, attributes)
