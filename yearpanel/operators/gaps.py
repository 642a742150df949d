"""Estimates for the values a panel lacks.

A straight line between the nearest known values misses every bend of a series.
The measures of an entity bend together, and its values run on smoothly, so the
estimate is the line plus the bend that other measures and smooth curves through
the known values hint at. How much each hint counts is fitted over all entities,
on spans of years hidden for the purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import mean_exact, scale_of
from yearpanel.schemas import HEADCOUNT, MEASURES

CURVES = ((1, 8), (3, 12))  # degree of a curve, and years on both sides of a gap that it is fitted to
SHIFTS = (-25, -15, -10, 10, 15, 20)  # where spans for fitting begin, in years from the first tested year
HINTS = len(MEASURES) - 1 + len(CURVES)


def _hints(x: np.ndarray, full: np.ndarray, own: int, known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """In the ``wanted`` years, how far other measures and smooth curves leave a straight line between the ``known`` ones."""
    at, rows = np.flatnonzero(known), np.flatnonzero(wanted)
    after = np.searchsorted(at, rows)
    lo, hi = at[np.maximum(after - 1, 0)], at[np.minimum(after, at.size - 1)]
    part = ((x[rows] - x[lo]) / np.maximum(x[hi] - x[lo], 1)).clip(0, 1)[:, None]
    line = (1 - part) * full[lo] + part * full[hi]
    curves = np.zeros((rows.size, len(CURVES)))
    for gap in np.unique(after):  # years between the same two known ones
        inside = np.flatnonzero(after == gap)
        begin, end = x[lo[inside[0]]], x[hi[inside[0]]]
        for i, (degree, reach) in enumerate(CURVES):
            near = at[(x[at] > begin - reach) & (x[at] < end + reach)]
            if min((x[near] <= begin).sum(), (x[near] >= end).sum()) >= 3:
                powers = np.vander(np.concatenate([x[near], x[rows[inside]]]) - (begin + end) / 2, degree + 1)
                fit = np.linalg.lstsq(powers[: near.size], full[near, own])[0]
                curves[inside, i] = powers[near.size :] @ fit - line[inside, own]
    return np.hstack([np.delete(full[rows] - line, own, 1), curves])


def _entities(batches: Iterator[pa.RecordBatch], first: int, last: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each entity's code, years, values by year and measure, the same without holes, and each measure's unit.

    Headcounts are measured in the entity's own size, taken from years outside
    the tested ones where it can be.
    """
    for batch in batches:
        for code, points in zip(batch["country_code"].to_pylist(), batch["points"].to_pylist(), strict=True):
            x = np.array([p["year"] for p in points], float)
            values = np.array([p["values"] for p in points], float)
            unit = np.ones(len(MEASURES))
            people = values[:, MEASURES.index(HEADCOUNT)]
            for chosen in (people[(x < first) | (x > last)], people):
                if np.nansum(chosen) > 0:
                    unit[MEASURES.index(HEADCOUNT)] = np.nanmean(chosen)
                    break
            full = np.zeros_like(values)
            for j, column in enumerate((values / unit).T):
                has = np.flatnonzero(~np.isnan(column))
                if has.size:
                    full[:, j] = np.interp(x, x[has], column[has])
            yield code, x, values, full, unit


def _weights(series: DataFrame, first: int, last: int) -> np.ndarray:
    """For each measure, how much each hint counts: least squares over all entities, without the tested years."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(MEASURES), HINTS, HINTS + 1))
        for _, x, values, full, _ in _entities(batches, first, last):
            tested = (x >= first) & (x <= last)
            for own in range(len(MEASURES)):
                has = ~np.isnan(values[:, own]) & ~tested
                for shift in SHIFTS:
                    hidden = has & (x >= first + shift) & (x <= last + shift)
                    known = has & ~hidden
                    if hidden.any() and known.any():
                        hints = _hints(x, full, own, known, hidden)
                        missed = full[hidden, own] - np.interp(x[hidden], x[known], full[known, own])
                        sums[own] += hints.T @ np.column_stack([hints, missed])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    total = np.zeros((len(MEASURES), HINTS, HINTS + 1))
    for place, value in series.mapInArrow(run, "place long, total double").groupBy("place").sum("total").collect():  # one row a pair of hints
        total.flat[place] = value
    weights = np.zeros((len(MEASURES), HINTS))
    for own, sums in enumerate(total):
        spread = np.sqrt(np.diag(sums[:, :-1]))
        used = np.flatnonzero(spread > 0)
        products = sums[np.ix_(used, used)] / np.outer(spread[used], spread[used])
        weights[own, used] = np.linalg.solve(products + 1e-3 * np.eye(used.size), sums[used, -1] / spread[used]) / spread[used]
    return weights


def missing_value_estimates(fact: DataFrame, first: int = 1990, last: int = 1999) -> DataFrame:
    """An estimate for every value that an entity's years lack, and for known ones as a test.

    Columns: country_code, measure, year, kind, actual, interpolated, estimate.
    A ``gap`` is a year that has rows but no value; its ``actual`` is null. A
    ``test`` is a known value from ``first`` to ``last``, judged as if all the
    entity's values of that measure in these years were missing. ``interpolated``
    lies on the straight line between the nearest known values, or is the nearest
    one beyond the first or last. A measure without any known value gives no rows.
    Repeated rows of a year count as their mean.
    """
    yearly = fact.groupBy("country_code", "year").agg(*(mean_exact(m, scale_of(m)).alias(m) for m in MEASURES))
    spark = fact.sparkSession
    # Few bytes but much work an entity, so these partitions aren't to be merged by size.
    yearly = yearly.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), "country_code")
    points = F.struct("year", F.array(*(F.col(m).cast("double") for m in MEASURES)).alias("values"))
    series = yearly.groupBy("country_code").agg(F.sort_array(F.collect_list(points)).alias("points"))  # one short row an entity
    weights = spark.sparkContext.broadcast(_weights(series, first, last))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, x, values, full, unit in _entities(batches, first, last):
            tested = (x >= first) & (x <= last)
            for own, measure in enumerate(MEASURES):
                y = values[:, own]
                has = ~np.isnan(y)
                for kind, wanted, known in (("gap", ~has, has), ("test", has & tested, has & ~tested)):
                    if not (wanted.any() and known.any()):
                        continue
                    line = np.interp(x[wanted], x[known], y[known])
                    bend = _hints(x, full, own, known, wanted) @ weights.value[own]
                    n = line.size
                    columns = [pa.array([code] * n), pa.array([measure] * n), pa.array(x[wanted].astype(np.int32)), pa.array([kind] * n)]
                    columns += [pa.array(y[wanted], from_pandas=True), pa.array(line), pa.array(line + unit[own] * bend)]
                    yield pa.RecordBatch.from_arrays(columns, names=["country_code", "measure", "year", "kind", "actual", "interpolated", "estimate"])

    return series.mapInArrow(run, "country_code string, measure string, year int, kind string, actual double, interpolated double, estimate double")
