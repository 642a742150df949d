"""Cut each entity's history of a measure into phases with a straight trend each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import mean_exact, scale_of

TIE = 1e-6  # totals of squared errors that differ by no more count as equal


def _errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared errors of the best line through points i to j - 1, for all i and j."""
    x, y = x - x.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(x.size), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = sxx - sx * sx / n
        error = syy - sy * sy / n - np.where(spread > 0, (sxy - sx * sy / n) ** 2 / spread, 0)
    return np.maximum(error, 0)


def cut_in_phases(x: np.ndarray, y: np.ndarray, phases: int, shortest: int) -> list[int] | None:
    """Where each phase begins, and the end, so that the lines fit best; None if there are too few points.

    Of cuts that fit equally well, the one whose second phase begins earliest is
    taken, then the one whose third does, and so on.
    """
    size = x.size
    if size < phases * shortest:
        return None
    error = _errors(x, y)
    step = np.arange(size + 1)
    error[step[None, :] - step[:, None] < shortest] = np.inf
    rest = [np.where(step == size, 0.0, np.inf)]  # by number of phases left: least error from each point to the end
    for _ in range(phases):
        rest.append((error + rest[-1]).min(1))
    at, spent, cuts = 0, 0.0, [0]
    for left in range(phases - 1, -1, -1):
        total = spent + error[at] + rest[left]
        then = int(np.flatnonzero(total <= rest[phases][0] + TIE)[0])
        spent += error[at, then]
        at = then
        cuts.append(at)
    return cuts


def trend_phases(fact: DataFrame, measure: str = "fertility_rate", phases: int = 3, shortest: int = 5) -> DataFrame:
    """One row for each entity and phase of a measure, with the phase's own least-squares line.

    Columns: country_code, phase (from 1), first_year, last_year, years_used,
    slope_per_decade and start_value, the line's value in the first year. Each
    phase has at least ``shortest`` years with a value; entities with too few
    years give no row. Repeated rows of a year count as their mean.
    """
    yearly = fact.where(F.col(measure).isNotNull()).groupBy("country_code", "year").agg(mean_exact(measure, scale_of(measure)).alias("value"))
    series = yearly.groupBy("country_code").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points"))
    series = series.select("country_code", F.col("points.year").alias("years"), F.col("points.value").alias("values"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["country_code", "phase", "first_year", "last_year", "years_used", "slope_per_decade", "start_value"]
        for batch in batches:
            rows = []
            for code, years, values in zip(*(batch[c].to_pylist() for c in ("country_code", "years", "values")), strict=True):
                x, y = np.array(years, float), np.array(values)
                cuts = cut_in_phases(x, y, phases, shortest) or []
                for phase, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
                    own, mean = x[lo:hi] - x[lo:hi].mean(), y[lo:hi].mean()
                    slope = float(own @ (y[lo:hi] - mean) / (own @ own))
                    rows.append((code, phase, years[lo], years[hi - 1], hi - lo, 10 * slope, float(mean + slope * own[0])))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            types = [pa.string(), *[pa.int32()] * 4, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "country_code string, phase int, first_year int, last_year int, years_used int, slope_per_decade double, start_value double"
    return series.mapInArrow(run, schema)
