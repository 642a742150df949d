"""Entities whose age structure a generation ago was most like another's today.

An entity's recent years are one point, and every stretch of as many years in
another's past is one, too. Only stretches near a point are compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import mean_exact, scale_of
from yearpanel.operators.peers import as_points, compared_nearby
from yearpanel.schemas import AGE_SHARES

AT_ONCE = 128  # entities whose stretches a task cuts at a time: each has one for every lead


def _filled(stretch: np.ndarray) -> np.ndarray:
    """Years by shares without holes: from the years around, or an even share where there are none."""
    out, step = np.full(stretch.shape, 100 / stretch.shape[1]), np.arange(len(stretch))
    for share, column in zip(out.T, stretch.T, strict=True):
        has = np.flatnonzero(~np.isnan(column))
        if has.size:
            share[:] = np.interp(step, has, column[has])
    return out


def _cut(batches: Iterator[pa.RecordBatch], first: int, last: int, years: int, leads: range, pairs: int) -> Iterator[pa.RecordBatch]:
    """All stretches of some entities at a time, so that a task's memory does not grow with their number."""
    for batch in (b.slice(lo, AT_ONCE) for b in batches for lo in range(0, b.num_rows, AT_ONCE)):
        codes, found, values, profiles = [], [], [], []
        for code, points in zip(batch["country_code"].to_pylist(), batch["points"].to_pylist(), strict=True):
            history = np.full((last - first + 1, len(AGE_SHARES)), np.nan)
            for p in points:
                history[p["year"] - first] = p["shares"]
            for lead in (0, *leads):
                stretch = history[len(history) - lead - years : len(history) - lead]
                if (~np.isnan(stretch)).sum() >= pairs:
                    codes.append(code)
                    found.append(lead)
                    values.append(stretch.ravel())
                    profiles.append(_filled(stretch).ravel())
        columns = [pa.array(codes, pa.string()), pa.array(found, pa.int32()), *(pa.array(c, pa.list_(pa.float64())) for c in (values, profiles))]
        yield pa.RecordBatch.from_arrays(columns, names=["country_code", "lead_years", "shares", "profile"])


def _stretches(fact: DataFrame, last: int, years: int, leads: range, pairs: int) -> DataFrame:
    """Each entity's last ``years`` years (lead 0) and those of every lead before, if they hold ``pairs`` values or more."""
    first = last - years + 1 - leads[-1]
    rows = fact.where(F.col("year").between(first, last)).groupBy("country_code", "year").agg(*(mean_exact(m, scale_of(m)).alias(m) for m in AGE_SHARES))
    series = rows.groupBy("country_code").agg(F.collect_list(F.struct("year", F.array(*AGE_SHARES).alias("shares"))).alias("points"))  # one a year

    return series.mapInArrow(lambda batches: _cut(batches, first, last, years, leads, pairs), "country_code string, lead_years int, shares array<double>, profile array<double>")


def _closest(members: pa.Table, visitors: pa.RecordBatch, pairs: int, k: int = 4) -> pa.RecordBatch:
    """For each visitor, a few stretches of others with the least mean squared difference over values both have."""
    past, now = as_points(members["shares"].chunk(0)), as_points(visitors["shares"])
    codes, own = members["country_code"].to_numpy(), visitors["country_code"].to_numpy(zero_copy_only=False)
    a, b = np.nan_to_num(now), np.nan_to_num(past)
    in_a, in_b = (~np.isnan(now)).astype(float), (~np.isnan(past)).astype(float)
    shared = in_a @ in_b.T
    total = a**2 @ in_b.T + in_a @ (b**2).T - 2 * a @ b.T
    distance = np.where((shared >= pairs) & (own[:, None] != codes), total / np.maximum(shared, 1), np.inf)
    best = np.argpartition(distance, min(k, codes.size) - 1, 1)[:, :k]
    row, column = np.repeat(np.arange(own.size), best.shape[1]), best.ravel()
    fit = np.isfinite(distance[row, column])
    row, column = row[fit], column[fit]
    exact = np.sqrt(np.nansum((now[row] - past[column]) ** 2, 1) / shared[row, column])
    lead = members["lead_years"].chunk(0).take(pa.array(column))
    return pa.RecordBatch.from_arrays([pa.array(own[row], pa.string()), pa.array(codes[column], pa.string()), lead, pa.array(exact)], names=["country_code", "forerunner_code", "lead_years", "distance"])


def forerunner_entities(fact: DataFrame, last: int = 2023, years: int = 20, leads: range = range(25, 45), pairs: int = 30) -> DataFrame:
    """For each entity, the other one and the lead in years at which its age shares were most alike.

    Columns: country_code, forerunner_code, lead_years and distance, the root of
    the mean squared difference between the entity's shares in the ``years`` up
    to ``last`` and the forerunner's ``lead_years`` earlier. Only values that both
    have count, and at least ``pairs`` of them are needed; entities without such a
    comparison have no row. Distances are exact; now and then a slightly closer
    forerunner beyond the compared ones is missed. Of equals, the smallest code and
    lead are taken. Repeated rows of a year count as their mean.
    """
    stretches = _stretches(fact, last, years, leads, pairs)
    now = F.col("lead_years") == 0
    points = stretches.select("*", (~now).alias("member"), now.alias("visitor"), F.xxhash64("country_code", "lead_years").alias("place"))
    schema = "country_code string, forerunner_code string, lead_years int, distance double"
    found = compared_nearby(points, lambda members, visitors: _closest(members, visitors, pairs), schema, 4 * len(leads))
    best = found.groupBy("country_code").agg(F.min(F.struct("distance", "forerunner_code", "lead_years")).alias("best"))
    return best.select("country_code", "best.forerunner_code", "best.lead_years", "best.distance")
