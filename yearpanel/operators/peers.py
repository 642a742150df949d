"""Entities with the most similar demographic profile.

Profiles are points in a space with one axis a measure. A sample of them, about
as many as the square root of their number, serves as centres; every entity
belongs to the cell of its nearest centre. An entity is then compared only with
the members of the cells around it, the nearest ones first, until enough
candidates are found. The work grows with n times its square root instead of n
squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.operators.learning import latest_profiles
from yearpanel.schemas import HEADCOUNT, MEASURES

PROFILE: tuple[str, ...] = tuple(m for m in MEASURES if m != HEADCOUNT)

BLOCK = 2048  # members of a cell that one task holds while it reads those who visit the cell
VISITS = 8  # an entity sees at least so many cells' worth of others


def standard_profiles(fact: DataFrame, measures: Sequence[str] = PROFILE) -> DataFrame:
    """Each entity's latest values as ``profile``: distances from the mean in standard deviations.

    A missing value, or a measure on which all entities agree, gives 0.
    """
    latest = latest_profiles(fact, measures)
    spread = latest.agg(*(F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("spread")).alias(m) for m in measures)).first()
    axes = [(F.col(m) - spread[m].mean) / spread[m].spread if spread[m].spread else F.lit(0.0) for m in measures]
    return latest.select("country_code", F.array(*(F.coalesce(a, F.lit(0.0)) for a in axes)).alias("profile"))


def as_points(column: pa.Array) -> np.ndarray:
    """Arrays of equal length as rows of a matrix; nulls become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and b, good enough to rank them."""
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small parts, so that distances to all centres fit in memory."""
    for batch in batches:
        yield from (batch.slice(lo, 1024) for lo in range(0, batch.num_rows, 1024))


def _cell_sizes(members: DataFrame, centres: np.ndarray) -> np.ndarray:
    """How many profiles are nearest to each centre."""
    shared = members.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_distances(as_points(part["profile"]), shared.value).argmin(1))], names=["cell"])

    sizes = np.zeros(len(centres), np.int64)
    for cell, size in members.select("profile").mapInArrow(run, "cell long").groupBy("cell").count().collect():  # one row a centre
        sizes[cell] = size
    return sizes


def _dealt_to_cells(points: DataFrame, centres: np.ndarray, sizes: np.ndarray, enough: int) -> DataFrame:
    """Each member once in its own cell, and each visitor in the nearest cells that hold ``enough`` members together.

    Large cells are cut into blocks; a visitor sees them all.
    """
    shared = points.sparkSession.sparkContext.broadcast((centres, sizes, np.maximum(1, -(-sizes // BLOCK))))
    schema = points.withColumns({"cell": F.lit(0).cast("long"), "block": F.lit(0).cast("long"), "visits": F.lit(False)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, sizes, blocks = shared.value
        for part in _in_parts(batches):
            distance = _distances(as_points(part["profile"]), centres)
            member, visitor = (part[c].to_numpy(zero_copy_only=False) for c in ("member", "visitor"))
            inside, own = np.flatnonzero(member), distance.argmin(1)[member]
            near = distance.argsort(1)
            seen = np.cumsum(sizes[near], 1) - sizes[near]  # members of nearer cells
            row, at = np.nonzero((seen < enough) & visitor[:, None])
            cell = near[row, at]
            number = np.concatenate([np.arange(0), *(np.arange(n) for n in blocks[cell])])
            row, cell = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell])
            for rows, cells, block, visits in ((inside, own, part["place"].to_numpy()[member] % blocks[own], False), (row, cell, number, True)):
                columns = [*part.take(pa.array(rows)).columns, pa.array(cells), pa.array(block), pa.array(np.full(rows.size, visits))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return points.mapInArrow(run, schema)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """The members of each block with some of its visitors at a time; members come before visitors."""
    block, held = None, []
    for batch in batches:
        keys = list(zip(batch["cell"].to_pylist(), batch["block"].to_pylist(), batch["visits"].to_pylist(), strict=True))
        edges = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        for lo, hi in zip(edges, [*edges[1:], len(keys)], strict=True):
            cell, number, visits = keys[lo]
            if (cell, number) != block:
                block, held = (cell, number), []
            if not visits:
                held.append(batch.slice(lo, hi - lo))
            elif held:
                members = pa.Table.from_batches(held).combine_chunks()
                yield from ((members, batch.slice(at, min(1024, hi - at))) for at in range(lo, hi, 1024))


def compared_nearby(points: DataFrame, compare: Callable[[pa.Table, pa.RecordBatch], pa.RecordBatch], schema: str, least: int) -> DataFrame:
    """What ``compare`` finds between visitors and the members around them, at least ``least`` for each if there are so many.

    ``points`` has a ``profile`` to go by, the flags ``member`` and ``visitor``, a
    hash ``place``, and whatever else ``compare`` needs. It is read several times.
    """
    members = points.where("member")
    n = members.count()
    if not n:
        return points.sparkSession.createDataFrame([], schema)
    n_cells = int(np.ceil(np.sqrt(n)))
    sampled = members.orderBy("place", "profile").limit(n_cells).select("profile").toArrow()
    centres = as_points(sampled["profile"].combine_chunks())
    met = _dealt_to_cells(points, centres, _cell_sizes(members, centres), max(VISITS * n_cells, least))
    met = met.repartition("cell", "block").sortWithinPartitions("cell", "block", "visits")
    return met.mapInArrow(lambda batches: (compare(*m) for m in _meetings(batches)), schema)


def _nearest(members: pa.Table, visitors: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """For each visitor, the k nearest members but itself."""
    points, codes = as_points(members["profile"].chunk(0)), members["country_code"].to_numpy()
    visitor, own = visitors["country_code"].to_numpy(zero_copy_only=False), as_points(visitors["profile"])
    distance = np.where(visitor[:, None] == codes, np.inf, _distances(own, points))
    best = np.argpartition(distance, min(k, codes.size) - 1, 1)[:, :k]
    row, column = np.repeat(np.arange(visitor.size), best.shape[1]), best.ravel()
    other = np.isfinite(distance[row, column])
    row, column = row[other], column[other]
    exact = np.sqrt(((own[row] - points[column]) ** 2).sum(1))
    return pa.RecordBatch.from_arrays([pa.array(visitor[row], pa.string()), pa.array(codes[column], pa.string()), pa.array(exact)], names=["country_code", "peer_code", "distance"])


def peer_entities(profiles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` entities nearest to each by ``profile``: country_code, rank, peer_code, distance.

    Distances are exact. Now and then a peer just beyond the visited cells is
    missed and a slightly farther one takes its place. Every entity gets k peers,
    or all others if there are fewer. ``profiles`` is read several times; it has
    one short row an entity.
    """
    points = profiles.select("country_code", "profile", F.lit(True).alias("member"), F.lit(True).alias("visitor"), F.xxhash64("country_code").alias("place"))
    found = compared_nearby(points, lambda members, visitors: _nearest(members, visitors, k), "country_code string, peer_code string, distance double", k + 1)
    rank = F.expr("row_number() over (partition by country_code order by distance, peer_code)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("country_code", "rank", "peer_code", "distance")
