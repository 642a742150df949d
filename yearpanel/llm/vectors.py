"""Group vectors that point in nearly the same direction.

Spherical k-means cuts the sphere into cells. Vectors are compared within cells
by blocked matrix products. A vector near the border of a cell is also compared
in the cells beyond it; how near follows from the wanted similarity, so that no
pair is lost to the borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.groups import components, lowest_labels, whole_groups
from yearpanel.llm.storage import saved, shared_folder


def _unit(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and those as rows of length 1."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fit = np.flatnonzero(sizes == dimension)
    flat = column.take(pa.array(fit)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fit), dimension)
    whole = np.isfinite(flat).all(1)
    flat, fit = flat[whole], fit[whole]
    largest = np.abs(flat).max(1, initial=0)
    flat, fit = flat[largest > 0] / largest[largest > 0, None], fit[largest > 0]
    return fit, flat / np.linalg.norm(flat, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Up to k distinct centres of length 1 for rows of length 1."""
    centres = np.unique(x[np.random.default_rng(seed).permutation(len(x))[:k]], axis=0)
    for _ in range(rounds):
        cell = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        norm = np.linalg.norm(sums, axis=1)
        centres = np.where(norm[:, None] > 1e-9, sums / np.maximum(norm, 1e-9)[:, None], centres)
    return np.unique(centres, axis=0)


def _cells(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and a table of the cells it is compared in: its own and those whose border is within reach."""
    near = x @ centres.T
    home = near.argmax(1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[home] if len(centres) <= 64 else np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
    visits = near[np.arange(len(x)), home][:, None] - near <= reach * apart + 1e-9
    visits[np.arange(len(x)), home] = True
    return home, visits


def _pairs(x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of rows of x and y with a cosine of at least ``least``, for some rows of x at a time."""
    short, other = x.astype(np.float32), y.astype(np.float32).T
    for at in range(0, len(x), 512):
        product = short[at : at + 512] @ other
        linked = np.flatnonzero(product.max(1, initial=-1) >= least - 1e-4)  # often few rows
        product = product[linked]
        i, j = np.nonzero(product >= least - 1e-4)
        close = np.flatnonzero(product[i, j] < least + 1e-4)  # too close for short numbers
        i, fit = linked[i] + at, np.ones(i.size, bool)
        for some in np.split(close, range(1 << 16, close.size, 1 << 16)):
            fit[some] = np.einsum("ij,ij->i", x[i[some]], y[j[some]]) >= least
        yield i[fit], j[fit]


def _compare(cell: int, own: np.ndarray, met: np.ndarray, part: dict[str, np.ndarray], visits: pa.Array, x: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Links between the rows ``own``, which belong to the cell, and the rows ``met``, which may be guests.

    Returns rows with links, how many other vectors each is linked with, its own
    copies included, and the row of smallest id that each leads to.
    """
    ids, nodes, home, weight = (part[c] for c in ("id", "node", "home", "weight"))
    flat = visits.take(pa.array(own))
    seen = np.zeros((own.size, int(max(home.max(), cell)) + 1), bool)
    row, to = np.repeat(np.arange(own.size), flat.value_lengths().to_numpy()), flat.flatten().to_numpy()
    seen[row[to < seen.shape[1]], to[to < seen.shape[1]]] = True
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(order.size)
    total, label = np.zeros(ids.size, np.int64), np.arange(ids.size)
    for i, k in _pairs(x[met], x[own], least):
        i, j = met[i], own[k]
        same, guest = i == j, home[i] != cell
        # A pair from two cells may meet in both; it counts in the one of smaller number.
        once = np.where(guest, ~((home[i] < cell) & seen[k, home[i]]), nodes[i] < nodes[j])
        count = same | once & (ids[i] != ids[j])
        i, j, same = i[count], j[count], same[count]
        np.add.at(total, i, weight[j] - same)  # a node is linked with its copies, but for itself
        np.add.at(total, j[~same], weight[i[~same]])
        a, b = label[rank[i]], label[rank[j]]
        if (a != b).any():
            label = lowest_labels(a[a != b], b[a != b], ids.size)[label]
    found = np.flatnonzero(total)
    return found, total[found], order[label[rank[found]]]


def _copies(rows: DataFrame, folder: str) -> DataFrame:
    """Which rows hold equal vectors: ``id``, ``key`` of the vector, ``n`` rows with both, and their ``node``.

    A node has ``weight`` rows and stands for them by its smallest id, ``first``.
    Vectors of an id that has several different ones are nodes of their own, as
    rows that share an id are not linked. Nodes of one row are left out, but for those.
    """
    places = saved(rows.groupBy("id", "key").agg(F.count("*").alias("n")), folder)
    several = places.groupBy("id").agg(F.count("*").alias("keys")).where("keys > 1").select("id", F.lit(True).alias("mixed"))
    places = places.join(several, "id", "left").withColumn("node", F.when(F.col("mixed"), F.xxhash64("key", "id")).otherwise(F.col("key")))
    nodes = saved(places.groupBy("node").agg(F.min("id").alias("first"), F.sum("n").alias("weight")).where("weight > 1"), folder)
    found = places.join(nodes, "node", "left").where("mixed or weight > 1")
    return saved(found.select("id", "key", "n", "node", F.coalesce("first", "id").alias("first"), F.coalesce("weight", "n").alias("weight")), folder)


def link_vectors(
    vectors: DataFrame,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.95,
    cell_rows: int = 2000,
    most_cells: int = 1024,
    sample_rows: int = 20_000,
    block_rows: int = 4096,
    sent_numbers: int = 1 << 25,
) -> DataFrame:
    """For each row ``id``, ``n_links``, ``component_id`` and ``kept``, by cosines of at least ``least``.

    ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest id that links lead to; ``kept`` marks the one representative of each
    group. The centres are fitted to at most ``sample_rows`` vectors; all vectors
    are compared, each with the vectors of its cells in blocks of ``block_rows``.
    A task sends out vectors of about ``sent_numbers`` numbers in all.
    Equal vectors are compared once for all rows that hold them.

    Vectors that are null, empty, zero, hold null or non-finite numbers, or have
    another length than most, link with nothing. So do rows without an id, which
    belong to no component and are not kept. Rows that share an id are not linked
    to each other; their links are added up.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    lengths = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    if lengths is None:
        return alone
    dimension, n = lengths
    sample = rows.where(F.size("vector") == dimension).orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    _, x = _unit(sample["vector"].combine_chunks(), dimension)
    if not len(x):
        return alone
    centres = spark.sparkContext.broadcast(spherical_kmeans(x, min(most_cells, -(-n // cell_rows))))
    reach = float(np.sqrt(2 - 2 * least)) / 2  # of two vectors on both sides of a border, one is as near as this

    folder = shared_folder(spark)
    keyed = rows.where(F.col("id").isNotNull() & (F.size("vector") == dimension)).withColumn("key", F.xxhash64("vector"))
    copies = _copies(keyed.select("id", "key"), folder)
    single = keyed.join(copies.drop("n"), ["id", "key"], "left").where("first is null or first = id")
    single = single.select("id", F.coalesce("node", "key").alias("node"), F.coalesce("weight", F.lit(1)).cast("long").alias("weight"), "vector")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch["node"].to_numpy(), return_index=True)[1]))
            fit, x = _unit(batch["vector"], dimension)
            home, visits = _cells(x, centres.value, reach)
            bounds = np.concatenate([[0], np.cumsum(visits.sum(1))]).astype(np.int32)
            table = pa.ListArray.from_arrays(bounds, np.nonzero(visits)[1])
            given = [batch[c].take(pa.array(fit)) for c in ("id", "node", "weight", "vector")]
            yield pa.RecordBatch.from_arrays([pa.array(home), table, *given], names=["home", "visits", "id", "node", "weight", "vector"])

    kind = vectors.schema[vector].dataType.simpleString()
    placed = saved(single.mapInArrow(place, f"home long, visits array<long>, id long, node long, weight long, vector {kind}"), folder)
    # Of each cell, every block of its own vectors meets every block of all that are compared there, in a task for each two.
    owns, meets = F.count_if(F.col("home") == F.col("cell")) / block_rows, F.count("*") / (4 * block_rows)
    cells = placed.select("home", F.explode("visits").alias("cell")).groupBy("cell").agg(F.ceil(owns).cast("long").alias("owns"), F.ceil(meets).cast("long").alias("meets"))
    # A vector is stored once but sent to each cell it visits, so what is sent decides how many tasks send it.
    sent = placed.select(F.sum(F.size("visits"))).first()[0] or 0
    if (senders := -(-sent * dimension // sent_numbers)) > placed.rdd.getNumPartitions():
        placed = placed.repartition(senders, "node")
    dealt = placed.withColumn("cell", F.explode("visits")).join(F.broadcast(cells.where("owns > 0")), "cell").withColumn("own", F.expr("pmod(xxhash64(node), owns)")).withColumn("met", F.expr("pmod(xxhash64(node, 1), meets)"))
    as_met = "sequence(met, owns * meets - 1, meets)"
    as_own = "sequence(own * meets, own * meets + meets - 1)"
    tasks = dealt.withColumn("pair", F.explode(F.expr(f"if(home = cell, array_union({as_met}, {as_own}), {as_met})")))
    tasks = tasks.withColumn("own", F.expr("home = cell and own = pair div meets")).withColumn("met", F.expr("met = pair % meets"))
    tasks = tasks.withColumn("visits", F.expr("if(own, visits, null)"))  # only asked of a cell's own vectors
    tasks = tasks.select(F.expr("(cell << 40) + pair").alias("task"), "own", "met", "home", "visits", "id", "node", "weight", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            batch = table.combine_chunks().to_batches()[0]
            numbers = batch["task"].to_numpy()
            for lo, hi in zip(starts := np.flatnonzero(np.diff(numbers, prepend=-1)), [*starts[1:], len(numbers)], strict=True):
                part = batch.slice(lo, hi - lo)
                part = part.take(pa.array(np.unique(part["node"].to_numpy(), return_index=True)[1]))
                _, x = _unit(part["vector"], dimension)
                own, met = (np.flatnonzero(part[c].to_numpy(zero_copy_only=False)) for c in ("own", "met"))
                data = {c: part[c].to_numpy() for c in ("id", "node", "home", "weight")}
                found, total, low = _compare(int(numbers[lo]) >> 40, own, met, data, part["visits"], x, least)
                columns = [data["node"][found], data["id"][found], data["weight"][found], total, data["id"][low]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "id", "weight", "total", "low"])

    met = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "node long, id long, weight long, total long, low long")
    links = saved(met, folder)
    groups = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")), folder)
    totals = links.groupBy("node", "id", "weight").agg(F.sum("total").alias("total")).join(groups.withColumnRenamed("node", "id"), "id", "left")
    totals = saved(totals.withColumn("component", F.coalesce("component", "id")), folder)
    alike = copies.where("weight > 1").select("id", "n", "node").join(totals.where("weight > 1").drop("id"), "node")
    linked = totals.where("weight = 1").select("id", "total", "component").union(alike.select("id", F.expr("n * (total + 1 - n)"), "component"))
    linked = linked.groupBy("id").agg(F.sum("total").alias("n"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly alike, with one representative each."""
    return link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
