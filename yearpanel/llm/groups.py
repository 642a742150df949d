"""Groups of rows: whole groups from sorted partitions, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of a partition sorted by an integer key, cut anew so that no key is spread over two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            ready = [*held, batch.slice(0, cut)]
            held = []
            yield pa.Table.from_batches(ready)
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def lowest_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node that links a[i] - b[i] lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of links (a, b): each linked node and the smallest node it reaches.

    Every round ties each node to the smallest neighbour of its neighbourhood
    (alternately seen from the larger and the smaller end), which needs about as
    many rounds as the logarithm of the longest chain. The links shrink towards
    one a node, and each round's are written below ``folder``. No node's
    neighbours are ever gathered in one place; only their minimum is.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder)
    while True:
        # Large star: larger neighbours of a node move to the smallest one around it.
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: smaller neighbours of a node, and itself, move to the smallest of them.
        down = large.where("a <> b").distinct()
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
        now = saved(small.where("a <> b").distinct(), folder)
        # Done when every node has one link, to a node that has none: that is the smallest one it reaches.
        bound = now.groupBy("a").agg(F.count("*").alias("n"))
        if bound.where("n > 1").union(bound.join(now.select(F.col("b").alias("a")), "a", "left_semi")).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
