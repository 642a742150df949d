"""Group documents whose word shingles are nearly the same, by the chosen-path join.

Every distinct set of shingles has a sketch of minwise hashes. Random trees cut
the documents up by these: a node chooses places of the sketch, and documents
that agree there stay together in a child. Nodes that have become small are
compared exhaustively, large ones are cut further, unless most of their documents
are near copies of one of them: such a node would never split and is a cluster as
it is. Each tree may part a pair, so independent trees are repeated until nearly
no pair is parted by all.

What the trees find are clusters of candidates. Within these the whole sets are
compared, so no link rests on a sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.groups import components, lowest_labels, whole_groups
from yearpanel.llm.storage import saved, shared_folder
from yearpanel.llm.words import annotated, free_name, mixed, small_batches, windows, words_of

PLACES = 128  # minwise hashes in a sketch
TREES = 10
SMALL_NODE = 128  # documents that are compared exhaustively
DEEPEST = 5  # what still agrees after so many choices is taken for candidates without comparison
BLOCK = 512  # documents of a cluster whose whole sets are compared in one task

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``length`` words as sorted hashes; of a shorter text, all its words as one run."""
    words = words_of(texts)
    runs = windows(words.hash, length)
    for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
        yield np.unique(runs[lo : hi - length + 1]) if hi - lo >= length else windows(words.hash[lo:hi], hi - lo) if hi > lo else np.empty(0, np.uint64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Minwise hashes of a set; those of two sets agree as often as the sets are similar."""
    least = np.full(PLACES, 2**64 - 1, np.uint64)
    for at in range(0, shingles.size, 4096):
        np.minimum(least, (_MULTIPLIERS[:, None] * shingles[at : at + 4096]).min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketches(docs: DataFrame, id: str, text: str, length: int) -> DataFrame:
    """Documents with the size of their set, two hashes of it, and the sketch whole and with one byte a place."""

    def work(texts: pa.Array) -> pa.Array:
        rows = []
        for s in shingle_sets(texts, length):
            sketch = _sketch(s)
            rows.append((s.size, int(s.sum()), int(mixed(s).sum()), sketch.tobytes(), sketch.astype(np.uint8).tobytes()) if s.size else (0, 0, 0, None, None))
        n, one, two, whole, small = zip(*rows, strict=True)
        signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), signed(one), signed(two), pa.array(whole, pa.binary()), pa.array(small, pa.binary())], names=["n", "one", "two", "sketch", "small"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return annotated(rows, "text", ["id"], "set", "struct<n: bigint, one: bigint, two: bigint, sketch: binary, small: binary>", work).select("id", "set.*")


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.array([np.frombuffer(x, kind) for x in column.to_pylist()]).reshape(len(column), PLACES)


def _children(rows: DataFrame, similarity: float, root: bool) -> DataFrame:
    """The nodes (node, id) that documents of (node, id, sketch) go to next.

    A node chooses one place of the sketch and, now and then, a second, so that
    a pair of the given similarity meets in one child on average.
    """
    second = np.uint64(int(min(1.0, 1 / similarity - 1) * (2**64 - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketch = batch["id"].to_numpy(), _matrix(batch["sketch"], np.uint32)
            for tree in range(TREES if root else 1):
                node = np.full(ids.size, tree + 1, np.uint64) if root else batch["node"].to_numpy().view(np.uint64)
                twice = np.flatnonzero(mixed(node + np.uint64(2)) < second)
                for salt, own in ((0, np.arange(ids.size)), (1, twice)):
                    place = mixed(node[own] * np.uint64(4) + np.uint64(salt)) % np.uint64(PLACES)
                    value = sketch[own, place.astype(np.int64)]
                    child = mixed(mixed(node[own] + (place << np.uint64(32))) + value)
                    yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), pa.array(ids[own])], names=["node", "id"])

    return rows.mapInArrow(run, "node long, id long")


def _compared(rows: DataFrame, least: float) -> DataFrame:
    """Candidate links (a, b) within nodes of (node, id, small), by all pairs of sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, ids, small = table["node"].to_numpy(), table["id"].to_numpy(), _matrix(table["small"].combine_chunks(), np.uint8)
            a, b = [], []
            apart = 1
            at = np.arange(node.size - 1)
            while (at := at[: np.searchsorted(at, node.size - apart)])[(same := node[at] == node[at + apart])].size:
                at = at[same]
                alike = at[(small[at] == small[at + apart]).mean(1) >= least]
                a.append(alike)
                b.append(alike + apart)
                apart += 1
            if a:
                label = lowest_labels(np.concatenate(a), np.concatenate(b), node.size)
                own = np.flatnonzero(label != np.arange(node.size))
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[label[own]])], names=["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def _copies(rows: DataFrame, least: float) -> DataFrame:
    """The nodes of (node, small, pivot) most of whose sketches are like that of the pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = (_matrix(batch["small"], np.uint8) == _matrix(batch["pivot"], np.uint8)).mean(1) >= least
            node, at = np.unique(batch["node"].to_numpy(), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.bincount(at, np.where(alike, 1, -1)).astype(np.int64))], names=["node", "more"])

    return rows.mapInArrow(run, "node long, more long").groupBy("node").agg(F.sum("more").alias("more")).where("more > 0").select("node")


def _candidates(sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Links (a, b) between distinct sets (id, sketch, small) that join all similar ones, and some others."""
    least = similarity - 4 * float(np.sqrt(similarity * (1 - similarity) / PLACES))
    members, links, nodes = [], [], saved(_children(sets.select("id", "sketch"), similarity, root=True), folder)
    for depth in range(1, DEEPEST + 1):
        first = F.min(F.struct(F.xxhash64("node", "id"), "id"))["id"]  # any document, but another one in each tree
        sizes = saved(nodes.groupBy("node").agg(F.count("*").alias("size"), first.alias("first")).where("size > 1"), folder)
        small, large = sizes.where(F.col("size") <= SMALL_NODE), sizes.where(F.col("size") > SMALL_NODE)
        members.append(nodes.join(small.select("node"), "node").select("node", "id"))
        if large.isEmpty():
            break
        whole = large
        if depth < DEEPEST:
            pivots = large.join(sets.select(F.col("id").alias("first"), F.col("small").alias("pivot")), "first").select("node", "pivot")
            beside = nodes.join(pivots, "node").join(sets.select("id", "small"), "id").select("node", "small", "pivot")
            copies = saved(_copies(beside, least), folder)
            whole = large.join(copies, "node")
        links.append(nodes.join(whole, "node").select(F.col("id").alias("a"), F.col("first").alias("b")))
        if depth < DEEPEST:
            left = nodes.join(large.select("node").join(copies, "node", "left_anti"), "node").join(sets.select("id", "sketch"), "id")
            nodes = saved(_children(left.select("node", "id", "sketch"), similarity, root=False), folder)
    # The small nodes of all depths are compared in one go.
    compared = _compared(reduce(DataFrame.union, members).join(sets.select("id", "small"), "id").select("node", "id", "small"), least)
    return reduce(DataFrame.union, links, compared)


def _links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets that share at least ``percent`` of their union."""
    size = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(size.size), size)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    column, owner = number[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((size.size, size.size), np.float32)
    for at in range(0, int(number[-1]) + 1, 8192):
        lo, hi = np.searchsorted(column, [at, at + 8192])
        part = np.zeros((size.size, min(8192, int(number[-1]) + 1 - at)), np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        common += part @ part.T
    union = size[:, None] + size[None] - common
    return np.nonzero(np.triu(100 * common.astype(np.float64) >= percent * union, 1))


def _confirmed(docs: DataFrame, clusters: DataFrame, id: str, text: str, length: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) between documents of the same cluster, by their whole sets."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # Written first, so that its size is known: while it is small enough to broadcast, no text is shuffled.
    placed = saved(clusters.join(sizes, "component").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")), folder)
    rows = docs.select(F.col(id).cast("long").alias("node"), F.col(text).cast("string").alias("text")).join(placed, "node")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"], length)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "component", "block", "blocks")), sets], names=["node", "component", "block", "blocks", "set"])

    sets = rows.mapInArrow(cut, "node long, component long, block long, blocks long, set binary")
    task = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    met = sets.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)"))).select(task.alias("task"), "node", "set")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, ids, found = table["task"].to_numpy(), table["node"].to_numpy(), table["set"].to_pylist()
            starts = np.flatnonzero(np.concatenate([[True], np.diff(task) != 0]))
            a, b = [], []
            for lo, hi in zip(starts, [*starts[1:], task.size], strict=True):
                i, j = _links([np.frombuffer(x, np.uint64) for x in found[lo:hi]], percent)
                if i.size:
                    label = lowest_labels(i, j, hi - lo)
                    own = np.flatnonzero(label != np.arange(hi - lo))
                    a.append(ids[lo + own])
                    b.append(ids[lo + label[own]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return met.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """For each document ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the sets of their runs of ``length`` words have at
    least ``percent`` of the union in common. ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document that bears it. Words are
    separated by ASCII white space; ASCII capitals count as small letters.

    Texts without words, null ones included, are linked with nothing and kept.
    A text with fewer words than a run is one run. Rows without an id are left
    out of the result; rows that share an id count as one document.
    """
    folder = shared_folder(docs.sparkSession)
    rows = saved(_sketches(docs, id, text, length), folder)
    # Of equal sets only the one with the smallest id goes into the trees.
    first = rows.where("n > 0").groupBy("one", "two", "n").agg(F.min(F.struct("id", "sketch", "small")).alias("first"))
    distinct = saved(first.select("one", "two", "n", "first.*"), folder)
    clusters = components(_candidates(distinct, percent / 100, folder), folder)
    groups = components(_confirmed(docs, clusters, id, text, length, percent, folder), folder)
    same = distinct.select("one", "two", "n", F.col("id").alias("node")).join(groups, "node", "left")
    same = same.select("one", "two", "n", F.coalesce("component", "node").alias("component"))
    found = rows.select("id", "n", "one", "two").join(same, ["one", "two", "n"], "left").groupBy("id").agg(F.max("n").alias("n_shingles"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return found.select("id", "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, *, id: str = "doc_id", **options: object) -> DataFrame:
    """One document of each group of near copies, with all its columns; rows without an id stay."""
    name = free_name(docs, "near_copy")
    copies = group_near_duplicates(docs, id=id, **options).where("not kept").select(F.col("id").alias(name))
    return docs.join(copies, F.col(id).cast("long") == F.col(name), "left_anti")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of three words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return group_near_duplicates(docs, length=3, percent=85).withColumnRenamed("id", "doc_id")
