"""Remove passages that occur earlier in the corpus, word for word.

Windows of words are compared by level-wise doubling. Short windows come first:
a long window can only be repeated if the short ones inside it are. Of each
window only one part, the one with the smallest hash, is looked up; equal
windows choose equal parts. What is repeated at one length is looked up again
at twice that length, until the full length is reached or nothing is left.
Full windows are looked up whole: a common phrase in different surroundings
brings no texts together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.words import SPACED, Words, free_name, mixed, small_batches, utf8, windows, words_of

_NO_ID = -(2**63)  # stands for a null id
_RUN_BITS = 12  # a run of windows is packed into one number: first word, then how many


def _pack(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    return at << _RUN_BITS | size


def _unpack(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first window and count of all runs in a list column."""
    runs = runs.fill_null([]) if runs.null_count else runs
    packed = runs.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
    return row, packed >> _RUN_BITS, packed & ((1 << _RUN_BITS) - 1)


def _covered(words: Words, runs: pa.Array, reach: int) -> np.ndarray:
    """Which words lie in the runs of their text, each run ``reach`` - 1 words longer than packed."""
    row, at, size = _unpack(runs)
    edge = np.zeros(words.hash.size + 1, np.int64)
    lo = np.minimum(words.first[row] + at, words.first[row + 1])
    np.add.at(edge, lo, 1)
    np.add.at(edge, np.minimum(lo + size + reach - 1, words.first[row + 1]), -1)
    return np.cumsum(edge[:-1]) > 0


def _smallest_part(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each window, where its part of ``length`` words with the smallest hash begins."""
    parts = windows(hashes, length)
    if parts.size < window - length + 1:
        return np.empty(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(parts, window - length + 1)
    return inside.argmin(1) + np.arange(len(inside))


def _runs(start: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Where runs of successive windows of equal group begin, and the end; none is longer than ``most``."""
    new = np.ones(start.size + 1, bool)
    new[1:-1] = (np.diff(start) != 1) | (np.diff(group) != 0)
    begins = np.flatnonzero(new)
    if start.size and np.diff(begins).max() > most:
        new[:-1] |= (np.arange(start.size) - np.repeat(begins[:-1], np.diff(begins))) % most == 0
        begins = np.flatnonzero(new)
    return begins


def _lookups(ids: np.ndarray, words: Words, alive: np.ndarray, length: int, window: int) -> pa.RecordBatch:
    """Parts of ``length`` words to look up: key, document, windows that stand for the part, and whether it is repeated here."""
    start = np.flatnonzero(alive & (words.room() >= window))
    part = _smallest_part(words.hash, length, window)[start] if start.size else start
    begins = _runs(start, part, (1 << _RUN_BITS) - 1)
    head = start[begins[:-1]]
    key = windows(words.hash, length)[part[begins[:-1]]] if start.size else np.empty(0, np.uint64)
    text = words.text_of[head] if head.size else head
    # Of equal parts in one batch the first is looked up for all; so no key has more rows than there are batches.
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    again = np.ones(key.size, bool)
    again[first] = False
    sure = again.copy()
    sure[first] = count > 1
    key = np.where(again, mixed(key + head.astype(np.uint64)), key)
    run = _pack(head - words.first[text], np.diff(begins))
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[text]), pa.array(run), pa.array(sure)], names=["key", "id", "run", "sure"])


def _places(ids: np.ndarray, words: Words, alive: np.ndarray, window: int) -> pa.RecordBatch:
    """Full windows by their hash, each only at its smallest place in this batch, and runs of those that thereby are repeats."""
    start = np.flatnonzero(alive & (words.room() >= window))
    text = words.text_of[start] if start.size else start
    full = windows(words.hash, window)[start] if start.size else np.empty(0, np.uint64)
    at = start - words.first[text]
    later = _later(full, ids[text], at)
    begins = _runs(start, np.where(later, -1 - text, start), (1 << _RUN_BITS) - 1)
    head = begins[:-1]
    key = np.where(later[head], mixed(full[head] + start[head].astype(np.uint64)), full[head])
    run = _pack(at[head], np.diff(begins))
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[text[head]]), pa.array(run), pa.array(later[head])], names=["key", "id", "run", "sure"])


def _later(full: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows occur at a smaller place too; places are equal where rows share an id."""
    order = np.lexsort((at, ids, full))
    head = np.ones(order.size, bool)
    head[1:] = np.diff(full[order]) != 0
    least = order[np.flatnonzero(head)][np.cumsum(head) - 1] if order.size else order
    later = np.zeros(order.size, bool)
    later[order] = (ids[order] != ids[least]) | (at[order] != at[least])
    return later


def _rows(docs: DataFrame, id: str, text: str, keep: list[str]) -> DataFrame:
    """The same three columns for every pass, so that Spark can use one shuffle of the texts for all of them."""
    key = F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID))
    return docs.select(key.alias("id"), F.col(text).cast("string").alias("text"), F.struct(F.lit(0), *keep).alias("row"))


def repeated_runs(rows: DataFrame, window: int, first_length: int) -> DataFrame:
    """Documents with repeats: ``id`` and ``runs``, packed runs of windows that occur earlier in the corpus."""
    lengths = [first_length << i for i in range(window) if first_length << i < window] or [max(1, window // 2)]

    def level(alive: DataFrame | None, work: Callable[[np.ndarray, Words, np.ndarray], pa.RecordBatch]) -> DataFrame:
        everything = alive is None
        source = rows.select("id", "text") if everything else rows.join(alive, "id")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                words, ids = words_of(batch["text"], SPACED, lower=False), batch["id"].to_numpy()
                left = np.repeat(ids != _NO_ID, words.counts) if everything else _covered(words, batch["runs"], 1)
                yield work(ids, words, left)

        return source.mapInArrow(run, "key long, id long, run long, sure boolean")

    gathered = lambda df: df.groupBy("id").agg(F.collect_list("run").alias("runs"))
    alive = None
    for length in lengths:
        found = level(alive, partial(_lookups, length=length, window=window))
        found = found.withColumn("n", F.expr("count(*) over (partition by key)"))
        alive = gathered(found.where("sure or n > 1"))
    # Each batch gives a window once, so that even the most common one has no more rows than there are batches.
    full = level(alive, partial(_places, window=window))
    return gathered(full.withColumn("place", F.expr("rank() over (partition by key order by id, run)")).where("sure or place > 1"))


def _kept(texts: pa.Array, runs: pa.Array, window: int, one_blank: bool) -> pa.StructArray:
    """The texts without the words of repeated windows."""
    words = words_of(texts, SPACED, lower=False)
    gone = _covered(words, runs, window)
    data, text_at = utf8(texts)
    data, last = data.copy(), np.zeros(gone.size, bool)
    edge = np.zeros(data.size + 1, np.int64)
    if one_blank:  # kept words and the byte after each, but for the last of a text
        stay = np.flatnonzero(~gone)
        last = np.ones(stay.size, bool)
        last[:-1] = np.diff(words.text_of[stay]) != 0
        np.add.at(edge, words.start[stay], 1)
        np.add.at(edge, words.end[stay] + ~last, -1)
        data[words.end[stay[~last]]] = 0x20
        keep = np.cumsum(edge[:-1]) > 0
    else:  # all but removed words and the white space after each
        drop = np.flatnonzero(gone)
        after = np.append(words.start, data.size)[1:]
        np.add.at(edge, words.start[drop], 1)
        np.add.at(edge, np.minimum(after, text_at[words.text_of + 1])[drop], -1)
        keep = np.cumsum(edge[:-1]) == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[text_at].astype(np.int32)
    kept = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data[keep]))
    removed = np.concatenate([[0], np.cumsum(gone)])
    n_removed = removed[words.first[1:]] - removed[words.first[:-1]]
    return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), pa.array(n_removed, pa.int64()), kept], names=["n_words", "n_removed", "text"])


def cut_repeats(
    docs: DataFrame,
    *,
    keep: list[str],
    id: str = "doc_id",
    text: str = "text",
    window: int = 20,
    first_length: int = 5,
    one_blank: bool = False,
    name: str = "cut",
) -> DataFrame:
    """Columns ``keep`` of docs and, in the column ``name``, each text without repeated passages.

    A word goes if it lies in ``window`` successive words that also begin at an
    earlier place: in a document of smaller id, or further up in the same one.
    All windows are judged on the texts as given, so the first occurrence stays
    whole. The struct holds ``n_words``, ``n_removed`` and the remaining
    ``text``, with its own white space or, by ``one_blank``, single blanks.

    Null texts are empty. Texts shorter than a window stay as they are. Rows
    without an id take no part and keep their text. Rows that share an id count
    as one document: a repeat found in one of them is cut from all.
    """
    rows = _rows(docs, id, text, keep)
    source = rows.join(repeated_runs(rows, window, first_length), "id", "left")
    row_type = source.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["row"], _kept(batch["text"], batch["runs"], window, one_blank)], names=["row", "cut"])

    made = source.mapInArrow(run, f"row {row_type}, cut struct<n_words: bigint, n_removed: bigint, text: string>")
    return made.select(*(F.col("row")[c].alias(c) for c in keep), F.col("cut").alias(name))


def without_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text", **options: object) -> DataFrame:
    """The documents with their columns, each text without the passages that earlier ones have."""
    name = free_name(docs, "cut")
    cut = cut_repeats(docs, keep=docs.columns, id=id, text=text, name=name, **options)
    return cut.withColumn(text, F.col(name)["text"]).drop(name)


def repeated_passages_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document earlier documents already have, and what is left without them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return cut_repeats(docs, keep=["doc_id"], one_blank=True).select(
        "doc_id", F.col("cut.n_words"), F.col("cut.n_removed"), F.sha2("cut.text", 256).alias("kept_sha256")
    )
