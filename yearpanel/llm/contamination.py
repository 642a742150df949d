"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents is a shard with its own suffix array over words. The
benchmark's suffixes are looked up in every shard by binary search, which gives
all places where a passage occurs word for word. The documents never move: only
the benchmark is sent out, in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.words import ALPHANUMERIC, Words, annotated, free_name, words_of

REPORT = """struct<n_words: bigint, n_hit: bigint, contaminated: boolean, items: array<string>,
matches: array<struct<item: string, item_at: int, doc_at: int, n_words: int>>>"""


@dataclass
class Passages:
    """Windows of equal length of some benchmark items, sorted for lookup."""

    length: int
    vocabulary: np.ndarray  # hashes of all words in them
    keys: np.ndarray  # each distinct window as word numbers, as bytes that sort alike
    first: np.ndarray  # key k stands at places first[k] up to first[k + 1]
    item: np.ndarray  # by place: the item's number
    at: np.ndarray  # by place: the window's first word in the item


def _as_bytes(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def index_passages(texts: list[str | None], window: int) -> list[Passages]:
    """All windows of the items by length; an item shorter than a window is one itself."""
    words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
    lengths = np.minimum(words.counts, window)
    out = []
    for length in np.unique(lengths[lengths > 0]):
        own = np.repeat(lengths == length, words.counts) & (words.room() >= length)
        start = np.flatnonzero(own)
        spans = words.hash[start[:, None] + np.arange(length)]
        vocabulary = np.unique(spans)
        keys, inverse = np.unique(_as_bytes(np.searchsorted(vocabulary, spans) + 1), return_inverse=True)
        order = np.argsort(inverse, kind="stable")
        item = words.text_of[start]
        first = np.searchsorted(inverse[order], np.arange(keys.size + 1))
        out.append(Passages(int(length), vocabulary, keys, first, item[order], (start - words.first[item])[order]))
    return out


def _found(words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Places in the shard and the numbers of the windows that begin there."""
    length, n = passages.length, words.hash.size
    number = np.minimum(np.searchsorted(passages.vocabulary, words.hash), passages.vocabulary.size - 1)
    known = passages.vocabulary[number] == words.hash
    gaps = np.concatenate([[0], np.cumsum(~known)])
    # Suffixes that begin with a word outside the benchmark's, or soon meet one, cannot match.
    start = np.flatnonzero(known & (words.room() >= length))
    start = start[gaps[start + length] == gaps[start]] if n else start
    suffixes = _as_bytes(number[start[:, None] + np.arange(length)] + 1) if start.size else np.empty(0, f"S{4 * length}")
    order = np.argsort(suffixes, kind="stable")
    array = suffixes[order]
    lo, hi = np.searchsorted(array, passages.keys, "left"), np.searchsorted(array, passages.keys, "right")
    count = hi - lo
    key = np.repeat(np.arange(count.size), count)
    place = np.arange(key.size) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo, count)
    return start[order[place]], key


def _spread(first: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key all its places: the index into ``key`` and the place."""
    count = first[key + 1] - first[key]
    back = np.repeat(np.arange(key.size), count)
    return back, np.arange(back.size) - np.repeat(np.cumsum(count) - count, count) + first[key][back]


def _matches(words: Words, blocks: list[Broadcast]) -> tuple[np.ndarray, list[tuple]]:
    """How many matches cover each word, and the longest matches as (text, item, item_at, doc_at, n_words)."""
    cover, found = np.zeros(words.hash.size + 1, np.int64), []
    text_of = words.text_of
    for block in blocks:
        ids, index = block.value
        for passages in index:
            start, key = _found(words, passages)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + passages.length, -1)
            back, place = _spread(passages.first, key)
            start, item, at = start[back], passages.item[place], passages.at[place]
            # Windows that follow one another in both texts are one longer match.
            order = np.lexsort((start, start - at, item))
            start, item, at = start[order], item[order], at[order]
            text = text_of[start]
            new = np.ones(start.size, bool)
            new[1:] = (np.diff(start) != 1) | (np.diff(at) != 1) | (np.diff(item) != 0) | (np.diff(text) != 0)
            begins = np.flatnonzero(new)
            size = np.diff(np.append(begins, start.size)) + passages.length - 1
            found += zip(text[begins], (ids[i] for i in item[begins]), at[begins], (start - words.first[text])[begins], size, strict=True)
    return np.cumsum(cover[:-1]), found


def _report(texts: pa.Array, blocks: list[Broadcast], part: float) -> pa.Array:
    words = words_of(texts, ALPHANUMERIC)
    cover, found = _matches(words, blocks)
    hits = np.concatenate([[0], np.cumsum(cover > 0)])
    n_hit, n_words = hits[words.first[1:]] - hits[words.first[:-1]], words.counts
    matches: list[list[dict]] = [[] for _ in range(len(words))]
    for text, item, item_at, doc_at, size in found:
        matches[text].append({"item": item, "item_at": int(item_at), "doc_at": int(doc_at), "n_words": int(size)})
    spans = pa.list_(pa.struct([("item", pa.string()), ("item_at", pa.int32()), ("doc_at", pa.int32()), ("n_words", pa.int32())]))
    columns = {
        "n_words": pa.array(n_words, pa.int64()),
        "n_hit": pa.array(n_hit, pa.int64()),
        "contaminated": pa.array((n_hit > 0) & (n_hit >= part * n_words)),
        "items": pa.array([sorted({m["item"] for m in x if m["item"] is not None}) for x in matches], pa.list_(pa.string())),
        "matches": pa.array(matches, spans),
    }
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def _blocks(benchmark: DataFrame, item: str, text: str, window: int, block_bytes: int) -> list[Broadcast]:
    """The indexed benchmark in broadcasts of about ``block_bytes`` of text each."""
    spark = benchmark.sparkSession
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    out = []
    for i in range(n):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).distinct().collect()
        out.append(spark.sparkContext.broadcast(([r.item for r in own], index_passages([r.text for r in own], window))))
    return out


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    keep: list[str],
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    part: float = 0.05,
    block_bytes: int = 16 << 20,
    name: str = "contamination",
) -> DataFrame:
    """Columns ``keep`` of docs and a report on benchmark passages in each text.

    Words are runs of letters and digits, ASCII capitals made small. A word is
    hit if it lies in a run of ``window`` words that a benchmark item also has,
    or in a whole item that is shorter. A document is contaminated if at least
    the share ``part`` of its words is hit. The report also lists the items and,
    for each, the longest verbatim matches with their places.

    Null or empty texts have no words and are clean; null, empty and repeated
    items are harmless; rows of docs are judged one by one, repeated or not. A
    column of ``keep`` called like the report is an error that Spark names.
    """
    blocks = _blocks(benchmark, item, item_text, window, block_bytes)
    return annotated(docs, text, keep, name, REPORT, lambda texts: _report(texts, blocks, part))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options: object) -> DataFrame:
    """The documents that hold too little of the benchmark to matter, with all their columns."""
    name = free_name(docs, "contamination")
    marked = mark_contaminated(docs, benchmark, keep=docs.columns, name=name, **options)
    return marked.where(~F.col(name)["contaminated"]).drop(name)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each text they make up."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = F.col("contamination")
    return mark_contaminated(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        found["contaminated"].alias("contaminated"),
    )
