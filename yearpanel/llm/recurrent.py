"""Score whole documents with a recurrent language model and with word frequencies.

Words are counted over all training documents. The most frequent ones are sent
to every task; counts of the others are joined to the texts that use them. The
network starts from the word frequencies, is fitted to a first sample in one
task, then in parallel on all training documents; the results of these tasks are
averaged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.llm import gru
from yearpanel.llm.storage import saved, shared_folder
from yearpanel.llm.words import annotated, small_batches, words_of

COMMON = 32 * gru.CLASS_SIZE  # words that the network knows one by one; the first is the end of a document


@dataclass
class LanguageModel:
    """Word counts and network weights.

    ``frequent`` holds sorted hashes, their counts and their numbers in the
    network; ``counts`` is the table of all words' counts.
    """

    counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int
    frequent: Broadcast
    weights: Broadcast
    rare_mass: float


def _counted(texts: DataFrame) -> DataFrame:
    """All distinct words (word, n), summed within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in small_batches(batches, "text"):
            new, count = np.unique(words_of(batch["text"]).hash, return_counts=True)
            both, which = np.unique(np.concatenate([word, new]), return_inverse=True)
            word, n = both, np.bincount(which, np.concatenate([n, count]), both.size).astype(np.int64)
            if word.size > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])
                word, n = word[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tokens(texts: pa.Array, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Network numbers of all words, each text closed by an end; bounds of the texts; counts and hashes of the words alone.

    Words outside the table of frequent ones have count 0.
    """
    known, count, number = table
    words = words_of(texts)
    distinct, which = np.unique(words.hash, return_inverse=True)
    at = np.minimum(np.searchsorted(known, distinct), known.size - 1)
    found = known[at] == distinct if known.size else np.zeros(distinct.size, bool)
    own = np.where(found, number[at], COMMON) if known.size else np.full(distinct.size, COMMON)
    first = words.first + np.arange(len(words) + 1)
    out = np.zeros(words.hash.size + len(words), np.int64)
    out[np.arange(words.hash.size) + words.text_of] = own[which]
    return out, first, (np.where(found, count[at], 0) if known.size else np.zeros(distinct.size, np.int64))[which], words.hash


def _trained(texts: DataFrame, frequent: Broadcast, weights: Broadcast, passes: int, rate: float) -> gru.Weights | None:
    """Weights after training in every task on its own texts, averaged by the number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = {k: v.copy() for k, v in weights.value.items()}
        squares, n = {k: np.full_like(v, 1e-4) for k, v in w.items()}, 0
        for batch in small_batches(batches, "text"):
            word, first, _, _ = _tokens(batch["text"], frequent.value)
            for _ in range(passes):
                gru.train(w, word, first, rate, squares)
            n += word.size
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(w)], pa.binary()), pa.array([n]), pa.array([hash(word.tobytes()) % 64])], names=["w", "n", "group"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            for w, own in zip(batch["w"], batch["n"].to_pylist(), strict=True):
                w = {k: v.astype(np.float64) * own for k, v in pickle.loads(w.as_py()).items()}
                total, n = w if total is None else {k: v + w[k] for k, v in total.items()}, n + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps({k: (v / n).astype(np.float32) for k, v in total.items()})], pa.binary()), pa.array([n])], names=["w", "n"])

    done = texts.mapInArrow(run, "w binary, n long, group long").repartition(8, "group").mapInArrow(average, "w binary, n long")
    done = done.repartition(1).mapInArrow(average, "w binary, n long").first()
    return None if done is None else pickle.loads(done.w)


def fit_language_model(
    docs: DataFrame, *, text: str = "text", frequent_words: int = 500_000, first_documents: int = 2000
) -> LanguageModel:
    """Count the words of all docs and train the network.

    At most ``frequent_words`` counts are sent to tasks. The network sees
    ``first_documents`` documents in one task, three times, then all documents in
    parallel. Null texts are empty ones. Repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counts, n_documents = saved(_counted(texts), shared_folder(spark)), texts.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    # The least count that few enough words reach, from how many words have each count.
    spread = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("above", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = spread.where(F.col("above") <= frequent_words).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= (least if least is not None else 2**62)).toArrow()
    word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    common = np.lexsort((word, -n))[: COMMON - 1]
    number = np.full(word.size, COMMON)
    number[common] = np.arange(1, common.size + 1)
    order = np.argsort(word)
    own = np.full(COMMON, 0.5)
    own[0] += n_documents
    own[1 : common.size + 1] += n[common]
    rare = float(sums.n - n[common].sum() + 0.5 * (sums.distinct - common.size + 1))
    frequent = spark.sparkContext.broadcast((word[order], n[order], number[order]))
    weights = spark.sparkContext.broadcast(gru.new_weights(own, rare))
    place = F.xxhash64("text")
    sample = texts.withColumn("place", place).orderBy("place").limit(first_documents).select("text").repartition(1)
    for part, passes, rate in ((sample, 3, 0.05), (texts, 1, 0.01)):
        if (better := _trained(part, frequent, weights, passes, rate)) is not None:
            weights = spark.sparkContext.broadcast(better)
    return LanguageModel(counts, n_documents, sums.n + n_documents, sums.distinct + (n_documents > 0), frequent, weights, rare)


def score_documents(docs: DataFrame, model: LanguageModel, *, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of docs with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are base-10 logarithms of the probability of the whole text and its
    end: ``base_score`` by word frequencies, ``score`` by the network. Words not
    seen in training share half a count. Null texts are empty and consist of
    their end. Rows are scored one by one, repeated or not.
    """
    frequent, weights = model.frequent, model.weights

    def work(texts: pa.Array) -> pa.Array:
        word, first, count, hashes = _tokens(texts, frequent.value)
        text = np.repeat(np.arange(len(texts)), np.diff(first) - 1)
        network = gru.log_likelihood(weights.value, word, first) / np.log(10)
        logs = np.where(count > 0, np.log10(count + 0.5), 0)
        alone = word[np.delete(np.arange(word.size), first[1:] - 1)] == COMMON
        total = lambda values: np.bincount(text, values, len(texts))
        left = np.flatnonzero(count == 0)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(text[left], minlength=len(texts)))]).astype(np.int32)
        columns = {
            "n": pa.array(np.diff(first)),
            "known": pa.array(total(count > 0).astype(np.int64)),
            "base": pa.array(total(logs)),
            "network": pa.array(network + total(np.where(alone, logs, 0))),
            "alone": pa.array(total(alone).astype(np.int64)),
            "left": pa.ListArray.from_arrays(bounds, hashes[left].view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    kind = "struct<n: bigint, known: bigint, base: double, network: double, alone: bigint, left: array<bigint>>"
    packed = docs.select(F.struct(F.lit(0), *keep).alias("row"), F.col(text).alias("text"))
    rows = annotated(packed, "text", ["row"], "s", kind, work).withColumn("number", F.monotonically_increasing_id())
    rows = saved(rows.select("row", "number", "s.*"), shared_folder(docs.sparkSession))
    uses = rows.select("number", F.explode("left").alias("word")).join(model.counts, "word", "left")
    more = uses.groupBy("number").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    end, zero = float(np.log10(model.n_documents + 0.5)), F.lit(0)
    logs = F.coalesce("logs", F.lit(0.0))
    divisor = float(np.log10(model.n_tokens + 0.5 * (model.n_distinct + 1)))
    return rows.join(more, "number", "left").select(
        *(F.col("row")[c].alias(c) for c in keep),
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", zero) + int(model.n_documents > 0)).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs + end - F.col("n") * divisor).alias("base_score"),
        (F.col("network") + logs - F.col("alone") * float(np.log10(model.rare_mass))).alias("score"),
    )


def text_log_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is, by a model that has not seen a fifth of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
