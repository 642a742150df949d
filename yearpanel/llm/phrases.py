"""Find the fixed phrases of each language by mining a sample first.

A phrase can only be frequent if its parts are. A sample of the texts proposes
frequent phrases. One pass over all texts then counts these and their border:
phrases whose parts were all proposed, but not they themselves. If a phrase of
the border turns out to be frequent, the proposals lacked something: it is added,
and a further pass counts the border that this opens up. When a pass finds
nothing new, every frequent phrase has its exact count.

Tasks know the proposals as a bitmap of fixed size. Where two phrases share a
bit, some are counted that need not be; counts stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved, shared_folder
from yearpanel.llm.words import LOWER, Words, mixed, small_batches, windows, words_of

LONGEST = 4
BITMAP_BITS = 26
SAMPLE_ONE_IN = 16
TEXT_AT_ONCE = 1 << 20  # bytes of text whose phrases a task holds
WRITTEN_AT_ONCE = 1 << 15  # phrases whose letters a task puts together at a time

#: Byte flags: what ends a piece of text, and what parts the words within one.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09]] = True


def _language_keys(languages: pa.Array) -> np.ndarray:
    """A 64-bit number for the language of each text."""
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[coded.indices.to_numpy()]


def _known(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bitmap[(keys >> np.uint64(70 - BITMAP_BITS)).astype(np.int64)] >> (keys >> np.uint64(64 - BITMAP_BITS) & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases_at(words: Words, start: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words from the given ones on, in small letters with single blanks."""
    at = (start[:, None] + np.arange(length)).ravel()
    size = words.end[at] - words.start[at] + 1  # with a blank behind
    size[length - 1 :: length] -= 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    out = LOWER[words.data[np.minimum(np.arange(offsets[-1]) + np.repeat(words.start[at] - offsets[:-1], size), words.data.size - 1)]]
    blanks = np.delete(offsets[1:], np.s_[length - 1 :: length]) - 1
    out[blanks] = 0x20
    return pa.LargeStringArray.from_buffers(start.size, pa.py_buffer(offsets[::length].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _counts(rows: DataFrame, known: np.ndarray | None, before: np.ndarray | None) -> DataFrame:
    """Exact counts ``n`` of phrases (lang, length, phrase) whose parts are in ``known`` but not all in ``before``.

    Without ``known`` all phrases count. Single words, and all words together as
    the phrase of length 0, count unless there is a ``before``.
    """
    context = rows.sparkSession.sparkContext
    maps = context.broadcast((known, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = maps.value
        for batch in small_batches(batches, "text", TEXT_AT_ONCE):
            words = words_of(batch["text"], ~(ENDS | BLANKS))
            if not words.hash.size:
                continue
            text = words.text_of
            language = _language_keys(batch["lang"])[text]
            piece = np.concatenate([[0], np.cumsum(ENDS[words.data], dtype=np.int32)])[words.start]
            old = new = np.ones(words.hash.size, bool)
            for length in range(1, LONGEST + 1):
                n = words.hash.size - length + 1
                if n <= 0:
                    break
                whole = (text[:n] == text[length - 1 :]) & (piece[:n] == piece[length - 1 :])
                keys = mixed(windows(words.hash, length) + language[:n])
                if length > 1:  # both ends, one word shorter, must be known
                    old, new = old[:n] & old[1 : n + 1], new[:n] & new[1 : n + 1]
                at = np.flatnonzero(whole & new & ~old if before is not None else whole & new)
                found, first, count = np.unique(keys[at], return_index=True, return_counts=True)
                for lo in range(0, found.size, WRITTEN_AT_ONCE):
                    part = slice(lo, lo + WRITTEN_AT_ONCE)
                    start = at[first[part]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["lang"].take(pa.array(text[start])),
                            pa.array(np.full(start.size, length, np.int32)),
                            _phrases_at(words, start, length),
                            pa.array(count[part]),
                        ],
                        names=["lang", "length", "phrase", "n"],
                    )
                if known is not None:
                    new = whole & _known(known, keys)
                    old = whole & _known(before, keys) if before is not None else old[:n]
            if before is None:
                languages = pc.value_counts(batch["lang"].take(pa.array(text)))
                n = len(languages)
                yield pa.RecordBatch.from_arrays(
                    [languages.field(0), pa.array([0] * n, pa.int32()), pa.array([""] * n), languages.field(1)], names=["lang", "length", "phrase", "n"]
                )

    counted = rows.mapInArrow(run, "lang string, length int, phrase string, n long")
    return counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame, base: np.ndarray | None) -> np.ndarray:
    """The base with a bit set for the key of each phrase that longer ones may contain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, language = words_of(batch["phrase"], ~(ENDS | BLANKS)), _language_keys(batch["lang"])
            for length in range(1, LONGEST):
                own = np.flatnonzero(words.counts == length)
                if own.size:
                    bit = mixed(windows(words.hash, length)[words.first[own]] + language[own]) >> np.uint64(64 - BITMAP_BITS)
                    yield pa.RecordBatch.from_arrays([pa.array(bit.view(np.int64))], names=["bit"])

    shorter = phrases.where(F.col("length").between(1, LONGEST - 1)).select("lang", "phrase")
    bits = np.zeros(1 << BITMAP_BITS - 6, np.uint64) if base is None else base.copy()
    words = shorter.mapInArrow(run, "bit long").groupBy(F.expr("bit div 64").alias("at"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    np.bitwise_or.at(bits, found["at"].to_numpy(), found["bits"].to_numpy().view(np.uint64))
    return bits


def frequent_phrases(docs: DataFrame, folder: str, *, text: str = "text", lang: str = "lang", at_least: int = 30) -> DataFrame:
    """Exact counts ``n`` of all phrases (lang, length, phrase) of up to four words with ``at_least`` occurrences.

    The phrase of length 0 is the empty one, which occurs as often as there are
    words; it is listed for every language with words.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_ONE_IN)) == 0)
    proposed = _counts(sample, None, None).where(F.col("n") >= max(2, at_least // SAMPLE_ONE_IN))
    before, known, passes = None, _bitmap(proposed, None), []
    while before is None or not np.array_equal(before, known):
        passes.append(saved(_counts(rows, known, before).where((F.col("n") >= at_least) | (F.col("length") == 0)), folder))
        before, known = known, _bitmap(passes[-1], known)
    return reduce(DataFrame.union, passes)


def _word_range(first: int | Column, length: Column) -> Column:
    """So many words of a phrase from the given one on, counting from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    at_least: int = 30,
    absorbed_percent: int = 80,
    most: int = 2000,
) -> DataFrame:
    """The ``most`` fixed phrases of 2 to 4 words of each language, best first.

    A phrase that occurs ``a`` times is cut in two at each place; with ``l`` and
    ``r`` occurrences of the parts its ``score`` is floor(2,000,000 a / (l + r)).
    The cut with the lowest score counts, of equal ones the first. Phrases that
    lie in a longer one which has at least ``absorbed_percent`` of their
    occurrences are left out. ``n`` is the number of words of the language.
    Equal scores are ordered by ``a``, then by the phrase.

    Texts are cut into pieces at punctuation and line ends, and no phrase goes
    over a cut. ASCII capitals count as small letters. A null language is
    ``und``; null and empty texts hold no words. Repeated rows count each time,
    and other columns are ignored.
    """
    folder = shared_folder(docs.sparkSession)
    found = frequent_phrases(docs, folder, text=text, lang=lang, at_least=at_least)
    totals = found.where("length = 0").select("lang", F.col("n").alias("total"))
    phrases = found.where("length > 0")
    candidates = phrases.where("length > 1").withColumnRenamed("n", "a")

    # Every shorter phrase within a candidate, with the highest count of those that hold it.
    spans = [(first, length) for length in range(2, LONGEST) for first in range(1, LONGEST - length + 2)]
    inner = F.array(*(F.when((F.col("length") > n) & (F.col("length") >= first + n - 1), _word_range(first, F.lit(n))) for first, n in spans))
    holders = candidates.select("lang", F.explode(F.array_compact(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    absorbed = holders.join(candidates, ["lang", "phrase"]).where(100 * exact("longer") >= absorbed_percent * exact("a"))
    left = candidates.join(absorbed.select("lang", "phrase"), ["lang", "phrase"], "left_anti")

    cuts = left.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _word_range(1, F.col("cut")).alias("head"), _word_range(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"))
    count = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = cuts.join(count("head", "l"), ["lang", "head"]).join(count("rest", "r"), ["lang", "rest"])
    scored = cuts.withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    # Ranked in 64 parts first, so that no task sorts all phrases of a common language.
    order = "order by score desc, a desc, phrase"
    parts = best.withColumn("rank", F.expr(f"row_number() over (partition by lang, pmod(xxhash64(phrase), 64) {order})")).where(F.col("rank") <= most)
    ranked = parts.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})").cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def phrase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
