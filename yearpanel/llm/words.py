"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Tasks receive texts as Arrow batches. Splitting each text with Python string
methods costs microseconds a word, so the helpers here work on the UTF-8 bytes
of a whole batch: a table of 256 flags says which bytes belong to words, and a
rolling polynomial gives every word's hash from two prefix sums. Equal words
have equal hashes; different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 18

_SEED = np.random.default_rng(20240229)
_BYTE_VALUE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Byte flags: every byte but the blank and the controls TAB to CR is part of a word.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Byte flags: ASCII digits, small letters and all bytes of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_powers_cache: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for chunks of up to n bytes."""
    if _powers_cache.get("up", np.empty(0)).size < n + 1:
        _powers_cache.update(up=_powers(_BASE, n + 1), down=_powers(_INVERSE, n + 1))
    return _powers_cache["up"], _powers_cache["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch in order. Text i has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, end to end, as given
    text_at: np.ndarray  # where each text begins in data, and the end of the last
    start: np.ndarray  # where each word begins in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    beginnings: dict[int, np.ndarray]  # by length: hashes of each word's first bytes, 0 for words no longer than that

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self)), self.counts)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(self.hash.size)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string array; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, letters: np.ndarray = SPACED, lower: bool = True, fold: np.ndarray | None = None, beginnings: tuple[int, ...] = ()) -> Words:
    """Words of all texts; ``letters`` flags the bytes that words consist of.

    ASCII capitals count as small letters if ``lower``; ``fold`` may map bytes in another way.
    """
    data, text_at = utf8(texts)
    n = data.size
    fold = fold if fold is not None else LOWER if lower else np.arange(256)
    values, part = _BYTE_VALUE[fold], letters[fold]
    starts, ends, hashes, heads = [], [], [], {k: [] for k in beginnings}
    lo = 0
    while lo < n:
        hi = min(n, lo + CHUNK_BYTES)
        inside = part[data[lo:hi]]
        if hi < n:  # end between two words or texts, however far the next such place is
            while True:
                cut = max(hi - int(np.argmin(inside[::-1])) if not inside.all() else 0, int(text_at[np.searchsorted(text_at, hi, "right") - 1]))
                if cut > lo or hi == n:
                    break
                hi = min(n, hi + CHUNK_BYTES)
                inside = part[data[lo:hi]]
            hi = cut if cut > lo else n
            inside = inside[: hi - lo]
        size = hi - lo
        up, down = _tables(size)
        breaks = text_at[np.searchsorted(text_at, lo) : np.searchsorted(text_at, hi)] - lo
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[breaks] = inside[breaks]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        inner = breaks[breaks > 0] - 1
        closes[inner] = inside[inner]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[:size], out=sums[1:])
        hashes.append(mixed((sums[e] - sums[s]) * down[s]))
        for k, found in heads.items():
            cut = np.minimum(s + k, size)
            found.append(np.where(e - s > k, mixed((sums[cut] - sums[s]) * down[s] + np.uint64(k)), np.uint64(0)))
        starts.append(s + lo)
        ends.append(e + lo)
        lo = hi
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    start = join(starts, np.int64)
    return Words(data, text_at, start, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(start, text_at), {k: join(v, np.uint64) for k, v in heads.items()})


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive words from each word on, as far as the array goes.

    Windows may run over the end of a text; ``Words.room`` tells which do.
    """
    n = hashes.size - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, square, reach = np.zeros(n, np.uint64), 0, hashes, 1
    while True:  # binary expansion of the length: each square covers twice as many words
        if length & reach:
            out = out * np.uint64(pow(_BASE, reach, 2**64)) + square[done : done + n]
            done += reach
        if done == length:
            return mixed(out + np.uint64(length))
        step = pow(_BASE, reach, 2**64)
        square = square[:-reach] * np.uint64(step) + square[reach:]
        reach *= 2


def small_batches(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each take at most so many bytes, or are one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most_bytes, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def annotated(df: DataFrame, text: str, keep: list[str], name: str, kind: str, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Columns ``keep`` of df and the column ``name``, which ``work`` makes from the texts of a batch.

    One pass without a shuffle: batches of at most some megabytes of text, so
    that a task's memory does not depend on how long the texts are.
    """
    source = df.select(F.col(text).cast("string").alias("0"), *(F.col(c).alias(str(i)) for i, c in enumerate(keep, 1)))
    fields = [StructField(str(i), df.schema[c].dataType) for i, c in enumerate(keep, 1)]
    schema = StructType([*fields, StructField("made", StructType.fromDDL(f"x {kind}")["x"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "0"):
            columns = batch.columns[1:]
            yield pa.RecordBatch.from_arrays([*columns, work(batch.column(0))], names=[f.name for f in schema])

    made = source.mapInArrow(run, schema)
    return made.select(*(F.col(str(i)).alias(c) for i, c in enumerate(keep, 1)), F.col("made").alias(name))


def free_name(df: DataFrame, name: str) -> str:
    """The name, or one with as many underscores in front as make it new to df."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
