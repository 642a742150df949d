"""Encode texts with a word-level byte-pair vocabulary, and decode them.

Each distinct word is merged once for a whole batch. Words of equal length form
a matrix: one row of parts and one row of ranks of adjacent parts for each word.
The smallest rank of every row is merged, its boundary deleted and the ranks
beside it looked up anew, for all words at once, until no row can be merged.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.words import SPACED, annotated, words_of

VOCABULARY = "word_bpe_49k.json"
SHORT = 128  # bytes; longer words are merged one by one
KNOWN_WORDS = 600_000  # how many distinct words a task remembers before it starts afresh

_NEVER = np.int64(2**62)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... of all i in turn, count[i] of each."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


class WordBpe:
    """Merges, special tokens and token strings of a tokenizer file with an end-of-word mark."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, end = spec["model"], spec["model"].get("end_of_word_suffix")
        split = next((p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"), None)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not end or not split or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a lower-case BPE vocabulary with word ends")
        vocabulary = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + end] for c in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.special_ids = list(special.values())
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.special_at = {s: i for i, s in enumerate(special)}
        pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(rf"\n|\r\d+;|{pattern}")
        tokens = {i: t for t, i in [*vocabulary.items(), *special.items()]}
        self.tokens = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int64)

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of the merges of a and b; where there is none, a number above all ranks."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), self.keys.size - 1)
        return np.where((self.keys[at] == key) & (b >= 0), self.order[at], _NEVER)

    def _merge_equal(self, parts: np.ndarray) -> np.ndarray:
        """Merge words of equal length, one in each row; freed places at the end of a row become -1."""
        out = np.full_like(parts, -1)
        row, ranks = np.arange(len(parts)), self._ranks(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            least = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), _NEVER)
            done = least == _NEVER
            out[row[done], : parts.shape[1]] = parts[done]
            if done.all():
                return out
            parts, ranks, row, at, least = parts[~done], ranks[~done], row[~done], at[~done], least[~done]
            each, columns = np.arange(len(row)), np.arange(parts.shape[1] - 1)
            parts[each, at] = self.merged[least]
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            for place in (at - 1, at):
                own = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                ranks[own, place[own]] = self._ranks(parts[own, place[own]], parts[own, place[own] + 1])

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word: the next merge comes from a heap instead of a scan."""
        part, after, before = parts.tolist(), [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        rank = self._ranks(parts[:-1], parts[1:])
        heap = [(int(r), i, part[i], part[i + 1]) for i, r in enumerate(rank) if r != _NEVER]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j < 0 or part[j] != b:
                continue
            part[i], part[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r = int(self._ranks(np.array([part[x]]), np.array([part[y]]))[0])
                    if r != _NEVER:
                        heapq.heappush(heap, (r, x, part[x], part[y]))
        return np.array([p for p in part if p >= 0])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, end to end, and how many each has."""
        joined = "\n".join(words)
        if self.special is not None:
            joined = self.special.sub(lambda m: f"\r{self.special_at[m[0]]};", joined)
        # Lower case letter by letter: str.lower() alone would end words in another sigma.
        found = self.pieces.findall(unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower())
        number: dict[str, int] = {}
        piece = np.fromiter((number.setdefault(p, len(number)) for p in found), np.int64, len(found))
        distinct = list(number)
        data = np.frombuffer("".join(distinct).encode(), np.uint8)
        size = np.fromiter((len(p.encode()) for p in distinct), np.int64, len(distinct))
        first = np.cumsum(size) - size
        ids: list[np.ndarray] = []
        place, count = np.zeros(size.size, np.int64), np.zeros(size.size, np.int64)
        done = 0
        control = np.array([p[0] in "\n\r" for p in distinct], bool)
        for n in np.unique(size[~control]):
            own = np.flatnonzero((size == n) & ~control)
            parts = self.inner[data[first[own][:, None] + np.arange(n)]]
            parts[:, -1] = self.last[data[first[own] + n - 1]]
            merged = self._merge_equal(parts) if n <= SHORT else [self._merge_long(p) for p in parts]
            count[own] = (merged >= 0).sum(1) if n <= SHORT else [len(p) for p in merged]
            ids.append(merged[merged >= 0] if n <= SHORT else np.concatenate(merged))
            place[own] = done + np.cumsum(count[own]) - count[own]
            done += ids[-1].size
        for i in np.flatnonzero(control):
            if distinct[i] != "\n":
                ids.append(np.array([self.special_ids[int(distinct[i][1:-1])]]))
                place[i], count[i] = done, 1
                done += 1
        flat = np.concatenate(ids) if ids else np.empty(0, np.int64)
        word = np.cumsum(piece == number.get("\n", -1))
        return flat[_spread(place[piece], count[piece])], np.bincount(word, count[piece], len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, end to end, and the bounds of each text's; a null has none."""
        words = words_of(texts, SPACED, lower=False)
        distinct, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if new.size:
            if self.known.size > KNOWN_WORDS:
                self._forget()
                new = np.arange(distinct.size)
            data = words.data.tobytes()
            ids, count = self._encode_words([data[s:e].decode() for s, e in zip(words.start[at[new]], words.end[at[new]], strict=True)])
            known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(known)
            self.first = np.concatenate([self.first, self.ids.size + np.cumsum(count) - count])[order]
            self.count = np.concatenate([self.count, count])[order]
            self.ids, self.known = np.concatenate([self.ids, ids.astype(np.uint32)]), known[order]
        word = np.searchsorted(self.known, distinct)[which]
        count = self.count[word]
        bounds = np.concatenate([[0], np.cumsum(count)])[words.first]
        return self.ids[_spread(self.first[word], count)], bounds

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings with blanks between them, in UTF-8. Ids outside the vocabulary are left out."""
        return b" ".join([t for t in map(self.tokens.__getitem__, ids[ids < len(self.tokens)].tolist()) if t])


def load_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at path, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


_loaded: dict[int, WordBpe] = {}


def encode_texts(docs: DataFrame, vocabulary: str, *, keep: list[str], text: str = "text", name: str = "tokens") -> DataFrame:
    """Columns ``keep`` of docs and a struct of token ``ids`` and the ``text`` they decode to.

    ``vocabulary`` is the content of a tokenizer file. The ids are packed as
    little-endian 32-bit numbers. Null and empty texts have no ids and decode to
    an empty text. Special tokens written out in a text become those tokens.
    Rows are encoded one by one, repeated or not, in one pass without a shuffle.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    number = hash(vocabulary)

    def work(texts: pa.Array) -> pa.Array:
        if number not in _loaded:
            _loaded[number] = WordBpe(sent.value)
        model = _loaded[number]
        ids, bounds = model.encode(texts)
        own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        packed = pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(map(model.decode, own), pa.binary()).cast(pa.string())], names=["ids", "text"])

    return annotated(docs, text, keep, name, "struct<ids: binary, text: string>", work)


def token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return encode_texts(docs, load_vocabulary(), keep=["doc_id"]).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.text", 256).alias("decoded_sha256"),
    )
