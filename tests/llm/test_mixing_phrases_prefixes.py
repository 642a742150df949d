"""Source mixing, phrase mining and the conversation trie against brute force.

All texts and conversations in this file are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm import mixing, phrases, prefixes

SOURCED = "doc_id long, text string, source string, mix string"


def wanted_shares(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Shares of the total size, one source after the other taken out once it is full."""
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        heavy = sum(weights[s] for s in sizes if s not in full)
        share = {s: most * sizes[s] if s in full else rest * weights[s] / heavy for s in sizes}
        above = {s for s in sizes if s not in full and share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


@pytest.fixture(scope="module")
def sourced(spark: SparkSession) -> DataFrame:
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "a", "a", "a", "é", "B", "c", None]), "x") for i in range(600)]
    rows += [(1000 + i, "tiny words", "small", None) for i in range(4)]
    odd = [(2000, None, "a", None), (2001, "", "empty", None), (2002, " \n", None, None), (None, "a b c", "a", None), (3, "a b", "a", "x"), (2003, "long " * 9000, "big", "")]
    return spark.createDataFrame(rows + odd, SOURCED)


def test_mix_meets_targets(sourced: DataFrame) -> None:
    out = mixing.mix_sources(sourced)
    assert out.columns == [*sourced.columns, "_mix"]
    rows = out.collect()
    assert len(rows) == sourced.count()
    by_source = collections.defaultdict(list)
    for r in rows:
        assert r["_mix"]["size"] == len((r.text or "").split())
        assert 0 <= r["_mix"].copies <= 3
        by_source[r.source].append(r["_mix"])
    names = sorted((s for s in by_source if s is not None), key=str.encode) + [None]
    sizes = {s: sum(m["size"] for m in by_source[s]) for s in names}
    shares = wanted_shares(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    for s, mixes in by_source.items():
        taken = sum(m["size"] * m.copies for m in mixes)
        assert {m.source_size for m in mixes} == {sizes[s]}
        assert mixes[0].target == pytest.approx(shares[s])
        assert abs(taken - shares[s]) <= max(m["size"] for m in mixes) / 2 + 1e-6
    assert sum(shares.values()) == pytest.approx(sum(sizes.values()))


def test_mix_does_not_depend_on_storage(sourced: DataFrame) -> None:
    lean = lambda df: sorted(map(str, mixing.mix_sources(df).select("doc_id", "text", "_mix").collect()))
    assert lean(sourced) == lean(sourced.repartition(13, "text"))


def test_mix_with_own_weights(spark: SparkSession, sourced: DataFrame) -> None:
    weights = lambda a: spark.createDataFrame([("a", a), ("a", 0.5), ("B", 2.0), ("nowhere", 9.0), ("c", -1.0)], "source string, weight double")
    copies = lambda a: {(r.doc_id, r.text): (r.source, r["_mix"].copies) for r in mixing.mix_sources(sourced, weights(a)).collect()}
    less, more = copies(1.0), copies(1.5)
    assert {s for s, n in less.values() if n} <= {"a", "B"}
    assert all(n <= more[k][1] for k, (s, n) in less.items() if s == "a")  # a larger share contains the smaller one


def test_mix_of_nothing(spark: SparkSession) -> None:
    assert mixing.mix_sources(spark.createDataFrame([], SOURCED)).collect() == []
    only_empty = mixing.mix_sources(spark.createDataFrame([(1, None, None, None), (1, "", None, None)], SOURCED)).collect()
    assert [(r["_mix"]["size"], r["_mix"].target) for r in only_empty] == [(0, 0.0)] * 2


def phrase_rows(rows: list[tuple], at_least: int, most: int) -> set[tuple]:
    """The report by counting every phrase of every piece."""
    count, total, out = collections.Counter(), collections.Counter(), set()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                count.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    kept = {k: a for k, a in count.items() if a >= at_least}
    inside = lambda w, k: {w[i : i + k] for i in range(len(w) - k + 1)}
    gone = {(lang, s) for (lang, w), a in kept.items() for k in range(2, len(w)) for s in inside(w, k) if 100 * a >= 80 * kept[lang, s]}
    for lang in total:
        ranked = []
        for (other, w), a in kept.items():
            if other == lang and len(w) > 1 and (lang, w) not in gone:
                cuts = [(kept[lang, w[:k]], kept[lang, w[k:]]) for k in range(1, len(w))]
                score, _, left, right = min((2_000_000 * a // (lr[0] + lr[1]), k, *lr) for k, lr in enumerate(cuts))
                ranked.append((-score, -a, " ".join(w).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("one_in", [2, 10**6])
def test_phrases_equal_counting_all(spark: SparkSession, monkeypatch: pytest.MonkeyPatch, one_in: int) -> None:
    """Also when the sample is empty and proposes nothing."""
    monkeypatch.setattr(phrases, "SAMPLE_ONE_IN", one_in)
    draw = random.Random(11)
    fixed = ["New York city", "in spite of the", "é Ü\tÉ", "the  the"]
    rows = [(None, None), ("en", ""), ("en", " ,.\n"), ("en", "a." * 4000), ("de", "lang " * 20_000)]
    for _ in range(300):
        parts = [draw.choice([*fixed, *"abcdefgh", "the", "The", ", ", "."]) for _ in range(draw.randint(1, 60))]
        rows.append((draw.choice(["en", "en", "en", "de", None, "und"]), " ".join(parts)))
    rows += rows[-5:]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string")
    got = phrases.collocations(docs, at_least=12, most=40).collect()
    assert {tuple(r) for r in got} == phrase_rows(rows, 12, 40)
    assert len(got) > 50


def test_phrases_of_nothing(spark: SparkSession) -> None:
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by listing all beginnings."""
    members, children, out = collections.defaultdict(list), collections.Counter(), set()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children.update(node[:-1] for node in members if node)
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        out.add((min(ids), len(node), parent, len(ids), children[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [3, 17, 10_000])
def test_trie_equals_listing_all_beginnings(spark: SparkSession, block: int) -> None:
    """With blocks so small that copies, leaves and whole branches run over many of them."""
    draw = random.Random(block)
    conversations: dict[int, list[tuple[str, str]]] = {}
    for c in range(260):
        if c % 3 == 0:
            turns = [("user", "hello"), ("assistant", "hi é\U0001f600")]  # a third of all are the same
        else:
            turns = [(draw.choice(["user", ""]), draw.choice(["", "a", "bb"])) for _ in range(draw.randint(1, 5))]
        conversations[c * 7 - 20] = turns
    conversations[5000] = [("user", "on and on")] * 900
    rows = [(c, None if n == 0 else n, r or None, t or None, n) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "a turn of no conversation", 0))
    conversations[6000] = []
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").orderBy(F.rand(1))
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        got = [tuple(r) for r in prefixes.prefix_trie(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(set(got))
    assert set(got) == trie_rows(conversations)


def test_trie_counts_repeated_turns_and_needs_a_conversation(spark: SparkSession) -> None:
    schema = "conv_id long, turn long, role string, text string"
    assert prefixes.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a")], schema)
    assert {tuple(r) for r in prefixes.prefix_trie(turns).collect()} == trie_rows({1: [("user", "a")] * 2, 2: [("user", "a")]})
