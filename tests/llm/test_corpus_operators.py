"""Corpus operators against brute force, exact round trips and held-out labels.

All texts and rows in this file are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm import archives, bpe, contamination, licenses, near_duplicates, recurrent, repeats, sharding, toxicity, vectors
from yearpanel.llm.groups import components
from yearpanel.llm.storage import shared_folder
from yearpanel.llm.words import windows, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, n_words int, score string"
ODD_TEXTS = [None, "", " \n\t ", "one", "One  two three\nfour", "é É \U0001f600 x", "z" * 5000, "no end " * 3000]


def random_texts(n: int, seed: int = 5) -> list[str]:
    """Random texts with copies, near copies and shared passages."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(300)]
    fresh = lambda: draw.choices(vocabulary, k=draw.randint(1, 160))
    passage, out = draw.choices(vocabulary, k=40), []
    for _ in range(n):
        words = fresh() if not out or draw.random() < 0.6 else WORD.findall(draw.choice(out))
        if words and draw.random() < 0.5:
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        if draw.random() < 0.2:
            at = draw.randrange(len(words) + 1)
            words = words[:at] + passage[draw.randrange(20) :] + words[at:]
        out.append(draw.choice([" ", "\n", "  "]).join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark: SparkSession) -> DataFrame:
    texts = ODD_TEXTS + random_texts(150)
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None)], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)


def texts_of(docs: DataFrame) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}


def small(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def groups(nodes: list[int], linked) -> dict[int, int]:
    """The smallest node that each node reaches, by trying all pairs."""
    label = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    while any(label[a] != label[b] for a, b in pairs):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_words_and_windows_have_equal_hashes_only_if_equal() -> None:
    texts = ["a b c", None, "B  a\tb c d", "", "c"]
    words = words_of(pa.array(texts))
    assert words.counts.tolist() == [3, 0, 5, 0, 1]
    spelled = [w for t in texts for w in WORD.findall(small(t or ""))]
    assert len(set(words.hash.tolist())) == len(set(spelled))
    runs = windows(words.hash, 3)
    assert runs[0] == runs[4] and len(set(runs.tolist())) == runs.size - 1


def test_components_of_chains_and_stars(spark: SparkSession) -> None:
    chain = [(i + 1, i) for i in range(100, 130)] + [(5, 9), (9, 7), (5, 5)]
    found = components(spark.createDataFrame(chain, "a long, b long"), shared_folder(spark))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(100, 131), 100), 5: 5, 7: 5, 9: 5}


def test_near_duplicates_match_all_pairs(docs: DataFrame, empty: DataFrame) -> None:
    sets = {}
    for i, t in texts_of(docs).items():
        w = WORD.findall(small(t))
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = groups(list(sets), alike)
    found = {r.id: r for r in near_duplicates.group_near_duplicates(docs, length=3, percent=85).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_shingles == len(sets[i]) and r.kept == (expected[i] == i) for i, r in found.items())
    assert near_duplicates.without_near_duplicates(empty).count() == 0
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1


def test_large_nodes_and_clusters_lose_no_link(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 4)
    monkeypatch.setattr(near_duplicates, "DEEPEST", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("one_blank", [True, False])
def test_repeated_passages_match_all_windows(docs: DataFrame, empty: DataFrame, one_blank: bool) -> None:
    seen, expected = set(), {}
    for i, t in sorted(texts_of(docs).items()):
        w, gone = WORD.findall(t), set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    found = repeats.cut_repeats(docs, keep=["doc_id"], one_blank=one_blank).collect()
    for r in found:
        if r.doc_id is None:
            assert r.cut.text == "a row without an id"
            continue
        n, removed, kept = expected[r.doc_id]
        assert (r.cut.n_words, r.cut.n_removed, WORD.findall(r.cut.text)) == (n, removed, kept)
        assert not one_blank or r.cut.text == " ".join(kept)
    assert sum(x[1] for x in expected.values()) > 100
    assert repeats.without_repeats(empty).count() == 0
    assert repeats.without_repeats(docs).columns == docs.columns


def test_repeated_rows_do_not_remove_each_other(spark: SparkSession) -> None:
    text = " ".join(f"w{i}" for i in range(50))
    found = repeats.cut_repeats(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string"), keep=["doc_id"])
    assert sorted((r.doc_id, r.cut.n_removed) for r in found.collect()) == [(1, 0), (1, 0), (2, 50)]


def test_common_phrases_bring_no_different_windows_together() -> None:
    phrase = " ".join(f"p{i}" for i in range(12))
    texts = [" ".join([*(f"a{n}x{i}" for i in range(15)), phrase, *(f"b{n}x{i}" for i in range(15))]) for n in range(50)]
    words = words_of(pa.array(texts), repeats.SPACED, lower=False)
    batch = repeats._places(np.arange(50), words, np.ones(words.hash.size, bool), window=20)
    assert not any(batch["sure"].to_pylist()) and len(set(batch["key"].to_pylist())) == batch.num_rows == 50 * 23


def test_contamination_matches_all_windows(spark: SparkSession, docs: DataFrame, empty: DataFrame) -> None:
    texts = texts_of(docs)
    items = [(1, texts[20]), (2, texts[30][:200]), (2, texts[30][:200]), (3, "One TWO"), (4, None), (5, ""), (None, texts[21])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    known: dict[tuple, set] = {}
    for i, t in items:
        w = word.findall(small(t or ""))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            known.setdefault(tuple(w[k : k + n]), set()).add(i)
    for block_bytes in (1 << 20, 300):
        marked = contamination.mark_contaminated(docs, benchmark, keep=["doc_id", "text"], block_bytes=block_bytes).collect()
        for r in marked:
            w, hit, found = word.findall(small(r.text or "")), set(), set()
            for n in {len(k) for k in known}:
                for k in range(len(w) - n + 1):
                    if own := known.get(tuple(w[k : k + n])):
                        found |= own
                        hit |= set(range(k, k + n))
            report = r.contamination
            assert (report.n_words, report.n_hit) == (len(w), len(hit))
            assert report["items"] == sorted(str(i) for i in found if i is not None)
            assert report.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
            if r.doc_id == 20:
                assert any(m.item == "1" and (m.item_at, m.doc_at, m.n_words) == (0, 0, len(w)) for m in report.matches)
    assert contamination.without_contaminated(empty, benchmark).count() == 0
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_bpe_equals_the_tokenizers_library() -> None:
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, own = tokenizers.Tokenizer.from_file(path), bpe.WordBpe(bpe.load_vocabulary(path))
    draw = random.Random(2)
    letters = [*map(chr, range(32, 127)), *"\t\n\x1c\x85  éßΣİ́ﬁ中가\U0001f600²ⅷ", "<|endoftext|>", "'LL"]
    texts = [None, "", "ΑΣ Σ.", "x" * 400, "ab" * 300, "<|startoftext|>'s a<|endoftext|>b", *("".join(draw.choices(letters, k=40)) for _ in range(2000))]
    ids, bounds = own.encode(pa.array(texts, pa.string()))
    for i, expected in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        mine = ids[bounds[i] : bounds[i + 1]]
        assert mine.tolist() == expected.ids
        assert own.decode(mine).decode() == library.decode(expected.ids, skip_special_tokens=False)


def test_bpe_rows(docs: DataFrame, empty: DataFrame) -> None:
    tokens = bpe.encode_texts(docs, bpe.load_vocabulary(), keep=["doc_id", "score"])
    assert tokens.count() == docs.count()
    assert tokens.where("doc_id in (0, 1, 2)").select("tokens.text").distinct().collect() == [("",)]
    assert bpe.encode_texts(empty, bpe.load_vocabulary(), keep=["doc_id"]).count() == 0


def pages(n: int) -> list[tuple]:
    return [(i, f"http://h/{i}", None if i % 7 == 0 else f"<p>{i % 5}</p>\r\n\r\nWARC/1.1\r\n" + "é" * i) for i in range(n)]


def test_archives_give_back_all_pages(spark: SparkSession) -> None:
    rows = pages(40) + [(100, None, "<p>1</p>\r\n\r\nWARC/1.1\r\né"), (101, "two\r\nlines", "")]
    folder = shared_folder(spark)
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, archive_bytes=4000)
    found = {r.record_id: r for r in archives.read_archives(spark, folder).collect()}
    assert len(found) == len(rows) and len({r.archive for r in found.values()}) > 1
    first: dict[str, int] = {}
    for i, _, html in rows:
        payload, r = html or "", found[f"urn:page:{i}"]
        origin = first.setdefault(payload, i)
        assert r.payload_digest == archives.payload_digest(payload.encode()) and r.payload_bytes == len(payload.encode())
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", f"urn:page:{origin}"))
        assert r.payload.decode() == (payload if origin == i else "")


@pytest.mark.parametrize("zipped", [True, False])
def test_salvage_goes_on_after_damage(zipped: bool) -> None:
    records = [archives.record("u", str(i), b"body %d" % i * 50, archives.payload_digest(b"body %d" % i * 50), None) + b"\r\n\r\n" for i in range(6)]
    parts = [gzip.compress(r) for r in records] if zipped else records
    parts[1] = parts[1][:-40]  # cut off
    parts[3] = parts[3][:60] + b"\x00\xff" + parts[3][62:]  # overwritten
    parts[4] = b"junk" + parts[4]
    data = b"".join(parts)
    found = list(archives.salvage(data))
    good = [e for e in found if "problem" not in e]
    assert [e["record_id"] for e in good if e["record_id"] in "0245"] == ["0", "2", "4", "5"]
    assert sum(e["length"] for e in found) == len(data) and any("problem" in e for e in found)
    assert list(archives.salvage(b"")) == []


@pytest.mark.parametrize("together", [True, False])
def test_salvage_takes_http_responses_and_other_digests(together: bool) -> None:
    # Made-up responses, with the digest of the body as crawlers state it; the last one is damaged on purpose.
    body, chunks = b"<p>page</p>", b"4\r\n<p>p\r\n7\r\nage</p>\r\n0\r\n\r\n"
    sha1 = archives.payload_digest(body)
    cases = [(b"", body, f"sha1:{sha1}"), (b"", body, "sha256:" + hashlib.sha256(body).hexdigest()), (b"", body, "blake3:abc"), (b"\r\nTransfer-Encoding: chunked", chunks, f"sha1:{sha1}"), (b"", b"<p>pagE</p>", f"sha1:{sha1}")]
    records = []
    for n, (field, sent, digest) in enumerate(cases):
        block = b"HTTP/1.1 200 OK" + field + b"\r\n\r\n" + sent
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{n}>\r\nWARC-Payload-Digest: {digest}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
        records.append(head.encode() + block + b"\r\n\r\n")
    data = gzip.compress(b"".join(records)) if together else b"".join(map(gzip.compress, records))
    found = list(archives.salvage(data))
    assert [e.get("record_id") for e in found] == ["0", "1", "2", "3", None] and found[4]["problem"] == "digest does not fit"
    assert [e["payload"] for e in found[:4]] == [body, body, body, chunks] and found[0]["http_head"] == b"HTTP/1.1 200 OK"
    assert sum(e["length"] for e in found) == len(data)


def test_shards_are_even_and_gapless(spark: SparkSession, docs: DataFrame, empty: DataFrame) -> None:
    copies = docs.union(spark.createDataFrame([(1000 + i, "the same text in a third of all rows", 0, "") for i in range(3000)], DOCUMENTS))
    dealt = sharding.deal_to_shards(copies, 4, part_bytes=3000).collect()
    assert len(dealt) == copies.count()
    sizes = {s: sum(r["size"] for r in dealt if r.shard == s) for s in range(4)}
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in dealt if r.doc_id != 7) or max(sizes.values()) < 1.3 * sum(sizes.values()) / 4
    for s in range(4):
        assert sorted(r.slot for r in dealt if r.shard == s) == list(range(sum(r.shard == s for r in dealt)))
    assert sharding.deal_to_shards(empty, 4).count() == 0


def test_vectors_match_all_pairs(spark: SparkSession) -> None:
    draw = np.random.default_rng(1)
    base = draw.standard_normal((12, 8))
    near = np.concatenate([base + draw.standard_normal(base.shape) * s for s in (0, 0.05, 0.1, 0.2, 0.3)])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8), (905, [1.0] * 3), (None, near[0].tolist())]
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    cosine = unit @ unit.T
    expected = groups(list(range(len(near))), lambda a, b: cosine[a, b] >= 0.95)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.link_vectors(table, cell_rows=8, block_rows=4).collect()
    for r in found:
        if r.id is None or r.id >= 900:
            assert (r.n_links, r.component_id, r.kept) == (0, r.id, r.id is not None)
        else:
            assert (r.n_links, r.component_id) == ((cosine[r.id] >= 0.95).sum() - 1, expected[r.id])
    assert len(found) == len(rows) + len(odd) and vectors.link_vectors(table.limit(0)).count() == 0


def test_copies_of_vectors_and_shared_ids_match_all_pairs(spark: SparkSession) -> None:
    draw = np.random.default_rng(3)
    base = np.repeat(draw.standard_normal((15, 8)), 4, axis=0) + 0.15 * draw.standard_normal((60, 8))
    ids, at = draw.integers(0, 400, 600), np.where(draw.random(600) < 0.3, 0, draw.integers(0, 60, 600))
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    rows, links = unit[at], np.zeros((400, 400), np.int64)
    np.add.at(links, (ids[:, None], ids[None]), (rows @ rows.T >= 0.95) & (ids[:, None] != ids[None]))
    expected = groups(sorted({*ids.tolist()}), lambda a, b: links[a, b])
    table = spark.createDataFrame([(i, base[k].tolist()) for i, k in zip(ids.tolist(), at, strict=True)], "vec_id long, embedding array<double>")
    found = vectors.link_vectors(table, cell_rows=60, block_rows=4).collect()
    assert len(found) == 600 and {(r.id, r.n_links, r.component_id) for r in found} == {(i, links[i].sum(), c) for i, c in expected.items()}


def test_vectors_are_stored_once_and_sent_by_any_number_of_tasks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    draw, stored, save = np.random.default_rng(6), [], vectors.saved
    near = np.repeat(draw.standard_normal((40, 8)), 5, axis=0) + 0.2 * draw.standard_normal((200, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vectors, "saved", lambda df, folder: stored.append(save(df, folder)) or stored[-1])
    found = [sorted(vectors.link_vectors(table, cell_rows=20, block_rows=4, sent_numbers=n).collect()) for n in (1 << 25, 256)]
    assert found[0] == found[1] and sum(r.n_links for r in found[0]) > 0
    assert [t.count() for t in stored if "vector" in t.columns] == [200, 200]


def test_pairs_of_like_vectors_come_in_bounded_pieces() -> None:
    x = np.tile([0.6, 0.8], (3000, 1))
    sizes = [len(i) for i, _ in vectors._pairs(x, x[:100], 0.95)]
    assert sum(sizes) == 300_000 and max(sizes) <= 512 * 100


def test_only_rows_with_pairs_are_searched(monkeypatch: pytest.MonkeyPatch) -> None:
    x = np.random.default_rng(2).standard_normal((1200, 16))
    x[[3, 700, 1100]] = x[5] * [[1.0], [2.0], [0.5]]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    searched, nonzero = [], np.nonzero
    monkeypatch.setattr(np, "nonzero", lambda a: searched.append(len(a) * (a.ndim - 1)) or nonzero(a))
    found = {(i, j) for a, b in vectors._pairs(x, x[:6], 0.95) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    assert found == {(i, i) for i in range(6)} | {(i, j) for i in (3, 5, 700, 1100) for j in (3, 5)}
    assert sum(searched) == 8
    assert all(not len(a) for a, _ in vectors._pairs(x, x[:0], 0.95))


def test_toxicity_on_held_out_texts(spark: SparkSession, empty: DataFrame) -> None:
    draw, texts = random.Random(4), random_texts(500, seed=9)
    rows = []
    for i, text in enumerate(texts):
        words = text.split()
        toxic = draw.random() < 0.3
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words) + 1), draw.choice(["idiot", "M0R0N", "grumbol" + draw.choice("abc"), "grumbol" + draw.choice("xyz")]))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = table.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(table, labels.where("doc_id < 400"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 400"), model, keep=["toxic"]).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    assert toxicity.without_toxic(empty, labels).count() == 0
    assert toxicity.without_toxic(table, labels.limit(0)).columns == table.columns


def test_language_model_counts_exactly_and_beats_frequencies(spark: SparkSession, sf001: str, docs: DataFrame) -> None:
    corpus = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    model = recurrent.fit_language_model(corpus.where("doc_id % 5 <> 1"), frequent_words=3000)
    scored = recurrent.score_documents(corpus.where("doc_id % 5 = 1"), model, keep=["doc_id"]).collect()
    assert sum(r.score for r in scored) > 0.98 * sum(r.base_score for r in scored)
    counts: dict[str, int] = {}
    for r in corpus.where("doc_id % 5 <> 1").collect():
        for w in [*WORD.findall(small(r.text)), ""]:
            counts[w] = counts.get(w, 0) + 1
    total, texts = sum(counts.values()), texts_of(corpus)
    for r in scored:
        w = [*WORD.findall(small(texts[r.doc_id])), ""]
        base = sum(np.log10((counts.get(x, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(base)
    nothing = recurrent.fit_language_model(docs.limit(0))
    assert recurrent.score_documents(docs, nothing, keep=["doc_id"]).where("n_known = 0").count() == docs.count()


def test_licenses_from_notices_and_folders(spark: SparkSession) -> None:
    rows = [
        ("a/LICENSE", "Some words\nReleased under the MIT License.\nmore"),
        ("a/b/c/x.txt", "nothing here"),
        ("a/b/y.txt", "// licensed under the apache license, version 2.0"),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e/z.txt", None),
        ("q.txt", ""),
        ("other/q.txt", "This licence is unlike all the others that anyone has ever written down"),
        (None, "Released under the MIT License."),
    ]
    found = {r.path: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"), keep=["path"]).collect()}
    assert {p: (r.license, r.license_from) for p, r in found.items()} == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c/x.txt": ("MIT", "a/LICENSE"),
        "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"),
        "a/b/d/COPYING": ("GPL-3.0", "a/b/d/COPYING"),
        "a/b/d/e/z.txt": ("GPL-3.0", "a/b/d/COPYING"),
        "q.txt": (None, None),
        "other/q.txt": (None, None),
        None: (None, None),
    }
