"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are rates: insults from a general list and from a lexicon learned
from labelled texts, address in the second person close to them, capitals,
punctuation and disguised spelling. Isotonic regression on other labelled texts
turns the trees' margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved, shared_folder
from yearpanel.llm.words import LOWER, Words, annotated, free_name, words_of

#: Common English insults.
INSULTS = (
    "arse ass asshole bastard bitch bullshit clown crap cretin dimwit disgusting dumb dumbass fool freak fuck fucking"
    " garbage hate idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic pig prick retard scum"
    " scumbag shit shut stupid sucker trash ugly vermin whore worthless"
).split()

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()

#: Digits and signs that stand for letters in disguised spelling.
DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

BEGINNINGS = (4, 5, 6)
N_FEATURES = 9

_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLD = LOWER.copy()
_FOLD[[ord(c) for c in DISGUISE]] = [ord(c) for c in DISGUISE.values()]
_SIGN = np.zeros(256, bool)
_SIGN[[*(ord(c) for c in DISGUISE), ord("*")]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_LOUD = np.zeros(256, bool)
_LOUD[[ord("!"), ord("?")]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def _letters(texts: pa.Array) -> Words:
    """Runs of letters, small, with disguises undone."""
    return words_of(texts, _PLAIN, fold=_FOLD, beginnings=BEGINNINGS)


_INSULTS = np.unique(_letters(pa.array(INSULTS)).hash)
_YOU = np.unique(_letters(pa.array(SECOND_PERSON)).hash)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted table."""
    if not table.size:
        return np.zeros(values.size, bool)
    return table[np.minimum(np.searchsorted(table, values), table.size - 1)] == values


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of features for each text, whatever the others are; empty texts have zeros."""
    words = _letters(texts)
    total = lambda flags, bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    listed, learned = _among(words.hash, _INSULTS), _among(words.hash, lexicon)
    for k in BEGINNINGS:
        learned |= _among(words.beginnings[k], lexicon)
    either = listed | learned
    place, first, end = np.arange(either.size), np.repeat(words.first[:-1], words.counts), np.repeat(words.first[1:], words.counts)
    seen = np.concatenate([[0], np.cumsum(either)])
    near = seen[np.minimum(place + 6, end)] > seen[np.maximum(place - 5, first)]  # within five words of the same text
    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(words.text_at), 1)
    data, at = words.data, words.text_at
    small = _PLAIN[LOWER[data]]
    disguised = np.zeros(data.size, bool)
    disguised[1:-1] = _SIGN[data[1:-1]] & small[:-2] & small[2:]
    filled = np.diff(at) > 0
    disguised[at[:-1][filled]] = disguised[at[1:][filled] - 1] = False  # what lies beyond belongs to another text
    hits = total(either, words.first)
    return np.column_stack(
        [
            np.log1p(hits),
            hits / n,
            total(listed, words.first) / n,
            total(learned, words.first) / n,
            total(_among(words.hash, _YOU) & near, words.first) / n,
            total(_CAPITAL[data], at) / size,
            total(_LOUD[data], at) / size,
            total(_PUNCTUATION[data], at) / size,
            total(disguised, at) / size,
        ]
    )


def _with_features(docs: DataFrame, lexicon: np.ndarray, text: str, keep: list[str], name: str) -> DataFrame:
    def work(texts: pa.Array) -> pa.Array:
        flat = features(texts, lexicon).ravel()
        return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, N_FEATURES, dtype=np.int32), flat)

    return annotated(docs, text, keep, name, "array<double>", work)


def _learned_lexicon(labelled: DataFrame, most: int) -> np.ndarray:
    """Hashes of words and word beginnings that toxic texts have far more often than others.

    A beginning covers all inflections. Occurrences count once for each word in
    front of them, so that copies of one text do not make its words suspicious.
    """

    def work(texts: pa.Array) -> pa.Array:
        words = _letters(texts)
        before = np.concatenate([np.zeros(1, np.uint64), words.hash[:-1]])[: words.hash.size]
        before[words.first[:-1][words.counts > 0]] = 0
        parts = [words.hash, *(words.beginnings[k] for k in BEGINNINGS)]
        text = np.tile(words.text_of, len(parts))
        pairs = np.column_stack([np.concatenate(parts), np.tile(before, len(parts))]).view(np.int64)
        flat = pa.StructArray.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["part", "before"])
        order = np.argsort(text, kind="stable")
        return pa.ListArray.from_arrays((words.first * len(parts)).astype(np.int32), flat.take(pa.array(order)))

    found = annotated(labelled, "text", ["toxic"], "found", "array<struct<part: bigint, before: bigint>>", work)
    uses = found.select("toxic", F.explode("found").alias("use")).select("toxic", "use.*").where("part <> 0").distinct()
    counts = uses.groupBy("part").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("f"))
    total = counts.agg(F.sum("t"), F.sum("f")).first()
    if not total[0] or not total[1]:
        return np.empty(0, np.uint64)
    share = total[0] / (total[0] + total[1])
    expected, n = share * (F.col("t") + F.col("f")), F.col("t") + F.col("f")
    gain = 2 * (F.col("t") * F.log(F.col("t") / expected) + F.when(F.col("f") > 0, F.col("f") * F.log(F.col("f") / (n - expected))).otherwise(0))
    # Evidence of 20 arises by chance about once in 100,000 words.
    best = counts.where((F.col("t") >= 4) & (F.col("t") > 10 * F.col("f"))).withColumn("gain", gain).where("gain > 20")
    rows = best.orderBy(F.desc("gain"), "part").limit(most).select("part").collect()
    return np.unique(np.array([r.part for r in rows], np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; ``trees`` is None where labels of one kind are missing."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    lexicon_rows: int = 6000,
    tree_rows: int = 20_000,
    lexicon_size: int = 5000,
) -> ToxicityModel:
    """Learn from labelled documents: labels 1 and 0; others, nulls and ids without a document are left out.

    The lexicon, the trees and the calibration learn from different documents.
    The fit is bounded: ``lexicon_rows`` documents, half of them toxic, for the
    lexicon, ``tree_rows`` for the trees and half as many for the calibration.
    Of labels that share an id, one of those given counts.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").dropDuplicates(["id"])
    known = known.withColumn("order", F.xxhash64("id", F.lit(1))).withColumn("part", F.pmod("order", F.lit(10)))
    first = lambda rows, n: rows.orderBy("order", "id").limit(n)
    chosen = (
        first(known.where("part < 4 and toxic = 1"), lexicon_rows // 2)
        .union(first(known.where("part < 4 and toxic = 0"), lexicon_rows // 2))
        .union(first(known.where("part between 4 and 7"), tree_rows))
        .union(first(known.where("part > 7"), tree_rows // 2))
    )
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    texts = saved(texts.select("text", "toxic", "part"), shared_folder(spark))
    lexicon = _learned_lexicon(texts.where("part < 4"), lexicon_size)
    rows = _with_features(texts.where("part > 3"), lexicon, "text", ["toxic", "part"], "values")
    rows = saved(rows, shared_folder(spark)).select(F.col("toxic").cast("double").alias("label"), "part", array_to_vector("values").alias("features"))
    kinds = {(r.part > 7, r.label) for r in rows.select("part", "label").distinct().collect()}
    if len(kinds) < 4:
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=7).fit(rows.where("part < 8"))
    margin = trees.transform(rows.where("part > 7")).select("label", _margin("rawPrediction").alias("margin"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margin))


def _margin(raw: str) -> Column:
    return vector_to_array(raw)[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, keep: list[str], text: str = "text", name: str = "score") -> DataFrame:
    """Columns ``keep`` of docs and a score from 0 to 1: the probability that the whole text is toxic.

    Null texts score like empty ones. Rows are scored one by one, repeated or
    not. A model fitted without labels of both kinds scores by the share of
    insults in a text's first hits: h / (h + 1) for h of them.
    """
    packed = docs.select(F.struct(F.lit(0), *keep).alias("row"), F.col(text).alias("text"))
    rows = _with_features(packed, model.lexicon, "text", ["row"], "values")
    if model.trees is None:
        score = 1 - F.exp(-F.col("values")[0])
    else:
        rows = model.trees.transform(rows.withColumn("features", array_to_vector("values")))
        rows = model.calibration.transform(rows.withColumn("margin", _margin("rawPrediction")))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return rows.select(*(F.col("row")[c].alias(c) for c in keep), score.alias(name))


def _held_out(id: str) -> Column:
    """A fifth of the documents, which models do not learn from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def without_toxic(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", **options: object) -> DataFrame:
    """The documents that are more likely clean than toxic, with all their columns."""
    name = free_name(docs, "score")
    model = fit_toxicity(docs, labels.where(~_held_out(id)), id=id, **options)
    return score_toxicity(docs, model, keep=docs.columns, name=name).where(F.col(name) < 0.5).drop(name)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the labels of a fifth of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~_held_out("doc_id")))
    scores = score_toxicity(docs, model, keep=["doc_id"])
    return scores.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
