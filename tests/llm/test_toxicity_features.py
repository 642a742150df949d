"""A text's toxicity features must not depend on the texts around it.

All texts in this file are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from yearpanel.llm import toxicity

TEXTS = [None, "", "thank you", "idiot is a word", "4", "a", "@", "a1", "0b", "you", "M0R0N !!", "u r a m*ron", " ", "nice to meet you", "x " * 9 + "you", "idiot " * 3, "é"]


def test_features_are_the_same_alone_and_in_any_batch() -> None:
    lexicon = np.unique(toxicity._letters(pa.array(["word", "meet"])).hash)
    alone = {t: toxicity.features(pa.array([t], pa.string()), lexicon)[0] for t in TEXTS}
    draw = random.Random(2)
    for _ in range(200):
        batch = draw.choices(TEXTS, k=draw.randint(1, 12))
        for text, row in zip(batch, toxicity.features(pa.array(batch, pa.string()), lexicon), strict=True):
            assert np.array_equal(row, alone[text]), (batch, text)
    assert not alone["thank you"].any()


def test_scores_of_odd_rows(spark: SparkSession) -> None:
    """Null and empty texts, repeated rows and columns named like the results all keep their rows."""
    schema = "doc_id long, text string, toxic int, score string"
    rows = [(i, t, None, "kept") for i, t in enumerate(TEXTS)] + [(1, "", None, "kept"), (None, "you idiot", 1, None)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))] + [(None, 1), (99, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs.drop("score"), model, keep=["doc_id", "text"]).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if not (r.text or "").strip()}) == 1
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.score for r in kept.collect()} <= {"kept", None}
