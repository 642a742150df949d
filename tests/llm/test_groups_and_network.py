"""Connected components and the word network, on small inputs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import SparkSession

from yearpanel.llm import gru
from yearpanel.llm.groups import components


def test_components_end_once_every_node_is_tied_to_the_smallest(spark: SparkSession, scratch_dir: str) -> None:
    links = spark.createDataFrame([(3, 2), (2, 1), (8, 9), (7, 9)], "a long, b long")
    found = {r.node: r.component for r in components(links, scratch_dir).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7}
    assert len(os.listdir(scratch_dir)) == 2  # the links and one round
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {r.component for r in components(chain, scratch_dir).collect()} == {0}
    assert components(links.limit(0), scratch_dir).count() == 0


def test_scores_do_not_depend_on_how_many_words_are_scored_together(monkeypatch: pytest.MonkeyPatch) -> None:
    draw = np.random.default_rng(1)
    first = np.concatenate([[0], np.cumsum([300, 1, 0, 45, 120, 7])])
    word = draw.integers(0, 2 * gru.CLASS_SIZE + 1, first[-1])
    weights = gru.new_weights(np.full(2 * gru.CLASS_SIZE, 3.0), 5.0)
    gru.train(weights, word, first, 0.05, {k: np.full_like(v, 1e-4) for k, v in weights.items()})
    whole = gru.log_likelihood(weights, word, first)
    monkeypatch.setattr(gru, "WORDS_AT_ONCE", 1)
    assert gru.log_likelihood(weights, word, first) == pytest.approx(whole, rel=1e-5)
