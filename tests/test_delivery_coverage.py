"""Coverage from stored batch summaries against counting the batches' rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from yearpanel.operators import coverage
from yearpanel.sources.tables import PanelSource


def counted(rows: list) -> tuple:
    """Entities, filled keys, first and last year and share of missing values of feed rows."""
    keys = {(r.indicator_code, r.country_code, r.country_name, r.date) for r in rows if r.value is not None}
    years = [int(r.date) for r in rows]
    missing = sum(r.value is None for r in rows)
    return len({r.country_code for r in rows} - {""}), len(keys), min(years), max(years), 100 * missing / len(rows)


def assert_near(got: tuple, want: tuple) -> None:
    assert got[:2] == pytest.approx(want[:2], rel=0.05)
    assert got[2:4] == want[2:4]
    assert got[4] == pytest.approx(want[4], abs=1e-12)


@pytest.fixture(params=["sf001", "odd"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture()
def feed(spark: SparkSession, folder: str) -> DataFrame:
    return PanelSource(spark, folder).observation_feed


def test_summaries_of_any_batches_combine(spark: SparkSession, feed: DataFrame, scratch_dir: str) -> None:
    store = f"{scratch_dir}/summaries"
    coverage.store_summaries(feed.where("batch_id % 2 = 0"), store)
    coverage.store_summaries(feed.where("batch_id % 2 = 1"), store)
    coverage.store_summaries(feed.where("batch_id % 5 = 1"), store)  # once more, which changes nothing
    stored = coverage.stored_summaries(spark, store)
    assert stored.count() == feed.select("batch_id").distinct().count()
    some = "batch_id % 3 = 1"
    (got,) = coverage.coverage(stored.where(some)).collect()
    assert_near(tuple(got), counted(feed.where(some).collect()))
