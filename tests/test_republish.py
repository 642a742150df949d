"""A published table brought up to date by rewriting only what changed."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from yearpanel.sources.catalog import publish_table, qualified, republish_changed

SCHEMA = "code string, value double, year int"


def files(spark: SparkSession, name: str) -> dict[str, set[str]]:
    """The data files of the table by partition."""
    out: dict[str, set[str]] = {}
    for file in spark.table(qualified(spark, name, None)).inputFiles():
        path = Path(urlparse(file).path)
        out.setdefault(path.parent.name, set()).add(path.name)
    return out


def changes(found: DataFrame) -> dict[int, tuple[str, int]]:
    return {r.year: (r.change, r.row_count) for r in found.collect()}


def test_only_changed_years_are_rewritten(spark: SparkSession) -> None:
    old = [("a", 1.0, 2000), ("b", None, 2000), ("a", 1.0, 2001), ("a", 1.0, 2001), ("a", 2.0, 2002), (None, None, 2003), ("a", 1.0, 2004)]
    new = [("b", None, 2000), ("a", 1.0, 2000), ("a", 1.0, 2001), ("a", 2.0, 2002), ("b", None, 2002), (None, None, 2003), ("c", 1.0, 2005)]
    publish_table(spark.createDataFrame(old, SCHEMA), "republished", partition_by=("year",))
    before = files(spark, "republished")
    target = spark.createDataFrame(new, SCHEMA)
    want = {2000: ("unchanged", 2), 2001: ("changed", 1), 2002: ("changed", 2), 2003: ("unchanged", 1), 2004: ("removed", 0), 2005: ("added", 1)}
    assert changes(republish_changed(target, "republished")) == want

    after, table = files(spark, "republished"), spark.table(qualified(spark, "republished", None))
    assert {p for p in before if after.get(p) == before[p]} == {"year=2000", "year=2003"}
    assert table.exceptAll(target.select(*table.columns)).isEmpty() and target.select(*table.columns).exceptAll(table).isEmpty()
    assert {c for c, _ in changes(republish_changed(target, "republished")).values()} == {"unchanged"}
    assert files(spark, "republished") == after


def test_swapped_and_moved_nulls_are_changes_and_a_removed_year_can_return(spark: SparkSession) -> None:
    wide = "a double, b double, year int"
    first = spark.createDataFrame([(1.0, None, 1), (2.0, 3.0, 2)], wide)
    publish_table(first, "returning", partition_by=("year",))
    assert changes(republish_changed(spark.createDataFrame([(None, 1.0, 1)], wide), "returning")) == {1: ("changed", 1), 2: ("removed", 0)}
    assert changes(republish_changed(first, "returning")) == {1: ("changed", 1), 2: ("added", 1)}
    assert changes(republish_changed(first.limit(0), "returning")) == {1: ("removed", 0), 2: ("removed", 0)}
