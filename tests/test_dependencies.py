"""Rules between columns, against trying all of them row by row."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import SparkSession

from yearpanel.operators.dependencies import _broken_within_batches, _in_split_groups, _texts, disagreeing_rows, find_rules

COLUMNS = ["a", "b", "c", "x"]
ROWS = [(i % 6, "uvw"[i % 3] if i != 7 else None, i % 2 if i % 5 else None, float(i % 3) if i % 3 else (float("nan") if i % 2 else None)) for i in range(60)]


def by_hand(tolerance: float) -> dict:
    rows = [tuple(None if v != v else v for v in r) for r in ROWS]
    found = {}
    for size in (1, 2, 3):
        for chosen in combinations(range(3), size):
            for column in set(range(4)) - set(chosen):
                if any(column == r and set(d) < set(chosen) for d, r in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in chosen)][r[column]] += 1
                broken = len(rows) - sum(max(g.values()) for g in groups.values())
                if broken <= tolerance * len(rows):
                    found[chosen, column] = broken
    return {(tuple(COLUMNS[i] for i in d), COLUMNS[r]): n for (d, r), n in found.items()}


def test_rules_equal_trying_all(spark: SparkSession) -> None:
    table = spark.createDataFrame(ROWS, "a int, b string, c int, x double")
    for tolerance in (0.0, 0.02, 0.3):
        assert find_rules(table, COLUMNS[:3], tolerance=tolerance) == by_hand(tolerance)
    assert find_rules(table, COLUMNS[:3], tolerance=0.02)[("a",), "b"] == 1
    rows = disagreeing_rows(table, [(("a",), "b"), (("a",), "x")]).collect()
    assert {(r.determinants, r.dependent) for r in rows} == {("a", "b")}
    assert sorted(str(r.row.b) for r in rows) == sorted(str(b) for a, b, *_ in ROWS if a == 7 % 6)
    assert find_rules(table.limit(0), COLUMNS[:3]) == {}


def test_only_doubtful_rows_are_counted_over_the_whole_table(spark: SparkSession) -> None:
    rows = [(i, i % 3, i % 500) for i in range(5000)] + [(7, 1, 8)]
    texts = _texts(spark.createDataFrame(rows, "a int, b int, c int"))
    rules = [(("b",), "c"), (("a",), "b"), (("a",), "c")]
    broken = _broken_within_batches(texts, rules, 50)
    assert broken[0] > 50 and broken[1] == 0 and broken[2] <= 1
    left = _in_split_groups(texts, rules[1:]).collect()  # both rows with a = 7, once a rule
    assert sorted((r.rule, r.key, r.value) for r in left) == [(0, ["=7"], "=1"), (0, ["=7"], "=1"), (1, ["=7"], "=7"), (1, ["=7"], "=8")]
