"""Find which columns of a table determine which others, and the rows that disagree.

The search goes level by level, from one determining column to several. Once some
columns determine another, larger sets with the same columns are not looked at.

Most rules are far from true. That shows within single batches of rows: as many rows
as must go from each of them must go from the whole table, at least. Only rules that
pass this test are counted over all rows, and only where rows that agree in the
determining columns differ in another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.session import new_work_dir

Rule = tuple[tuple[str, ...], str]


def raw_with_attributes(indicators: DataFrame, countries: DataFrame) -> DataFrame:
    """Every raw indicator row with the attributes of the entity that has its code."""
    return indicators.join(countries.select("country_code", "region", "income_group", "capital_city", "is_aggregate"), "country_code", "left")


def _comparable(table: DataFrame, column: str) -> Column:
    """A text that is equal for equal values; null and NaN are one value."""
    value = F.col(f"`{column}`")
    if dict(table.dtypes)[column] in ("double", "float"):
        value = F.when(~F.isnan(value), value + F.lit(0.0))
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _texts(table: DataFrame, *keep: Column) -> DataFrame:
    """Every column as comparable texts, under its name with ``=`` in front."""
    return table.select(*keep, *(_comparable(table, c).alias(f"={c}") for c in table.columns))


def _text(column: str) -> Column:
    return F.col(f"`={column}`")


def _saved(df: DataFrame) -> DataFrame:
    """The same rows from a new folder, so that their size is known and few of them are broadcast."""
    path = new_work_dir(df.sparkSession, "dependencies")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _broken_within_batches(texts: DataFrame, rules: list[Rule], enough: float) -> dict[int, int]:
    """For each rule's number, the rows to remove for it to hold within each batch of rows.

    The whole table needs no fewer. A task stops counting a rule beyond ``enough``.
    """
    names = sorted({c for d, r in rules for c in (*d, r)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broken = np.zeros(len(rules), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = {c: batch[f"={c}"].dictionary_encode().indices.to_numpy().astype(np.int64) for c in names}
            groups: dict[tuple[str, ...], np.ndarray] = {}
            for i in np.flatnonzero(broken <= enough):
                chosen, column = rules[i]
                if chosen not in groups:
                    group = codes[chosen[0]]
                    for c in chosen[1:]:
                        group = np.unique(group * batch.num_rows + codes[c], return_inverse=True)[1]
                    groups[chosen] = group
                pairs = np.sort(groups[chosen] * batch.num_rows + codes[column])
                first = np.flatnonzero(np.diff(pairs, prepend=-1))
                sizes = np.diff(first, append=pairs.size)
                most = np.maximum.reduceat(sizes, np.flatnonzero(np.diff(pairs[first] // batch.num_rows, prepend=-1)))
                broken[i] += pairs.size - most.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rules))), pa.array(broken)], names=["rule", "n"])

    counted = texts.select(*(_text(c) for c in names)).mapInArrow(run, "rule long, n long")
    return {r.rule: r.n for r in counted.groupBy("rule").agg(F.sum("n").alias("n")).collect()}


def _in_split_groups(texts: DataFrame, rules: list[Rule], *keep: str) -> DataFrame:
    """Rows once per rule, with the rule's number, the determining values and the dependent one.

    Left out are rows whose whole group, equal in the determining columns, agrees in
    all columns that some rule derives from these.
    """
    sets: dict[tuple[str, ...], list[int]] = {}
    for i, (chosen, _) in enumerate(rules):
        sets.setdefault(chosen, []).append(i)
    place = [F.struct(F.lit(s).alias("set"), F.xxhash64(*map(_text, d)).alias("place")) for s, d in enumerate(sets)]
    value = [F.xxhash64(*(_text(rules[i][1]) for i in own)) for own in sets.values()]
    groups = texts.select(F.inline(F.array(*(F.struct(p["set"].alias("set"), p["place"].alias("place"), v.alias("value")) for p, v in zip(place, value, strict=True)))))
    split = _saved(groups.groupBy("set", "place").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).where("lo <> hi").select("set", "place"))
    rows = texts.select("*", F.inline(F.array(*place))).join(split, ["set", "place"], "left_semi")
    cases = [
        F.array(*(F.struct(F.lit(i).alias("rule"), F.array(*map(_text, d)).alias("key"), _text(rules[i][1]).alias("value")) for i in own))
        for d, own in sets.items()
    ]
    uses = F.when(F.col("set") == 0, cases[0])
    for s, case in enumerate(cases[1:], 1):
        uses = uses.when(F.col("set") == s, case)
    return rows.select(*keep, F.inline(uses))


def find_rules(table: DataFrame, determinants: list[str], most: int = 3, tolerance: float = 0.01) -> dict[Rule, int]:
    """Smallest sets of up to ``most`` determinants for each column, with the rows to remove for no exception.

    A rule holds if these are at most the share ``tolerance`` of all rows. Only one
    count per rule tried comes back from the cluster. An empty table has no rules.
    """
    total, found, texts = table.count(), {}, _texts(table)
    for size in range(1, most + 1) if total else ():
        rules = [
            (chosen, column)
            for chosen in combinations(sorted(determinants), size)
            for column in table.columns
            if column not in chosen and not any(column == r and set(d) < set(chosen) for d, r in found)
        ]
        if rules:
            least = _broken_within_batches(texts, rules, tolerance * total)
            rules = [rule for i, rule in enumerate(rules) if least[i] <= tolerance * total]
        if not rules:
            continue
        counts = _in_split_groups(texts, rules).groupBy("rule", "key", "value").agg(F.count("*").alias("n"))
        broken = counts.groupBy("rule", "key").agg((F.sum("n") - F.max("n")).alias("n")).groupBy("rule").agg(F.sum("n").alias("n"))
        violations = dict.fromkeys(range(len(rules)), 0) | {r.rule: r.n for r in broken.collect()}
        found |= {rules[i]: n for i, n in violations.items() if n <= tolerance * total}
    return found


def disagreeing_rows(table: DataFrame, rules: list[Rule]) -> DataFrame:
    """``determinants``, ``dependent`` and ``row``: all rows that agree in a rule's determinants but not in its dependent."""
    names = F.array(*(F.struct(F.lit(",".join(d)).alias("determinants"), F.lit(r).alias("dependent")) for d, r in rules))
    rows = _in_split_groups(_texts(table, F.struct(*table.columns).alias("row")), rules, "row")
    split = _saved(rows.groupBy("rule", "key").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).where("lo <> hi").select("rule", "key"))
    return rows.join(split, ["rule", "key"], "left_semi").select(F.get(names, F.col("rule")).alias("name"), "row").select("name.*", "row")
