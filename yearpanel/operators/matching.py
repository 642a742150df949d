"""Find the entity that rows with an unknown code belong to.

Names are compared by edit distance, but only where they can be near. Two names
within the allowed distance share at least half of their pairs of neighbouring
letters. So if each name lists its rarest pairs, just over half of all it has, two
near names have a listed pair in common, and an equi-join on listed pairs finds
all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.expressions import strip_text

PARTS = 4  # names are near if so many times their distance is at most the longer one's length


def _letter_pairs(names: DataFrame) -> DataFrame:
    """Every pair of neighbouring letters of each ``name``, numbered where it comes again."""
    at = F.posexplode(F.sequence(F.lit(1), F.char_length("name") - 1)).alias("_", "at")
    pairs = names.where(F.char_length("name") > 1).select("name", at).select("name", "at", F.substring("name", F.col("at"), F.lit(2)).alias("pair"))
    again = F.expr("row_number() over (partition by name, pair order by at)")
    return pairs.select("name", F.concat("pair", again.cast("string")).alias("pair"))


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of near names (left, right, distance) from two tables of distinct ``name``."""
    pairs = _letter_pairs(left.union(right).distinct())
    counted = pairs.join(pairs.groupBy("pair").count(), "pair")
    place = F.expr("row_number() over (partition by name order by count, pair)")
    # Near names share at least half of the longer one's length, less one, of their pairs.
    shared = F.greatest(F.lit(1), F.ceil(F.char_length("name") / 2 - 1))
    listed = counted.withColumn("place", place).where(F.col("place") <= F.char_length("name") - 1 - shared + 1).select("name", "pair")
    side = lambda names, as_: listed.join(names, "name", "left_semi").select(F.col("name").alias(as_), "pair")
    met = side(left, "left").join(side(right, "right"), "pair").select("left", "right").distinct()
    same = left.join(right, "name", "left_semi").select(F.col("name").alias("left"), F.col("name").alias("right"))  # also names of one letter
    apart = met.union(same).distinct().withColumn("distance", F.levenshtein("left", "right"))
    return apart.where(F.col("distance") * PARTS <= F.greatest(F.char_length("left"), F.char_length("right")))


def orphan_matches(indicators_raw: DataFrame, countries_raw: DataFrame, dim: DataFrame) -> DataFrame:
    """For every code and name without an entity: ``lost_rows``, and the entity they most likely mean.

    A code that only differs by white space is matched by ``code``. Otherwise
    the entity with the nearest name is taken, whatever its letters' case; of
    several the one with the smallest code, and ``equally_near`` counts them.
    Codes of aggregates, null and blank ones are no orphans. Repeated rows all
    count as lost.
    """
    fold = lambda c: F.lower(strip_text(c))
    code: Column = strip_text("country_code")
    groups = countries_raw.where("is_aggregate").select(code.alias("code")).distinct()
    unknown = indicators_raw.join(dim.select("country_code"), "country_code", "left_anti").where(code != "")
    lost = unknown.groupBy("country_code", "country_name").agg(F.count("*").alias("lost_rows")).withColumn("code", code)
    lost = lost.join(groups, "code", "left_anti").withColumn("name", fold("country_name"))
    entities = dim.select(F.col("country_code").alias("match_code"), F.col("country_name").alias("match_name"))
    by_code = lost.join(entities, F.col("code") == F.col("match_code"), "left")

    # Entities of one name count together, so that a common name makes no more pairs than a rare one.
    named = entities.where("match_name is not null").groupBy(fold("match_name").alias("right")).agg(
        F.min(F.struct("match_code", "match_name")).alias("first"), F.count("*").alias("n")
    )
    open_names = by_code.where("match_code is null").select("name").distinct()
    near = near_names(open_names, named.select(F.col("right").alias("name"))).join(named, "right")
    nearest = near.groupBy("left", "distance").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    nearest = nearest.groupBy(F.col("left").alias("name")).agg(F.min(F.struct("distance", "first", "n")).alias("near"))
    by_name = F.col("match_code").isNull()
    found = by_code.join(nearest, "name", "left").withColumn("near", F.when(by_name, F.col("near")))
    return found.select(
        "country_code",
        "country_name",
        "lost_rows",
        F.coalesce("match_code", "near.first.match_code").alias("match_code"),
        F.coalesce("match_name", "near.first.match_name").alias("match_name"),
        F.when(~by_name, F.lit("code")).when(F.col("near").isNotNull(), F.lit("name")).alias("matched_by"),
        F.col("near.distance").alias("distance"),
        F.col("near.n").alias("equally_near"),
    )
