"""What deliveries cover, from a stored summary of each batch.

A summary is one short row: exact counts and extremes, and two sketches of
distinct values. Summaries of any batches can be combined, so a question about a
hundred batches never needs their rows again, and a new batch only adds its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # 2**14 registers: estimates are off by about 0.8 %


def batch_summaries(feed: DataFrame) -> DataFrame:
    """One summary for each batch of the feed."""
    year = F.col("date").cast("int")
    filled = F.when(F.col("value").isNotNull(), F.xxhash64("indicator_code", "country_code", "country_name", "date"))
    return feed.groupBy("batch_id").agg(
        F.min("received_at").alias("first_received"),
        F.hll_sketch_agg(F.when(F.col("country_code") != "", F.col("country_code")), SKETCH_SIZE).alias("entities"),
        F.hll_sketch_agg(filled, SKETCH_SIZE).alias("filled_keys"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
    )


def store_summaries(feed: DataFrame, folder: str) -> None:
    """Write the summaries of the feed's batches below ``folder``; others that lie there stay.

    A batch that is summed up again replaces its earlier summary, so that a
    repeated run changes nothing.
    """
    summaries = batch_summaries(feed).repartition("batch_id")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries below ``folder``."""
    return spark.read.parquet(folder).withColumn("batch_id", F.col("batch_id").cast("long"))


def _answers(frame: str = "") -> list[Column]:
    """The coverage of all summaries that an aggregate, or a window's ``frame``, takes in."""
    over = lambda call: F.expr(f"{call} {frame}")
    return [
        F.hll_sketch_estimate(over("hll_union_agg(entities)")).cast("double").alias("entities"),
        F.hll_sketch_estimate(over("hll_union_agg(filled_keys)")).cast("double").alias("filled_keys"),
        over("min(first_year)").alias("first_year"),
        over("max(last_year)").alias("last_year"),
        (100 * over("sum(n_missing)") / over("sum(n_rows)")).alias("missing_pct"),
    ]


def coverage(summaries: DataFrame) -> DataFrame:
    """One row on all given summaries together: entities and filled keys (estimates), years and share of missing values."""
    return summaries.agg(*_answers())


def coverage_so_far(summaries: DataFrame) -> DataFrame:
    """For each batch the coverage of it and all before it, in the order in which they began to arrive.

    One task goes through the summaries, one row of about 30 KB a batch.
    """
    return summaries.select("batch_id", *_answers("over (order by first_received, batch_id rows between unbounded preceding and current row)"))
