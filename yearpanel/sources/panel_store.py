"""A stored wide panel that feed deliveries are merged into, batch by batch.

Each stored row is one key ``(country_code, country_name, year)`` of one batch
and holds, for every measure, the winning delivery as ``struct(published_at,
received_at, value)``.  The panel is the ``max`` of each measure over all
batches, which doesn't depend on their order.

The table is plain Parquet, partitioned by ``batch_id`` and written with Spark's
dynamic partition overwrite: a merge writes only its own batches, a batch merged
twice replaces itself, and an interrupted merge leaves no rows behind.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yearpanel.operators.feed import mapped_feed, vintage, with_year
from yearpanel.schemas import MEASURES

PANEL_KEY = ("country_code", "country_name", "year")

VINTAGE = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

STORED = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(m, VINTAGE) for m in MEASURES]
    + [T.StructField("batch_id", T.LongType())]
)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet folder, or None when nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def delivery_panel(feed: DataFrame, catalog: DataFrame, *within: str) -> DataFrame:
    """Wide winners of a set of feed rows, or of each group ``within`` it: one vintage struct per measure."""
    rows = with_year(mapped_feed(feed, catalog))
    return rows.groupBy(*PANEL_KEY, *within).agg(
        *[F.max(F.when(F.col("column_name") == m, vintage())).alias(m) for m in MEASURES]
    )


def panel_values(panel: DataFrame) -> DataFrame:
    """The wide panel of winning values (null: never delivered or withdrawn)."""
    return panel.select(*PANEL_KEY, *[F.col(f"{m}.value").alias(m) for m in MEASURES])


def store_batches(feed: DataFrame, catalog: DataFrame, root: str) -> None:
    """Write the winners of each batch of ``feed`` to its own partition, replacing what it had."""
    winners = delivery_panel(feed, catalog, "batch_id").hint("rebalance", "batch_id")
    winners.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root)


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The wide panel of winning vintages over all stored batches."""
    stored = read_if_exists(spark, root, STORED)
    stored = spark.createDataFrame([], STORED) if stored is None else stored
    return stored.groupBy(*PANEL_KEY).agg(*[F.max(m).alias(m) for m in MEASURES])


def _chunks(items: list[int], size: int) -> Iterator[list[int]]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


def upsert_feed(
    spark: SparkSession,
    feed: DataFrame,
    catalog: DataFrame,
    root: str,
    batches_per_commit: int = 64,
) -> DataFrame:
    """Merge every feed batch that is not in the table yet, however late it comes.

    Batches are taken in ``batch_id`` order, ``batches_per_commit`` per write, so
    that a restart repeats no more than these.  Returns the wide panel of winning
    values.
    """
    stored = read_if_exists(spark, root, STORED)
    pending = feed if stored is None else feed.join(stored.select("batch_id").distinct(), "batch_id", "left_anti")
    # Batch ids are delivery metadata (hundreds per year), not data rows.
    ids = [r[0] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    for group in _chunks(ids, max(1, batches_per_commit)):
        store_batches(feed.where(F.col("batch_id").isin(group)), catalog, root)
    return panel_values(stored_panel(spark, root))
