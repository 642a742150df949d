"""Publishing the star schema to the Spark catalog and querying it with SQL.

Publishing writes each version of a table to a new folder and then points the
table's name at it, so running it twice leaves the same tables, and folders
left by earlier sessions do no harm.  SQL runs through ``spark.sql`` with named
parameters, so a value such as an entity name with an apostrophe is bound,
never spliced into the text.

Spark SQL differs from some other dialects in ways that matter for the
panel queries: ``/`` is always fractional division (use ``div`` for the
integer decade, ``year div 10 * 10``), and ``round`` rounds half away from
zero while ``bround`` rounds half to even.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIM_TABLE = "dim_country"
FACT_TABLE = "fact_demographics"


def qualified(spark: SparkSession, name: str, database: str | None) -> str:
    """The table's full name; a bare one could mean a view of the session."""
    return f"{database or spark.catalog.currentDatabase()}.{name}"


def publish_table(df: DataFrame, name: str, database: str | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a catalog table with ``df`` (Parquet), keeping names and types."""
    spark = df.sparkSession
    table = qualified(spark, name, database)
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(table)


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run one SQL statement; a final semicolon and comments are allowed."""
    statement = text.strip().rstrip(";").strip()
    return spark.sql(statement, args=dict(args) if args else None)


def bundled_sql(name: str) -> str:
    """Text of a SQL file shipped with the package (``yearpanel/sql``)."""
    return resources.files("yearpanel.sql").joinpath(name).read_text(encoding="utf-8")


def content_by(df: DataFrame, by: str) -> DataFrame:
    """For each value of ``by``, a ``digest`` of its rows that is the same in any order.

    Equal rows count as often as they occur, and nulls are equal to each other.
    """
    columns = sorted(df.columns)
    row = [*(F.col(c).isNull() for c in columns), *columns]
    sums = (F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2))
    return df.groupBy(by).agg(F.struct(F.count("*"), *sums).alias("digest"))


def republish_changed(df: DataFrame, name: str, database: str | None = None, by: str = "year") -> DataFrame:
    """Bring a published table up to date with ``df``, writing only the partitions whose rows differ.

    The table must have been published with the partition column ``by``, which
    holds no nulls. Returns one row for each of its values, before or after:
    ``change`` (added, removed, changed or unchanged) and ``row_count`` as read
    back. Partitions are replaced one by one; a run that was cut short is made
    good by the next, which again compares what is stored. The files of a removed
    partition stay, but the table no longer lists them.
    """
    spark = df.sparkSession
    table = qualified(spark, name, database)
    old, new = (content_by(rows, by).withColumnRenamed("digest", side) for side, rows in (("old", spark.table(table)), ("new", df)))
    change = F.expr("case when old is null then 'added' when new is null then 'removed' when old = new then 'unchanged' else 'changed' end")
    changes = old.join(new, by, "full").select(by, change.alias("change"))
    found = changes.collect()  # one row a partition
    rewritten = [r[by] for r in found if r["change"] in ("added", "changed")]
    if rewritten:
        folder = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
        rows = df.where(F.col(by).isin(rewritten)).hint("rebalance", by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder)
    for row in found:
        step = {"added": "ADD IF NOT EXISTS", "removed": "DROP IF EXISTS"}.get(row["change"])
        if step:
            spark.sql(f"ALTER TABLE {table} {step} PARTITION ({by} = :value)", {"value": row[by]})
    spark.catalog.refreshTable(table)
    counts = spark.table(table).groupBy(by).agg(F.count("*").alias("row_count"))
    return spark.createDataFrame(found, changes.schema).join(counts, by, "left").select(by, "change", F.coalesce("row_count", F.lit(0)).alias("row_count"))
