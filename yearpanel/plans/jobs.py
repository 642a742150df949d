"""Table-building jobs: clean, check, publish, export, and SQL over the star.

These jobs have side effects (catalog tables, files); each returns a
DataFrame read back from what it wrote.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import analytics as A
from yearpanel.operators.model import build_dim, build_fact, sorted_fact
from yearpanel.operators.quality import quality_report
from yearpanel.plans.ingest import ingest_country_payloads, ingest_indicator_payloads
from yearpanel.plans.star import Star
from yearpanel.schemas import COUNTRIES_RAW
from yearpanel.session import new_work_dir
from yearpanel.sources.catalog import (
    DIM_TABLE,
    FACT_TABLE,
    bundled_sql,
    publish_table,
    qualified,
    run_sql,
)
from yearpanel.sources.csv_io import read_csv, write_csv

log = logging.getLogger(__name__)


def publish_star(
    spark: SparkSession,
    source_dir: str,
    database: str | None = None,
    partition_fact_by_year: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Build the dimension and fact and replace both catalog tables.

    The tables are written whatever the quality checks say.  With
    ``partition_fact_by_year`` the fact is laid out one folder per year, so
    year filters prune whole folders (worth it once files are large).
    """
    star = Star(spark, source_dir)
    publish_table(star.dim, DIM_TABLE, database)
    fact = star.fact().sortWithinPartitions("country_code", "year")
    publish_table(fact, FACT_TABLE, database, ("year",) if partition_fact_by_year else ())
    dim_t = spark.table(qualified(spark, DIM_TABLE, database))
    fact_t = spark.table(qualified(spark, FACT_TABLE, database))
    return dim_t, fact_t


def clean_to_star_schema(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Clean the raw tables into the star schema, report quality, publish.

    Returns the published fact ordered by entity and year.  The quality
    report (a few rows) is logged; it never stops the job.
    """
    dim_t, fact_t = publish_star(spark, source_dir, database)
    for row in quality_report(fact_t, dim_t).collect():
        log.info("quality %s %s = %s", row["metric"], row["subject"] or "", row["value"])
    return sorted_fact(fact_t)


def publish_star_schema(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Replace dim_country and fact_demographics and verify the load.

    Returns (table_name, row_count) read back from the published tables and
    logs the most-populous preview from them.
    """
    dim_t, fact_t = publish_star(spark, source_dir, database)
    fact_dim = fact_t.join(dim_t.select("country_code", "country_name"), "country_code")
    for row in A.most_populous(fact_dim).collect():
        log.info("preview %s %s %s", row["country_name"], row["year"], row["population_total"])
    counts = [
        dim_t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(DIM_TABLE).alias("table_name"), "row_count"),
        fact_t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(FACT_TABLE).alias("table_name"), "row_count"),
    ]
    return counts[0].unionByName(counts[1])


def rebuild_star_from_payloads(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """From landed API pages to a published star schema, in one job.

    Writes both raw tables and the unusable pages, publishes the tables
    ``rebuilt_dim_country`` and ``rebuilt_fact_demographics``, logs their
    quality and row counts, and returns the fact.
    """
    dim = build_dim(ingest_country_payloads(spark, source_dir))
    fact = build_fact(ingest_indicator_payloads(spark, source_dir), dim)
    published = []
    for table, name in ((dim, f"rebuilt_{DIM_TABLE}"), (fact, f"rebuilt_{FACT_TABLE}")):
        publish_table(table, name, database)
        published.append(spark.table(qualified(spark, name, database)))
        log.info("published %s: %s rows", name, published[-1].count())
    for row in quality_report(published[1], published[0]).collect():
        log.info("quality %s %s = %s", row["metric"], row["subject"] or "", row["value"])
    return published[1]


def run_sql_file(
    spark: SparkSession,
    source_dir: str,
    sql_text: str | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Publish the star schema of ``source_dir`` and run one SQL statement over it.

    The statement finds the tables as dim_country and fact_demographics.
    Without ``sql_text`` the bundled example runs.
    """
    publish_star(spark, source_dir)
    text = sql_text if sql_text is not None else bundled_sql("youthful_entities_per_region.sql")
    return run_sql(spark, text, args)


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a CSV folder and read it back with its own schema."""
    write_csv(df, folder)
    return read_csv(spark, folder, df.schema)


def csv_round_trip_raw(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the raw entity table as CSV and read it back unchanged."""
    star = Star(spark, source_dir)
    raw = star.source.countries_raw.select(*[F.col(f.name).cast(f.dataType) for f in COUNTRIES_RAW])
    out = folder or f"{new_work_dir(spark, 'csv_export')}/countries_raw"
    return csv_round_trip(spark, raw, out)


def star_csv_exchange(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the clean dimension and fact as CSV and join them as read back.

    A rerun with the same ``folder`` replaces both exports.
    """
    star = Star(spark, source_dir)
    out = folder or new_work_dir(spark, "csv_export")
    back = {}
    for name, table in ((DIM_TABLE, star.dim), (FACT_TABLE, star.fact())):
        write_csv(table, f"{out}/{name}", mode="overwrite")
        back[name] = read_csv(spark, f"{out}/{name}", table.schema)
    return back[FACT_TABLE].join(back[DIM_TABLE], "country_code")
