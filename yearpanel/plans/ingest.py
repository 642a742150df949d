"""Ingest jobs: landed API pages to the raw panel tables.

Each job validates page envelopes, writes unusable pages to a quarantine
table with the reason, writes its output table and returns that table as
read back from storage (so the caller's plan starts from the written data,
not from the JSON parsing lineage).  Outputs go to ``output_dir``, by
default a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.functions.expressions import strip_text
from yearpanel.operators.quality import count_real_vs_aggregate
from yearpanel.session import new_work_dir
from yearpanel.sources import payloads as P
from yearpanel.sources.tables import PanelSource

log = logging.getLogger(__name__)


def payload_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every landed page: ok, repeat, empty or why it is unusable."""
    return P.payload_validation(PanelSource(spark, source_dir).landed_payloads)


def ingest_indicator_pages(
    spark: SparkSession, payloads: DataFrame, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Flatten indicator pages to the wide raw panel; quarantine bad pages.

    Writes ``<output_dir>/quarantine``, ``<output_dir>/unread_values`` (records
    whose value is no number) and ``<output_dir>/indicators_raw``.
    Fails when one key gets two different values for one indicator.
    """
    pages = P.parsed_pages(payloads.where(F.col("endpoint") == "indicator"))
    P.quarantine(pages).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    P.unread_values(pages, catalog).write.mode("errorifexists").parquet(f"{output_dir}/unread_values")
    wide = P.widen_records(P.indicator_records(pages, catalog))
    wide.write.mode("errorifexists").parquet(f"{output_dir}/indicators_raw")
    return spark.read.parquet(f"{output_dir}/indicators_raw")


def ingest_indicator_payloads(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The wide raw panel from the landed indicator pages of a panel folder."""
    src = PanelSource(spark, source_dir)
    out = output_dir or new_work_dir(spark, "ingest_indicators")
    return ingest_indicator_pages(spark, src.landed_payloads, src.indicator_catalog, out)


def ingest_country_pages(spark: SparkSession, payloads: DataFrame, output_dir: str) -> DataFrame:
    """Flatten country pages to the raw entity table; quarantine bad pages.

    Writes ``<output_dir>/quarantine`` and ``<output_dir>/countries_raw`` and
    logs the counts of real entities and aggregates.
    """
    pages = P.parsed_pages(payloads.where(F.col("endpoint") == "country"))
    P.quarantine(pages).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    P.country_records(pages).write.mode("errorifexists").parquet(f"{output_dir}/countries_raw")
    written = spark.read.parquet(f"{output_dir}/countries_raw")
    counts = count_real_vs_aggregate(written).first()
    log.info("country pages: %s real entities, %s aggregates", counts[0], counts[1])
    return written


def ingest_country_payloads(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The raw entity table from the landed country pages of a panel folder."""
    src = PanelSource(spark, source_dir)
    out = output_dir or new_work_dir(spark, "ingest_countries")
    return ingest_country_pages(spark, src.landed_payloads, out)


def metadata_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Entities whose stripped region or income group changed.

    Matched on the exact code; texts compare after stripping, case kept.
    """
    n = new.select(
        "country_code",
        strip_text("region").alias("new_region"),
        strip_text("income_group").alias("new_income_group"),
    )
    o = old.select(
        "country_code",
        strip_text("region").alias("old_region"),
        strip_text("income_group").alias("old_income_group"),
    )
    joined = n.join(o, "country_code")
    changed = ~F.col("old_region").eqNullSafe(F.col("new_region")) | ~F.col(
        "old_income_group"
    ).eqNullSafe(F.col("new_income_group"))
    return joined.where(changed).select(
        "country_code", "old_region", "new_region", "old_income_group", "new_income_group"
    )


def country_metadata_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities whose region or income group differs in the landed pages."""
    src = PanelSource(spark, source_dir)
    pages = P.parsed_pages(src.landed_payloads.where(F.col("endpoint") == "country"))
    return metadata_changes(P.country_records(pages), src.countries_raw)


def attribute_versions(countries_raw: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of an entity's attributes, with the time it was valid.

    The first version is the row of ``countries_raw``, if there is one.  Dated
    ``records`` follow in order of landing; one that differs from the record
    before begins a new version.  Texts are compared and returned stripped.
    """
    texts = ["country_name", "region", "income_group", "capital_city"]
    first = countries_raw.select("country_code", *texts, "is_aggregate", F.lit(None).cast("struct<landed_at: timestamp, payload_id: bigint>").alias("landed"), F.lit(0).alias("place"))
    rows = first.unionByName(records).withColumns({c: strip_text(c) for c in texts})
    rows = rows.withColumn("capital_city", F.nullif("capital_city", F.lit("")))
    w = Window.partitionBy("country_code").orderBy(F.asc_nulls_first("landed"), "place")
    state = F.struct(*texts, "is_aggregate")
    begun = rows.withColumn("same", F.lag(state).over(w).eqNullSafe(state)).where("not same")
    return begun.select(
        "country_code",
        F.row_number().over(w).alias("version"),
        F.col("landed.landed_at").alias("valid_from"),
        F.lead("landed.landed_at").over(w).alias("valid_to"),
        *texts,
        "is_aggregate",
    )


def dim_country_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of every entity's attributes as new country pages change them."""
    src = PanelSource(spark, source_dir)
    pages = P.parsed_pages(src.landed_payloads.where(F.col("endpoint") == "country"))
    return attribute_versions(src.countries_raw, P.dated_country_records(pages))
