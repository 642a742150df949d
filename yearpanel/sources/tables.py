"""Reading the landed Parquet tables of a panel folder.

A panel folder holds one Parquet dataset per table (``<name>.parquet``).
Reads are lazy and declare nothing beyond the file path, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table of the panel folder."""
    return spark.read.parquet(table_path(folder, name))


class PanelSource:
    """Lazy accessors for the tables of one panel folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def countries_raw(self) -> DataFrame:
        return self.table("countries_raw")

    @property
    def indicators_raw(self) -> DataFrame:
        return self.table("indicators_raw")

    @property
    def observation_feed(self) -> DataFrame:
        return self.table("observation_feed")

    @property
    def landed_payloads(self) -> DataFrame:
        return self.table("landed_payloads")

    @property
    def indicator_catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @property
    def saved_slices(self) -> DataFrame:
        return self.table("saved_slices")
