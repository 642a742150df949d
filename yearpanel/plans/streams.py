"""Streaming jobs over a panel folder, run until the available input is done.

Each function takes ``(spark, source_dir)`` plus an optional ``work_dir``
holding the checkpoints and outputs.  Calling again with the same
``work_dir`` resumes from the checkpoints: rows already processed are not
processed again, and new files in the source are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.session import new_work_dir
from yearpanel.sources.tables import PanelSource
from yearpanel.streaming import feed_stream as FS


def stream_latest_observations(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    lateness_days: float = 7.0,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current value of every feed key, kept as streaming state.

    Late rows go to ``<work_dir>/late`` instead of the state.
    """
    src = PanelSource(spark, source_dir)
    work = work_dir or new_work_dir(spark, "latest_observations")
    stream = FS.read_feed_stream(spark, source_path or src.path("observation_feed"), max_files_per_trigger)
    FS.run(FS.start_latest_observations(stream, work, lateness_days))
    final = FS.latest_observations(spark, work)
    if final is None:
        return FS.latest_observations_empty(spark)
    return final


def stream_arrival_counts(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly arrivals and null values per indicator, from the feed stream."""
    src = PanelSource(spark, source_dir)
    work = work_dir or new_work_dir(spark, "arrival_counts")
    path = source_path or src.path("observation_feed")
    stream = FS.read_feed_stream(spark, path, max_files_per_trigger)
    FS.run([FS.start_arrival_counts(stream, work)])
    return FS.arrival_counts(spark, work)


def incremental_payload_ingest(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed indicator pages ingested exactly once into a long series table."""
    src = PanelSource(spark, source_dir)
    work = work_dir or new_work_dir(spark, "payload_ingest")
    stream = FS.read_payload_stream(spark, source_path or src.path("landed_payloads"), max_files_per_trigger)
    FS.run(FS.start_payload_ingest(stream, src.indicator_catalog, work))
    series = FS.ingested_series(spark, work)
    if series is None:
        return FS.series_empty(spark)
    return series
