"""Structured Streaming over the observation feed and landed pages.

Every stream keeps its progress in a checkpoint folder below ``work_dir``
(on shared storage), so a restarted job resumes exactly where the last one
stopped.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer whose output is idempotent: a repeated micro-batch
replaces what it wrote before, or readers combine all attempts with ``max``,
which ignores replays.

``run`` processes everything available and stops (``availableNow``); a
long-running service would use a processing-time trigger instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearpanel.operators.feed import FEED_KEY, late_rows, on_time_rows, vintage, with_year
from yearpanel.schemas import LANDED_PAYLOADS, OBSERVATION_FEED
from yearpanel.sources import payloads as P


def stream_source(path: str) -> str:
    """A path a file stream can watch: a folder, or a glob for one file."""
    if path.endswith(".parquet"):
        return path[: -len(".parquet")] + ".parque[t]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(OBSERVATION_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def read_payload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def _attempt_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: one new folder per batch attempt, never overwriting."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# --------------------------------------------------------------------------
# Current value per key, with late rows set aside.
# --------------------------------------------------------------------------


def start_latest_observations(
    feed_stream: DataFrame, work_dir: str, lateness_days: float = 7.0, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the state stream and the late-row quarantine stream.

    Rows delayed more than ``lateness_days`` between publication and arrival
    never touch the state; they go to ``<work_dir>/late`` (file sink).  The
    state is a streaming ``max`` of the delivery vintage per key, kept in the
    state store; each micro-batch emits the keys it changed to
    ``<work_dir>/updates``.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    late = (
        late_rows(feed_stream, lateness_days)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoints/late")
        .trigger(**trigger)
        .start(f"{work_dir}/late")
    )
    state = (
        with_year(on_time_rows(feed_stream, lateness_days))
        .groupBy(*FEED_KEY)
        .agg(F.max(vintage()).alias("w"))
        .writeStream.outputMode("update")
        .foreachBatch(_attempt_writer(f"{work_dir}/updates"))
        .option("checkpointLocation", f"{work_dir}/checkpoints/state")
        .trigger(**trigger)
        .start()
    )
    return [state, late]


def latest_observations(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Final current value per key from the emitted state updates.

    Every update carries the key's state after its batch; state only grows
    under ``max``, so the largest update per key is the final state, and a
    replayed batch changes nothing.
    """
    updates = _read_dir(spark, f"{work_dir}/updates")
    if updates is None:
        return None
    final = updates.groupBy(*FEED_KEY).agg(F.max("w").alias("w"))
    return final.select(*FEED_KEY, F.col("w.value").alias("value"), F.col("w.published_at").alias("published_at"))


def quarantined_rows(spark: SparkSession, work_dir: str) -> DataFrame | None:
    return _read_dir(spark, f"{work_dir}/late")


def _read_dir(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet folder a stream writes to, or None before its first output."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# --------------------------------------------------------------------------
# Hourly arrival counts.
# --------------------------------------------------------------------------


COUNTS = "window_start timestamp, indicator_code string, rows long, null_values long, latest timestamp, batch_id long"


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a micro-batch; a repeated attempt replaces the one before."""
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1)  # a row an hour and indicator
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _count_arrivals(work_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: the batch's own counts, then the hours that it completes or corrects."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)  # of UTC, in any session
        counts = batch.groupBy(hour.alias("window_start"), "indicator_code").agg(
            F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values"), F.max("received_at").alias("latest")
        )
        _write_batch(counts, f"{work_dir}/counts", batch_id)
        stored = _read_dir(spark, f"{work_dir}/counts", COUNTS)
        if stored is None:
            return
        known, own = stored.where(F.col("batch_id") <= batch_id), F.col("batch_id") == batch_id
        seen = known.agg(F.max(F.when(~own, F.col("latest"))).alias("before"), F.max("latest").alias("now"), F.min(F.when(own, F.col("window_start"))).alias("first")).first()
        end = F.col("window_start") + F.expr("interval 1 hour")
        fresh = F.lit(True) if seen["before"] is None else end > F.lit(seen["before"])
        if seen["before"] is not None and seen["first"] is not None:  # older hours have been emitted and stay as they are
            known = known.where((F.col("window_start") >= F.lit(seen["first"])) | fresh)
        totals = known.groupBy("window_start", "indicator_code").agg(F.sum("rows").alias("rows"), F.sum("null_values").alias("null_values"), F.max("batch_id").alias("last"))
        complete = totals.where((end <= F.lit(seen["now"])) & (fresh | (F.col("last") == batch_id))).drop("last")
        _write_batch(complete, f"{work_dir}/complete", batch_id)

    return write


def start_arrival_counts(feed_stream: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count arriving rows and missing values by hour and indicator.

    Each micro-batch adds its counts to ``<work_dir>/counts``. An hour goes to
    ``<work_dir>/complete`` as soon as a row of a later hour has come; rows that
    are read after that send it once more, with the corrected counts.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        feed_stream.select("received_at", "indicator_code", "value")
        .writeStream.foreachBatch(_count_arrivals(work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoints/arrivals")
        .trigger(**trigger)
        .start()
    )


def arrival_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows and missing values per arrival hour and indicator, over all rows read so far."""
    counts = _read_dir(spark, f"{work_dir}/counts", COUNTS)
    counts = spark.createDataFrame([], COUNTS) if counts is None else counts
    return counts.groupBy("window_start", "indicator_code").agg(F.sum("rows").alias("rows"), F.sum("null_values").alias("null_values"))


def complete_hours(spark: SparkSession, work_dir: str) -> DataFrame:
    """The same counts for complete hours only, as last emitted."""
    emitted = _read_dir(spark, f"{work_dir}/complete", COUNTS)
    emitted = spark.createDataFrame([], COUNTS) if emitted is None else emitted
    last = emitted.groupBy("window_start", "indicator_code").agg(F.max(F.struct("batch_id", "rows", "null_values")).alias("last"))
    return last.select("window_start", "indicator_code", "last.rows", "last.null_values")


# --------------------------------------------------------------------------
# Exactly-once incremental ingest of landed pages.
# --------------------------------------------------------------------------


def start_payload_ingest(
    payload_stream: DataFrame, catalog: DataFrame, work_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append landed indicator pages to ``<work_dir>/pages`` and their records to ``<work_dir>/series``.

    Both go through Spark's file sink, which writes every row exactly once across
    restarts.  Repeated pages are dropped on reading, so pages may land in any order.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    pages = P.parsed_pages(payload_stream.where(F.col("endpoint") == "indicator"))
    outputs = {
        "pages": pages.select("payload_id", "indicator_code", "landed_at", "status", "digest"),
        "series": P.indicator_records(pages, catalog),
    }
    return [
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
        .trigger(**trigger)
        .start(f"{work_dir}/{name}")
        for name, rows in outputs.items()
    ]


def ingested_series(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The long series table: one row per record of the first page of each indicator and body."""
    pages, records = _read_dir(spark, f"{work_dir}/pages"), _read_dir(spark, f"{work_dir}/series")
    if pages is None or records is None:
        return None
    first = pages.groupBy("indicator_code", "digest").agg(F.min(F.struct("landed_at", "payload_id")).alias("first"))
    return records.join(first.select(F.col("first.payload_id").alias("payload_id")), "payload_id", "left_semi")


def ingest_quarantine(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Unusable indicator pages with the reason they were set aside."""
    pages = _read_dir(spark, f"{work_dir}/pages")
    if pages is None:
        return None
    return pages.where(~P.usable(F.col("status"))).select("payload_id", "indicator_code", F.col("status").alias("reason"))


def latest_observations_empty(spark: SparkSession) -> DataFrame:
    """The empty result of the state stream, with its schema."""
    return spark.createDataFrame(
        [],
        "indicator_code string, country_code string, country_name string, year int,"
        " value double, published_at timestamp",
    )


def series_empty(spark: SparkSession) -> DataFrame:
    """The empty long series table, with its schema."""
    return spark.createDataFrame(
        [],
        "payload_id long, column_name string, country_code string, country_name string,"
        " year int, value double",
    )
