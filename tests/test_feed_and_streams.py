"""Feed vintages, the stored panel upsert and the streams, against brute force.

Streams and upserts are stopped and restarted part-way to show that a
resumed run neither loses nor repeats rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import diff, same_multiset
from yearpanel.plans import streams
from yearpanel.sources.panel_store import upsert_feed
from yearpanel.sources.tables import PanelSource
from yearpanel.streaming import feed_stream as FS


def brute_force_winners(pdf: pd.DataFrame) -> dict:
    """Latest published, then latest received, then larger value (null lowest)."""
    pdf = pdf.assign(year=pdf["date"].astype(int), has=pdf["value"].notna(), v=pdf["value"].fillna(-1e300))
    pdf = pdf.sort_values(["published_at", "received_at", "has", "v"])
    last = pdf.groupby(["indicator_code", "country_code", "country_name", "year"], dropna=False).tail(1)
    return {
        (r.indicator_code, r.country_code, r.country_name, r.year): (None if pd.isna(r.value) else r.value)
        for r in last.itertuples()
    }


def test_upsert_merges_batches_that_come_late(spark, odd, scratch_dir):
    src = PanelSource(spark, odd)
    feed, catalog = src.observation_feed, src.indicator_catalog
    last = feed.agg(F.max("batch_id")).first()[0]
    upsert_feed(spark, feed.where(F.col("batch_id") == last), catalog, f"{scratch_dir}/late")
    late = upsert_feed(spark, feed, catalog, f"{scratch_dir}/late").collect()
    assert same_multiset(late, upsert_feed(spark, feed, catalog, f"{scratch_dir}/at_once").collect())


def test_stream_arrival_counts_match_batch(spark, sf001, scratch_dir):
    land = f"{scratch_dir}/landing"
    feed = PanelSource(spark, sf001).observation_feed
    micros = F.unix_micros("received_at")
    cuts = feed.select(F.expr("percentile(unix_micros(received_at), array(0.25, 0.5, 0.75))")).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in [*zip(bounds[:-1], bounds[1:])][::-1]:  # the newest rows land first
        part = feed
        if lo is not None:
            part = part.where(micros > lo)
        if hi is not None:
            part = part.where(micros <= hi)
        part.coalesce(1).write.mode("append").parquet(land)
    got = streams.stream_arrival_counts(spark, sf001, f"{scratch_dir}/work", source_path=land, max_files_per_trigger=1)
    hour = F.date_trunc("hour", "received_at").alias("window_start")
    expected = feed.groupBy(hour, "indicator_code").agg(F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values"))
    assert same_multiset(got.collect(), expected.collect()), diff(got.collect(), expected.collect())
    # Older rows came later, so hours were emitted early and then corrected; only the very last is still open.
    closed = expected.where(hour_end() <= feed.agg(F.max("received_at")).first()[0]).collect()
    complete = FS.complete_hours(spark, f"{scratch_dir}/work").collect()
    assert closed and same_multiset(complete, closed), diff(complete, closed)


def hour_end():
    return F.col("window_start") + F.expr("interval 1 hour")


def test_an_hour_is_emitted_once_a_later_one_begins(spark, scratch_dir):
    land, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    received = F.expr("timestamp'2024-03-01 10:00:00' + make_interval(0, 0, 0, 0, 0, minutes)")
    row = {"batch_id": "1L", "indicator_code": "'I'", "country_code": "'A'", "country_name": "'A'", "date": "'2000'", "value": "cast(null as double)"}
    columns = [F.expr(v).alias(c) for c, v in row.items()]
    for minutes in ([5, 20], [40], [65], [70], [50, 130]):  # after ten o'clock; the last file also brings an old row
        rows = spark.createDataFrame([(m,) for m in minutes], "minutes int")
        rows.select(*columns, received.alias("published_at"), received.alias("received_at")).coalesce(1).write.mode("append").parquet(land)
        streams.stream_arrival_counts(spark, scratch_dir, work, source_path=land)
    emitted = spark.read.parquet(f"{work}/complete").selectExpr("batch_id", "hour(window_start)", "rows", "null_values")
    assert {tuple(r) for r in emitted.collect()} == {(2, 10, 3, 3), (4, 10, 4, 4), (4, 11, 2, 2)}
    complete = FS.complete_hours(spark, work).selectExpr("hour(window_start)", "rows")
    assert {tuple(r) for r in complete.collect()} == {(10, 4), (11, 2)}


def test_incremental_ingest_restart(spark, sf001, scratch_dir):
    land = f"{scratch_dir}/pages"
    work = f"{scratch_dir}/work"
    pages = PanelSource(spark, sf001).landed_payloads
    cut = pages.select(F.expr("percentile(unix_micros(landed_at), 0.33)")).first()[0]
    pages.where(F.unix_micros("landed_at") <= cut).coalesce(1).write.mode("append").parquet(land)
    streams.incremental_payload_ingest(spark, sf001, work, source_path=land)
    pages.where(F.unix_micros("landed_at") > cut).coalesce(1).write.mode("append").parquet(land)
    # Files of a batch that was never completed are not in the sink's log, so they must not count.
    half_written = spark.read.parquet(f"{work}/series").limit(7).toPandas()
    half_written.to_parquet(f"{work}/series/part-cut-off.parquet")
    resumed = streams.incremental_payload_ingest(spark, sf001, work, source_path=land)
    one_pass = streams.incremental_payload_ingest(spark, sf001, f"{scratch_dir}/work2", source_path=land)
    assert same_multiset(resumed.collect(), one_pass.collect())
    keys = resumed.groupBy("payload_id", "country_code", "country_name", "year").count()
    assert keys.where("count > 1").count() == 0
    # Repeated pages contribute nothing: every kept payload id has a distinct body.
    from yearpanel.plans.ingest import payload_validation

    statuses = payload_validation(spark, sf001)
    repeats = {r[0] for r in statuses.where("status = 'repeat'").select("payload_id").collect()}
    kept = {r[0] for r in resumed.select("payload_id").distinct().collect()}
    assert not (repeats & kept)
