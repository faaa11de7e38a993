"""Streams fed part file by part file, stopped and restarted, against batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from roost.operators.calendar import availability_reason_counts
from roost.operators.cleaning import clean_reviews
from roost.operators.staging import stage_availability
from roost.plans import cleaning, warehouse
from roost.plans.models import WarehouseModels
from roost.schemas import LANDING_REVIEWS
from roost.sources import fresh_work_path, read_table
from roost.sources.keyed import COMPACT_AFTER, KeyedTable
from roost.streaming import availability as availability_stream
from roost.streaming import listings as listings_stream
from roost.streaming import reviews as reviews_stream
from roost.streaming import summary as summary_stream

CHUNKS = 4


def _write_chunks(df, path, chunks):
    for i in chunks:
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(CHUNKS)) == i).coalesce(1).write.mode("append").parquet(path)


def _landing(spark, tables, streamed, first_chunks):
    """A data folder whose ``streamed`` table holds only some chunks; the others are returned."""
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    source = data_dir("odd")
    for t in tables:
        df = read_table(spark, source, t)
        target = os.path.join(folder, f"{t}.parquet")
        if t == streamed:
            _write_chunks(df, target, first_chunks)
        else:
            df.write.parquet(target)
    return folder, read_table(spark, source, streamed)


def _arrive_rest(folder, table, df, first_chunks):
    _write_chunks(df, os.path.join(folder, f"{table}.parquet"), [i for i in range(CHUNKS) if i not in first_chunks])


def test_review_stream_cleaning_restarts_without_loss_or_repeats(spark):
    folder, full = _landing(spark, ["reviews"], "reviews", [0, 1])
    partial = reviews_stream.review_stream_cleaning(spark, folder, max_files_per_trigger=1)
    assert 0 < partial.count() < full.count()
    _arrive_rest(folder, "reviews", full, [0, 1])
    reviews_stream.review_stream_cleaning(spark, folder, max_files_per_trigger=1)
    result = reviews_stream.review_stream_cleaning(spark, folder, max_files_per_trigger=1)
    assert_same_rows(result.collect(), clean_reviews(full).collect())


def test_review_stream_dedup_keeps_each_distinct_row_once(spark):
    folder, full = _landing(spark, ["reviews"], "reviews", [2])
    reviews_stream.review_stream_dedup(spark, folder, max_files_per_trigger=1)
    _arrive_rest(folder, "reviews", full, [2])
    # The repeats of the odd folder fall in different chunks only if rows differ;
    # appending the first chunk again redelivers rows that were already landed.
    _write_chunks(full, os.path.join(folder, "reviews.parquet"), [2])
    result = reviews_stream.review_stream_dedup(spark, folder, max_files_per_trigger=1)
    assert_same_rows(result.collect(), full.distinct().collect())


def test_availability_streams_match_batch(spark):
    folder, full = _landing(spark, ["availability"], "availability", [0])
    availability_stream.availability_stream_reason_counts(spark, folder, max_files_per_trigger=1)
    availability_stream.availability_stream_classification(spark, folder, max_files_per_trigger=1)
    _arrive_rest(folder, "availability", full, [0])
    # Redeliver a chunk: repeated rows must not be counted twice.
    _write_chunks(full, os.path.join(folder, "availability.parquet"), [0])
    counts = availability_stream.availability_stream_reason_counts(spark, folder, max_files_per_trigger=2)
    classified = availability_stream.availability_stream_classification(spark, folder, max_files_per_trigger=2)
    staged = stage_availability(full)
    assert_same_rows(counts.collect(), availability_reason_counts(staged).collect())
    redelivered = stage_availability(full.where(F.pmod(F.xxhash64(*full.columns), F.lit(CHUNKS)) == 0))
    assert_same_rows(classified.collect(), staged.unionAll(redelivered).collect())


def test_listings_upsert_stream_matches_batch_merge(spark):
    folder, full = _landing(spark, ["listings"], "listings", [3, 1])
    listings_stream.listings_upsert_stream(spark, folder, max_files_per_trigger=1)
    _arrive_rest(folder, "listings", full, [3, 1])
    result = listings_stream.listings_upsert_stream(spark, folder, max_files_per_trigger=1)
    assert_same_rows(result.collect(), cleaning.listings_upsert(spark, data_dir("odd")).collect())


def test_host_summary_stream_matches_batch_summary(spark):
    tables = ["hosts", "listings", "rated_reviews"]
    folder, full = _landing(spark, tables, "rated_reviews", [0, 2])
    summary_stream.host_summary_stream(spark, folder, max_files_per_trigger=1)
    _arrive_rest(folder, "rated_reviews", full, [0, 2])
    result = summary_stream.host_summary_stream(spark, folder, max_files_per_trigger=1)
    expected = warehouse.host_summary(spark, data_dir("odd"))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.collect())


def test_daily_sentiment_drops_reviews_later_than_the_lateness_limit(spark):
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    path = os.path.join(folder, "reviews.parquet")
    # Made-up reviews for the test.
    first = [("1", "10", "2024-06-30", "Ann", "great"), ("2", "10", "2024-06-29", "Bob", "bad")]
    late = [("3", "10", "2024-01-01", "Cid", "great"), ("4", "10", "2024-06-20", "Dee", "great")]
    spark.createDataFrame(first, LANDING_REVIEWS).coalesce(1).write.mode("append").parquet(path)
    reviews_stream.daily_sentiment_stream_watermark(spark, folder, lateness="30 days")
    spark.createDataFrame(late, LANDING_REVIEWS).coalesce(1).write.mode("append").parquet(path)
    result = reviews_stream.daily_sentiment_stream_watermark(spark, folder, lateness="30 days")
    got = {(r.review_day, r.review_sentiment): r.review_rows for r in result.collect()}
    assert got == {
        (dt.date(2024, 6, 30), "positive"): 1,
        (dt.date(2024, 6, 29), "negative"): 1,
        (dt.date(2024, 6, 20), "positive"): 1,
    }


def test_host_summary_follows_hosts_and_run_date_between_runs(spark):
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    tables = ("hosts", "listings", "rated_reviews")
    full = {t: read_table(spark, data_dir("sf0.001"), t) for t in tables}
    listed = full["listings"].where("host_id IS NOT NULL").select("host_id").first().host_id

    def land(table, rows, mode="append"):
        rows.coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{table}.parquet"))

    land("hosts", full["hosts"].where(F.col("id") != listed))
    land("listings", full["listings"].where(F.col("host_id") != listed))
    land("rated_reviews", full["rated_reviews"])
    first = summary_stream.host_summary_stream(spark, folder)
    assert first.where(F.col("host_id") == listed).count() == 0

    # The host, under a made-up name, and its listings arrive after their reviews.
    land("hosts", full["hosts"].where(F.col("id") == listed).withColumn("name", F.lit("Newcomer")))
    land("listings", full["listings"].where(F.col("host_id") == listed))
    second = summary_stream.host_summary_stream(spark, folder, as_of="2026-08-01")
    expected = WarehouseModels(spark, folder, "2026-08-01").host_summary
    assert_same_rows(second.collect(), expected.collect())
    assert second.where("host_name = 'Newcomer'").count() > 0


def _sums(spark, name):
    """A keyed table of sums, where a batch that counts twice shows."""
    return KeyedTable(
        spark, fresh_work_path(spark, name), "k string, n bigint", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    )


def test_batch_delivered_again_counts_once(spark):
    table = _sums(spark, "test-redelivered")
    first = spark.createDataFrame([("a", 1), ("a", 2), (None, 5)], table.schema)
    for batch_id in (0, 0, 1, 1):
        table.merge(first, batch_id)
    assert_same_rows(table.current().collect(), [("a", 6), (None, 10)])


def test_interrupted_merge_loses_nothing(spark):
    table = _sums(spark, "test-interrupted")
    table.merge(spark.createDataFrame([("a", 1)], table.schema), 0)
    batch = spark.createDataFrame([("a", 2), ("b", 3)], table.schema)
    failing = batch.withColumn("n", F.when(F.col("k") == "b", F.raise_error(F.lit("lost"))).otherwise(F.col("n")))
    with pytest.raises(Exception, match="lost"):
        table.merge(failing.select("k", F.col("n").cast("bigint").alias("n")), 1)
    assert_same_rows(table.current().collect(), [("a", 1)])
    table.merge(batch, 1)
    assert_same_rows(table.current().collect(), [("a", 3), ("b", 3)])


def test_compaction_keeps_the_sums_and_reads_fewer_folders(spark):
    table = _sums(spark, "test-compaction")
    one = spark.createDataFrame([("a", 1)], table.schema).coalesce(1)
    for batch_id in range(COMPACT_AFTER + 2):
        table.merge(one, batch_id)
    table.merge(one, COMPACT_AFTER - 1)  # delivered again after its base was written
    assert_same_rows(table.current().collect(), [("a", COMPACT_AFTER + 2)])
    assert len(table.current().inputFiles()) < COMPACT_AFTER
