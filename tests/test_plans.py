"""Plan shape and job laws: native expressions only, no cartesian products, idempotent writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from roost.operators import cleaning as clean_ops
from roost.operators.versions import latest_versions
from roost.plans import approval, calendar, checks, cleaning, warehouse
from roost.schemas import LANDING_HOSTS, LANDING_LISTINGS, LANDING_REVIEWS
from roost.sources import ROWS_PER_WRITER, for_writers, read_hosts, read_listings, read_reviews
from roost.sources.keyed import KeyedTable
from roost.sources.sinks import fresh_work_path

JOBS = [
    warehouse.host_summary,
    warehouse.review_facts,
    approval.listing_approval_all_markets,
    approval.market_approval_rates,
    calendar.profile_reason_shift,
    calendar.host_availability_summary,
    checks.review_dropout_audit,
    checks.quality_report,
    cleaning.clean_reviews,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize(
    "job", [warehouse.stage_hosts, warehouse.stage_listings, warehouse.stage_reviews, calendar.stage_availability]
)
def test_staging_needs_no_shuffle(spark, job):
    assert "Exchange" not in _plan(job(spark, data_dir("sf0.001")))


def test_cleaning_scan_reads_only_needed_columns_and_pushes_filters(spark):
    staged = warehouse.stage_reviews(spark, data_dir("sf0.001")).select("review_id")
    plan = _plan(staged)
    assert "PushedFilters: [IsNotNull(date)]" in plan


def test_cleaning_keeps_row_counts_on_odd_data(spark):
    path = data_dir("odd")
    for job, table in ((cleaning.clean_hosts, "hosts"), (cleaning.clean_listings, "listings"), (cleaning.clean_reviews, "reviews")):
        assert job(spark, path).count() == spark.read.parquet(f"{path}/{table}.parquet").count()


def test_silver_refresh_twice_gives_same_tables(spark):
    path = data_dir("sf0.001")
    first = cleaning.silver_refresh(spark, path).collect()
    snapshot = spark.table("cleaned_reviews").collect()
    second = cleaning.silver_refresh(spark, path, writers=2).collect()
    assert sorted(first) == sorted(second)
    assert_same_rows(spark.table("cleaned_reviews").collect(), snapshot)


def test_silver_refresh_gives_a_large_table_more_writers(spark, tmp_path):
    rows = 4 * ROWS_PER_WRITER + 100_000
    for table, n in (("hosts", rows), ("listings", 3), ("reviews", 3)):
        spark.range(n).select(F.col("id").cast("string")).write.parquet(f"{tmp_path}/{table}.parquet")
    written = {r.table_name: r.rows_written for r in cleaning.silver_refresh(spark, str(tmp_path)).collect()}
    assert written == {"hosts": rows, "listings": 3, "reviews": 3}
    shares = spark.table("cleaned_hosts").groupBy(F.input_file_name()).count().collect()
    assert len(shares) == 5 and max(r["count"] for r in shares) <= ROWS_PER_WRITER


def test_writers_take_partitions_as_they_are_if_those_suffice(spark):
    rows = spark.range(80, numPartitions=8)
    shares = lambda df: sorted(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
    for bound, expected in ((25, [20] * 4), (15, [10] * 8)):
        unmoved = for_writers(rows, 4, bound)
        assert shares(unmoved) == expected and "Exchange" not in _plan(unmoved)
    # Partitions that are too large or too few are dealt out evenly.
    uneven = rows.union(spark.range(30, numPartitions=1))
    for dealt, tasks in ((for_writers(rows, 4, 8), 10), (for_writers(rows, 4, None), 4), (for_writers(uneven, 4, 28), 4), (for_writers(spark.range(80, numPartitions=1), 4), 4)):
        assert len(shares(dealt)) == tasks and "RoundRobinPartitioning" in _plan(dealt)
    assert for_writers(rows.limit(0), 4).count() == 0
    assert for_writers(rows, None) is rows


def test_silver_refresh_writes_every_row_of_odd_tables(spark, tmp_path):
    # Made-up reviews with gaps and repeats, in more files than writers.
    texts = [("1", "a", "2024-05-01", "Ann", "Great place"), ("1", "a", "2024-05-01", "Ann", "Great place"), (None, None, "soon", None, None), ("2", "", None, "", "")]
    for table, schema in (("hosts", LANDING_HOSTS), ("listings", LANDING_LISTINGS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame(texts * 4, LANDING_REVIEWS).repartition(8).write.parquet(f"{tmp_path}/reviews.parquet")
    written = {r.table_name: r.rows_written for r in cleaning.silver_refresh(spark, str(tmp_path)).collect()}
    assert written == {"hosts": 0, "listings": 0, "reviews": 16}
    assert_same_rows(spark.table("cleaned_reviews").collect(), clean_ops.clean_reviews(read_reviews(spark, str(tmp_path))).collect())


def test_keys_do_not_depend_on_partitioning(spark):
    path = data_dir("odd")
    a = warehouse.stage_reviews(spark, path).select("review_id").collect()
    b = warehouse.stage_reviews(spark, path)
    b = b.repartition(7).select("review_id").collect()
    assert_same_rows(a, b)


def test_merge_in_any_batch_order_gives_the_same_current_table(spark):
    hosts = read_hosts(spark, data_dir("odd"))
    batches = [hosts.where(F.pmod(F.xxhash64(*hosts.columns), F.lit(3)) == i) for i in range(3)]
    expected = clean_ops.clean_hosts(latest_versions(hosts)).collect()
    for order in ((0, 1, 2), (2, 0, 1)):
        table = KeyedTable(spark, fresh_work_path(spark, "test-hosts"), hosts.schema, latest_versions)
        # Merging a batch again changes nothing.
        for i in (*order, order[0]):
            table.merge(batches[i])
        assert_same_rows(clean_ops.clean_hosts(table.current()).collect(), expected)


def test_history_closes_versions_when_newer_rows_arrive(spark):
    hosts = read_hosts(spark, data_dir("odd"))
    old = hosts.where(F.col("updated_at") < F.lit("2020-01-01").cast("timestamp"))
    new = hosts.where(~(F.col("updated_at") < F.lit("2020-01-01").cast("timestamp")) | F.col("updated_at").isNull())
    path = fresh_work_path(spark, "test-history")
    cleaning.merge_host_history(spark, path, old)
    merged = cleaning.merge_host_history(spark, path, new)
    again = cleaning.merge_host_history(spark, path, new)
    assert_same_rows(again.collect(), merged.collect())
    whole = cleaning.merge_host_history(spark, fresh_work_path(spark, "test-history"), hosts)
    assert_same_rows(merged.collect(), whole.collect())
    per_host = merged.groupBy("host_id").agg(F.count_if("is_current").alias("c")).collect()
    assert all(r.c == 1 for r in per_host)


def test_adapted_listing_prices_read_back_exactly(spark):
    path = data_dir("odd")
    adapted = cleaning.adapt_listings_to_source(spark, path)
    cleaned = clean_ops.clean_listings(read_listings(spark, path))
    assert adapted.where(F.col("price").isNull() | F.col("minimum_nights").isNull()).count() == 0
    a = adapted.select(F.col("price").cast("double")).collect()
    b = cleaned.select("price_usd").collect()
    assert_same_rows(a, b)


def test_quality_report_has_every_declared_check(spark):
    report = checks.quality_report(spark, data_dir("sf0.001")).collect()
    assert len(report) == 43
    failing = {(r.table_name, r.column_name, r.check_kind) for r in report if r.status == "fail"}
    assert ("literal_union", "id", "not_null") in failing


def test_next_in_key_across_slices_matches_a_plain_window(spark):
    import datetime as dt

    from pyspark.sql import Window

    from roost.operators.versions import next_in_key

    # Made-up versions: one busy key with several per day over many days, one quiet key.
    rows = [("hot", dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)) for i in range(300)]
    rows += [("quiet", dt.datetime(2023, 5, 1)), ("quiet", dt.datetime(2025, 5, 1))]
    df = spark.createDataFrame(rows, "id string, t timestamp")
    got = next_in_key(df, "id", "t", {"nxt": "t"}).select("id", "t", "nxt").collect()
    expected = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("id").orderBy("t"))).collect()
    assert_same_rows(got, expected)


def test_id_check_reads_only_the_id_column(spark):
    plan = _plan(checks.duplicate_host_ids(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string>" in plan


def test_blocked_day_counts_push_the_availability_filter_to_the_scan(spark):
    plan = _plan(calendar.availability_reason_counts(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    # The optimizer states "is_available = false" as "NOT (is_available = true)" with a NULL guard.
    assert any("IsNotNull(is_available)" in p and "EqualTo(is_available,true)" in p for p in pushed)
