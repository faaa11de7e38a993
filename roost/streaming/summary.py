"""Keeping the host summary current while source reviews stream in.

Reviews are counted per listing as they arrive: rows, scores, labels and the review keys
never seen before, which the state store remembers without a time limit.  The counts
do not depend on hosts or listings.  So every run starts by rebuilding the summary from
the stored counts and the hosts and listings of today, and each micro-batch then replaces
the rows of the hosts whose listings it touched.

Stored counts carry the id of their micro-batch, so one that is delivered again after a
restart counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.functions import sentiment_score
from roost.functions.dates import AsOf
from roost.operators import marts
from roost.operators.staging import stage_reviews
from roost.plans.models import SNAPSHOT_AS_OF, WarehouseModels
from roost.plans.warehouse import HOST_SUMMARY_SQL
from roost.sources.keyed import KeyedTable
from roost.streaming.runner import landing_stream, run_available_now, stream_location

NEW_KEY = "_new_key"
VERSION = "_version"
LABEL_ROWS = ("total_positive_reviews", "total_negative_reviews", "total_neutral_reviews")
COUNTS = ("review_keys", "score_sum", "score_rows", *LABEL_ROWS)
COUNTS_SCHEMA = "listing_id string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def reviews_and_new_keys(review_stream: DataFrame) -> DataFrame:
    """Staged reviews of a stream, plus one extra row, marked ``_new_key``, per review key not seen before."""
    reviews = stage_reviews(review_stream).select(
        "listing_id", "review_id", "review_sentiment", sentiment_score("review_sentiment").alias("sentiment_score")
    )
    first_seen = reviews.dropDuplicates(["listing_id", "review_id"])
    return reviews.withColumn(NEW_KEY, F.lit(False)).unionByName(first_seen.withColumn(NEW_KEY, F.lit(True)))


def listing_counts(rows: DataFrame) -> DataFrame:
    """Per listing: what the rows of ``reviews_and_new_keys`` add to its counts."""
    review = ~F.col(NEW_KEY)
    score = F.when(review, F.col("sentiment_score"))
    labels = rows.withColumn("review_sentiment", F.when(review, F.col("review_sentiment")))
    return labels.groupBy("listing_id").agg(
        F.count_if(NEW_KEY).alias("review_keys"),
        F.coalesce(F.sum(score), F.lit(0)).cast("bigint").alias("score_sum"),
        F.count(score).alias("score_rows"),
        *marts.label_counts(),
    )


def add_counts(rows: DataFrame) -> DataFrame:
    """Counts of several micro-batches, summed per listing."""
    return rows.groupBy("listing_id").agg(*[F.sum(c).alias(c) for c in COUNTS])


def host_review_metrics(counts: DataFrame, listing_hosts: DataFrame) -> DataFrame:
    """Host review metrics, as the batch summary reports them, from counts per listing.

    ``listing_hosts`` says how many dimension rows each listing has under each host; they
    repeat its reviews.  A review key is derived from its listing, so the distinct keys of
    a host are those of its listings together.
    """
    repeated = [F.sum(F.col(c) * F.col("dimension_rows")).alias(c) for c in COUNTS if c != "review_keys"]
    return (
        counts.join(listing_hosts, "listing_id")
        .groupBy("host_id")
        .agg(F.sum("review_keys").alias("total_reviews_on_listings"), *repeated)
        .select(
            "host_id",
            "total_reviews_on_listings",
            F.try_divide(F.col("score_sum").cast("double"), "score_rows").alias("avg_review_sentiment_score"),
            *LABEL_ROWS,
        )
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """The rows of each host's newest version; repeated hosts have several."""
    newest = rows.groupBy(F.col("host_id").alias("_host")).agg(F.max(VERSION).alias("_newest"))
    same = F.col("host_id").eqNullSafe(F.col("_host")) & (F.col(VERSION) == F.col("_newest"))
    return rows.join(newest, same, "left_semi")


def host_summary_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = SNAPSHOT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the host summary as source reviews stream in; return the current summary."""
    models = WarehouseModels(spark, data_dir, as_of)
    source, stream = landing_stream(spark, data_dir, "rated_reviews", max_files_per_trigger)
    location = stream_location(spark, "host_summary_stream", source)
    counts = KeyedTable(spark, location.child("listing_counts"), COUNTS_SCHEMA, add_counts)

    # Hosts and listings are read once when the job starts and kept for its run.
    hosts_dim = models.host_dimension.persist()
    listing_metrics = models.host_listing_metrics.persist()
    listing_hosts = (
        models.listing_dimension.groupBy("listing_id", "host_id").agg(F.count("*").alias("dimension_rows")).persist()
    )

    def summary_rows(hosts: DataFrame, listings: DataFrame, version: int) -> DataFrame:
        metrics = host_review_metrics(counts.current(), listings)
        return marts.host_summary(hosts, listing_metrics, metrics, sort=False).withColumn(
            VERSION, F.lit(version).cast("bigint")
        )

    everything = summary_rows(hosts_dim, listing_hosts, 0)
    summary = KeyedTable(spark, location.child("summary"), everything.schema, newest_rows)

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = counts.merge(listing_counts(batch), batch_id)
        touched = listing_hosts.join(added, "listing_id", "left_semi").select("host_id").distinct()
        hosts = hosts_dim.join(touched, "host_id", "left_semi")
        listings = listing_hosts.join(touched, "host_id", "left_semi")
        version = summary.next_batch()
        summary.merge(summary_rows(hosts, listings, version), version)

    try:
        summary.replace(everything)
        run_available_now(reviews_and_new_keys(stream).writeStream.foreachBatch(merge), location.checkpoint)
    finally:
        for kept in (hosts_dim, listing_metrics, listing_hosts):
            kept.unpersist()
    return summary.current().drop(VERSION).orderBy(F.col("host_id").asc_nulls_last())


# -- expected-result SQL (DuckDB): the maintained table equals the batch summary --------

HOST_SUMMARY_STREAM_SQL = HOST_SUMMARY_SQL
