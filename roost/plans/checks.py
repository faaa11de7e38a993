"""Runnable data-quality jobs: single checks, the full report and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roost.functions.text import SENTIMENT_LABELS
from roost.operators import insights, quality
from roost.operators.quality import ACCEPTED_VALUES as AV
from roost.operators.quality import AT_LEAST_ZERO as GE0
from roost.operators.quality import NOT_NULL as NN
from roost.operators.quality import RELATIONSHIPS as REL
from roost.operators.quality import UNIQUE as UQ
from roost.operators.quality import Check
from roost.operators.similar_names import LEAST_LENGTH, similar_names
from roost.plans.models import SNAPSHOT_AS_OF, WAREHOUSE_CTES_SQL, WarehouseModels
from roost.plans.warehouse_build import build_warehouse
from roost.sources import read_hosts, read_listings, read_rated_reviews

# The project's declared checks, per table in build order.  Source reviews are
# the rated_reviews table; staging also accepts an empty sentiment label.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("hosts", "id", UQ),
    Check("hosts", "id", NN),
    Check("listings", "id", UQ),
    Check("listings", "id", NN),
    Check("listings", "host_id", NN),
    Check("listings", "host_id", REL, parent="hosts", parent_column="id"),
    Check("rated_reviews", "listing_id", NN),
    Check("rated_reviews", "listing_id", REL, parent="listings", parent_column="id"),
    Check("rated_reviews", "sentiment", AV, values=SENTIMENT_LABELS),
    Check("stage_hosts", "host_id", UQ),
    Check("stage_hosts", "host_id", NN),
    Check("stage_hosts", "is_superhost", NN),
    Check("stage_listings", "listing_id", UQ),
    Check("stage_listings", "listing_id", NN),
    Check("stage_listings", "host_id", NN),
    Check("stage_listings", "host_id", REL, parent="stage_hosts", parent_column="host_id"),
    Check("stage_reviews", "review_id", UQ),
    Check("stage_reviews", "review_id", NN),
    Check("stage_reviews", "listing_id", NN),
    Check("stage_reviews", "review_date", NN),
    Check("stage_reviews", "listing_id", REL, parent="stage_listings", parent_column="listing_id"),
    Check("stage_reviews", "review_sentiment", AV, values=SENTIMENT_LABELS + ("",)),
    Check("host_dimension", "host_id", UQ),
    Check("host_dimension", "host_id", NN),
    Check("listing_dimension", "listing_id", UQ),
    Check("listing_dimension", "listing_id", NN),
    Check("listing_dimension", "host_id", NN),
    Check("listing_dimension", "host_id", REL, parent="host_dimension", parent_column="host_id"),
    Check("listing_dimension", "price_usd", GE0),
    Check("review_facts", "review_id", UQ),
    Check("review_facts", "review_id", NN),
    Check("review_facts", "listing_id", NN),
    Check("review_facts", "host_id", NN),
    Check("review_facts", "listing_id", REL, parent="listing_dimension", parent_column="listing_id"),
    Check("review_facts", "sentiment_score", AV, values=(1, 0, -1)),
    Check("host_summary", "host_id", UQ),
    Check("host_summary", "host_id", NN),
    Check("host_summary", "total_listings", GE0),
    Check("host_summary", "total_reviews_on_listings", GE0),
    Check("literal_union", "id", UQ),
    Check("literal_union", "id", NN),
    Check("literal_filter", "id", UQ),
    Check("literal_filter", "id", NN),
)

# Declared key columns that must not be NULL in the sources.
SOURCE_KEY_CHECKS = (("hosts", "id"), ("listings", "id"), ("listings", "host_id"), ("rated_reviews", "listing_id"))

# Loaded-at field per source table that declares one.
LOADED_AT = {"hosts": "created_at", "listings": "created_at"}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the warehouse, then evaluate every declared check on it."""
    built = build_warehouse(spark, data_dir)
    union = quality.literal_union(spark)
    tables = dict(built, literal_union=union, literal_filter=quality.literal_filter(union))
    return quality.quality_report(tables, DECLARED_CHECKS)


PUBLISHED_TABLES = ("host_dimension", "listing_dimension", "review_facts", "host_summary")


def quality_report_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every declared check on the warehouse as last published, without rebuilding it.

    Dimension, fact and summary models are read from their stored tables (a
    warehouse build must have published them); staging models are views, so
    they are re-derived from the sources in ``data_dir``.
    """
    m = WarehouseModels(spark, data_dir)
    union = quality.literal_union(spark)
    tables = {
        "hosts": m.hosts,
        "listings": m.listings,
        "rated_reviews": m.rated_reviews,
        "stage_hosts": m.stage_hosts,
        "stage_listings": m.stage_listings,
        "stage_reviews": m.stage_reviews,
        **{name: spark.table(name) for name in PUBLISHED_TABLES},
        "literal_union": union,
        "literal_filter": quality.literal_filter(union),
    }
    return quality.quality_report(tables, DECLARED_CHECKS)


def duplicate_host_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source host ids that occur in more than one row."""
    return quality.check_unique(read_hosts(spark, data_dir).select("id"), "id")


def duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source listing ids that occur in more than one row."""
    return quality.check_unique(read_listings(spark, data_dir).select("id"), "id")


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed staged review keys shared by more than one staged row."""
    return quality.check_unique(WarehouseModels(spark, data_dir).stage_reviews.select("review_id"), "review_id")


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rows of each declared source key column."""
    tables = {
        "hosts": read_hosts(spark, data_dir),
        "listings": read_listings(spark, data_dir),
        "rated_reviews": read_rated_reviews(spark, data_dir),
    }
    return quality.null_counts(tables, SOURCE_KEY_CHECKS)


def orphan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rows whose host id names no source host."""
    listings = read_listings(spark, data_dir).select("id", "host_id")
    return quality.check_relationships(listings, "host_id", read_hosts(spark, data_dir), "id")


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source review rows whose listing id names no source listing."""
    return quality.check_relationships(
        read_rated_reviews(spark, data_dir), "listing_id", read_listings(spark, data_dir), "id"
    )


def unexpected_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source sentiment labels outside positive, negative and neutral, with row counts."""
    return quality.check_accepted_values(read_rated_reviews(spark, data_dir), "sentiment", SENTIMENT_LABELS)


def negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing dimension rows with a staged price below zero."""
    dim = WarehouseModels(spark, data_dir).listing_dimension
    return quality.check_between(dim, "price_usd", low=0).select("listing_id", "host_id", "price_usd")


def review_dropout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every source review leaves the warehouse, counted per stage."""
    return insights.review_dropout_audit(
        read_rated_reviews(spark, data_dir), read_listings(spark, data_dir), read_hosts(spark, data_dir)
    )


def superhost_flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw superhost values read differently by the cleaning and staging rules."""
    return insights.superhost_flag_disagreement(read_hosts(spark, data_dir))


def keyword_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rule against the upstream sentiment label, as a confusion table."""
    return insights.keyword_label_agreement(read_rated_reviews(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load time of each source that declares one, and its age at the run date."""
    tables = {"hosts": read_hosts(spark, data_dir), "listings": read_listings(spark, data_dir)}
    as_of = dt.datetime.fromisoformat(SNAPSHOT_AS_OF).replace(tzinfo=dt.timezone.utc)
    return quality.source_freshness(tables, LOADED_AT, as_of)


def similar_host_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host names one letter apart, which may be one host entered twice."""
    return similar_names(read_hosts(spark, data_dir), "id", "name")


# -- expected-result SQL (DuckDB) -----------------------------------------------------

_LABELS_SQL = "'positive', 'negative', 'neutral'"

DUPLICATE_HOST_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS row_count FROM hosts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
DUPLICATE_LISTING_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS row_count FROM listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
DUPLICATE_REVIEW_IDS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT review_id, CAST(count(*) AS BIGINT) AS row_count FROM stage_reviews GROUP BY review_id HAVING count(*) > 1"""
NULL_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows, "
    f"CASE WHEN count_if({c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM {t}"
    for t, c in SOURCE_KEY_CHECKS
)
ORPHAN_LISTINGS_SQL = """
SELECT l.id, l.host_id FROM listings l
WHERE l.host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hosts h WHERE h.id = l.host_id)"""
ORPHAN_REVIEWS_SQL = """
SELECT r.* FROM rated_reviews r
WHERE r.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = r.listing_id)"""
UNEXPECTED_SENTIMENTS_SQL = f"""
SELECT sentiment, CAST(count(*) AS BIGINT) AS row_count FROM rated_reviews
WHERE sentiment IS NOT NULL AND sentiment NOT IN ({_LABELS_SQL}) GROUP BY sentiment"""
NEGATIVE_PRICES_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT listing_id, host_id, price_usd FROM listing_dimension WHERE price_usd < 0"""
REVIEW_DROPOUT_AUDIT_SQL = """
WITH staged AS (
  SELECT CASE WHEN r."date" IS NULL THEN 'no_date'
              WHEN NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = r.listing_id) THEN 'unknown_listing'
              WHEN NOT EXISTS (SELECT 1 FROM listings l JOIN hosts h ON l.host_id = h.id
                               WHERE l.id = r.listing_id) THEN 'unknown_host'
              ELSE 'kept' END AS stage
  FROM rated_reviews r),
stages AS (SELECT * FROM (VALUES ('no_date'), ('unknown_listing'), ('unknown_host'), ('kept')) AS s(stage))
SELECT s.stage, CAST(count(st.stage) AS BIGINT) AS review_rows
FROM stages s LEFT JOIN staged st ON s.stage = st.stage GROUP BY s.stage"""
SUPERHOST_FLAG_DISAGREEMENT_SQL = """
WITH flags AS (
  SELECT is_superhost,
         coalesce(lower(trim(is_superhost, ' ')) IN ('t', 'true'), false) AS lenient,
         coalesce(lower(trim(is_superhost, ' ')) = 't', false) AS strict
  FROM hosts)
SELECT is_superhost, lenient, strict, CAST(count(*) AS BIGINT) AS row_count
FROM flags WHERE lenient <> strict GROUP BY is_superhost, lenient, strict"""
KEYWORD_LABEL_AGREEMENT_SQL = """
SELECT CASE WHEN contains(lower(comments), 'great') THEN 'positive'
            WHEN contains(lower(comments), 'bad') THEN 'negative' ELSE 'neutral' END AS keyword_label,
       lower(trim(sentiment, ' ')) AS source_label, CAST(count(*) AS BIGINT) AS row_count
FROM rated_reviews GROUP BY 1, 2"""
# Every pair of names is compared.
SIMILAR_HOST_NAMES_SQL = rf"""
WITH names AS (
  SELECT trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name, CAST(count(DISTINCT id) AS BIGINT) AS keys
  FROM hosts WHERE id IS NOT NULL GROUP BY 1 HAVING length(trim(regexp_replace(lower(name), '\s+', ' ', 'g'))) >= {LEAST_LENGTH})
SELECT a.name, b.name AS similar_name, a.keys, b.keys AS similar_keys
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE list_contains(list_transform(range(0, length(a.name) + 1), lambda i:
        a.name[:i] = b.name[:i] AND (a.name[i+2:] = b.name[i+2:] OR a.name[i+1:] = b.name[i+2:] OR a.name[i+2:] = b.name[i+1:])), true)"""
SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, timezone('UTC', max({c})) AS max_loaded_at,
       CAST(sign(epoch_us(TIMESTAMPTZ '{SNAPSHOT_AS_OF} 00:00:00+00') - epoch_us(max({c})))
            * (abs(epoch_us(TIMESTAMPTZ '{SNAPSHOT_AS_OF} 00:00:00+00') - epoch_us(max({c}))) // 1000000)
            AS BIGINT) AS age_seconds
FROM {t}"""
    for t, c in LOADED_AT.items()
)


def _check_sql(check: Check) -> str:
    head = f"SELECT '{check.table}' AS table_name, '{check.column}' AS column_name, '{check.kind}' AS check_kind"
    c, t = check.column, check.table
    if check.kind == UQ:
        body = f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
    elif check.kind == NN:
        body = f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    elif check.kind == GE0:
        body = f"(SELECT count(*) FROM {t} WHERE {c} < 0)"
    elif check.kind == AV:
        values = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in check.values)
        body = f"(SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
    else:
        body = (
            f"(SELECT count(*) FROM {t} ch WHERE ch.{c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {check.parent} p WHERE p.{check.parent_column} = ch.{c}))"
        )
    return f"{head}, CAST({body} AS BIGINT) AS failures"


QUALITY_REPORT_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
literal_union AS (SELECT 1 AS id UNION ALL SELECT CAST(NULL AS INTEGER) AS id),
literal_filter AS (SELECT * FROM literal_union WHERE id = 1),
report AS (
{chr(10).join(('UNION ALL ' if i else '') + _check_sql(c) for i, c in enumerate(DECLARED_CHECKS))})
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM report"""
