"""Runnable approval jobs: one market, all markets side by side, and rates.

Review totals come from the platform score snapshot by default; the review
proxy job derives them from the project's own review facts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.operators import approval
from roost.operators.rules import MARKETS, POLICIES, ApprovalPolicy
from roost.plans.models import WAREHOUSE_CTES_SQL, WarehouseModels
from roost.sources import publish_table, read_listing_scores, read_listings, read_table


def listing_approval_for(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    """Approval of every listing dimension row under one market's policy.

    The market is a run parameter; an unknown market uses the default policy.
    The result is stored as the ``listing_approval_<market>`` table.
    """
    m = WarehouseModels(spark, data_dir)
    result = approval.listing_approval(
        m.listing_dimension, approval.scores_as_review_stats(m.listing_scores), market
    )
    table = f"listing_approval_{market}" if market in MARKETS else "listing_approval_default"
    return publish_table(result, table)


def listing_approval_new_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York policy: 5 reviews at 4.0 or none, 50-1000, at most 30 nights."""
    return listing_approval_for(spark, data_dir, "new_york")


def listing_approval_san_francisco(spark: SparkSession, data_dir: str) -> DataFrame:
    """San Francisco policy: a 3.8 score whatever the count, 75-1200, at most 14 nights."""
    return listing_approval_for(spark, data_dir, "san_francisco")


def listing_approval_tokyo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokyo policy: 3 reviews whatever the score, 3000-50000, at most 7 nights."""
    return listing_approval_for(spark, data_dir, "tokyo")


def listing_approval_london(spark: SparkSession, data_dir: str) -> DataFrame:
    """London policy: 2 reviews at 4.2 or none, 40-800, at most 90 nights."""
    return listing_approval_for(spark, data_dir, "london")


def listing_approval_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy of any other market: 1 review at 3.5 or none, 20-2000, at most 365 nights."""
    return listing_approval_for(spark, data_dir, "default")


def approval_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings each criterion of each market's policy keeps from approval, alone or with others."""
    m = WarehouseModels(spark, data_dir)
    return approval.approval_blockers(m.listing_dimension, approval.scores_as_review_stats(m.listing_scores))


def listing_approval_replay(spark: SparkSession, data_dir: str, market: str = "new_york") -> DataFrame:
    """A market's approval of each listing at every score snapshot, the current one included."""
    snapshots = read_table(spark, data_dir, "score_history").unionByName(read_listing_scores(spark, data_dir))
    return approval.approval_replay(snapshots, read_listings(spark, data_dir), market)


def listing_approval_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's approval under all five policies, side by side."""
    m = WarehouseModels(spark, data_dir)
    return approval.listing_approval_markets(m.listing_dimension, approval.scores_as_review_stats(m.listing_scores))


def listing_approval_review_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York approval with review totals from the project's own review facts."""
    m = WarehouseModels(spark, data_dir)
    return approval.listing_approval(m.listing_dimension, m.listing_review_stats, "new_york")


def market_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listing rows each market policy approves, and the rate."""
    m = WarehouseModels(spark, data_dir)
    return approval.market_approval_rates(m.listing_dimension, approval.scores_as_review_stats(m.listing_scores))


# -- expected-result SQL (DuckDB) -----------------------------------------------------


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def approval_sql(policy: ApprovalPolicy) -> str:
    """A policy as a SQL boolean over listing_name, room_type, price_usd, minimum_nights, n and s."""
    r = policy.reviews
    met = [f"n >= {r.min_reviews}"] if r.min_reviews is not None else []
    met += [f"s >= {r.min_score}"] if r.min_score is not None else []
    reviews = " AND ".join(met) or "TRUE"
    if r.allow_unreviewed:
        reviews = f"({reviews}) OR n = 0"
    denied = " OR ".join(f"listing_name ILIKE '{p}'" for p in policy.denied_name_patterns)
    return (
        f"coalesce(listing_name IS NOT NULL AND room_type IN ({_sql_list(policy.room_types)}) "
        f"AND price_usd BETWEEN {policy.min_price} AND {policy.max_price} "
        f"AND minimum_nights <= {policy.max_minimum_nights} AND ({reviews}) AND NOT ({denied}), false)"
    )


SCORED_LISTINGS_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
scored AS (
  SELECT d.*, CASE WHEN sc.listing_id IS NULL THEN 0 ELSE sc.number_of_reviews END AS n,
         sc.review_scores_rating AS s
  FROM listing_dimension d LEFT JOIN listing_scores sc ON d.listing_id = sc.listing_id)
"""

LISTING_APPROVAL_NEW_YORK_SQL = (
    SCORED_LISTINGS_SQL + f"SELECT listing_id, listing_name, {approval_sql(POLICIES['new_york'])} AS is_quality_approved FROM scored"
)
LISTING_APPROVAL_SAN_FRANCISCO_SQL = (
    SCORED_LISTINGS_SQL
    + f"SELECT listing_id, listing_name, {approval_sql(POLICIES['san_francisco'])} AS is_quality_approved FROM scored"
)
LISTING_APPROVAL_TOKYO_SQL = (
    SCORED_LISTINGS_SQL + f"SELECT listing_id, listing_name, {approval_sql(POLICIES['tokyo'])} AS is_quality_approved FROM scored"
)
LISTING_APPROVAL_LONDON_SQL = (
    SCORED_LISTINGS_SQL + f"SELECT listing_id, listing_name, {approval_sql(POLICIES['london'])} AS is_quality_approved FROM scored"
)
LISTING_APPROVAL_DEFAULT_SQL = (
    SCORED_LISTINGS_SQL + f"SELECT listing_id, listing_name, {approval_sql(POLICIES['default'])} AS is_quality_approved FROM scored"
)
LISTING_APPROVAL_ALL_MARKETS_SQL = SCORED_LISTINGS_SQL + "SELECT listing_id, listing_name, " + ", ".join(
    f"{approval_sql(POLICIES[m])} AS approved_{m}" for m in MARKETS
) + " FROM scored"
LISTING_APPROVAL_REVIEW_PROXY_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
stats AS (
  SELECT listing_id, count(DISTINCT review_id) AS review_count, avg(3 + 2 * sentiment_score) AS review_score
  FROM review_facts WHERE listing_id IS NOT NULL GROUP BY listing_id),
scored AS (
  SELECT d.*, CASE WHEN st.listing_id IS NULL THEN 0 ELSE st.review_count END AS n, st.review_score AS s
  FROM listing_dimension d LEFT JOIN stats st ON d.listing_id = st.listing_id)
SELECT listing_id, listing_name, {approval_sql(POLICIES['new_york'])} AS is_quality_approved FROM scored"""
MARKET_APPROVAL_RATES_SQL = SCORED_LISTINGS_SQL + ", flags AS (SELECT " + ", ".join(
    f"{approval_sql(POLICIES[m])} AS approved_{m}" for m in MARKETS
) + " FROM scored)\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS market, CAST(count(*) AS BIGINT) AS listing_rows, "
    f"CAST(count_if(approved_{m}) AS BIGINT) AS approved_rows, "
    f"CASE WHEN count(*) > 0 THEN count_if(approved_{m}) / count(*) END AS approval_rate FROM flags"
    for m in MARKETS
)
