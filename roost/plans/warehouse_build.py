"""The whole warehouse build: stage, model, approve, summarise and publish.

Models are published in dependency order.  Staging models are views (no rows
stored; readers see the plan).  Dimension, fact, approval and summary models
are stored tables, and each later model reads the *stored* tables, so a model
is computed once however many models read it and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.functions.dates import AsOf
from roost.operators import marts
from roost.operators.approval import listing_approval, scores_as_review_stats
from roost.operators.rules import MARKETS
from roost.plans.models import SNAPSHOT_AS_OF, WarehouseModels
from roost.sources import publish_table, publish_view


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: AsOf = SNAPSHOT_AS_OF,
    market: str = "new_york",
    profile: str = "base",
    models: WarehouseModels | None = None,
) -> dict[str, DataFrame]:
    """Publish every warehouse model and return them by name.

    ``market`` picks the approval policy (an unknown market uses the default
    policy) and ``profile`` the calendar rule set; both are run parameters.
    """
    m = models or WarehouseModels(spark, data_dir, as_of, profile)
    out: dict[str, DataFrame] = {
        "hosts": m.hosts,
        "listings": m.listings,
        "rated_reviews": m.rated_reviews,
        "stage_hosts": publish_view(m.stage_hosts, "stage_hosts"),
        "stage_listings": publish_view(m.stage_listings, "stage_listings"),
        "stage_reviews": publish_view(m.stage_reviews, "stage_reviews"),
        "stage_availability": publish_view(m.stage_availability, "stage_availability"),
    }
    hosts_dim = publish_table(m.host_dimension, "host_dimension")
    listings_dim = publish_table(marts.listing_dimension(m.stage_listings, hosts_dim, m.as_of), "listing_dimension")
    facts = publish_table(marts.review_facts(m.stage_reviews, listings_dim), "review_facts")
    approval_table = f"listing_approval_{market if market in MARKETS else 'default'}"
    approvals = publish_table(
        listing_approval(listings_dim, scores_as_review_stats(m.listing_scores), market), approval_table
    )
    summary = publish_table(
        marts.host_summary(hosts_dim, marts.host_listing_metrics(listings_dim), marts.host_review_metrics(facts)),
        "host_summary",
    )
    out.update(
        host_dimension=hosts_dim,
        listing_dimension=listings_dim,
        review_facts=facts,
        host_summary=summary,
    )
    out[approval_table] = approvals
    return out
