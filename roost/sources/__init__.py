"""Reading tables and publishing results."""

from roost.sources.intermediate import remove_intermediate, write_intermediate
from roost.sources.landing import (
    read_availability,
    read_hosts,
    read_listing_scores,
    read_listings,
    read_parquet,
    read_rated_reviews,
    read_reviews,
    read_table,
    table_path,
)
from roost.sources.sinks import (
    ROWS_PER_WRITER,
    for_writers,
    fresh_work_path,
    job_path,
    point_table,
    publish_table,
    publish_view,
    work_path,
    work_root,
    write_connector,
    write_parquet,
    write_version,
    writer_tasks,
)

__all__ = [
    "ROWS_PER_WRITER",
    "read_availability",
    "read_hosts",
    "read_listing_scores",
    "read_listings",
    "read_parquet",
    "read_rated_reviews",
    "read_reviews",
    "read_table",
    "table_path",
    "for_writers",
    "fresh_work_path",
    "job_path",
    "point_table",
    "publish_table",
    "publish_view",
    "remove_intermediate",
    "work_path",
    "work_root",
    "write_connector",
    "write_intermediate",
    "write_parquet",
    "write_version",
    "writer_tasks",
]
