"""Sources and sinks: fixed-schema scans, tables, views and connector writes round-trip."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from roost.operators.cleaning import clean_hosts
from roost.schemas import LANDING_HOSTS
from roost.sources import (
    ROWS_PER_WRITER, publish_table, publish_view, read_hosts, read_parquet, remove_intermediate, write_connector, write_intermediate, write_parquet
)


def test_scan_uses_the_declared_schema_and_reads_missing_columns_as_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "hosts.parquet")
    spark.createDataFrame([("1", "Ana")], "id string, name string").write.parquet(path)
    df = read_parquet(spark, path, LANDING_HOSTS)
    assert df.schema == LANDING_HOSTS
    assert df.collect()[0].asDict() == {
        "id": "1", "name": "Ana", "is_superhost": None, "created_at": None, "updated_at": None
    }


def test_table_overwrite_replaces_rows(spark):
    hosts = clean_hosts(read_hosts(spark, data_dir("sf0.001")))
    publish_table(hosts, "io_hosts")
    stored = publish_table(hosts.limit(3), "io_hosts")
    assert stored.count() == 3
    assert spark.table("io_hosts").count() == 3


def test_view_publishes_the_plan_without_storing_rows(spark):
    hosts = clean_hosts(read_hosts(spark, data_dir("sf0.001")))
    view = publish_view(hosts.where(F.col("is_superhost")), "io_superhosts")
    assert_same_rows(view.collect(), hosts.where(F.col("is_superhost")).collect())


def test_parquet_sink_with_writer_count(spark):
    hosts = clean_hosts(read_hosts(spark, data_dir("odd")))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "hosts")
    back = write_parquet(hosts, path, partitions=4)
    assert_same_rows(back.collect(), hosts.collect())
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 4


def test_jdbc_connector_round_trip_with_embedded_database(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = f"jdbc:derby:{folder}/db;create=true"
    hosts = clean_hosts(read_hosts(spark, data_dir("sf0.001"))).select("host_id", "host_name", "is_superhost")
    options = {"url": url, "dbtable": "HOSTS", "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    write_connector(hosts, "jdbc", options)
    write_connector(hosts, "jdbc", options)
    back = spark.read.format("jdbc").options(**options).load()
    assert_same_rows(back.collect(), hosts.collect())


def test_connector_gives_a_large_table_more_writers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(4 * ROWS_PER_WRITER + 100_000)

    def rows_per_file(name: str, **settings) -> list[int]:
        write_connector(rows, "orc", {"path": f"{folder}/{name}"}, **settings)
        back = spark.read.orc(f"{folder}/{name}")
        assert back.agg(F.count_distinct("id")).first()[0] == rows.count()
        return [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]

    shares = rows_per_file("bounded")
    assert len(shares) == 5 and max(shares) <= ROWS_PER_WRITER
    assert len(rows_per_file("fixed", rows_per_writer=None)) == 4


REPUBLISH = """
import sys
from roost.session import build_session
from roost.sources import publish_table
spark = build_session("local[1]", extra_conf={"spark.sql.warehouse.dir": sys.argv[1]})
print("rows", publish_table(spark.range(int(sys.argv[2])), "shared_table").count())
"""


def test_another_session_replaces_a_published_table(tmp_path):
    for rows in ("3", "5"):
        done = subprocess.run(
            [sys.executable, "-c", REPUBLISH, str(tmp_path / "warehouse"), rows],
            capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
        )
        assert f"rows {rows}" in done.stdout


def test_an_earlier_result_stays_readable_after_a_replacement(spark):
    first = publish_table(spark.range(3), "replaced_table")
    publish_table(spark.range(7), "replaced_table")
    assert first.count() == 3
    assert spark.table("replaced_table").count() == 7


def test_only_unneeded_intermediate_tables_are_removed(spark):
    needed, unneeded = (write_intermediate(spark.range(n), f"io-{n}") for n in (3, 4))
    published = publish_table(unneeded, "io_numbers")
    folder = os.path.dirname(unneeded.inputFiles()[0]).removeprefix("file://")
    result = needed.where("id > 0")
    assert os.path.isdir(folder) and remove_intermediate(spark, result) >= 1
    assert not os.path.exists(folder) and result.count() == 2 and published.count() == 4
    assert remove_intermediate(spark, result) == 0 and remove_intermediate(spark) == 1
