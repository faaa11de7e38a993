"""From raw documents to training shards, in stages that each write what they keep.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from a data folder and
returns the documents of the mix with their ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.llm import decontamination, language, mixing, sharding, shingle_join
from roost.llm.tables import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.in_known_language(docs, "doc_id", "text", "lang")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.one_per_group(docs, "doc_id", "text", length=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    return decontamination.without_benchmark(docs, "text", table(spark, data_dir, "benchmark"), window=10)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take and repeat documents so that each source has its share of all words."""
    return mixing.mixed_documents(docs, "source", "text", "doc_id")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in contiguous shards of nearly equal byte size."""
    return sharding.contiguous_shards(docs, "doc_id", sharding.document_bytes(F.col("text")))


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("without benchmark", without_benchmark),
    ("mixed sources", mixed_sources),
    ("sharded", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
