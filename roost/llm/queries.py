"""The corpus operators with production settings, over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.llm import (
    decontamination,
    inner_product,
    language,
    lexical_search,
    mixing,
    quality,
    secret_scan,
    sharding,
    shingle_join,
    site_lines,
    token_alignment,
    toxicity,
    web_archive,
)
from roost.llm.samples import held_out
from roost.llm.tables import stored, table


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 contiguous shards of nearly equal byte size."""
    text = F.col("text")
    sizes = table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.contiguous_shards(stored(sizes, "document-sizes"), "doc_id", F.col("size"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2, 3, 1, ..., and in which of 16 shards its copies lie."""
    sizes = table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(stored(sizes, "document-words"), "source", F.col("size"), "doc_id", shards=16)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 90 % of their three-word shingles."""
    return shingle_join.similar_documents(table(spark, data_dir, "documents"), "doc_id", "text", length=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages of ten words or more in every document."""
    docs, benchmark = (table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contamination(docs, "doc_id", "text", benchmark, window=10)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, on a whole-number grid."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", inner_product.whole_components("embedding").alias("vector")
    )
    return inner_product.largest_products(vectors, F.col("vec_id") % 50 == 0, 5)


def site_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of every page without those that its site repeats."""
    lines, host = site_lines.page_lines("html"), site_lines.site("url")
    return site_lines.drop_site_boilerplate(table(spark, data_dir, "pages"), "page_id", host, lines)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, copies as revisits, and read the records back."""
    files = web_archive.write_archives(table(spark, data_dir, "pages"), "page_id", "url", "html")
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return web_archive.read_archives(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; one in five is kept from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found, name, score = language.identify_languages(docs, "doc_id", "text", "lang", ~held_out("doc_id"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col(name).alias("lang_pred"), F.col(score).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document; from 0.5 on it counts as toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, "doc_id", "text", labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; from 0.3 on it counts as good."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, "doc_id", "text", labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most of the rare words of each benchmark item."""
    docs, benchmark = (table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return lexical_search.best_documents(docs, "doc_id", "text", benchmark, "item_id", "text", 20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts of those that their form alone gives away."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"), "text", keep=["doc_id"])
    named = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    by_form = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.FORMS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.transform(by_form, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.FORMS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(named, ",").alias("spans"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document; their files lie in ``TOKENIZER_DIR`` by default."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = token_alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return token_alignment.align_documents(table(spark, data_dir, "documents"), "doc_id", "text", pair)
