"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.tables import unused_name

# Words in a block: the unit in which sources are granted room in the mix.
BLOCK_WORDS = 64
# How often a document may at most appear.
MOST_REPEATS = 3


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share the words of all sources by weight, none above ``most_repeats`` times its own.

    ``sizes`` has one row per source with ``source_size`` and ``weight``.  What a capped
    source leaves is shared again by weight: ordered by cap over weight, the first
    sources are capped and the others get equal words per unit of weight.  The level is
    the largest of the candidate levels, one for each number of capped sources.
    """
    cap = F.col("source_size") * F.lit(most_repeats)
    by_ratio = Window.orderBy(cap / F.col("weight"), "source_rank")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    # A level holds once the next cap is not below it.
    holds = F.when(cap / F.col("weight") >= level, level)
    found = sizes.withColumn("_level", holds).withColumn("_level", F.max("_level").over(everything))
    target = F.least(cap.cast("double"), F.col("weight") * F.col("_level"))
    return found.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("_level")


def block_quotas(targets: DataFrame, shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of each source in each shard: the highest quotients target / (2 k + 1) win.

    Shard after shard gets the next equally many blocks in order of quotients.  Because
    that order never takes a block back, a shard's quota is the difference between two
    cumulative apportionments.  Most blocks of a source follow from its share alone, so
    only the few quotients near the last winner are ranked, about two per source.

    Returns ``source_rank``, ``shard``, ``first_block`` and ``blocks`` (both counted
    over the source's cyclic stream).
    """
    everything = Window.partitionBy()
    total, sources = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    shared = targets.where(F.col("target") > 0).select(
        "source_rank", "target", total.alias("_total"), sources.alias("_sources")
    )
    steps = shared.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    seats = F.floor(F.round(F.col("_total") / block_words) * F.col("_step") / shards)
    share = F.col("target") / F.col("_total")
    steps = steps.withColumn("_seats", seats).withColumns(
        {
            "_sure": F.greatest(F.lit(0), F.floor(share * (F.col("_seats") - F.col("_sources") / 2) + 0.5)),
            "_possible": F.ceil(share * (F.col("_seats") + F.col("_sources") / 2) + 0.5),
        }
    )
    per_step = Window.partitionBy("_step")
    steps = steps.withColumn("_open", F.col("_seats") - F.sum("_sure").over(per_step))
    ranked = steps.withColumn("_k", F.explode(F.sequence("_sure", "_possible"))).withColumn(
        "_place",
        F.row_number().over(per_step.orderBy((F.col("target") / (2 * F.col("_k") + 1)).desc(), "source_rank")),
    )
    won = F.count_if(F.col("_place") <= F.col("_open"))
    upto = ranked.groupBy("source_rank", "_step", "_sure").agg((F.col("_sure") + won).alias("_upto"))
    earlier = F.coalesce(F.lag("_upto").over(Window.partitionBy("source_rank").orderBy("_step")), F.lit(0))
    return upto.select(
        "source_rank",
        (F.col("_step") - 1).alias("shard"),
        earlier.cast("long").alias("first_block"),
        (F.col("_upto") - earlier).cast("long").alias("blocks"),
    )


def ranked_sources(docs: DataFrame, source: str, size: str) -> DataFrame:
    """One row per source with its words, its rank by code point (NULL last) and weight 1, 2, 3, 1, ..."""
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last()))
    return sizes.withColumn("source_rank", rank).withColumn("weight", (F.col("source_rank") - 1) % 3 + 1)


def mix_sources(
    docs: DataFrame,
    source: str,
    size: Column,
    key: str,
    *,
    seed: int = 0,
    shards: int = 1,
    block_words: int = BLOCK_WORDS,
    most_repeats: int = MOST_REPEATS,
    slices: int | None = None,
) -> DataFrame:
    """Mix documents so that each source's words come near its target.

    A source's documents are laid end to end in an order drawn from ``seed`` and
    ``key``, and that stream, repeated, is cut into equal blocks.  The shards take their
    quotas of blocks one after another, so every document of a source is taken equally
    often or once more, and no more than two documents of a source in part.  A copy goes
    to the shard that takes its first word; so each shard holds all sources in their shares.

    Adds ``size``, ``source_size``, ``target`` (double), ``taken`` (long, words taken with
    repeats), ``copies`` (int, whole copies nearest to that) and ``shards`` (array<int>, the
    shard of each copy, from 0); columns of these names are replaced.  Repeated keys are ordered by size.  Empty documents are never taken.
    A hot source is summed in ``slices`` (default: the session's shuffle partitions).
    """
    # The given size may be read from a column that the result replaces.
    words = unused_name(docs, "_words")
    docs = docs.withColumn(words, size).drop("size", "source_size", "target", "taken", "copies", "shards")
    columns = [c for c in docs.columns if c != words]
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name, order, part, end = (unused_name(docs, c) for c in ("_of", "_order", "_slice", "_end"))
    drawn = F.xxhash64(F.col(key), F.lit(seed))
    # A slice is a range of the drawn order, so the slices of any source are alike in size.
    measured = docs.withColumnRenamed(words, "size").withColumn(order, drawn).withColumn(
        part, F.floor((F.col(order) / F.lit(2.0**64) + 0.5) * slices)
    )

    sources = target_words(ranked_sources(measured, source, "size"), most_repeats)
    quotas = block_quotas(sources, shards, block_words).withColumn("_until", (F.col("first_block") + F.col("blocks")) * block_words)
    quotas = quotas.groupBy("source_rank").agg(F.sum("blocks").alias("_blocks"), F.sort_array(F.collect_list("_until")).alias("_untils"))
    sources = sources.join(quotas, "source_rank", "left").withColumnRenamed("_source", name)
    wanted = F.coalesce(F.col("_blocks"), F.lit(0)) * block_words
    sources = sources.withColumn("_wanted", F.least(wanted, F.col("source_size") * most_repeats))

    earlier = Window.partitionBy(source).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = measured.groupBy(source, part).agg(F.sum("size").alias("_words"))
    offsets = offsets.withColumn("_ahead", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    offsets = offsets.join(sources, F.col(source).eqNullSafe(F.col(name))).select(
        F.col(source).alias(name), F.col(part).alias("_at"), "_ahead", "source_size", "target", "_wanted", "_untils"
    )

    running = (
        Window.partitionBy(source, part).orderBy(order, key, "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    streamed = measured.withColumn(end, F.sum("size").over(running))
    streamed = streamed.join(offsets, F.col(source).eqNullSafe(F.col(name)) & (F.col(part) == F.col("_at")))
    whole = F.expr("CASE WHEN source_size > 0 THEN _wanted DIV source_size ELSE 0 END")
    rest = F.col("_wanted") - whole * F.col("source_size")
    start = F.col("_ahead") + F.col(end) - F.col("size")
    again = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    taken = (whole * F.col("size") + again).cast("long")
    copies = F.when(F.col("size") > 0, F.round(taken / F.col("size"))).otherwise(0).cast("int")
    # The last shard also takes what rounding leaves behind its quota.
    shard = lambda first_word: F.least(F.lit(shards - 1), F.size(F.filter("_untils", lambda until: until <= first_word)))
    placed = F.transform(F.sequence(F.lit(0), copies - 1), lambda turn: shard(turn * F.col("source_size") + start))
    placed = F.when(copies > 0, placed).otherwise(F.array().cast("array<int>"))
    return streamed.select(
        *columns, "size", "source_size", "target", taken.alias("taken"), copies.alias("copies"), placed.alias("shards")
    )


def mixed_documents(docs: DataFrame, source: str, text: str, key: str, *, seed: int = 0) -> DataFrame:
    """The mix as whole documents, each repeated as often as it is taken, with its columns as they are."""
    own = {c: unused_name(docs, "_own_" + c) for c in docs.columns}
    renamed = docs.withColumnsRenamed(own)
    mixed = mix_sources(renamed, own[source], word_count(own[text]), own[key], seed=seed)
    repeated = mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select(*[F.col(new).alias(old) for old, new in own.items()])
