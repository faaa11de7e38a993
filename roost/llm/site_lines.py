"""Dropping lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.llm.tables import stored

# A line of a page is boilerplate if more than this share of the site's other pages hold it too.
BOILERPLATE_RATIO = 0.05

# Elements that begin a new line of text; scripts, styles and comments are no text.
_LINE_BREAKS = (
    r"(?is)<(?:script|style)\b.*?</(?:script|style)\s*>|<!--.*?-->|[\r\n]+|"
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|"
    r"html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)


def page_lines(html: Column | str) -> Column:
    """The text lines of a page in order: trimmed, without tags and without empty ones; none for NULL."""
    pieces = F.split(F.coalesce(html, F.lit("")), _LINE_BREAKS)
    lines = F.transform(pieces, lambda p: F.btrim(F.regexp_replace(p, "<[^>]*>", "")))
    return F.filter(lines, lambda line: line != "")


def site(url: Column | str) -> Column:
    """Lower-case host name of a URL, without port and user; NULL if it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def drop_site_boilerplate(pages: DataFrame, key: str, host: Column, lines: Column, *, ratio: float = BOILERPLATE_RATIO) -> DataFrame:
    """Drop the lines of each page that stand on more than ``ratio`` of its host's other pages.

    Returns ``key``, ``host``, ``text`` (the lines kept, joined by line feeds), ``n_lines``
    and ``n_dropped``, one row per page.  A line counts once per page.  The only page
    of a host keeps all its lines, and so do pages without a host; pages without lines give
    an empty text.

    Lines are counted by a 64-bit hash, after map-side sums, so a host with a third of
    all pages is no bottleneck.  A host has at most (mean distinct lines per page) /
    ``ratio`` boilerplate lines: they travel as one small array per host.  These are stored
    first, so that Spark knows their size; while they are small, pages are not shuffled.
    """
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), lines.alias("lines"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    known = pages.where("host IS NOT NULL")
    totals = known.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = known.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("uses"))
    frequent = counts.where("uses > 1").join(totals, "host").where(F.col("uses") - 1 > (F.col("pages") - 1) * F.lit(ratio))
    frequent = stored(frequent.groupBy("host").agg(F.collect_set("line").alias("boilerplate")), "site-boilerplate")
    kept = F.filter(
        "lines", lambda line: ~F.coalesce(F.array_contains(F.col("boilerplate"), F.xxhash64(line)), F.lit(False))
    )
    cleaned = pages.join(frequent, "host", "left").withColumn("kept", kept)
    return cleaned.select(
        F.col("key").alias(key),
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"),
    )
