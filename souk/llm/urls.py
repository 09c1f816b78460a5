"""URL filters from dated lists: was a page listed at the time it was fetched?

Dated additions and removals of list entries become validity intervals. Every capture is looked up
under its host, the host's parent domains and its path prefixes, and meets the entries that were
active at its fetch time. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of list entries.

    ``changes`` has entry, listing (``block`` or ``allow``), change (``add`` or ``remove``) and
    changed_at. An interval ends at the entry's next change in the same listing; of changes at one
    time a removal counts last. A last addition stays open (NULL). Rows with a NULL entry, listing or
    time say nothing and are left out; repeated rows make no difference.
    """
    clean = changes.select(
        F.lower(F.rtrim(F.trim("entry"), F.lit("/"))).alias("entry"), "listing", "change", "changed_at"
    ).where("entry IS NOT NULL AND listing IS NOT NULL AND changed_at IS NOT NULL AND change IN ('add', 'remove')")
    later = Window.partitionBy("entry", "listing").orderBy("changed_at", "change")
    return (
        clean.distinct()
        .withColumn("valid_to", F.lead("changed_at").over(later))
        .where("change = 'add' AND (valid_to IS NULL OR valid_to > changed_at)")
        .select("entry", "listing", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def lookup_keys(url: Column) -> Column:
    """The entries that could name ``url``: host, parent domains, and host with each path prefix."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    prefixes = F.when(
        F.size(steps) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(steps)),
            lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes)))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked``, ``listed_entry`` and ``listed_since`` to every row of ``captures``.

    ``captures`` has url and fetched_at. The most specific entry active at the fetch time decides;
    between listings of one entry, ``block`` wins. Captures that no entry names, or whose url or time
    is NULL or malformed, are not blocked. All rows and columns stay; a column named like a result
    gives way to it. The verdict depends on url and time only, so repeated captures share it.
    """
    keys = captures.select("url", "fetched_at", F.explode(lookup_keys(F.col("url"))).alias("entry"))
    active = keys.join(active_intervals(changes), "entry").where(
        "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    strongest = F.max(F.struct(F.length("entry"), F.col("listing") == "block", "entry", "valid_from"))
    verdicts = (
        active.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_fetched_at"))
        .agg(strongest.alias("_found"))
        .select("_url", "_fetched_at", "_found.*")
        .toDF("_url", "_fetched_at", "_length", "_blocked", "_entry", "_since")
    )
    names = ("blocked", "listed_entry", "listed_since")
    kept = captures.drop(*names)
    joined = kept.join(
        verdicts, (kept["url"] == verdicts["_url"]) & (kept["fetched_at"] == verdicts["_fetched_at"]), "left"
    )
    return joined.select(
        *(kept[c] for c in kept.columns),
        F.coalesce(verdicts["_blocked"], F.lit(False)).alias("blocked"),
        verdicts["_entry"].alias("listed_entry"),
        verdicts["_since"].alias("listed_since"),
    )
