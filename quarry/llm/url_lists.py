"""Web captures judged by the block and allow lists that were in force when they were fetched.

A list is a log: on a date an entry is added or removed. Each addition becomes an interval that ends where the
entry's next line begins. A capture meets the entries for its host, the domains above it and its exact address,
and an as-of join keeps those whose interval holds the time of the fetch. The most specific entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^?#]*)"


def entry_intervals(entries: DataFrame) -> DataFrame:
    """(entry, verdict, since, until) from dated list lines (entry, verdict, action, changed_at).

    ``action`` is ``add`` or ``remove``; ``until`` is null for an entry that is still on its list. When an entry
    has several lines for one moment, a removal comes before an addition. Lines without an entry, verdict or
    date are ignored.
    """
    lines = entries.where("entry is not null and verdict is not null and changed_at is not null").select(
        F.lower(F.regexp_replace(F.trim("entry"), r"^\.+|[./]+$", "")).alias("entry"), "verdict", "action", "changed_at").distinct()
    order = Window.partitionBy("entry", "verdict").orderBy("changed_at", F.desc("action"))
    return (lines.withColumn("until", F.lead("changed_at").over(order))
            .where("action = 'add' and (until is null or until > changed_at)")
            .select("entry", "verdict", F.col("changed_at").alias("since"), "until"))


def address_keys(url: Column) -> Column:
    """The list entries that could apply to a URL: its host, every domain above it, and host with path."""
    host = F.lower(F.regexp_replace(F.regexp_extract(url, _ADDRESS, 1), r"\.+$", ""))
    path = F.regexp_replace(F.regexp_extract(url, _ADDRESS, 2), "/+$", "")
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.when(path == "", above).otherwise(F.concat(above, F.array(F.lower(F.concat(host, path))))))


def captures_by_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, verdict, entry) for every row of ``captures`` (page_id, url, fetched_at).

    ``verdict`` and ``entry`` are those of the longest entry in force, and of ``allow`` before ``block`` where both
    lists hold it; they are null when none was. A null or malformed URL, or a null fetch time, meets no entry.
    Repeated rows give repeated results; other columns are ignored. A host with many captures is no single
    group: only the join meets it, which Spark splits, and results are put together by capture.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at")
    keyed = rows.select("*", F.explode_outer(address_keys(F.col("url"))).alias("key"))
    met = keyed.join(entry_intervals(entries), (F.col("key") == F.col("entry")) & (F.col("fetched_at") >= F.col("since"))
                     & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))), "left")
    rank = F.when(F.col("entry").isNotNull(), F.struct(F.length("entry"), F.col("verdict") == "allow", "verdict", "entry"))
    return met.groupBy("row", "page_id", "url", "fetched_at").agg(F.max(rank).alias("best")).select(
        "page_id", "url", "fetched_at", "best.verdict", "best.entry")
