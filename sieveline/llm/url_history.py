"""Filter captured URLs by the host lists that were in force when they were fetched.

A list's dated entries (host added, host removed) become validity intervals. Every
capture is then compared with the intervals of its host and of the domains above
it, as of its fetch time. A later change of a list never changes old verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage, with_small_side


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; null if there is none."""
    host = F.lower(F.regexp_extract(url.cast("string"), r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``list_name``, ``valid_from`` and ``valid_to`` (exclusive; null: still valid) from dated entries.

    ``entries`` has ``host``, ``list_name``, ``changed_at`` and ``listed`` (true: added,
    false: removed). Repeated entries change nothing; of entries for the same
    instant, an addition wins. Entries with a null in any of these are left out.
    """
    clean = entries.select(F.rtrim(F.lower("host"), F.lit(".")).alias("host"), "list_name", "changed_at", "listed").dropna()
    states = clean.groupBy("host", "list_name", "changed_at").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("host", "list_name").orderBy("changed_at")
    changes = states.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before")
    spans = changes.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed")
    return spans.select("host", "list_name", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (``page_id``, ``url``, ``fetched_at``) by the entries active at its fetch time.

    Returns ``page_id``, ``fetched_at``, ``host``, ``allowed``, and of the entry with the longest
    matching host (then the first list by name) ``matched_host`` and ``list_name``. A capture
    without a host or fetch time matches nothing and is allowed. Repeated captures are judged alike.
    """
    spans = cut_lineage(validity_intervals(entries))
    pages = captures.select("page_id", "fetched_at", url_host(F.col("url")).alias("host"))
    # Captures with the same host and time share one verdict; a host's many captures stay spread by time.
    asked = pages.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = asked.select(F.col("host").alias("asked_host"), "fetched_at", F.explode(above).alias("host"))
    active = with_small_side(keys, spans, ["host"], "inner").where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    best = F.min(F.struct((-F.length("host")).alias("by_length"), F.col("list_name").alias("list_name"), F.col("host").alias("matched_host")))
    verdicts = active.groupBy(F.col("asked_host").alias("host"), "fetched_at").agg(best.alias("hit"))
    judged = pages.join(verdicts, ["host", "fetched_at"], "left")
    return judged.select("page_id", "fetched_at", "host", F.col("hit").isNull().alias("allowed"), "hit.matched_host", "hit.list_name")
