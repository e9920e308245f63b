"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveline.llm.common import BROADCAST_ROWS, cut_lineage, free_name, hash_share

BUCKETS = 256  # seeded groups of each source and size class; a group is taken as a whole


def source_targets(totals: DataFrame, budget: float, most_epochs: float) -> DataFrame:
    """Share ``budget`` words of each total among sources by weight, none above its cap.

    ``totals`` has one row per source with ``source_size`` and ``weight``. A
    source's cap is ``most_epochs`` times its size. Sources that fill up at the
    lowest water level come first in the order below; a source is capped if the
    level that the sources from it on would share is above its own. That is where
    clamping and resharing the excess in turn ends. Adds ``target``.
    """
    cap = F.col("source_size") * float(most_epochs)
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = totals.withColumn("fills_at", cap / F.col("weight")).withColumn("all_words", F.sum("source_size").over(Window.partitionBy()))
    levels = ranked.withColumn(
        "level",
        (F.col("all_words") * float(budget) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    # The level of the first source that is not full holds for all after it.
    open_level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))).over(Window.partitionBy())["level"]
    full = levels.withColumn("open_level", open_level)
    return full.withColumn(
        "target", F.when(F.col("open_level").isNull() | (F.col("fills_at") <= F.col("open_level")), cap).otherwise(F.col("open_level") * F.col("weight"))
    ).drop("fills_at", "all_words", "level", "open_level")


def _choose(groups: pd.DataFrame) -> pd.DataFrame:
    """Per size class of one source, how many seeded groups to take beyond the whole repetitions.

    Classes go from the longest documents to the shortest, and each makes up for
    what the classes before it took too much or too little.
    """
    share, owed, out = float(groups["part_epoch"].iloc[0]), 0.0, []
    for size_class, rows in sorted(groups.groupby("size_class"), reverse=True):
        sums = rows.sort_values("bucket")["words"].cumsum()
        wanted = owed + share * float(sums.iloc[-1])
        taken = pd.concat([pd.Series([0.0]), sums.astype(float)], ignore_index=True)
        best = int((taken - wanted).abs().idxmin())
        owed = wanted - float(taken[best])
        last = int(rows["bucket"].sort_values().iloc[best - 1]) if best else -1
        out.append((groups["source_key"].iloc[0], size_class, last))
    return pd.DataFrame(out, columns=["source_key", "size_class", "last_bucket"])


def _measured(docs: DataFrame, name: str, seed: int) -> DataFrame:
    """Add one struct column: source key, size in words, size class and seeded group."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    with_size = docs.withColumn(name, size)
    return with_size.withColumn(
        name,
        F.struct(
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("source_key"),
            F.col(name).alias("size"),
            F.when(F.col(name) > 0, F.floor(F.log2(name))).otherwise(-1).cast("int").alias("size_class"),
            F.floor(hash_share("doc_id", seed) * BUCKETS).cast("int").alias("bucket"),
        ),
    )


def plan_mix(docs: DataFrame, weights: Iterable[int], budget: float, most_epochs: int, seed: int) -> DataFrame:
    """One row per source and size class: the source's size and target, whole repetitions and last group taken once more."""
    weights = [float(w) for w in weights]
    sized = _measured(docs.select("doc_id", "source", "text"), "of", seed).select(F.col("source").cast("string").alias("source"), "of.*")
    groups = cut_lineage(sized.groupBy("source", "source_key", "size_class", "bucket").agg(F.sum("size").alias("words")))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    totals = groups.groupBy("source", "source_key").agg(F.sum("words").alias("source_size")).withColumn("weight", weight)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(totals, budget, most_epochs).select("source_key", "source_size", "target", F.floor(epochs).alias("whole"), (epochs - F.floor(epochs)).alias("part_epoch"))
    targets = cut_lineage(targets)
    last_groups = groups.drop("source").join(targets.select("source_key", "part_epoch"), "source_key").groupBy("source_key")
    chosen = last_groups.applyInPandas(_choose, "source_key string, size_class int, last_bucket int")
    return cut_lineage(chosen.join(targets.drop("part_epoch"), "source_key"))


def mix_sources(docs: DataFrame, weights: Iterable[int] = (3, 1, 2), budget: float = 1.5, most_epochs: int = 2, seed: int = 7) -> DataFrame:
    """How often the mix repeats each document, so that every source comes near its target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all words, none above ``most_epochs`` times its own. A source
    whose target is ``e`` times its size is repeated ``floor(e)`` times whole; the
    rest of ``e`` is a seeded choice of its documents. No document is cut.

    Returns the columns of ``docs`` and one struct column ``mix`` (lengthened if
    taken) with ``size`` (words), ``source_size``, ``target`` and ``repeats``.
    Documents without words have size 0; rows that repeat a ``doc_id`` in a source
    are repeated alike if they are of one length.
    """
    plan = plan_mix(docs, weights, budget, most_epochs, seed)
    name, of = free_name(docs, "mix"), free_name(docs, "plan")
    plan = plan.select(F.struct(*plan.columns).alias(of))
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan
    # Neither side is ever null; a plain comparison would add a null check that counts every text's words again.
    same = F.col(f"{name}.source_key").eqNullSafe(F.col(f"{of}.source_key")) & F.col(f"{name}.size_class").eqNullSafe(F.col(f"{of}.size_class"))
    again = (F.col(f"{name}.bucket") <= F.col(f"{of}.last_bucket")).cast("int")
    repeats = (F.col(f"{of}.whole") + again).cast("int").alias("repeats")
    joined = _measured(docs, name, seed).join(plan, same)
    return joined.withColumn(name, F.struct(f"{name}.size", f"{of}.source_size", f"{of}.target", repeats)).drop(of)


def repeat_documents(docs: DataFrame, **mix: object) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` says, with its own columns only."""
    name = free_name(docs, "mix")
    mixed = mix_sources(docs, **mix)
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{name}.repeats")))
    return mixed.where(F.col(f"{name}.repeats") > 0).select(*[F.col(f"`{c}`") for c in docs.columns], copies.alias(name)).drop(name)
