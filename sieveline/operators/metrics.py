"""Exact binary-classification metrics as distributed aggregations.

All functions take a scored DataFrame and a list of group columns (for example
the model version) and compute over every row, never a sample.

Curves need counts of rows scoring at or above each distinct score. A single
ordered window over all scores would run in one task, so the scores are cut
into narrow ordered ranges and prefix sums run inside each range in parallel.
Models of rare events crowd their scores near zero, hence a million ranges. Their
own prefix sums are taken the same way, inside each of ``SCORE_PARTS`` parts, so
no window ever holds more than one range's scores or ``SCORE_PARTS`` totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCORE_PARTS = 1024  # parts of the score scale, and ranges in each part
SWEEP_STEPS = 100
CALIBRATION_BINS = 10


def _score_range(score: Column) -> Column:
    """Monotone range number of a probability score; scores outside [0, 1] go to the end ranges."""
    last = SCORE_PARTS * SCORE_PARTS - 1
    return F.least(F.greatest(F.floor(score * F.lit(last + 1)), F.lit(0)), F.lit(last)).cast("int")


def _with_higher(totals: DataFrame, within: Sequence[str], order: str, pos: str, neg: str) -> DataFrame:
    """Add ``pos`` and ``neg``: the totals of the rows with a higher ``order`` in the same ``within``."""
    higher = Window.partitionBy(*within).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumns({name: F.coalesce(F.sum(c).over(higher), F.lit(0)) for name, c in ((pos, "__pos"), (neg, "__neg"))})


def score_points(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score
    (``pos``, ``neg``), rows scoring at least it (``tp``, ``fp``), and the group's
    totals ``n_pos`` and ``n_neg``. Positives have label 1, negatives 0.
    """
    group = list(group)
    per_score = (
        df.where(F.col(label).isin(0, 1))
        .groupBy(*group, F.col(score).alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
        )
        .withColumn("__range", _score_range(F.col("threshold")))
    )
    part = F.floor(F.col("__range") / SCORE_PARTS).cast("int").alias("__part")
    ranges = per_score.groupBy(*group, part, "__range").agg(F.sum("pos").alias("__pos"), F.sum("neg").alias("__neg"))
    parts = ranges.groupBy(*group, "__part").agg(F.sum("__pos").alias("__pos"), F.sum("__neg").alias("__neg"))
    whole = Window.partitionBy(*group)
    parts = _with_higher(parts, group, "__part", "__part_pos", "__part_neg").select(
        *group, "__part", "__part_pos", "__part_neg", F.sum("__pos").over(whole).alias("n_pos"), F.sum("__neg").over(whole).alias("n_neg")
    )
    ranges = _with_higher(ranges, [*group, "__part"], "__range", "__range_pos", "__range_neg")
    offsets = ranges.join(parts, [*group, "__part"]).select(
        *group,
        "__range",
        (F.col("__part_pos") + F.col("__range_pos")).alias("__higher_pos"),
        (F.col("__part_neg") + F.col("__range_neg")).alias("__higher_neg"),
        "n_pos",
        "n_neg",
    )
    # Adaptive execution broadcasts the offsets if they turn out small.
    joined = per_score.join(offsets, [*group, "__range"])
    within = (
        Window.partitionBy(*group, "__range")
        .orderBy(F.col("threshold").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *group,
        "threshold",
        "pos",
        "neg",
        (F.col("__higher_pos") + F.sum("pos").over(within)).alias("tp"),
        (F.col("__higher_neg") + F.sum("neg").over(within)).alias("fp"),
        "n_pos",
        "n_neg",
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def roc_curve(points: DataFrame, group: Sequence[str]) -> DataFrame:
    return points.select(
        *group,
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        _ratio(F.col("fp"), F.col("n_neg")).alias("fpr"),
        _ratio(F.col("tp"), F.col("n_pos")).alias("tpr"),
    )


def pr_curve(points: DataFrame, group: Sequence[str]) -> DataFrame:
    return points.select(
        *group,
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("n_pos")).alias("recall"),
        _ratio(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")).alias("prevalence"),
    )


def auc(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact trapezoidal AUC-ROC and AUC-PR per group from the score points.

    Each point's trapezoid needs only the previous point, whose counts are the
    point's own minus its positives and negatives, so the sums are plain
    aggregates. AUC-PR starts at recall 0 with the first point's precision.
    """
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp_prev, fp_prev = tp - pos, fp - neg
    prec = tp / (tp + fp)
    prec_prev = F.when(tp_prev + fp_prev > 0, tp_prev / (tp_prev + fp_prev)).otherwise(prec)
    roc_piece = neg * (tp + tp_prev) / F.lit(2.0)
    pr_piece = pos * (prec + prec_prev) / F.lit(2.0)
    sums = points.groupBy(*group).agg(
        F.sum(roc_piece).alias("__roc"),
        F.sum(pr_piece).alias("__pr"),
        F.first("n_pos").alias("n_positive"),
        F.first("n_neg").alias("__n_neg"),
    )
    n_pos, n_neg = F.col("n_positive").cast("double"), F.col("__n_neg").cast("double")
    return sums.select(
        *group,
        (F.col("n_positive") + F.col("__n_neg")).cast("bigint").alias("n_rows"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        F.when((n_pos > 0) & (n_neg > 0), F.col("__roc") / (n_pos * n_neg)).alias("auc_roc"),
        F.when(n_pos > 0, F.col("__pr") / n_pos).alias("auc_pr"),
    )


def confusion_counts(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """One row per group with tn, fp, fn, tp and the class supports n0, n1 (one aggregate pass).

    A row without a prediction counts in its class's support but in no cell,
    so it lowers that class's recall and the accuracy.
    """
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if(y == 0).alias("n0"),
        F.count_if(y == 1).alias("n1"),
    )


def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def class_metrics(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    s0, s1 = F.col("n0"), F.col("n1")
    n = s0 + s1
    p0, r0 = _safe(tn, tn + fn), _safe(tn, s0)
    p1, r1 = _safe(tp, tp + fp), _safe(tp, s1)
    return counts.select(
        *group,
        n.cast("bigint").alias("n_rows"),
        s0.cast("bigint").alias("support_0"),
        s1.cast("bigint").alias("support_1"),
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        _f1(p0, r0).alias("f1_0"),
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        _f1(p1, r1).alias("f1_1"),
        _safe(tn + tp, n).alias("accuracy"),
    )


def weighted(metrics: DataFrame, group: Sequence[str]) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall."""
    n = F.col("n_rows").cast("double")

    def w(m: str) -> Column:
        return F.when(
            n > 0, (F.col("support_0") * F.col(f"{m}_0") + F.col("support_1") * F.col(f"{m}_1")) / n
        )

    return metrics.select(
        *group,
        "n_rows",
        F.when(n > 0, F.col("accuracy")).alias("accuracy"),
        w("f1").alias("weighted_f1"),
        w("precision").alias("weighted_precision"),
        w("recall").alias("weighted_recall"),
    )


def confusion_matrix(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Four rows per group (actual x predicted), zeros included, with shares within actual."""
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).cast("bigint").alias("actual"), F.lit(p).cast("bigint").alias("predicted"), F.col(c).alias("n"))
                for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
            ]
        )
    )
    rows = counts.select(*group, "n0", "n1", cells.alias("c"))
    actual_total = F.when(F.col("c.actual") == 0, F.col("n0")).otherwise(F.col("n1"))
    return rows.select(
        *group,
        F.col("c.actual").alias("actual"),
        F.col("c.predicted").alias("predicted"),
        F.col("c.n").cast("bigint").alias("n_rows"),
        _ratio(F.col("c.n"), actual_total).alias("share_of_actual"),
    )


def classification_report(metrics: DataFrame, group: Sequence[str], class_names: tuple[str, str]) -> DataFrame:
    """Five rows per group: each class, accuracy, macro average and weighted average."""
    n = F.col("n_rows")
    nd = n.cast("double")

    def wavg(m: str) -> Column:
        return F.when(nd > 0, (F.col("support_0") * F.col(f"{m}_0") + F.col("support_1") * F.col(f"{m}_1")) / nd)

    def mavg(m: str) -> Column:
        return (F.col(f"{m}_0") + F.col(f"{m}_1")) / F.lit(2.0)

    rows = [
        (F.lit(class_names[0]), F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        (F.lit(class_names[1]), F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1")),
        (F.lit("accuracy"), F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("accuracy"), n),
        (F.lit("macro avg"), mavg("precision"), mavg("recall"), mavg("f1"), n),
        (F.lit("weighted avg"), wavg("precision"), wavg("recall"), wavg("f1"), n),
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    lbl.alias("label"),
                    p.cast("double").alias("precision"),
                    r.cast("double").alias("recall"),
                    f.cast("double").alias("f1"),
                    s.cast("bigint").alias("support"),
                )
                for lbl, p, r, f, s in rows
            ]
        )
    )
    return metrics.select(*group, stacked.alias("r")).select(*group, "r.*")


def calibration_bin(score: Column) -> Column:
    """Bin b holds b/10 < p <= (b+1)/10 (bin 0 also holds 0), edges compared as decimals."""
    b = F.lit(0)
    for k in range(1, CALIBRATION_BINS):
        b = b + F.when(score > F.lit(k / CALIBRATION_BINS), 1).otherwise(0)
    return b.cast("int")


def calibration_curve(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    return (
        df.groupBy(*group, calibration_bin(F.col(score)).alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(score).alias("mean_predicted"),
            F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("fraction_positive"),
        )
    )


def _thresholds_passed(score: Column) -> Column:
    """Largest i in 0..99 with score >= i/100 (i = 0 when below 0.01), exact at the edges."""
    k0 = F.least(F.greatest(F.floor(score * F.lit(SWEEP_STEPS)).cast("int"), F.lit(0)), F.lit(SWEEP_STEPS - 1))
    up = F.when((k0 < SWEEP_STEPS - 1) & (score >= (k0 + 1) / F.lit(float(SWEEP_STEPS))), k0 + 1).otherwise(k0)
    return F.when((up > 0) & (score < up / F.lit(float(SWEEP_STEPS))), up - 1).otherwise(up)


def sweep_fractions(spark: SparkSession, df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Positive-class precision, recall and F1 (also as a fraction) at t = i/100, i = 1..99, predicting 1 when p >= t.

    Rows are counted per (group, highest threshold passed): at most 100 rows
    per group, so the cumulative sums run over a tiny table.
    """
    counted = (
        df.where(F.col(label).isin(0, 1))
        .groupBy(*group, _thresholds_passed(F.col(score)).alias("__k"))
        .agg(F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) == 0).alias("__neg"))
    )
    totals = counted.groupBy(*group).agg(F.sum("__pos").alias("__P"))
    steps = spark.range(1, SWEEP_STEPS).select(F.col("id").cast("int").alias("__i"))
    grid = totals.crossJoin(F.broadcast(steps))
    joined = grid.join(counted.withColumnRenamed("__k", "__i"), [*group, "__i"], "left").fillna(0, ["__pos", "__neg"])
    above = Window.partitionBy(*group).orderBy(F.col("__i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = joined.select(
        *group,
        "__i",
        "__P",
        F.sum("__pos").over(above).alias("tp"),
        F.sum("__neg").over(above).alias("fp"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("__P") - tp
    return cum.select(
        *group,
        (F.col("__i") / F.lit(float(SWEEP_STEPS))).alias("threshold"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(tp, tp + fn).alias("recall"),
        _safe(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
        F.when(F.lit(2) * tp + fp + fn > 0, F.lit(2) * tp).alias("f1_of"),
        (F.lit(2) * tp + fp + fn).alias("f1_per"),
    )


def threshold_sweep(spark: SparkSession, df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """The sweep's thresholds, precision, recall and F1, without the counts F1 is a fraction of."""
    return sweep_fractions(spark, df, group, score, label).drop("f1_of", "f1_per")


def best_threshold(fractions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group the sweep row with the highest F1, the lowest threshold on ties.

    F1 values are compared as the exact fractions of the counts behind them, so
    rounding never decides. A threshold without an F1 loses to any other.
    """
    of, per = F.coalesce("f1_of", F.lit(-1)), F.greatest("f1_per", F.lit(1))
    row = F.struct("threshold", "f1", "precision", "recall", of.cast("decimal(19,0)").alias("of"), per.cast("decimal(19,0)").alias("per"))
    best = F.reduce(
        F.slice("rows", 2, SWEEP_STEPS), F.element_at("rows", 1), lambda top, x: F.when(x["of"] * top["per"] > top["of"] * x["per"], x).otherwise(top)
    )
    rows = fractions.groupBy(*group).agg(F.array_sort(F.collect_list(row)).alias("rows"))  # 99 a group
    return rows.select(*group, best.alias("best")).select(*group, "best.threshold", "best.f1", "best.precision", "best.recall")
