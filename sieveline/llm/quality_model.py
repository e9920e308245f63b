"""Text quality by a sparse ensemble of rules, compiled into Spark column expressions.

A small random forest over text statistics proposes rules: every path from a
root to a node is a conjunction of limits. Logistic regression with a lasso
penalty gives most rules the weight zero. The others become one column
expression, so scoring needs no Python and no model on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage, free_name, sample_by_label

SAMPLE = 8000  # labelled texts used for the fit, half of them of each label where there are enough
TREES, DEPTH = 24, 3
PENALTY = 0.002
LEAST_CHARS = 1.0  # a text without characters or words is measured as if it had one

Rule = tuple[tuple[str, str, float], ...]  # conjunction of (statistic, "<=" or ">", limit)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts that take one pass each; shares are taken from them later. Null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    found = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "chars": F.length(text),
        "words": F.size(found),
        "kinds": F.size(F.array_distinct(found)),
        "lines": F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "signs": F.regexp_count(text, F.lit(r"[#*$%&|<>!{}=_~^]+")),
        "digits": F.regexp_count(text, F.lit("[0-9]+")),
        "stops": F.regexp_count(text, F.lit("[.?](?=\\s|$)")),
    }


def shares(of: Column) -> dict[str, Column]:
    """The statistics that rules speak of, from the counts in the struct column ``of``."""
    words = F.greatest(of["words"].cast("double"), F.lit(LEAST_CHARS))
    return {
        "words": of["words"].cast("double"),
        "word_length": of["chars"] / words,
        "distinct_words": of["kinds"] / words,
        "words_per_line": words / of["lines"],
        "capital_runs": of["capitals"] / words,
        "sign_runs": of["signs"] / words,
        "digit_runs": of["digits"] / words,
        "sentence_ends": of["stops"] / words,
    }


def with_statistics(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add one struct column with the shares.

    They come out of a generator, which keeps the optimizer from copying the
    expressions on the text into every place that uses a statistic.
    """
    counts = F.struct(*[c.alias(k) for k, c in text_statistics(F.col(text)).items()])
    counted = docs.select("*", F.explode(F.array(counts)).alias(name))
    return counted.withColumn(name, F.struct(*[c.alias(k) for k, c in shares(F.col(name)).items()]))


@dataclass
class RuleEnsemble:
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: str) -> Column:
        """Probability of good quality, from the struct column ``statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, statistics: str) -> Column:
    out = F.lit(True)
    for name, sign, limit in rule:
        value = F.col(f"{statistics}.{name}")
        out = out & (value <= limit if sign == "<=" else value > limit)
    return out


def paths(tree: str, names: list[str]) -> set[Rule]:
    """Every path to a node in the text form of a decision tree, limits on one statistic merged."""
    out, stack = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            stack = [s for s in stack if s[0] < depth] + [(depth, names[int(found[2])], found[3], float(found[4]))]
            limits: dict[tuple[str, str], float] = {}
            for _, name, sign, limit in stack:
                tighter = min if sign == "<=" else max
                limits[name, sign] = tighter(limit, limits.get((name, sign), limit))
            out.add(tuple((name, sign, limit) for (name, sign), limit in sorted(limits.items())))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit on about ``SAMPLE`` texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    Labels of other documents count for nothing, so scores are probabilities among ``docs``.
    With labels of one kind only, every text gets that kind's score; without labels, 0.5.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    marked = cut_lineage(docs.select("doc_id").join(marked.distinct(), "doc_id"))
    counts = dict(marked.groupBy("label").count().collect())
    chosen = sample_by_label(marked, "label", "doc_id", SAMPLE).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a bounded sample
    sample = with_statistics(texts, "of")
    names = list(shares(F.col("of")))
    sample = sample.select("doc_id", "label", "of", array_to_vector(F.array(*[F.col(f"of.{n}") for n in names])).alias("features"))
    # One small, ordered partition: the forest's draws then do not depend on how the table was split.
    # It takes a shuffle of the sample; coalescing would scan all documents in one task too.
    sample = cut_lineage(sample.repartition(1).sortWithinPartitions("doc_id"))
    # Weights undo the even sampling, so that scores are probabilities in the labelled texts.
    drawn = dict(sample.groupBy("label").count().collect())
    weight = F.when(F.col("label") == 1, F.lit(counts.get(1.0, 0) / drawn.get(1.0, 1))).otherwise(F.lit(counts.get(0.0, 0) / drawn.get(0.0, 1)))
    weight = weight * (sum(drawn.values()) / max(sum(counts.values()), 1))
    if len(drawn) < 2:
        return RuleEnsemble({0.0: -30.0, 1.0: 30.0}.get(next(iter(drawn), None), 0.0), [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5).fit(sample)
    rules = sorted(set().union(*(paths(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        rules = [(("words", ">", 0.0),)]
    held = sample.select("label", weight.alias("weight"), array_to_vector(F.array(*[_holds(r, "of").cast("double") for r in rules])).alias("rules"))
    lasso = LogisticRegression(featuresCol="rules", weightCol="weight", regParam=PENALTY, elasticNetParam=1.0, maxIter=60)
    model = lasso.fit(cut_lineage(held))
    return RuleEnsemble(float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients) if w])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; a null text scores as an empty one."""
    return with_statistics(docs.select("doc_id", "text"), "of").select("doc_id", model.score("of").alias("score"))


def keep_quality(docs: DataFrame, model: RuleEnsemble, least: float) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    name = free_name(docs, "statistics")
    return with_statistics(docs, name).where(model.score(name) >= least).drop(name)
