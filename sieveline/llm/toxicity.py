"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts and unlabelled text are needed. Unlabelled text holds
toxic texts too, so the risk of calling it toxic is lowered by what the class prior
says about them. That difference cannot be negative; where the sample drives it
below zero, the step goes the other way, which stops overfitting.

Equal texts are one example, whose weight grows with the logarithm of their number:
a text copied all over the corpus neither hides what others say nor goes unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage, hash_share, slices
from sieveline.llm.words import LOWER, TERM_ENDS, span_hashes, utf8, words

TERM_BITS = 20  # terms are hashed to 2**20 features
TOXIC_SAMPLE = 4000  # confirmed texts used for the fit
UNLABELLED_SAMPLE = 8000
STEMS = (4, 5, 6, 7)  # bytes of a term's beginning that count as terms too: insults are inflected and compounded
LEAST_TEXTS = 8  # a term in fewer texts of the sample, copies included, has no weight,
MOST_TEXTS = 0.1  # and neither has one in more than this share of the unlabelled ones, unless toxic texts have it more often
CLEARLY = 2  # by so many standard errors
STEPS = 200
RATE = 0.05
SPARSITY = 2e-4


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms and stems of every text in order, and the row boundaries among them."""
    data, offsets = utf8(column)
    data = LOWER[data]
    found = words(data, offsets, TERM_ENDS)
    stems = [span_hashes(data, found.start, np.minimum(found.end, found.start + n)) for n in STEMS]
    hashes = np.stack([found.hash, *stems], axis=1).ravel()
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64), found.first * (1 + len(STEMS))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per hashed term
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without known terms gets that of the bias."""
        features, first = terms(column)
        telling = self.weights[features] != 0
        row = np.repeat(np.arange(len(column)), np.diff(first))[telling]
        once = np.unique((row << TERM_BITS) | features[telling])
        total = np.bincount(once >> TERM_BITS, self.weights[once & ((1 << TERM_BITS) - 1)], len(column))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit_toxicity(toxic: list[np.ndarray], unlabelled: list[np.ndarray], copies: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the non-negative risk of a linear classifier over the distinct terms of each text.

    ``copies`` says how often each text occurs, the toxic ones first.
    """
    texts = toxic + unlabelled
    weights = np.zeros(1 << TERM_BITS)
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(weights, bias)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    features = np.concatenate(texts)
    is_toxic = np.arange(len(texts)) < len(toxic)
    share = 1 + np.log2(copies)
    share /= np.where(is_toxic, share[is_toxic].sum(), share[~is_toxic].sum())
    texts_with = np.bincount(features, copies[row], minlength=1 << TERM_BITS)
    toxic_with = np.bincount(features, (share * is_toxic)[row], minlength=1 << TERM_BITS)
    unlabelled_with = np.bincount(features, (share * ~is_toxic)[row], minlength=1 << TERM_BITS)
    error = np.sqrt(np.clip(unlabelled_with * (1 - unlabelled_with), 0, None) / len(toxic))
    telling = (unlabelled_with <= max(MOST_TEXTS, LEAST_TEXTS / len(unlabelled))) | (toxic_with > unlabelled_with + CLEARLY * error)
    known = np.flatnonzero((texts_with >= LEAST_TEXTS) & telling)
    place = np.full(1 << TERM_BITS, -1)
    place[known] = np.arange(len(known))
    row, features = row[place[features] >= 0], place[features][place[features] >= 0]
    w, mean, square = np.zeros(len(known) + 1), 0.0, 0.0
    w[-1] = bias
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, w[features], len(texts)) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = share * np.logaddexp(0, margin)  # loss of calling a text clean; its slope is ``chance``
        clean_risk = as_clean[~is_toxic].sum() - prior * as_clean[is_toxic].sum()
        clean_slope = share * np.where(is_toxic, -prior * chance, chance)
        toxic_slope = share * np.where(is_toxic, prior * (chance - 1), 0.0)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.r_[np.bincount(features, slope[row], len(known)), slope.sum()]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        pace = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w -= pace * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - (pace * SPARSITY)[:-1], 0)
    weights[known] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on texts that ``labels`` (``doc_id``, ``toxic``) confirms as toxic and on unlabelled text from ``docs``.

    Uses about ``TOXIC_SAMPLE`` confirmed and ``UNLABELLED_SAMPLE`` other distinct texts, chosen by
    a hash of the text, or all where there are fewer. The class prior is the toxic share of the labelled texts.
    """
    marked = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    judged = texts.select("doc_id", "key").join(marked, "doc_id").groupBy("key", "toxic").agg((1 + F.log2(F.count("*"))).alias("weight"))
    judged = cut_lineage(judged)
    found = {toxic: (n, weight) for toxic, n, weight in judged.groupBy("toxic").agg(F.count("*"), F.sum("weight")).collect()}
    (n_toxic, of_toxic), (_, of_clean) = found.get(True, (0, 0.0)), found.get(False, (0, 0.0))
    confirmed = judged.where("toxic").where(hash_share("key", 1) < TOXIC_SAMPLE / max(n_toxic, 1)).select("key")
    share = UNLABELLED_SAMPLE / max(texts.agg(F.approx_count_distinct("key")).first()[0], 1)

    def collect(rows: DataFrame) -> tuple[list[np.ndarray], list[int]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    features, first = terms(part.column("text"))
                    sets = [np.unique(features[a:b]).astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
                    yield pa.RecordBatch.from_arrays([part.column("key"), part.column("copies"), pa.array(sets, pa.binary())], ["key", "copies", "terms"])

        distinct = rows.groupBy("key", "text").agg(F.count("*").alias("copies"))
        found = distinct.mapInArrow(run, "key long, copies long, terms binary").toArrow().sort_by("key")
        return [np.frombuffer(t, np.int32) for t in found.column("terms").to_pylist()], found.column("copies").to_pylist()

    # The confirmed keys are a bounded sample.
    toxic, toxic_copies = collect(texts.join(F.broadcast(confirmed), "key"))
    unlabelled, copies = collect(texts.where(hash_share("key", 2) < share))
    return fit_toxicity(toxic, unlabelled, np.array(toxic_copies + copies, float), of_toxic / max(of_toxic + of_clean, 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; a null or empty text gets the score of no evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
