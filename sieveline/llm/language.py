"""Language identification by nearest centroid over normalised TF-IDF vectors of byte n-grams.

Each language has several centroids, found by clustering a bounded sample of its
labelled texts. A text gets the language of the centroid with the highest cosine
and is marked as rejected if it is farther from it than the sample's texts were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.llm.common import sample_by_label, slices
from sieveline.llm.words import LOWER, utf8

BUCKETS = 4096  # hashed n-grams of one to three bytes
SAMPLE = 4000  # labelled texts that the centroids are fitted on, over all languages
CENTROIDS = 4
STEPS = 10
FARTHEST = 0.005  # share of a cluster's own texts that lie beyond its distance limit
UNKNOWN = "und"

_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams per text; case of ASCII letters, digits and signs make no difference."""
    data, offsets = utf8(column)
    letters = _LETTERS[LOWER[data]]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    row = np.repeat(np.arange(len(column)) * BUCKETS, np.diff(offsets))
    counts = np.zeros(len(column) * BUCKETS, np.int64)
    gram, following = letters, letters
    for _ in range(3):
        bucket = ((gram * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        counts += np.bincount(row + bucket, minlength=len(counts))
        following = np.r_[following[1:], np.uint32(0)] if len(following) else following
        following[ends] = 0
        gram = gram * np.uint32(257) + following * np.uint32(65599)
    counts = counts.reshape(-1, BUCKETS)
    counts[:, 0] = 0  # stretches without letters
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    limits: np.ndarray  # lowest cosine that is still near

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts, dtype=np.float32) * self.idf)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is too far from every centroid."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        cosine = self.vectors(ngram_counts(column)) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best].astype(float), 0, 1)
        far = score < self.limits[best]
        out = [self.languages[b] for b in best]
        for i, text in enumerate(column.to_pylist()):
            if text is None or not any(map(str.isalpha, text)):
                out[i], score[i], far[i] = UNKNOWN, 0.0, True
        return out, score, far


def _cluster(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; each start lies farthest from those before it."""
    centres = x[:1]
    while len(centres) < min(CENTROIDS, len(x)):
        centres = np.r_[centres, x[(x @ centres.T).max(axis=1).argmin()][None]]
    for _ in range(STEPS):
        own = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([x[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    near = (x @ centres.T).max(axis=1)
    own = (x @ centres.T).argmax(axis=1)
    limits = [np.quantile(near[own == c], FARTHEST) if (own == c).any() else 1.0 for c in range(len(centres))]
    return centres, np.array(limits)


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the centroids on about ``SAMPLE`` rows that have a text and a language, shared evenly among languages."""
    rows = labelled.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows=512):
                counts = np.minimum(ngram_counts(part.column("text")), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("lang"), pa.array([c.tobytes() for c in counts])], ["key", "lang", "counts"])

    kind = rows.schema["key"].dataType.simpleString()
    sample = sample_by_label(rows, "lang", "key", SAMPLE).mapInArrow(count, f"key {kind}, lang string, counts binary").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("key", "ascending")])
    counts = np.frombuffer(b"".join(sample.column("counts").to_pylist()), np.uint16).reshape(-1, BUCKETS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(1)
    model = LanguageModel(idf, np.zeros((0, BUCKETS), np.float32), [], np.zeros(0))
    known = np.array(sample.column("lang").to_pylist(), object)
    for language in sorted(set(known)):
        centres, limits = _cluster(model.vectors(counts[known == language]))
        model.centroids = np.r_[model.centroids, centres]
        model.limits = np.r_[model.limits, limits]
        model.languages += [language] * len(centres)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine) and ``rejected`` for every row of ``docs``.

    A null text, one without any letter, or a model without languages gives ``und``
    with score 0. Rejected texts keep their nearest language, for the caller to decide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, rows=512):
                languages, score, far = model.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(languages, pa.string()), pa.array(score), pa.array(far)], ["key", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key)
