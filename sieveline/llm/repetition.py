"""Quality rules on repetition inside a text, from a suffix array over its words.

Neighbouring suffixes in sorted order share the longest prefixes, so the longer
of a word's two neighbour prefixes is the longest passage that starts at the
word and occurs again in the same text. The union of these passages gives the
share of the text that is repetition; the longest one is a second limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sieveline.llm.common import slices
from sieveline.llm.words import SPACES, mix, per_row, span_hashes, utf8, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MIN_WORDS = 50
MOST_WINDOW_PERCENT = 50  # of the words lie in three-word windows that occur twice or more
PASSAGE_WORDS = 10  # shorter repeats are idiom, not repetition
MOST_COVERED = 0.3
MOST_LONGEST = 0.25  # of the text in one repeated passage

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, covered_words long, longest_repeat long, kept boolean"


def longest_repeats(letters: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run that starts there and occurs elsewhere too.

    Sorts suffixes by prefix doubling. Only suffixes that still share their
    prefix with another are sorted again, so ordinary text takes two or three
    short rounds. ``letters`` are 64-bit values; texts whose letters differ
    never match, so many texts can be handled in one call.
    """
    n = len(letters)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(letters)
    new = np.r_[True, letters[order][1:] != letters[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    shared = ~(new & np.r_[new[1:], True])
    active, levels, width = order[shared], [rank], 1
    while len(active):
        then = np.full(len(active), -1)
        inside = active + width < n
        then[inside] = rank[active[inside] + width]
        key = (rank[active] << 32) | (then + 1)
        order = np.argsort(key)
        active, key = active[order], key[order]
        place = np.arange(len(active))
        new = np.r_[True, key[1:] != key[:-1]]
        old = np.r_[True, (key[1:] >> 32) != (key[:-1] >> 32)]
        moved = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
        rank = rank.copy()
        rank[active] += moved
        active, width = active[~(new & np.r_[new[1:], True])], width * 2
        levels.append(rank)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n - 1, np.int64)  # of each suffix with the next one in sorted order
    pairs = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b, length = suffixes[pairs], suffixes[pairs + 1], np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + length, b + length
        inside = np.maximum(i, j) < n
        same = inside.copy()
        same[inside] = levels[level][i[inside]] == levels[level][j[inside]]
        length[same] += 1 << level
    common[pairs] = length
    out = np.zeros(n, np.int64)
    out[suffixes[:-1]] = common
    np.maximum.at(out, suffixes[1:], common)
    return out


def _covered(repeat: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Which positions lie in a run of ``least`` or more; ``most`` cuts the runs."""
    starts = np.flatnonzero(repeat >= least)
    edges = np.zeros(len(repeat) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + (repeat[starts] if most is None else np.minimum(repeat[starts], most)), 1)
    return np.cumsum(edges[:-1]) > 0


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Every measure and the verdict for each text."""
    data, offsets = utf8(column)
    found = words(data, offsets)
    rows, n_words = len(column), np.diff(found.first)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.r_[offsets[:-1], breaks + 1])
    end = np.sort(np.r_[offsets[1:], breaks])
    spoken = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[spoken], end[spoken]
    row = np.searchsorted(offsets, start, "right") - 1
    _, kinds = np.unique(span_hashes(data, start, end) ^ mix(row.astype(np.uint64)), return_index=True)
    n_dup_lines = np.bincount(row, minlength=rows) - np.bincount(row[kinds], minlength=rows)

    repeat = longest_repeats(mix(found.hash + mix(found.row.astype(np.uint64) + np.uint64(1))))
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, found.row, repeat)
    windows = per_row(_covered(repeat, 3, 3), found.first)
    covered = per_row(_covered(repeat, PASSAGE_WORDS), found.first)
    failed = (n_words < MIN_WORDS) | (100 * windows > MOST_WINDOW_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_row(~SPACES[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": windows,
        "base_failed": failed,
        "covered_words": covered,
        "longest_repeat": longest,
        "kept": ~failed & (covered <= MOST_COVERED * n_words) & (longest <= MOST_LONGEST * n_words),
    }


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the word, symbol and line counts, and whether it is kept.

    A null or empty text has no words, fails the base rule and is not kept.
    Repeated rows are judged one by one; other columns of ``docs`` are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"key": part.column("key"), **measure(part.column("text"))})

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {MEASURES}").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(measure(part.column(text))["kept"]))

    return docs.mapInArrow(run, docs.schema)
