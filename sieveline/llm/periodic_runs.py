"""Runs of words that repeat with a fixed period, such as a looping generator's output.

A run of period ``q`` matches itself shifted by ``q``: on the diagonal of that lag
it leaves a stretch of equal words, whose least length is known from the limits on
runs. Windows of that length are the seeds.

1. Periods are handled in classes from one power of two to the next. The seeds of a
   class are at least as long as its periods, so inside a run a seed's next
   occurrence is exactly one period away. Pairs of neighbouring occurrences are
   therefore enough, and their number never exceeds the number of words.
2. Seeds of one lag are visited in text order. One that lies within what the lag
   has covered so far only moves that end on; any other one starts a new stretch.
3. A window that occurs once cannot begin a longer one that occurs twice, so ordinary
   text drops out after the shortest seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.llm.common import slices
from sieveline.llm.words import mix, run_hashes, utf8, words

MIN_WORDS = 6
MIN_PERIODS = 4  # whole periods in a run


@dataclass
class Runs:
    """Runs in order of start and period; ``start`` counts words over all texts."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _neighbours(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions ``at`` whose key occurs again, and each pair of neighbouring occurrences."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    again = ~(new & np.r_[new[1:], True])
    places = np.sort((np.cumsum(new)[again] << 40) | at[order[again]])
    where = places & ((1 << 40) - 1)
    pairs = np.flatnonzero(places[1:] >> 40 == places[:-1] >> 40)
    return np.sort(where), where[pairs], where[pairs + 1]


def find_runs(letters: np.ndarray, row: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Runs:
    """Every run that no neighbouring word extends, with its smallest period.

    ``letters`` are the hashes of all words, ``row`` their texts and ``first`` the
    first word of each text. Runs have at least ``min_words`` words and
    ``min_periods`` (3 or more) whole periods.
    """
    if min_periods < 3:
        raise ValueError("runs need three or more periods")
    letters = mix(letters + mix(row.astype(np.uint64)))
    room = first[1:][row] - np.arange(len(row))  # words from here to the end of the text
    active, found, low = np.arange(len(row)), [], 1
    while len(active):
        lags = np.arange(low, 2 * low)
        seed = int(np.maximum(min_words - lags, (min_periods - 1) * lags).min())
        active = active[room[active] >= seed]
        active, here, there = _neighbours(run_hashes(letters, active, active + seed), active)
        lag = there - here
        fits = (lag >= low) & (lag < 2 * low)
        order = np.lexsort((here[fits], lag[fits]))
        here, lag = here[fits][order], lag[fits][order]
        covered = (here[1:] == here[:-1] + 1) & (lag[1:] == lag[:-1])
        begins = np.flatnonzero(np.r_[True, ~covered][: len(here)])
        ends = np.r_[begins[1:], len(here)][: len(begins)] - 1
        length = here[ends] - here[begins] + seed + lag[begins]
        long = length >= np.maximum(min_words, min_periods * lag[begins])
        found.append((here[begins][long], length[long], lag[begins][long]))
        low *= 2
    start, length, period = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _looped(runs: Runs, n_words: int) -> np.ndarray:
    """Words that repeat a run's first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs.start + runs.period, 1)
    np.subtract.at(edges, runs.start + runs.length, 1)
    return np.cumsum(edges[:-1]) > 0


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run,
    by start, then period. ``collapsed`` is the text with only the first period of each
    run, its words joined by single spaces. A null text, or one without words, has no
    runs and an empty ``collapsed``. Repeated rows are handled one by one; other
    columns are ignored.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                found = words(data, offsets)
                runs = find_runs(found.hash, found.row, found.first, min_words, min_periods)
                kept, collapsed = ~_looped(runs, len(found.row)), []
                for a, b, first, last in zip(offsets[:-1], offsets[1:], found.first[:-1], found.first[1:]):
                    own, keep = data[a:b].tobytes().split(), kept[first:last]
                    collapsed.append(b" ".join(own if keep.all() else compress(own, keep.tolist())))
                bounds = np.searchsorted(runs.start, found.first).astype(np.int32)
                text = np.searchsorted(found.first, runs.start, "right") - 1
                columns = [runs.start - found.first[text], runs.length, runs.period]
                spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(item))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), spans), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each document of ``periodic_runs``, and checksums of its runs and its collapsed text.

    Of equally long runs the first one, then that of the smaller period, is returned;
    documents without runs have nulls there.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("by"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    length = -longest["by"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        longest["period"].alias("period"),
        F.floor(length * 1000 / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
