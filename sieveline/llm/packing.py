"""Pack token sequences into fixed windows by a configuration linear program.

A configuration is a multiset of lengths that fits into one window. The program
asks for the fewest windows whose configurations cover the length histogram. It
is solved by multiplicative weights: a length's price falls each time it is
covered, and a knapsack dynamic program finds the configurations of highest price.
Whole windows of the solution are filled from the histogram; what is left is few
pieces, whatever the corpus, and goes best-fit into the remaining windows.

Only the histogram, which has at most ``capacity`` entries, leaves the executors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveline.llm.common import BROADCAST_ROWS, cut_lineage, slices
from sieveline.llm.tokens import text_encoder

ROUNDS = 100  # pricings by the knapsack program
PER_ROUND = 64  # configurations taken from one pricing
STEP = 0.2  # how fast a covered length loses its price
LONG_FIRST = 1.1  # above one, long pieces are worth more per token: short ones are kept for the last gaps


def _knapsack(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price for every window size, and the length to put in first (0: leave a token empty)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(int(lengths[0]), capacity + 1):
        fitting = lengths[: np.searchsorted(lengths, size, "right")]
        totals = price[: len(fitting)] + value[size - fitting]
        best = int(totals.argmax())
        value[size], choice[size] = (totals[best], fitting[best]) if totals[best] > value[size - 1] else (value[size - 1], 0)
    return value, choice


def _fill(choice: np.ndarray, size: int) -> list[int]:
    out = []
    while size > 0:
        if choice[size]:
            out.append(int(choice[size]))
        size -= int(choice[size]) or 1
    return out


def solve_configurations(histogram: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Windows per configuration, covering ``histogram[length]`` pieces of each length about once."""
    lengths = np.flatnonzero(histogram)
    need = histogram[lengths].astype(float)
    place = np.zeros(capacity + 1, np.int64)
    place[lengths] = np.arange(len(lengths))
    covered, used = np.zeros(len(lengths)), Counter()
    for _ in range(ROUNDS):
        price = (lengths / capacity) ** LONG_FIRST * np.exp(-STEP * (covered - covered.min()))
        _, choice = _knapsack(price, lengths, capacity)
        for first in np.argsort(covered, kind="stable")[:PER_ROUND]:
            pieces = Counter([int(lengths[first]), *_fill(choice, capacity - int(lengths[first]))])
            at, times = place[list(pieces)], np.array(list(pieces.values()))
            windows = float((need[at] / times).min())
            covered[at] += windows * times / need[at]
            used[tuple(sorted(pieces.elements(), reverse=True))] += windows
    return {pieces: windows / covered.mean() for pieces, windows in used.items()}


def _best_fit(histogram: np.ndarray, capacity: int) -> Counter[tuple[int, ...]]:
    """Longest piece first, each into the window with the least room that fits.

    Windows with the same pieces are handled together, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    by_room: list[Counter[tuple[int, ...]]] = [Counter() for _ in range(capacity + 1)]
    windows = np.zeros(capacity + 1, np.int64)
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            room = length + int(np.argmax(windows[length:] > 0))
            if windows[room]:
                pieces, there = next(iter(by_room[room].items()))
            else:
                room, pieces, there = capacity, (), left
            each = min(room // length, left)
            times = min(there, left // each)
            if pieces:
                windows[room] -= times
                by_room[room][pieces] -= times
                by_room[room] += Counter()  # forgets used-up entries
            by_room[room - each * length][pieces + (length,) * each] += times
            windows[room - each * length] += times
            left -= each * times
    return sum(by_room, Counter())


@dataclass
class PackingPlan:
    """Where the n-th piece of a length goes: runs of pieces that fill the same slot of consecutive windows."""

    key: np.ndarray  # length * 2**40 + first piece of the run
    sequence: np.ndarray  # window of that piece
    offset: np.ndarray  # slot's place in the window
    windows: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (length.astype(np.int64) << 40) + number
        run = np.searchsorted(self.key, wanted, "right") - 1
        return self.sequence[run] + wanted - self.key[run], self.offset[run]


def plan_windows(histogram: np.ndarray, capacity: int) -> PackingPlan:
    """Round the program's solution and pack the rest best-fit, longest piece first."""
    left, taken, runs, windows = histogram.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64), [], 0

    def fill(pieces: tuple[int, ...], times: int) -> None:
        nonlocal windows
        offset = 0
        for length in pieces:
            runs.append(((length << 40) + int(taken[length]), windows, offset))
            taken[length] += times
            left[length] -= times
            offset += length
        windows += times

    if left[capacity]:
        fill((capacity,), int(left[capacity]))
    if left.any():
        solution = solve_configurations(left, capacity)
        # The fullest configurations first, so that pieces are not spent on gaps.
        for pieces, times in sorted(solution.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
            need = Counter(pieces)
            whole = min(int(times), *(int(left[length]) // n for length, n in need.items()))
            if whole:
                fill(pieces, whole)
    for pieces, times in sorted(_best_fit(left, capacity).items()):
        fill(pieces, times)
    runs.sort()
    key, sequence, offset = np.array(runs, np.int64).reshape(-1, 3).T
    return PackingPlan(key, sequence, offset, windows)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut those above ``capacity``, the first piece taking the rest.

    A null or empty text is the end id alone. Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids_crc32``, and the number of the piece among
    those of its length in its task (``part``, ``number``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in slices(batch):
                out = []
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for doc, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        out.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), part, int(seen[b - a])))
                        seen[b - a] += 1
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Assign every piece of every document to a window of ``capacity`` tokens, in as few windows as possible.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Windows have no gaps between pieces. Rows that
    repeat a ``doc_id`` are packed one by one.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity, end_id))
    counts = cut_lineage(pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("pieces")).collect():  # at most ``capacity`` rows
        histogram[length] = n
    plan = plan_windows(histogram, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy() + batch.column("before").to_numpy()
            sequence, offset = plan.place(length, number)
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    before = F.broadcast(before) if counts.count() <= BROADCAST_ROWS else before
    numbered = pieces.join(before, ["part", "length"])
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
