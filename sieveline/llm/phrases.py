"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted one length at a time.

1. A task keeps its counts in a shallow trie over the ids of a phrase's words, with
   hash tables as leaves. A table that outgrows its limit bursts into tables by the
   next part of the path. When the trie is full, its largest subtrees leave as
   sorted runs.
2. Spark deals the runs out by path and adds up equal phrases. A frequent first word
   has as many paths as words that follow it, so no task gets all of its phrases.
3. A phrase is only as frequent as the rarest phrase inside it. A bit table of fixed
   size, made from the frequent phrases of one length, spares the next round most rare
   ones. It can let a rare phrase through but never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveline.llm.common import new_folder, slices
from sieveline.llm.words import LOWER, SPACES, Words, mix, run_hashes, span_hashes, utf8, words

# These end a piece of text; no phrase reaches across them.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_ENDS = SPACES | BREAKS
_FOLD = np.where(np.arange(256) == 9, 32, LOWER).astype(np.uint8)  # a tab separates words like a space

BURST = 4096  # phrases in a hash table
MOST_PHRASES = 300_000  # in a task's trie (about 200 bytes each)
FILTER_BITS = 1 << 26
NO_LANGUAGE = "und"
PARTS = 64  # of a language, each ranked by itself first


class PhraseTrie:
    """Counts of phrases by language and path.

    A path is a 32-bit number: 16 bits of the first word's id, then 16 of the last
    one's. Each level of the trie takes eight bits of it.
    """

    def __init__(self) -> None:
        self._roots: dict[str, list] = {}
        self.size = 0

    def add(self, lang: str, entries: Iterator[tuple[int, bytes, int]]) -> None:
        """Add ``(path, phrase, count)`` entries. A table keeps the path in a value's low 32 bits and the count above."""
        root = self._roots.setdefault(lang, [None] * 256)
        for path, phrase, n in entries:
            node, shift = root, 24
            while type(below := node[path >> shift & 255]) is list:
                node, shift = below, shift - 8
            if below is None:
                below = node[path >> shift & 255] = {}
            if phrase in below:
                below[phrase] += n << 32
            else:
                below[phrase] = (n << 32) + path
                self.size += 1
                if len(below) > BURST and shift:
                    node[path >> shift & 255] = self._burst(below, shift - 8)

    @staticmethod
    def _burst(table: dict[bytes, int], shift: int) -> list:
        node: list = [None] * 256
        for phrase, value in table.items():
            digit = value >> shift & 255
            if node[digit] is None:
                node[digit] = {}
            node[digit][phrase] = value
        return node

    def spill(self, most: int = 0) -> Iterator[pa.RecordBatch]:
        """Take out the largest subtrees, each as one sorted run, until ``most`` phrases or fewer are left."""
        subtrees = [(sum(map(len, _tables(below))), lang, digit) for lang, root in self._roots.items() for digit, below in enumerate(root) if below]
        for size, lang, digit in sorted(subtrees, reverse=True):
            if self.size <= most:
                break
            run: dict[bytes, int] = {}
            for table in _tables(self._roots[lang][digit]):
                run.update(table)
            self._roots[lang][digit] = None
            self.size -= size
            phrases = sorted(run)
            values = np.fromiter(map(run.__getitem__, phrases), np.int64, size)
            yield _run(lang, values & 0xFFFFFFFF, phrases, values >> 32)


def _tables(below: list | dict | None) -> Iterator[dict[bytes, int]]:
    if isinstance(below, list):
        for x in below:
            yield from _tables(x)
    elif below:
        yield below


def _run(lang: str, path: np.ndarray, phrases: list[bytes | None], n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(n)), pa.array(path), pa.array(phrases, pa.string()), pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "path", "phrase", "n"])


def _keys(found: Words, at: np.ndarray, size: int, lang: np.ndarray) -> np.ndarray:
    """A 64-bit key of the phrases of ``size`` words that start at ``at``; ``lang`` has a hash for each text."""
    return mix(run_hashes(found.hash, at, at + size) + lang[found.row[at]])


def _lang_hashes(column: pa.Array) -> np.ndarray:
    data, offsets = utf8(column)
    return span_hashes(data, offsets[:-1], offsets[1:])


def _count(docs: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases of ``size`` words; single words have a row for their total too, without a phrase.

    ``frequent`` is the bit table of phrases that are one word shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, totals = PhraseTrie(), {}
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                data = _FOLD[data]
                found, langs = words(data, offsets, WORD_ENDS), _lang_hashes(part.column("lang"))
                piece = np.cumsum(BREAKS[data])[found.start] if len(found.start) else found.start
                at = np.arange(max(0, len(piece) - size + 1))
                last = at + size - 1
                at = at[(piece[at] == piece[last]) & (found.row[at] == found.row[last])]
                if frequent is not None:
                    for inner in (0, 1):
                        at = at[_contains(frequent, _keys(found, at + inner, size - 1, langs))]
                _, first, n = np.unique(_keys(found, at, size, langs), return_index=True, return_counts=True)
                at = at[first]
                last = at + size - 1
                low = found.hash[last] >> np.uint64(32 if size == 1 else 48)
                path = (found.hash[at] >> np.uint64(48) << np.uint64(16)) | (low & np.uint64(0xFFFF))
                start, end, text = found.start[at], found.end[last], data.tobytes()
                letters = sum((found.end[at + i] - found.start[at + i] for i in range(size)), np.zeros(len(at), np.int64))
                phrases = [text[a:b] for a, b in zip(start.tolist(), end.tolist())]
                for i in np.flatnonzero(end - start != letters + size - 1).tolist():  # more than one space between words
                    phrases[i] = b" ".join(phrases[i].split())
                row, names = found.row[at], np.array(part.column("lang").to_pylist(), object)
                for lang in dict.fromkeys(names):
                    own = np.flatnonzero(names[row] == lang)
                    trie.add(lang, zip(path[own].tolist(), [phrases[i] for i in own.tolist()], n[own].tolist()))
                    totals[lang] = totals.get(lang, 0) + int(np.diff(found.first)[names == lang].sum())
                if trie.size > MOST_PHRASES:
                    yield from trie.spill(MOST_PHRASES // 2)
        yield from trie.spill()
        if size == 1:
            yield from (_run(lang, np.array([0]), [None], np.array([n])) for lang, n in totals.items())

    runs = docs.mapInArrow(run, "lang string, path long, phrase string, n long")
    return runs.repartition("path").groupBy("path", "lang", "phrase").agg(F.sum("n").alias("n")).drop("path")


def _contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % np.uint64(FILTER_BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _bit_table(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for the key of every phrase. The table has ``FILTER_BITS`` bits, however many phrases there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("phrase"))
            found = words(data, offsets)
            place = _keys(found, found.first[:-1], size, _lang_hashes(batch.column("lang"))) % np.uint64(FILTER_BITS)
            bit = np.uint64(1) << (place & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["slot", "bits"])

    slots = phrases.select("lang", "phrase").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy().view(np.uint64)
    return table


def association(both: str, left: str, right: str) -> Column:
    """``1000000 * both * both / (left * right)``, rounded down; the products may pass 64 bits."""
    return F.expr(f"cast(1000000 as decimal(7, 0)) * {both} * {both} div (cast({left} as decimal(19, 0)) * {right})")


def _part(phrase: Column | str, first: int, size: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def _with_count(rows: DataFrame, level: DataFrame, name: str, part: Column) -> DataFrame:
    """Add the count of a part of each phrase, which is at least as frequent as the phrase."""
    counts = level.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
    return rows.withColumn("part", part).join(counts, ["lang", "part"]).drop("part")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, within_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words for each language.

    ``docs`` has ``text`` and ``lang``; texts without a language count as ``und``. ASCII
    letters are lower-cased. A phrase that occurs ``a`` times, at least ``least``, and whose two
    parts occur ``l`` and ``r`` times scores ``1000000 * a * a / (l * r)``, rounded down, at the
    cut where that is lowest (then the first). It is left out if a longer phrase around it
    has at least ``within_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``,
    ranked by score, ``a`` and phrase. Null and empty texts have no words; repeated rows all count.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    levels, frequent = {}, None
    for size in range(1, longest + 1):
        _count(texts, size, frequent).where((F.col("n") >= least) | F.col("phrase").isNull()).write.parquet(f"{folder}/{size}")
        counts = spark.read.parquet(f"{folder}/{size}")
        levels[size] = counts.where("phrase is not null")
        frequent = _bit_table(levels[size], size) if size < longest else None
    totals = spark.read.parquet(f"{folder}/1").where("phrase is null").select("lang", F.col("n").alias("words"))

    scored = []
    for size in range(2, longest + 1):
        rows, cuts = levels[size], []
        for k in range(1, size):
            rows = _with_count(rows, levels[k], f"l{k}", _part("phrase", 1, k))
            rows = _with_count(rows, levels[size - k], f"r{k}", _part("phrase", k + 1, size - k))
            cuts.append(F.struct(association("n", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        rows = rows.select("lang", "phrase", F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("cut"))
        for longer in range(size + 1, longest + 1):
            inner = F.explode(F.array(*[_part("phrase", i + 1, size) for i in range(longer - size + 1)]))
            around = levels[longer].select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
            rows = rows.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {int(within_percent)} * a").drop("around")
        scored.append(rows.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    phrases = scored[0]
    for rows in scored[1:]:
        phrases = phrases.union(rows)

    order = [F.desc("score"), F.desc("a"), "phrase"]
    near = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    phrases = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).withColumn("rank", near).where(F.col("rank") <= top)
    ranked = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
