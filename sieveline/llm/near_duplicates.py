"""Near-duplicate groups by b-bit MinHash, with every link confirmed on full shingle sets.

1. Each text becomes a set of hashed word shingles and a MinHash signature, whose
   low bits are packed into a few machine words. Texts with equal sets form one
   class, and only its smallest id goes on.
2. Bands of minima propose candidates: two texts are compared only if they share a band.
3. Every text is first compared with the smallest id of each of its bands. That is
   linear work, and it connects most groups of near copies.
4. What is left are bands whose texts are not all connected. There, equal entries of
   the packed signatures, corrected for chance agreement, estimate the similarity of
   texts from different groups. Only texts with a likely partner are read again and
   confirmed on their full sets, best pairs first, while the two are not connected yet.
5. Large bands are dealt into tiles, and each pair of tiles is a task of its
   own. A task returns one link per text at most, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveline.llm.common import cut_lineage, slices, with_small_side
from sieveline.llm.components import connected_components
from sieveline.llm.words import LOWER, mix, per_row, utf8, words

HASHES = 128  # minima in a signature
MOST_ROWS = 5  # minima in a band; fewer where the threshold is below 0.8
MISSED = 1 / 20_000  # chance that a pair right at the threshold shares no band, at most
KEPT_BITS = 4
# Standard errors that an estimate may lie below the threshold.
SLACK = 5
TILE = 1000  # texts in a tile
SIGNATURE_TILE = 8000  # packed signatures in a tile

_ODD = np.random.default_rng(125).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def band_rows(percent: int) -> int:
    """The most minima per band with which pairs of ``percent`` similarity are missed no more often than ``MISSED``."""
    for rows in range(MOST_ROWS, 0, -1):
        if (1 - (percent / 100) ** rows) ** (HASHES // rows) <= MISSED:
            return rows
    raise ValueError(f"{HASHES} minima cannot find pairs of {percent}% similarity reliably; use 8 or more")


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of ``width`` words in text order, and the row boundaries among them.

    ASCII letters count as lower case. A text with fewer words is one shingle.
    """
    data, offsets = utf8(column)
    found = words(LOWER[data], offsets)
    counts = np.diff(found.first)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(per_text)]
    at = np.arange(bounds[-1]) + np.repeat(found.first[:-1] - bounds[:-1], per_text)
    last = np.repeat(found.first[1:], per_text)
    out = found.hash[at]
    for k in range(1, width):
        inside = at + k < last
        out[inside] = mix(out[inside] * _STEP + found.hash[at[inside] + k])
    return out, bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of each row's distinct hashes, in order of row and hash, and their row boundaries."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    order = order[new]
    return order, np.searchsorted(row[order], np.arange(len(bounds)))


def minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash signature of every row that has shingles, one column per hash function."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), HASHES), np.uint32)
    if len(starts):
        for k in range(HASHES):
            out[:, k] = np.minimum.reduceat((hashes * _ODD[k]) >> np.uint64(32), starts)
    return out


def pack_low_bits(signature: np.ndarray) -> np.ndarray:
    """Keep the low bits of each minimum, sixteen minima to a 64-bit word."""
    low = (signature & np.uint32((1 << KEPT_BITS) - 1)).astype(np.uint8)
    return np.ascontiguousarray(low[:, 0::2] | (low[:, 1::2] << KEPT_BITS)).view(np.uint64)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for minima that agree by chance."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1) / HASHES
    chance = 1 / (1 << KEPT_BITS)
    return (equal - chance) / (1 - chance)


def similar_to(hashes: np.ndarray, bounds: np.ndarray, hub: int, percent: int) -> np.ndarray:
    """Which rows' sets of hashes are at least ``percent`` similar to that of row ``hub``."""
    order, starts = distinct(hashes, bounds)
    values, sizes = hashes[order], np.diff(starts)
    common = per_row(np.isin(values, values[starts[hub] : starts[hub + 1]]), starts)
    return 100 * common >= percent * (sizes + sizes[hub] - common)


def least_estimate(percent: int) -> float:
    """An estimate below this is no pair of ``percent`` similarity."""
    target = percent / 100
    return target - SLACK * np.sqrt(max(target * (1 - target), 0.01) / HASHES)


def likely_pairs(packed: np.ndarray, group: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row, the later rows of other groups that may be similar, and their estimates. Rows are in order of group."""
    ends, least = np.searchsorted(group, group, "right"), least_estimate(percent)
    for i in range(np.searchsorted(group, group[-1]) if len(group) else 0):
        found = estimate(packed[i], packed[ends[i] :])
        j = np.flatnonzero(found >= least)
        if len(j):
            yield i, j + ends[i], found[j]


def link_texts(column: pa.Array, known: np.ndarray, width: int, percent: int) -> np.ndarray:
    """For each text, the first text that it is connected to by pairs of at least ``percent`` similarity.

    Texts of one ``known`` group are connected already; texts are in order of group.
    """
    hashes, bounds = shingles(column, width)
    packed = pack_low_bits(minima(hashes, bounds))
    order, starts = distinct(hashes, bounds)
    sets = np.split(hashes[order], starts[1:-1])
    pairs = [np.c_[np.full(len(j), i), j, -found * 1e6].astype(np.int32) for i, j, found in likely_pairs(packed, known, percent)]
    pairs = np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int32)
    pairs = pairs[np.argsort(pairs[:, 2], kind="stable")]
    group = np.searchsorted(known, known)
    some = 2 * len(sets)
    while len(pairs):
        # Twice as many pairs as texts at a time; what got connected meanwhile needs no check.
        for i, j, _ in pairs[:some].tolist():
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    a, b = sorted((group[i], group[j]))
                    group[group == b] = a
        pairs = pairs[some:]
        pairs = pairs[group[pairs[:, 0]] != group[pairs[:, 1]]]
    return group


def signatures(docs: DataFrame, width: int, in_band: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit key of the shingle set (``set_a``, ``set_b``), the packed signature and the keys of bands of ``in_band`` minima."""
    n_bands = HASHES // in_band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = shingles(part.column("text"), width)
                first, starts = distinct(hashes, bounds)
                sums = []
                for salt in (np.uint64(1), np.uint64(2)):
                    total = np.zeros(len(first) + 1, np.uint64)
                    np.cumsum(mix(hashes[first] + salt), out=total[1:])
                    sums.append(pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64)))
                signature = minima(hashes, bounds)
                spoken = np.r_[0, np.cumsum(np.diff(bounds) > 0)]
                low = pack_low_bits(signature)
                at = pa.py_buffer((spoken * (HASHES * KEPT_BITS // 8)).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, at, pa.py_buffer(low)])
                signature = signature.astype(np.uint64)
                keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signature), 1))
                for r in range(in_band):
                    keys = mix(keys * _STEP + signature[:, r : n_bands * in_band : in_band])
                bands = pa.ListArray.from_arrays(pa.array(spoken * n_bands, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(starts)), *sums, packed, bands], ["doc_id", "n_shingles", "set_a", "set_b", "packed", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, packed binary, bands array<long>")


def band_members(classes: DataFrame) -> DataFrame:
    """``doc_id``, ``band`` and the band's smallest ``doc_id`` (``hub``) for every band that several texts share."""
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = cut_lineage(banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub != other").drop("other"))
    return cut_lineage(with_small_side(banded, shared, ["band"], "inner"))


def link_to_hubs(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between texts and the hubs of their bands; a hub's many texts are dealt over tasks."""
    pairs = cut_lineage(members.where("doc_id != hub").select("hub", "doc_id").distinct())
    parts = cut_lineage(pairs.groupBy("hub").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")))
    dealt = with_small_side(pairs, parts, ["hub"], "inner").select("hub", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    hubs = parts.select("hub", F.col("hub").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = cut_lineage(dealt.union(hubs))

    def compare(table: pa.Table) -> pa.Table:
        ids, hub = table.column("doc_id").to_numpy(), table.column("hub")[0].as_py()
        hashes, bounds = shingles(table.column("text").combine_chunks(), width)
        linked = np.zeros(len(ids), bool)
        for row in np.flatnonzero(ids == hub):
            linked |= similar_to(hashes, bounds, row, percent)
        return pa.table({"a": ids[linked], "b": np.full(linked.sum(), hub)})

    return with_small_side(texts, dealt, ["doc_id"], "inner").groupBy("hub", "part").applyInArrow(compare, "a long, b long")


def _in_tiles(rows: DataFrame) -> DataFrame:
    """Deal each band's rows into ``tiles`` and copy them to every pair of tiles (``first``, ``second``) they belong to."""
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("tile")) | (F.col("tiles") == 1))
    rows = rows.withColumn("other", F.explode(others))
    return rows.withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")}).drop("tile", "other", "tiles")


def unsettled(members: DataFrame, classes: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """``band``, ``doc_id`` and ``known`` group of texts that may be similar to a text of another group in the same band."""
    groups = known.select(F.col("node").alias("doc_id"), F.col("component").alias("known"))
    labelled = with_small_side(members.drop("hub"), groups, ["doc_id"], "left").withColumn("known", F.coalesce("known", "doc_id"))
    same = [F.bit_xor(F.xxhash64("doc_id", F.lit(salt))).alias(f"same_{salt}") for salt in (1, 2)]
    bands = labelled.groupBy("band").agg(F.min("known").alias("low"), F.max("known").alias("high"), F.count("*").alias("n"), *same)
    # Bands of the very same texts need one comparison.
    bands = bands.where("low != high").groupBy("low", "high", "n", "same_1", "same_2").agg(F.min("band").alias("band"))
    bands = cut_lineage(bands.select("band", F.ceil(F.col("n") / SIGNATURE_TILE).cast("int").alias("tiles")))
    rows = cut_lineage(with_small_side(labelled, bands, ["band"], "inner")).join(classes.select("doc_id", "packed"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.select(["band", "doc_id", "known", "packed"]).sort_by("known")
        packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(len(table), -1)
        likely = np.zeros(len(table), bool)
        for i, j, _ in likely_pairs(packed, table.column("known").to_numpy(), percent):
            likely[i] = likely[j] = True
        return table.drop_columns("packed").filter(pa.array(likely))

    found = _in_tiles(rows).groupBy("band", "first", "second").applyInArrow(compare, "band long, doc_id long, known long")
    return cut_lineage(found.distinct())


def link_rest(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``unsettled`` texts of each band, confirmed on their full sets."""
    tiles = cut_lineage(rows.groupBy("band").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    dealt = cut_lineage(_in_tiles(with_small_side(rows, tiles, ["band"], "inner")))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("known", "ascending"), ("doc_id", "ascending")])
        ids = table.column("doc_id").to_numpy()
        group = link_texts(table.column("text").combine_chunks(), table.column("known").to_numpy(), width, percent)
        moved = group != np.arange(len(group))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    return with_small_side(texts, dealt, ["doc_id"], "inner").groupBy("band", "first", "second").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` similar, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group. A null text or one without words has no shingles and
    is a group of its own, as is a row without a ``doc_id``. Other columns are ignored.
    ``percent`` is 8 or more; a lower one compares more candidates.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut_lineage(signatures(texts, width, band_rows(percent)))
    spoken = signed.where("n_shingles > 0 and doc_id is not null")
    one = [F.first(c).alias(c) for c in ("packed", "bands")]
    classes = cut_lineage(spoken.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("members"), *one))
    members = band_members(classes)
    known = cut_lineage(connected_components(link_to_hubs(members, texts, width, percent)))
    rest = link_rest(unsettled(members, classes, known, percent), texts, width, percent)
    merged = connected_components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))
    grouped = classes.join(merged, classes["doc_id"] == merged["node"], "left").where("members > 1 or component is not null")
    grouped = cut_lineage(grouped.select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id")))
    rows = with_small_side(signed.drop("packed", "bands"), grouped, ["set_a", "set_b"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of every group, with all its columns."""
    extra = near_duplicates(docs, width, percent).where("doc_id != component_id").select("doc_id").distinct()
    return with_small_side(docs, cut_lineage(extra), ["doc_id"], "left_anti")
