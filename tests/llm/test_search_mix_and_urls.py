from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from sieveline.llm import mixing, nearest
from sieveline.llm.url_history import filter_captures


def test_nearest_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (120, 8)).astype(np.float32)]
    vectors[40:70] = [vectors[3]] * 30  # more equal vectors than results
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 8), (503, [float("inf")] * 8)]
    rows = [*enumerate(vectors), *odd]
    table = nearest.scale_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as v"))
    found = nearest.nearest(table, table.where("id % 5 = 0"), 6)
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    expected = set()
    for q in range(0, 120, 5):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:6]
        expected |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    few = table.where("id < 3")
    assert nearest.nearest(few, few, 6).count() == 6


def test_mix_reaches_capped_targets_and_reruns_agree(spark):
    rng = np.random.default_rng(1)
    sources = [None, "a", "b", "c", "d"]
    rows = [(i, sources[i * i % 5 if i % 3 else 1], "w " * int(rng.integers(0, 60))) for i in range(3000)] + [(9000, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "5 as mix")
    first = mixing.mix_sources(docs).select("doc_id", "source", "mix_.*").toPandas()
    totals = {s: sum(len(t.split()) for _, x, t in rows[:-1] if x == s) for s in sources} | {"z": 0}
    order = ["a", "b", "c", "d", "z", None]
    order = [s for s in order if any(r[1] == s for r in rows)]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, budget = set(), 1.5 * sum(totals.values())
    while True:  # clamp and share again until none is above its cap
        left = budget - sum(2 * totals[s] for s in full)
        share = {s: 2 * totals[s] if s in full else left * weights[s] / sum(w for x, w in weights.items() if x not in full) for s in order}
        above = {s for s in order if s not in full and share[s] > 2 * totals[s]}
        if not above:
            break
        full |= above
    for source, mine in first.groupby(first["source"].fillna("-")):
        source = None if source == "-" else source
        assert mine["target"].iloc[0] == pytest.approx(share[source])
        assert (mine["size"] * mine["repeats"]).sum() == pytest.approx(share[source], abs=60)
    assert first["repeats"].max() <= 2
    again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "mix_.repeats").toPandas()
    assert dict(zip(again.doc_id, again.repeats)) == dict(zip(first.doc_id, first.repeats))
    copies = mixing.repeat_documents(docs)
    assert copies.columns == docs.columns and copies.count() == first["repeats"].sum()


def test_captures_follow_the_list_as_of_their_fetch(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, n)

    entries = [
        ("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False),
        ("www.bad.example", "ads", day(7), True), (None, "spam", day(1), True), ("ample", "spam", day(1), True), ("late.example", "spam", day(3), False),
    ]
    captures = [
        (1, "http://www.bad.example/x", day(4)), (2, "http://www.bad.example/x", day(5)), (3, "https://u@WWW.Bad.Example:80", day(8)),
        (4, "http://bad.example/", day(10)), (5, "http://notbad.example", day(6)), (6, None, day(6)), (7, "mailto:x", day(6)), (8, "http://bad.example", None),
        (9, "http://late.example", day(9)),
    ]
    found = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").selectExpr("*", "true as allowed"),
        spark.createDataFrame(entries, "host string, list_name string, changed_at timestamp, listed boolean"),
    )
    assert {r["page_id"]: r["list_name"] for r in found.collect()} == {1: None, 2: "spam", 3: "ads", 4: None, 5: None, 6: None, 7: None, 8: None, 9: None}
    assert {r["page_id"] for r in found.where("not allowed").collect()} == {2, 3}
