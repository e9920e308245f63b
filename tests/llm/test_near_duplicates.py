from __future__ import annotations

import random

import pytest

from sieveline.llm.components import connected_components
from sieveline.llm import near_duplicates as nd


def brute_groups(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts: chains of edited copies, exact copies, short and empty texts."""
    rng, rows = random.Random(4), []
    for family in range(12):
        text = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(15):
            rows.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                text[rng.randrange(len(text))] = f"edit{rng.randrange(10**6)}"
    rows += ["a b", "A  B", "a", "b a", "", None, None, " \n", "A b\tC", "a b c"]
    return list(enumerate(rows))


def test_groups_match_brute_force_in_tiles_too(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as component", "0 as tiles").repartition(3)
    for width, percent, tile in ((3, 85, 1000), (3, 85, 5), (5, 80, 1000)):
        monkeypatch.setattr(nd, "TILE", tile)
        monkeypatch.setattr(nd, "SIGNATURE_TILE", 2 * tile)
        found = {r["doc_id"]: r["component_id"] for r in nd.near_duplicates(docs, width, percent).collect()}
        assert found == brute_groups(rows, width, percent)
    kept = nd.drop_near_duplicates(docs, 5, 80)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(found.values())


def test_pairs_at_a_low_threshold_are_found(spark):
    rows = []
    for pair in range(60):
        for side in "ab":
            rows.append((len(rows), " ".join([f"p{pair}w{i}" for i in range(20)] + [f"p{pair}{side}{i}" for i in range(10)])))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(120)}


def test_texts_of_one_template_are_not_all_compared(spark):
    """Made-up pages that share three fifths of their words: bands chain them together, but none is a near copy."""
    rng = random.Random(9)
    template = [f"t{i}" for i in range(90)]
    rows = [(i, " ".join(template + [f"w{rng.randrange(10**6)}" for _ in range(60)])) for i in range(600)]
    rows += [(600 + i, rows[i][1] + " more") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = nd.signatures(docs, 3, 5).select("doc_id", "packed", "bands")
    members = nd.band_members(classes)
    assert members.select("doc_id").distinct().count() > 300
    known = connected_components(nd.link_to_hubs(members, docs, 3, 85))
    assert nd.unsettled(members, classes, known, 85).select("doc_id").distinct().count() < 100
    groups = {r["doc_id"]: r["component_id"] for r in nd.near_duplicates(docs, 3, 85).collect()}
    assert groups == {i: i % 600 for i in range(603)}


def test_links_that_no_hub_has_are_found(spark):
    """Made-up texts: 0 is similar to neither 1 nor 2, which are near copies of each other and share bands with it."""
    base = [f"w{i}" for i in range(200)]
    rows = []
    for family in range(30):
        own = [f"f{family}{w}" for w in base]
        left, right = own[:160] + [f"f{family}x{i}" for i in range(40)], own
        rows += [(3 * family, " ".join(left)), (3 * family + 1, " ".join(right)), (3 * family + 2, " ".join(right[:-4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in nd.near_duplicates(docs, 3, 85).collect()}
    assert found == brute_groups(rows, 3, 85)


def test_bands_fit_the_threshold():
    assert [nd.band_rows(p) for p in (100, 85, 80, 70, 60, 50, 8)] == [5, 5, 5, 3, 3, 2, 1]
    with pytest.raises(ValueError):
        nd.band_rows(7)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}
