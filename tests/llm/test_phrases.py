from __future__ import annotations

import re
from collections import Counter

import numpy as np

from sieveline.llm import phrases
from sieveline.llm.phrases import PhraseTrie, association, collocations


def brute(rows: list[tuple], longest: int, least: int, within: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        wide = [p for p, n in f.items() if len(p) > 1 and n >= least]
        for p in wide:
            a = f[p]
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            around = [f[q] for q in wide if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * x >= within * a for x in around):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(n for p, n in f.items() if len(p) == 1)
        out |= {(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(9)
    vocabulary = ["The", "the", "of", "Éa", "éa", "new", "york", "b-c", "x\x1cy", "日本"]
    rows: list[tuple] = [(None, None), ("en", ""), ("und", "new york " * 30), (None, "new \t york;new york")]
    for i in range(120):
        words = rng.choice(vocabulary, rng.integers(1, 60), p=np.array([5, 5, 4, 3, 3, 2, 2, 2, 1, 1]) / 28)
        gaps = rng.choice([" ", "  ", "\t", ", ", ".\n", " \r"], len(words), p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])
        rows.append((["en", "de", None][i % 3], "".join(w + g for w, g in zip(words, gaps))))
    return rows + rows[-5:]


def test_collocations_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase", "2 as path").repartition(3)
    for longest, top in ((3, 2000), (4, 7)):
        found = {tuple(r) for r in collocations(docs, longest, 5, 50, top).collect()}
        assert found == brute(rows, longest, 5, 50, top) and found


def test_scores_of_large_counts_are_exact(spark):
    # Made-up counts whose products need more than 64 bits.
    a, l, r = 3_000_000_019, 4_000_000_007, 5_000_000_029
    rows = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert rows.select(association("a", "l", "r")).first()[0] == 1000000 * a * a // (l * r)


def test_trie_bursts_spills_sorted_runs_and_loses_nothing(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 8)
    rng, trie, expected, runs = np.random.default_rng(2), PhraseTrie(), Counter(), []
    for _ in range(30):
        for lang in ("en", "de"):
            # Half of all phrases begin with the same word.
            entries = [(int(w) << 16 | int(v), f"{w} {v}".encode(), 2) for w, v in zip(rng.integers(0, 2, 50) * rng.integers(0, 65536, 50), rng.integers(0, 99, 50))]
            trie.add(lang, iter(entries))
            expected.update({(lang, p.decode()): 0 for _, p, _ in entries})
            for _, p, n in entries:
                expected[lang, p.decode()] += n
        if trie.size > 200:
            runs += trie.spill(100)
            assert trie.size <= 100
    runs += trie.spill()
    assert trie.size == 0
    found = Counter()
    for run in runs:
        order = run.column("phrase").to_pylist()
        assert order == sorted(order) and len({path >> 24 for path in run.column("path").to_pylist()}) == 1
        for row in run.to_pylist():
            found[row["lang"], row["phrase"]] += row["n"]
    assert found == expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
