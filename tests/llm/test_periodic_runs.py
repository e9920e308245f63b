from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sieveline.llm.periodic_runs import periodic_runs, run_digests


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period, kept for its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(4)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 5, "a " * 6, "a\x0bb\n" * 4, "la " * 30000, "é ü " * 9 + "x"]
    for n in range(150):
        words = rng.choice(list("abc"), rng.integers(1, 90)).tolist()
        loop = rng.choice(list("abcd"), rng.integers(1, 14)).tolist()
        at = int(rng.integers(0, len(words)))
        texts.append("  ".join(words[:at] + loop * int(rng.integers(2, 9)) + loop[: n % len(loop)] + words[at:]))
    return texts


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, "a " * 6)], "doc_id long, text string").selectExpr("*", "1 as runs", "'x' as collapsed")
    found = periodic_runs(docs.repartition(3)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = (texts[row["doc_id"]] or "").split()
        expected = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row["runs"]] == expected, texts[row["doc_id"]]
        assert row["collapsed"] == collapse(words, expected)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "z " + "c " * 10), (2, None)], "doc_id long, text string")
    one, none = sorted(run_digests(periodic_runs(docs)).collect())
    assert one[1:6] == (2, 1, 10, 2, 5000)
    assert one["runs_sha256"] == hashlib.sha256(b"1,10,2\n12,10,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"x a b z c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


def test_empty_table_and_limits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(periodic_runs(docs)).count() == 0
    with pytest.raises(ValueError):
        from sieveline.llm.periodic_runs import find_runs

        find_runs(np.zeros(3, np.uint64), np.zeros(3, np.int64), np.array([0, 3]), min_periods=2)
