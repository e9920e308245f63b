from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sieveline.llm import repetition
from sieveline.llm.repetition import longest_repeats, measure


def brute_measures(text: str) -> dict[str, int]:
    words = text.encode().split()
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {
        "n_words": len(words),
        "word_chars": sum(len(w.decode()) for w in words),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


TEXTS = [
    "", " \n\t ", "a", "a b c a b c", "x y z\nx y z\n\n", "the the the the", "é# <b>| \x0b q\r\nq\nq\r\n",
    "one two three four\nfive one two three four", " ".join("ab"[i * i % 7 % 2] for i in range(300)), "b\n\nb\n b\nb",
]


def test_measures_match_brute_force_and_do_not_cross_texts():
    out = measure(pa.array(TEXTS * 2))
    for i, text in enumerate(TEXTS * 2):
        assert {k: int(out[k][i]) for k in brute_measures(text)} == brute_measures(text), repr(text)


@pytest.mark.parametrize("seed", range(5))
def test_longest_repeats_match_brute_force(seed):
    letters = np.random.default_rng(seed).integers(0, 3, 60).astype(np.uint64)

    def common(i: int, j: int) -> int:
        n = 0
        while max(i, j) + n < len(letters) and letters[i + n] == letters[j + n]:
            n += 1
        return n

    expected = [max(common(i, j) for j in range(60) if j != i) for i in range(60)]
    assert longest_repeats(letters).tolist() == expected


def test_verdict(spark):
    fresh = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"again{i}" for i in range(80))
    rows = [(1, fresh), (2, f"{fresh} {passage} {passage}"), (3, "too short"), (4, None), (5, "la " * 500), (1, fresh)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' as kept")
    kept = {(r["doc_id"], r["kept"]) for r in repetition.score_texts(docs).collect()}
    assert kept == {(1, True), (2, False), (3, False), (4, False), (5, False)}
    good = repetition.keep_good(docs)
    assert good.columns == ["doc_id", "text", "kept"]
    assert [tuple(r) for r in good.collect()] == [(1, fresh, "mine")] * 2
