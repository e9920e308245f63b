from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sieveline.llm import packing, token_files, tokens
from sieveline.llm.tokens import TextEncoder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = [
    "", " ", "a  b", "a   b c", "a\n\n b", "a \n b\n  c", " x ", "\t\n  q ", "it's 's a’s  1 234 !!　x", "é é ́ x",
    "a\x1c b \x1cc", "wow!! 5%%% b's, c'; d?'s %% e*** #f f# g%\n%h é$ x&.;:", "tail\n", "x\n" * 3000 + "\n\ny", "one\n two\nthree,\nfour", "z,\n" * 2000 + "z", "The quick brown fox, the QUICK brown fox. " * 40,
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(name):
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path(name)).encode_batch(TEXTS, add_special_tokens=False)]
    encoder = TextEncoder(path(name))
    assert encoder.encode(TEXTS) == expected
    assert encoder.encode(TEXTS[::-1]) == expected[::-1]


def test_pieces_outlive_a_full_memory_while_they_are_used(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 40)
    encoder, made = TextEncoder(path(FILES[0])), []
    monkeypatch.setattr(encoder._pieces, "_make", lambda piece: made.append(piece) or b"0000")
    for i in range(30):
        encoder.encode([f"a often word{i} other{i}"])
        assert len(encoder._pieces) <= 25
    assert made.count("often") == 1 and len(made) == 61


def docs(spark):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(3, None), (3, None), (7, "word " * 5000)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as part", "'x' as start").repartition(4), rows


def test_token_files_round_trip(spark, tmp_path):
    frame, rows = docs(spark)
    token_files.write_token_files(frame, str(tmp_path / "ids"), path(FILES[1]), 2)
    tokenizer, start, expected = Tokenizer.from_file(path(FILES[1])), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_files.read_digests(spark, str(tmp_path / "ids"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sorted(map(tuple, token_files.document_starts(spark, str(tmp_path / "ids")).collect())) == sorted(e[:3] for e in expected)
    parts = sorted((tmp_path / "ids").glob("*.parquet"))
    column = pq.ParquetFile(parts[0]).metadata.row_group(0).column(4)
    assert "DELTA_BINARY_PACKED" in column.encodings and column.has_offset_index


def test_documents_are_packed_whole_and_without_gaps(spark):
    frame, rows = docs(spark)
    pieces = packing.pack_documents(frame, path(FILES[0]), 64, 0).toPandas()
    tokenizer = Tokenizer.from_file(path(FILES[0]))
    lengths = {d: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for d, t in rows}
    assert pieces[pieces.doc_id != 3].groupby("doc_id")["length"].sum().to_dict() == {d: n for d, n in lengths.items() if d != 3}
    assert pieces[pieces.doc_id == 3]["length"].tolist() == [1, 1]
    assert (pieces[pieces.piece > 0]["length"] == 64).all()
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]] and window["length"].sum() <= 64


def test_plan_is_near_the_lower_bound_and_places_every_piece_once():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6, 1, 20000).astype(int) + 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing.plan_windows(histogram, 2048)
    assert plan.windows <= 1.002 * lengths.sum() / 2048 + 2
    number = np.concatenate([np.arange(n) for n in histogram])
    length = np.repeat(np.arange(2049), histogram)
    sequence, offset = plan.place(length, number)
    tokens = np.concatenate([s * 2048 + o + np.arange(n) for s, o, n in zip(sequence, offset, length)])
    assert len(np.unique(tokens)) == len(tokens) and (offset + length).max() <= 2048


def test_empty_histogram():
    assert packing.plan_windows(np.zeros(65, np.int64), 64).windows == 0
