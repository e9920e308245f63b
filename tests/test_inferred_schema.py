from __future__ import annotations

import json

from sieveline.streaming.inferred import ingest_inferred


def test_a_feed_that_changes_loses_nothing(spark, tmp_path):
    """Made-up records whose fields change from file to file."""
    source, folder = tmp_path / "landing", str(tmp_path / "feed")
    source.mkdir()

    def land(name: str, *records: dict | str) -> list[dict]:
        (source / name).write_text("\n".join(r if isinstance(r, str) else json.dumps(r) for r in records))
        return [r.asDict() for r in ingest_inferred(spark, str(source), folder).collect()]

    rows = land("a.json", {"id": "u1", "n": 1, "at": "2024-01-01"}, {"id": "u2", "n": None}, {"id": "u2"})
    assert sorted(map(str, rows)) == sorted(
        str({"at": at, "id": i, "n": n, "rescued": None}) for i, n, at in [("u1", 1, "2024-01-01"), ("u2", None, None), ("u2", None, None)]
    )
    # A text in a number column, a number in a text column, a new field, a later type for it, and a broken line.
    rows = land("b.json", {"id": 7, "n": "c1", "x": 1.5}, {"id": "u4", "n": "007", "x": 2}, '{"id": "cut of')
    assert len(rows) == 6
    new = {r["id"]: r for r in rows if r["x"] is not None or r["id"] is None}
    assert new["7"] == {"at": None, "id": "7", "n": None, "x": 1.5, "rescued": "n=c1"}
    assert new["u4"] == {"at": None, "id": "u4", "n": None, "x": 2.0, "rescued": "n=007"}
    assert new[None]["rescued"] == '{"id": "cut of'
    rows = land("c.json", {"id": "u5", "n": 5, "x": "wide", "only null": None, "ID": 9, "rescued": True})
    assert len(rows) == 7 and "only null" not in rows[0]
    assert [r for r in rows if r["id"] == "u5"] == [{"at": None, "id": "u5", "n": 5, "x": None, "rescued": "x=wide,ID=9,rescued=true"}]
    assert len(ingest_inferred(spark, str(source), folder).collect()) == 7
