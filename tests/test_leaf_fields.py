"""Leaf fields of App Store payloads; the bodies are made up for the test."""

from __future__ import annotations

import pytest

from growthlens.operators import leaf_fields as leaf

BODIES = {
    1: r'{"a": {"b": {"c": 1.50, "d": [1, "2", null, true, {"x": [ 1.0 , "s\"q"], "y": {}}]}}, "e": false, "f": "", "g": "5", "j": {}, "k": []}',
    2: '[{"n": "n1", "big": 12345678901234567890.10}, 3, {"s": "\\\\"}, [{"t": 1}], "{}", {}]',
    3: '{"a": {"b": 1}, "a": 7, "q": 1, "q": {"r": "é\\n"}}',
    4: '{"cut": "of',
    5: '{"p.q": 1, "p": {"q": 1}, "z": null}',
}
LEAVES = {
    (1, 0, "a.b.c", "number", "1.50", None),
    (1, 0, "a.b.d", "list", None, ("1", "2", None, "true", r'{"x":[1.0,"s\"q"],"y":{}}')),
    (1, 0, "e", "boolean", "false", None),
    (1, 0, "f", "text", "", None),
    (1, 0, "g", "text", "5", None),
    (1, 0, "k", "list", None, ()),
    (2, 0, "n", "text", "n1", None),
    (2, 0, "big", "number", "12345678901234567890.10", None),
    (2, 2, "s", "text", "\\", None),
    (3, 0, "a", "number", "7", None),
    (3, 0, "q.r", "text", "é\n", None),
    (5, 0, "p.q", "number", "1", None),
    (5, 0, "z", "null", None, None),
}


@pytest.fixture(scope="module")
def fetches(spark):
    rows = [(i, 200, body) for i, body in BODIES.items()] + [(1, 200, BODIES[1]), (9, 404, '{"no": 1}'), (10, 200, None)]
    return spark.createDataFrame(rows, "fetch_id long, status int, body string").repartition(4)


def test_every_field_at_any_depth(fetches):
    rows = leaf.leaf_fields(fetches).collect()
    assert len(rows) == len(LEAVES)
    assert {(*r[:5], None if r[5] is None else tuple(r[5])) for r in rows} == LEAVES


def test_a_column_for_each_field(fetches, monkeypatch):
    leaves = leaf.leaf_fields(fetches)
    wide = leaf.flatten(leaves)
    assert wide.columns == ["fetch_id", "elem_pos", *sorted({path for _, _, path, *_ in LEAVES})]
    first = next(r for r in wide.collect() if r["fetch_id"] == 1)
    assert (first["a.b.c"], first["k"], first["a"]) == ("1.50", [], None)
    monkeypatch.setattr(leaf, "MOST_COLUMNS", 3)
    with pytest.raises(ValueError):
        leaf.flatten(leaves)
