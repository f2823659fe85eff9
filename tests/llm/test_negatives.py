"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowguard.llm import negatives

EMBEDDINGS = "vec_id long, label int, embedding array<float>"


def plain_negatives(rows, anchors, positives=5, hard=5):
    rows = {v: (label, [math.floor(256 * float(np.float32(x))) for x in e]) for v, label, e in rows
            if None not in (v, label, e) and all(x is not None and math.isfinite(x) for x in e)}
    out = set()
    for a in anchors:
        if a not in rows:
            continue
        label, own = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(own, e)), v, other) for v, (other, e) in rows.items() if v != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:hard]
            out |= {(a, positive, rank, v, -p, -s) for rank, (s, v, _) in enumerate(fit, 1)}
    return out


def mined(spark, rows, anchors):
    df = spark.createDataFrame(rows, EMBEDDINGS)
    got = [tuple(r) for r in negatives.mine_negatives(df, spark.createDataFrame([(a,) for a in anchors], "vec_id long"))
           .collect()]
    assert len(set(got)) == len(got)
    return set(got)


@pytest.mark.parametrize("block_rows, group, step", [(4096, 64, 512), (40, 4, 8)])
def test_similar_vectors(spark, monkeypatch, block_rows, group, step):
    """Also over many blocks and clusters."""
    for name, value in (("BLOCK_ROWS", block_rows), ("GROUP_ANCHORS", group), ("STEP", step)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 300)] + 0.3 * rng.normal(size=(300, 8))
    vectors[40:80] = vectors[40]  # ties
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    expected = plain_negatives(rows, range(0, 300, 15))
    assert len(expected) > 100
    assert mined(spark, rows, range(0, 300, 15)) == expected


def test_odd_vectors(spark):
    # Invented rows: missing parts, zeros, very large numbers, other lengths.
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.5]), (3, 2, [0.9, 0.1]), (4, None, [1.0, 0.0]), (5, 2, None),
            (6, 2, [float("nan"), 1.0]), (7, 2, [None, 1.0]), (8, 2, [float("inf"), 1.0]), (None, 2, [1.0, 0.0]),
            (9, 1, [0.0, 0.0]), (10, 2, [0.0, 0.0]), (11, 3, [-1.0, 0.0]), (12, 2, []), (13, 2, [0.9, 0.1, 5.0]),
            (14, 1, [3e4, 1e5]), (15, 4, [2.9e4, 1e5])]
    assert mined(spark, rows, [1, 2, 4, 6, 9, 14, 99]) == plain_negatives(rows, [1, 2, 4, 6, 9, 14, 99])
    # A repeated row changes nothing.
    assert mined(spark, rows + rows[:3], [1, 1, 2]) == plain_negatives(rows, [1, 2])


def test_no_rows(spark):
    assert mined(spark, [], [1]) == set()
    assert mined(spark, [(1, 1, [1.0])], []) == set()


def test_products_beyond_doubles_are_exact():
    a = np.array([[2.0 ** 30, 1.0]])
    assert negatives.inner_products(a, a + 1)[0, 0] == (1 << 30) * ((1 << 30) + 1) + 2


def test_a_block_with_fewer_matches_than_asked_for():
    rows = {"ids": np.arange(4), "labels": np.array([1, 1, 1, 1]), "vectors": np.eye(4) + 1, "ceilings": [[9]] + [[]] * 3}
    assert negatives.walk(rows, rows, True, None, 5)["found_id"].tolist() == [1, 2, 3]


def test_copies_of_anchors_are_not_broadcast(spark, capsys):
    groups = spark.createDataFrame([], negatives.PACKED)
    blocks = spark.createDataFrame([], f"{negatives.PACKED}, block int")
    negatives.best_matches(groups, blocks, 3, True, None, 5).explain()
    assert "Broadcast" not in capsys.readouterr().out
