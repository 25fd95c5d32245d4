import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import negatives


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 2), (1, 3), (4, 2)])
def test_neighbours_on_the_curve_touch(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = [k.tobytes() for k in negatives.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, every):
    """Compares each anchor with every row."""
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in rows.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:5]:
            fitting = [(-s, i) for s, i in scores if rows[i][0] != label and 50 * p <= -100 * s <= 95 * p]
            found |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fitting[:3], 1)}
    return found


@pytest.mark.parametrize("zones", [512, 3])
def test_mined_rows_equal_a_full_comparison(spark, monkeypatch, zones):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "ZONES", zones)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i * i % 5), (centres[i % 6] + rng.normal(size=8) * 0.3).round(1).tolist()) for i in range(600)]
    rows += [(600 + i, 1, [0.5] * 8) for i in range(200)]                       # one very common vector
    rows += [(801, None, [1.0] * 8), (802, 3, None), (803, 3, [None] + [9.0] * 7), (804, 3, [math.nan] * 8),
             (805, 3, [math.inf] * 8), (810, 4, [2.0, 1.0]), (820, 9, [-1.0] * 8), (830, 2, []), (None, 1, [9.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0]]], "vec_id long, label int, embedding array<float>, anchor string")
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(rows, 10)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 300
    assert negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_zone_maps_skip_far_blocks():
    rng = np.random.default_rng(9)
    blocks = [(rng.normal(size=(50, 8)) * 5 + 100 * np.eye(8)[k]).astype(int) for k in range(8)]
    maps = [{"least": negatives.packed(b.min(axis=0)), "greatest": negatives.packed(b.max(axis=0)),
             "present": negatives.packed(np.array([1, 2]))} for b in blocks]
    looking = np.stack([b[0] for b in blocks])
    about = np.array([[k, 0, 1, 5000, 1 << 40] for k in range(8)]).T
    assert (negatives.blocks_to_read(about, looking, maps, True, False) == np.eye(8, dtype=bool)).all()
