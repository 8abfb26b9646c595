"""Hard negatives against all inner products, on vectors made up here."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from harvestpanel.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, planes string, chunk string, rank string"


def plain(rows: list[tuple], every: int) -> list[tuple]:
    kept = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[i] = min(kept.get(i, own), own)
    out = []
    for a, (label, vector) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in kept.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [(i, -t) for t, i, own in scored if own != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out += [(a, p, k + 1, i, -s, t) for k, (i, t) in enumerate(near)]
    return sorted(out)


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.uniform(-1, 1) + 0.3 for _ in range(11)]) for i in range(300)]
    rows += [(1000 + i, 1, rows[3][2]) for i in range(40)]  # ties
    rows += [rows[0], rows[7], (7, 2, rows[9][2]), (10, 9, [5.0] * 11), (None, 1, [1.0]), (401, None, [1.0]), (402, 1, None), (403, 1, [None, 1.0]), (404, 1, [float("nan")]), (405, 1, [float("inf")]), (500, 1, []), (510, 0, [0.5, 300.0])]
    frame = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(5)
    found = sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("id") % 10 == 0).collect()))
    assert found == plain(rows, 10)
    assert len(found) > 500


def test_planes_hold_the_numbers():
    values = np.array([[-128, 127, 0, -1, 1, 5, -77, 64], [3, -3, 100, -100, 7, 0, 0, 1]])
    planes = hard_negatives.bit_planes(values, 8)
    assert (hard_negatives.numbers(planes) == values).all()
    assert (hard_negatives.inner_products(planes, values) == values @ values.T).all()


def test_no_vectors_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], "", "", ""), (2, 2, [1.0], "", "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(frame, F.col("id") > 5).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("id") > 0).count() == 0
