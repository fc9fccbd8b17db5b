"""Hard negatives against all pairs in numpy, on made-up whole-number vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import hard_negatives
from tickframe.llm.hard_negatives import hilbert_places, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank string"


def _expected(ids, labels, vectors) -> set[tuple]:
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        others = [j for j in order if labels[j] != labels[a]]
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in others if 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out |= {(ids[a], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:5], 1)}
    return out


def test_places_follow_a_hilbert_curve():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    places = hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("slices", [8192, 40])
def test_negatives_match_all_pairs(spark, monkeypatch, slices):
    monkeypatch.setattr(hard_negatives, "SLICE", slices)
    rng = np.random.default_rng(3)
    centres = rng.integers(-20, 20, (6, 5))
    labels = rng.integers(0, 6, 700)
    vectors = centres[labels] + rng.integers(-8, 9, (700, 5))
    vectors[300:500] = vectors[300]  # one very common vector
    ids = rng.permutation(3000)[:700]
    rows = [(int(i), int(c), [float(x) for x in v], "x") for i, c, v in zip(ids, labels, vectors, strict=True)]
    odd = [(None, 1, [1.0] * 5, "x"), (4000, None, [1.0] * 5, "x"), (4010, 1, None, "x"), (4020, 1, [1.0, None, 1.0, 1.0, 1.0], "x"), (4030, 1, [float("nan")] * 5, "x"), (4040, 1, [float("inf")] * 5, "x")]
    frame = spark.createDataFrame([*rows, *odd, *rows[:20]], SCHEMA).repartition(6)
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == _expected(ids, labels, vectors)
    assert len(got) == len({tuple(r) for r in got})


def test_few_rows(spark):
    def mined(rows):
        return [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()]

    assert mined([]) == []
    assert mined([(1, 1, [1.0, 1.0], None)]) == []
    # A shorter vector counts as filled up with zeros, and an empty one as all zeros.
    rows = [(1, 1, [10.0, 0.0], None), (2, 1, [10.0, 5.0], None), (3, 2, [9.0], None), (4, 2, [], None)]
    assert sorted(mined(rows)) == [(1, 2, 1, 3, 100.0, 90.0), (2, 1, 1, 3, 100.0, 90.0), (4, 3, 1, 1, 0.0, 0.0), (4, 3, 2, 2, 0.0, 0.0)]
