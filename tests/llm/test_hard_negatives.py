"""Hard negatives against a full sort of all scores, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roundlens.llm import hard_negatives as mining


def expected(rows, every=5):
    """All scores of each anchor in order, then the windows below its best rows of the same label."""
    size = max((len(v) for _, _, v in rows), default=0)
    vectors = np.array([list(v) + [0] * (size - len(v)) for _, _, v in rows], np.int64).reshape(len(rows), size)
    out = []
    for (anchor, label, _), vector in zip(rows, vectors, strict=True):
        if anchor % every:
            continue
        scored = sorted((-int(s), i, k) for (i, k, _), s in zip(rows, vectors @ vector, strict=True) if i != anchor)
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            inside = [(i, -s) for s, i, k in scored if k != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(anchor, positive_id, rank, i, -positive, s) for rank, (i, s) in enumerate(inside[:3], 1)]
    return sorted(out)


def found(spark, rows):
    frame = spark.createDataFrame([(i, k, v, "x", 0) for i, k, v in rows], "id long, label int, vector array<long>, curve string, anchor long")
    return sorted(tuple(row) for row in mining.hard_negatives(frame.repartition(4), F.col("id") % 5 == 0).collect())


@pytest.mark.parametrize("scale", [9, 100_000_000])
def test_windows_equal_those_of_all_scores(spark, scale):
    """Clustered vectors with repeated ones, short ones, and so large values that floating point would round."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-scale, scale + 1, (4, 6)) // 2
    vectors = [(centres[i % 4] + rng.integers(-scale, scale + 1, 6) // 3).tolist() for i in range(1500)]
    vectors[100:400] = [vectors[100]] * 300
    vectors[7], vectors[8], vectors[10] = vectors[7][:3], [], []
    rows = [(i, int(rng.integers(3)), v) for i, v in enumerate(vectors)]
    assert found(spark, rows) == expected(rows)


def test_few_rows_and_none(spark):
    assert found(spark, []) == []
    assert found(spark, [(0, 1, [4]), (1, 1, [3]), (2, 2, [2])]) == [(0, 1, 1, 2, 12, 8)]


def test_near_cells_are_near_on_the_curve():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = [key.tobytes() for key in mining.hilbert_keys(cells, 3)]
    along = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_blocks_out_of_reach_are_not_read(monkeypatch):
    """Two blocks along the anchor's own direction and against it: only the first can hold a better row."""
    import pyarrow as pa

    anchors = pa.table({"anchor": [0], "id": [0], "label": [1], "vector": [[10, 10]], "low": [[mining.NONE + 1]], "high": [[-mining.NONE]]})

    class File:
        low, high = np.array([[5, 5], [-9, -9]]), np.array([[9, 9], [-5, -5]])
        first_label = last_label = np.array([1, 1])
        seen = []

        def read(self, block):
            self.seen.append(block)
            return np.array([1, 2]), np.array([1, 1]), np.array([[5, 5], [9, 9]])

    best = mining.BestInWindows(anchors, 2, same_label=True)
    best.search(File())
    assert File.seen == [0] and best.found[0, 0].tolist() == [2, 1]
