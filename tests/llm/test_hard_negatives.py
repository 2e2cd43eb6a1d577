import numpy as np
import pytest
from pyspark.sql import functions as F

from tracescope.llm import hard_negatives as H
from tracescope.llm import queries


def _brute_force(ids, labels, x, anchors, positives=5, negatives=3, percent=(50, 95)):
    out = set()
    for i in anchors:
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        close = [j for j in order if labels[j] == labels[i] and j != i][:positives]
        other = order[labels[order] != labels[i]]
        for p in close:
            inside = (100 * score[other] >= percent[0] * score[p]) & (100 * score[other] <= percent[1] * score[p])
            out |= {(int(ids[i]), int(ids[p]), k + 1, int(ids[j]), int(score[p]), int(score[j]))
                    for k, j in enumerate(other[inside][:negatives])}
    return out


def _grouped(n, dims=8, seed=3):
    """Rows around a few centres, a third of them equal, with norms that differ much."""
    r = np.random.default_rng(seed)
    x = r.normal(size=(6, dims))[r.integers(0, 6, n)] * 200 + r.normal(size=(n, dims)) * 40
    x *= r.uniform(0.2, 3, (n, 1))
    x[:n // 3] = x[0]
    return np.floor(x).astype(int), r.integers(0, 4, n)


@pytest.mark.parametrize("block", [64, 4096])
def test_equals_brute_force(spark, monkeypatch, block):
    # Small blocks and a small sample: the hot vector's cell is divided, and bars come from few rows.
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H, "SAMPLE", 50)
    x, labels = _grouped(600)
    ids = np.random.default_rng(4).permutation(600)
    rows = spark.createDataFrame([(int(i), int(k), v.tolist(), "clashing") for i, k, v in zip(ids, labels, x)],
                                 "vec_id long, label int, x array<int>, block string")
    got = H.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    wanted = _brute_force(ids, labels, x, np.flatnonzero(ids % 10 == 0))
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_odd_rows(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10, 0]), (2, 2, [9, 0]), (2, 2, [9, 0]), (3, 2, [8, 0]), (4, None, [9, 0]),
            (5, 2, None), (None, 2, [9, 0]), (6, 2, [9, 0, 0])]
    got = H.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, x array<int>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2, 100, 90), (0, 1, 2, 3, 100, 80)]


@pytest.mark.parametrize("rows", [[], [(0, 1, [1])], [(0, 1, [0]), (1, 2, [0])]])
def test_nothing_to_mine(spark, rows):
    assert H.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, x array<int>"), F.lit(True)).collect() == []


def test_bounds_hold_for_everything_in_a_node():
    r = np.random.default_rng(5)
    x, q = r.normal(size=(300, 7)) * r.uniform(0.1, 5, (300, 1)), r.normal(size=(40, 7))
    space = H.Space(float(np.linalg.norm(x, axis=1).max()))
    lifted = space.lift(x)
    centres = lifted[H.spread_centres(lifted, 12)]
    near, apart = H.nearest_centre(lifted, centres)
    low, high = space.products(q, centres, np.array([apart[near == k].max() for k in range(len(centres))]))
    assert (q @ x.T >= low[:, near]).all() and (q @ x.T <= high[:, near]).all()


def test_registered_query(spark, tmp_path):
    x, labels = _grouped(300, seed=6)
    ids = np.arange(300)
    spark.createDataFrame([(int(i), int(k), (v / 256).tolist()) for i, k, v in zip(ids, labels, x)]
                          + [(300, 1, None), (301, 1, [float("nan")] * 8), (350, None, [1.0] * 8)],
                          "vec_id long, label int, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.embedding_hard_negatives(spark, str(tmp_path)).collect()
    moved = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    assert {tuple(r) for r in got} == _brute_force(ids, moved, x, np.flatnonzero(ids % 50 == 0)) and got
