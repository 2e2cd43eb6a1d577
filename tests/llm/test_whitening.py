import numpy as np
import pytest
from pyspark.sql import functions as F

from tracescope.llm import queries, whitening

ROWS = "vec_id long, embedding array<double>, n string, x int"


def _rows(spark, vectors):
    return spark.createDataFrame([(i, v, "clashing", i) for i, v in enumerate(vectors)], ROWS)


def _mixed(n, dims, seed=1):
    r = np.random.default_rng(seed)
    return (r.normal(size=(n, dims)) @ r.normal(size=(dims, dims)) + r.normal(size=dims)).tolist()


def test_components_equal_those_of_a_plain_covariance(spark):
    vectors = _mixed(200, 6)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    repeated = [vectors[0]] * 50
    got = whitening.whiten(_rows(spark, vectors + odd + repeated)).toPandas()
    x = np.floor(256 * np.array(vectors + repeated)).astype(int)
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    wanted = (x - total / n) @ turn / np.sqrt(values)
    ids = [*range(200), *range(206, 256)]
    assert len(got) == 4 * len(ids) and (got["n"] == n).all() and got["identity_error"].nunique() == 1
    assert got["identity_error"].max() < 1e-9
    got = got.set_index(["vec_id", "component"]).sort_index()
    for k in range(4):
        own = got.xs(k + 1, level="component").loc[ids]
        sign = np.sign(own["whitened"].iloc[0] * wanted[0, k])
        np.testing.assert_allclose(own["whitened"], sign * wanted[:, k], atol=1e-9)
        np.testing.assert_allclose(own["explained"], values[k] / np.cov(fitted.T, bias=True).trace(), rtol=1e-9)
        assert [int(d) for d in own["deviation"]] == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_large_components_stay_exact():
    r = np.random.default_rng(2)
    y = r.integers(-2**23, 2**23, (5000, 3))
    wanted = [sum((int(a[i]) + int(a[j])) ** 2 for a in y) for i in range(3) for j in range(i, 3)]
    assert [int(t) for t in whitening.pair_squares(y)] == wanted


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.5, 0.5]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(_rows(spark, vectors)).collect() == []


def test_fewer_dimensions_than_components(spark):
    got = whitening.whiten(_rows(spark, [[1.0, 0.0], [2.0, 0.0], [4.0, 0.0]]))
    assert [r["component"] for r in got.orderBy("vec_id").collect()] == [1, 1, 1]


def test_registered_query(spark, tmp_path):
    spark.createDataFrame([(i, v) for i, v in enumerate(_mixed(30, 5))], "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path))
    assert dict(got.dtypes)["deviation"] == "bigint" and got.count() == 120
    assert got.where(F.col("deviation").isNull()).count() == 0
