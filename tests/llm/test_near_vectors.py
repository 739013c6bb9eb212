"""Links between vectors that lie in many small cells, against all pairs."""
import numpy as np

from gridcube.llm import near_vectors


def test_few_links_are_lost_between_many_cells(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 6)
    rng = np.random.default_rng(11)
    x = np.repeat(rng.normal(size=(1500, 32)), 4, axis=0)
    x += rng.normal(size=x.shape) * rng.uniform(0.1, 0.4, (len(x), 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert len(near_vectors.fit_cells(rows.toDF("id", "vector"))[32]) > 900
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.9).sum(axis=1) - 1
    found = np.array([r["n_links"] for r in near_vectors.near_vectors(rows).orderBy("vec_id").collect()])
    assert expected.sum() > 3000 and (found <= expected).all()
    assert found.sum() >= 0.98 * expected.sum(), found.sum() / expected.sum()
