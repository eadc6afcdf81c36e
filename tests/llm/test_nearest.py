import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import nearest


def brute_force(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for i, q in good:
        if i % 20 == 0:
            scores = sorted((-float((v * q).sum() / np.sqrt((v * v).sum()) / np.sqrt((q * q).sum())), j) for j, v in good if j != i)
            out[i] = [j for _, j in scores[:k]]
    return out


@pytest.mark.parametrize("cell_rows", [150, 20_000])
def test_recall(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.5 * rng.standard_normal(24)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[40][1]) for i in range(400)]
    rows += [(3000, None), (3020, [0.0] * 24), (3040, [float("nan")] * 24), (3060, [None] * 24), (3080, [1.0]), (None, rows[0][1]), (3100, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    found = nearest.nearest_neighbours(df, "vec_id", "embedding", F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute_force([r for r in rows if r[0] != 3080], 5)
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    assert got[40] == [2000, 2001, 2002, 2003, 2004]
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.95


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    asked = F.col("vec_id") == 0
    assert [(r.rank, r.vec_id) for r in nearest.nearest_neighbours(df, "vec_id", "embedding", asked).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest.nearest_neighbours(df.limit(0), "vec_id", "embedding", asked).count() == 0


def test_chi_square_limit():
    assert nearest.chi_square_limit(0.95, 8) == pytest.approx(15.507, abs=1e-3)
