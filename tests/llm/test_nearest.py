"""Nearest neighbours against a comparison with all rows."""

import os

import numpy as np
import pytest

from eventide.llm import nearest
from eventide.llm.nearest import build_index, cells_by_distance, nearest_embeddings, search, unit_vectors


def exact(vectors, k=5, every=50):
    """All neighbours by id, for every query: ``{query: [(id, cosine), ...]}``."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for at in np.flatnonzero(ids % every == 0):
        scores = np.round(x @ x[at], 12)
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:k]
        out[int(ids[at])] = [(int(ids[i]), scores[i]) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r[2], round(r.score, 12)))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(got, want):
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want if want[q]])


def test_whole_table(spark, root_small):
    rows = spark.read.parquet(os.path.join(root_small, "embeddings.parquet")).collect()
    vectors = {r.vec_id: r.embedding for r in rows}
    got, want = found(nearest_embeddings(spark, root_small)), exact(vectors)
    assert recall(got, want) >= 0.9
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in vectors.items()}
    assert all(score == pytest.approx(unit[q] @ unit[i], abs=1e-12) for q, near in got.items() for i, score in near)


def test_odd_vectors_and_copies(spark, tmp_path):
    random = np.random.default_rng(5)
    # A third of the rows share one vector; others are unusable, short or scaled copies.
    vectors = {i: [3.0, 4.0, 0.0] if i % 3 == 0 else list(map(float, random.standard_normal(3))) for i in range(1, 400)}
    vectors |= {400: [6.0, 8.0, 0.0], 450: [1.0, 2.0, 0.0]}
    odd = [(500, None), (550, [0.0, 0.0, 0.0]), (600, [1.0, None, 1.0]), (650, [float("nan"), 1.0, 1.0]),
           (700, [float("inf"), 1.0, 1.0]), (None, [3.0, 4.0, 0.0]), (1, vectors[1]), (750, [])]
    rows = [(i, v[:2] if i == 450 else v) for i, v in vectors.items()]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = found(nearest_embeddings(spark, str(tmp_path)))
    want = exact(vectors)
    assert recall(got, want) >= 0.9
    assert got[150] == want[150] and got[400] == want[400]  # the smallest ids of the common vector


def test_many_cells_and_blocks_lose_no_row(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 8)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 5)
    monkeypatch.setattr(nearest, "RECALL", 1.0)
    random = np.random.default_rng(9)
    vectors = {i: list(map(float, random.standard_normal(6) + 4 * (i % 4 == 0))) for i in range(600)}
    units = unit_vectors(spark.createDataFrame(list(vectors.items()), "id long, v array<double>"))
    # All queries are trials, so a recall of 1 must return exactly the true neighbours.
    assert found(search(build_index(units, 7), units.where("id % 20 = 0"))) == exact(vectors, 7, 20)


def test_few_rows_and_empty_tables(spark, tmp_path):
    for name, rows, want in [("none", [], {}), ("one", [(0, [1.0, 0.0])], {}), ("no-query", [(1, [1.0, 0.0])], {}),
                             ("two", [(0, [1.0, 0.0]), (1, [0.0, 2.0])], {0: [(1, 0.0)]})]:
        (tmp_path / name).mkdir()
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert found(nearest_embeddings(spark, str(tmp_path / name))) == want


def test_cells_come_by_summed_distance():
    random = np.random.default_rng(1)
    halves, query = (random.standard_normal((5, 2)), random.standard_normal((5, 3))), random.standard_normal(5)
    distance = [((query[:2] - halves[0][c // 5]) ** 2).sum() + ((query[2:] - halves[1][c % 5]) ** 2).sum() for c in range(25)]
    assert list(cells_by_distance(query, halves)) == sorted(range(25), key=distance.__getitem__)
