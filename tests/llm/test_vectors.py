import numpy as np
import pytest

from tidemark.llm.vectors import embedding_groups, near_vectors


def expected(rows, least=0.95):
    ok = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    points = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if o else None for o, (_, v) in zip(ok, rows)]
    links = [[j for j in range(len(rows)) if j != i and ok[i] and ok[j] and points[i] @ points[j] >= least] for i in range(len(rows))]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        low = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec_id, len(links[i]), low, vec_id == low))
    return sorted(out, key=str)


def test_given_vectors(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted((tuple(r) for r in embedding_groups(spark, sf01).collect()), key=str) == expected(rows)


@pytest.mark.parametrize("block", [20, 1024])
def test_odd_vectors(spark, block):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=10)
    rows = [(i, (centre + 0.12 * rng.normal(size=10)).tolist()) for i in range(120)] + [(i, rng.normal(size=10).tolist()) for i in range(200, 400)]
    rows += [(500, None), (501, []), (502, [0.0] * 10), (503, [float("nan")] * 10), (504, [None, *[1.0] * 9]), (505, [float("inf"), *[1.0] * 9]),
             (None, rows[0][1]), (506, rows[0][1]), (506, rows[0][1]), (507, (1e-3 * np.array(rows[3][1])).tolist())]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, list int")
    assert sorted((tuple(r) for r in near_vectors(table, block=block).collect()), key=str) == expected(rows)


def test_each_length_is_searched(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=(6, 6, 9, 2)[i % 4]).tolist()) for i in range(400)] + [(900, [1.0])]
    rows += [(1000 + i, (np.array(v) + 0.01).tolist()) for i, v in rows[:200]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vectors(table, deviations=float("inf")).collect()
    assert sorted(map(tuple, got), key=str) == sorted_by_length(rows)


def sorted_by_length(rows):
    lengths = {len(v) for _, v in rows}
    return sorted((r for n in lengths for r in expected([x for x in rows if len(x[1]) == n])), key=str)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_links_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1500, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    aside = rng.normal(size=points.shape)
    aside -= (aside * points).sum(axis=1, keepdims=True) * points
    aside *= np.sqrt(1 / 0.951 ** 2 - 1) / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([points, points + aside]).tolist()))  # pairs with a cosine of 0.951
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links = 1").count()
    assert found >= 0.99 * len(rows)


@pytest.mark.parametrize("directions, clusters", [(4, 1), (8, 1), (4, 12)])
def test_vectors_that_vary_in_few_directions(spark, directions, clusters):
    rng = np.random.default_rng(directions)
    frames = [np.linalg.qr(rng.normal(size=(64, directions)))[0].T for _ in range(clusters)]
    near = rng.normal(size=(1500, directions)) / np.sqrt(directions)
    aside = rng.normal(size=near.shape)
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside *= np.sqrt(1 / 0.951 ** 2 - 1) / np.linalg.norm(aside, axis=1, keepdims=True)
    points = np.concatenate([[p @ frames[i % clusters] for i, p in enumerate(side)] for side in (near, near + aside)])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    found = near_vectors(spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>"))
    assert sum(r["n_links"] for r in found.collect()) >= 0.99 * links
