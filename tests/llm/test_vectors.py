import numpy as np

from waterline.llm import vectors


def test_links_match_comparing_all_vectors(spark):
    rng = np.random.default_rng(2)
    rows, i = [], 0
    for size in [1] * 300 + [2] * 40 + [60]:
        centre = rng.normal(size=32)
        for _ in range(size):
            rows.append((i, (centre + rng.normal(size=32) * rng.choice([0, 0.05, 0.12])).tolist(), int(rng.integers(2))))
            i += 1
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: r for r in vectors.link_vectors(docs, pivots=64).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    n = np.array([got[i].n_links for i in range(len(rows))])
    assert linked.sum() > 100 and (n <= linked.sum(1)).all() and n.sum() >= 0.97 * linked.sum()
    assert all(got[i].kept == (got[i].component_id == i) for i in got)


def test_links_within_a_group_that_holds_a_third_of_all_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 64))
    x[:500] = x[0] + 0.1 * rng.normal(size=(500, 64))
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = sum(r.n_links for r in vectors.link_vectors(docs).collect())
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.98).sum() - len(x)
    assert expected > 200_000 and 0.97 * expected <= got <= expected


def test_odd_vectors_link_with_nothing(spark):
    a = [1.0, 2.0]
    rows = [
        (1, a, 5), (2, [2.0, 4.0], 5), (3, a, 5), (4, a, None), (5, None, 5), (6, [0.0, 0.0], 5), (7, [1.0, None], 5), (8, [float("nan"), 1.0], 5),
        (9, [float("inf"), 1.0], 5), (10, [1.0, 2.0, 0.0], 5), (11, [], 5), (None, a, 5), (12, a, 6),
    ]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in got if r.n_links} == {(1, 2, 1), (2, 2, 1), (3, 2, 1)}
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).collect() == []
