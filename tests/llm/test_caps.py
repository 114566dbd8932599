"""Links between vectors against all cosines."""

import numpy as np

from defectscope.llm.caps import near_vectors


def test_recall_and_components(spark):
    draw = np.random.default_rng(4)
    vectors = []
    for _ in range(120):
        centre = draw.standard_normal(64)
        vectors += [centre + draw.standard_normal(64) * draw.choice([0.05, 0.15, 0.25]) for _ in range(draw.choice([1, 2, 6]))]
    vectors += [vectors[0]] * 30 + [vectors[1] * 3]
    x = np.array(vectors, np.float32).astype(float)
    rows = [(i + 10, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(1, None, 0), (2, [0.0] * 64, 0), (3, [float("nan")] * 64, 0), (4, [None, 1.0], 0), (5, [], 0), (6, [1.0, 2.0], 0), (7, [2.0, 4.0], 0), (None, x[0].tolist(), 0)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, node int")
    found = {r.vec_id: r for r in near_vectors(docs).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    n_links = np.array([found[i + 10].n_links for i in range(len(x))])
    assert (n_links <= linked.sum(axis=1)).all() and n_links.sum() >= 0.97 * linked.sum()
    lowest = np.arange(len(x))
    for _ in range(len(x)):
        lowest = np.minimum(lowest, np.where(linked, lowest, len(x)).min(axis=1))
    same = [found[i + 10].component_id == lowest[i] + 10 for i in range(len(x))]
    assert np.mean(same) >= 0.97
    assert [found[i].n_links for i in (1, 2, 3, 4, 5, 6, 7, None)] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert found[7].component_id == 6 and not found[7].kept and found[None].component_id is None and found[None].kept
    assert near_vectors(docs.limit(0)).collect() == []
