from hashlib import sha256

import numpy as np
import pytest

from somnus.llm.clustering import Centroids, cluster_vectors, nearest


@pytest.mark.parametrize("count", [1, 2, 7, 40])
def test_bounded_search_finds_the_nearest_and_smallest_number(count):
    rng = np.random.default_rng(count)
    values = rng.integers(-6, 7, (3000, 3))  # small numbers: many equal distances
    centroids, state = Centroids(rng.integers(-6, 7, (count, 3))), None
    for _ in range(8):
        state = nearest(values, state, centroids)
        distances = ((values[:, None] - centroids.places[None]) ** 2).sum(axis=2)
        assert (state[0] == distances.argmin(axis=1)).all()
        centroids = Centroids(centroids.places + rng.integers(-1, 2, (count, 3)), centroids)


def plain(rows, clusters, rounds, width, seed):
    """The same clustering in plain Python."""
    kept = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    name = lambda r: (r[0] is None, sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=name)[:clusters]]
    squared = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((squared(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = lambda n=None: sum(d for d, c in found if n in (None, c))
    return sorted(((i, c, d, inertia(c), inertia(), sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for (i, _), (d, c) in zip(kept, found)), key=str)


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * .4).tolist()) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 1.0, 1.0, 1.0]), (404, [float("nan")] * 5),
             (405, [float("inf")] * 5), (None, [0.5] * 5), (7, rows[7][1]), (8, [0.25] * 5)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows],
                                  "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    for clusters, rounds in ((8, 10), (3, 2), (1, 1)):
        got = cluster_vectors(table, clusters, rounds, width=5, seed=3).collect()
        assert sorted((tuple(r) for r in got), key=str) == plain(rows, clusters, rounds, 5, 3)
    few = table.where("vec_id < 3")
    assert {r["distance"] for r in cluster_vectors(few, 8, 10, width=5).collect()} == {0}
    assert cluster_vectors(table.where("vec_id = 400"), 8, 10, width=5).collect() == []
