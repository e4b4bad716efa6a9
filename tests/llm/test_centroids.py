import hashlib
import itertools

import numpy as np

from panelcast.llm.centroids import cluster_vectors, hilbert_keys, nearest, possible_centroids


def test_the_curve_visits_every_cell_and_moves_by_one_step():
    for width, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=width)))
        keys = hilbert_keys(cells, bits)
        order = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_the_nearest_centroid_is_always_among_the_possible_ones():
    draw = np.random.default_rng(5)
    for size in (3, 40, 2**25):
        for _ in range(200):
            centroids = draw.integers(-size, size, (12, 5))
            values = draw.integers(-size, size, 5) + draw.integers(-size // 3, size // 3 + 1, (20, 5))
            distance = ((values[:, None] - centroids) ** 2).sum(axis=2)
            near = possible_centroids(values.min(0), values.max(0), centroids)
            best, found = nearest(values, centroids[near])
            assert (near[best] == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def clusters_by_definition(rows, width, clusters, rounds):
    """Plain rounds over all vectors in memory."""
    sound = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
             if v is not None and len(v) == width and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1e5]
    first = sorted(sound, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]
    centroids, values = np.array([v for _, v in first]), np.array([v for _, v in sound])
    for _ in range(rounds):
        best = ((values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for c in set(best.tolist()):
            centroids[c] = values[best == c].sum(axis=0) // (best == c).sum()
    distance = ((values[:, None] - centroids) ** 2).sum(axis=2)
    return sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(sound, distance)), centroids.tolist()


def test_clusters_equal_plain_rounds_with_odd_rows(spark):
    draw, width = np.random.default_rng(9), 6
    centres = draw.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + 0.1 * draw.normal(size=width)).tolist()) for i in range(400)]
    # Many equal vectors, repeated rows, and ties between centroids.
    rows += [(1000 + i, [0.5] * width) for i in range(300)] + rows[:20] + [(2000 + i, [float(i % 2)] * width) for i in range(40)]
    rows += [(3000, None), (3001, []), (3002, [1.0]), (3003, [None] * width), (3004, [float("nan")] * width),
             (3005, [float("inf")] * width), (3006, [1e300] * width)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int")
    assigned, places = cluster_vectors(vectors, width=width, clusters=9, rounds=4, block_vectors=16)
    expected, centroids = clusters_by_definition(rows, width, 9, 4)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert [r["centroid"] for r in places.orderBy("cluster").collect()] == centroids


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 2.0])], "vec_id long, embedding array<double>")
    assigned, places = cluster_vectors(vectors, width=2)
    assert {r["distance"] for r in assigned.collect()} == {0} and places.count() == 2
    assigned, places = cluster_vectors(vectors.limit(0), width=2)
    assert assigned.count() == places.count() == 0 and assigned.columns == ["vec_id", "cluster", "distance"]
