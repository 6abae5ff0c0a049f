"""Clustering and whitening of small made-up vectors, against plain recomputations; odd rows included."""

import hashlib

import numpy as np
import pytest

from ridelake.llm import centroid_clusters, whitening

SCHEMA = "id long, vector array<long>, width string, part int, cluster int"  # names that clash with inner ones


def _vectors(spark, vectors, ids=None):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in zip(ids or range(len(vectors)), vectors)], SCHEMA)


def _clustered(vectors: dict[int, list[int]], k: int, rounds: int, seed: int):
    """Plain clustering: (cluster, distance) per id, and the last centroids."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]
    for turn in range(rounds + 1):
        near = {}
        for i, v in vectors.items():
            near[i] = min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
        if turn == rounds:
            return {i: (n, d) for i, (d, n) in near.items()}, centroids
        for n in range(len(centroids)):
            own = [vectors[i] for i in vectors if near[i][1] == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_a_plain_recomputation(spark, rounds):
    random = np.random.default_rng(5)
    vectors = {i: [int(x) for x in random.integers(-9, 9, 4) + 20 * (i % 3)] for i in range(300)}
    vectors |= {i: [7, 7, 7, 7] for i in range(300, 420)}  # many equal vectors
    odd = [None, [], [1, 2, 3], [1, None, 3, 4]]
    rows = _vectors(spark, [*vectors.values(), *odd, [1, 2, 3, 4]], [*vectors, 900, 901, 902, 903, None])
    found = centroid_clusters.cluster(rows.repartition(7), width=4, k=5, rounds=rounds, seed=3).collect()
    near, centroids = _clustered(vectors, 5, rounds, 3)
    assert {r.id: (r.cluster, r.distance) for r in found} == near and len(found) == len(near)
    for r in found:
        assert r.cluster_inertia == sum(d for n, d in near.values() if n == r.cluster)
        assert r.inertia == sum(d for _, d in near.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_of_huge_vectors(spark):
    assert centroid_clusters.cluster(_vectors(spark, [], []), width=2).collect() == []
    few = centroid_clusters.cluster(_vectors(spark, [[2**62, -2**62], [-2**63, 2**63 - 1]]), width=2, k=8).collect()
    assert [r.distance for r in few] == [0, 0] and {r.cluster for r in few} == {0, 1}


def test_a_spectrum_equals_a_direct_decomposition():
    random = np.random.default_rng(2)
    for width in (1, 2, 9, 40):
        x = np.round(random.normal(size=(150, width)) * np.linspace(1, 50, width)) + 1000
        x[20:60] = x[20]                       # repeated vectors
        x[:, width // 2] = x[:, 0]             # linearly dependent dimensions
        parts = [whitening.Spectrum(width) for _ in range(3)]
        for i, row in enumerate(x):
            parts[i % 2].add(row)              # the third stays empty
        one = whitening.Spectrum(width)
        for part in parts:
            one.combine(part)
        scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
        assert one.n == 150 and np.allclose(one.mean, x.mean(axis=0))
        assert np.allclose(one.values, np.linalg.eigvalsh(scatter), atol=1e-9 * scatter.trace())
        assert np.allclose(one.vectors @ np.diag(one.values) @ one.vectors.T, scatter, atol=1e-9 * scatter.trace())
        assert np.allclose(one.vectors.T @ one.vectors, np.eye(width), atol=1e-9)


def test_whitening_equals_a_direct_decomposition(spark):
    random = np.random.default_rng(1)
    x = np.round(random.normal(size=(400, 6)) @ np.diag([90, 50, 30, 9, 5, 2]) @ random.normal(size=(6, 6))).astype(int) + 100_000
    x[100:250] = x[0]
    rows = _vectors(spark, [*x.tolist(), None, [1, None], [], [5, 5], [5, 5]], [*range(400), 900, 901, 902, 903, 904])
    found = whitening.whiten(rows.repartition(5), components=4).collect()
    apart = {(r.id, r.component): r for r in found}
    assert len(found) == len(apart) == 400 * 4 + 2 * 2
    sums = x.sum(axis=0)
    centred = x - sums / 400
    variances, axes = np.linalg.eigh(centred.T @ centred / 400)
    for c in range(1, 5):
        expected = centred @ axes[:, -c] / np.sqrt(variances[-c])
        whitened = np.array([apart[i, c].whitened for i in range(400)])
        assert np.allclose(whitened * np.sign(whitened @ expected), expected, atol=1e-7)
        assert apart[0, c].explained == pytest.approx(variances[-c] / variances.sum(), rel=1e-9)
    assert all(r.deviation == sum(int(400 * a - s) ** 2 for a, s in zip(x[r.id], sums)) == int(r.deviation_text)
               for r in found if r.id < 400)
    assert max(r.identity_error for r in found) < 1e-9 and apart[0, 1].n == 400
    # Equal vectors have no variance in any direction.
    assert [(r.n, r.whitened, r.explained, r.deviation) for r in found if r.id == 903] == [(2, 0.0, 0.0, 0)] * 2


def test_whitening_of_an_empty_table(spark):
    assert whitening.whiten(_vectors(spark, [], [])).collect() == []
