"""Clustering and compression of vectors against plain versions, on rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from rentscope.llm.clustering import Simplex, cluster_vectors, nearest
from rentscope.llm.vector_codes import EntryTree, compress_vectors
from rentscope.llm.vectors import squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, whole string"


def made_up_points(n, dims, seed):
    """Clustered and scattered points, many of them equal or tied, and two far away."""
    rng = np.random.default_rng(seed)
    points = np.vstack([rng.integers(-3, 4, (n, dims)), rng.normal(0, 40, (n, dims)).astype(int),
                        np.repeat(rng.integers(-90, 90, (3, dims)), n // 4, axis=0),
                        np.full((2, dims), [[1 << 27], [-1 << 27]])])
    return rng.permutation(points)


def plain(points, centres):
    squares = ((points[:, None].astype(object) - centres[None]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


@pytest.mark.parametrize("dims,k", [(2, 40), (16, 40), (64, 1), (64, 40)])
def test_nearest_centroid_is_exact(dims, k):
    points = made_up_points(60, dims, dims + k)
    centroids = points[:k]
    simplex = Simplex(centroids)
    found = nearest(points, simplex.apexes(points).astype("f4"), centroids, simplex.apexes(centroids))
    for got, expected in zip(found, plain(points, centroids)):
        assert (got == expected).all()


def test_most_centroids_are_ruled_out_by_bounds():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-200, 200, (40, 64))
    points = centroids[rng.integers(0, 40, 500)] + rng.integers(-20, 20, (500, 64))
    simplex = Simplex(centroids)
    a, b = simplex.apexes(points), simplex.apexes(centroids)
    lower = ((a[:, None] - b) ** 2).sum(axis=2)
    upper = lower + 4 * a[:, -1:] * b[:, -1]
    true = squared_distances(points, centroids)
    assert (lower <= true * 1.0001 + 1).all() and (upper >= true * 0.9999 - 1).all()
    # Left to compare once the centroid with the lowest bound has been measured.
    assert (lower <= true[np.arange(500), lower.argmin(axis=1)][:, None]).sum(axis=1).mean() < 2


@pytest.mark.parametrize("entries", [1, 2, 13, 256])
def test_entry_tree_finds_the_nearest_entry(entries):
    points = made_up_points(150, 4, entries)
    found = EntryTree(points[:entries]).nearest(points)
    for got, expected in zip(found, plain(points, points[:entries])):
        assert (got == expected).all()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 64).tolist(), [None, 1, 2][i % 3], "x", "y") for i in range(300)]
    rows += [(1000 + i, rows[0][1], 1, "x", "y") for i in range(100)]
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("inf")] + [0.5] * 63]
    rows += [(2000 + i, vector, 1, "x", "y") for i, vector in enumerate(odd)] + [rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def kept(vectors, factor):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 64
            and None not in r.embedding and np.isfinite(r.embedding).all()]
    return rows, np.floor(np.array([r.embedding for r in rows]) * factor).astype("i8")


def refined(points, centres, rounds):
    centres = centres.copy()
    for _ in range(rounds):
        found, _ = plain(points, centres)
        for i in np.unique(found):
            centres[i] = points[found == i].sum(axis=0) // (found == i).sum()
    return centres, *plain(points, centres)


def digest(values):
    return hashlib.sha256(",".join(str(v) for v in values.ravel()).encode()).hexdigest()


def test_clusters_equal_a_plain_version(vectors):
    rows, points = kept(vectors, 256)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i].vec_id}".encode()).hexdigest())
    centroids, found, squares = refined(points, points[order[:40]], 5)
    expected = sorted((r.vec_id, c, d, squares[found == c].sum(), squares.sum(), digest(centroids[c]))
                      for r, c, d in zip(rows, found, squares))
    assert sorted(map(tuple, cluster_vectors(vectors).collect())) == expected


def test_codes_equal_a_plain_version(vectors):
    rows, points = kept(vectors, 1024)
    first = sorted(range(len(rows)), key=lambda i: rows[i].vec_id)[:256]
    parts = [refined(points[:, at:at + 16], points[first, at:at + 16], 4) for at in range(0, 64, 16)]
    errors = sum(squares for _, _, squares in parts)
    books = digest(np.concatenate([book for book, _, _ in parts]))
    labels = np.array([r.label or 0 for r in rows])
    expected = sorted((r.vec_id, "".join(f"{found[i]:02x}" for _, found, _ in parts), errors[i],
                       errors[labels == labels[i]].sum(), books) for i, r in enumerate(rows))
    assert sorted(map(tuple, compress_vectors(vectors).collect())) == expected


def test_tables_without_usable_vectors_give_no_rows(spark, vectors):
    for table in (vectors.where("false"), vectors.where("vec_id between 2000 and 2999")):
        assert cluster_vectors(table).collect() == compress_vectors(table).collect() == []
