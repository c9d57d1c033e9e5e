"""Vector codes and similar vectors against plain numpy.  All vectors are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from clicklens.llm import queries, vector_codes, vector_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int, code string, number int"


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Loose vectors, groups of near and exact copies, and odd rows."""
    random = np.random.default_rng(2)
    loose = random.normal(size=(300, 32))
    near = np.repeat(random.normal(size=(6, 32)), 40, axis=0) + random.normal(size=(240, 32)) * 0.1
    same = np.repeat(random.normal(size=(1, 32)), 150, axis=0)
    rows = [(int(i), v.tolist(), int(i) % 4 or None, "x", 1) for i, v in enumerate(random.permutation(np.concatenate([loose, near, same])))]
    rows += [(-1, None, 1, None, None), (-2, [0.0] * 32, None, None, None), (-3, [None] + [1.0] * 31, 1, None, None),
             (-4, [float("nan")] * 32, 1, None, None), (-5, [float("-inf")] * 32, 1, None, None)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


def usable(rows):
    return sorted(r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]))


def test_codes_match_plain_means(spark, vectors):
    folder, rows = vectors
    kept = usable(rows)
    x = np.floor(256 * np.array([r[1] for r in kept])).astype(int).reshape(len(kept), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distances = ((x[:, :, None] - books) ** 2).sum(axis=3)
        code = distances.argmin(axis=2)
        if not last:
            for part, entry in {(p, e) for p in range(16) for e in code[:, p]}:
                own = x[code[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    error, by_label = distances.min(axis=2).sum(axis=1), defaultdict(int)
    for row, e in zip(kept, error, strict=True):
        by_label[row[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = {(r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(kept, code, error, strict=True)}
    found = queries.vector_code_errors(spark, folder).collect()
    assert len(found) == len(kept) and {tuple(r) for r in found} == expected


def test_codes_of_few_and_large_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).codes.count() == 0
    rows = [(1, [1e300, 0.5, 2.0]), (2, [1e300, 0.5]), (2, [1e300, 0.5]), (None, [-3.0]), (5, [])]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2)
    assert books.shape == (2, 5, 2) and books.max() == vector_codes.LARGEST
    assert {(r.id, r.error) for r in codes.collect()} == {(1, 0), (2, 0), (None, 0), (5, 0)}


def test_bounds_shrink_by_the_net_move():
    past = [np.array([[[0, 0], [9, 9]]]), np.array([[[0, 30], [9, 9]]]), np.array([[[0, 4], [9, 9]]])]
    assert vector_codes._moves(past)[:, 0].tolist() == [[0, 4], [0, 26], [0, 0]]


@pytest.mark.parametrize("block", [1024, 16])
def test_similar_vectors_match_all_cosines(spark, vectors, block):
    folder, rows = vectors
    kept = [r for r in usable(rows) if any(r[1])]
    ids, x = np.array([r[0] for r in kept]), np.array([r[1] for r in kept])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    root = ids
    while (new := np.where(linked, root, len(rows)).min(axis=1)).tolist() != root.tolist():
        root = new
    links, component = dict(zip(ids.tolist(), (linked.sum(axis=1) - 1).tolist())), dict(zip(ids.tolist(), root.tolist()))
    found = vector_duplicates.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), block=block).collect()
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in rows)
    assert all(r.n_links <= links.get(r.vec_id, 0) for r in found)
    assert sum(r.n_links for r in found) >= 0.95 * sum(links.values()) > 0
    assert all(r.component_id == component.get(r.vec_id, r.vec_id) and r.kept == (r.vec_id == r.component_id) for r in found)


def test_similar_vectors_of_odd_rows(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (7, [0.0, 2.0]), (7, [-1.0]), (8, [-3.0, 0.0]), (9, [1e300, -1e300]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in vector_duplicates.similar_vectors(table).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 0, None, True), (None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True), (9, 0, 9, True)], key=str
    )
    assert vector_duplicates.similar_vectors(table.limit(0)).count() == 0


def test_more_vectors_get_longer_hashes():
    few, many = vector_duplicates.plan(1_000), vector_duplicates.plan(10**9)
    assert few[0] < many[0] < 300 and few[1] < many[1]
