"""Vector codes against plain integer arithmetic."""

import hashlib
import os

import numpy as np
import pytest

from topicnet.llm import codes, queries


def test_products_are_exact_beyond_the_floats():
    rng = np.random.default_rng(4)
    for top in (3, 1 << 12, (1 << 28) - 1):
        left, right = (rng.integers(-top, top + 1, (n, 8)) for n in (50, 16))
        left[0], right[0] = top, -top
        assert (codes.exact_products(left, right) == left @ right.T).all()
        found, distances = codes.nearest(left, right)
        wanted = ((left[:, None] - right) ** 2).sum(-1)
        assert (found == wanted.argmin(1)).all() and (distances == wanted.min(1)).all()
    assert codes.nearest(np.zeros((1, 2), np.int64), np.array([[3, 4], [5, 0], [0, 5]]))[0].tolist() == [0]


def plain(rows, parts=8, entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks of {vec_id: integers}."""
    ids = sorted(rows)
    cut = np.array([rows[i] for i in ids]).reshape(len(ids), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        distances = ((cut[:, :, None] - books) ** 2).sum(-1)
        found = distances.argmin(-1)
        for part in range(parts if turn < rounds else 0):
            for entry in set(found[:, part].tolist()):
                mine = cut[found[:, part] == entry, part]
                books[part, entry] = mine.sum(0) // len(mine)
    return {i: (bytes(code), int(error)) for i, code, error in zip(ids, found.astype(np.uint8), distances.min(-1).sum(1))}, books


def test_codes_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    rows = {i: rng.integers(-20, 20, 16).tolist() for i in range(5, 400)}
    rows |= {i: rows[5] for i in range(400, 600)}  # copies
    for given in (rows, {i: rows[i] for i in (7, 9)}):
        vectors = spark.createDataFrame(list(given.items()), "vec_id long, vector array<long>").repartition(3)
        books = codes.train_codebooks(vectors)
        found = {row.vec_id: (bytes(row.code), row.error) for row in codes.encode(vectors, books).collect()}
        wanted, wanted_books = plain(given)
        assert found == wanted and (books == wanted_books).all()
    assert (codes.decoded(found[7][0], books) == given[7]).all()


def test_no_vectors_and_unfit_ones(spark):
    vectors = spark.createDataFrame([(1, [1, 2, 3])], "vec_id long, vector array<long>")
    none = vectors.limit(0)
    assert codes.train_codebooks(none) is None and codes.encode(none, None).count() == 0
    with pytest.raises(ValueError):
        codes.train_codebooks(vectors)


def test_query_on_tables_with_odd_rows(spark, data_root):
    for folder in (os.path.join(data_root, name) for name in ("sf0.001", "odd")):
        if os.path.isdir(folder):
            rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            rows = [row for row in rows if row.embedding and all(x is not None and np.isfinite(x) for x in row.embedding)]
            found, books = plain({row.vec_id: [int(np.floor(4096 * x)) for x in row.embedding] for row in rows})
            sums = {}
            for row in rows:
                sums[row.label] = sums.get(row.label, 0) + found[row.vec_id][1]
            digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
            wanted = {(row.vec_id, found[row.vec_id][0].hex(), found[row.vec_id][1], sums[row.label], digest) for row in rows}
            assert {tuple(row) for row in queries.compressed_embeddings(spark, folder).collect()} == wanted
