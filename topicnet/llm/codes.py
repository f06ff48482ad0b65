"""Vectors compressed to a few bytes: each part of a vector is named by the nearest entry of a codebook.

Components are whole numbers. Distances are exact although BLAS only multiplies
floats: numbers are cut into limbs so short that every sum of their
products stays below 2**53, and the limbs' products are put together in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 28  # of components; distances of longer parts would not fit into 64 bits


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Floats whose sum, each times 2**bits more than the one before, is ``numbers``; the last has the sign."""
    found = []
    while numbers.size and np.abs(numbers).max() >= 1 << bits:
        found.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*found, numbers.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices, as integers."""
    bits = (53 - int(left.shape[1]).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for k, b in enumerate(limbs(right, bits)):
            total += (a @ b.T).astype(np.int64) << (bits * (i + k))
    return total


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, ties by the lower place, and the squared distance to it."""
    squares = (rows * rows).sum(1), (book * book).sum(1)
    distances = squares[0][:, None] - 2 * exact_products(rows, book) + squares[1]
    found = distances.argmin(1)
    return found, distances[np.arange(len(rows)), found]


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The batch's vectors as (part, vector, component)."""
    parts, _, width = books.shape
    column = batch.column("vector")
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and (lengths != parts * width).any():
        raise ValueError(f"vectors must all have {parts * width} components")
    numbers = column.flatten().to_numpy().astype(np.int64)
    if numbers.size and max(numbers.max(), -numbers.min()) >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST}")
    return numbers.reshape(len(batch), parts, width).swapaxes(0, 1)


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for part, rows in enumerate(_parts(batch, books)):
                found, _ = nearest(rows, books[part])
                counts[part] += np.bincount(found, minlength=len(counts[part]))
                np.add.at(sums[part], found, rows)
        used = np.argwhere(counts)
        columns = [*used.T, counts[counts > 0], list(sums[counts > 0])]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["part", "entry", "count", "sums"])

    found = vectors.select("vector").mapInArrow(gather, "part long, entry long, count long, sums array<long>")
    found = found.select("part", "entry", "count", F.posexplode("sums")).groupBy("part", "entry", "pos")
    moved = books.copy()
    # As many rows as the codebooks have numbers.
    for part, entry, place, count, total in found.agg(F.sum("count"), F.sum("col")).collect():
        moved[part, entry, place] = total // count
    return moved


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks as an array (part, entry, component), or None without any vector.

    ``vectors`` holds (``vec_id``, ``vector``): whole numbers, none null, all vectors of one length that ``parts``
    divides. Entries start as the parts of the vectors with the smallest ids; in each round
    every part goes to its nearest entry, and entries move to their parts' mean. Unused entries stay.
    """
    first = [row["vector"] for row in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return None
    if len(first[0]) % parts or {len(vector) for vector in first} != {len(first[0])}:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = _means(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray | None) -> DataFrame:
    """``vectors`` with ``code``, one byte for each part, and ``error``, the squared distance to what the code stands for."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in vectors.schema)}, code binary, error long"
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(rows, book) for rows, book in zip(_parts(batch, books), books)]
            codes = np.stack([codes for codes, _ in found], 1).astype(np.uint8)
            errors = np.sum([errors for _, errors in found], 0)
            columns = [*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "code", "error"])

    return vectors.mapInArrow(name, schema)


def decoded(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, code)])
