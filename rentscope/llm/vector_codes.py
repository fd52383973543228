"""Compressing vectors to short codes: each part is replaced by its nearest codebook entry.

The entries of a codebook stand in a tree of split points. A node stores, for
every split point and every child, the range of distances between them. From a
part's distances to the split points follows which children can't hold a nearer
entry, by the triangle inequality; whole subtrees are passed over. Ranges are
widened by far more than rounding can matter, and distances are compared as
integers, so ties always go to the lower index.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.vectors import (SUMS, columns_of, digest_text, group_sums, lists_of, matrix, moved,
                                   squared_distances, sum_rows, whole_vectors)
from rentscope.session import written

SPLITS = 12
# Relative widening of distance ranges.
SLACK = 1e-9


class EntryTree:
    """A node: split points, and per child its subtree and distance ranges to all split points."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        # Split points far from each other: each is the entry farthest from those before it.
        squares = squared_distances(entries[numbers], entries[numbers])
        splits, away = [0], squares[0].copy()
        while len(splits) < min(SPLITS, len(numbers)) and away.max() > 0:
            splits.append(int(away.argmax()))
            away = np.minimum(away, squares[splits[-1]])
        self.numbers, self.points = numbers[splits], entries[numbers[splits]]
        rest = np.setdiff1d(np.arange(len(numbers)), splits)
        nearest = squares[np.ix_(splits, rest)].argmin(axis=0)
        self.children = []
        for child in np.unique(nearest):
            members = rest[nearest == child]
            reach = np.sqrt(squares[np.ix_(splits, members)].astype("f8"))
            # Equal entries can't be split further; the lowest number stands for them all.
            same = squares[np.ix_(members, members)].max() == 0
            below = EntryTree(entries, numbers[members[:1] if same else members])
            self.children.append((below, reach.min(axis=1) * (1 - SLACK), reach.max(axis=1) * (1 + SLACK)))

    def search(self, parts: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        """Lower ``best`` (squared distance) and set ``found`` (entry) where this subtree has a nearer one."""
        squares = squared_distances(parts[rows], self.points)
        for number, column in zip(self.numbers, squares.T):
            closer = (column < best[rows]) | ((column == best[rows]) & (number < found[rows]))
            found[rows[closer]], best[rows[closer]] = number, column[closer]
        away = np.sqrt(squares.astype("f8"))
        for below, low, high in self.children:
            reach = np.sqrt(best[rows].astype("f8"))[:, None] * (1 + SLACK)
            near = ((away * (1 - SLACK) - reach <= high) & (away * (1 + SLACK) + reach >= low)).all(axis=1)
            if near.any():
                below.search(parts, rows[near], found, best)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each part's nearest entry, the lower number on ties."""
        found, best = np.full(len(parts), np.iinfo("i8").max), np.full(len(parts), np.iinfo("i8").max)
        self.search(parts, np.arange(len(parts)), found, best)
        return found, best


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, factor: int = 1024,
                     dims: int = 64) -> DataFrame:
    """Codes of ``vectors`` (vec_id, embedding, label): one codebook entry per part.

    Components count as floor(factor * x). The codebook of a part starts as that part of the
    vectors with the smallest ids; each round moves every entry to the floored mean of the parts
    nearest to it, and one without parts stays. Columns: vec_id, code (two hex digits per part),
    error (squared distances summed over the parts), label_error (errors summed over the label,
    NULL labels together), codebooks_sha256.

    Vectors that are NULL, of another length than ``dims`` or with NULL or non-finite components
    are left out. Fewer vectors than ``entries`` give smaller codebooks, and no vector gives no
    row. Repeated rows count once each. Other columns are ignored.

    Each round reads the stored integers once, and a task passes on one row per entry. The
    codebooks (``entries`` vectors) are all that the driver holds.
    """
    if dims % parts or entries > 256:
        raise ValueError("parts must divide dims, and a codebook has 256 entries at most")
    vectors, width = vectors.select("vec_id", "label", "embedding"), dims // parts
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def whole(batches):
        import pyarrow as pa

        for ids, labels, lists in columns_of(batches, "vec_id", "label", "embedding"):
            rows, values = whole_vectors(lists, factor, dims)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in (ids, labels)), lists_of(values)],
                                             ["vec_id", "label", "whole"])

    stored = written(vectors.mapInArrow(whole, f"vec_id {id_type}, label {label_type}, whole array<int>"),
                     "whole-vectors")
    first = stored.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {id_type}, code string, error long, label_error long, codebooks_sha256 string")
    size = len(first)
    # The codebooks one below the other: entry e of part p is row p * size + e.
    books = np.array([row.whole for row in first], "i8").reshape(size, parts, width).swapaxes(0, 1).reshape(-1, width)

    def coded(values, trees):
        """(entries, squared distances), each with a row per part."""
        values = values.reshape(-1, parts, width)
        return map(np.array, zip(*(tree.nearest(values[:, part]) for part, tree in enumerate(trees))))

    def partial_sums(trees):
        def task(batches):
            counts, sums = np.zeros(parts * size, "i8"), np.zeros((parts * size, width), "i8")
            for (lists,) in columns_of(batches, "whole"):
                values = matrix(lists, dims)
                found, _ = coded(values, trees)
                places = (found + size * np.arange(parts)[:, None]).T.ravel()
                more = group_sums(places, values.reshape(-1, width), parts * size)
                counts, sums = counts + more[0], sums + more[1]
            yield sum_rows(counts, sums)
        return task

    def grown(books):
        return [EntryTree(book) for book in books.reshape(parts, size, width)]

    for _ in range(rounds):
        books = moved(books, stored.select("whole").mapInArrow(partial_sums(grown(books)), SUMS))
    trees = grown(books)

    def codes(batches):
        import pyarrow as pa

        for ids, labels, lists in columns_of(batches, "vec_id", "label", "whole"):
            found, squares = coded(matrix(lists, dims), trees)
            text = [row.tobytes().hex() for row in found.T.astype("u1")]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text), pa.array(squares.sum(axis=0))],
                                             ["vec_id", "label", "code", "error"])

    result = written(stored.mapInArrow(codes, f"vec_id {id_type}, label {label_type}, code string, error long"),
                     "vector-codes")
    sums = result.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return result.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(digest_text(books)).hexdigest()).alias("codebooks_sha256"))
