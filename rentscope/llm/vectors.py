"""Integer vectors in Arrow batches, shared by clustering and vector compression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components beyond this are held at it, so that squared distances of 64 components fit a long.
LARGEST = 1 << 27


def whole_vectors(lists, factor: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows kept, their components as floor(factor * x)) of an Arrow array of lists.

    Left out are NULL vectors and those of another length or with a NULL or non-finite component.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    rows = np.flatnonzero(pc.list_value_length(lists).fill_null(-1).to_numpy() == dims)
    values = lists.take(pa.array(rows)).flatten().cast("float64").fill_null(np.nan).to_numpy().reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    # A product beyond the doubles becomes infinite, which the bound catches as well.
    with np.errstate(over="ignore"):
        whole = np.clip(np.floor(values[finite] * factor), -LARGEST, LARGEST)
    return rows[finite], whole.astype("i4")


def matrix(lists, dims: int) -> np.ndarray:
    """An Arrow array of lists, all of ``dims`` numbers, as rows of a matrix."""
    return lists.flatten().to_numpy().reshape(-1, dims)


def lists_of(values: np.ndarray):
    """The rows of a matrix as an Arrow array of lists."""
    import pyarrow as pa

    ends = np.arange(len(values) + 1, dtype="i4") * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows: floating point where it holds them, else longs."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (a, b))
    a, b = (x.astype("f8" if a.shape[1] * (2 * largest) ** 2 < 2 ** 53 else "i8") for x in (a, b))
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)
    return squares.astype("i8")


def group_sums(groups: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, componentwise exact sums) of each of ``n`` groups."""
    order = np.argsort(groups, kind="stable")
    counts = np.bincount(groups, minlength=n)
    sums = np.zeros((n, values.shape[1]), "i8")
    used = np.flatnonzero(counts)
    if len(used):
        starts = np.cumsum(counts) - counts
        sums[used] = np.add.reduceat(values[order].astype("i8"), starts[used], axis=0)
    return counts, sums


def sum_rows(counts: np.ndarray, sums: np.ndarray):
    """The used groups of one task as an Arrow batch (place, n, sums), for ``summed``."""
    import pyarrow as pa

    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(used.astype("i4")), pa.array(counts[used].astype("i8")),
                                       lists_of(sums[used])], ["place", "n", "sums"])


SUMS = "place int, n long, sums array<long>"


def moved(centres: np.ndarray, partial: DataFrame) -> np.ndarray:
    """Each centre replaced by floor(sum / rows) of its group; those without rows stay.

    Spark adds up the tasks' sums. One row per centre comes to the driver.
    """
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(centres.shape[1])]
    result = centres.copy()
    for place, n, *sums in partial.groupBy("place").agg(F.sum("n"), *totals).collect():
        result[place] = [total // n for total in sums]
    return result


def digest_text(components: Sequence) -> bytes:
    """Integers in decimal, joined by commas."""
    return ",".join(map(str, np.asarray(components).ravel().tolist())).encode()


def columns_of(batches: Iterator, *names: str) -> Iterator[tuple]:
    """The named columns of each batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            yield tuple(batch.column(name) for name in names)
