"""Packing documents into token sequences of fixed length.

Documents longer than a sequence are cut; every other one stays whole. Which
lengths share a sequence is decided on the histogram of lengths alone, which has
at most one entry per length: patterns of two to four lengths that fill a
sequence exactly are listed, non-negative least squares finds how often each is
to be used, and what the rounded counts leave is packed best fit, longest first.
Spark then deals the pieces of each length out to the places planned for it.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rentscope.llm.tokens import encoded_texts, load_vocabulary
from rentscope.session import written

CAPACITY = 4096
SHARDS = 64
PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def fill_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to four lengths (0: none) that occur and fill a sequence exactly.

    All pairs are listed, and of the far more numerous triples and quadruples an even grid, in
    which every length occurs with many partners.
    """
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    a = np.arange(1, capacity, dtype="i8")
    found = [np.stack([a, capacity - a, 0 * a, 0 * a], 1)]
    step = max(1, capacity // 128)
    b = np.arange(0, capacity, step)
    x, y = (v.ravel() for v in np.meshgrid(a, b, indexing="ij"))
    y = y + x % step
    found.append(np.stack([x, y, capacity - x - y, 0 * x], 1))
    step = max(1, capacity // 24)
    b = np.arange(0, capacity, step)
    x, y, z = (v.ravel() for v in np.meshgrid(a, b, b, indexing="ij"))
    y, z = y + x % step, z + x * 7 % step
    found.append(np.stack([x, y, z, capacity - x - y - z], 1))
    keep = []
    for rows, parts in zip(found, (2, 3, 4)):
        used = rows[:, :parts]
        rows = rows[(used > 0).all(1)]
        keep.append(rows[there[rows[:, :parts]].all(1)])
    return np.unique(-np.sort(-np.concatenate(keep), axis=1), axis=0)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern to meet the length counts.

    Accelerated projected gradient steps; a pattern touches only its few lengths, so a step
    takes time in proportion to the patterns.
    """
    used, size = patterns > 0, len(counts)
    rate = 1.0 / max(1.0, 4.0 * np.bincount(patterns[used], minlength=size).max())
    x = np.zeros(len(patterns))
    ahead, speed = x.copy(), 1.0
    for _ in range(rounds):
        met = np.bincount(patterns.ravel(), np.repeat(ahead, patterns.shape[1]), size)
        miss = met - counts
        miss[0] = 0
        after = np.maximum(0, ahead - rate * miss[patterns].sum(1))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, x, speed = after + (speed - 1) / faster * (after - x), after, faster
    return x


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple]]:
    """(how many sequences, ((length, copies), ...)) that hold each length as often as it occurs."""
    left = np.zeros(capacity + 1, "i8")
    for length, count in histogram.items():
        left[length] = count
    plan: list[tuple[int, tuple]] = []
    if left[capacity]:
        plan.append((int(left[capacity]), ((capacity, 1),)))
        left[capacity] = 0
    patterns = fill_patterns(np.flatnonzero(left), capacity) if left.any() else np.zeros((0, 4), "i8")
    if len(patterns):
        times = repeat_counts(patterns, left.astype(float))
        for at in np.argsort(-times, kind="stable"):
            wanted = int(times[at] + 0.5)
            if not wanted:
                break
            lengths, copies = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            wanted = min(wanted, int((left[lengths] // copies).min()))
            if wanted:
                left[lengths] -= wanted * copies
                plan.append((wanted, tuple(zip(lengths.tolist(), copies.tolist()))))
    return plan + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """Longest first, each into the fullest sequence with room; equal sequences move as one group."""
    room: list[list] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count, free = int(left[length]), length
        while count:
            while free <= capacity and not room[free]:
                free += 1
            if free > capacity:
                each = min(count, capacity // length)
                sequences = count // each
                room[capacity - each * length].append((sequences, ((length, each),)))
                count -= sequences * each
                free = length
                continue
            sequences, held = room[free].pop()
            each = min(free // length, count)
            filled = min(sequences, count // each)
            if sequences > filled:
                room[free].append((sequences - filled, held))
            room[free - each * length].append((filled, (*held, (length, each))))
            count -= filled * each
            if free - each * length >= length:
                free = length
    return [group for groups in room for group in groups]


def places(plan: list[tuple[int, tuple]]) -> np.ndarray:
    """Columns length, first rank, first sequence, copies per sequence; sorted by length and rank."""
    rows, sequence, next_rank = [], 0, {}
    for sequences, held in plan:
        for length, copies in held:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, sequence, copies))
            next_rank[length] = rank + sequences * copies
        sequence += sequences
    return np.array(sorted(rows), "i8").reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Encode every whole text, append ``end_id`` and cut into pieces of at most ``capacity`` ids.

    Columns row, doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_file)
    names = [c.split()[0] for c in PIECES.split(", ")]

    def cut(batches):
        import pyarrow as pa

        for rows, ids, ends in encoded_texts(batches, vocabulary, end_id):
            sizes = np.diff(ends)
            pieces = -(-sizes // capacity)
            text = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[text] - start)
            cuts = np.append(ends[text] + start, ends[-1])
            sums = [zlib.crc32(ids[a:z]) for a, z in zip(cuts, cuts[1:])]
            columns = [rows.column("row").take(pa.array(text)), rows.column("doc_id").take(pa.array(text)),
                       pa.array(piece.astype("i4")), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype("i4")), pa.array(ids)))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    # Scanned once: the numbers are stored with the pieces.
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.monotonically_increasing_id().alias("row"))
    return source.mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a stored table with row, piece, length) plus sequence_id and offset.

    Pieces are ranked within their length over shards, so a length that very many documents
    share is spread over tasks. The histogram has at most ``capacity`` rows.
    """
    spark = pieces.sparkSession
    sharded = pieces.select("row", "piece", "length",
                            F.pmod(F.xxhash64("row", "piece"), F.lit(SHARDS)).alias("shard"))
    counts = written(sharded.groupBy("length", "shard").count(), "length-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = spark.sparkContext.broadcast(places(plan_sequences(histogram, capacity)))
    before = W.partitionBy("length").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("length", "shard",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    in_shard = F.row_number().over(W.partitionBy("length", "shard").orderBy("row", "piece"))
    ranked = (sharded.withColumn("at", in_shard - 1).join(offsets, ["length", "shard"])
              .select("row", "piece", "length", (F.col("first") + F.col("at")).alias("rank")))

    def placed(batches):
        import pyarrow as pa

        length, first, sequence, copies = table.value.T
        keys = (length << 48) + first
        for rows in batches:
            rank = rows.column("rank").to_numpy()
            at = np.searchsorted(keys, (rows.column("length").to_numpy() << 48) + rank, "right") - 1
            found = sequence[at] + (rank - first[at]) // copies[at]
            yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("piece"), rows.column("length"),
                                              pa.array(found)], ["row", "piece", "length", "sequence_id"])

    dealt = ranked.mapInArrow(placed, "row long, piece int, length long, sequence_id long")
    inside = W.partitionBy("sequence_id").orderBy(F.desc("length"), "row", "piece").rowsBetween(
        W.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(inside), F.lit(0).cast("long"))
    return pieces.join(dealt.withColumn("offset", offset).drop("length"), ["row", "piece"])


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
                     with_ids: bool = False) -> DataFrame:
    """One row per piece of ``docs``: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    A NULL or empty text is one piece of just the end id.
    """
    pieces = written(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids), "token-pieces")
    return packed(pieces, capacity).drop("row")
