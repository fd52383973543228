"""Near duplicates by SimHash fingerprints and a one-level index in Gray order.

Two fingerprints that differ in few bits agree in whole blocks of bits: with
``max_bits + 2`` blocks, in at least two. Each distinct fingerprint is therefore
listed under every pair of blocks. Under a key the fingerprints are sorted by
Gray rank, which puts similar bit patterns side by side, and cut into leaves. A
leaf's node holds the bits that all its members share; two nodes whose shared
bits already differ in more than ``max_bits`` places are never opened. The sort
deals out ranges, so a key with very many fingerprints is spread over tasks, and
leaves are compared in pairs, never as one group. Of the links found between two
leaves only as many are kept as hold their members together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tokens import texts_of
from rentscope.llm.words import numbered, stored, without_rows
from rentscope.operators.components import connected_components
from rentscope.session import written

SHINGLE_WORDS = 3
MAX_BITS = 2
LEAF = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the lower-cased (A-Z) word shingles, each as often as it occurs.

    A bit is set when more than half the shingles' XXH64 hashes have it. A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), [-1]
    for word in words:
        ends.append(ends[-1] + 1 + len(word))
    last = max(1, len(words) - shingle_words + 1)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a + 1:b], SEED) for a, b in
                       zip(ends[:last], ends[min(shingle_words, len(words)):])], "<u8")
    set_bits = np.zeros(64, "i8")
    for at in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view("u1"), bitorder="little")
        set_bits += bits.reshape(-1, 64).sum(0, dtype="i8")
    return int(np.packbits(2 * set_bits > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """row, doc_id, fingerprint (a signed long) of every whole text."""
    def hashed(batches):
        import pyarrow as pa

        for rows, texts in texts_of(batches):
            values = pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), values],
                                             ["row", "doc_id", "fingerprint"])

    return (numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "row")
            .mapInArrow(hashed, "row long, doc_id long, fingerprint long"))


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in the reflected Gray code, as a long that sorts the same way."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def leaves(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Index nodes over ``distinct`` fingerprints: slot, key, node, mask, pattern, members."""
    bounds = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [sum(1 << b for b in range(a, z)) for a, z in zip(bounds, bounds[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])
    listed = (distinct.select("fingerprint", gray_rank(F.col("fingerprint")).alias("rank"), F.explode(keys).alias("k"))
              .select("k.slot", "k.key", "rank", "fingerprint")
              .repartitionByRange("slot", "key", "rank").sortWithinPartitions("slot", "key", "rank"))

    def cut(batches):
        import pyarrow as pa

        for rows in batches:
            slot, key, rank, bits = (rows.column(c).to_numpy() for c in ("slot", "key", "rank", "fingerprint"))
            if not len(slot):
                continue
            new = np.r_[True, (slot[1:] != slot[:-1]) | (key[1:] != key[:-1])]
            starts = np.flatnonzero(new)
            place = np.arange(len(slot)) - starts[np.cumsum(new) - 1]
            first = np.flatnonzero(place % LEAF == 0)
            ones, zeros = np.bitwise_and.reduceat(bits, first), np.bitwise_and.reduceat(~bits, first)
            members = pa.ListArray.from_arrays(pa.array(np.r_[first, len(slot)].astype("i4")), pa.array(bits))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[first]) for x in (slot, key, rank)] + [pa.array(ones | zeros), pa.array(ones), members],
                ["slot", "key", "node", "mask", "pattern", "members"])

    return listed.mapInArrow(cut, "slot int, key long, node long, mask long, pattern long, members array<long>")


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links at most ``max_bits`` apart that connect all that are linked between two leaves."""
    near = np.bitwise_count((left[:, None] ^ right[None, :]).view("u8")) <= max_bits
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for i, j in zip(*np.nonzero(near)):
        a, b = int(left[i]), int(right[j])
        if top(a) != top(b):
            root[top(a)] = top(b)
            kept.append((a, b))
    return kept


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) fingerprint pairs at most ``max_bits`` apart, enough to connect every such pair."""
    nodes = written(leaves(distinct, max_bits), "index-leaves")
    other = nodes.select("slot", "key", *[F.col(c).alias(f"{c}_b") for c in ("node", "mask", "pattern", "members")])
    shared = F.col("mask").bitwiseAND(F.col("mask_b"))
    differences = F.bit_count(F.col("pattern").bitwiseXOR(F.col("pattern_b")).bitwiseAND(shared))
    opened = nodes.join(other, ["slot", "key"]).where(
        (F.col("node") <= F.col("node_b")) & (differences <= max_bits)
        & ((F.col("node") < F.col("node_b")) | (F.size("members") > 1))).select("members", "members_b")

    def verified(batches):
        import pyarrow as pa

        for rows in batches:
            found = []
            one, two = rows.column("members"), rows.column("members_b")
            a, b = one.offsets.to_numpy(), two.offsets.to_numpy()
            x, y = one.values.to_numpy(), two.values.to_numpy()
            for i in range(rows.num_rows):
                found += close_pairs(x[a[i]:a[i + 1]], y[b[i]:b[i + 1]], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return opened.mapInArrow(verified, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: row, doc_id, fingerprint (16 hex digits), component_id, keep_row.

    component_id is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits (NULL only when no member has an id); keep_row is the row of a document with that id.
    Texts without words share fingerprint 0 and link like any other.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("row")),
        "distinct-fingerprints")
    labels = connected_components(near_links(distinct.select("fingerprint"), max_bits), "a", "b")
    grouped = written(distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                      .withColumn("component", F.coalesce("component", "fingerprint")), "labelled-fingerprints")
    best = written(grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row")),
        "components")
    known = written(grouped.select("fingerprint", "component").join(best, "component").drop("component"),
                    "fingerprint-components")
    return marked.join(known, "fingerprint").select(
        "row", "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "keep_row")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one document of each group left."""
    docs = stored(docs)
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = written(groups.where("row <> keep_row").select("row"), "dropped")
    return without_rows(docs, dropped)
