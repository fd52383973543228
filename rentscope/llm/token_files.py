"""Token ids of a corpus as ORC files in document order.

ORC stores the id lists run-length encoded in stripes that tasks read in
parallel. Row indexes and Bloom filters on ``doc_id`` let a reader that looks for
some documents skip the other stripes and row groups.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rentscope.llm.tokens import encoded_texts, load_vocabulary

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending doc_id order.

    A NULL or empty text is just the end id. NULL doc_ids come first; rows that share an id
    stand together.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_file)

    def encoded(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        at, part = 0, TaskContext.get().partitionId()
        for rows, ids, ends in encoded_texts(batches, vocabulary, end_id):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(rows.num_rows, part, "i4")), pa.array(at + ends[:-1]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype("i4")), pa.array(ids))],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            at += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(encoded, SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids of files written above."""
    rows = spark.read.schema(SCHEMA).orc(path)
    # One row per written file; only the small columns are read for it.
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = W.partitionBy(F.lit(1)).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids`` replaced by ``ids_crc32`` over the ids as unsigned 32-bit integers."""
    others = [c for c in tokens.columns if c != "ids"]

    def summed(batches):
        import pyarrow as pa

        for rows in batches:
            lists = rows.column("ids")
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in others] + [pa.array(sums, pa.int64())],
                                             [*others, "ids_crc32"])

    return tokens.select(*others, "ids").mapInArrow(
        summed, ", ".join(f"{c} {tokens.schema[c].dataType.simpleString()}" for c in others) + ", ids_crc32 long")
