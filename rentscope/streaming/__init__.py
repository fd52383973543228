"""Structured Streaming versions of the incremental jobs.

Each job reads new Parquet files of a raw table as they land, keeps its
state in a checkpoint under the shared output folder, and writes a results
table from ``foreachBatch`` in a way that is idempotent per micro-batch, so
a restart after a stop neither loses nor double-counts rows.
"""
