"""Session settings and shared output locations.

Jobs never pick a machine-local folder on their own: outputs and lineage
cuts go under ``rentscope.output.dir`` when set, else under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session; chosen for large shuffles with skewed keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (seen review ids, per-listing counts) kept in RocksDB on local disk
    # and checkpointed, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Spark deletes a query's shuffle files when the query ends, not when its frames are collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "rentscope", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    value = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs")
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: rentscope.output.dir or <checkpoint dir>/rentscope."""
    return (_conf(spark, "rentscope.output.dir") or checkpoint_dir(spark) + "/rentscope").rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder of the jobs run over one input folder.

    Reruns over the same input write to the same place and replace it.
    """
    norm = os.path.normpath(str(data_dir))
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{output_root(spark)}/{safe}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark) + "/rentscope-lineage")
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run's intermediate files, under the shared output root."""
    return f"{output_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Session setting ``key`` has ``value`` inside the block and its earlier value afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new scratch folder and read it back.

    Cuts the lineage: later jobs read the files, which outlive lost executors, instead of
    computing ``df`` again, and the shuffle files behind it are freed at once. The folder is left for the caller's clean-up of the scratch root.
    """
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting holds for frames made while it is set.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
