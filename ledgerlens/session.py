"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), UTC time, no UI server, and
# sessions of streamed events merged before the shuffle, for users with many.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use other session settings inside a ``with`` block, then the earlier ones again."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir() or path
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# Rows that one task should hold at once; well-compressed files have many more in a split.
ROWS_PER_TASK = 1_000_000


def evenly_dealt(df: DataFrame) -> DataFrame:
    """The same rows in partitions of about ``ROWS_PER_TASK`` at most.

    For steps that keep a whole partition in memory or in a cache. A table that
    fits one such partition stays as it is.
    """
    parts = df.count() // ROWS_PER_TASK + 1
    return df if parts == 1 else df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism))


OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written results.

    Under ``spark.ledgerlens.output.dir`` when set, else under the shared
    checkpoint folder; each call gets a new sub-folder, so runs never
    overwrite each other.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
