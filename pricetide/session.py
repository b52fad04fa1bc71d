"""Session-level helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Version of the layout of written outputs; a new layout never reads an old one.
OUTPUT_LAYOUT = 3

# Row bound under which a side table may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used when set. Only a
    local-mode session without that setting gets a fresh folder of its own,
    since there the local disk is the cluster's only disk.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster "
            "(for example on HDFS or an object store)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the written outputs of jobs over the tables in ``tables_dir``.

    It sits next to the checkpoint folder (the shared folder the cluster names)
    and is keyed by the input's full address, so runs over different inputs never
    share outputs.
    """
    base = os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    located = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    tag = hashlib.sha1(located.encode()).hexdigest()[:12]
    return f"{base}/pricetide-output/v{OUTPUT_LAYOUT}/{tag}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is checked to be under ``limit``.

    Beyond the limit the frame is returned unchanged and the planner keeps a
    shuffled join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def rewrite_table(df: DataFrame, path: str, partitions: Sequence[str] = ("dataset",)) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read it back with the same columns and types.

    The whole table is replaced, so nothing stays of a partition that has no rows any more. Large
    partitions are written by several tasks. An empty result reads back as an empty table.
    """
    spread = df.hint("rebalance", *[F.col(c) for c in partitions])
    spread.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def written_once(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, written from ``df`` unless a complete one is there already.

    ``path`` must name the version of the input, so that it never holds old rows.
    """
    spark = df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
