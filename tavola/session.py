"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import gc
import tempfile
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate results, named by ``spark.checkpoint.dir``.

    The setting is read from the session and handed to the SparkContext the first time it
    is needed.  Only a session in local mode may do without: it gets a temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tavola-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there.

    Later steps don't run its plan again, a lost executor loses nothing, and no rows stay
    cached that a later plan over the same files could pick up.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def split_by(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to the shared folder, split by the text in ``column``, and go on from there.

    Later steps that ask for one value read only the rows that have it.
    """
    spark, folder = df.sparkSession, f"{checkpoint_dir(df.sparkSession)}/by-{column}-{uuid4()}"
    df.write.partitionBy(column).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of plans that are no longer in use.

    It does so once Python and then the JVM have collected them as garbage, which may come too
    late for the disk.  A plan, its RDDs and their shuffles are found to be garbage one after the other.
    """
    for _ in range(5):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)  # Spark's cleaner works in the background


def reuse(df: DataFrame) -> DataFrame:
    """Decide once what several results of one operator are built from."""
    return cut_lineage(df)
