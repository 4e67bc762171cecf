"""Applying logged requests as they arrive, batch by batch, restartably.

Each micro-batch is handled by ``foreachBatch``.  Batch *n* reads the
stored tables plus what batches before *n* appended, and overwrites only its
own output folder (``batch=<n>``), so a batch replayed after a restart
produces the same rows again instead of adding them twice.  Requests already
answered by an earlier batch (redelivered copies) are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tavola.operators.ids import next_id
from tavola.operators.orders import place_orders
from tavola.plans.replay import reachable, replay
from tavola.schema import OUTCOME_SCHEMA, TABLE_NAMES, TABLE_SCHEMAS
from tavola.sources.changes import CHANGE_FIELDS, apply_changes
from tavola.sources.requests import requests_for
from tavola.sources.tables import Tables, read_tables

ROUTED_OUTCOME_SCHEMA = T.StructType(OUTCOME_SCHEMA.fields + [T.StructField("route", T.StringType()), T.StructField("total", T.DecimalType(10, 2))])
NEXT_ID_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("next_id", T.LongType())])


def list_batches(spark: SparkSession, path: str):
    """Ids of the completely written ``batch=<n>`` sub-folders under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    folders = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("batch=")]
    return sorted(int(f.getName().split("=", 1)[1]) for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def _appended(spark: SparkSession, folder: str, name: str, schema, before_epoch: int) -> DataFrame:
    path = os.path.join(folder, name)
    batches = [b for b in list_batches(spark, path) if b < before_epoch]
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(path, f"batch={b}") for b in batches]
    return spark.read.schema(schema).parquet(*paths)


def _write_batch(df: DataFrame, folder: str, name: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, name, f"batch={epoch_id}"))


def tables_after(spark: SparkSession, source: str, folder: str, before_epoch: int) -> Tables:
    """The stored tables plus rows appended by batches before ``before_epoch``."""
    t = read_tables(spark, source)
    return t.replace(
        food_orders=t.food_orders.unionByName(
            _appended(spark, folder, "food_orders", TABLE_SCHEMAS["food_orders"], before_epoch)),
        order_lines=t.order_lines.unionByName(
            _appended(spark, folder, "order_lines", TABLE_SCHEMAS["order_lines"], before_epoch)))


def place_orders_batch(spark: SparkSession, source: str, folder: str, batch: DataFrame, epoch_id: int,
                       atomic: bool = False) -> None:
    """Place the order requests of one micro-batch and write its new rows and outcomes."""
    t = tables_after(spark, source, folder, epoch_id)
    done = _appended(spark, folder, "outcomes", OUTCOME_SCHEMA, epoch_id).select("seq")
    req = requests_for(batch, "POST /orders").join(done, "seq", "left_anti")
    result = place_orders(t, req, atomic=atomic)
    for name, rows in result.added.items():
        _write_batch(rows, folder, name, epoch_id)
    _write_batch(result.outcomes, folder, "outcomes", epoch_id)


def stream_place_orders(spark: SparkSession, log: DataFrame, source: str, folder: str,
                        available_now: bool = True):
    """Place order requests from a streaming log; outputs go to ``folder``.

    Returns the streaming query.  ``<folder>/outcomes``, ``food_orders``
    and ``order_lines`` hold one sub-folder per micro-batch.
    """
    def handle(batch: DataFrame, epoch_id: int):
        place_orders_batch(spark, source, folder, batch, epoch_id)

    writer = (log.where(F.col("route") == "POST /orders").writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_outcomes(spark: SparkSession, folder: str, routed: bool = False) -> DataFrame:
    """All outcomes written by a stream's batches."""
    schema = ROUTED_OUTCOME_SCHEMA if routed else OUTCOME_SCHEMA
    return _appended(spark, folder, "outcomes", schema, 1 << 62)


def current_tables(spark: SparkSession, source: str, folder: str, before_epoch: int | None = None) -> Tables:
    """The stored tables with the changes of all finished batches, or of those before ``before_epoch``.

    A batch is finished once its outcomes are written, which it does last.
    """
    if before_epoch is None:
        before_epoch = max(list_batches(spark, os.path.join(folder, "outcomes")), default=-1) + 1
    t = read_tables(spark, source)

    def current(name: str) -> DataFrame:
        schema = T.StructType(TABLE_SCHEMAS[name].fields + CHANGE_FIELDS + [T.StructField("batch", T.LongType())])
        written = _appended(spark, folder, f"changes/{name}", schema, before_epoch)
        row = F.struct(*[c for c in schema.names if c != "batch"])
        latest = written.groupBy(F.col("id").alias("_id")).agg(F.max_by(row, "batch").alias("row")).select("row.*")
        return apply_changes(getattr(t, name), latest)

    return t.replace(**{name: current(name) for name in TABLE_NAMES}) if before_epoch else t


def ingest_batch(spark: SparkSession, source: str, folder: str, batch: DataFrame, epoch_id: int) -> None:
    """Apply one micro-batch of requests of all routes; write the rows that it changed and its outcomes.

    The tables are those that were stored plus the changes of earlier batches, so a batch that is
    repeated after a stop writes the same files again.  Of the largest tables, only rows that
    the batch can reach take part.  Ids of deleted rows are never given again, so the results
    don't depend on where the log is cut into batches.
    """
    t = current_tables(spark, source, folder, epoch_id)
    done = _appended(spark, folder, "outcomes", ROUTED_OUTCOME_SCHEMA, epoch_id).select("seq")
    fresh = batch.join(done, "seq", "left_anti")
    used = _appended(spark, folder, "next_ids", NEXT_ID_SCHEMA, epoch_id).groupBy("table_name").agg(F.max("next_id"))
    first_ids = dict(map(tuple, used.collect())) or {name: next_id(table) for name, table in t.items()}
    result = replay(reachable(t, fresh), fresh, first_ids)
    for name in TABLE_NAMES:
        _write_batch(result.row_changes(name).withColumn("batch", F.lit(epoch_id).cast("long")), folder, f"changes/{name}", epoch_id)
    carried = spark.createDataFrame(list(first_ids.items()), NEXT_ID_SCHEMA)
    _write_batch(result.next_ids().where("next_id IS NOT NULL").unionByName(carried), folder, "next_ids", epoch_id)
    _write_batch(result.outcomes, folder, "outcomes", epoch_id)


def ingest_request_stream(spark: SparkSession, log: DataFrame, source: str, folder: str,
                          available_now: bool = True):
    """Apply requests of all routes as they arrive; changed rows and outcomes go to ``folder``.

    ``current_tables`` reads the tables as of the last finished batch.
    """
    def handle(batch: DataFrame, epoch_id: int):
        ingest_batch(spark, source, folder, batch, epoch_id)

    writer = (log.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
