"""Reading the request log as a stream, and windowed counts over it.

The log is read with the file source, so new Parquet files dropped into
the folder are picked up as they arrive.  Redelivered copies are removed by
streaming de-duplication on ``seq``; its state lives in the query's
checkpoint, so a restarted query neither loses nor double counts a request.
Windows use the request time ``ts``; no watermark is set because late rows
must still count in their own window however late they arrive.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.body import DIGITS, field, parse_body, whole_number, is_array
from tavola.schema import REQUEST_LOG_SCHEMA
from tavola.session import checkpoint_dir


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log (a Parquet file or folder of files) as a streaming DataFrame."""
    reader = spark.readStream.schema(REQUEST_LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def request_rate_by_route(log: DataFrame) -> DataFrame:
    """Requests and signed-in requests per route and five-minute window of request time."""
    unique = log.dropDuplicates(["seq"])
    return (unique.groupBy("route", F.window("ts", "5 minutes"))
            .agg(F.count("*").alias("requests"), F.count("actor").alias("signed_in"))
            .select("route", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "requests", "signed_in"))


def windowed_order_placements(log: DataFrame) -> DataFrame:
    """Order requests per venue and hour of request time, with the items they carry."""
    orders = log.where(F.col("route") == "POST /orders").dropDuplicates(["seq"])
    v = parse_body(F.col("body"))
    items = F.try_variant_get(field(v, "items"), "$", "array<variant>")
    parsed = orders.select(
        "ts", whole_number(field(v, "restaurantId"), DIGITS).alias("restaurant_id"),
        F.when(is_array(field(v, "items")), F.size(items)).otherwise(F.lit(0)).alias("n_items"))
    return (parsed.where(F.col("restaurant_id").isNotNull())
            .groupBy("restaurant_id", F.window("ts", "1 hour"))
            .agg(F.count("*").alias("requests"), F.sum("n_items").cast("bigint").alias("items"))
            .select("restaurant_id", F.col("window.start").alias("window_start"), "requests", "items"))


def stream_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a stream's checkpoint and output under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run streaming jobs")
    return os.path.join(base, "tavola-streams", f"{name}-{uuid.uuid4().hex}")


def run_to_table(aggregate: DataFrame, folder: str, available_now: bool = True):
    """Run a streaming aggregate until the input is drained; keep its latest result in ``folder``.

    Complete mode re-emits the whole (small) aggregate each micro-batch and
    the batch overwrites ``<folder>/result``, so replaying a batch after a
    restart writes the same result again.
    """
    out = os.path.join(folder, "result")

    def write(batch: DataFrame, epoch_id: int):
        batch.write.mode("overwrite").parquet(out)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination() if available_now else None
    return query, out
