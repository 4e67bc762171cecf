import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tavola.operators import orders
from tavola.sources.requests import requests_for
from tavola.sources.tables import read_request_log, read_tables
from tavola.streaming import apply, log_stream


def _split_log(spark, sf001, folder, parts=3):
    """Copy the log into several files so the stream sees several micro-batches."""
    log = read_request_log(spark, sf001).where(F.col("route") == "POST /orders")
    bounds = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"request_log-{i}.parquet"))
    return os.path.join(folder, "request_log-*.parquet", "*.parquet")


def test_stream_places_orders_like_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="tavola-stream-")
    path = _split_log(spark, sf001, scratch)
    out = os.path.join(scratch, "out")
    stream = log_stream.read_log_stream(spark, path, max_files_per_trigger=1)
    apply.stream_place_orders(spark, stream, sf001, out)
    got = sorted(map(tuple, apply.read_outcomes(spark, out).collect()))
    batch = orders.place_orders(read_tables(spark, sf001),
                                requests_for(read_request_log(spark, sf001), "POST /orders")).outcomes
    want = sorted(map(tuple, batch.collect()))
    assert got == want
    # A restart over the same checkpoint adds nothing.
    apply.stream_place_orders(spark, log_stream.read_log_stream(spark, path, 1), sf001, out)
    assert apply.read_outcomes(spark, out).count() == len(want)
    shutil.rmtree(scratch)


def test_request_rate_counts_each_seq_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="tavola-rate-")
    stream = log_stream.read_log_stream(spark, os.path.join(sf001, "request_log.parquet*"))
    _, result = log_stream.run_to_table(log_stream.request_rate_by_route(stream), scratch)
    total = spark.read.parquet(result).agg(F.sum("requests")).first()[0]
    assert total == read_request_log(spark, sf001).select("seq").distinct().count()
    shutil.rmtree(scratch)
