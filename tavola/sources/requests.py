"""Turning the raw request log into typed requests.

The log holds one row per HTTP request as delivered: redelivered copies
repeat a ``seq``.  Requests are filtered by route first (the filter reaches
the Parquet scan), collapsed to one row per ``seq``, and their path and JSON
body are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.body import (body_is_ok, body_keys, parse_body,
                                   whole_number_text)


def dedupe_request_log(log: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered copies are identical, so any one is kept.

    Idempotent: running it on its own output changes nothing.
    """
    return log.dropDuplicates(["seq"])


def _path_without_query(path):
    return F.regexp_replace(path, r"\?.*$", "")


def path_id(path):
    """The last path segment as a whole number, else null."""
    last = F.regexp_extract(_path_without_query(path), r"([^/]*)$", 1)
    return whole_number_text(last)


def path_menu_id(path):
    """The segment after ``/menus/`` on dish routes, as a whole number."""
    seg = F.regexp_extract(_path_without_query(path), r"^/menus/([^/]+)/dishes", 1)
    return whole_number_text(seg)


def query_restaurant_id(path):
    """The ``restaurantId`` query value of ``GET /menus``, as a whole number."""
    value = F.regexp_extract(path, r"[?&]restaurantId=([^&#]*)", 1)
    return whole_number_text(value)


def requests_for(log: DataFrame, routes=None) -> DataFrame:
    """Requests of the given routes, one per ``seq``, with parsed parts.

    Adds ``v`` (the body as a VARIANT, null unless a JSON object),
    ``body_ok`` (null, empty or object), ``path_id`` and ``menu_id``.
    """
    if routes is not None:
        routes = [routes] if isinstance(routes, str) else list(routes)
        log = log.where(F.col("route").isin(routes))
    log = dedupe_request_log(log).withColumn("v", parse_body(F.col("body")))
    return log.select(
        "seq", "ts", "method", "route", "path", "actor", "body", "v",
        body_is_ok(F.col("body"), F.col("v")).alias("body_ok"),
        path_id(F.col("path")).alias("path_id"),
        path_menu_id(F.col("path")).alias("menu_id"),
    )


def read_requests(log: DataFrame, routes=None) -> DataFrame:
    """One typed row per request: ids from the path, body checks and keys.

    ``status`` is 400 for a malformed body (truncated, single-quoted, not an
    object) and null otherwise; ``keys`` lists the body's top-level keys,
    sorted, so a key holding JSON null still shows as present.
    """
    if routes is not None:
        routes = [routes] if isinstance(routes, str) else list(routes)
        log = log.where(F.col("route").isin(routes))
    log = dedupe_request_log(log)
    ok = body_is_ok(F.col("body"))
    return log.select(
        "seq", "ts", "route", "actor",
        path_id(F.col("path")).alias("path_id"),
        F.when(F.col("route").contains("/dishes"), path_menu_id(F.col("path"))).alias("menu_id"),
        F.when(F.col("route") == "GET /menus", query_restaurant_id(F.col("path")))
        .alias("query_restaurant_id"),
        ok.alias("body_ok"),
        F.when(~ok, F.lit(400)).cast("int").alias("status"),
        body_keys(F.col("body")).alias("keys"),
    )
