"""Typed scans and writes of the seven service tables."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession

from tavola.schema import REQUEST_LOG_SCHEMA, TABLE_NAMES, TABLE_SCHEMAS


@dataclasses.dataclass(frozen=True)
class Tables:
    """An immutable bundle of the seven service tables as DataFrames."""

    restaurants: DataFrame
    app_users: DataFrame
    menus: DataFrame
    dishes: DataFrame
    reservations: DataFrame
    food_orders: DataFrame
    order_lines: DataFrame

    def replace(self, **changed: DataFrame) -> "Tables":
        """A copy with some tables swapped for new DataFrames."""
        return dataclasses.replace(self, **changed)

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def _path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    schema = REQUEST_LOG_SCHEMA if name == "request_log" else TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(_path(source, name))


def read_tables(spark: SparkSession, source: str) -> Tables:
    """Scan the seven tables stored as ``<source>/<table>.parquet``.

    Scans are lazy: a job that touches two tables reads only those, and only
    the columns and row groups its plan needs.
    """
    return Tables(**{name: read_table(spark, source, name) for name in TABLE_NAMES})


def read_request_log(spark: SparkSession, source: str) -> DataFrame:
    """Scan the raw request log ``<source>/request_log.parquet``."""
    return read_table(spark, source, "request_log")


def read_request_logs(spark: SparkSession, source: str) -> DataFrame:
    """Scan all request logs in ``source``: ``request_log.parquet`` and those that continue it."""
    return spark.read.schema(REQUEST_LOG_SCHEMA).parquet(os.path.join(source, "request_log*.parquet"))


def read_jdbc_table(spark: SparkSession, url: str, name: str, num_partitions: int = 64,
                    properties: dict | None = None) -> DataFrame:
    """Read one table from a relational database, split into id ranges.

    The read is partitioned on the ``id`` primary key so that executors pull
    disjoint ranges in parallel instead of one connection reading it all.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(\"id\") AS lo, MAX(\"id\") AS hi FROM {name}) b",
                             properties=props).first()
    lo, hi = int(bounds[0] or 0), int(bounds[1] or 0)
    df = spark.read.jdbc(url, name, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=props)
    return df.toDF(*[c.lower() for c in df.columns])


def write_jdbc_rows(df: DataFrame, url: str, name: str, properties: dict | None = None) -> None:
    """Append new rows (for example an insert operator's accepted rows) to a database table."""
    df.write.jdbc(url, name, mode="append", properties=dict(properties or {}))


def write_tables(tables: Tables, target: str, names=None, mode: str = "overwrite") -> None:
    """Write tables as ``<target>/<table>.parquet``, sorted within files by id.

    ``target`` must be a new location: the inputs are read lazily, so writing
    over the folder they come from would destroy them mid-read.
    """
    for name in names or TABLE_NAMES:
        df = getattr(tables, name)
        df.sortWithinPartitions("id").write.mode(mode).parquet(_path(target, name))


def init_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the seven tables in a catalog database if they are absent.

    Safe to repeat: existing tables are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLE_NAMES:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)
        where = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet{where}")
