"""Tables stored in ranges of ids, so that a change rewrites only the ranges that it falls in.

``<target>/<table>.parquet`` has one folder per range.  A deleted row stays as an id marked
``deleted``, because Spark replaces folders that get rows and leaves the others alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.schema import TABLE_NAMES, TABLE_SCHEMAS
from tavola.session import cut_lineage
from tavola.sources.changes import CHANGE_FIELDS
from tavola.sources.tables import Tables

IDS_PER_RANGE = 1_000_000


def _write(rows: DataFrame, name: str, target: str, ids_per_range: int) -> None:
    (rows.withColumn("id_range", F.floor(F.col("id") / ids_per_range)).repartition("id_range").sortWithinPartitions("id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(os.path.join(target, f"{name}.parquet")))


def _read(spark: SparkSession, name: str, target: str) -> DataFrame:
    schema = T.StructType(TABLE_SCHEMAS[name].fields + CHANGE_FIELDS + [T.StructField("id_range", T.LongType())])
    return spark.read.schema(schema).parquet(os.path.join(target, f"{name}.parquet"))


def write_ranges(tables: Tables, target: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Store whole tables in a new folder."""
    for name, table in tables.items():
        _write(table.withColumn("deleted", F.lit(False)), name, target, ids_per_range)


def read_ranges(spark: SparkSession, target: str) -> Tables:
    return Tables(**{name: _read(spark, name, target).where("NOT deleted").select(*TABLE_SCHEMAS[name].names) for name in TABLE_NAMES})


def merge_ranges(rows: dict[str, DataFrame], target: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge changed rows (``rows_to_merge``, by table name) into tables stored by ``write_ranges``.

    The ids per range must be the same.  Merging the same rows again changes nothing, so a merge that
    was interrupted can be repeated.
    """
    for name, changed in rows.items():
        changed = cut_lineage(changed)
        hit = [r[0] for r in changed.select(F.floor(F.col("id") / ids_per_range)).distinct().collect()]
        if hit:
            stored = _read(changed.sparkSession, name, target).where(F.col("id_range").isin(hit)).drop("id_range")
            _write(cut_lineage(stored.join(changed.select("id"), "id", "left_anti").unionByName(changed)), name, target, ids_per_range)
