"""Persisting an operator's result: inserted, changed and deleted rows merged by id.

Parquet files cannot be updated in place, so a merge writes a new version
of each changed table.  ``table_changes`` states what differs between two
versions -- the change log a downstream copy of the tables would apply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.operators.result import Result
from tavola.sources.tables import Tables, write_tables

#: What rows to merge have besides the table's columns.
CHANGE_FIELDS = [T.StructField("deleted", T.BooleanType())]


def rows_to_merge(ids: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` with the given ``id``; those that it doesn't have are marked as ``deleted``."""
    found = table.withColumn("deleted", F.lit(False))
    return ids.join(found, "id", "left").select(*table.columns, F.coalesce("deleted", F.lit(True)).alias("deleted"))


def apply_changes(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with rows from ``rows_to_merge`` merged in by id.  Doing so again changes nothing."""
    return table.join(rows.select("id"), "id", "left_anti").select(*table.columns).unionByName(rows.where("NOT deleted").drop("deleted"))


def _row_hash(df: DataFrame):
    # The hash skips nulls, so which columns are null goes in as well.
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def table_changes(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """Rows inserted, updated or deleted between two versions of a table, by ``id``.

    One full outer join on ``id`` of the two versions' row hashes (the
    shuffle carries two longs per row); rows equal in both are dropped.
    """
    o = old.select("id", _row_hash(old).alias("_old"))
    n = new.select("id", _row_hash(new.select(*old.columns)).alias("_new"))  # the hash depends on the order of columns
    j = o.join(n, "id", "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("insert"))
              .when(F.col("_new").isNull(), F.lit("delete"))
              .when(F.col("_old") != F.col("_new"), F.lit("update")))
    return j.select(F.lit(name).alias("table_name"), "id", change.alias("change")).where("change IS NOT NULL")


def all_changes(before: Tables, result: Result) -> DataFrame:
    """Change log of an operator's result; tables that only gained rows aren't compared."""
    def changes(name: str) -> DataFrame:
        if name in result.added:
            return result.added[name].select(F.lit(name).alias("table_name"), "id", F.lit("insert").alias("change"))
        return table_changes(getattr(before, name), getattr(result.tables, name), name)

    return reduce(DataFrame.unionByName, map(changes, result.changed))


def merge_tables(stored: Tables, result: Tables, names, target: str) -> None:
    """Write the stored tables with the result's rows merged in by id.

    Rows whose id the result no longer holds are deleted, new ids inserted
    and changed rows replaced; unchanged tables are written as they are.
    """
    merged = stored.replace(**{n: getattr(result, n) for n in names})
    write_tables(merged, target)
