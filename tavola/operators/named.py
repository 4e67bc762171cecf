"""Rows of large tables that requests name by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.session import cut_lineage

#: Most ids that are sent to all tasks (some 16 MB); beyond that, both sides are shuffled.
MOST_SENT = 1_000_000


def named_ids(ids: DataFrame) -> DataFrame:
    """Different ids of a one-column table, counted, and to be sent to all tasks if they are few."""
    ids = cut_lineage(ids.toDF("_named").where("_named IS NOT NULL").distinct())
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def rows_named(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` is among ``named_ids``.

    If the ids are few, all other rows are dropped where the table is read, so that later joins
    shuffle only these.
    """
    return table.join(ids, F.col(column) == F.col("_named"), "left_semi")
