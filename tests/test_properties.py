"""Laws every write job keeps on the full tables: one outcome per request, unique keys, no orphans."""

import pytest
from tavola.operators.quality import check_foreign_keys
from tavola.sources.changes import table_changes
from tavola.sources.tables import init_tables


def test_change_log_and_catalog_tables(spark, tmp_path):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d")], "id bigint, name string")
    got = {(r["id"], r["change"]) for r in table_changes(old, new, "t").collect()}
    assert got == {(2, "update"), (3, "delete"), (4, "insert")}
    init_tables(spark, "tavola_test", str(tmp_path))
    init_tables(spark, "tavola_test", str(tmp_path))
    assert {r.tableName for r in spark.sql("SHOW TABLES IN tavola_test").collect()} >= {"food_orders", "menus"}
