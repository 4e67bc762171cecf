import os
import tempfile

from pyspark.sql import functions as F

from tavola.sources.export import order_json
from tavola.sources.tables import (read_jdbc_table, read_table, read_tables, write_jdbc_rows,
                                   write_tables)
from tests.builders import dish, line, order, restaurant, tables, user


def test_parquet_round_trip(spark, sf001):
    t = read_tables(spark, sf001)
    target = tempfile.mkdtemp(prefix="tavola-rt-")
    write_tables(t, target, names=["menus", "dishes"])
    for name in ("menus", "dishes"):
        a = sorted(map(tuple, getattr(t, name).collect()))
        b = sorted(map(tuple, read_table(spark, target, name).collect()))
        assert a == b


def test_jdbc_round_trip_in_process_derby(spark, sf001):
    # An embedded, in-memory database private to this process; no server or port.
    url = "jdbc:derby:memory:tavola;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    menus = read_table(spark, sf001, "menus").select("id", "name", "restaurant_id")
    write_jdbc_rows(menus, url, "MENUS", props)
    back = read_jdbc_table(spark, url, "MENUS", num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, menus.collect()))


def test_order_documents_keep_nulls_and_two_decimals(spark):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(4, "a@x.test")],
               dishes=[dish(10, 1, "3500.00", name="Paella")],
               food_orders=[order(1, 4, 1, "7000.00"), order(2, 4, 1, "-2")],
               order_lines=[line(5, 1, 10, 2, "3500.00")])
    docs = {r["id"]: r["document"] for r in order_json(t).collect()}
    assert '"total":"7000.00"' in docs[1] and '"subtotal":"7000.00"' in docs[1]
    assert '"total":"-2.00"' in docs[2] and '"items":[]' in docs[2]
    assert '"dish_name":"Paella"' in docs[1] and '"created_at":"2024-01-01T00:00:00' in docs[1]
