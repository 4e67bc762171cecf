"""Lookups by key, nested catalogs, status changes and the change log, on rows built for each case."""

import datetime as dt

from pyspark.sql import functions as F

from tavola.operators import orders, quality, reads
from tavola.plans import jobs
from tavola.sources.changes import all_changes, merge_tables
from tavola.sources.requests import requests_for
from tavola.sources.tables import read_tables
from tavola.streaming import log_stream
from tests.builders import T0, actor, dish, line, log, menu, order, request, restaurant, statuses, tables, user

ORDER = "POST /orders"


def keys(spark, *values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"key {type_}")


def test_venues_and_accounts_by_key(spark):
    t = tables(spark, restaurants=[restaurant(1, "Casa"), restaurant(2, "Mar")], app_users=[user(1, "A@x.test"), user(2, "b@x.test")])
    by_id = {r.key: (r.found, r.name) for r in reads.restaurants_by_id(t, keys(spark, 2, 2, 9, type_="bigint")).collect()}
    assert by_id == {2: (True, "Mar"), 9: (False, None)}
    assert sorted(map(tuple, reads.restaurants_by_name(t, keys(spark, "Casa", "casa")).collect())) == [("Casa", 1), ("casa", None)]
    found = reads.users_by_email(t, keys(spark, "a@x.test", "b@x.test")).collect()
    assert [(r.key, r.id) for r in found] == [("b@x.test", 2)]
    assert "password_hash" not in found[0].asDict()


def test_emails_that_differ_by_case(spark):
    t = tables(spark, app_users=[user(3, "A@x.test"), user(1, "a@x.test "), user(2, "b@x.test")])
    assert [tuple(r) for r in quality.email_case_collisions(t).collect()] == [("a@x.test", 2, [1, 3])]


def test_catalogs_nest_menus_and_dishes_in_order(spark):
    t = tables(spark, restaurants=[restaurant(1), restaurant(2)], menus=[menu(2, 1), menu(1, 1)], dishes=[dish(5, 1), dish(4, 1)])
    nested = {r[0]: r for r in reads.menu_catalog_documents(t).collect()}
    menus = next(v for v in nested[1] if isinstance(v, list))
    assert [(m.id, [d.id for d in m.dishes]) for m in menus] == [(1, [4, 5]), (2, [])]


def test_the_last_status_change_of_an_order_holds(spark):
    t = tables(spark, food_orders=[order(1, 1, 1), order(2, 1, 1)])
    later = [T0 + dt.timedelta(days=n) for n in range(5)]
    changes = [(1, later[1], 1, "ready"), (2, later[2], 1, "cancelled"), (3, later[3], 9, "ready"), (4, later[4], 1, "x" * 21)]
    result = orders.set_order_status(t, spark.createDataFrame(changes, "seq long, ts timestamp_ntz, id long, status string"))
    assert statuses(result) == {1: 200, 2: 200, 3: 404, 4: 500}
    assert {r.id: (r.status, r.updated_at) for r in result.tables.food_orders.collect()} == {1: ("cancelled", later[2]), 2: ("pending", T0)}


def order_request(seq, venue, *dishes):
    return request(seq, ORDER, "/orders", actor(1), {"restaurantId": venue, "items": [{"dishId": d, "quantity": 1} for d in dishes]},
                   T0 + dt.timedelta(minutes=25 * seq))


def test_orders_per_venue_and_hour(spark):
    placed = log(spark, order_request(0, 1, 1, 2), order_request(1, 1, 1), order_request(1, 1, 1), order_request(3, 1, 1), order_request(2, 2))
    got = {(r.restaurant_id, r.window_start): (r.requests, r["items"]) for r in log_stream.windowed_order_placements(placed).collect()}
    assert got == {(1, T0): (2, 3), (1, T0 + dt.timedelta(hours=1)): (1, 1), (2, T0): (1, 0)}


def test_placing_orders_returns_only_the_new_rows_to_append(spark):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(1, "a@x.test")], menus=[menu(1, 1)], dishes=[dish(1, 1)],
               food_orders=[order(7, 1, 1)], order_lines=[line(3, 7, 1)])
    result = orders.place_orders(t, requests_for(log(spark, order_request(1, 1, 1, 1)), ORDER))
    assert {name: sorted(r.id for r in rows.collect()) for name, rows in result.added.items()} == {"food_orders": [8], "order_lines": [4, 5]}
    assert sorted(map(tuple, all_changes(t, result).collect())) == [("food_orders", 8, "insert"), ("order_lines", 4, "insert"), ("order_lines", 5, "insert")]


def test_a_merge_inserts_updates_to_null_and_deletes(spark, tmp_path):
    stored = tables(spark, menus=[menu(1, 1, description="old"), menu(2, 1), menu(3, 1)])
    after = stored.replace(menus=tables(spark, menus=[menu(1, 1), menu(3, 1), menu(4, 1)]).menus)
    merge_tables(stored, after, ["menus"], str(tmp_path / "merged"))
    merged = read_tables(spark, str(tmp_path / "merged"))
    assert {r.id: r.description for r in merged.menus.collect()} == {1: None, 3: None, 4: None}


def test_planning_jobs_take_repeated_rows_and_nulls(spark, data_root):
    odd = f"{data_root}/odd"
    assert jobs.forecast_daily_orders(spark, odd).where(F.col("forecast").isNull() | (F.col("forecast") < 0)).count() == 0
    merged = jobs.merge_duplicate_accounts(spark, odd).collect()
    assert len({r.old_id for r in merged}) == len(merged) and all(r.kept_id < r.old_id for r in merged)
