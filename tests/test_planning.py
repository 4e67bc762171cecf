"""Demand forecasts and merged accounts; the other planning reports are compared with SQL."""

import datetime as dt

from pyspark.sql import functions as F

from tavola.operators import accounts, planning
from tavola.sources.tables import read_tables
from tests.builders import order, reservation, tables, user


def test_forecast_is_no_worse_than_the_average_and_uses_history_only(spark, sf001):
    t = read_tables(spark, sf001)
    rows = planning.forecast_daily_orders(t).collect()
    last = t.food_orders.agg(F.max(F.to_date("created_at"))).first()[0]
    start = last - dt.timedelta(days=27)
    daily = {(r.restaurant_id, r.day): r.n for r in t.food_orders.where("created_at IS NOT NULL")
             .groupBy("restaurant_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("n")).collect()}
    venues = {v for v, day in daily if day < start}
    assert len(rows) == len({(r.restaurant_id, r.day) for r in rows}) == 28 * len(venues)
    assert all(r.actual == daily.get((r.restaurant_id, r.day), 0) for r in rows)
    plain = {v: sum(n for (w, day), n in daily.items() if w == v and start - dt.timedelta(days=84) <= day < start) / 84 for v in venues}
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert error <= 1.02 * sum((plain[r.restaurant_id] - r.actual) ** 2 for r in rows)

    late = F.to_date("created_at") >= F.lit(start)
    moved = t.replace(food_orders=t.food_orders.withColumn("restaurant_id", F.when(late, F.lit(1)).otherwise(F.col("restaurant_id"))))
    assert ({(r.restaurant_id, r.day): round(r.forecast, 9) for r in planning.forecast_daily_orders(moved).collect()}
            == {(r.restaurant_id, r.day): round(r.forecast, 9) for r in rows})


def test_forecast_without_orders_is_empty(spark):
    assert planning.forecast_daily_orders(tables(spark)).collect() == []


def test_accounts_with_one_email_become_one(spark):
    t = tables(spark, app_users=[user(1, "a@x.test"), user(2, " A@X.test "), user(3, "b@x.test"), user(4, " "), user(5, ""), user(6, "a@x.TEST")],
               reservations=[reservation(1, 2, 1, "cancelled"), reservation(2, 1, 1)],
               food_orders=[order(1, 6, 1), order(2, 6, 1), order(3, 3, 1)])
    merged, report = accounts.merge_duplicate_accounts(t)
    assert sorted(map(tuple, report.collect())) == [(2, 1, 1, 0), (6, 1, 0, 2)]
    assert sorted(r.id for r in merged.app_users.collect()) == [1, 3, 4, 5]
    assert sorted((r.id, r.user_id) for r in merged.reservations.collect()) == [(1, 1), (2, 1)]
    assert sorted((r.id, r.user_id) for r in merged.food_orders.collect()) == [(1, 1), (2, 1), (3, 3)]
    assert merged.food_orders.columns == t.food_orders.columns
    assert accounts.merge_duplicate_accounts(merged)[1].count() == 0
