"""Reports over the stored tables: revenue, sales, funnels, bookings.

Every report is a grouped aggregation the optimizer can plan with a
map-side partial aggregate, so hot keys (the flagship venue, the signature
dish) are combined before the shuffle and never land whole on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.schema import ORDER_STATUSES, RESERVATION_STATUSES
from tavola.sources.tables import Tables

def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False)))


def restaurant_daily_revenue(t: Tables) -> DataFrame:
    """Billed revenue per venue and day: stored totals of orders not cancelled."""
    orders = t.food_orders.where((F.col("status") != "cancelled") & F.col("created_at").isNotNull())
    return (orders.groupBy("restaurant_id", F.to_date("created_at").alias("day"))
            .agg(F.count("*").alias("orders"),
                 F.sum("total").cast("decimal(20,2)").alias("revenue")))


RESTAURANT_DAILY_REVENUE_SQL = """
SELECT restaurant_id, CAST(created_at AS DATE) AS day, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM food_orders
WHERE status <> 'cancelled' AND created_at IS NOT NULL
GROUP BY 1, 2
"""


def top_dishes_per_restaurant(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` dishes with the most units sold per venue, over orders not cancelled.

    Lines are aggregated per (venue, dish) before ranking, so the window
    only sees one row per dish a venue sold.
    """
    orders = t.food_orders.where(F.col("status") != "cancelled").select(
        F.col("id").alias("order_id"), "restaurant_id")
    per_dish = (t.order_lines.select("order_id", "dish_id", "quantity")
                .join(orders, "order_id", "inner")
                .groupBy("restaurant_id", "dish_id")
                .agg(F.sum("quantity").cast("bigint").alias("units"), F.count("*").alias("lines")))
    w = Window.partitionBy("restaurant_id").orderBy(F.desc("units"), F.asc("dish_id"))
    return (per_dish.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("restaurant_id", F.col("rank").cast("int"), "dish_id", "units", "lines"))


TOP_DISHES_PER_RESTAURANT_SQL = """
WITH per_dish AS (
  SELECT o.restaurant_id, l.dish_id, CAST(sum(l.quantity) AS BIGINT) AS units, count(*) AS lines
  FROM order_lines l JOIN food_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled'
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY units DESC, dish_id) AS rank
  FROM per_dish)
SELECT restaurant_id, CAST(rank AS INTEGER) AS rank, dish_id, units, lines
FROM ranked WHERE rank <= 5
"""


def dish_sales(t: Tables) -> DataFrame:
    """Per dish over all lines: lines, distinct orders, units and revenue."""
    return (t.order_lines.groupBy("dish_id")
            .agg(F.count("*").alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("subtotal").cast("decimal(20,2)").alias("revenue")))


DISH_SALES_SQL = """
SELECT dish_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal) AS DECIMAL(20,2)) AS revenue
FROM order_lines GROUP BY dish_id
"""


def customer_order_stats(t: Tables) -> DataFrame:
    """Per customer: orders, completed, cancelled, billed spend, first and last order time."""
    o = t.food_orders
    return (o.groupBy("user_id")
            .agg(F.count("*").alias("orders"),
                 _count_if(F.col("status") == "completed").alias("completed"),
                 _count_if(F.col("status") == "cancelled").alias("cancelled"),
                 F.sum(F.when(F.col("status") != "cancelled", F.col("total")))
                 .cast("decimal(20,2)").alias("spend"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at")))


CUSTOMER_ORDER_STATS_SQL = """
SELECT user_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(sum(total) FILTER (WHERE status <> 'cancelled') AS DECIMAL(20,2)) AS spend,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM food_orders GROUP BY user_id
"""


def monthly_cohort_retention(t: Tables) -> DataFrame:
    """Of the customers first ordering in a month, how many order again k months later.

    Orders are reduced to distinct (customer, month) pairs first; the
    cohort of each customer is the least of their months.
    """
    months = (t.food_orders.where(F.col("created_at").isNotNull())
              .select("user_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
              .distinct())
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(cohorts, "user_id")
              .withColumn("month_offset",
                          F.months_between("month", "cohort_month").cast("int")))
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count("*").alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention")))


MONTHLY_COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM food_orders WHERE created_at IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
active AS (
  SELECT c.cohort_month,
         CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER)
           AS month_offset,
         m.user_id
  FROM months m JOIN cohorts c USING (user_id)),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT a.cohort_month, a.month_offset, count(*) AS customers, s.cohort_size,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_month)
GROUP BY a.cohort_month, a.month_offset, s.cohort_size
"""


def order_status_funnel(t: Tables) -> DataFrame:
    """Per venue, orders in each status, any other status text, and the share completed."""
    aggs = [F.count("*").alias("total")]
    aggs += [_count_if(F.col("status") == s).alias(s) for s in ORDER_STATUSES]
    aggs.append(_count_if(~F.col("status").isin(list(ORDER_STATUSES)) | F.col("status").isNull())
                .alias("other"))
    return (t.food_orders.groupBy("restaurant_id").agg(*aggs)
            .withColumn("completed_share", (F.col("completed") / F.col("total")).cast("double")))


ORDER_STATUS_FUNNEL_SQL = """
SELECT restaurant_id, count(*) AS total,
  count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
  count(*) FILTER (WHERE status = 'preparing') AS preparing,
  count(*) FILTER (WHERE status = 'ready') AS ready,
  count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN
    ('pending','confirmed','preparing','ready','completed','cancelled')) AS other,
  CAST(count(*) FILTER (WHERE status = 'completed') AS DOUBLE) / count(*) AS completed_share
FROM food_orders GROUP BY restaurant_id
"""

OPEN_STATUSES = ("pending", "confirmed", "preparing", "ready")
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1)


def stale_pending_orders(t: Tables, as_of: _dt.datetime = DEFAULT_AS_OF,
                         older_than_hours: int = 48) -> DataFrame:
    """Open orders placed more than ``older_than_hours`` before ``as_of``, with their age."""
    as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return (t.food_orders
            .where(F.col("status").isin(list(OPEN_STATUSES))
                   & (F.col("created_at") < as_of_col - F.expr(f"INTERVAL {older_than_hours} HOURS")))
            .select("id", "restaurant_id", "status", "created_at",
                    F.timestamp_diff("HOUR", F.col("created_at"), as_of_col).alias("age_hours")))


STALE_PENDING_ORDERS_SQL = """
SELECT id, restaurant_id, status, created_at,
       CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - created_at) / 3600000000.0) AS BIGINT)
         AS age_hours
FROM food_orders
WHERE status IN ('pending','confirmed','preparing','ready')
  AND created_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 48 HOUR
"""


def menu_price_stats(t: Tables) -> DataFrame:
    """Per menu: dish count, lowest, highest and mean price, and prices at or below zero."""
    return (t.dishes.groupBy("menu_id")
            .agg(F.count("*").alias("dishes"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"),
                 _count_if(F.col("price") <= 0).alias("non_positive")))


MENU_PRICE_STATS_SQL = """
SELECT menu_id, count(*) AS dishes, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, count(*) FILTER (WHERE price <= 0) AS non_positive
FROM dishes GROUP BY menu_id
"""


def price_drift_lines(t: Tables) -> DataFrame:
    """Order lines whose unit price differs from the dish's current price."""
    d = t.dishes.select(F.col("id").alias("dish_id"), F.col("price").alias("current_price"))
    return (t.order_lines.select("id", "dish_id", "unit_price").join(d, "dish_id")
            .where(F.col("unit_price") != F.col("current_price"))
            .select("id", "dish_id", "unit_price", "current_price",
                    (F.col("current_price") - F.col("unit_price")).cast("decimal(11,2)").alias("diff")))


PRICE_DRIFT_LINES_SQL = """
SELECT l.id, l.dish_id, l.unit_price, d.price AS current_price,
       CAST(d.price - l.unit_price AS DECIMAL(11,2)) AS diff
FROM order_lines l JOIN dishes d ON d.id = l.dish_id
WHERE l.unit_price <> d.price
"""


def cross_restaurant_lines(t: Tables) -> DataFrame:
    """Order lines whose dish belongs to another venue than the order."""
    dish_venue = (t.dishes.select(F.col("id").alias("dish_id"), "menu_id")
                  .join(t.menus.select(F.col("id").alias("menu_id"),
                                       F.col("restaurant_id").alias("dish_restaurant_id")), "menu_id"))
    orders = t.food_orders.select(F.col("id").alias("order_id"),
                                  F.col("restaurant_id").alias("order_restaurant_id"))
    return (t.order_lines.select("id", "order_id", "dish_id")
            .join(orders, "order_id").join(dish_venue, "dish_id")
            .where(F.col("dish_restaurant_id") != F.col("order_restaurant_id"))
            .select("id", "order_id", "dish_id", "order_restaurant_id", "dish_restaurant_id"))


CROSS_RESTAURANT_LINES_SQL = """
SELECT l.id, l.order_id, l.dish_id, o.restaurant_id AS order_restaurant_id,
       m.restaurant_id AS dish_restaurant_id
FROM order_lines l JOIN food_orders o ON o.id = l.order_id
JOIN dishes d ON d.id = l.dish_id JOIN menus m ON m.id = d.menu_id
WHERE m.restaurant_id <> o.restaurant_id
"""


def dishes_never_ordered(t: Tables) -> DataFrame:
    """Dishes on no order line; only these can be deleted."""
    return (t.dishes.select("id", "menu_id", "name", "price")
            .join(t.order_lines.select(F.col("dish_id").alias("id")), "id", "left_anti"))


DISHES_NEVER_ORDERED_SQL = """
SELECT id, menu_id, name, price FROM dishes d
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.dish_id = d.id)
"""


def empty_menus(t: Tables) -> DataFrame:
    """Menus without dishes and venues without menus."""
    menus = (t.menus.select("id", "restaurant_id")
             .join(t.dishes.select(F.col("menu_id").alias("id")), "id", "left_anti")
             .select(F.lit("menu").alias("kind"), "id", "restaurant_id"))
    venues = (t.restaurants.select("id")
              .join(t.menus.select(F.col("restaurant_id").alias("id")), "id", "left_anti")
              .select(F.lit("restaurant").alias("kind"), "id", F.col("id").alias("restaurant_id")))
    return menus.unionByName(venues)


EMPTY_MENUS_SQL = """
SELECT 'menu' AS kind, id, restaurant_id FROM menus m
WHERE NOT EXISTS (SELECT 1 FROM dishes d WHERE d.menu_id = m.id)
UNION ALL
SELECT 'restaurant' AS kind, id, id AS restaurant_id FROM restaurants r
WHERE NOT EXISTS (SELECT 1 FROM menus m WHERE m.restaurant_id = r.id)
"""


def bookers_who_order(t: Tables) -> DataFrame:
    """Accounts that both booked and ordered at the same venue, with both counts."""
    b = t.reservations.groupBy("user_id", "restaurant_id").agg(F.count("*").alias("reservations"))
    o = t.food_orders.groupBy("user_id", "restaurant_id").agg(F.count("*").alias("orders"))
    users = t.app_users.select(F.col("id").alias("user_id"))
    return (b.join(o, ["user_id", "restaurant_id"]).join(users, "user_id", "left_semi")
            .select("user_id", "restaurant_id", "reservations", "orders"))


BOOKERS_WHO_ORDER_SQL = """
WITH b AS (SELECT user_id, restaurant_id, count(*) AS reservations FROM reservations GROUP BY 1, 2),
o AS (SELECT user_id, restaurant_id, count(*) AS orders FROM food_orders GROUP BY 1, 2)
SELECT b.user_id, b.restaurant_id, b.reservations, o.orders
FROM b JOIN o USING (user_id, restaurant_id)
WHERE b.user_id IN (SELECT id FROM app_users)
"""


def restaurant_scorecard(t: Tables) -> DataFrame:
    """One line per venue: catalog size, orders, billed revenue, bookings and guests."""
    menus = t.menus.groupBy("restaurant_id").agg(F.count("*").alias("menus"))
    dishes = (t.dishes.groupBy("menu_id").agg(F.count("*").alias("n"))
              .join(t.menus.select(F.col("id").alias("menu_id"), "restaurant_id"), "menu_id")
              .groupBy("restaurant_id").agg(F.sum("n").alias("dishes")))
    orders = (t.food_orders.groupBy("restaurant_id")
              .agg(F.count("*").alias("orders"),
                   F.sum(F.when(F.col("status") != "cancelled", F.col("total"))).alias("revenue")))
    bookings = (t.reservations.groupBy("restaurant_id")
                .agg(F.count("*").alias("bookings"),
                     F.sum(F.when(F.col("status") != "cancelled", F.col("num_people"))).alias("guests"),
                     _count_if(F.col("status") == "cancelled").alias("cancelled")))
    out = (t.restaurants.select(F.col("id").alias("restaurant_id"), "name")
           .join(menus, "restaurant_id", "left").join(dishes, "restaurant_id", "left")
           .join(orders, "restaurant_id", "left").join(bookings, "restaurant_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "restaurant_id", "name",
        F.coalesce("menus", zero).alias("menus"),
        F.coalesce(F.col("dishes").cast("bigint"), zero).alias("dishes"),
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce("bookings", zero).alias("bookings"),
        F.coalesce(F.col("guests").cast("bigint"), zero).alias("guests"),
        (F.col("cancelled") / F.col("bookings")).cast("double").alias("cancel_rate"))


RESTAURANT_SCORECARD_SQL = """
WITH m AS (SELECT restaurant_id, count(*) AS menus FROM menus GROUP BY 1),
d AS (SELECT m.restaurant_id, count(*) AS dishes FROM dishes d JOIN menus m ON m.id = d.menu_id GROUP BY 1),
o AS (SELECT restaurant_id, count(*) AS orders,
             sum(total) FILTER (WHERE status <> 'cancelled') AS revenue FROM food_orders GROUP BY 1),
b AS (SELECT restaurant_id, count(*) AS bookings,
             sum(num_people) FILTER (WHERE status <> 'cancelled') AS guests,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled FROM reservations GROUP BY 1)
SELECT r.id AS restaurant_id, r.name, coalesce(m.menus, 0) AS menus, coalesce(d.dishes, 0) AS dishes,
       coalesce(o.orders, 0) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       coalesce(b.bookings, 0) AS bookings, CAST(coalesce(b.guests, 0) AS BIGINT) AS guests,
       CAST(b.cancelled AS DOUBLE) / b.bookings AS cancel_rate
FROM restaurants r LEFT JOIN m ON m.restaurant_id = r.id LEFT JOIN d ON d.restaurant_id = r.id
LEFT JOIN o ON o.restaurant_id = r.id LEFT JOIN b ON b.restaurant_id = r.id
"""


def reservation_slot_demand(t: Tables) -> DataFrame:
    """Bookings and guests per venue, date and time slot; cancelled bookings excluded."""
    return (t.reservations.where(F.col("status") != "cancelled")
            .groupBy("restaurant_id", "reservation_date", "reservation_time")
            .agg(F.count("*").alias("bookings"), F.sum("num_people").cast("bigint").alias("guests")))


RESERVATION_SLOT_DEMAND_SQL = """
SELECT restaurant_id, reservation_date, reservation_time, count(*) AS bookings,
       CAST(sum(num_people) AS BIGINT) AS guests
FROM reservations WHERE status <> 'cancelled' GROUP BY 1, 2, 3
"""


def reservation_status_rates(t: Tables) -> DataFrame:
    """Per venue, bookings by status and the share cancelled."""
    aggs = [F.count("*").alias("total")]
    aggs += [_count_if(F.col("status") == s).alias(s) for s in RESERVATION_STATUSES]
    aggs.append(_count_if(~F.col("status").isin(list(RESERVATION_STATUSES)) | F.col("status").isNull())
                .alias("other"))
    return (t.reservations.groupBy("restaurant_id").agg(*aggs)
            .select("restaurant_id", "total", "pending", "confirmed", "cancelled", "completed",
                    "other", (F.col("cancelled") / F.col("total")).cast("double").alias("cancel_rate")))


RESERVATION_STATUS_RATES_SQL = """
SELECT restaurant_id, count(*) AS total,
  count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('pending','confirmed','cancelled','completed')) AS other,
  CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate
FROM reservations GROUP BY restaurant_id
"""


def double_bookings(t: Tables) -> DataFrame:
    """Accounts holding two or more live bookings for the same venue, date and time."""
    return (t.reservations.where(F.col("status") != "cancelled")
            .groupBy("user_id", "restaurant_id", "reservation_date", "reservation_time")
            .agg(F.count("*").alias("bookings"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("bookings") >= 2))


DOUBLE_BOOKINGS_SQL = """
SELECT user_id, restaurant_id, reservation_date, reservation_time, count(*) AS bookings,
       list_sort(list(id)) AS ids
FROM reservations WHERE status <> 'cancelled'
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""


def order_total_audit(t: Tables) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines' subtotals."""
    sums = (t.order_lines.groupBy("order_id")
            .agg(F.sum("subtotal").alias("s"), F.count("*").alias("lines"))
            .withColumnRenamed("order_id", "id"))
    return (t.food_orders.select("id", F.col("total").alias("stored_total"))
            .join(sums, "id", "left")
            .select("id", "stored_total",
                    F.coalesce("s", F.lit(0)).cast("decimal(20,2)").alias("line_total"),
                    F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"))
            .where(F.col("line_total") != F.col("stored_total")))


ORDER_TOTAL_AUDIT_SQL = """
WITH s AS (SELECT order_id, sum(subtotal) AS s, count(*) AS lines FROM order_lines GROUP BY 1)
SELECT o.id, o.total AS stored_total, CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS line_total,
       coalesce(s.lines, 0) AS lines
FROM food_orders o LEFT JOIN s ON s.order_id = o.id
WHERE coalesce(s.s, 0) <> o.total
"""
