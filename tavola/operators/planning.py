"""Reports for planning menus, seating and staff: prices over time, full rooms, dish pairs, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.sources.tables import Tables

SEATED_MINUTES = 120
MIN_PAIR_ORDERS = 5
FORECAST_DAYS = 28
#: Days before the forecast that tell how busy a venue is: whole weeks, so each weekday counts alike.
LEVEL_DAYS = 84
#: Orders that a weekday needs before its own share outweighs an even one.
WEEKDAY_PRIOR = 100


def _number_runs(df: DataFrame, keys, value: str, order: str, out: str) -> DataFrame:
    """Add ``out``: which run of neighbouring equal values a row belongs to, from 1 per ``keys``."""
    w = Window.partitionBy(*keys).orderBy(order)
    same = F.lag(F.struct(value)).over(w).eqNullSafe(F.struct(value))
    return (df.withColumn("_new", (~same).cast("int"))
            .withColumn(out, F.sum("_new").over(w).cast("int")).drop("_new"))


def menu_price_history(t: Tables) -> DataFrame:
    """The periods in which a dish was sold at one price, set against its current price.

    Lines are first folded into runs per dish and day, then the runs of a dish into periods,
    so the lines of a dish that everyone orders are spread over as many tasks as it has days.
    """
    orders = (t.food_orders.where(F.col("created_at").isNotNull())
              .select(F.col("id").alias("order_id"), F.col("created_at").alias("at")))
    lines = (t.order_lines.select("id", "order_id", "dish_id", "unit_price").join(orders, "order_id")
             .select("dish_id", "unit_price", F.to_date("at").alias("day"), F.struct("at", "id").alias("place")))
    runs = (_number_runs(lines, ["dish_id", "day"], "unit_price", "place", "run")
            .groupBy("dish_id", "day", "run", "unit_price")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("lines")))
    periods = (_number_runs(runs, ["dish_id"], "unit_price", "first", "period")
               .groupBy("dish_id", "period", "unit_price")
               .agg(F.min("first")["at"].alias("first_seen"), F.max("last")["at"].alias("last_seen"),
                    F.sum("lines").alias("lines")))
    current = t.dishes.select(F.col("id").alias("dish_id"), F.col("price").alias("current_price"))
    return (periods.join(current, "dish_id", "left")
            .select("dish_id", "period", "unit_price", "first_seen", "last_seen", "lines", "current_price",
                    (F.col("current_price") - F.col("unit_price")).alias("diff")))


MENU_PRICE_HISTORY_SQL = """
WITH l AS (SELECT l.dish_id, l.unit_price, o.created_at AS seen, l.id
           FROM order_lines l JOIN food_orders o ON o.id = l.order_id WHERE o.created_at IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(unit_price) OVER w = unit_price THEN 0 ELSE 1 END AS starts
      FROM l WINDOW w AS (PARTITION BY dish_id ORDER BY seen, id)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY dish_id ORDER BY seen, id ROWS UNBOUNDED PRECEDING) AS period FROM f)
SELECT p.dish_id, CAST(period AS INT) AS period, unit_price, min(seen) AS first_seen, max(seen) AS last_seen,
       count(*) AS lines, any_value(d.price) AS current_price, any_value(d.price) - unit_price AS diff
FROM p LEFT JOIN dishes d ON d.id = p.dish_id GROUP BY 1, 2, 3
"""


def peak_seated_guests(t: Tables, minutes: int = SEATED_MINUTES) -> DataFrame:
    """The most guests seated at once per venue and day, and the first time that it is so full.

    Guests stay for ``minutes`` from the booked time, past midnight too.  Bookings are summed
    per venue and starting time first, so a venue's window holds times, not bookings.
    """
    valid = (~F.col("status").eqNullSafe("cancelled") & (F.col("num_people") >= 1) & F.col("reservation_date").isNotNull()
             & F.col("reservation_time").rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"))
    starts = (t.reservations.where(valid).groupBy("restaurant_id", "reservation_date", "reservation_time")
              .agg(F.sum("num_people").alias("guests"), F.count("*").alias("bookings")))
    part = lambda at: F.substring("reservation_time", at, 2).cast("bigint")
    second = F.unix_date("reservation_date").cast("bigint") * 86400 + part(1) * 3600 + part(4) * 60 + part(7)
    seated = Window.partitionBy("restaurant_id").orderBy("second").rangeBetween(1 - 60 * minutes, 0)
    fullest = F.max(F.struct("peak_guests", (-F.col("second")).alias("earliest"), "reservation_time", "seated"))
    return (starts.withColumn("second", second)
            .withColumn("peak_guests", F.sum("guests").over(seated)).withColumn("seated", F.sum("bookings").over(seated))
            .groupBy("restaurant_id", "reservation_date").agg(fullest.alias("p"))
            .select("restaurant_id", "reservation_date", "p.peak_guests",
                    F.col("p.reservation_time").alias("peak_time"), F.col("p.seated").alias("bookings")))


PEAK_SEATED_GUESTS_SQL = r"""
WITH b AS (SELECT restaurant_id, reservation_date, reservation_time, num_people,
                  reservation_date + TRY_CAST(reservation_time AS TIME) AS start
           FROM reservations WHERE status IS DISTINCT FROM 'cancelled' AND num_people >= 1
             AND regexp_full_match(reservation_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')),
m AS (SELECT DISTINCT restaurant_id, reservation_date, reservation_time, start FROM b),
s AS (SELECT m.restaurant_id, m.reservation_date, m.reservation_time,
             CAST(sum(b.num_people) AS BIGINT) AS peak_guests, count(*) AS bookings
      FROM m JOIN b ON b.restaurant_id = m.restaurant_id AND b.start <= m.start AND b.start > m.start - INTERVAL 120 MINUTE
      GROUP BY ALL)
SELECT restaurant_id, reservation_date, peak_guests, reservation_time AS peak_time, bookings
FROM s QUALIFY row_number() OVER (PARTITION BY restaurant_id, reservation_date
                                  ORDER BY peak_guests DESC, reservation_time) = 1
"""


def frequent_dish_pairs(t: Tables, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Dishes that are together on ``min_orders`` orders or more, with support, confidence and lift.

    Only dishes that are on so many orders themselves are paired.  Pairs are formed within one
    order and counted before they are shuffled, so a dish on every tenth order gathers nowhere.
    """
    items = t.order_lines.select("order_id", "dish_id").where("dish_id IS NOT NULL").distinct()
    per_dish = items.groupBy("dish_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    total = t.order_lines.agg(F.count_distinct("order_id").alias("total"))
    baskets = (items.join(per_dish.select("dish_id"), "dish_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_list("dish_id")).alias("dishes")))
    pairs = (baskets.select("dishes", F.posexplode("dishes").alias("at", "dish_a"))
             .select("dish_a", F.explode(F.slice("dishes", F.col("at") + 2, F.size("dishes"))).alias("dish_b"))
             .groupBy("dish_a", "dish_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders))
    a, b = (per_dish.select(F.col("dish_id").alias(f"dish_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return (pairs.join(a, "dish_a").join(b, "dish_b").crossJoin(F.broadcast(total))  # total is a single row
            .select("dish_a", "dish_b", "orders", (F.col("orders") / F.col("total")).alias("support"),
                    (F.col("orders") / F.col("n_a")).alias("confidence_ab"),
                    (F.col("orders") / F.col("n_b")).alias("confidence_ba"),
                    (F.col("orders") * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift")))


FREQUENT_DISH_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT order_id, dish_id FROM order_lines WHERE dish_id IS NOT NULL),
n AS (SELECT dish_id, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS total FROM order_lines),
p AS (SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, count(*) AS orders
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.dish_id < b.dish_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT dish_a, dish_b, orders, orders / total AS support, orders / a.n AS confidence_ab,
       orders / b.n AS confidence_ba, (orders * total) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.dish_id = dish_a JOIN n b ON b.dish_id = dish_b, t
"""


def forecast_daily_orders(t: Tables) -> DataFrame:
    """Orders per venue and day for the last four weeks, forecast from the time before them.

    A venue's daily average over the last twelve weeks of history is spread over the week the
    way all venues together are.  Venues without recent orders are expected to stay empty.
    """
    daily = (t.food_orders.where(F.col("created_at").isNotNull())
             .groupBy("restaurant_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("actual")))
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    start = F.date_sub(last, FORECAST_DAYS - 1)
    history, recent = daily.where(F.col("day") < start), F.col("day") >= F.date_sub(start, LEVEL_DAYS)
    levels = history.groupBy("restaurant_id").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("actual"))), F.lit(0)) / LEVEL_DAYS).alias("level"))
    even = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / 7
    week = (history.where(recent).groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("actual").alias("n"))
            .select("weekday", ((F.col("n") + WEEKDAY_PRIOR) / (even + WEEKDAY_PRIOR)).alias("share")))
    days = levels.select("restaurant_id", "level", F.explode(F.sequence(start, last)).alias("day"))
    return (days.withColumn("weekday", F.dayofweek("day")).join(F.broadcast(week), "weekday", "left")
            .join(daily, ["restaurant_id", "day"], "left")
            .select("restaurant_id", "day", (F.col("level") * F.coalesce("share", F.lit(1.0))).alias("forecast"),
                    F.coalesce("actual", F.lit(0)).alias("actual")))
