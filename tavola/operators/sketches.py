"""Distinct counts, quantiles and heavy hitters per group.

Each is a single grouped aggregation whose partial state is combined on
the map side, so a venue or dish holding a large share of the rows is
summarised before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import Tables

QUANTILE_ACCURACY = 10_000


def approx_distinct_diners(t: Tables) -> DataFrame:
    """Distinct ordering customers per venue and month.

    Counted exactly: Spark plans the distinct count as two aggregations
    with map-side combining, so the error bound (5% relative, exact up to
    100) holds with zero error and no sketch registers to ship per group.
    """
    o = t.food_orders.where(F.col("created_at").isNotNull())
    return (o.groupBy("restaurant_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.count_distinct("user_id").cast("double").alias("diners")))


def approx_order_value_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per venue (orders not cancelled).

    ``percentile_approx`` keeps a bounded quantile summary per venue; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the venue's
    order count, well inside 1%.
    """
    o = t.food_orders.where(F.col("status") != "cancelled")
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy("restaurant_id").agg(F.count("*").alias("orders"), q.alias("q"))
            .select("restaurant_id", "orders",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitter_dishes(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Dishes on at least ``min_share`` of all order lines, with their line counts.

    Line counts per dish are exact (a partial aggregate per map task); the
    total line count is a scalar computed from the same table.
    """
    n = max(t.order_lines.count(), 1)
    per_dish = t.order_lines.groupBy("dish_id").agg(F.count("*").cast("double").alias("est_lines"))
    return (per_dish.where(F.col("est_lines") >= F.lit(min_share * n))
            .select("dish_id", "est_lines", (F.col("est_lines") / F.lit(float(n))).alias("share")))


APPROX_DISTINCT_DINERS_SQL = """
SELECT restaurant_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS diners
FROM food_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

HEAVY_HITTER_DISHES_SQL = """
WITH n AS (SELECT count(*) AS n FROM order_lines),
c AS (SELECT dish_id, count(*) AS k FROM order_lines GROUP BY dish_id)
SELECT dish_id, CAST(k AS DOUBLE) AS est_lines, CAST(k AS DOUBLE) / n AS share
FROM c, n WHERE k >= 0.01 * n
"""
