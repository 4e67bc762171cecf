"""Quantile estimates hold their stated rank error against exact ranks."""

import math

from pyspark.sql import functions as F

from tavola.plans import jobs
from tavola.sources.tables import read_table


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    est = {r["restaurant_id"]: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    totals = (read_table(spark, sf001, "food_orders").where(F.col("status") != "cancelled")
              .groupBy("restaurant_id").agg(F.sort_array(F.collect_list("total")).alias("v")).collect())
    assert len(totals) == len(est)
    for row in totals:
        values = row["v"]
        n = len(values)
        e = est[row["restaurant_id"]]
        assert e["orders"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == e[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (row["restaurant_id"], q)
