"""Food orders: pricing items, placing orders, totals, status changes and reads.

Placing an order in the service takes 2N + 3 statements run one after
another.  Here a whole batch is placed with one explode, one join to the
dishes, one aggregate per request and two unions, and the partial-failure
semantics of the service are kept: an order failing at item *k* keeps its
header (total 0) and the lines before *k*, unless ``atomic`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.body import (SIGNED_DIGITS, field, is_array, is_missing, raw_text,
                                   whole_number)
from tavola.operators.access import no_actor, owner_allowed
from tavola.operators.ids import assign_ids, next_id
from tavola.operators.reads import nested_lines, order_headers
from tavola.operators.result import Result, decide, outcome_columns
from tavola.session import reuse
from tavola.sources.tables import Tables

MAX_MONEY = 99999999.99


def _fits_money(c):
    return F.abs(c) <= F.lit(MAX_MONEY)


def order_items(req: DataFrame) -> DataFrame:
    """One row per element of each request's ``items`` list, in list order.

    ``dish_id`` and ``quantity`` are whole numbers read from numbers or
    numeric strings, else null.
    """
    items = F.try_variant_get(field(F.col("v"), "items"), "$", "array<variant>")
    exploded = req.where(items.isNotNull()).select("seq", F.posexplode(items).alias("pos", "item"))
    return exploded.select(
        "seq", F.col("pos").cast("int"),
        whole_number(field(F.col("item"), "dishId")).alias("dish_id"),
        whole_number(field(F.col("item"), "quantity"), SIGNED_DIGITS, "int").alias("quantity"))


def price_order_items(t: Tables, req: DataFrame) -> DataFrame:
    """Price every item of every order request at the dish's current price.

    ``subtotal`` is ``quantity * unit_price``, null if either is null or the
    product does not fit DECIMAL(10,2).  Repeated dishes stay separate rows.
    """
    prices = t.dishes.select(F.col("id").alias("dish_id"), F.col("price").alias("unit_price"))
    return (order_items(req).join(prices, "dish_id", "left")
            .select("seq", "pos", "dish_id", "quantity", "unit_price", subtotal().alias("subtotal")))


def subtotal():
    """``quantity * unit_price``, null where it doesn't fit."""
    product = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return F.when(_fits_money(product), product.cast("decimal(10,2)"))


def order_fields(req: DataFrame) -> DataFrame:
    """What order requests hold, but for their items."""
    v = F.col("v")
    venue_v, items_v, type_v = field(v, "restaurantId"), field(v, "items"), field(v, "orderType")
    items = F.try_variant_get(items_v, "$", "array<variant>")
    return req.select(
        "seq", "ts", "actor", "body_ok", "v",
        is_missing(venue_v).alias("venue_missing"),
        whole_number(venue_v).alias("restaurant_id"),
        (~is_array(items_v) | (F.size(items) == 0)).alias("items_missing"),
        F.when(~is_missing(type_v), raw_text(type_v)).otherwise(F.lit("pickup")).alias("order_type"))


def _order_requests(t: Tables, req: DataFrame) -> DataFrame:
    venues = t.restaurants.select(F.col("id").alias("_vid"))
    users = t.app_users.select(F.col("id").alias("_uid"))
    return (order_fields(req).join(venues, F.col("restaurant_id") == F.col("_vid"), "left")
            .join(users, F.col("actor.id") == F.col("_uid"), "left"))


def header_checks():
    """Checks before an order's header is written, in the service's order."""
    return [
        (~F.col("body_ok"), 400, "bad_body"),
        (no_actor(), 401, "no_actor"),
        (F.col("venue_missing") | F.col("items_missing"), 400, "required"),
        (F.col("_vid").isNull(), 404, "restaurant_not_found"),
        (F.col("_uid").isNull(), 500, "user_not_found"),
        (F.char_length("order_type") > 20, 500, "too_long"),
    ]


def judge_items(priced: DataFrame) -> DataFrame:
    """Priced items with ``i_status`` and ``i_reason``: 0 and null where a line can be written."""
    status, reason = decide([
        (F.col("unit_price").isNull(), 400, "dish_not_found"),
        (F.col("quantity").isNull(), 500, "bad_quantity"),
        (F.col("subtotal").isNull(), 500, "overflow"),
    ], 0)
    return priced.withColumn("i_status", status).withColumn("i_reason", reason)


def order_sums(priced: DataFrame) -> DataFrame:
    """Per request: the first item that fails, and why, and the sum of all subtotals."""
    bad_pos = F.when(F.col("i_status") != 0, F.col("pos"))
    return priced.groupBy("seq").agg(
        F.min(bad_pos).alias("first_bad"),
        F.min_by("i_status", bad_pos).alias("bad_status"),
        F.min_by("i_reason", bad_pos).alias("bad_reason"),
        F.sum("subtotal").alias("line_sum"))


def judge_orders(r: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and ``total`` to requests joined with their ``order_sums``."""
    total_ok = F.col("first_bad").isNull() & _fits_money(F.col("line_sum"))
    status = (F.when(F.col("h_status") != 0, F.col("h_status"))
              .when(F.col("first_bad").isNotNull(), F.col("bad_status"))
              .when(~_fits_money(F.col("line_sum")), F.lit(500))
              .otherwise(F.lit(201)))
    reason = (F.when(F.col("h_status") != 0, F.col("h_reason"))
              .when(F.col("first_bad").isNotNull(), F.col("bad_reason"))
              .when(~_fits_money(F.col("line_sum")), F.lit("overflow")))
    return (r.withColumn("status", status.cast("int")).withColumn("reason", reason)
            .withColumn("total", F.when(total_ok, F.col("line_sum").cast("decimal(10,2)"))
                        .otherwise(F.lit(0).cast("decimal(10,2)"))))


def place_orders(t: Tables, req: DataFrame, atomic: bool = False) -> Result:
    """Place every order request: validate, write headers and priced lines, total them.

    Checks run in the service's order and the first failure wins.  Header
    and line ids are gapless after each table's largest id, in ``seq`` (and
    item position) order.  With ``atomic`` an order failing after its header
    leaves nothing behind.
    """
    r = _order_requests(t, req)
    header_status, header_reason = decide(header_checks(), 0)
    r = reuse(r.withColumn("h_status", header_status).withColumn("h_reason", header_reason))
    with_header = r.where(F.col("h_status") == 0)

    priced = reuse(judge_items(price_order_items(t, with_header)))
    r = r.join(order_sums(priced), "seq", "left")
    decided = reuse(judge_orders(r).drop("v"))

    writes = (F.col("status") == 201) if atomic else (F.col("h_status") == 0)
    headers = assign_ids(decided.where(writes).select("seq", "ts", "actor", "restaurant_id",
                                                      "order_type", "total", "first_bad"),
                         "seq", next_id(t.food_orders))
    headers = reuse(headers)
    new_orders = headers.select(
        "id", F.col("actor.id").alias("user_id"), "restaurant_id", "order_type",
        F.lit("pending").alias("status"), "total",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))

    kept = priced.join(headers.select("seq", "first_bad", F.col("id").alias("order_id")), "seq")
    if not atomic:
        kept = kept.where(F.col("first_bad").isNull() | (F.col("pos") < F.col("first_bad")))
    lines = assign_ids(kept.select("seq", "pos", "order_id", "dish_id", "quantity", "unit_price", "subtotal"),
                       ["seq", "pos"], next_id(t.order_lines))
    new_lines = lines.select("id", "order_id", "dish_id", "quantity", "unit_price", "subtotal")

    outcomes = decided.join(headers.select("seq", F.col("id").alias("_oid")), "seq", "left").select(
        *outcome_columns(F.col("seq"), F.col("status"), F.col("reason"), F.col("_oid")))
    tables = t.replace(food_orders=t.food_orders.unionByName(new_orders),
                       order_lines=t.order_lines.unionByName(new_lines))
    return Result(tables, outcomes, ("food_orders", "order_lines"), {"food_orders": new_orders, "order_lines": new_lines})


def recompute_order_totals(t: Tables, orders: DataFrame | None = None):
    """Set each order's total to the sum of its lines' subtotals, as after placing it.

    Returns ``(Result, report)`` where ``report`` has ``id, status,
    old_total, total, changed``.  An order without lines (null sum) or whose
    sum overflows DECIMAL(10,2) gets 500 and keeps its stored total;
    ``updated_at`` never changes.  ``orders`` optionally limits the orders
    recomputed (a DataFrame with ``id``).
    """
    sums = t.order_lines.groupBy(F.col("order_id").alias("id")).agg(F.sum("subtotal").alias("s"))
    target = t.food_orders if orders is None else t.food_orders.join(orders.select("id"), "id", "left_semi")
    j = target.select("id", F.col("total").alias("old_total")).join(sums, "id", "left")
    ok = F.col("s").isNotNull() & _fits_money(F.col("s"))
    report = j.select(
        "id",
        F.when(ok, F.lit(200)).otherwise(F.lit(500)).cast("int").alias("status"),
        "old_total",
        F.when(ok, F.col("s").cast("decimal(10,2)")).otherwise(F.col("old_total")).alias("total"))
    report = report.withColumn("changed", F.col("total") != F.col("old_total"))
    new_totals = report.select("id", F.col("total").alias("_new_total"))
    orders_out = (t.food_orders.join(new_totals, "id", "left")
                  .withColumn("total", F.coalesce("_new_total", "total")).drop("_new_total")
                  .select(*[f.name for f in t.food_orders.schema.fields]))
    outcomes = report.select(*outcome_columns(F.col("id"), F.col("status"),
                                              F.when(F.col("status") == 500, F.lit("no_lines_or_overflow")),
                                              F.col("id")))
    return Result(t.replace(food_orders=orders_out), outcomes, ("food_orders",)), report


def set_order_status(t: Tables, req: DataFrame) -> Result:
    """Apply status changes with no transition or permission rule; the last change wins.

    ``req`` has ``seq, ts, id, status``.  404 for an unknown order, 500 for
    a status over 20 characters, else 200 and ``updated_at`` becomes ``ts``.
    """
    orders = t.food_orders.select(F.col("id").alias("_oid"))
    r = req.select("seq", "ts", "id", F.col("status").alias("new_status")) \
        .join(orders, F.col("id") == F.col("_oid"), "left")
    status, reason = decide([(F.col("_oid").isNull(), 404, "not_found"),
                             (F.char_length("new_status") > 20, 500, "too_long")], 200)
    decided = r.withColumn("status", status).withColumn("reason", reason)
    last = (decided.where(F.col("status") == 200).groupBy("id")
            .agg(F.max_by("new_status", "seq").alias("_s"), F.max_by("ts", "seq").alias("_ts")))
    out = (t.food_orders.join(last, "id", "left")
           .withColumn("status", F.coalesce("_s", "status"))
           .withColumn("updated_at", F.when(F.col("_s").isNotNull(), F.col("_ts")).otherwise(F.col("updated_at")))
           .select(*[f.name for f in t.food_orders.schema.fields]))
    outcomes = decided.select(*outcome_columns(F.col("seq"), F.col("status"), F.col("reason"), F.col("id")))
    return Result(t.replace(food_orders=out), outcomes, ("food_orders",))


ORDER_DETAIL_COLUMNS = ["order_id", "user_id", "restaurant_id", "order_type", "order_status", "total",
                        "created_at", "updated_at", "user_name", "restaurant_name", "items"]


def order_details(t: Tables, req: DataFrame) -> DataFrame:
    """Answer order reads: the order with names and its named lines, or the error status.

    404 when the order, its user or its venue is missing; 403 unless the
    caller owns it or is an admin of any venue.  Lines are nested per order
    once (a grouped aggregate) and joined to the requests.
    """
    headers = order_headers(t).select(
        F.col("id").alias("order_id"), "user_id", "restaurant_id", "order_type",
        F.col("status").alias("order_status"), "total", "created_at", "updated_at",
        "user_name", "restaurant_name")
    wanted = req.select(F.col("path_id").alias("order_id")).distinct()
    lines = nested_lines(t).join(wanted, "order_id", "left_semi")
    j = (req.select("seq", "actor", "body_ok", F.col("path_id").alias("_key"))
         .join(headers, F.col("_key") == F.col("order_id"), "left")
         .join(lines, "order_id", "left"))
    status, _ = decide([(~F.col("body_ok"), 400, "bad_body"), (no_actor(), 401, "no_actor"),
                        (F.col("order_id").isNull(), 404, "not_found"),
                        (~owner_allowed(F.col("user_id")), 403, "forbidden")], 200)
    j = j.withColumn("status", status)
    ok = F.col("status") == 200
    empty = F.array().cast(lines.schema["items"].dataType)
    cols = [F.when(ok, F.col(c)).alias(c) for c in ORDER_DETAIL_COLUMNS[:-1]]
    cols.append(F.when(ok, F.coalesce("items", empty)).alias("items"))
    return j.select("seq", "status", *cols)
