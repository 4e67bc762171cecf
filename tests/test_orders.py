from decimal import Decimal

from tavola.operators import orders
from tavola.sources.requests import requests_for
from tests.builders import actor, dish, line, log, order, request, restaurant, statuses, tables, user

ROUTE = "POST /orders"


def _req(spark, *reqs):
    return requests_for(log(spark, *reqs), ROUTE)


def _base(spark, **extra):
    rows = dict(restaurants=[restaurant(1)], app_users=[user(4, "a@x.test")],
                dishes=[dish(10, 1, "3500.00"), dish(11, 1, "2.50")], menus=[],
                food_orders=[order(5, 4, 1)], order_lines=[line(7, 5, 10)])
    rows.update(extra)
    return tables(spark, **rows)


def test_order_statuses_follow_the_service(spark):
    t = _base(spark)
    a = actor(4)
    req = _req(spark,
               request(1, ROUTE, "/orders", a, {"restaurantId": 1, "items": []}),
               request(2, ROUTE, "/orders", a, {"restaurantId": 99, "items": [{"dishId": 10, "quantity": 1}]}),
               request(3, ROUTE, "/orders", a, {"restaurantId": 1, "items": [{"dishId": 77, "quantity": 2}]}),
               request(4, ROUTE, "/orders", a, {"restaurantId": 1, "items": [{"dishId": 10, "quantity": 2}]}),
               request(5, ROUTE, "/orders", None, {"restaurantId": 1, "items": [{"dishId": 10, "quantity": 2}]}),
               request(6, ROUTE, "/orders", a, "{'restaurantId': 1}"),
               request(7, ROUTE, "/orders", a, {"restaurantId": 1, "items": [{"dishId": 10, "quantity": "dos"}]}),
               request(8, ROUTE, "/orders", actor(999), {"restaurantId": 1, "items": [{"dishId": 10, "quantity": 1}]}),
               request(4, ROUTE, "/orders", a, {"restaurantId": 1, "items": [{"dishId": 10, "quantity": 2}]}))
    result = orders.place_orders(t, req)
    assert statuses(result) == {1: 400, 2: 404, 3: 400, 4: 201, 5: 401, 6: 400, 7: 500, 8: 500}
    new = {r["id"]: r for r in result.tables.food_orders.where("id > 5").collect()}
    by_seq = {r["seq"]: r["id"] for r in result.outcomes.collect()}
    assert by_seq[4] is not None and new[by_seq[4]]["total"] == Decimal("7000.00")
    assert by_seq[1] is None and by_seq[2] is None
    assert sorted(new) == [6, 7, 8]  # headers for seq 3, 4 and 7, gapless after 5


def test_partial_failure_keeps_header_and_earlier_lines(spark):
    t = _base(spark)
    items = [{"dishId": 10, "quantity": 1}, {"dishId": 77, "quantity": 1}, {"dishId": 11, "quantity": 1}]
    req = _req(spark, request(1, ROUTE, "/orders", actor(4), {"restaurantId": 1, "items": items}))
    result = orders.place_orders(t, req)
    (oid,) = [r["id"] for r in result.outcomes.collect()]
    assert statuses(result) == {1: 400}
    header = result.tables.food_orders.where(f"id = {oid}").first()
    assert header["total"] == Decimal("0.00")
    lines = result.tables.order_lines.where(f"order_id = {oid}").collect()
    assert [(r["dish_id"], r["id"]) for r in lines] == [(10, 8)]


def test_atomic_failure_leaves_nothing(spark):
    t = _base(spark)
    items = [{"dishId": 10, "quantity": 1}, {"dishId": 77, "quantity": 1}]
    req = _req(spark, request(1, ROUTE, "/orders", actor(4), {"restaurantId": 1, "items": items}),
               request(2, ROUTE, "/orders", actor(4), {"restaurantId": 1, "items": [{"dishId": 11, "quantity": 4}]}))
    result = orders.place_orders(t, req, atomic=True)
    assert statuses(result) == {1: 400, 2: 201}
    assert result.tables.food_orders.count() == 2
    new_lines = result.tables.order_lines.where("id > 7").collect()
    assert [(r["dish_id"], r["quantity"], r["subtotal"]) for r in new_lines] == [(11, 4, Decimal("10.00"))]
    assert [r["id"] for r in result.outcomes.collect() if r["seq"] == 1] == [None]


def test_any_venue_dish_repeats_and_zero_quantity_pass(spark):
    t = _base(spark, dishes=[dish(10, 1, "3500.00"), dish(12, 2, "1.00")])
    items = [{"dishId": 12, "quantity": 1}, {"dishId": 12, "quantity": 0}, {"dishId": 10, "quantity": -1}]
    req = _req(spark, request(1, ROUTE, "/orders", actor(4), {"restaurantId": 1, "items": items}))
    result = orders.place_orders(t, req)
    assert statuses(result) == {1: 201}
    oid = result.outcomes.first()["id"]
    assert result.tables.food_orders.where(f"id = {oid}").first()["total"] == Decimal("-3499.00")
    assert result.tables.order_lines.where(f"order_id = {oid}").count() == 3


def test_total_overflow_keeps_lines_and_zero_total(spark):
    t = _base(spark, dishes=[dish(10, 1, "9999999.99")])
    items = [{"dishId": 10, "quantity": 9}, {"dishId": 10, "quantity": 9}]
    req = _req(spark, request(1, ROUTE, "/orders", actor(4), {"restaurantId": 1, "items": items}))
    result = orders.place_orders(t, req)
    assert statuses(result) == {1: 500}
    oid = result.outcomes.first()["id"]
    assert result.tables.food_orders.where(f"id = {oid}").first()["total"] == Decimal("0.00")
    assert result.tables.order_lines.where(f"order_id = {oid}").count() == 2


def test_order_details(spark):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(4, "a@x.test"), user(99, "b@x.test")],
               dishes=[dish(10, 1, "3500.00", name="Paella")],
               food_orders=[order(88, 99, 1), order(89, 4, 1, "7000.00"), order(90, 4, 1)],
               order_lines=[line(3, 89, 10, 2, "3500.00")])
    r = "GET /orders/:id"
    req = requests_for(log(spark, request(1, r, "/orders/70", actor(4)), request(2, r, "/orders/88", actor(4)),
                           request(3, r, "/orders/89", actor(4)), request(4, r, "/orders/90", actor(4)),
                           request(5, r, "/orders/88", actor(1, "admin", 7)), request(6, r, "/orders/89")), r)
    rows = {x["seq"]: x for x in orders.order_details(t, req).collect()}
    assert {k: v["status"] for k, v in rows.items()} == {1: 404, 2: 403, 3: 200, 4: 200, 5: 200, 6: 401}
    assert [(i["dish_name"], i["quantity"]) for i in rows[3]["items"]] == [("Paella", 2)]
    assert rows[4]["items"] == [] and rows[2]["items"] is None


def test_recompute_totals(spark):
    t = tables(spark, food_orders=[order(1, 1, 1, "5.00"), order(2, 1, 1, "3.00")],
               order_lines=[line(1, 1, 1, 2, "4.00"), line(2, 9, 1, 1, "1.00")])
    result, report = orders.recompute_order_totals(t)
    got = {r["id"]: (r["status"], r["total"], r["changed"]) for r in report.collect()}
    assert got == {1: (200, Decimal("8.00"), True), 2: (500, Decimal("3.00"), False)}


def test_price_items_keeps_list_order(spark):
    t = _base(spark)
    items = [{"dishId": 11, "quantity": "2"}, {"dishId": "x", "quantity": 2.5}, {"dishId": 11, "quantity": 2}]
    req = _req(spark, request(1, ROUTE, "/orders", actor(4), {"restaurantId": 1, "items": items}))
    rows = [(r["pos"], r["dish_id"], r["quantity"], r["subtotal"])
            for r in orders.price_order_items(t, req).orderBy("pos").collect()]
    assert rows == [(0, 11, 2, Decimal("5.00")), (1, None, None, None), (2, 11, 2, Decimal("5.00"))]
