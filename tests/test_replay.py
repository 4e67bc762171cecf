"""Replaying a log of mixed routes equals handling its requests one by one.

All names, emails and request bodies here are made up for the tests.
"""

from decimal import Decimal

import pytest

from tavola.plans import replay as replaying
from tavola.plans.replay import changes, replay
from tavola.session import split_by
from tests import builders as b

ADMIN, CLIENT = b.actor(1, "admin", 1), b.actor(2)
DISH, ORDER, USER = "PUT /menus/:menuId/dishes/:id", "POST /orders", "DELETE /users/:id"


def _order(seq, dish, actor=CLIENT):
    return b.request(seq, ORDER, "/orders", actor, {"restaurantId": 1, "items": [{"dishId": dish, "quantity": 2}]})


def _signup(seq, email):
    return b.request(seq, "POST /auth/register", "/auth/register", None,
                     {"name": "Eva", "email": email, "passwordHash": b.HASH, "passwordLength": 9})


REQUESTS = [
    _order(1, 1),
    b.request(2, DISH, "/menus/1/dishes/1", ADMIN, {"price": 3}),
    _order(3, 1),
    _order(4, 3),  # created only later
    b.request(5, "POST /menus/:menuId/dishes", "/menus/1/dishes", ADMIN, {"name": "Flan", "price": "4.50"}),
    _order(6, 3),
    b.request(7, "DELETE /menus/:menuId/dishes/:id", "/menus/1/dishes/3", ADMIN),  # on an order line
    b.request(8, "DELETE /menus/:menuId/dishes/:id", "/menus/1/dishes/2", ADMIN),
    _order(9, 2),
    _signup(10, "eva@example.com"),
    _signup(11, "eva@example.com"),
    b.request(12, "PUT /users/:id", "/users/3", ADMIN, {"email": "other@example.com"}),
    _signup(13, "eva@example.com"),
    b.request(14, USER, "/users/2", ADMIN),
    _order(15, 1),
    b.request(16, "DELETE /menus/:menuId/dishes/:id", "/menus/1/dishes/3", ADMIN),  # its order went with the account
    b.request(17, USER, "/users/4", ADMIN),
    _signup(18, "new@example.com"),
    b.request(19, "POST /reservations", "/reservations", b.actor(5), {"restaurantId": 1, "date": "2026-08-01", "time": "20:00", "numPeople": 2}),
    b.request(20, "POST /menus", "/menus", ADMIN, "{'name': 'x'}"),
]
EXPECTED = {
    1: (201, 1, Decimal("20.00")), 2: (200, 1, None), 3: (201, 2, Decimal("6.00")), 4: (400, 3, Decimal("0.00")), 5: (201, 3, None),
    6: (201, 4, Decimal("9.00")), 7: (500, 3, None), 8: (200, 2, None), 9: (400, 5, Decimal("0.00")), 10: (201, 3, None), 11: (400, None, None),
    12: (200, 3, None), 13: (201, 4, None), 14: (200, 2, None), 15: (500, None, None), 16: (200, 3, None), 17: (200, 4, None), 18: (201, 5, None),
    19: (201, 1, None), 20: (400, None, None),
}


@pytest.fixture(scope="module")
def stored(spark):
    return b.tables(spark, restaurants=[b.restaurant(1)], app_users=[b.user(1, "a@example.com", "admin", 1), b.user(2, "c@example.com")],
                    menus=[b.menu(1, 1)], dishes=[b.dish(1, 1), b.dish(2, 1)])


def _found(outcomes):
    return {r["seq"]: (r["status"], r["id"], r["total"]) for r in outcomes.collect()}


def test_requests_see_what_earlier_ones_of_any_route_did(spark, stored):
    done = replay(stored, b.log(spark, *reversed(REQUESTS), REQUESTS[0]))
    assert _found(done.outcomes) == EXPECTED
    assert {tuple(r) for r in changes(stored, done).collect()} == {
        ("dishes", 1, "update", 2), ("dishes", 2, "delete", 8), ("app_users", 2, "delete", 14), ("app_users", 3, "insert", 12),
        ("app_users", 5, "insert", 18), ("reservations", 1, "insert", 19)}
    assert done.tables.food_orders.count() == done.tables.order_lines.count() == 0


def test_each_order_of_a_popular_dish_finds_its_price_without_a_look_at_all_others(spark, stored, monkeypatch):
    steps, cut = [], replaying.cut_lineage
    monkeypatch.setattr(replaying, "cut_lineage", lambda df: steps.append(df._jdf.queryExecution().analyzed().toString()) or cut(df))
    requests = [r for i in range(1, 40, 2) for r in (b.request(i, DISH, "/menus/1/dishes/1", ADMIN, {"price": i}), _order(i + 1, 1))]
    found = _found(replay(stored, b.log(spark, *requests)).outcomes)
    assert [found[i + 1][2] for i in range(1, 40, 2)] == [2 * i for i in range(1, 40, 2)]
    joins = [line for step in steps for line in step.splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "dish_id#" in line and "born#" in line]


def test_rows_split_by_a_text_are_those_that_were_there(spark):
    rows = [(1, "PUT /menus/:id", "a"), (2, "DELETE /menus/:id", None), (3, "PUT /menus/:id", ""), (4, "7", "b")]
    df = spark.createDataFrame(rows, "seq long, route string, body string")
    parts = split_by(df, "route")
    assert sorted(tuple(r) for r in parts.collect()) == rows
    assert [r.seq for r in parts.where("route = 'DELETE /menus/:id'").collect()] == [2]
    assert split_by(df.where("seq > 4"), "route").count() == 0
