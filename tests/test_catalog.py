from decimal import Decimal

from tavola.operators import bookings
from tavola.sources.requests import requests_for
from tests.builders import (actor, dish, line, log, menu, order, request, reservation, restaurant, statuses,
                            tables, user)


def _setup_body(name, code_length=6, setup=False):
    return {"name": name, "adminCodeHash": "h-made-up", "codeLength": code_length, "setupKeyOk": setup}


def test_reservations_create_and_cancel(spark):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(7, "a@x.test")],
               reservations=[reservation(55, 99, 1, "completed"), reservation(56, 7, 1)])
    c, d = "POST /reservations", "DELETE /reservations/:id"
    ok = {"restaurantId": 1, "date": "2026-03-30", "time": "18:00", "numPeople": 2}
    rq = log(spark,
             request(1, c, "/reservations", actor(7), {"restaurantId": 1, "date": "2026-03-30"}),
             request(2, c, "/reservations", actor(7), ok),
             request(3, c, "/reservations", actor(7), dict(ok, numPeople=0)),
             request(4, c, "/reservations", actor(7), dict(ok, numPeople=-1)),
             request(5, c, "/reservations", actor(7), dict(ok, restaurantId=5)),
             request(6, c, "/reservations", actor(7), dict(ok, date="2026-02-30")),
             request(7, c, "/reservations", actor(7), dict(ok, time="7pm")),
             request(8, c, "/reservations", actor(7), dict(ok, numPeople="0")),
             request(9, d, "/reservations/54", actor(7)),
             request(10, d, "/reservations/55", actor(7)),
             request(11, d, "/reservations/56", actor(7)),
             request(12, d, "/reservations/55", actor(3, "admin", 4)),
             request(13, d, "/reservations/56", actor(7)))
    created = bookings.create_reservations(t, requests_for(rq, c))
    assert statuses(created) == {1: 400, 2: 201, 3: 400, 4: 201, 5: 500, 6: 500, 7: 500, 8: 201}
    row = created.tables.reservations.where("id = 57").first()
    assert (row["reservation_time"], row["status"], row["user_id"]) == ("18:00:00", "pending", 7)
    cancelled = bookings.cancel_reservations(t, requests_for(rq, d))
    assert statuses(cancelled) == {9: 404, 10: 403, 11: 200, 12: 200, 13: 200}
    assert {x["id"]: x["status"] for x in cancelled.tables.reservations.collect()} == {55: "cancelled",
                                                                                       56: "cancelled"}
