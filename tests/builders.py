"""Small tables and request logs built row by row for scenario tests.

All names, emails, hashes and request bodies here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from tavola.schema import REQUEST_LOG_SCHEMA, TABLE_SCHEMAS
from tavola.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)
HASH = "$2b$10$madeupmadeupmadeupmadeupmadeupmadeupmadeupmadeupmadeu"


def restaurant(id, name="Casa", created_at=T0):
    return (id, name, HASH, created_at)


def user(id, email, role="client", restaurant_id=None, name="Ana"):
    return (id, name, email, HASH, role, restaurant_id, T0, T0)


def menu(id, restaurant_id, name="Carta", description=None):
    return (id, name, description, restaurant_id, T0, T0)


def dish(id, menu_id, price="10.00", name="Sopa", description=None):
    return (id, name, description, Decimal(price), menu_id, T0, T0)


def reservation(id, user_id, restaurant_id, status="pending"):
    return (id, user_id, restaurant_id, dt.date(2026, 3, 30), "18:00:00", 2, status, T0, T0)


def order(id, user_id, restaurant_id, total="0.00", status="pending"):
    return (id, user_id, restaurant_id, "pickup", status, Decimal(total), T0, T0)


def line(id, order_id, dish_id, quantity=1, unit_price="10.00"):
    p = Decimal(unit_price)
    return (id, order_id, dish_id, quantity, p, p * quantity)


def tables(spark, **rows):
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name])
                     for name in TABLE_SCHEMAS})


def actor(id, role="client", restaurant_id=None):
    return (id, role, restaurant_id)


def request(seq, route, path, actor=None, body=None, ts=None):
    if body is not None and not isinstance(body, str):
        body = json.dumps(body)
    method = route.split(" ")[0]
    return (seq, ts or T0 + dt.timedelta(seconds=seq), method, route, path, actor, body)


def log(spark, *reqs):
    return spark.createDataFrame(list(reqs), REQUEST_LOG_SCHEMA)


def outcomes(result):
    return {r["seq"]: (r["status"], r["id"]) for r in result.outcomes.collect()}


def statuses(result):
    return {r["seq"]: r["status"] for r in result.outcomes.collect()}
