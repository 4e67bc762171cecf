"""Jobs answer from the current files, and edge values of requests are read as the service reads them."""

from pyspark.sql import functions as F

from tavola.functions.body import body_is_ok, lenient_price, parse_body, field
from tavola.operators import accounts, bookings
from tavola.plans import jobs
from tavola.schema import TABLE_SCHEMAS
from tavola.sources.changes import table_changes
from tavola.sources.requests import requests_for
from tests.builders import actor, log, menu, request, restaurant, statuses, tables, user

BOOK, MENU, REG, PUT = "POST /reservations", "POST /menus", "POST /auth/register", "PUT /users/:id"


def _booking(seq, people="2"):
    body = {"restaurantId": 1, "date": "2026-05-01", "time": "20:00", "numPeople": people}
    return request(seq, BOOK, "/reservations", actor(1), body)


def test_a_replaced_log_gives_its_own_outcomes(spark, tmp_path):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(1, "a@x.test")])
    for name in TABLE_SCHEMAS:
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for n in (2, 5):
        log(spark, *[_booking(i) for i in range(1, n + 1)]).write.mode("overwrite").parquet(f"{tmp_path}/request_log.parquet")
        spark.catalog.refreshByPath(str(tmp_path))
        assert jobs.create_reservations(spark, str(tmp_path)).count() == n
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_party_size_may_be_negative_text(spark):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(1, "a@x.test")])
    result = bookings.create_reservations(t, requests_for(log(spark, _booking(1, "-1"), _booking(2, "1.5")), BOOK))
    assert statuses(result) == {1: 201, 2: 500}


def test_taken_email_comes_before_database_faults(spark):
    t = tables(spark, app_users=[user(1, "a@x.test"), user(2, "b@x.test")])
    changes = [request(1, PUT, "/users/1", actor(1), {"email": "b@x.test", "name": "n" * 101}),
               request(2, PUT, "/users/2", actor(2), {"email": "c@x.test"}),
               request(3, PUT, "/users/1", actor(1), {"email": "b@x.test"}),
               request(4, PUT, "/users/2", actor(2), {"email": "b@x.test"}),
               request(5, PUT, "/users/1", actor(1), {"email": "d@x.test"}),
               request(6, PUT, "/users/2", actor(2), {"email": "b@x.test"})]
    result = accounts.update_users(t, requests_for(log(spark, *changes), PUT))
    assert statuses(result) == {1: 400, 2: 200, 3: 200, 4: 400, 5: 200, 6: 200}


def test_bodies_and_prices(spark):
    rows = spark.createDataFrame([('{"price":"1.0049999"}',), ('{"price":1} junk',), ('{"price":1},{"price":2}',), ('{"price":1.005} ',)], "b string")
    price, _ = lenient_price(field(parse_body(F.col("b")), "price"))
    got = [(r[0], None if r[1] is None else str(r[1])) for r in rows.select(body_is_ok(F.col("b")), price).collect()]
    assert got == [(True, "1.00"), (False, None), (False, None), (True, "1.01")]


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "id long, a string, b string")
    got = table_changes(rows((1, None, "x"), (2, "y", "y"), (3, "z", None)), rows((1, "x", None), (2, "y", None), (4, None, None)), "t")
    assert {(r.id, r.change) for r in got.collect()} == {(1, "update"), (2, "update"), (3, "delete"), (4, "insert")}
