import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tavola.operators import access, accounts, quality
from tavola.operators.activity import LATE_REQUEST_REPORT_SQL, actor_sessions, late_request_report
from tavola.operators.ids import assign_ids, value_buckets
from tavola.schema import FOREIGN_KEYS
from tavola.sources.requests import dedupe_request_log, read_requests, requests_for
from tests.builders import T0, actor, dish, log, menu, order, request, reservation, restaurant, tables, user
from tests.compare import assert_same


def test_read_requests_parses_paths_and_bodies(spark):
    # Bodies below are made up for the test, including deliberately broken JSON.
    rq = log(spark,
             request(1, "GET /menus", "/menus?restaurantId=4", None, None),
             request(2, "PUT /menus/:menuId/dishes/:id", "/menus/3/dishes/9", actor(1), {"name": None, "a": 1}),
             request(3, "POST /orders", "/orders", actor(1), "{'restaurantId': 1}"),
             request(4, "POST /orders", "/orders", actor(1), '{"restaurantId": 1'),
             request(5, "POST /orders", "/orders", actor(1), "[1, 2]"),
             request(6, "GET /orders/:id", "/orders/abc", actor(1), ""),
             request(6, "GET /orders/:id", "/orders/abc", actor(1), ""))
    rows = {r["seq"]: r for r in read_requests(rq).collect()}
    assert len(rows) == 6
    assert rows[1]["query_restaurant_id"] == 4 and rows[1]["path_id"] is None
    assert (rows[2]["menu_id"], rows[2]["path_id"], rows[2]["keys"]) == (3, 9, ["a", "name"])
    assert [rows[s]["status"] for s in (3, 4, 5)] == [400, 400, 400]
    assert rows[6]["body_ok"] and rows[6]["status"] is None and rows[6]["keys"] == []


def test_bodies_and_numbers_end_where_they_should(spark):
    # Made up for the test: text after an object, and line breaks after numbers and times.
    bodies = ['{"a": 1}] junk', '{"a": 1}} junk', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', ' {"a": [1, {}]}\n']
    rows = read_requests(log(spark, *[request(i, "POST /orders", "/orders", actor(1), body) for i, body in enumerate(bodies)],
                             request(9, "GET /orders/:id", "/orders/12\n", actor(1)), request(10, "GET /orders/:id", "/orders/12", actor(1)))).collect()
    got = {r["seq"]: r for r in rows}
    assert [got[i]["body_ok"] for i in range(5)] == [False, False, False, False, True]
    assert (got[9]["path_id"], got[10]["path_id"]) == (None, 12)
    r = "POST /reservations"
    rq = log(spark, request(1, r, "/reservations", actor(1), {"date": "2026-02-28\n", "time": "20:00\n", "numPeople": "3\n"}))
    (row,) = quality.coerce_request_values(requests_for(rq, r)).collect()
    assert (row["date_ok"], row["time_ok"], row["num_ok"]) == (False, False, False)


def test_dedupe_is_idempotent(spark, sf001):
    from tavola.sources.tables import read_request_log
    raw = read_request_log(spark, sf001)
    once = dedupe_request_log(raw)
    assert once.count() == raw.select("seq").distinct().count()
    rows = sorted(map(tuple, once.collect()), key=repr)
    assert rows == sorted(map(tuple, dedupe_request_log(once).collect()), key=repr)
    assert rows == sorted(map(tuple, raw.distinct().collect()), key=repr)


def test_coerce_values(spark):
    r = "POST /menus/:menuId/dishes"
    b = "POST /reservations"
    rq = log(spark, *[request(i, r, "/menus/1/dishes", actor(1), {"price": p})
                      for i, p in enumerate(["12.5abc", "3,50", "1e3", 1.005, "-2", "99999999.995", None, "x"])],
             request(20, b, "/reservations", actor(1), {"date": "2026-02-30", "time": "9:05", "numPeople": "3"}),
             request(21, b, "/reservations", actor(1), {"date": "2026-02-28", "time": "24:00", "numPeople": 2.5}),
             request(22, b, "/reservations", actor(1), {}))
    got = {x["seq"]: x for x in quality.coerce_request_values(requests_for(rq, [r, b])).collect()}
    prices = [(got[i]["price"], got[i]["price_ok"]) for i in range(8)]
    assert prices == [(Decimal("12.50"), True), (Decimal("3.00"), True), (Decimal("1000.00"), True),
                      (Decimal("1.01"), True), (Decimal("-2.00"), True), (None, False), (None, False),
                      (None, False)]
    assert (got[20]["date_ok"], got[20]["reservation_time"], got[20]["num_people"]) == (False, "09:05:00", 3)
    assert (got[21]["reservation_date"], got[21]["time_ok"], got[21]["num_ok"]) == (dt.date(2026, 2, 28), False,
                                                                                    False)
    assert (got[22]["date_ok"], got[22]["time_ok"], got[22]["num_ok"]) == (None, None, None)


def test_normalize_is_idempotent(spark):
    t = tables(spark, app_users=[user(1, " Ana@X.test\t", name=" Ana　"), user(2, "b@x.test")])
    out = {r["id"]: r for r in quality.normalize_accounts(t).collect()}
    assert (out[1]["name"], out[1]["email"], out[1]["changed"]) == ("Ana", "ana@x.test", True)
    assert out[2]["changed"] is False


def test_check_rules_and_unique(spark):
    reg = "POST /auth/register"
    body = {"name": "A", "email": "A@x.test", "passwordHash": "h", "passwordLength": 8}
    rq = log(spark, request(1, reg, "/auth/register", None, body),
             request(2, reg, "/auth/register", None, dict(body, passwordLength=3)),
             request(3, reg, "/auth/register", None, dict(body, role="boss")),
             request(4, reg, "/auth/register", None, dict(body, email="a@x.test ")),
             request(5, reg, "/auth/register", None, dict(body, email="c@x.test")),
             request(6, reg, "/auth/register", None, dict(body, name="n" * 101)))
    req = requests_for(rq, reg)
    rules = {r["seq"]: r["rule"] for r in accounts.check_rules(req).collect()}
    assert rules == {1: None, 2: "min_length", 3: "allowed_value", 4: None, 5: None, 6: "max_length"}
    t = tables(spark, app_users=[user(1, "c@x.test")])
    uniq = {r["seq"]: r["conflict"] for r in accounts.check_signup_unique(t, req).collect()}
    assert uniq == {1: None, 4: "batch", 5: "stored"}


def test_foreign_keys_and_rules(spark):
    t = tables(spark, restaurants=[restaurant(1)], app_users=[user(1, "a@x.test", "Admin", 5)],
               menus=[menu(1, 1)], dishes=[dish(1, 2)], food_orders=[order(1, 1, 1, status="lost")],
               reservations=[reservation(1, 3, 1)])
    fk = {(r["child_table"], r["child_column"], r["child_id"]) for r in quality.check_foreign_keys(t).collect()}
    assert fk == {("app_users", "restaurant_id", 1), ("dishes", "menu_id", 1), ("reservations", "user_id", 1)}
    rules = {(r["table_name"], r["column_name"], r["rule"]) for r in quality.table_rule_violations(t).collect()}
    assert rules == {("app_users", "role", "allowed_value"), ("food_orders", "status", "allowed_value")}


def test_assign_ids_gapless_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("seq"))
    a = assign_ids(df.repartition(13), "seq", 100)
    b = assign_ids(df.coalesce(1), "seq", 100, num_partitions=3)
    ra = sorted((r["seq"], r["id"]) for r in a.collect())
    rb = sorted((r["seq"], r["id"]) for r in b.collect())
    assert ra == rb
    assert [i for _, i in ra] == list(range(100, 5100))


def test_access_rules(spark):
    t = tables(spark, restaurants=[restaurant(10)], menus=[menu(1, 10)], dishes=[dish(5, 1)],
               app_users=[user(4, "a@x.test")], food_orders=[order(88, 4, 10)])
    rq = log(spark,
             request(1, "GET /users", "/users", None),
             request(2, "GET /users", "/users", actor(1, "Admin")),
             request(3, "GET /users", "/users", actor(1, "admin")),
             request(4, "GET /orders/:id", "/orders/88", actor(4)),
             request(5, "GET /orders/:id", "/orders/88", actor(5)),
             request(6, "GET /orders/:id", "/orders/89", actor(5)),
             request(7, "PUT /menus/:menuId/dishes/:id", "/menus/999/dishes/5", actor(2, "admin", 10)),
             request(8, "PUT /menus/:id", "/menus/1", actor(2, "admin", 11)),
             request(9, "POST /restaurants", "/restaurants", None, {"setupKeyOk": True}),
             request(10, "POST /restaurants", "/restaurants", actor(3), {"setupKeyOk": "true"}),
             request(11, "GET /restaurants", "/restaurants", None))
    req = requests_for(rq, None)
    assert {r["seq"]: r["status"] for r in access.require_role(
        req.where(F.col("route") == "GET /users")).collect()} == {1: 401, 2: 403, 3: 200}
    assert {r["seq"]: r["status"] for r in access.owner_or_admin(t, req).collect()} == {4: 200, 5: 403, 6: 404}
    assert {r["seq"]: (r["status"], r["owner_restaurant_id"]) for r in access.tenant_admin(t, req).collect()} == {
        7: (200, 10), 8: (403, 10)}
    assert {r["seq"]: r["allowed"] for r in access.admin_or_setup(
        req.where(F.col("route") == "POST /restaurants")).collect()} == {9: True, 10: False}
    audit = {r["seq"]: r["decision"] for r in access.audit_access_log(t, req).collect()}
    assert audit == {1: "no_token", 2: "denied", 3: "allowed", 4: "allowed", 5: "denied", 6: "not_found",
                     7: "allowed", 8: "denied", 9: "allowed", 10: "denied", 11: "public"}


def test_late_requests_match_sql(spark, sf001):
    from tavola.sources.tables import read_request_log
    report = late_request_report(dedupe_request_log(read_request_log(spark, sf001)))
    assert_same(report, LATE_REQUEST_REPORT_SQL, sf001)


def test_sessions_split_after_gap(spark):
    m = dt.timedelta(minutes=1)
    rq = log(spark, request(1, "GET /users/me", "/users/me", actor(1), ts=T0),
             request(2, "GET /menus", "/menus", actor(1), ts=T0 + 30 * m),
             request(3, "GET /users/me", "/users/me", actor(1), ts=T0 + 61 * m),
             request(4, "GET /menus", "/menus", None, ts=T0))
    got = sorted((r["actor_id"], r["requests"], r["routes"]) for r in actor_sessions(rq).collect())
    assert got == [(1, 1, ["GET /users/me"]), (1, 2, ["GET /menus", "GET /users/me"])]


def test_far_off_values_leave_buckets_even(spark):
    values = [*range(-500, 500), 10**15, -10**15, 7, 7]
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    rows = df.select("seq", value_buckets(df, "seq", 10).alias("bucket")).collect()
    sizes = Counter(r.bucket for r in rows)
    assert len(sizes) == 10 and max(sizes.values()) < 150
    assert [r.bucket for r in sorted(rows)] == sorted(r.bucket for r in rows)
    ids = {r.seq: r.id for r in assign_ids(df.distinct(), "seq", 5, num_partitions=10).collect()}
    assert [ids[v] for v in sorted(set(values))] == list(range(5, 5 + len(set(values))))


@pytest.mark.parametrize("values", [[], [3], [None, 3, 3]])
def test_buckets_of_few_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    assert {r[0] for r in df.select(value_buckets(df, "seq", 4)).collect()} <= {0}


def test_each_parent_table_is_joined_once(spark):
    plan = quality.check_foreign_keys(tables(spark))._jdf.queryExecution().analyzed().toString()
    assert plan.count("LeftAnti") == len({parent for _, _, parent in FOREIGN_KEYS})


def test_references_are_not_sorted(spark):
    found = quality.check_foreign_keys(tables(spark, restaurants=[restaurant(1)], menus=[menu(1, 1), menu(2, 1), menu(3, 4)]))
    assert [r.child_id for r in found.collect()] == [3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan and "SortMergeJoin" not in plan


def test_sessions_of_one_dominant_caller(spark):
    rng = random.Random(6)
    calls = [(1 if rng.random() < 0.9 else 2, T0 + dt.timedelta(minutes=rng.choice((1, 10)) * rng.randrange(9000))) for _ in range(2500)]
    rq = spark.createDataFrame([((i,), ts, "GET /menus") for i, ts in calls], "actor struct<id long>, ts timestamp, route string")
    want = []
    for i, ts in sorted(calls):
        if want and want[-1][0] == i and ts - want[-1][2] <= dt.timedelta(minutes=30):
            want[-1][2:] = [ts, want[-1][3] + 1]
        else:
            want.append([i, ts, ts, 1])
    got = actor_sessions(rq).collect()
    assert sorted([r.actor_id, r.session_start, r.session_end, r.requests] for r in got) == want
