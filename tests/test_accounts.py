from tavola.operators import accounts
from tavola.sources.requests import requests_for
from tests.builders import actor, log, order, line, request, reservation, restaurant, statuses, tables, user

REG = "POST /auth/register"


def _signup(seq, email, password_length=8, role=None, name="Ana", restaurant=None, code_ok=True):
    body = {"name": name, "email": email, "passwordHash": "h-made-up", "passwordLength": password_length}
    if role is not None:
        body["role"] = role
    if restaurant is not None:
        body.update({"restaurantName": restaurant, "codeLength": 6, "codeOk": code_ok})
    return request(seq, REG, "/auth/register", None, body)


def test_register_normalises_and_rejects_taken_email(spark):
    t = tables(spark, app_users=[user(1, "taken@x.test")])
    req = requests_for(log(spark, _signup(1, "  New.User@X.test "), _signup(2, "taken@x.test"),
                           _signup(3, "dup@x.test", 5), _signup(4, "dup@x.test"), _signup(5, "dup@x.test"),
                           _signup(6, "r@x.test", role="chef"), _signup(7, "t @x.test", name="\t　 ")), REG)
    result = accounts.register_users(t, req)
    assert statuses(result) == {1: 201, 2: 400, 3: 400, 4: 201, 5: 400, 6: 400, 7: 400}
    new = {r["email"]: r for r in result.tables.app_users.where("id > 1").collect()}
    assert set(new) == {"new.user@x.test", "dup@x.test"}
    assert new["new.user@x.test"]["role"] == "client" and new["new.user@x.test"]["restaurant_id"] is None
    assert sorted(r["id"] for r in new.values()) == [2, 3]


def test_admin_claims_settle_in_order(spark):
    t = tables(spark, restaurants=[restaurant(1, "Casa"), restaurant(2, "Mar"), restaurant(3, "Sol")],
               app_users=[user(9, "boss@x.test", "admin", 3)])
    req = requests_for(log(spark, _signup(1, "a@x.test", role="admin", restaurant="Casa"),
                           _signup(2, "b@x.test", role="admin", restaurant="Casa"),
                           _signup(3, "b@x.test", role=" Admin", restaurant=" Mar "),
                           _signup(4, "c@x.test", role="admin", restaurant="CASA"),
                           _signup(5, "d@x.test", role="admin", restaurant="Mar", code_ok=False),
                           _signup(6, "e@x.test", role="admin", restaurant="Sol")), REG)
    result = accounts.register_users(t, req)
    assert statuses(result) == {1: 201, 2: 409, 3: 201, 4: 404, 5: 401, 6: 409}
    admins = {r["email"]: r["restaurant_id"] for r in result.tables.app_users.where("role = 'admin'").collect()}
    assert admins == {"boss@x.test": 3, "a@x.test": 1, "b@x.test": 2}
    claims = {r["seq"]: (r["status"], r["restaurant_id"]) for r in accounts.resolve_admin_claims(t, req).collect()}
    assert claims == {1: (201, 1), 2: (409, 1), 3: (201, 2), 4: (404, None), 5: (401, 2), 6: (409, 3)}


def test_logins_match_email_exactly(spark):
    t = tables(spark, app_users=[user(1, "ana@x.test", name="Ana")])
    r = "POST /auth/login"
    req = requests_for(log(spark,
                           request(1, r, "/auth/login", None, {"email": "ana@x.test", "passwordLength": 0}),
                           request(2, r, "/auth/login", None, {"email": "ana@x.test", "passwordLength": 9,
                                                               "passwordOk": False}),
                           request(3, r, "/auth/login", None, {"email": "ana@x.test", "passwordLength": 9,
                                                               "passwordOk": True}),
                           request(4, r, "/auth/login", None, {"email": "Ana@x.test", "passwordLength": 9,
                                                               "passwordOk": True})), r)
    rows = {x["seq"]: x for x in accounts.resolve_logins(t, req).collect()}
    assert {k: v["status"] for k, v in rows.items()} == {1: 400, 2: 401, 3: 200, 4: 401}
    assert rows[3]["name"] == "Ana" and rows[2]["id"] is None


def test_update_users_rules(spark):
    t = tables(spark, restaurants=[restaurant(1)],
               app_users=[user(1, "a@x.test"), user(2, "b@x.test"), user(3, "c@x.test")])
    r = "PUT /users/:id"
    req = requests_for(log(spark,
                           request(1, r, "/users/1", actor(1), {"role": "admin"}),
                           request(2, r, "/users/1", actor(2), {"name": "X"}),
                           request(3, r, "/users/1", actor(1), {"email": "b@x.test"}),
                           request(4, r, "/users/2", actor(2), {"email": "z@x.test"}),
                           request(5, r, "/users/3", actor(3), {"email": "b@x.test"}),
                           request(6, r, "/users/1", actor(1), {"email": "z@x.test"}),
                           request(7, r, "/users/3", actor(9, "admin"), {"role": "admin", "restaurantId": 1,
                                                                          "name": "Boss"}),
                           request(8, r, "/users/3", actor(9, "admin"), {"restaurantId": 5}),
                           request(9, r, "/users/77", actor(9, "admin"), {"name": "Q"}),
                           request(10, r, "/users/1", None, {"name": "Q"})), r)
    result = accounts.update_users(t, req)
    assert statuses(result) == {1: 400, 2: 403, 3: 400, 4: 200, 5: 200, 6: 400, 7: 200, 8: 500, 9: 404, 10: 401}
    users = {x["id"]: x for x in result.tables.app_users.collect()}
    assert users[2]["email"] == "z@x.test" and users[3]["email"] == "b@x.test"
    assert (users[3]["name"], users[3]["role"], users[3]["restaurant_id"]) == ("Boss", "admin", 1)
    assert users[1]["email"] == "a@x.test" and users[1]["role"] == "client"


def test_delete_users_cascades(spark):
    t = tables(spark, app_users=[user(1, "a@x.test"), user(2, "b@x.test")],
               reservations=[reservation(1, 1, 1), reservation(2, 2, 1)],
               food_orders=[order(1, 1, 1), order(2, 2, 1)],
               order_lines=[line(1, 1, 1), line(2, 1, 1), line(3, 2, 1)])
    r = "DELETE /users/:id"
    req = requests_for(log(spark, request(1, r, "/users/1", actor(5, "client")),
                           request(2, r, "/users/1", actor(5, "admin")),
                           request(3, r, "/users/1", actor(5, "admin")),
                           request(4, r, "/users/8", actor(5, "admin"))), r)
    result = accounts.delete_users(t, req)
    assert statuses(result) == {1: 403, 2: 200, 3: 404, 4: 404}
    tb = result.tables
    assert [x["id"] for x in tb.app_users.collect()] == [2]
    assert [x["id"] for x in tb.reservations.collect()] == [2]
    assert [x["id"] for x in tb.food_orders.collect()] == [2]
    assert [x["id"] for x in tb.order_lines.collect()] == [3]


def test_profiles_and_reads_hide_the_hash(spark):
    t = tables(spark, app_users=[user(1, "a@x.test")])
    rq = log(spark, request(1, "GET /users/me", "/users/me", actor(1)),
             request(2, "GET /users/me", "/users/me", actor(2)),
             request(3, "GET /users/me", "/users/me"),
             request(4, "GET /users/:id", "/users/1", actor(1)),
             request(5, "GET /users/:id", "/users/1", actor(2, "admin", 1)))
    prof = accounts.user_profiles(t, requests_for(rq, "GET /users/me"))
    assert "password_hash" not in prof.columns
    assert {x["seq"]: x["status"] for x in prof.collect()} == {1: 200, 2: 404, 3: 401}
    by_id = accounts.users_by_id(t, requests_for(rq, "GET /users/:id"))
    assert {x["seq"]: x["status"] for x in by_id.collect()} == {4: 403, 5: 200}
