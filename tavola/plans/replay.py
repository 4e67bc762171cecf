"""Replaying logged requests of all routes in the order they arrived.

Every request sees what earlier ones did, whatever their route.  No request is handled on its
own, though.  Rows have lifetimes in terms of ``seq``, and a request looks up what was there at
its own ``seq``.  Venues depend on no other route, accounts only on venues, and bookings and
order headers only on these two, so they are decided in this order.  Where requests bear on each
other (accounts; dishes, menus and order lines), all of them are judged by the set accepted so
far, again and again until that set stays the same.  A request depends on earlier ones only, so
there is just one such set, and every pass settles one more step of the longest chain.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.operators import accounts, bookings, catalog, orders
from tavola.operators.access import actor_is, no_actor, tenant_allowed
from tavola.operators.ids import assign_ids, default_buckets, next_id, value_buckets
from tavola.operators.named import named_ids, rows_named
from tavola.operators.result import decide, null_safe
from tavola.session import cut_lineage, split_by
from tavola.sources.changes import rows_to_merge
from tavola.sources.requests import requests_for
from tavola.sources.tables import TABLE_NAMES, Tables, read_request_logs, read_tables, write_tables

#: Before and after every ``seq``.
START, END = -(1 << 62), 1 << 62


@dataclasses.dataclass(frozen=True)
class Replay:
    """Tables after the log, one outcome per write request, and the rows that it wrote or removed.

    ``outcomes`` has ``seq, route, status, reason, id, total``.  ``touched`` has, by table, the
    ``id`` of each row that was ever written or removed and the ``seq`` of the last request to do so.
    """

    tables: Tables
    outcomes: DataFrame
    touched: dict[str, DataFrame]

    def row_changes(self, name: str) -> DataFrame:
        """The rows of a table that the log wrote, and the ids that it removed, to be merged into the stored ones."""
        return rows_to_merge(self.touched[name].select("id"), getattr(self.tables, name))

    def next_ids(self) -> DataFrame:
        """By ``table_name``, the id after the largest that the log wrote or removed."""
        return _union(*[rows.agg(F.lit(name).alias("table_name"), (F.max("id") + 1).alias("next_id")) for name, rows in self.touched.items()])


def _of(log: DataFrame, route: str) -> DataFrame:
    return log.where(F.col("route") == route)


def _union(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _during(req: DataFrame, lives: DataFrame, same: Column) -> DataFrame:
    """``req`` with the row of ``lives`` that was there (``born`` to ``died``) at its ``seq``, if any."""
    there = (F.col("born") < F.col("seq")) & (F.col("died") >= F.col("seq"))
    return req.join(lives, same & there, "left").drop("born", "died")


def _latest(req: DataFrame, lives: DataFrame, key: str) -> DataFrame:
    """``_during`` for rows with the same ``key`` whose lives follow each other, such as versions of a dish.

    A join would compare all requests for a popular dish with all its versions.  Here both pass by once, in order of time.
    """
    kept = [c for c in lives.columns if c not in (key, "born")]
    lives = lives.where(F.col(key).isNotNull() & (F.col("born") < F.col("died"))).select(key, F.col("born").alias("seq"), F.struct(*kept).alias("_life"))
    earlier = Window.partitionBy(key).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    found = (req.withColumn("_asked", F.lit(True)).unionByName(lives, allowMissingColumns=True)
             .withColumn("_life", F.last("_life", True).over(earlier)).where("_asked"))
    there = F.col("_life.died") >= F.col("seq")
    return found.select(*req.columns, *[F.when(there, F.col(f"_life.{c}")).alias(c) for c in kept if c != "died"])


def _settled(spark: SparkSession, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Outcomes that follow from the very requests (``seq``) that they accept."""
    accepted, mark = spark.createDataFrame([], "seq long"), (0, None)
    while True:
        outcomes = cut_lineage(judge(accepted))
        accepted = _accepted(outcomes)
        after = tuple(accepted.agg(F.count("*"), F.sum(F.xxhash64("seq").cast("decimal(38,0)"))).first())
        if after == mark:
            return outcomes
        mark = after


def _accepted(outcomes: DataFrame, route: str | None = None) -> DataFrame:
    ok = outcomes.where("status < 300")
    return ok.select("seq") if route is None else ok.where(F.col("route") == route).select("seq", "id")


def _flagged(req: DataFrame, accepted: DataFrame) -> DataFrame:
    return req.join(accepted.withColumn("ok", F.lit(True)), "seq", "left").withColumn("ok", F.coalesce("ok", F.lit(False)))


def _outcomes(req: DataFrame, route: str, verdict: tuple[Column, Column], id_: Column) -> DataFrame:
    status, reason = verdict
    return req.select("seq", F.lit(route).alias("route"), status.alias("status"), reason.alias("reason"), id_.cast("long").alias("id"))


def _new_id() -> Column:
    return F.when(F.col("ok"), F.col("new_id"))


def _history(values: dict[str, str]) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """A function that turns events into what each request to change a row finds, and the versions of all rows.

    Events have ``seq, id, act`` (new, change or delete) and ``ok``.  ``values`` maps a column
    to the flag that says whether an event sets it.
    """
    order = Window.partitionBy("id").orderBy("seq")

    def state(frame) -> list[Column]:
        def seen(act: str) -> Column:
            return F.coalesce(F.max(F.col("ok") & (F.col("act") == act)).over(frame), F.lit(False))

        last = [F.last(F.when(F.col("ok") & F.col(flag), F.struct(value)), True).over(frame)[value].alias(f"_{value}") for value, flag in values.items()]
        return [(seen("new") & ~seen("delete")).alias("alive"), *last]

    before, after = state(order.rowsBetween(Window.unboundedPreceding, -1)), state(order.rowsBetween(Window.unboundedPreceding, 0))
    span = [F.col("seq").alias("born"), F.lead("seq", 1, END).over(order).alias("died")]

    def apply(events: DataFrame) -> tuple[DataFrame, DataFrame]:
        events = cut_lineage(events)
        found = events.select("seq", "act", *before).where("act <> 'new'").drop("act")
        return cut_lineage(found), cut_lineage(events.where("ok").select("id", *span, *after).where("alive").drop("alive"))

    return apply


def _holders(asked: DataFrame, held: DataFrame, name: str) -> DataFrame:
    """How many rows of ``held`` (``key, born, died``) have the ``key`` of each request (``seq, key``) at that time."""
    steps = _union(held.select("key", F.col("born").alias("seq"), F.lit(1).alias("step")),
                   held.select("key", F.col("died").alias("seq"), F.lit(-1).alias("step")),
                   asked.select("key", "seq", F.lit(0).alias("step"))).where("key IS NOT NULL")
    before = Window.partitionBy("key").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return cut_lineage(steps.withColumn(name, F.coalesce(F.sum("step").over(before), F.lit(0))).where("step = 0").select("seq", name))


def _accounts(t: Tables, log: DataFrame, venues: DataFrame, first_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of sign-ups, account updates and deletes; new accounts; accepted updates."""
    is_admin = F.col("role") == accounts.ROLE_ADMIN
    signups = accounts.signup_fields(_of(log, "POST /auth/register"))
    signups = signups.withColumn("wanted", F.when(is_admin, accounts.js_trim(F.col("restaurant_name_raw"))))
    signups = cut_lineage(_during(signups, venues.withColumnRenamed("_vid", "restaurant_id"), F.col("wanted") == F.col("_vname"))
                          .withColumn("venue", F.when(is_admin, F.col("restaurant_id"))).drop("wanted", "_vname"))
    updates = cut_lineage(_during(accounts.account_patch_fields(_of(log, "PUT /users/:id")), venues, F.col("new_venue") == F.col("_vid"))
                          .withColumn("venue_ok", F.col("_vid").isNotNull()).drop("_vid", "_vname"))
    deletes = cut_lineage(_of(log, "DELETE /users/:id").select("seq", "actor", "body_ok", F.col("path_id").alias("target")))

    stored = t.app_users.select("id", "email", "role", F.col("restaurant_id").alias("venue"))
    emails = _union(signups.select("seq", F.col("email").alias("key")), updates.select("seq", F.col("new_email").alias("key")))
    known = cut_lineage(_union(
        stored.join(_union(updates.select("target"), deletes.select("target")), F.col("id") == F.col("target"), "left_semi"),
        stored.join(emails, F.col("email") == F.col("key"), "left_semi"),
        stored.join(signups.select(F.col("venue").alias("claimed")), F.col("venue") == F.col("claimed"), "left_semi")).dropDuplicates(["id"]))

    yes, no = F.lit(True), F.lit(False)
    stated = ["email", yes.alias("has_email"), "role", yes.alias("has_role"), "venue", yes.alias("has_venue")]
    known = cut_lineage(known.select(F.lit(START).alias("seq"), "id", F.lit("new").alias("act"), *stated, yes.alias("ok")))
    writes = cut_lineage(_union(
        updates.select("seq", F.col("target").alias("id"), F.lit("change").alias("act"), F.col("new_email").alias("email"), F.col("new_email").isNotNull().alias("has_email"),
                       F.col("new_role").alias("role"), F.col("new_role").isNotNull().alias("has_role"), F.col("new_venue").alias("venue"), F.col("venue_given").alias("has_venue")),
        deletes.select("seq", F.col("target").alias("id"), F.lit("delete").alias("act"), F.lit(None).cast("string").alias("email"), no.alias("has_email"),
                       F.lit(None).cast("string").alias("role"), no.alias("has_role"), F.lit(None).cast("long").alias("venue"), no.alias("has_venue"))))
    claims = signups.select("seq", F.col("venue").alias("key"))
    history = _history({"email": "has_email", "role": "has_role", "venue": "has_venue"})
    alive = null_safe(F.col("alive"))
    others = F.col("n_email") - F.when(F.col("alive") & (F.col("_email") == F.col("new_email")), 1).otherwise(0) > 0
    taken_by = {"stored_email": null_safe(F.col("n_email") > 0), "has_admin": null_safe(F.col("n_admin") > 0)}
    joined = decide(accounts.signup_rules(signups) + accounts.register_checks(False), 201)
    changed = decide(accounts.account_patch_checks(others), 200)
    gone = decide([(~F.col("body_ok"), 400, "bad_body"), (no_actor(), 401, "no_actor"), (~actor_is(accounts.ROLE_ADMIN), 403, "forbidden"), (~alive, 404, "not_found")], 200)
    role = F.when(is_admin, F.col("role")).otherwise(F.lit(accounts.ROLE_CLIENT))
    bucket = value_buckets(signups, "seq", default_buckets(signups))

    def judge(accepted: DataFrame) -> DataFrame:
        new = cut_lineage(assign_ids(signups.join(accepted, "seq").select("seq", "email", role.alias("role"), "venue"), "seq", first_id, bucket=bucket))
        found, versions = history(_union(known, new.select("seq", "id", F.lit("new").alias("act"), *stated, yes.alias("ok")), _flagged(writes, accepted)))
        taken = _holders(emails, versions.withColumnRenamed("_email", "key"), "n_email")
        claimed = _holders(claims, versions.where(F.col("_role") == accounts.ROLE_ADMIN).withColumnRenamed("_venue", "key"), "n_admin")
        s = (signups.join(taken, "seq", "left").join(claimed, "seq", "left").join(new.select("seq", F.col("id").alias("new_id"), yes.alias("ok")), "seq", "left")
             .withColumns(taken_by))
        u = updates.join(taken, "seq", "left").join(found, "seq", "left").withColumn("target_found", alive)
        return _union(_outcomes(s, "POST /auth/register", joined, _new_id()), _outcomes(u, "PUT /users/:id", changed, F.col("target")),
                      _outcomes(deletes.join(found, "seq", "left"), "DELETE /users/:id", gone, F.col("target")))

    outcomes = _settled(log.sparkSession, judge)
    new = signups.join(_accepted(outcomes, "POST /auth/register"), "seq").select(
        "seq", "id", "name", "email", "password_hash", F.when(is_admin, F.col("role")).otherwise(F.lit(accounts.ROLE_CLIENT)).alias("role"),
        F.col("venue").alias("restaurant_id"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    patches = updates.join(_accepted(outcomes, "PUT /users/:id"), "seq").select(
        "seq", "ts", "id", "new_name", "new_email", F.col("new_hash").alias("new_password_hash"), "new_role", F.col("new_venue").alias("new_restaurant_id"),
        *[F.col(c).isNotNull().alias(f"has_{c}") for c in ("new_name", "new_email", "new_hash", "new_role")], "venue_given")
    return outcomes, new, patches


ACCOUNT_PATCH = {"name": "has_new_name", "email": "has_new_email", "password_hash": "has_new_hash", "role": "has_new_role", "restaurant_id": "venue_given"}


def _added(table: DataFrame, new: DataFrame) -> DataFrame:
    return table.unionByName(new.select(*table.columns))


def replay(t: Tables, log: DataFrame, first_ids: dict[str, int] | None = None) -> Replay:
    """Apply all write requests in ``log`` to ``t`` as if one by one in ``seq`` order.

    New rows are numbered from the table's largest id on, or from ``first_ids`` where rows with
    larger ids have been deleted before.
    """
    def first(name: str) -> int:
        return max(next_id(getattr(t, name)), (first_ids or {}).get(name, 1))

    log = split_by(requests_for(log.where("method <> 'GET' AND route <> 'POST /auth/login'")), "route")  # parsed once for all routes

    made = catalog.create_restaurants(t, _of(log, "POST /restaurants"), first("restaurants"))
    venue_outcomes = cut_lineage(made.outcomes.withColumn("route", F.lit("POST /restaurants")))
    new_venues = made.added["restaurants"].join(_accepted(venue_outcomes, "POST /restaurants"), "id")
    venues = cut_lineage(_union(t.restaurants.select(F.col("id").alias("_vid"), F.col("name").alias("_vname"), F.lit(START).alias("born")),
                                new_venues.select(F.col("id").alias("_vid"), F.col("name").alias("_vname"), F.col("seq").alias("born")))
                         .withColumn("died", F.lit(END)))

    user_outcomes, new_users, patches = _accounts(t, log, venues, first("app_users"))
    new_users = cut_lineage(new_users)
    lost_users = _accepted(user_outcomes, "DELETE /users/:id").select(F.col("id").alias("user_id"), F.col("seq").alias("lost"))
    users = (_union(t.app_users.select("id", F.lit(START).alias("born")), new_users.select("id", F.col("seq").alias("born")))
             .join(lost_users, F.col("id") == F.col("user_id"), "left")
             .select(F.col("id").alias("_uid"), "born", F.coalesce("lost", F.lit(END)).alias("died"), F.coalesce("lost", F.lit(END)).alias("lost")))
    app_users = catalog.apply_patch(_added(t.app_users, new_users), catalog.fold(patches, "id", ACCOUNT_PATCH), ACCOUNT_PATCH)

    def by_caller(r: DataFrame) -> DataFrame:
        r = _during(r, venues, F.col("restaurant_id") == F.col("_vid"))
        return _during(r, users, F.col("actor.id") == F.col("_uid"))

    status, reason = decide(bookings.booking_checks(), 201)
    booked = cut_lineage(by_caller(bookings.booking_fields(_of(log, "POST /reservations"))).withColumn("status", status).withColumn("reason", reason))
    new_bookings = cut_lineage(assign_ids(booked.where("status = 201"), "seq", first("reservations")).select(
        "seq", "id", F.col("_uid").alias("user_id"), "restaurant_id", "reservation_date", "reservation_time", "num_people",
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")))
    cancels = _of(log, "DELETE /reservations/:id").select("seq", "ts", "actor", "body_ok", "path_id")
    all_bookings = _added(t.reservations, new_bookings)
    lives = (_union(t.reservations.select("id", "user_id", F.lit(START).alias("born")), new_bookings.select("id", "user_id", F.col("seq").alias("born")))
             .join(cancels.select("path_id"), F.col("id") == F.col("path_id"), "left_semi").join(lost_users, "user_id", "left")
             .select(F.col("id").alias("_bid"), F.col("user_id").alias("_owner"), "born", F.coalesce("lost", F.lit(END)).alias("died")))
    booking_outcomes = cut_lineage(_union(
        booked.join(new_bookings.select("seq", "id"), "seq", "left").select("seq", F.lit("POST /reservations").alias("route"), "status", "reason", "id"),
        _outcomes(_during(cancels, lives, F.col("path_id") == F.col("_bid")), "DELETE /reservations/:id", decide(bookings.cancel_checks(), 200), F.col("path_id"))))
    cancelled = (cancels.join(_accepted(booking_outcomes, "DELETE /reservations/:id"), "seq").withColumn("new_status", F.lit("cancelled")).withColumn("yes", F.lit(True)))
    reservations = catalog.apply_patch(all_bookings, catalog.fold(cancelled, "id", {"status": "yes"}), {"status": "yes"})

    header, why = decide(orders.header_checks(), 0)
    placed = cut_lineage(by_caller(orders.order_fields(_of(log, "POST /orders"))).withColumn("h_status", header).withColumn("h_reason", why))
    headers = cut_lineage(assign_ids(placed.where("h_status = 0").select("seq", "lost"), "seq", first("food_orders")))
    items = cut_lineage(orders.order_items(placed.where("h_status = 0")).join(headers.select("seq", "lost"), "seq"))
    menu = _menus(t, log, venues, lost_users, items, first)

    judged = cut_lineage(orders.judge_orders(placed.drop("v", "lost").join(orders.order_sums(menu.items), "seq", "left")).join(headers.select("seq", "id"), "seq", "left"))
    order_outcomes = judged.select("seq", F.lit("POST /orders").alias("route"), "status", "reason", "id", F.when(F.col("id").isNotNull(), F.col("total")).alias("total"))
    new_orders = judged.where("id IS NOT NULL").select("id", "seq", F.col("_uid").alias("user_id"), "restaurant_id", "order_type", F.lit("pending").alias("status"),
                                                       "total", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    lines = menu.items.join(judged.where("id IS NOT NULL").select("seq", "first_bad", F.col("id").alias("order_id")), "seq").where("first_bad IS NULL OR pos < first_bad")
    new_lines = cut_lineage(assign_ids(lines.select("seq", "pos", "order_id", "dish_id", "quantity", "unit_price", "subtotal"), ["seq", "pos"], first("order_lines")))

    all_orders, all_lines = _added(t.food_orders, new_orders), _added(t.order_lines, new_lines)
    lost_bookings = all_bookings.join(lost_users, "user_id").select("id", F.col("lost").alias("seq"))
    lost_orders = cut_lineage(all_orders.join(lost_users, "user_id").select("id", F.col("lost").alias("seq")))
    lost_lines = all_lines.join(lost_orders.select(F.col("id").alias("order_id"), "seq"), "order_id").select("id", "seq")

    tables = Tables(
        restaurants=made.tables.restaurants,
        app_users=app_users.join(lost_users, F.col("id") == F.col("user_id"), "left_anti"),
        menus=menu.menus, dishes=menu.dishes,
        reservations=reservations.join(lost_users, "user_id", "left_anti").select(*t.reservations.columns),
        food_orders=all_orders.join(lost_users, "user_id", "left_anti").select(*t.food_orders.columns),
        order_lines=all_lines.join(lost_orders.select(F.col("id").alias("order_id")), "order_id", "left_anti").select(*t.order_lines.columns))
    written = {
        "restaurants": [new_venues.select("id", "seq")],
        "app_users": [user_outcomes.where("status < 300").select("id", "seq")],
        "menus": menu.touched_menus, "dishes": menu.touched_dishes,
        "reservations": [booking_outcomes.where("status < 300").select("id", "seq"), lost_bookings],
        "food_orders": [new_orders.select("id", "seq"), lost_orders],
        "order_lines": [new_lines.select("id", "seq"), lost_lines],
    }
    touched = {name: _union(*parts).groupBy("id").agg(F.max("seq").alias("seq")) for name, parts in written.items()}
    no_total = F.lit(None).cast("decimal(10,2)")
    others = _union(*[o.select("seq", "route", "status", "reason", "id") for o in (venue_outcomes, user_outcomes, booking_outcomes, menu.outcomes)])
    return Replay(tables, others.withColumn("total", no_total).unionByName(order_outcomes), touched)


def reachable(t: Tables, log: DataFrame) -> Tables:
    """``t`` with only those bookings, orders and order lines that requests in ``log`` can change or depend on.

    These are cancelled bookings, what belongs to deleted accounts, and lines that keep a dish
    from being deleted.  The ids that requests name are joined to the tables as they are read.
    """
    deletes = ("DELETE /reservations/:id", "DELETE /users/:id", "DELETE /menus/:id", "DELETE /menus/:menuId/dishes/:id")
    named = cut_lineage(requests_for(log, deletes).select("route", "path_id").distinct())

    def rows(table: DataFrame, *keys: tuple[str, DataFrame]) -> DataFrame:
        found = [rows_named(table, column, named_ids(ids)) for column, ids in keys]
        return cut_lineage(_union(*found).dropDuplicates(["id"]))

    bookings_named, users, menus, dishes = (named.where(F.col("route") == route).select("path_id") for route in deletes)
    own_orders = rows(t.food_orders, ("user_id", users))
    at_risk = rows(t.dishes.select("id", "menu_id"), ("id", dishes), ("menu_id", menus))
    return t.replace(
        reservations=rows(t.reservations, ("id", bookings_named), ("user_id", users)), food_orders=own_orders,
        order_lines=rows(t.order_lines, ("order_id", own_orders.select("id")), ("dish_id", at_risk.select("id"))))


@dataclasses.dataclass(frozen=True)
class _Menus:
    menus: DataFrame
    dishes: DataFrame
    items: DataFrame
    outcomes: DataFrame
    touched_menus: list[DataFrame]
    touched_dishes: list[DataFrame]


def _menus(t: Tables, log: DataFrame, venues: DataFrame, lost_users: DataFrame, items: DataFrame, first: Callable[[str], int]) -> _Menus:
    """Menus and dishes after the log, and the ordered ``items`` at the prices of their time."""
    status, reason = decide(catalog.menu_checks(), 201)
    asked = cut_lineage(_during(catalog.menu_fields(_of(log, "POST /menus")), venues, F.col("restaurant_id") == F.col("_vid"))
                        .withColumn("status", status).withColumn("reason", reason))
    new_menus = cut_lineage(assign_ids(asked.where("status = 201"), "seq", first("menus")).select(
        "seq", "id", "name", "description", "restaurant_id", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")))
    menus = _union(t.menus.select(F.col("id").alias("_mid"), F.col("restaurant_id").alias("_owner"), F.lit(START).alias("born")),
                   new_menus.select(F.col("id").alias("_mid"), F.col("restaurant_id").alias("_owner"), F.col("seq").alias("born")))
    menu_updates = cut_lineage(catalog.menu_patch_fields(_of(log, "PUT /menus/:id")))
    menu_deletes = cut_lineage(_of(log, "DELETE /menus/:id").select("seq", "actor", "body_ok", "path_id"))
    creates = cut_lineage(catalog.dish_fields(_of(log, "POST /menus/:menuId/dishes")))
    updates = cut_lineage(catalog.dish_patch_fields(_of(log, "PUT /menus/:menuId/dishes/:id")))
    deletes = cut_lineage(_of(log, "DELETE /menus/:menuId/dishes/:id").select("seq", "actor", "body_ok", "path_id"))
    named = _union(items.select("dish_id"), updates.select(F.col("path_id").alias("dish_id")), deletes.select(F.col("path_id").alias("dish_id")))
    known = cut_lineage(t.dishes.select("id", "menu_id", "price").join(named, F.col("id") == F.col("dish_id"), "left_semi"))

    at_risk = _union(t.dishes.select("id", "menu_id").join(deletes.select("path_id"), F.col("id") == F.col("path_id"), "left_semi"),
                     t.dishes.select("id", "menu_id").join(menu_deletes.select("path_id"), F.col("menu_id") == F.col("path_id"), "left_semi")).distinct()
    owners = t.food_orders.select(F.col("id").alias("order_id"), "user_id").join(lost_users, "user_id").select("order_id", "lost")
    stored_lines = cut_lineage(t.order_lines.select("order_id", "dish_id").join(at_risk.withColumnRenamed("id", "dish_id"), "dish_id").join(owners, "order_id", "left")
                               .select("dish_id", "menu_id", F.coalesce("lost", F.lit(END)).alias("died")).distinct().withColumn("born", F.lit(START)))
    first_dish, yes, no = first("dishes"), F.lit(True), F.lit(False)
    stated = ["menu_id", yes.alias("has_menu"), "price", yes.alias("has_price")]
    known = cut_lineage(known.select(F.lit(START).alias("seq"), "id", F.lit("new").alias("act"), *stated, yes.alias("ok")))
    no_menu = [F.lit(None).cast("long").alias("menu_id"), no.alias("has_menu")]
    writes = cut_lineage(_union(
        updates.select("seq", F.col("path_id").alias("id"), F.lit("change").alias("act"), *no_menu, F.col("new_price").alias("price"), "has_price"),
        deletes.select("seq", F.col("path_id").alias("id"), F.lit("delete").alias("act"), *no_menu, F.lit(None).cast("decimal(10,2)").alias("price"), no.alias("has_price"))))
    history = _history({"menu_id": "has_menu", "price": "has_price"})
    owner = cut_lineage(menus.select(F.col("_mid").alias("_menu_id"), "_owner"))
    created, updated = decide(catalog.dish_checks(), 201), decide(catalog.dish_patch_checks(), 200)

    def removal(there: str) -> tuple[Column, Column]:
        return decide([(~F.col("body_ok"), 400, "bad_body"), (no_actor(), 401, "no_actor"), (F.col(there).isNull(), 404, "not_found"),
                       (~tenant_allowed(F.col("_owner")), 403, "forbidden"), (F.col("blocked"), 500, "dish_on_order_line")], 200)

    dish_gone, menu_gone = removal("_did"), removal("_mid")
    bucket = value_buckets(creates, "seq", default_buckets(creates))
    last = {}

    def state(accepted: DataFrame):
        ends = menu_deletes.join(accepted, "seq").groupBy(F.col("path_id").alias("_mid")).agg(F.min("seq").alias("died"))
        open_menus = menus.join(ends, "_mid", "left").withColumn("died", F.coalesce("died", F.lit(END)))
        new = cut_lineage(assign_ids(creates.join(accepted, "seq").select("seq", "menu_id", "price"), "seq", first_dish, bucket=bucket))
        found, versions = history(_union(known, new.select("seq", "id", F.lit("new").alias("act"), *stated, yes.alias("ok")), _flagged(writes, accepted)))
        ends = ends.select(F.col("_mid").alias("_menu_id"), F.col("died").alias("menu_died"))
        prices = (versions.join(ends, "_menu_id", "left").withColumn("died", F.least("died", "menu_died"))
                  .select(F.col("id").alias("dish_id"), F.col("_menu_id").alias("menu_id"), F.col("_price").alias("unit_price"), "born", "died"))
        priced = orders.judge_items(_latest(items, prices, "dish_id").withColumn("subtotal", orders.subtotal()))
        found = (found.join(ends, "_menu_id", "left").join(owner, "_menu_id", "left")
                 .select("seq", "_owner", F.when(F.col("alive") & (F.coalesce("menu_died", F.lit(END)) >= F.col("seq")), 1).alias("_did")))
        return cut_lineage(open_menus), new, cut_lineage(found), cut_lineage(priced)

    def judge(accepted: DataFrame) -> DataFrame:
        open_menus, new, found, priced = state(accepted)
        last.update(menus=open_menus, items=priced)
        bad = priced.groupBy("seq").agg(F.min(F.when(F.col("i_status") != 0, F.col("pos"))).alias("first_bad"))
        on_lines = (priced.join(bad, "seq").where("first_bad IS NULL OR pos < first_bad")
                    .groupBy("dish_id", "menu_id", F.col("lost").alias("died")).agg(F.min("seq").alias("born")).unionByName(stored_lines))
        on_lines = cut_lineage(on_lines)

        def removals(req: DataFrame, key: str, route: str, verdict: tuple[Column, Column]) -> DataFrame:
            spans = on_lines.groupBy(F.col(key).alias("key"), "died").agg(F.min("born").alias("born")).where("born < died")
            blocked = _holders(req.select("seq", F.col("path_id").alias("key")), spans, "n_lines").select("seq", (F.col("n_lines") > 0).alias("blocked"))
            return _outcomes(req.join(blocked, "seq", "left"), route, verdict, F.col("path_id"))

        c = (_during(creates, open_menus, F.col("menu_id") == F.col("_mid"))
             .join(new.select("seq", F.col("id").alias("new_id"), yes.alias("ok")), "seq", "left"))
        return _union(
            _outcomes(c, "POST /menus/:menuId/dishes", created, _new_id()),
            _outcomes(updates.join(found, "seq", "left"), "PUT /menus/:menuId/dishes/:id", updated, F.col("path_id")),
            removals(deletes.join(found, "seq", "left"), "dish_id", "DELETE /menus/:menuId/dishes/:id", dish_gone),
            removals(_during(menu_deletes, open_menus, F.col("path_id") == F.col("_mid")), "menu_id", "DELETE /menus/:id", menu_gone))

    settled = _settled(log.sparkSession, judge)
    open_menus, priced = last["menus"], last["items"]  # the last pass began with the very requests that it accepts
    at_venues = open_menus.join(venues.select(F.col("_vid").alias("_owner")), "_owner", "left_semi")
    outcomes = cut_lineage(_union(
        settled, asked.join(new_menus.select("seq", "id"), "seq", "left").select("seq", F.lit("POST /menus").alias("route"), "status", "reason", "id"),
        _outcomes(_during(menu_updates, at_venues, F.col("path_id") == F.col("_mid")), "PUT /menus/:id", decide(catalog.menu_patch_checks(), 200), F.col("path_id"))))

    new_dishes = cut_lineage(creates.join(_accepted(outcomes, "POST /menus/:menuId/dishes"), "seq").select(
        "seq", "id", "name", "description", "price", "menu_id", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")))
    all_dishes = _added(t.dishes, new_dishes)
    lost_menus = _accepted(outcomes, "DELETE /menus/:id")
    lost_dishes = _union(_accepted(outcomes, "DELETE /menus/:menuId/dishes/:id"),
                         all_dishes.select("id", "menu_id").join(lost_menus.withColumnRenamed("id", "menu_id"), "menu_id").select("seq", "id"))
    lost_dishes = cut_lineage(lost_dishes.groupBy("id").agg(F.min("seq").alias("seq")))
    menu_patch = catalog.fold(menu_updates.join(_accepted(outcomes, "PUT /menus/:id"), "seq"), "id", catalog.MENU_PATCH)
    dish_patch = catalog.fold(updates.join(_accepted(outcomes, "PUT /menus/:menuId/dishes/:id"), "seq"), "id", catalog.DISH_PATCH)
    done = outcomes.where("status < 300").select("id", "seq", F.col("route").contains("/dishes").alias("dish"))
    return _Menus(
        catalog.apply_patch(_added(t.menus, new_menus), menu_patch, catalog.MENU_PATCH).join(lost_menus.select("id"), "id", "left_anti"),
        catalog.apply_patch(all_dishes, dish_patch, catalog.DISH_PATCH).join(lost_dishes.select("id"), "id", "left_anti"),
        priced, outcomes, [done.where("NOT dish").select("id", "seq")], [done.where("dish").select("id", "seq"), lost_dishes.select("id", "seq")])


def changes(before: Tables, after: Replay) -> DataFrame:
    """Rows that the log inserted, updated or deleted: ``table_name, id, change, seq``.

    Only rows that it touched are compared.  Rows that end as they began don't appear.
    """
    def of(name: str) -> DataFrame:
        touched, old, new = cut_lineage(after.touched[name]), getattr(before, name), getattr(after.tables, name)
        old = old.join(touched, "id", "left_semi").select("id", F.struct(*old.columns).alias("old"))
        new = new.join(touched, "id", "left_semi").select("id", F.struct(*before_columns(name)).alias("new"))
        change = (F.when(F.col("old").isNull() & F.col("new").isNotNull(), "insert").when(F.col("old").isNotNull() & F.col("new").isNull(), "delete")
                  .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
        return (touched.join(old, "id", "left").join(new, "id", "left")
                .select(F.lit(name).alias("table_name"), "id", change.alias("change"), "seq").where("change IS NOT NULL"))

    def before_columns(name: str) -> list[str]:
        return getattr(before, name).columns

    return _union(*map(of, TABLE_NAMES))


def replay_request_log(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One outcome per write request of the whole log; ``target`` also gets the seven tables after it."""
    done = replay(read_tables(spark, source), read_request_logs(spark, source))
    if target:
        write_tables(done.tables, target)
    return done.outcomes.select("seq", "route", "status", "id", "total")


def replay_table_changes(spark: SparkSession, source: str) -> DataFrame:
    """Each stored row that the whole log inserts, updates or deletes, and the last request to do so."""
    before = read_tables(spark, source)
    return changes(before, replay(before, read_request_logs(spark, source)))
