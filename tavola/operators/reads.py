"""Keyed lookups and the joins that name and nest rows.

Lookups take a DataFrame of keys, so one job answers any number of reads;
a key without a match is the service's 404.  Joins are equi-joins the
optimizer is free to plan: small dimension sides are broadcast by adaptive
execution once their size is known, large ones are sort-merge joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import Tables

PUBLIC_USER_COLUMNS = ["id", "name", "email", "role", "restaurant_id", "created_at", "updated_at"]


def list_restaurants(t: Tables) -> DataFrame:
    """All venues as ``id, name, created_at`` sorted by id; never the code hash."""
    return t.restaurants.select("id", "name", "created_at").orderBy("id")


LIST_RESTAURANTS_SQL = """
SELECT id, name, created_at FROM restaurants ORDER BY id
"""


def restaurants_by_id(t: Tables, keys: DataFrame) -> DataFrame:
    """Venues by id for a DataFrame of ``key`` values; unknown keys have ``found`` false."""
    r = t.restaurants.select(F.col("id").alias("key"), "name", "created_at",
                             F.lit(True).alias("found"))
    return (keys.select("key").distinct().join(r, "key", "left")
            .select("key", F.coalesce("found", F.lit(False)).alias("found"), "name", "created_at"))


def restaurants_by_name(t: Tables, keys: DataFrame) -> DataFrame:
    """Venue id for each ``key`` name, exact and case-sensitive; null when unknown."""
    r = t.restaurants.select(F.col("name").alias("key"), "id")
    return keys.select("key").distinct().join(r, "key", "left").select("key", "id")


def users_by_email(t: Tables, keys: DataFrame) -> DataFrame:
    """Accounts whose stored email equals a ``key`` exactly; no row when none does."""
    u = t.app_users.select(F.col("email").alias("key"), *PUBLIC_USER_COLUMNS)
    return keys.select("key").distinct().join(u, "key", "inner")


def restaurant_admins(t: Tables) -> DataFrame:
    """One admin per venue: the lowest id with role exactly ``admin``, and how many there are."""
    admins = (t.app_users.where((F.col("role") == "admin") & F.col("restaurant_id").isNotNull())
              .select("id", "restaurant_id"))
    admins = admins.join(t.restaurants.select(F.col("id").alias("restaurant_id")),
                         "restaurant_id", "left_semi")
    return admins.groupBy("restaurant_id").agg(F.min("id").alias("admin_id"),
                                               F.count("*").alias("admins"))


RESTAURANT_ADMINS_SQL = """
SELECT u.restaurant_id, min(u.id) AS admin_id, count(*) AS admins
FROM app_users u JOIN restaurants r ON r.id = u.restaurant_id
WHERE u.role = 'admin'
GROUP BY u.restaurant_id
"""


def list_menus(t: Tables, restaurant_id=None) -> DataFrame:
    """Menus with their venue's name, sorted by menu id, optionally for one venue."""
    menus = t.menus
    if restaurant_id is not None:
        menus = menus.where(F.col("restaurant_id") == F.lit(restaurant_id))
    r = t.restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))
    return (menus.join(r, "restaurant_id", "inner")
            .select(F.col("id").alias("menu_id"), "name", "description", "restaurant_id",
                    "created_at", "updated_at", "restaurant_name")
            .orderBy("menu_id"))


LIST_MENUS_SQL = """
SELECT m.id AS menu_id, m.name, m.description, m.restaurant_id, m.created_at, m.updated_at,
       r.name AS restaurant_name
FROM menus m JOIN restaurants r ON r.id = m.restaurant_id
ORDER BY m.id
"""


def named_menus(t: Tables) -> DataFrame:
    """Menus whose venue exists, with ``menu_id`` and ``restaurant_name``."""
    r = t.restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))
    return t.menus.withColumnRenamed("id", "menu_id").join(r, "restaurant_id", "inner")


def dish_owners(t: Tables) -> DataFrame:
    """Every dish resolved to its menu and owning venue; broken chains are left out."""
    menus = (t.menus.select(F.col("id").alias("menu_id"), "restaurant_id")
             .join(t.restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_semi"))
    return (t.dishes.select(F.col("id").alias("dish_id"), "menu_id")
            .join(menus, "menu_id", "inner")
            .select("dish_id", "menu_id", "restaurant_id"))


DISH_OWNERS_SQL = """
SELECT d.id AS dish_id, d.menu_id, m.restaurant_id
FROM dishes d JOIN menus m ON m.id = d.menu_id JOIN restaurants r ON r.id = m.restaurant_id
"""


def order_headers(t: Tables) -> DataFrame:
    """Every order with its owner's and venue's names (orders missing either are left out)."""
    users = t.app_users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    venues = t.restaurants.select(F.col("id").alias("restaurant_id"),
                                  F.col("name").alias("restaurant_name"))
    cols = [f.name for f in t.food_orders.schema.fields]
    return (t.food_orders.join(users, "user_id", "inner").join(venues, "restaurant_id", "inner")
            .select(*cols, "user_name", "restaurant_name"))


ORDER_HEADERS_SQL = """
SELECT o.*, u.name AS user_name, r.name AS restaurant_name
FROM food_orders o JOIN app_users u ON u.id = o.user_id JOIN restaurants r ON r.id = o.restaurant_id
"""


def order_lines_named(t: Tables) -> DataFrame:
    """Every order line with its dish's current name; the price stays as ordered."""
    dishes = t.dishes.select(F.col("id").alias("dish_id"), F.col("name").alias("dish_name"))
    cols = [f.name for f in t.order_lines.schema.fields]
    return t.order_lines.join(dishes, "dish_id", "inner").select(*cols, "dish_name")


ORDER_LINES_NAMED_SQL = """
SELECT l.*, d.name AS dish_name FROM order_lines l JOIN dishes d ON d.id = l.dish_id
"""


def line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order id: number of lines and the exact sum of their subtotals.

    Aggregated before any join, so the shuffle carries one partial row per
    order and map task rather than every line.
    """
    return order_lines.groupBy("order_id").agg(F.count("*").alias("n_items"),
                                               F.sum("subtotal").alias("line_total"))


def order_summary(t: Tables) -> DataFrame:
    """Who placed each order, at which venue, how many lines it has and what they total.

    Only orders with at least one line and with existing user and venue
    rows appear.  ``total`` is the lines' sum as DECIMAL(10,2) whatever the
    stored header total says.
    """
    users = t.app_users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    venues = t.restaurants.select(F.col("id").alias("restaurant_id"),
                                  F.col("name").alias("restaurant_name"))
    totals = line_totals(t.order_lines)
    return (t.food_orders.select(F.col("id").alias("order_id"), "user_id", "restaurant_id")
            .join(totals, "order_id", "inner")
            .join(users, "user_id", "inner")
            .join(venues, "restaurant_id", "inner")
            .select("order_id", "user_name", "restaurant_name", "n_items",
                    F.col("line_total").try_cast("decimal(10,2)").alias("total")))


ORDER_SUMMARY_SQL = """
SELECT o.id AS order_id, u.name AS user_name, r.name AS restaurant_name,
       count(*) AS n_items, CAST(sum(l.subtotal) AS DECIMAL(10,2)) AS total
FROM food_orders o
JOIN order_lines l ON l.order_id = o.id
JOIN app_users u ON u.id = o.user_id
JOIN restaurants r ON r.id = o.restaurant_id
GROUP BY o.id, u.name, r.name
"""

_LINE_ITEM = ("struct(id, dish_id, quantity, unit_price, subtotal, dish_name)")


def nested_lines(t: Tables) -> DataFrame:
    """Per order id, its lines whose dish exists, named and sorted by line id."""
    named = order_lines_named(t)
    return (named.groupBy("order_id")
            .agg(F.array_sort(F.collect_list(F.expr(_LINE_ITEM))).alias("items")))


def order_documents(t: Tables) -> DataFrame:
    """Each order with names and its nested, named lines (an empty list when none)."""
    headers = order_headers(t)
    lines = nested_lines(t).withColumnRenamed("order_id", "id")
    empty = F.array().cast(lines.schema["items"].dataType)
    return (headers.join(lines, "id", "left")
            .withColumn("items", F.coalesce("items", empty)))


def menu_catalog_documents(t: Tables) -> DataFrame:
    """One nested catalog per venue: menus by id, each with its dishes by id.

    Dishes are nested per menu first, then menus per venue, so each
    aggregation only holds one menu's or one venue's catalog.
    """
    dish_item = F.struct(F.col("id"), F.col("name"), F.col("description"), F.col("price"))
    per_menu = (t.dishes.groupBy("menu_id")
                .agg(F.array_sort(F.collect_list(dish_item)).alias("dishes")))
    menus = t.menus.join(t.restaurants.select(F.col("id").alias("restaurant_id")),
                         "restaurant_id", "left_semi")
    empty_dishes = F.array().cast(per_menu.schema["dishes"].dataType)
    menus = (menus.join(per_menu.withColumnRenamed("menu_id", "id"), "id", "left")
             .withColumn("dishes", F.coalesce("dishes", empty_dishes)))
    menu_item = F.struct("id", "name", "description", "dishes")
    per_venue = (menus.groupBy("restaurant_id")
                 .agg(F.array_sort(F.collect_list(menu_item)).alias("menus")))
    empty_menus = F.array().cast(per_venue.schema["menus"].dataType)
    return (t.restaurants.select(F.col("id").alias("restaurant_id"), "name")
            .join(per_venue, "restaurant_id", "left")
            .select("restaurant_id", "name", F.coalesce("menus", empty_menus).alias("menus")))


def menus_by_id(t: Tables, req: DataFrame) -> DataFrame:
    """Answer menu reads by id with the venue's name; 404 when the menu or venue is missing."""
    menus = named_menus(t)
    j = req.select("seq", "path_id").join(menus, F.col("path_id") == F.col("menu_id"), "left")
    ok = F.col("menu_id").isNotNull()
    cols = ["menu_id", "name", "description", "restaurant_id", "created_at", "updated_at", "restaurant_name"]
    return j.select("seq", F.when(ok, F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
                    *[F.col(c) for c in cols])


def dishes_by_id(t: Tables, req: DataFrame) -> DataFrame:
    """Answer single-dish reads by dish id; the menu id in the path is ignored."""
    d = t.dishes.withColumnRenamed("id", "dish_id")
    j = req.select("seq", "path_id").join(d, F.col("path_id") == F.col("dish_id"), "left")
    cols = ["dish_id", "name", "description", "price", "menu_id", "created_at", "updated_at"]
    return j.select("seq", F.when(F.col("dish_id").isNotNull(), F.lit(200)).otherwise(F.lit(404))
                    .cast("int").alias("status"), *cols)


def dishes_by_menu(t: Tables, req: DataFrame) -> DataFrame:
    """Answer reads of a menu's dishes, one row per dish with its rank by id.

    A missing menu (or venue) gives one 404 row; an empty menu one 200 row
    with null dish columns.  Dishes are ranked within their menu once, then
    joined to the requests; a very large menu is ranked in id ranges
    rather than in one task.
    """
    from tavola.operators.ids import number_within
    menus = named_menus(t).select(F.col("menu_id").alias("_mid"))
    ranked = number_within(t.dishes, "menu_id", "id", "pos")
    ranked = ranked.select(F.col("menu_id").alias("_dmid"), F.col("pos").cast("int"),
                           F.col("id").alias("dish_id"), "name", "description", "price", "menu_id",
                           "created_at", "updated_at")
    r = req.select("seq", F.col("menu_id").alias("_key")).join(menus, F.col("_key") == F.col("_mid"), "left")
    j = r.join(ranked, F.col("_mid") == F.col("_dmid"), "left")
    return j.select("seq", F.when(F.col("_mid").isNotNull(), F.lit(200)).otherwise(F.lit(404))
                    .cast("int").alias("status"),
                    "pos", "dish_id", "name", "description", "price", "menu_id", "created_at", "updated_at")


def reservations_by_id(t: Tables, keys: DataFrame) -> DataFrame:
    """Bookings by id for a DataFrame of ``key`` values; unknown keys have ``found`` false."""
    b = t.reservations.select(F.col("id").alias("key"), "user_id", "restaurant_id", "reservation_date",
                              "reservation_time", "num_people", "status", F.lit(True).alias("found"))
    return (keys.select("key").distinct().join(b, "key", "left")
            .select("key", F.coalesce("found", F.lit(False)).alias("found"), "user_id", "restaurant_id",
                    "reservation_date", "reservation_time", "num_people", "status"))


def _path_id_sql(path: str = "path") -> str:
    seg = f"regexp_extract(regexp_replace({path}, '\\?.*$', ''), '([^/]*)$', 1)"
    return f"CASE WHEN regexp_full_match({seg}, '[0-9]+') THEN TRY_CAST({seg} AS BIGINT) END"


MENUS_BY_ID_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_path_id_sql()} AS key FROM request_log WHERE route = 'GET /menus/:id'),
mm AS (SELECT m.id AS menu_id, m.name, m.description, m.restaurant_id, m.created_at, m.updated_at,
              x.name AS restaurant_name
       FROM menus m JOIN restaurants x ON x.id = m.restaurant_id)
SELECT r.seq, CASE WHEN mm.menu_id IS NULL THEN 404 ELSE 200 END AS status, mm.menu_id, mm.name,
       mm.description, mm.restaurant_id, mm.created_at, mm.updated_at, mm.restaurant_name
FROM r LEFT JOIN mm ON mm.menu_id = r.key
"""

DISHES_BY_ID_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_path_id_sql()} AS key FROM request_log
           WHERE route = 'GET /menus/:menuId/dishes/:id')
SELECT r.seq, CASE WHEN d.id IS NULL THEN 404 ELSE 200 END AS status, d.id AS dish_id, d.name, d.description,
       d.price, d.menu_id, d.created_at, d.updated_at
FROM r LEFT JOIN dishes d ON d.id = r.key
"""

DISHES_BY_MENU_SQL = """
WITH r AS (SELECT DISTINCT seq,
             CASE WHEN regexp_full_match(regexp_extract(path, '^/menus/([^/?]+)/dishes', 1), '[0-9]+')
                  THEN TRY_CAST(regexp_extract(path, '^/menus/([^/?]+)/dishes', 1) AS BIGINT) END AS key
           FROM request_log WHERE route = 'GET /menus/:menuId/dishes'),
mm AS (SELECT m.id FROM menus m JOIN restaurants x ON x.id = m.restaurant_id),
dd AS (SELECT *, CAST(row_number() OVER (PARTITION BY menu_id ORDER BY id) AS INTEGER) AS pos FROM dishes)
SELECT r.seq, CASE WHEN mm.id IS NULL THEN 404 ELSE 200 END AS status, dd.pos, dd.id AS dish_id, dd.name,
       dd.description, dd.price, dd.menu_id, dd.created_at, dd.updated_at
FROM r LEFT JOIN mm ON mm.id = r.key LEFT JOIN dd ON dd.menu_id = mm.id
"""

RESERVATIONS_BY_ID_SQL = f"""
WITH k AS (SELECT DISTINCT {_path_id_sql()} AS key FROM request_log WHERE route = 'DELETE /reservations/:id')
SELECT k.key, b.id IS NOT NULL AS found, b.user_id, b.restaurant_id, b.reservation_date, b.reservation_time,
       b.num_people, b.status
FROM k LEFT JOIN reservations b ON b.id = k.key WHERE k.key IS NOT NULL
"""

_PUBLIC_USER_SQL = ("u.id, u.name, u.email, u.role, u.restaurant_id, u.created_at, u.updated_at")

USER_PROFILES_SQL = f"""
WITH r AS (SELECT DISTINCT seq, actor FROM request_log WHERE route = 'GET /users/me'),
j AS (SELECT r.seq, r.actor, u.* FROM r LEFT JOIN app_users u ON u.id = r.actor.id),
s AS (SELECT j.*, CASE WHEN actor IS NULL THEN 401 WHEN id IS NULL THEN 404 ELSE 200 END AS status FROM j)
SELECT seq, status, {", ".join(f"CASE WHEN status = 200 THEN {c} END AS {c}" for c in PUBLIC_USER_COLUMNS)}
FROM s
"""

USERS_BY_ID_SQL = f"""
WITH r AS (SELECT DISTINCT seq, actor, {_path_id_sql()} AS key FROM request_log WHERE route = 'GET /users/:id'),
j AS (SELECT r.seq, r.actor, u.* FROM r LEFT JOIN app_users u ON u.id = r.key),
s AS (SELECT j.*, CASE WHEN actor IS NULL THEN 401 WHEN coalesce(actor.role = 'admin', false) = false THEN 403
                       WHEN id IS NULL THEN 404 ELSE 200 END AS status FROM j)
SELECT seq, status, {", ".join(f"CASE WHEN status = 200 THEN {c} END AS {c}" for c in PUBLIC_USER_COLUMNS)}
FROM s
"""

REQUIRE_ROLE_SQL = """
SELECT DISTINCT seq, route,
  CASE WHEN actor IS NULL THEN 401 WHEN coalesce(actor.role = 'admin', false) = false THEN 403 ELSE 200 END
    AS status
FROM request_log WHERE route IN ('GET /users', 'GET /users/:id', 'DELETE /users/:id')
"""

DEDUPE_REQUEST_LOG_SQL = """
SELECT DISTINCT seq, ts, method, route, path, actor, body FROM request_log
"""
