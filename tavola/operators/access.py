"""Row-level access rules, applied to whole batches of requests.

``actor`` holds the claims of the caller's token (id, role, venue) as the
request carried them; they are never re-read from the accounts table.
Every predicate is null-safe: a missing claim or target denies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.body import field, is_true
from tavola.operators.named import named_ids, rows_named
from tavola.operators.result import null_safe
from tavola.sources.tables import Tables

ADMIN_ONLY_ROUTES = ("GET /users", "GET /users/:id", "DELETE /users/:id")
OWNED_ROUTES = {
    "GET /orders/:id": "food_orders",
    "DELETE /reservations/:id": "reservations",
    "PUT /users/:id": "app_users",
}
MENU_WRITE_ROUTES = ("PUT /menus/:id", "DELETE /menus/:id")
DISH_WRITE_ROUTES = ("PUT /menus/:menuId/dishes/:id", "DELETE /menus/:menuId/dishes/:id")
DISH_CREATE_ROUTE = "POST /menus/:menuId/dishes"
TENANT_ROUTES = MENU_WRITE_ROUTES + (DISH_CREATE_ROUTE,) + DISH_WRITE_ROUTES
PUBLIC_ROUTES = ("GET /restaurants", "GET /menus", "GET /menus/:id", "GET /menus/:menuId/dishes",
                 "GET /menus/:menuId/dishes/:id", "POST /auth/register", "POST /auth/login")


def no_actor() -> Column:
    return F.col("actor").isNull()


def actor_is(role: str) -> Column:
    return null_safe(F.col("actor.role") == role)


def role_status(roles=("admin",)) -> Column:
    """401 without a caller, 403 for a role not listed exactly, else 200."""
    return (F.when(no_actor(), F.lit(401))
            .when(~null_safe(F.col("actor.role").isin(list(roles))), F.lit(403))
            .otherwise(F.lit(200)))


def require_role(req: DataFrame, roles=("admin",)) -> DataFrame:
    """Label requests: 401 without a caller, 403 for a role not listed, else 200."""
    return req.select("seq", "route", role_status(roles).alias("status"))


def owner_allowed(owner: Column) -> Column:
    """The row's owner or any admin (of any venue)."""
    return null_safe(F.col("actor.id") == owner) | actor_is("admin")


def tenant_allowed(restaurant: Column) -> Column:
    """Only an admin of the venue that owns the row."""
    return actor_is("admin") & null_safe(F.col("actor.restaurant_id") == restaurant)


def owners(t: Tables) -> DataFrame:
    """Owner of each owned row, keyed by route and target id."""
    parts = [
        t.food_orders.select(F.lit("GET /orders/:id").alias("route"), F.col("id").alias("path_id"),
                             F.col("user_id").alias("owner_id")),
        t.reservations.select(F.lit("DELETE /reservations/:id").alias("route"),
                              F.col("id").alias("path_id"), F.col("user_id").alias("owner_id")),
        t.app_users.select(F.lit("PUT /users/:id").alias("route"), F.col("id").alias("path_id"),
                           F.col("id").alias("owner_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def owner_or_admin(t: Tables, req: DataFrame) -> DataFrame:
    """Label requests on owned rows: allowed for the row's owner or any admin.

    ``req`` needs ``seq, route, actor, path_id``.  Targets are found with
    one equi-join on (route, id) against the union of owned tables, of which
    only rows with an id that some request names take part.
    """
    r = req.where(F.col("route").isin(list(OWNED_ROUTES)))
    ids = named_ids(r.select("path_id"))
    t = t.replace(**{name: rows_named(getattr(t, name), "id", ids) for name in ("food_orders", "reservations", "app_users")})
    found = owners(t).withColumn("_found", F.lit(True))
    j = r.join(found, ["route", "path_id"], "left")
    status = (F.when(no_actor(), F.lit(401))
              .when(F.col("_found").isNull(), F.lit(404))
              .when(owner_allowed(F.col("owner_id")), F.lit(200))
              .otherwise(F.lit(403)))
    return j.select("seq", "route",
                    F.when(~no_actor() & F.col("_found").isNotNull(), F.col("owner_id")).alias("owner_id"),
                    status.alias("status"))


def tenant_targets(t: Tables, req: DataFrame) -> DataFrame:
    """The venue owning each menu or dish write's target (null when there is none).

    Menu routes target the path's last segment; dish creation targets the
    path's menu; dish updates and deletes target the dish's own menu,
    whatever menu the path names.
    """
    menus = t.menus.select(F.col("id").alias("_menu"), F.col("restaurant_id").alias("_m_owner"))
    dishes = t.dishes.select(F.col("id").alias("_dish"), F.col("menu_id").alias("_dish_menu"))
    r = req.withColumn(
        "_menu_key", F.when(F.col("route").isin(list(MENU_WRITE_ROUTES)), F.col("path_id"))
        .when(F.col("route") == DISH_CREATE_ROUTE, F.col("menu_id")))
    r = r.withColumn("_dish_key", F.when(F.col("route").isin(list(DISH_WRITE_ROUTES)), F.col("path_id")))
    r = r.join(dishes, F.col("_dish_key") == F.col("_dish"), "left")
    r = r.withColumn("_target_menu", F.coalesce("_menu_key", "_dish_menu"))
    r = r.join(menus, F.col("_target_menu") == F.col("_menu"), "left")
    return r.withColumn("owner_restaurant_id", F.col("_m_owner")) \
        .withColumn("_target_found", F.col("_menu").isNotNull()) \
        .drop("_menu_key", "_dish_key", "_dish", "_dish_menu", "_target_menu", "_menu", "_m_owner")


def tenant_admin(t: Tables, req: DataFrame) -> DataFrame:
    """Label menu and dish writes: allowed only for an admin of the owning venue."""
    r = tenant_targets(t, req.where(F.col("route").isin(list(TENANT_ROUTES))))
    status = (F.when(no_actor(), F.lit(401))
              .when(~F.col("_target_found"), F.lit(404))
              .when(tenant_allowed(F.col("owner_restaurant_id")), F.lit(200))
              .otherwise(F.lit(403)))
    return r.select("seq", "route", "owner_restaurant_id", status.alias("status"))


def setup_allowed() -> Column:
    """Any admin, or a body whose ``setupKeyOk`` is the boolean true."""
    return actor_is("admin") | is_true(field(F.col("v"), "setupKeyOk"))


def admin_or_setup(req: DataFrame) -> DataFrame:
    """Label venue creations: allowed for any admin or a valid setup key; caller optional."""
    return req.select("seq", setup_allowed().alias("allowed"))


def audit_access_log(t: Tables, req: DataFrame) -> DataFrame:
    """Label every request with the access decision its route's rule gives.

    Decisions: ``public``, ``no_token``, ``allowed``, ``denied`` and
    ``not_found`` (the target of an owned-row or tenant rule is missing).
    Each request is labelled once, by the one rule of its route; only those
    whose rule asks who owns the target are joined to the tables.
    """
    def label(status):
        return (F.when(status == 200, F.lit("allowed")).when(status == 404, F.lit("not_found"))
                .when(status == 401, F.lit("no_token")).otherwise(F.lit("denied"))).alias("decision")

    route = F.col("route")
    admins_only = route.isin(*ADMIN_ONLY_ROUTES, "POST /menus")
    by_request = (F.when(route.isin(*PUBLIC_ROUTES), F.lit("public"))
                  .when(route == "POST /restaurants", label(F.when(setup_allowed(), 200).otherwise(403)))
                  .when(admins_only, label(role_status()))
                  .otherwise(label(F.when(no_actor(), 401).otherwise(200))))
    rest = req.where(~route.isin(*OWNED_ROUTES, *TENANT_ROUTES)).select("seq", "route", by_request.alias("decision"))
    return (rest.unionByName(owner_or_admin(t, req).select("seq", "route", label(F.col("status"))))
            .unionByName(tenant_admin(t, req).select("seq", "route", label(F.col("status")))))
