"""One job per question the data team asks, each a function of ``(spark, source)``.

``source`` is a folder holding the tables as ``<table>.parquet``.  Jobs that
handle logged requests read ``request_log.parquet`` from the same folder,
keep the routes they serve (the filter reaches the scan) and collapse
redelivered copies.  Jobs that change tables return the outcomes; pass
``target`` to also write the changed tables there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.body import field, text, whole_number
from tavola.functions.text import js_trim
from tavola.operators import (access, accounts, bookings, catalog, orders, planning, quality, reads,
                              reports, sketches)
from tavola.session import cut_lineage
from tavola.sources.requests import dedupe_request_log, read_requests, requests_for
from tavola.sources.tables import read_request_log, read_tables, write_tables


def _tables(spark, source):
    return read_tables(spark, source)


def _requests(spark, source, routes):
    return requests_for(read_request_log(spark, source), routes)


def _finish(result, target):
    if target:
        write_tables(result.tables, target, names=result.changed)
    return result.outcomes


# Reads and joins ---------------------------------------------------------

def list_restaurants(spark: SparkSession, source: str) -> DataFrame:
    return reads.list_restaurants(_tables(spark, source))


def restaurants_by_id(spark: SparkSession, source: str) -> DataFrame:
    req = _requests(spark, source, ["POST /orders", "POST /reservations"])
    keys = req.select(whole_number(field(F.col("v"), "restaurantId")).alias("key")).where("key IS NOT NULL")
    return reads.restaurants_by_id(_tables(spark, source), keys)


def restaurants_by_name(spark: SparkSession, source: str) -> DataFrame:
    req = _requests(spark, source, "POST /auth/register")
    keys = (req.select(js_trim(text(field(F.col("v"), "restaurantName"))).alias("key"))
            .where("key IS NOT NULL AND key <> ''"))
    return reads.restaurants_by_name(_tables(spark, source), keys)


def users_by_email(spark: SparkSession, source: str) -> DataFrame:
    req = _requests(spark, source, "POST /auth/login")
    keys = req.select(text(field(F.col("v"), "email")).alias("key")).where("key IS NOT NULL")
    return reads.users_by_email(_tables(spark, source), keys)


def reservations_by_id(spark: SparkSession, source: str) -> DataFrame:
    req = _requests(spark, source, "DELETE /reservations/:id")
    keys = req.select(F.col("path_id").alias("key")).where("key IS NOT NULL")
    return reads.reservations_by_id(_tables(spark, source), keys)


def restaurant_admins(spark, source):
    return reads.restaurant_admins(_tables(spark, source))


def list_menus(spark, source, restaurant_id=None):
    return reads.list_menus(_tables(spark, source), restaurant_id)


def menus_by_id(spark, source):
    return reads.menus_by_id(_tables(spark, source), _requests(spark, source, "GET /menus/:id"))


def dishes_by_menu(spark, source):
    return reads.dishes_by_menu(_tables(spark, source), _requests(spark, source, "GET /menus/:menuId/dishes"))


def dishes_by_id(spark, source):
    return reads.dishes_by_id(_tables(spark, source), _requests(spark, source, "GET /menus/:menuId/dishes/:id"))


def dish_owners(spark, source):
    return reads.dish_owners(_tables(spark, source))


def order_headers(spark, source):
    return reads.order_headers(_tables(spark, source))


def order_lines_named(spark, source):
    return reads.order_lines_named(_tables(spark, source))


def order_summary(spark, source):
    return reads.order_summary(_tables(spark, source))


def menu_catalog_documents(spark, source):
    return reads.menu_catalog_documents(_tables(spark, source))


def order_details(spark, source):
    return orders.order_details(_tables(spark, source), _requests(spark, source, "GET /orders/:id"))


def user_profiles(spark, source):
    return accounts.user_profiles(_tables(spark, source), _requests(spark, source, "GET /users/me"))


def users_by_id(spark, source):
    return accounts.users_by_id(_tables(spark, source), _requests(spark, source, "GET /users/:id"))


# Reports -----------------------------------------------------------------

def restaurant_daily_revenue(spark, source):
    return reports.restaurant_daily_revenue(_tables(spark, source))


def top_dishes_per_restaurant(spark, source):
    return reports.top_dishes_per_restaurant(_tables(spark, source))


def dish_sales(spark, source):
    return reports.dish_sales(_tables(spark, source))


def customer_order_stats(spark, source):
    return reports.customer_order_stats(_tables(spark, source))


def monthly_cohort_retention(spark, source):
    return reports.monthly_cohort_retention(_tables(spark, source))


def order_status_funnel(spark, source):
    return reports.order_status_funnel(_tables(spark, source))


def stale_pending_orders(spark, source, as_of: _dt.datetime = reports.DEFAULT_AS_OF):
    return reports.stale_pending_orders(_tables(spark, source), as_of)


def menu_price_stats(spark, source):
    return reports.menu_price_stats(_tables(spark, source))


def price_drift_lines(spark, source):
    return reports.price_drift_lines(_tables(spark, source))


def cross_restaurant_lines(spark, source):
    return reports.cross_restaurant_lines(_tables(spark, source))


def dishes_never_ordered(spark, source):
    return reports.dishes_never_ordered(_tables(spark, source))


def empty_menus(spark, source):
    return reports.empty_menus(_tables(spark, source))


def bookers_who_order(spark, source):
    return reports.bookers_who_order(_tables(spark, source))


def restaurant_scorecard(spark, source):
    return reports.restaurant_scorecard(_tables(spark, source))


def reservation_slot_demand(spark, source):
    return reports.reservation_slot_demand(_tables(spark, source))


def reservation_status_rates(spark, source):
    return reports.reservation_status_rates(_tables(spark, source))


def double_bookings(spark, source):
    return reports.double_bookings(_tables(spark, source))


def order_total_audit(spark, source):
    return reports.order_total_audit(_tables(spark, source))


def menu_price_history(spark, source):
    return planning.menu_price_history(_tables(spark, source))


def peak_seated_guests(spark, source):
    return planning.peak_seated_guests(_tables(spark, source))


def frequent_dish_pairs(spark, source):
    return planning.frequent_dish_pairs(_tables(spark, source))


def forecast_daily_orders(spark, source):
    return planning.forecast_daily_orders(_tables(spark, source))


def merge_duplicate_accounts(spark, source, target=None):
    """Which accounts are merged; with ``target``, also write the three tables that change."""
    merged, report = accounts.merge_duplicate_accounts(_tables(spark, source))
    if target:
        write_tables(merged, target, names=("app_users", "reservations", "food_orders"))
    return report


def approx_distinct_diners(spark, source):
    return sketches.approx_distinct_diners(_tables(spark, source))


def approx_order_value_quantiles(spark, source):
    return sketches.approx_order_value_quantiles(_tables(spark, source))


def heavy_hitter_dishes(spark, source):
    return sketches.heavy_hitter_dishes(_tables(spark, source))


def restaurant_delete_impact(spark, source):
    return catalog.restaurant_delete_impact(_tables(spark, source))


# Integrity ---------------------------------------------------------------

def normalize_text(spark, source):
    return quality.normalize_accounts(_tables(spark, source))


def coerce_columns(spark, source):
    return quality.coerce_request_values(_requests(
        spark, source, ["POST /reservations", "POST /menus/:menuId/dishes", "PUT /menus/:menuId/dishes/:id"]))


def check_rules(spark, source):
    return accounts.check_rules(_requests(spark, source, "POST /auth/register"))


def apply_defaults(spark, source):
    return quality.apply_order_defaults(_requests(spark, source, "POST /orders"))


def check_unique(spark, source):
    return accounts.check_signup_unique(_tables(spark, source), _requests(spark, source, "POST /auth/register"))


def check_foreign_keys(spark, source):
    return quality.check_foreign_keys(_tables(spark, source))


def table_rule_violations(spark, source):
    return quality.table_rule_violations(_tables(spark, source))


def email_case_collisions(spark, source):
    return quality.email_case_collisions(_tables(spark, source))


def assign_ids(spark, source):
    from tavola.operators.ids import assign_ids as assign, next_id
    req = _requests(spark, source, "POST /orders").select("seq")
    return assign(req, "seq", next_id(_tables(spark, source).food_orders))


# Request log ---------------------------------------------------------------

def read_request_rows(spark, source):
    return read_requests(read_request_log(spark, source))


def dedupe_log(spark, source, target=None):
    out = dedupe_request_log(read_request_log(spark, source))
    if target:
        out.write.mode("overwrite").parquet(f"{target}/request_log.parquet")
    return out


# Access ------------------------------------------------------------------

def require_role(spark, source):
    return access.require_role(_requests(spark, source, list(access.ADMIN_ONLY_ROUTES)))


def owner_or_admin(spark, source):
    return access.owner_or_admin(_tables(spark, source), _requests(spark, source, list(access.OWNED_ROUTES)))


def tenant_admin(spark, source):
    return access.tenant_admin(_tables(spark, source), _requests(spark, source, list(access.TENANT_ROUTES)))


def admin_or_setup(spark, source):
    return access.admin_or_setup(_requests(spark, source, "POST /restaurants"))


def audit_access_log(spark, source):
    return access.audit_access_log(_tables(spark, source), _requests(spark, source, None))


def resolve_logins(spark, source):
    return accounts.resolve_logins(_tables(spark, source), _requests(spark, source, "POST /auth/login"))


# Writes ------------------------------------------------------------------

def register_users(spark, source, target=None):
    return _finish(accounts.register_users(_tables(spark, source), _requests(spark, source, "POST /auth/register")),
                   target)


def resolve_admin_claims(spark, source):
    return accounts.resolve_admin_claims(_tables(spark, source), _requests(spark, source, "POST /auth/register"))


def update_users(spark, source, target=None):
    return _finish(accounts.update_users(_tables(spark, source), _requests(spark, source, "PUT /users/:id")),
                   target)


def delete_users(spark, source, target=None):
    return _finish(accounts.delete_users(_tables(spark, source), _requests(spark, source, "DELETE /users/:id")),
                   target)


def create_reservations(spark, source, target=None):
    return _finish(bookings.create_reservations(_tables(spark, source),
                                                _requests(spark, source, "POST /reservations")), target)


def cancel_reservations(spark, source, target=None):
    return _finish(bookings.cancel_reservations(_tables(spark, source),
                                                _requests(spark, source, "DELETE /reservations/:id")), target)


def create_restaurants(spark, source, target=None):
    return _finish(catalog.create_restaurants(_tables(spark, source), _requests(spark, source, "POST /restaurants")),
                   target)


def create_menus(spark, source, target=None):
    return _finish(catalog.create_menus(_tables(spark, source), _requests(spark, source, "POST /menus")), target)


def update_menus(spark, source, target=None):
    return _finish(catalog.update_menus(_tables(spark, source), _requests(spark, source, "PUT /menus/:id")), target)


def delete_menus(spark, source, target=None):
    return _finish(catalog.delete_menus(_tables(spark, source), _requests(spark, source, "DELETE /menus/:id")),
                   target)


def create_dishes(spark, source, target=None):
    return _finish(catalog.create_dishes(_tables(spark, source),
                                         _requests(spark, source, "POST /menus/:menuId/dishes")), target)


def update_dishes(spark, source, target=None):
    return _finish(catalog.update_dishes(_tables(spark, source),
                                         _requests(spark, source, "PUT /menus/:menuId/dishes/:id")), target)


def delete_dishes(spark, source, target=None):
    return _finish(catalog.delete_dishes(_tables(spark, source),
                                         _requests(spark, source, "DELETE /menus/:menuId/dishes/:id")), target)


def delete_restaurants(spark, source, target=None):
    t = _tables(spark, source)
    req = t.restaurants.select(F.col("id").alias("seq"), "id")
    return _finish(catalog.delete_restaurants(t, req), target)


def place_orders(spark, source, target=None):
    return _finish(orders.place_orders(_tables(spark, source), _requests(spark, source, "POST /orders")), target)


def place_orders_atomic(spark, source, target=None):
    return _finish(orders.place_orders(_tables(spark, source), _requests(spark, source, "POST /orders"),
                                       atomic=True), target)


def price_order_items(spark, source):
    return orders.price_order_items(_tables(spark, source), _requests(spark, source, "POST /orders"))


def recompute_order_totals(spark, source, target=None):
    result, report = orders.recompute_order_totals(_tables(spark, source))
    if target:
        write_tables(result.tables, target, names=result.changed)
    return report


STATUS_CHANGE_TS = _dt.datetime(2026, 7, 1)


def set_order_status(spark, source, target=None):
    """Complete every order that is ready: one status change per order, as of 2026-07-01."""
    t = _tables(spark, source)
    req = t.food_orders.select(
        F.col("id").alias("seq"), F.lit(STATUS_CHANGE_TS.isoformat(sep=" ")).cast("timestamp_ntz").alias("ts"),
        "id", F.when(F.col("status") == "ready", F.lit("completed")).otherwise(F.col("status")).alias("status"))
    return _finish(orders.set_order_status(t, req), target)


# Activity, documents and streams -------------------------------------------

def late_request_report(spark, source):
    from tavola.operators.activity import late_request_report as report
    return report(dedupe_request_log(read_request_log(spark, source)))


def actor_sessions(spark, source):
    from tavola.operators.activity import actor_sessions as sessions
    return sessions(dedupe_request_log(read_request_log(spark, source)))


def export_order_documents(spark, source, target=None):
    from tavola.sources.export import export_json, order_json
    docs = order_json(_tables(spark, source))
    if target:
        export_json(docs, target)
    return docs


def _log_path(source):
    """The request log in ``source``, as a pattern, which is what Spark's file stream takes; other logs there are left out."""
    import os
    return os.path.join(source, "request_log.parquet*")


def request_rate_by_route(spark, source):
    from tavola.streaming import log_stream
    folder = log_stream.stream_folder(spark, "request-rate")
    agg = log_stream.request_rate_by_route(log_stream.read_log_stream(spark, _log_path(source)))
    _, out = log_stream.run_to_table(agg, folder)
    return spark.read.parquet(out)


def windowed_order_placements(spark, source):
    from tavola.streaming import log_stream
    folder = log_stream.stream_folder(spark, "order-placements")
    agg = log_stream.windowed_order_placements(log_stream.read_log_stream(spark, _log_path(source)))
    _, out = log_stream.run_to_table(agg, folder)
    return spark.read.parquet(out)


def stream_place_orders(spark, source):
    from tavola.streaming import apply, log_stream
    folder = log_stream.stream_folder(spark, "place-orders")
    apply.stream_place_orders(spark, log_stream.read_log_stream(spark, _log_path(source)), source, folder)
    return apply.read_outcomes(spark, folder)


def ingest_request_stream(spark, source):
    from tavola.streaming import apply, log_stream
    folder = log_stream.stream_folder(spark, "ingest")
    apply.ingest_request_stream(spark, log_stream.read_log_stream(spark, _log_path(source)), source, folder)
    return apply.read_outcomes(spark, folder, routed=True)


def replay_request_log(spark, source, target=None):
    from tavola.plans.replay import replay_request_log as replay
    return replay(spark, source, target)


def replay_table_changes(spark, source):
    from tavola.plans.replay import replay_table_changes as replay
    return replay(spark, source)


def upsert_table_changes(spark, source, target=None):
    """Apply logged booking cancellations, then account deletions, then orders, and state the rows to merge into the stored tables.

    ``target``, a folder written by ``write_ranges``, gets them merged in; only ranges with changes are rewritten.
    """
    from tavola.operators.result import Result
    from tavola.sources.changes import all_changes, rows_to_merge
    from tavola.sources.ranges import merge_ranges
    t = _tables(spark, source)
    cancelled = bookings.cancel_reservations(t, _requests(spark, source, "DELETE /reservations/:id"))
    removed = accounts.delete_users(cancelled.tables, _requests(spark, source, "DELETE /users/:id"))
    placed = orders.place_orders(removed.tables, _requests(spark, source, "POST /orders"))
    # Orders may get the ids of deleted ones, so added rows are compared with the stored ones too.
    result = Result(placed.tables, placed.outcomes, removed.changed)
    changes = cut_lineage(all_changes(t, result))
    if target:
        merge_ranges({name: rows_to_merge(changes.where(F.col("table_name") == name).select("id"), getattr(result.tables, name))
                      for name in result.changed}, target)
    return changes
