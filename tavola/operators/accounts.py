"""Accounts: sign-up, admin claims, logins, profile reads, updates and deletes.

Requests are handled as if one by one in ``seq`` order, but computed
set-at-a-time.  Where an earlier accepted request changes what a later one
sees (an email or a venue taken within the batch), conflicts are settled in
rounds: each round accepts every candidate that ranks first for all the
keys it claims, then drops those it blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.body import (field, is_missing, is_true, raw_text, text, whole_number)
from tavola.functions.text import js_trim, normalized_email
from tavola.operators.access import actor_is, no_actor, owner_allowed
from tavola.operators.ids import assign_ids, next_id
from tavola.operators.reads import PUBLIC_USER_COLUMNS
from tavola.operators.result import Result, decide, null_safe, outcome_columns
from tavola.session import cut_lineage, reuse
from tavola.sources.tables import Tables

ROLE_ADMIN = "admin"
ROLE_CLIENT = "client"


def signup_fields(req: DataFrame) -> DataFrame:
    """Sign-up fields, normalised as sign-up does (trim; lower-case email and role)."""
    v = F.col("v")
    name_v, email_v, role_v = field(v, "name"), field(v, "email"), field(v, "role")
    return req.select(
        "seq", "ts", "actor", "body_ok",
        F.when(~is_missing(name_v), js_trim(raw_text(name_v))).alias("name"),
        F.when(~is_missing(email_v), normalized_email(raw_text(email_v))).alias("email"),
        F.lower(js_trim(raw_text(role_v))).alias("role"),
        raw_text(field(v, "passwordHash")).alias("password_hash"),
        is_missing(field(v, "passwordHash")).alias("hash_missing"),
        whole_number(field(v, "passwordLength"), type_="int").alias("password_length"),
        is_missing(field(v, "passwordLength")).alias("length_missing"),
        raw_text(field(v, "restaurantName")).alias("restaurant_name_raw"),
        is_missing(field(v, "restaurantName")).alias("restaurant_name_missing"),
        is_missing(field(v, "codeLength")).alias("code_missing"),
        is_true(field(v, "codeOk")).alias("code_ok"),
    )


def _blank(c):
    return c.isNull() | (c == "")


def signup_rules(df: DataFrame):
    """Sign-up's ordered field rules as ``(failed, status, reason)`` checks."""
    return [
        (~F.col("body_ok"), 400, "bad_body"),
        (_blank(F.col("name")) | _blank(F.col("email")) | F.col("hash_missing")
         | F.col("length_missing"), 400, "required"),
        (F.col("password_length") < 8, 400, "min_length"),
        (~_blank(F.col("role")) & ~F.col("role").isin(ROLE_CLIENT, ROLE_ADMIN), 400, "allowed_value"),
    ]


def check_rules(req: DataFrame) -> DataFrame:
    """Sign-up's ordered field rules: the first failed rule, and whether all pass."""
    f = signup_fields(req.where(F.col("v").isNotNull()))
    checks = signup_rules(f)[1:] + [
        ((F.char_length("name") > 100) | (F.char_length("email") > 100), 500, "max_length")]
    _, rule = decide(checks, 0)
    return f.select("seq", rule.alias("rule"), rule.isNull().alias("accepted"))


def check_signup_unique(t: Tables, req: DataFrame) -> DataFrame:
    """Accepted sign-ups' emails flagged ``'stored'`` or ``'batch'`` (an earlier one has it)."""
    from tavola.operators.quality import check_unique
    ok = check_rules(req).where("accepted").select("seq")
    f = signup_fields(req.where(F.col("v").isNotNull())).join(ok, "seq", "left_semi")
    return check_unique(f.select("seq", "email"), t.app_users, "email").select("seq", "email", "conflict")


def _settle(candidates: DataFrame, keys) -> DataFrame:
    """Accept candidates in ``seq`` order where each key may be taken once.

    ``candidates`` has ``seq`` and the key columns (a null key claims
    nothing).  Equivalent to walking the rows in ``seq`` order and accepting
    a row when none of its keys is already taken.  Each round accepts rows
    that are first for every key they claim and removes the rows those
    block; the lineage is cut every round.
    """
    remaining = cut_lineage(candidates.select("seq", *keys))
    accepted = None
    while remaining.take(1):
        firsts = remaining
        cond = F.lit(True)
        for k in keys:
            m = remaining.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("seq").alias(f"_min_{k}"))
            firsts = firsts.join(m, k, "left")
            cond = cond & (F.col(k).isNull() | (F.col("seq") == F.col(f"_min_{k}")))
        winners = cut_lineage(firsts.where(cond).select("seq", *keys))
        accepted = winners if accepted is None else accepted.unionByName(winners)
        rest = remaining.join(winners.select("seq"), "seq", "left_anti")
        for k in keys:
            taken = winners.where(F.col(k).isNotNull()).select(F.col(k).alias("_taken"))
            rest = rest.join(taken, F.col(k) == F.col("_taken"), "left_anti")
        remaining = cut_lineage(rest)
    if accepted is None:
        return candidates.select("seq", *keys).limit(0)
    return accepted


def _admin_claims(t: Tables, f: DataFrame) -> DataFrame:
    """Resolve the venue named by each admin sign-up and whether it already has an admin."""
    venues = t.restaurants.select(F.col("name").alias("_rname"), F.col("id").alias("restaurant_id"))
    admined = (t.app_users.where(F.col("role") == ROLE_ADMIN).where(F.col("restaurant_id").isNotNull())
               .select(F.col("restaurant_id").alias("_admined")).distinct())
    f = f.withColumn("_rname_key", F.when(F.col("role") == ROLE_ADMIN, js_trim(F.col("restaurant_name_raw"))))
    f = f.join(venues, F.col("_rname_key") == F.col("_rname"), "left").drop("_rname", "_rname_key")
    f = f.join(admined, F.col("restaurant_id") == F.col("_admined"), "left")
    return f.withColumn("has_admin", F.col("_admined").isNotNull()).drop("_admined")


def register_checks(dynamic: bool):
    """Sign-up's checks against the tables; ``dynamic`` adds what earlier sign-ups took."""
    is_admin_claim = F.col("role") == ROLE_ADMIN
    checks = [
        (F.col("stored_email"), 400, "email_taken"),
    ]
    if dynamic:
        checks.append((F.col("email_taken_in_batch"), 400, "email_taken"))
    checks += [
        (is_admin_claim & (F.col("restaurant_name_missing") | F.col("code_missing")), 400, "required"),
        (is_admin_claim & F.col("restaurant_id").isNull(), 404, "restaurant_not_found"),
        (is_admin_claim & ~F.col("code_ok"), 401, "wrong_code"),
        (is_admin_claim & F.col("has_admin"), 409, "restaurant_has_admin"),
    ]
    if dynamic:
        checks.append((is_admin_claim & F.col("venue_taken_in_batch"), 409, "restaurant_has_admin"))
    checks.append(((F.char_length("name") > 100) | (F.char_length("email") > 100), 500, "too_long"))
    return checks


def _register(t: Tables, req: DataFrame):
    f = signup_fields(req)
    stored = t.app_users.select(F.col("email").alias("_stored_email")).distinct()
    f = f.join(stored, F.col("email") == F.col("_stored_email"), "left") \
        .withColumn("stored_email", F.col("_stored_email").isNotNull()).drop("_stored_email")
    f = _admin_claims(t, f)
    f = reuse(f.withColumn("venue", F.when(F.col("role") == ROLE_ADMIN, F.col("restaurant_id"))))
    static_status, _ = decide(signup_rules(f) + register_checks(False), 201)
    candidates = f.where(static_status == 201).select("seq", "email", "venue")
    winners = _settle(candidates, ["email", "venue"])
    by_email = winners.select(F.col("email").alias("_w_email"), F.col("seq").alias("_w_email_seq"))
    by_venue = winners.where(F.col("venue").isNotNull()) \
        .select(F.col("venue").alias("_w_venue"), F.col("seq").alias("_w_venue_seq"))
    f = (f.join(by_email, F.col("email") == F.col("_w_email"), "left")
         .join(by_venue, F.col("venue") == F.col("_w_venue"), "left")
         .withColumn("email_taken_in_batch", null_safe(F.col("_w_email_seq") < F.col("seq")))
         .withColumn("venue_taken_in_batch", null_safe(F.col("_w_venue_seq") < F.col("seq"))))
    status, reason = decide(signup_rules(f) + register_checks(True), 201)
    return f.withColumn("status", status).withColumn("reason", reason)


def register_users(t: Tables, req: DataFrame) -> Result:
    """Register accounts from sign-ups, including admin claims on a venue.

    Emails are unique and a venue has one admin; within the batch the first
    otherwise valid request keeps an email or venue, and a request that
    fails takes nothing.  New accounts get ids in ``seq`` order after the
    table's largest id.
    """
    decided = reuse(_register(t, req))
    accepted = decided.where(F.col("status") == 201)
    new = assign_ids(accepted.select("seq", "ts", "name", "email", "password_hash", "role", "venue"),
                     "seq", next_id(t.app_users))
    rows = new.select(
        "id", "name", "email", "password_hash",
        F.when(F.col("role") == ROLE_ADMIN, F.lit(ROLE_ADMIN)).otherwise(F.lit(ROLE_CLIENT)).alias("role"),
        F.col("venue").alias("restaurant_id"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    ids = new.select("seq", F.col("id").alias("_new_id"))
    outcomes = decided.join(ids, "seq", "left").select(
        *outcome_columns(F.col("seq"), F.col("status"), F.col("reason"), F.col("_new_id")))
    return Result(t.replace(app_users=t.app_users.unionByName(rows)), outcomes, ("app_users",), {"app_users": rows})


def resolve_admin_claims(t: Tables, req: DataFrame) -> DataFrame:
    """Admin sign-ups with the status registration gives them and the venue they name."""
    decided = _register(t, req)
    return decided.where(F.col("role") == ROLE_ADMIN).select(
        "seq", F.col("status").cast("int"), "restaurant_id")


def resolve_logins(t: Tables, req: DataFrame) -> DataFrame:
    """Classify login attempts; 200 rows carry the account's public fields.

    The email is matched exactly as sent (no trimming or lower-casing).
    """
    v = F.col("v")
    email_v = field(v, "email")
    r = req.select("seq", "body_ok", raw_text(email_v).alias("_email"),
                   is_missing(email_v).alias("_email_missing"),
                   is_missing(field(v, "passwordLength")).alias("_len_missing"),
                   is_true(field(v, "passwordOk")).alias("_ok"))
    users = t.app_users.select(F.col("email").alias("_email"), "id", "name", "email", "role",
                               "restaurant_id")
    j = r.join(users, "_email", "left")
    status, _ = decide([
        (~F.col("body_ok"), 400, "bad_body"),
        (F.col("_email_missing") | F.col("_len_missing"), 400, "required"),
        (F.col("id").isNull() | ~F.col("_ok"), 401, "invalid_credentials"),
    ], 200)
    j = j.withColumn("status", status)
    ok = F.col("status") == 200
    return j.select("seq", "status", *[F.when(ok, F.col(c)).alias(c)
                                       for c in ("id", "name", "email", "role", "restaurant_id")])


def _public_user_rows(t: Tables, key_col: str, req: DataFrame, checks_before, checks_after=()):
    users = t.app_users.select(F.col("id").alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in PUBLIC_USER_COLUMNS])
    j = req.join(users, F.col(key_col) == F.col("_uid"), "left")
    status, _ = decide(list(checks_before) + [(F.col("_uid").isNull(), 404, "not_found")]
                       + list(checks_after), 200)
    j = j.withColumn("status", status)
    ok = F.col("status") == 200
    return j.select("seq", "status", *[F.when(ok, F.col(f"_u_{c}")).alias(c) for c in PUBLIC_USER_COLUMNS])


def user_profiles(t: Tables, req: DataFrame) -> DataFrame:
    """Each caller's own account without the password hash; 404 if it no longer exists."""
    r = req.withColumn("_key", F.col("actor.id"))
    return _public_user_rows(t, "_key", r, [(no_actor(), 401, "no_actor")])


def users_by_id(t: Tables, req: DataFrame) -> DataFrame:
    """Account reads by id, for admins only, without the password hash."""
    return _public_user_rows(t, "path_id", req, [(no_actor(), 401, "no_actor"),
                                                 (~actor_is(ROLE_ADMIN), 403, "forbidden")])


def list_users(t: Tables) -> DataFrame:
    """All accounts without password hashes, sorted by id."""
    return t.app_users.select(*PUBLIC_USER_COLUMNS).orderBy("id")


def account_patch_fields(req: DataFrame) -> DataFrame:
    """What account updates hold; role and venue count only for admin callers."""
    v = F.col("v")
    admin = actor_is(ROLE_ADMIN)
    name_v, email_v, hash_v = field(v, "name"), field(v, "email"), field(v, "passwordHash")
    role_v, venue_v = field(v, "role"), field(v, "restaurantId")
    return req.select(
        "seq", "ts", "actor", "body_ok", F.col("path_id").alias("target"),
        F.when(~is_missing(name_v), raw_text(name_v)).alias("new_name"),
        F.when(~is_missing(email_v), raw_text(email_v)).alias("new_email"),
        F.when(~is_missing(hash_v), raw_text(hash_v)).alias("new_hash"),
        F.when(admin & ~is_missing(role_v), raw_text(role_v)).alias("new_role"),
        (admin & ~is_missing(venue_v)).alias("venue_given"),
        F.when(admin & ~is_missing(venue_v), whole_number(venue_v)).alias("new_venue"),
    )


def _update_fields(t: Tables, req: DataFrame) -> DataFrame:
    users = t.app_users.select(F.col("id").alias("_uid"))
    venues = t.restaurants.select(F.col("id").alias("_vid"))
    return (account_patch_fields(req).join(users, F.col("target") == F.col("_uid"), "left")
            .join(venues, F.col("new_venue") == F.col("_vid"), "left")
            .withColumn("target_found", F.col("_uid").isNotNull())
            .withColumn("venue_ok", F.col("_vid").isNotNull())
            .drop("_uid", "_vid"))


def account_patch_checks(email_conflict):
    """Checks on account updates, in the service's order."""
    no_field = (F.col("new_name").isNull() & F.col("new_email").isNull() & F.col("new_hash").isNull()
                & F.col("new_role").isNull() & ~F.col("venue_given"))
    too_long = ((F.char_length("new_name") > 100) | (F.char_length("new_email") > 100)
                | (F.char_length("new_role") > 20))
    return [
        (~F.col("body_ok"), 400, "bad_body"),
        (no_actor(), 401, "no_actor"),
        (~F.col("target_found"), 404, "not_found"),
        (~owner_allowed(F.col("target")), 403, "forbidden"),
        (email_conflict, 400, "email_taken"),
        (no_field, 400, "nothing_to_change"),
        (too_long, 500, "too_long"),
        (F.col("venue_given") & ~F.col("venue_ok"), 500, "restaurant_not_found"),
    ]


def _email_conflicts(t: Tables, changes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Requests whose new email another account holds at that point of the batch.

    An account holds its stored email until its first accepted email change,
    then each changed email until its next one.  ``changes`` and
    ``accepted`` have ``seq, target, new_email``.
    """
    wanted = changes.select(F.col("new_email").alias("e")).distinct()
    first = accepted.groupBy(F.col("target").alias("holder")).agg(F.min("seq").alias("until"))
    stored = (t.app_users.select(F.col("id").alias("holder"), F.col("email").alias("e")).join(wanted, "e", "left_semi")
              .join(first, "holder", "left")
              .select("holder", "e", F.lit(None).cast("bigint").alias("since"), "until"))
    later = F.lead("seq").over(Window.partitionBy("target").orderBy("seq"))
    changed = accepted.select(F.col("target").alias("holder"), F.col("new_email").alias("e"), F.col("seq").alias("since"), later.alias("until"))
    ends = stored.unionByName(changed.join(wanted, "e", "left_semi"))
    j = changes.join(ends, changes["new_email"] == ends["e"], "inner")
    held = (j.where(F.col("holder") != F.col("target"))
            .where(F.col("since").isNull() | (F.col("since") < F.col("seq")))
            .where(F.col("until").isNull() | (F.col("until") > F.col("seq"))))
    return held.select("seq").distinct()


def update_users(t: Tables, req: DataFrame) -> Result:
    """Apply account updates by the owner or any admin; role and venue only for admin callers.

    Whether a new email is free depends on earlier accepted changes, so
    acceptance is iterated to a fixpoint: a request's outcome depends only on
    earlier ones, and every pass settles at least one more step of the chain.
    """
    f = reuse(_update_fields(t, req))
    static_status, _ = decide(account_patch_checks(F.lit(False)), 200)
    _, reason_if_taken = decide(account_patch_checks(F.lit(True)), 200)
    # A taken email is reported before faults that the database would find, so those requests count too.
    changes = cut_lineage(f.where((reason_if_taken == "email_taken") & F.col("new_email").isNotNull())
                          .select("seq", "target", "new_email", (static_status == 200).alias("valid")))
    conflicted = _email_conflicts(t, changes, changes.limit(0))
    while True:
        accepted = cut_lineage(changes.where("valid").join(conflicted, "seq", "left_anti"))
        again = cut_lineage(_email_conflicts(t, changes, accepted))
        diff = (again.join(conflicted, "seq", "left_anti").union(conflicted.join(again, "seq", "left_anti")))
        conflicted = again
        if not diff.take(1):
            break
    f = f.join(conflicted.withColumn("_conflict", F.lit(True)), "seq", "left")
    status, reason = decide(account_patch_checks(F.coalesce("_conflict", F.lit(False))), 200)
    decided = reuse(f.withColumn("status", status).withColumn("reason", reason))
    ok = decided.where(F.col("status") == 200)

    def last(col, applies):
        return F.max_by(F.struct(F.col(col).alias("v")), F.when(applies, F.col("seq")))["v"]

    patch = ok.groupBy(F.col("target").alias("id")).agg(
        last("new_name", F.col("new_name").isNotNull()).alias("p_name"),
        F.max(F.when(F.col("new_name").isNotNull(), 1)).alias("h_name"),
        last("new_email", F.col("new_email").isNotNull()).alias("p_email"),
        F.max(F.when(F.col("new_email").isNotNull(), 1)).alias("h_email"),
        last("new_hash", F.col("new_hash").isNotNull()).alias("p_hash"),
        F.max(F.when(F.col("new_hash").isNotNull(), 1)).alias("h_hash"),
        last("new_role", F.col("new_role").isNotNull()).alias("p_role"),
        F.max(F.when(F.col("new_role").isNotNull(), 1)).alias("h_role"),
        last("new_venue", F.col("venue_given")).alias("p_venue"),
        F.max(F.when(F.col("venue_given"), 1)).alias("h_venue"),
        F.max_by("ts", "seq").alias("p_ts"),
    )
    u = t.app_users.join(patch, "id", "left")

    def pick(col, p, h):
        return F.when(F.col(h).isNotNull(), F.col(p)).otherwise(F.col(col)).alias(col)

    users = u.select(
        "id", pick("name", "p_name", "h_name"), pick("email", "p_email", "h_email"),
        pick("password_hash", "p_hash", "h_hash"), pick("role", "p_role", "h_role"),
        pick("restaurant_id", "p_venue", "h_venue"), "created_at",
        F.coalesce("p_ts", "updated_at").alias("updated_at"))
    outcomes = decided.select(*outcome_columns(F.col("seq"), F.col("status"), F.col("reason"),
                                               F.col("target")))
    return Result(t.replace(app_users=users), outcomes, ("app_users",))


def first_accepted(decided: DataFrame, key: str, passed) -> DataFrame:
    """Per target key, the lowest ``seq`` among requests passing all static checks."""
    return decided.where(passed).groupBy(key).agg(F.min("seq").alias("_winner"))


def delete_users(t: Tables, req: DataFrame) -> Result:
    """Delete accounts with their reservations, orders and order lines; admins only.

    The first accepted request for an account deletes it; later ones get
    404.  Children are found with semi joins and removed with anti joins.
    """
    users = t.app_users.select(F.col("id").alias("_uid"))
    r = req.select("seq", "actor", "body_ok", F.col("path_id").alias("target")) \
        .join(users, F.col("target") == F.col("_uid"), "left")
    static = [(~F.col("body_ok"), 400, "bad_body"), (no_actor(), 401, "no_actor"),
              (~actor_is(ROLE_ADMIN), 403, "forbidden"), (F.col("_uid").isNull(), 404, "not_found")]
    st, _ = decide(static, 200)
    winners = first_accepted(r, "target", st == 200)
    r = r.join(winners, "target", "left")
    status, reason = decide(static + [(F.col("seq") > F.col("_winner"), 404, "already_deleted")], 200)
    decided = reuse(r.withColumn("status", status).withColumn("reason", reason))
    gone = decided.where(F.col("status") == 200).select(F.col("target").alias("id"))
    outcomes = decided.select(*outcome_columns(F.col("seq"), F.col("status"), F.col("reason"), F.col("target")))
    return Result(cascade_user_delete(t, gone), outcomes,
                  ("app_users", "reservations", "food_orders", "order_lines"))


def cascade_user_delete(t: Tables, gone: DataFrame) -> Tables:
    """Tables without the given accounts (``id``) and everything that references them."""
    gone_u = gone.select(F.col("id").alias("user_id"))
    orders_gone = t.food_orders.join(gone_u, "user_id", "left_semi").select(F.col("id").alias("order_id"))
    return t.replace(
        app_users=t.app_users.join(gone, "id", "left_anti"),
        reservations=t.reservations.join(gone_u, "user_id", "left_anti"),
        food_orders=t.food_orders.join(gone_u, "user_id", "left_anti"),
        order_lines=t.order_lines.join(orders_gone, "order_id", "left_anti"),
    )


def merge_duplicate_accounts(t: Tables) -> tuple[Tables, DataFrame]:
    """Merge accounts whose emails are equal as sign-up stores them into the one with the lowest id.

    Returns the tables, in which bookings and orders have moved to the account that stays, and
    one row per merged account: ``old_id``, ``kept_id`` and how many ``reservations`` and
    ``orders`` moved.  Accounts with a blank email are left alone.
    """
    emails = t.app_users.select("id", normalized_email(F.col("email")).alias("email")).where("email <> ''")
    kept = emails.groupBy("email").agg(F.min("id").alias("kept_id"), F.max("id").alias("last")).where("last > kept_id")
    merged = cut_lineage(emails.join(kept, "email").where("id > kept_id")
                         .groupBy(F.col("id").alias("old_id")).agg(F.min("kept_id").alias("kept_id")))

    def moved(table: DataFrame) -> DataFrame:
        return (table.join(merged, F.col("user_id") == F.col("old_id"), "left")
                .withColumn("user_id", F.coalesce("kept_id", "user_id")).select(*table.columns))

    def count(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(F.col("user_id").alias("old_id")).agg(F.count("*").alias(name))

    report = (merged.join(count(t.reservations, "reservations"), "old_id", "left").join(count(t.food_orders, "orders"), "old_id", "left")
              .select("old_id", "kept_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reservations", "orders")]))
    tables = t.replace(app_users=t.app_users.join(merged, F.col("id") == F.col("old_id"), "left_anti"),
                       reservations=moved(t.reservations), food_orders=moved(t.food_orders))
    return tables, report
