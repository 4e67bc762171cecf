"""Table bookings: creation and cancellation.

Bookings have no capacity, overlap or past-date check: the service accepts
any well-formed booking by a signed-in caller at an existing venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.body import SIGNED_DIGITS, field, is_missing, strict_date, strict_time, text, whole_number
from tavola.operators.access import no_actor, owner_allowed
from tavola.operators.ids import assign_ids, next_id
from tavola.operators.result import Result, decide, outcome_columns
from tavola.session import reuse
from tavola.sources.tables import Tables


def booking_fields(req: DataFrame) -> DataFrame:
    """What requests for new bookings hold; null where the table cannot hold the value."""
    v = F.col("v")
    venue_v, date_v, time_v, people_v = (field(v, k) for k in ("restaurantId", "date", "time", "numPeople"))
    return req.select(
        "seq", "ts", "actor", "body_ok",
        (is_missing(venue_v) | is_missing(date_v) | is_missing(time_v) | is_missing(people_v)).alias("_missing"),
        whole_number(venue_v).alias("restaurant_id"),
        strict_date(text(date_v)).alias("reservation_date"),
        strict_time(text(time_v)).alias("reservation_time"),
        whole_number(people_v, SIGNED_DIGITS, "int").alias("num_people"))


def booking_checks():
    """Checks on new bookings; ``_vid`` and ``_uid`` are the venue and the account if there are any."""
    return [
        (~F.col("body_ok"), 400, "bad_body"),
        (no_actor(), 401, "no_actor"),
        (F.col("_missing"), 400, "required"),
        (F.col("_vid").isNull(), 500, "restaurant_not_found"),
        (F.col("reservation_date").isNull(), 500, "bad_date"),
        (F.col("reservation_time").isNull(), 500, "bad_time"),
        (F.col("num_people").isNull(), 500, "bad_party_size"),
        (F.col("_uid").isNull(), 500, "user_not_found"),
    ]


def create_reservations(t: Tables, req: DataFrame) -> Result:
    """Create bookings owned by the caller; status ``pending``, timestamps from the request.

    Missing fields give 400; values the table cannot hold (not a whole
    number, not a real ``yyyy-MM-dd`` date, not a time of day, unknown venue
    or account) give 500, as the database would refuse the row.
    """
    venues = t.restaurants.select(F.col("id").alias("_vid"))
    users = t.app_users.select(F.col("id").alias("_uid"))
    r = (booking_fields(req).join(venues, F.col("restaurant_id") == F.col("_vid"), "left")
         .join(users, F.col("actor.id") == F.col("_uid"), "left"))
    status, reason = decide(booking_checks(), 201)
    decided = reuse(r.withColumn("status", status).withColumn("reason", reason))
    accepted = decided.where(F.col("status") == 201).select(
        "seq", "ts", F.col("actor.id").alias("user_id"), "restaurant_id", "reservation_date",
        "reservation_time", "num_people")
    new = reuse(assign_ids(accepted, "seq", next_id(t.reservations)))
    rows = new.select("id", "user_id", "restaurant_id", "reservation_date", "reservation_time", "num_people",
                      F.lit("pending").alias("status"), F.col("ts").alias("created_at"),
                      F.col("ts").alias("updated_at"))
    outcomes = decided.join(new.select("seq", F.col("id").alias("_new_id")), "seq", "left").select(
        *outcome_columns(F.col("seq"), F.col("status"), F.col("reason"), F.col("_new_id")))
    return Result(t.replace(reservations=t.reservations.unionByName(rows)), outcomes, ("reservations",), {"reservations": rows})


def cancel_checks():
    """Checks on cancellations; ``_bid`` is the booking if there is one, ``_owner`` its account."""
    return [
        (~F.col("body_ok"), 400, "bad_body"),
        (no_actor(), 401, "no_actor"),
        (F.col("_bid").isNull(), 404, "not_found"),
        (~owner_allowed(F.col("_owner")), 403, "forbidden"),
    ]


def cancel_reservations(t: Tables, req: DataFrame) -> Result:
    """Cancel bookings for their owner or any admin, keeping the row; repeats succeed again.

    The booking's ``updated_at`` becomes the ``ts`` of the last accepted
    request for it in ``seq`` order.
    """
    bookings = t.reservations.select(F.col("id").alias("_bid"), F.col("user_id").alias("_owner"))
    r = req.select("seq", "ts", "actor", "body_ok", "path_id") \
        .join(bookings, F.col("path_id") == F.col("_bid"), "left")
    status, reason = decide(cancel_checks(), 200)
    decided = reuse(r.withColumn("status", status).withColumn("reason", reason))
    last = (decided.where(F.col("status") == 200).groupBy(F.col("path_id").alias("id"))
            .agg(F.max_by("ts", "seq").alias("_ts")))
    out = (t.reservations.join(last, "id", "left")
           .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")))
           .withColumn("updated_at", F.coalesce("_ts", "updated_at"))
           .select(*[f.name for f in t.reservations.schema.fields]))
    outcomes = decided.select(*outcome_columns(F.col("seq"), F.col("status"), F.col("reason"), F.col("path_id")))
    return Result(t.replace(reservations=out), outcomes, ("reservations",))
