"""Schemas of the seven service tables, the request log and outcomes."""

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

ACTOR = T.StructType([
    T.StructField("id", ID),
    T.StructField("role", T.StringType()),
    T.StructField("restaurant_id", ID),
])

TABLE_SCHEMAS = {
    "restaurants": T.StructType([
        T.StructField("id", ID),
        T.StructField("name", T.StringType()),
        T.StructField("admin_code_hash", T.StringType()),
        T.StructField("created_at", TS),
    ]),
    "app_users": T.StructType([
        T.StructField("id", ID),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("password_hash", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("restaurant_id", ID),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "menus": T.StructType([
        T.StructField("id", ID),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("restaurant_id", ID),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "dishes": T.StructType([
        T.StructField("id", ID),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("menu_id", ID),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "reservations": T.StructType([
        T.StructField("id", ID),
        T.StructField("user_id", ID),
        T.StructField("restaurant_id", ID),
        T.StructField("reservation_date", T.DateType()),
        T.StructField("reservation_time", T.StringType()),
        T.StructField("num_people", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "food_orders": T.StructType([
        T.StructField("id", ID),
        T.StructField("user_id", ID),
        T.StructField("restaurant_id", ID),
        T.StructField("order_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "order_lines": T.StructType([
        T.StructField("id", ID),
        T.StructField("order_id", ID),
        T.StructField("dish_id", ID),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("subtotal", MONEY),
    ]),
}

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("seq", ID),
    T.StructField("ts", TS),
    T.StructField("method", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("body", T.StringType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", ID),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("id", ID),
])

TABLE_NAMES = tuple(TABLE_SCHEMAS)

# Foreign keys of the schema: (child table, child column, parent table).
FOREIGN_KEYS = (
    ("app_users", "restaurant_id", "restaurants"),
    ("menus", "restaurant_id", "restaurants"),
    ("dishes", "menu_id", "menus"),
    ("reservations", "user_id", "app_users"),
    ("reservations", "restaurant_id", "restaurants"),
    ("food_orders", "user_id", "app_users"),
    ("food_orders", "restaurant_id", "restaurants"),
    ("order_lines", "order_id", "food_orders"),
    ("order_lines", "dish_id", "dishes"),
)

# Maximum lengths in characters of the schema's VARCHAR columns.
MAX_LENGTHS = {
    "restaurants": {"name": 150, "admin_code_hash": 255},
    "app_users": {"name": 100, "email": 100, "password_hash": 255, "role": 20},
    "menus": {"name": 100},
    "dishes": {"name": 100},
    "reservations": {"status": 20},
    "food_orders": {"order_type": 20, "status": 20},
}

# Columns declared NOT NULL (besides descriptions, app_users.restaurant_id
# and the audit timestamps, every column is required).
NULLABLE = {"description", "created_at", "updated_at"}
NULLABLE_BY_TABLE = {"app_users": {"restaurant_id"}}

# Value lists the service documents for free-text columns.
ROLES = ("client", "admin")
RESERVATION_STATUSES = ("pending", "confirmed", "cancelled", "completed")
ORDER_TYPES = ("pickup", "dine_in")
ORDER_STATUSES = ("pending", "confirmed", "preparing", "ready", "completed", "cancelled")
ALLOWED_VALUES = {
    "app_users": {"role": ROLES},
    "reservations": {"status": RESERVATION_STATUSES},
    "food_orders": {"order_type": ORDER_TYPES, "status": ORDER_STATUSES},
}


def required_columns(table):
    """Columns of ``table`` that the schema declares NOT NULL."""
    extra = NULLABLE_BY_TABLE.get(table, set())
    return [f.name for f in TABLE_SCHEMAS[table].fields
            if f.name not in NULLABLE and f.name not in extra]
