"""Table cleaning and integrity: the service's value checks and column rules.

The service checks values one request at a time and leaves constraints to
its database.  Here the same rules run as jobs over whole tables or request
batches: trimming and lower-casing, typed coercion with failure flags,
ordered field rules, defaults, uniqueness, foreign keys and column limits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.body import (SIGNED_DIGITS, DIGITS, field, is_present, is_string,
                                   lenient_price, raw_text, strict_date, strict_time, text,
                                   whole_number)
from tavola.functions.text import js_trim, normalized_email
from tavola.schema import (ALLOWED_VALUES, FOREIGN_KEYS, MAX_LENGTHS, TABLE_NAMES,
                           required_columns)
from tavola.sources.tables import Tables


def normalize_text(df: DataFrame, trim=(), lower=()) -> DataFrame:
    """Trim (JavaScript white space) and lower-case chosen columns; null-safe."""
    for c in trim:
        df = df.withColumn(c, js_trim(F.col(c)))
    for c in lower:
        df = df.withColumn(c, F.lower(F.col(c)))
    return df


def normalize_accounts(t: Tables) -> DataFrame:
    """Account names trimmed and emails trimmed and lower-cased, as sign-up stores them."""
    u = t.app_users.select("id", F.col("name").alias("_n"), F.col("email").alias("_e"))
    name = js_trim(F.col("_n"))
    email = normalized_email(F.col("_e"))
    return u.select("id", name.alias("name"), email.alias("email"),
                    ((~F.col("_n").eqNullSafe(name)) | (~F.col("_e").eqNullSafe(email))).alias("changed"))


def coerce_request_values(req: DataFrame) -> DataFrame:
    """Typed values of booking and dish requests, with a flag per failed field.

    ``req`` comes from :func:`tavola.sources.requests.requests_for` (column
    ``v`` holds the object body).  A field whose key is absent is null with a
    null flag; a present field that fails to convert is null with flag false.
    """
    v = F.col("v")
    dish_route = F.col("route").contains("/dishes")
    price_v = field(v, "price")
    price, state = lenient_price(price_v)
    date_v, time_v, people_v = field(v, "date"), field(v, "time"), field(v, "numPeople")
    booking = F.col("route") == "POST /reservations"
    date = strict_date(text(date_v))
    time = strict_time(text(time_v))
    people = whole_number(people_v, DIGITS, "int")

    def flag(present, value):
        return F.when(present, value.isNotNull())

    return req.where(v.isNotNull()).select(
        "seq", "route",
        F.when(dish_route, price).alias("price"),
        F.when(dish_route, F.when(is_present(price_v), state == "ok")).alias("price_ok"),
        F.when(booking, date).alias("reservation_date"),
        F.when(booking, flag(is_present(date_v), date)).alias("date_ok"),
        F.when(booking, time).alias("reservation_time"),
        F.when(booking, flag(is_present(time_v), time)).alias("time_ok"),
        F.when(booking, people).alias("num_people"),
        F.when(booking, flag(is_present(people_v), people)).alias("num_ok"),
    )


def apply_order_defaults(req: DataFrame) -> DataFrame:
    """An order header's defaults: type (``pickup`` unless given), status, total, timestamps."""
    order_type = text(field(F.col("v"), "orderType"))
    return req.where(F.col("v").isNotNull()).select(
        "seq",
        F.when(order_type != "", order_type).otherwise(F.lit("pickup")).alias("order_type"),
        F.lit("pending").alias("status"),
        F.lit(0).cast("decimal(10,2)").alias("total"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


APPLY_DEFAULTS_SQL = """
WITH r AS (
  SELECT DISTINCT seq, ts, body FROM request_log
  WHERE route = 'POST /orders' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')
SELECT seq,
  CASE WHEN json_type(body::JSON, '$.orderType') = 'VARCHAR' AND (body::JSON->>'$.orderType') <> ''
       THEN body::JSON->>'$.orderType' ELSE 'pickup' END AS order_type,
  'pending' AS status, CAST(0 AS DECIMAL(10,2)) AS total, ts AS created_at, ts AS updated_at
FROM r
"""


def first_claims(df: DataFrame, key: str, order: str = "seq", eligible=None) -> DataFrame:
    """Per ``key``, the lowest ``order`` among eligible rows: the row that keeps the key.

    A grouped minimum (combined map-side) rather than a window, so a key
    shared by a third of the rows is still reduced before the shuffle.
    """
    src = df if eligible is None else df.where(eligible)
    return src.groupBy(key).agg(F.min(order).alias("_first"))


def check_unique(df: DataFrame, stored: DataFrame, key: str, stored_key: str | None = None,
                 order: str = "seq") -> DataFrame:
    """Flag keys already stored (``'stored'``) or taken by an earlier row (``'batch'``)."""
    stored_keys = stored.select(F.col(stored_key or key).alias(key)).distinct() \
        .withColumn("_stored", F.lit(True))
    firsts = first_claims(df, key, order)
    return (df.join(stored_keys, key, "left").join(firsts, key, "left")
            .withColumn("conflict",
                        F.when(F.col("_stored"), F.lit("stored"))
                        .when(F.col(order) > F.col("_first"), F.lit("batch")))
            .drop("_stored", "_first"))


def check_foreign_keys(t: Tables) -> DataFrame:
    """Every row whose foreign key points to a missing parent, over the schema's nine keys.

    All references to a parent table are checked together, so each parent is
    read and shuffled once.  Its ids are hashed: sorting instead would gather
    all references to a popular parent in one task's memory.
    """
    references = {}
    for child, column, parent in FOREIGN_KEYS:
        references.setdefault(parent, []).append(getattr(t, child).where(F.col(column).isNotNull()).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.col("id").alias("child_id"), F.col(column).alias("value")))
    parts = []
    for parent, children in references.items():
        ids = getattr(t, parent).select(F.col("id").alias("value")).hint("shuffle_hash")
        parts.append(reduce(DataFrame.unionByName, children).join(ids, "value", "left_anti")
                     .select("child_table", "child_column", "child_id", "value"))
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, id AS child_id, {col} AS value "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for c, col, p in FOREIGN_KEYS)


def table_rule_violations(t: Tables) -> DataFrame:
    """Stored rows breaking the schema's column rules, one row per broken rule.

    Each table is scanned once; a row's violations are built as an array
    and exploded, so no per-rule rescans are needed.
    """
    parts = []
    for name in TABLE_NAMES:
        df = getattr(t, name)
        checks = []
        for c in required_columns(name):
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                             F.lit("required").alias("rule"))))
        for c, n in MAX_LENGTHS.get(name, {}).items():
            checks.append(F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                                F.lit("max_length").alias("rule"))))
        for c, values in ALLOWED_VALUES.get(name, {}).items():
            checks.append(F.when(~F.col(c).isin(list(values)),
                                 F.struct(F.lit(c).alias("column_name"),
                                          F.lit("allowed_value").alias("rule"))))
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"), "id", F.explode(found).alias("v"))
                     .select("table_name", "id", "v.column_name", "v.rule"))
    return reduce(DataFrame.unionByName, parts)


def _violation_sql():
    parts = []
    for name in TABLE_NAMES:
        for c in required_columns(name):
            parts.append(f"SELECT '{name}' AS table_name, id, '{c}' AS column_name, 'required' AS rule "
                         f"FROM {name} WHERE {c} IS NULL")
        for c, n in MAX_LENGTHS.get(name, {}).items():
            parts.append(f"SELECT '{name}', id, '{c}', 'max_length' FROM {name} WHERE length({c}) > {n}")
        for c, values in ALLOWED_VALUES.get(name, {}).items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{name}', id, '{c}', 'allowed_value' FROM {name} "
                         f"WHERE {c} NOT IN ({listed})")
    return "\nUNION ALL\n".join(parts)


TABLE_RULE_VIOLATIONS_SQL = _violation_sql()


def email_case_collisions(t: Tables) -> DataFrame:
    """Groups of accounts whose emails are equal once trimmed and lower-cased."""
    return (t.app_users.select("id", normalized_email(F.col("email")).alias("email_key"))
            .groupBy("email_key")
            .agg(F.count("*").alias("accounts"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("accounts") >= 2))
