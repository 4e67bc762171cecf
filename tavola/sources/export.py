"""JSON documents: orders with names and nested lines, money as two-decimal strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.reads import order_documents
from tavola.sources.tables import Tables

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def money_text(c):
    """A DECIMAL(10,2) amount as text with exactly two decimals ('7000.00', '-2.00')."""
    return c.cast("decimal(10,2)").cast("string")


def order_json(t: Tables) -> DataFrame:
    """Every order with its user and venue as one JSON document: ``id, document``."""
    docs = order_documents(t)
    item = F.transform("items", lambda x: F.struct(
        x["id"].alias("id"), F.col("id").alias("order_id"), x["dish_id"].alias("dish_id"),
        x["quantity"].alias("quantity"), money_text(x["unit_price"]).alias("unit_price"),
        money_text(x["subtotal"]).alias("subtotal"), x["dish_name"].alias("dish_name")))
    doc = F.struct("id", "user_id", "restaurant_id", "order_type", "status",
                   money_text(F.col("total")).alias("total"), "created_at", "updated_at",
                   "user_name", "restaurant_name", item.alias("items"))
    return docs.select("id", F.to_json(doc, JSON_OPTIONS).alias("document"))


def export_json(df: DataFrame, path: str) -> None:
    """Write a ``document`` column as JSON lines, one document per line."""
    df.select("document").write.mode("overwrite").text(path)
