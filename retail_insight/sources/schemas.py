"""Declared schemas of the nine raw marketplace tables.

Nothing is inferred: ids and zip prefixes are text (leading zeros survive),
money is decimal(10,2), timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

# Parents before children, so that a loader honouring foreign keys never
# writes a child row before its parent table exists.
LOAD_ORDER = ("category_names", "customers", "sellers", "products", "geolocation",
              "shop_orders", "order_items", "order_payments", "order_reviews")

# Single-column keys checked by the integrity report; review ids may repeat
# (one review can cover several orders of one person).
SINGLE_KEYS = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
    "category_names": "product_category_name",
    "order_reviews": "review_id",
}
KEYS_ALLOWED_TO_REPEAT = frozenset({"order_reviews"})

# Declared composite primary keys.
PRIMARY_KEYS = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_names": ("product_category_name",),
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)
