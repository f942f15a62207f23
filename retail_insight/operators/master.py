"""The clean order master table and its building blocks.

One row per valid order (delivered, purchased on/after 2017-01-01) with the
order's value from item lines (never from payments), its payment and review
roll-ups and delivery timing.  Every right-hand side is aggregated to one row
per ``order_id`` before the joins, so nothing fans out; the three order-keyed
joins share one hash partitioning on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import floor_days, is_valid_order

# Bounding box of the country, both ends inclusive.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -30.0)

MASTER_COLUMNS = (
    "order_id", "customer_unique_id", "customer_city", "customer_state",
    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
    "delivery_days", "estimated_days", "is_late", "item_count", "total_value", "payment_type",
    "payment_total", "installments_max", "review_score", "has_comment",
)


def valid_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders purchased on or after the analysis start (pushed to the scan)."""
    return orders.where(is_valid_order())


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: line count, price and freight sums, total value (repeated rows count)."""
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sum("price").alias("sum_price"),
                 F.sum("freight_value").alias("sum_freight"))
            .withColumn("total_value", F.col("sum_price") + F.col("sum_freight")))


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: sorted distinct payment types joined by '/', total paid, max instalments, rows."""
    return (payments.groupBy("order_id")
            .agg(F.concat_ws("/", F.array_sort(F.collect_set("payment_type"))).alias("payment_type"),
                 F.sum("payment_value").alias("payment_total"),
                 F.max("payment_installments").alias("installments_max"),
                 F.count(F.lit(1)).alias("payments")))


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, mean score, its integer part, any-comment flag."""
    return (reviews.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_score").alias("mean_score"),
                 F.max(F.col("review_comment_message").isNotNull().cast("int")).alias("has_comment"))
            .select("order_id", "reviews", "mean_score",
                    F.floor("mean_score").cast("int").alias("review_score"), "has_comment"))


def delivery_timing(orders: DataFrame) -> DataFrame:
    """Add floored delivery and promised days and the late flag (undelivered is not late)."""
    return (orders
            .withColumn("delivery_days", floor_days("order_delivered_customer_date", "order_purchase_timestamp"))
            .withColumn("estimated_days", floor_days("order_estimated_delivery_date", "order_purchase_timestamp"))
            .withColumn("is_late", F.coalesce(F.col("delivery_days") > F.col("estimated_days"), F.lit(False))))


def build_orders_master(orders: DataFrame, customers: DataFrame, items: DataFrame,
                        payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The one-row-per-valid-order master table (17 columns)."""
    valid = delivery_timing(valid_orders(orders))
    item_agg = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("price") + F.col("freight_value")).alias("_total"))
    pay_agg = order_payment_rollup(payments).drop("payments")
    rev_agg = reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("_mean_score"),
        F.max(F.col("review_comment_message").isNotNull().cast("int")).alias("_has_comment"))
    person = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    joined = (valid.join(item_agg, "order_id", "left")
              .join(pay_agg, "order_id", "left")
              .join(rev_agg, "order_id", "left")
              .join(person, "customer_id", "left"))
    return joined.select(
        "order_id", "customer_unique_id", "customer_city", "customer_state",
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        "delivery_days", "estimated_days", "is_late",
        F.coalesce(F.col("_items"), F.lit(0)).cast("int").alias("item_count"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(20,2)").alias("total_value"),
        "payment_type",
        F.col("payment_total").cast("decimal(20,2)").alias("payment_total"),
        F.col("installments_max").cast("int").alias("installments_max"),
        F.coalesce(F.floor("_mean_score"), F.lit(0)).cast("int").alias("review_score"),
        F.coalesce(F.col("_has_comment"), F.lit(0)).cast("int").alias("has_comment"),
    )


def clean_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category; missing or untranslated names become 'unknown'.

    The translation list is small but comes from data, so no broadcast is
    forced: Spark's size statistics (and adaptive execution at runtime) choose a
    broadcast join while it fits under the threshold and a shuffle join beyond it.
    """
    names = category_names.select(
        F.col("product_category_name").alias("_raw_name"),
        F.col("product_category_name_english").alias("_english"))
    joined = products.join(names, products["product_category_name"] == names["_raw_name"], "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit("unknown")).alias("product_category_name"),
        "product_name_lenght", "product_description_lenght", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        F.coalesce(F.col("_english"), F.lit("unknown")).alias("product_category_name_english"))


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """product_id -> English category (products are unique by id)."""
    return clean_products(products, category_names).select(
        "product_id", F.col("product_category_name_english").alias("category"))


def geolocation_in_box(geo: DataFrame) -> DataFrame:
    """Rows whose coordinates lie inside the bounding box; null coordinates are dropped."""
    return geo.where(F.col("geolocation_lat").between(*LAT_RANGE)
                     & F.col("geolocation_lng").between(*LNG_RANGE))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# ---------------------------------------------------------------------------

ORDER_ITEM_TOTALS_SQL = """
SELECT order_id, count(*) AS item_count, sum(price) AS sum_price, sum(freight_value) AS sum_freight,
       sum(price) + sum(freight_value) AS total_value
FROM order_items GROUP BY order_id
"""

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id,
       coalesce(string_agg(DISTINCT payment_type, '/' ORDER BY payment_type), '') AS payment_type,
       sum(payment_value) AS payment_total, max(payment_installments) AS installments_max,
       count(*) AS payments
FROM order_payments GROUP BY order_id
"""

ORDER_REVIEW_ROLLUP_SQL = """
SELECT order_id, count(*) AS reviews, avg(review_score) AS mean_score,
       CAST(floor(avg(review_score)) AS INTEGER) AS review_score,
       max(CASE WHEN review_comment_message IS NOT NULL THEN 1 ELSE 0 END) AS has_comment
FROM order_reviews GROUP BY order_id
"""

ORDERS_MASTER_SQL = """
WITH it AS (
  SELECT order_id, count(*) AS n, sum(price + freight_value) AS total
  FROM order_items GROUP BY order_id),
pay AS (
  SELECT order_id, coalesce(string_agg(DISTINCT payment_type, '/' ORDER BY payment_type), '') AS payment_type,
         sum(payment_value) AS payment_total, max(payment_installments) AS installments_max
  FROM order_payments GROUP BY order_id),
rv AS (
  SELECT order_id, avg(review_score) AS mean_score,
         max(CASE WHEN review_comment_message IS NOT NULL THEN 1 ELSE 0 END) AS has_comment
  FROM order_reviews GROUP BY order_id),
o AS (
  SELECT *,
    CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT) AS delivery_days,
    CAST(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT) AS estimated_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00')
SELECT o.order_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.delivery_days, o.estimated_days, coalesce(o.delivery_days > o.estimated_days, false) AS is_late,
       CAST(coalesce(it.n, 0) AS INTEGER) AS item_count,
       CAST(coalesce(it.total, 0) AS DECIMAL(20,2)) AS total_value,
       pay.payment_type, CAST(pay.payment_total AS DECIMAL(20,2)) AS payment_total, pay.installments_max,
       CAST(coalesce(floor(rv.mean_score), 0) AS INTEGER) AS review_score,
       CAST(coalesce(rv.has_comment, 0) AS INTEGER) AS has_comment
FROM o
LEFT JOIN it ON it.order_id = o.order_id
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN rv ON rv.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
"""

CLEAN_PRODUCTS_SQL = """
SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm,
       coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english
FROM products p LEFT JOIN category_names t ON t.product_category_name = p.product_category_name
"""

GEOLOCATION_IN_BOX_SQL = """
SELECT * FROM geolocation
WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30
"""

# Lines of valid orders with their English category; shared by several reports.
MASTER_LINES_SQL = f"""
SELECT i.*, coalesce(t.product_category_name_english, 'unknown') AS category
FROM order_items i
JOIN ({ORDERS_MASTER_SQL}) m ON m.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_names t ON t.product_category_name = p.product_category_name
"""
