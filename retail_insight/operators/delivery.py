"""Where late deliveries come from: the route from seller to buyer, the distance between them, and the buyer's area."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MICROS_PER_DAY, mean_of_flag, ratio
from .master import GEOLOCATION_IN_BOX_SQL, ORDERS_MASTER_SQL, geolocation_in_box
from .stats import chi_square

EARTH_RADIUS_KM = 6371


def first_lines(items: DataFrame) -> DataFrame:
    """Seller and shipping limit of each order's first item line (smallest line number, then smallest seller)."""
    line = F.min(F.struct("order_item_id", "seller_id", "shipping_limit_date")).alias("line")
    return items.groupBy("order_id").agg(line).select("order_id", "line.seller_id", "line.shipping_limit_date")


def _mean_days(start: str, end: str) -> Column:
    """Mean days from ``start`` to ``end``, leaving out rows where one is null or they are in the wrong order."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.avg(F.when(micros >= 0, micros / F.lit(MICROS_PER_DAY)))


def late_cause_by_lane(master: DataFrame, orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and buyer state: late orders by cause, and the mean days of each stage.

    A late order was handed over late if the carrier got it after the shipping limit, else its transport was slow.
    """
    handover = orders.groupBy("order_id").agg(F.min("order_approved_at").alias("approved"),
                                              F.min("order_delivered_carrier_date").alias("handed"))
    states = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    routes = (master.where(F.col("customer_state").isNotNull()).select(
        "order_id", "customer_state", "is_late", F.col("order_purchase_timestamp").alias("bought"),
        F.col("order_delivered_customer_date").alias("delivered"))
        .join(first_lines(items), "order_id").join(handover, "order_id")
        .join(states.where(F.col("seller_state").isNotNull()), "seller_id"))
    after_limit = F.col("handed") > F.col("shipping_limit_date")
    return routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_late").alias("late_orders"),
        F.count_if(F.col("is_late") & after_limit).alias("late_handover"),
        F.count_if(F.col("is_late") & ~after_limit).alias("slow_transport"),
        F.count_if(F.col("is_late") & after_limit.isNull()).alias("unclear"),
        _mean_days("bought", "approved").alias("approval_days"), _mean_days("approved", "handed").alias("handling_days"),
        _mean_days("handed", "delivered").alias("transport_days"))


def buyer_zips(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, buyer_zip), one row per order."""
    return (orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id")
            .groupBy("order_id").agg(F.min("customer_zip_code_prefix").alias("buyer_zip")))


def clean_name(name: str | None) -> str | None:
    """Lower case, no accents, single blanks; None if nothing is left."""
    plain = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.split()) or None


@F.pandas_udf(T.StringType())
def _clean_names(names: pd.Series) -> pd.Series:
    return names.map(clean_name)


def zip_areas(geolocation: DataFrame) -> DataFrame:
    """(zip, lat, lng, city): mean position and most frequent cleaned city name of a zip area's rows inside the country.

    Rows are folded to one per area and spelling first, so names are cleaned once and a crowded area costs no more.
    """
    spellings = geolocation_in_box(geolocation).groupBy(F.col("geolocation_zip_code_prefix").alias("zip"), "geolocation_city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("geolocation_lat").alias("lat"), F.sum("geolocation_lng").alias("lng"))
    names = spellings.groupBy("zip", _clean_names("geolocation_city").alias("city")).agg(*[F.sum(c).alias(c) for c in ("n", "lat", "lng")])
    return names.groupBy("zip").agg(
        ratio(F.sum("lat"), F.sum("n")).alias("lat"), ratio(F.sum("lng"), F.sum("n")).alias("lng"),
        F.min(F.when(F.col("city").isNotNull(), F.struct((-F.col("n")).alias("less"), "city"))).alias("most")).select(
        "zip", "lat", "lng", F.col("most.city").alias("city"))


def delivery_map(master: DataFrame, orders: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per buyer zip area: position, city, orders, persons, GMV and late rate; orders without a zip are left out."""
    demand = (master.select("order_id", "customer_unique_id", "total_value", "is_late").join(buyer_zips(orders, customers), "order_id")
              .where(F.col("buyer_zip").isNotNull()).groupBy(F.col("buyer_zip").alias("zip")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_unique_id").alias("persons"),
        F.sum("total_value").cast("decimal(20,2)").alias("gmv"), (100 * mean_of_flag("is_late")).alias("late_pct")))
    return demand.join(zip_areas(geolocation), "zip", "left").select(
        "zip", "lat", "lng", "city", "orders", "persons", "gmv", "late_pct")


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere; null if a coordinate is."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))


def distance_late_rate(master: DataFrame, orders: DataFrame, customers: DataFrame, items: DataFrame,
                       sellers: DataFrame, geolocation: DataFrame, width: int = 500) -> DataFrame:
    """Late rate and delivery days per band of ``width`` km between seller and buyer, with a chi-square test.

    Zip prefixes stand at the mean position of their rows.  Orders without a position on either side form band -1,
    which the test leaves out.  Orders are folded to pairs of zip prefixes before positions are joined.
    """
    seller = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("seller_zip"))
    pairs = (master.select("order_id", "is_late", "delivery_days").join(buyer_zips(orders, customers), "order_id", "left")
             .join(first_lines(items), "order_id", "left").join(seller, "seller_id", "left")
             .groupBy("buyer_zip", "seller_zip").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_late").alias("late"),
        F.sum("delivery_days").alias("days"), F.count("delivery_days").alias("timed")))
    places = geolocation_in_box(geolocation).groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    for side in ("buyer", "seller"):
        pairs = pairs.join(places.select(F.col("zip").alias(f"{side}_zip"), F.col("lat").alias(f"{side}_lat"),
                                         F.col("lng").alias(f"{side}_lng")), f"{side}_zip", "left")
    km = distance_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    bands = pairs.groupBy(F.coalesce(F.floor(km / width), F.lit(-1)).cast("int").alias("band")).agg(
        *[F.sum(c).alias(c) for c in ("orders", "late", "days", "timed")])
    # a few dozen bands by two outcomes; an outcome that never occurs is no class
    cells = (bands.where("band >= 0").select("band", F.inline(F.array(
        F.struct(F.lit(True).alias("is_late"), F.col("late").alias("n")),
        F.struct(F.lit(False).alias("is_late"), (F.col("orders") - F.col("late")).alias("n")))))
        .withColumn("_all", F.sum("n").over(Window.partitionBy("is_late"))).where("_all > 0"))
    test = chi_square(cells, "band", "is_late").where("df > 0").select("chi2", "df", "p", "v")
    return bands.join(F.broadcast(test), F.lit(True), "left").select(
        "band", "orders", (100 * ratio("late", "orders")).alias("late_pct"), ratio("days", "timed").alias("mean_delivery_days"),
        "chi2", "df", "p", "v")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_FIRST_LINES_SQL = """
SELECT order_id, seller_id, shipping_limit_date FROM order_items
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, seller_id, shipping_limit_date) = 1
"""

LATE_CAUSE_BY_LANE_SQL = f"""
WITH r AS (
  SELECT s.seller_state, m.customer_state, m.is_late, o.order_delivered_carrier_date > l.shipping_limit_date AS late_handover,
         epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp) AS approval,
         epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_approved_at) AS handling,
         epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date) AS transport
  FROM ({ORDERS_MASTER_SQL}) m JOIN shop_orders o USING (order_id) JOIN ({_FIRST_LINES_SQL}) l USING (order_id) JOIN sellers s USING (seller_id)
  WHERE s.seller_state IS NOT NULL AND m.customer_state IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS orders, count(*) FILTER (is_late) AS late_orders,
       count(*) FILTER (is_late AND late_handover) AS late_handover, count(*) FILTER (is_late AND NOT late_handover) AS slow_transport,
       count(*) FILTER (is_late AND late_handover IS NULL) AS unclear, avg(approval) FILTER (approval >= 0) / 86400e6 AS approval_days,
       avg(handling) FILTER (handling >= 0) / 86400e6 AS handling_days, avg(transport) FILTER (transport >= 0) / 86400e6 AS transport_days
FROM r GROUP BY ALL
"""

#: Without the columns of the test.
DISTANCE_LATE_RATE_SQL = f"""
WITH z AS (SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
           FROM ({GEOLOCATION_IN_BOX_SQL}) g GROUP BY 1),
d AS (
  SELECT m.is_late, m.delivery_days, 0 * (a.lat + b.lat)
         + 6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng))) AS km  -- least() alone skips nulls
  FROM ({ORDERS_MASTER_SQL}) m JOIN shop_orders o USING (order_id) LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN ({_FIRST_LINES_SQL}) l ON l.order_id = m.order_id LEFT JOIN sellers s ON s.seller_id = l.seller_id
  LEFT JOIN z a ON a.zip = c.customer_zip_code_prefix LEFT JOIN z b ON b.zip = s.seller_zip_code_prefix)
SELECT CAST(coalesce(floor(km / 500), -1) AS INTEGER) AS band, count(*) AS orders, 100.0 * avg(is_late::INT) AS late_pct,
       avg(delivery_days) AS mean_delivery_days
FROM d GROUP BY 1
"""

DELIVERY_MAP_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_lat, geolocation_lng,
                  nullif(trim(regexp_replace(strip_accents(lower(geolocation_city)), '\\s+', ' ', 'g')), '') AS city FROM ({GEOLOCATION_IN_BOX_SQL}) b),
p AS (SELECT zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM g GROUP BY 1),
n AS (SELECT zip, city FROM g WHERE city IS NOT NULL GROUP BY zip, city QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) = 1),
d AS (SELECT c.customer_zip_code_prefix AS zip, count(*) AS orders, count(DISTINCT m.customer_unique_id) AS persons,
             CAST(sum(m.total_value) AS DECIMAL(20,2)) AS gmv, 100.0 * avg(m.is_late::INT) AS late_pct
      FROM ({ORDERS_MASTER_SQL}) m JOIN shop_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
      WHERE c.customer_zip_code_prefix IS NOT NULL GROUP BY 1)
SELECT d.zip, p.lat, p.lng, n.city, d.orders, d.persons, d.gmv, d.late_pct FROM d LEFT JOIN p USING (zip) LEFT JOIN n USING (zip)
"""
