"""Risk of late delivery, estimated from what is known when an order is placed."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import attach_scalars, raw_days
from marketlens.operators.dashboard import product_categories
from marketlens.operators.history import seller_record_at_purchase
from marketlens.operators.ranking import with_running_sum

EARTH_KM = 6371.0
CUTOFF = "2018-01-01"

NUMBERS = ["promised_days", "distance_km", "days_per_km", "weight_kg", "items", "sellers", "price", "freight",
           "seller_late_rate"]
PRIOR = 20  # deliveries at the usual late rate that a seller's own record is mixed with
NAMES = ["customer_state", "seller_state", "category", "month", "weekday"]


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    half_lat = F.radians(F.col(lat2) - F.col(lat1)) / 2
    half_lng = F.radians(F.col(lng2) - F.col(lng1)) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lng) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def purchase_features(facts: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
                      homes: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per order with the model's inputs; unknown numbers are 0, unknown names '?'.

    ``homes`` places each order's customer (order_id, home_lat, home_lng). The
    category and seller state are those of the dearest item, the distance is
    that of the farthest seller. ``seller_late_rate`` is what was known at the
    purchase of the order's worst seller, from orders placed before ``cutoff``
    only, so that no scored order changes the risk of another.
    """
    records = seller_record_at_purchase(items, facts, counted=F.col("purchased_at") < cutoff)
    usual = records.agg(F.coalesce(F.try_divide(
        F.sum(F.col("known_late_rate") * F.col("known_deliveries")), F.sum("known_deliveries")), F.lit(0.0)).alias("usual"))
    late = F.coalesce(F.col("known_late_rate") * F.col("known_deliveries"), F.lit(0.0))
    reliability = attach_scalars(records, usual).groupBy("order_id").agg(
        F.max((late + PRIOR * F.col("usual")) / (F.col("known_deliveries") + PRIOR)).alias("seller_late_rate"))
    weights = products.groupBy("product_key").agg(F.max("weight_g").alias("weight_g"))
    lines = (items.join(product_categories(products), "product_key", "left").join(weights, "product_key", "left")
             .join(sellers.select("seller_key", F.col("state").alias("seller_state"), "lat", "lng"), "seller_key", "left")
             .join(homes, "order_id", "left"))
    dearest = F.struct(-F.col("price"), "order_item_id")
    baskets = lines.groupBy("order_id").agg(
        F.max(distance_km("home_lat", "home_lng", "lat", "lng")).alias("distance_km"),
        (F.sum("weight_g") / 1000).alias("weight_kg"), F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_key").alias("sellers"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"), F.min_by("category", dearest).alias("category"),
        F.min_by("seller_state", dearest).alias("seller_state"))
    orders = facts.select(
        "order_id", "purchased_at", "is_late", "customer_state",
        raw_days("purchased_at", "estimated_delivery_at").alias("promised_days"),
        F.month("purchased_at").cast("string").alias("month"), F.weekday("purchased_at").cast("string").alias("weekday"))
    rows = orders.join(baskets, "order_id", "left").join(reliability, "order_id", "left").withColumn(
        "days_per_km", F.col("promised_days") / (F.col("distance_km") + 100))
    return rows.select(
        "order_id", "purchased_at", "is_late",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
        *[F.coalesce(c, F.lit("?")).alias(c) for c in NAMES])


def late_risk_scores(features: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Late-delivery risk of every order placed from ``cutoff`` on, learnt from the dated orders before it.

    Without both late and punctual orders to learn from, every order gets their late share, or 0 if there are none.
    """
    known = features.where((F.col("purchased_at") < cutoff) & F.col("is_late").isNotNull()).withColumn(
        "label", F.col("is_late").cast("double"))
    asked = features.where(F.col("purchased_at") >= cutoff)
    share = known.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return asked.select("order_id", F.lit(share).alias("late_risk"), "is_late")
    codes = [f"{name}_code" for name in NAMES]
    flags = [f"{name}_flags" for name in NAMES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=NAMES, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=NUMBERS + flags, outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="scaled"),
        LogisticRegression(featuresCol="scaled", regParam=0.02, standardization=False, maxIter=50),
    ]).fit(known)
    return model.transform(asked).select(
        "order_id", vector_to_array("probability")[1].alias("late_risk"), "is_late")


def average_precision(scores: DataFrame) -> DataFrame:
    """Average precision and late share over the scored orders with a known outcome.

    Precision is taken at each distinct score and weighted by the late orders gained there.
    """
    levels = scores.where(F.col("is_late").isNotNull()).groupBy("late_risk").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_late").alias("late"))
    order = [F.col("late_risk").desc()]
    running = with_running_sum(with_running_sum(levels, order, "orders", "orders_upto"), order, "late", "late_upto")
    late = F.sum("late")
    return running.agg(
        F.try_divide(F.sum(F.col("late") * F.col("late_upto") / F.col("orders_upto")), late).alias("average_precision"),
        F.try_divide(late, F.sum("orders")).alias("late_share"), F.sum("orders").alias("orders"))
