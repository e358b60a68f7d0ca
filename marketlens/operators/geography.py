"""Positions and distances: zips without known points, and the nearest seller of a category.

Nearest places are found on grids whose cells grow from step to step. A step
compares a point only with the places of its own and the eight cells around
it, by an equality join. What it finds is the nearest if no place outside
these cells can be closer; the other points go on to wider cells. The last
grid is so wide that its nine cells cover the whole country.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import plain_ratio
from marketlens.operators.dashboard import product_categories
from marketlens.operators.late_risk import EARTH_KM, distance_km
from marketlens.operators.ranking import with_closest
from marketlens.operators.rollups import LAT_RANGE
from marketlens.sources.store import stored_once

GRIDS = (0.5, 2.0, 8.0, 40.0)  # cell sizes in degrees; the last spans the country's bounding box


def zip_positions(customers: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per zip of a customer or seller, placed at its own centroid or at that of the nearest known zip.

    Nearest is by number, since neighbouring numbers are neighbouring areas; of
    two equally near ones the smaller number counts, then the smaller text.
    Zips that aren't made of digits have no number: they are no neighbours, and
    without a centroid of their own they have no position.
    """
    number = F.when(F.col("zip_prefix").rlike("^[0-9]+$"), F.expr("try_cast(zip_prefix AS decimal(38,0))"))
    wanted = customers.select("zip_prefix").union(sellers.select("zip_prefix")).distinct()
    own = F.struct("lat", "lng", F.col("zip_prefix").alias("known_zip"))
    placed = wanted.join(centroids.select("zip_prefix", own.alias("own")), "zip_prefix", "left")
    unknown = placed.where("own IS NULL").select("zip_prefix", number.alias("number")).where("number IS NOT NULL")
    known = centroids.select(number.alias("number"), own.alias("own")).where("number IS NOT NULL").groupBy("number").agg(
        F.min_by("own", "own.known_zip").alias("own"))
    rows = unknown.unionByName(known.select("number", F.struct("number", "own").alias("known")), allowMissingColumns=True)
    near = with_closest(rows, "number", "known").where("zip_prefix IS NOT NULL")
    below, above = F.col("number") - F.col("before.number"), F.col("after.number") - F.col("number")
    borrowed = near.select("zip_prefix", F.when(below.isNull() | (above < below), F.col("after.own"))
                           .otherwise(F.col("before.own")).alias("borrowed"))
    return placed.join(borrowed, "zip_prefix", "left").select("zip_prefix", F.coalesce("own", "borrowed").alias("at")).select(
        "zip_prefix", "at.*")


def _cell(lat: str, lng: str, size: float, up: int = 0, right: int = 0) -> Column:
    return F.struct((F.floor(F.col(lat) / size) + up).alias("y"), (F.floor(F.col(lng) / size) + right).alias("x"))


def _clear_km(size: float) -> float:
    """Nothing outside a point's own and the neighbouring cells is closer than this, anywhere in the country."""
    widest = math.radians(max(map(abs, LAT_RANGE)))
    return EARTH_KM * math.asin(math.cos(widest) * math.sin(math.radians(size)))


def nearest_km(points: DataFrame, places: DataFrame, by: str) -> DataFrame:
    """Distance from each of ``points(by, lat, lng)`` to the nearest of ``places(by, lat, lng)`` with the same ``by``.

    Both are taken once per position. Points without any place are left out.
    """
    left = stored_once(points.select(by, "lat", "lng").distinct(), "points")
    there = stored_once(places.select(by, F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")).distinct(), "places")
    found = None
    for size in GRIDS:
        around = F.array(*[_cell("lat", "lng", size, up, right) for up in (-1, 0, 1) for right in (-1, 0, 1)])
        asked = left.select("*", F.explode(around).alias("cell"))
        best = asked.join(there.withColumn("cell", _cell("to_lat", "to_lng", size)), [by, "cell"]).groupBy(by, "lat", "lng").agg(
            F.min(distance_km("lat", "lng", "to_lat", "to_lng")).alias("nearest_km"))
        if size != GRIDS[-1]:
            best = best.where(F.col("nearest_km") <= _clear_km(size))
        best = stored_once(best, "nearest")
        found = best if found is None else found.unionByName(best)
        left = left.join(best, [by, "lat", "lng"], "left_anti")
    return found


def seller_supply_gaps(items: DataFrame, facts: DataFrame, products: DataFrame, homes: DataFrame, sellers: DataFrame,
                       positions: DataFrame) -> DataFrame:
    """Per customer state and category: how far sellers are from buyers, and how far the nearest seller would be.

    ``homes(order_id, zip_prefix)`` gives each order's customer zip,
    ``positions`` places zips. Delivered items with a category count, if both
    ends have a position. Every seller of such an item counts as a possible
    seller of its category. Items are first combined by their two zips, so the
    distances are taken once per route.
    """
    based = sellers.groupBy(F.col("seller_id").alias("seller_key")).agg(
        F.min(F.struct("zip_prefix", "state")).alias("base")).select("seller_key", "base.zip_prefix", "base.state")
    placed = positions.where("lat IS NOT NULL AND lng IS NOT NULL").select("zip_prefix", "lat", "lng")
    categories = product_categories(products).where("category <> 'unknown'")
    sold = (items.select("order_id", "product_key", "seller_key")
            .join(facts.where("is_delivered").select("order_id", "customer_state"), "order_id")
            .join(categories, "product_key")
            .join(homes.select("order_id", F.col("zip_prefix").alias("home_zip")), "order_id")
            .groupBy("customer_state", "category", "home_zip", "seller_key").agg(F.count(F.lit(1)).alias("items")))
    routes = stored_once(
        sold.join(based.join(placed.withColumnsRenamed({"lat": "to_lat", "lng": "to_lng"}), "zip_prefix").drop("zip_prefix"),
                  "seller_key")
        .join(placed.withColumnRenamed("zip_prefix", "home_zip"), "home_zip"), "routes")
    nearest = nearest_km(routes, routes.select("category", F.col("to_lat").alias("lat"), F.col("to_lng").alias("lng")), "category")
    local = routes.select("category", F.col("state").alias("customer_state"), "seller_key").distinct().groupBy(
        "category", "customer_state").agg(F.count(F.lit(1)).alias("local_sellers"))
    actual = distance_km("lat", "lng", "to_lat", "to_lng")
    gaps = routes.join(nearest, ["category", "lat", "lng"]).groupBy("customer_state", "category").agg(
        F.sum("items").alias("items"), F.sum(F.col("items") * actual).alias("km"),
        F.sum(F.col("items") * F.col("nearest_km")).alias("least_km"))
    return gaps.join(local, ["category", "customer_state"], "left").select(
        "customer_state", "category", "items", plain_ratio("km", "items").alias("avg_distance_km"),
        plain_ratio("least_km", "items").alias("avg_nearest_km"), F.coalesce("local_sellers", F.lit(0)).alias("local_sellers"))
