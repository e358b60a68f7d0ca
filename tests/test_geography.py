"""Zip positions and nearest sellers against plain searches; all places are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators.geography import nearest_km, seller_supply_gaps, zip_positions
from marketlens.operators.late_risk import distance_km
from marketlens.plans import jobs


def test_unknown_zips_borrow_the_closest_number(spark):
    known = ["00100", "0100", "00105", "00200", "9x", "99999"]
    centroids = spark.createDataFrame([(z, float(i), -50.0, 1) for i, z in enumerate(known)],
                                      "zip_prefix string, lat double, lng double, n_points long")
    asked = ["00100", "00101", "00103", "00104", "00150", "00152", "99998", "9x", "9y", "", None, "00000", "00101"]
    zips = spark.createDataFrame([(z,) for z in asked], "zip_prefix string")
    got = {r["zip_prefix"]: r["known_zip"] for r in zip_positions(zips, zips.limit(0), centroids).collect()}
    assert got == {"00100": "00100", "00101": "00100", "00103": "00105", "00104": "00105", "00150": "00105", "00152": "00105",
                   "99998": "99999", "9x": "9x", "9y": None, "": None, None: None, "00000": "00100"}
    nowhere = zip_positions(zips, zips, centroids.limit(0)).collect()
    assert len(nowhere) == len(set(asked)) and all(r["known_zip"] is None for r in nowhere)


def test_nearest_place_matches_all_pairs(spark):
    draw = random.Random(3)

    def places(count: int) -> list[tuple]:
        # Half of them crowd into a few degrees, the rest lies anywhere in the country.
        return [(draw.choice("abc"), *((draw.uniform(-24, -22), draw.uniform(-48, -45)) if draw.random() < 0.5 else
                                       (draw.uniform(-34, 6), draw.uniform(-74, -34)))) for _ in range(count)]

    schema = "kind string, lat double, lng double"
    points = spark.createDataFrame([*places(300), ("none", 0.0, -50.0)], schema)
    there = spark.createDataFrame([*places(60), ("far", 0.0, -50.0)], schema)
    pairs = points.join(there.withColumnsRenamed({"lat": "to_lat", "lng": "to_lng"}), "kind").groupBy("kind", "lat", "lng").agg(
        F.min(distance_km("lat", "lng", "to_lat", "to_lng")).alias("nearest_km"))
    assert sorted(map(tuple, nearest_km(points, there, "kind").collect())) == sorted(map(tuple, pairs.collect()))


def test_supply_gaps(spark):
    zips = spark.createDataFrame([("1", -10.0, -50.0, "1"), ("2", -10.0, -51.0, "2"), ("3", -20.0, -50.0, "3"), ("4", None, None, None)],
                                 "zip_prefix string, lat double, lng double, known_zip string")
    facts = spark.createDataFrame([("o1", True, "AA"), ("o2", True, "AA"), ("o3", False, "AA"), ("o4", True, None), ("o5", True, "AA")],
                                  "order_id string, is_delivered boolean, customer_state string")
    homes = spark.createDataFrame([("o1", "1"), ("o2", "1"), ("o3", "1"), ("o4", "3"), ("o5", "4")], "order_id string, zip_prefix string")
    products = spark.createDataFrame([("p", "toys"), ("p", "art"), ("q", "unknown"), ("r", None)], "product_key string, category_en string")
    sellers = spark.createDataFrame([("s2", "2", "AA"), ("s3", "3", "BB")], "seller_id string, zip_prefix string, state string")
    items = spark.createDataFrame(
        [("o1", "p", "s3"), ("o1", "p", "s3"), ("o2", "p", "s2"), ("o3", "p", "s2"), ("o4", "p", "s3"), ("o5", "p", "s3"),
         ("o1", "q", "s2"), ("o1", "r", "s2")], "order_id string, product_key string, seller_key string")
    got = {r["customer_state"]: r for r in seller_supply_gaps(items, facts, products, homes, sellers, zips).collect()}
    degree = 111.19492664  # km on the sphere
    assert set(got) == {"AA", None} and {r["category"] for r in got.values()} == {"art"}
    near = got["AA"]["avg_nearest_km"]
    assert abs(near - degree * 0.98481) < 0.01 and abs(got["AA"]["avg_distance_km"] - (20 * degree + near) / 3) < 0.01
    assert (got["AA"]["items"], got["AA"]["local_sellers"]) == (3, 1) and tuple(got[None])[2:] == (1, 0.0, 0.0, 0)


def test_nearest_never_exceeds_actual(spark, small_dir):
    rows = jobs.seller_supply_gaps(spark, small_dir).collect()
    assert rows and all(r["avg_nearest_km"] <= r["avg_distance_km"] for r in rows)
