"""The warehouse: lazily wired staging, roll-ups, star schema and marts.

A :class:`Warehouse` holds the raw extracts of one data directory and exposes
every model as a lazy DataFrame built from the layer below, mirroring the
model graph::

    translation + patch -> stg_products -> dim_product
    items -> order_items_rollup    payments -> order_payments_rollup
    reviews -> latest_review       geolocation -> zip_centroids
    orders + customers + roll-ups + regions -> fact_orders -> fact_order_items
    fact_orders -> kpi_monthly, kpi_summary, cohort_retention, rfm_segments, ...

Nothing runs until an action; Catalyst inlines the layers and prunes columns
back to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import geography, inference, marts, rollups, staging, star
from marketlens.sources.raw import RAW_TABLES, RawTables


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, *, check_schema: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir, check=check_schema)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        """Every raw extract by name, as landed (all text)."""
        return {name: self.raw[name] for name in RAW_TABLES}

    # staging -----------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["shop_orders"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["order_customers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw["order_payments"])

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw["geolocation"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw["category_translation"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(
            self.raw["products"], self.raw["category_translation"], self.raw["category_patch"]
        )

    @cached_property
    def regions(self) -> DataFrame:
        return staging.stg_state_region(self.raw["state_region"])

    @cached_property
    def sold_items(self) -> DataFrame:
        """Staged items under the star schema's key names, for questions that join the order fact themselves."""
        return self.stg_order_items.withColumnsRenamed({"seller_id": "seller_key", "product_id": "product_key"})

    # roll-ups ------------------------------------------------------------
    @cached_property
    def order_items_rollup(self) -> DataFrame:
        return rollups.order_items_rollup(self.stg_order_items)

    @cached_property
    def order_payments_rollup(self) -> DataFrame:
        return rollups.order_payments_rollup(self.stg_payments)

    @cached_property
    def latest_review(self) -> DataFrame:
        return rollups.latest_review(self.stg_reviews)

    @cached_property
    def zip_centroids(self) -> DataFrame:
        return rollups.zip_centroids(self.stg_geolocation)

    @cached_property
    def zip_positions(self) -> DataFrame:
        return geography.zip_positions(self.stg_customers, self.stg_sellers, self.zip_centroids)

    @cached_property
    def home_zips(self) -> DataFrame:
        """Each order's customer zip."""
        return self.stg_orders.select("order_id", "customer_id").join(
            self.stg_customers.select("customer_id", "zip_prefix"), "customer_id").select("order_id", "zip_prefix")

    # star schema -----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date_for(self.stg_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.stg_customers, self.stg_orders, self.regions,
                                 self.zip_centroids)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return star.dim_seller(self.stg_sellers, self.stg_order_items, self.stg_orders,
                               self.regions, self.zip_centroids)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.stg_products)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.stg_orders, self.stg_customers, self.order_items_rollup,
                                self.order_payments_rollup, self.latest_review, self.regions)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.stg_order_items, self.fact_orders)

    # marts -------------------------------------------------------------------
    @cached_property
    def kpi_monthly(self) -> DataFrame:
        return marts.kpi_monthly(self.fact_orders)

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(self.fact_orders)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return marts.cohort_retention(self.fact_orders)

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return marts.rfm_segments(self.fact_orders)

    @cached_property
    def category_pareto(self) -> DataFrame:
        return marts.category_pareto(self.fact_order_items, self.dim_product)

    @cached_property
    def seller_scorecard(self) -> DataFrame:
        return marts.seller_scorecard(self.sold_items, self.fact_orders, self.dim_seller)

    @cached_property
    def freight_by_state(self) -> DataFrame:
        return marts.freight_by_state(self.fact_orders)

    # late-delivery study ---------------------------------------------------
    @cached_property
    def study_frame(self) -> DataFrame:
        return inference.study_frame(self.fact_orders, self.fact_order_items, self.dim_product)

    CORE_MODELS = ("dim_date", "dim_customer", "dim_seller", "dim_product", "fact_orders",
                   "fact_order_items")
    ANALYTICS_MODELS = ("kpi_monthly", "kpi_summary", "cohort_retention", "rfm_segments",
                        "category_pareto", "seller_scorecard", "freight_by_state")

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use_stored(self, name: str, frame: DataFrame) -> None:
        """Serve model ``name`` from stored rows; models built after this read them."""
        self.__dict__[name] = frame
