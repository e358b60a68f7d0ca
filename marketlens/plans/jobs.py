"""End-to-end jobs: one function per question, each taking (spark, data_dir).

``data_dir`` is a directory holding the raw extracts as ``<table>.parquet``.
Each job wires a :class:`~marketlens.plans.warehouse.Warehouse` over it and
returns a DataFrame; nothing but bounded aggregates reaches the Spark
driver. Jobs that rank, fit models or need an input several times run a part of
their work when called. The stored-output jobs (landing, warehouse build and checks, mart
export, the three streams and the incremental order fact) write when called,
under the session's shared store, and return a report read from what they
wrote.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (comments, dashboard, experiments, geography, history, inference, intervals, late_risk,
                                  marts, profiling, quality, reports, sequential)
from marketlens.plans import publish
from marketlens.plans.study import Study
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RAW_TABLES, schema_report, table_path
from marketlens.sources.store import default_root, stored_once
from marketlens.streaming import incremental

_LOG = logging.getLogger(__name__)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


# staging -------------------------------------------------------------------------
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders: trimmed ids, lower-case status, five zone-less timestamps."""
    return _wh(spark, data_dir).stg_orders


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order customer rows: zip as text, city lower case, state upper case."""
    return _wh(spark, data_dir).stg_customers


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed items: integer item number, two-place price and freight, deadline."""
    return _wh(spark, data_dir).stg_order_items


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments: lower-case type, integer sequence and instalments, money."""
    return _wh(spark, data_dir).stg_payments


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews, blank comments and times as NULL, shared review ids kept."""
    return _wh(spark, data_dir).stg_reviews


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers: zip as text, city lower case, state upper case."""
    return _wh(spark, data_dir).stg_sellers


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip points with double coordinates; every raw row kept."""
    return _wh(spark, data_dir).stg_geolocation


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category translation with trimmed, lower-case names."""
    return _wh(spark, data_dir).stg_category_translation


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with typed sizes and category translated through lookup plus patch."""
    return _wh(spark, data_dir).stg_products


# roll-ups ------------------------------------------------------------------------
def order_items_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: item count, distinct sellers, price and freight sums."""
    return _wh(spark, data_dir).order_items_rollup


def order_payments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: payment total, largest instalments, rows, primary type."""
    return _wh(spark, data_dir).order_payments_rollup


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per order: latest answered, then latest created, then smallest id."""
    return _wh(spark, data_dir).latest_review


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and point count per zip inside the country's bounding box."""
    return _wh(spark, data_dir).zip_centroids


# star schema ---------------------------------------------------------------------
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of the warehouse's span, one row per day."""
    return _wh(spark, data_dir).dim_date


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person who ordered, located by their latest order."""
    return _wh(spark, data_dir).dim_customer


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seller with region, position and first sale date."""
    return _wh(spark, data_dir).dim_seller


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged product with translated category and volume."""
    return _wh(spark, data_dir).dim_product


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with customer, item, payment and review measures and flags."""
    return _wh(spark, data_dir).fact_orders


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order item with the order's keys, status, lateness and score."""
    return _wh(spark, data_dir).fact_order_items


# marts ---------------------------------------------------------------------------
def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, delivery and review KPIs over the trend window."""
    return _wh(spark, data_dir).kpi_monthly


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen headline marketplace measures in one row."""
    return _wh(spark, data_dir).kpi_summary


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and the share of each active later."""
    return _wh(spark, data_dir).cohort_retention


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintiles and a named segment per delivered customer."""
    return _wh(spark, data_dir).rfm_segments


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered GMV by category with rank, shares and A/B/C class."""
    return _wh(spark, data_dir).category_pareto


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller GMV, late and one-star rates, ranks, decile and tier."""
    return _wh(spark, data_dir).seller_scorecard


def freight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery economics per customer state."""
    return _wh(spark, data_dir).freight_by_state


# reports on the marts -------------------------------------------------------------
def same_period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from January to August of each year against the previous year."""
    return reports.same_period_growth(_wh(spark, data_dir).kpi_monthly)


def top_late_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customer states with the highest late rate, beside the overall share."""
    return reports.top_late_states(_wh(spark, data_dir).fact_orders)


def review_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review score shares within late and within on-time reviewed orders."""
    return reports.review_mix(_wh(spark, data_dir).fact_orders)


def mean_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean month-1 retention over cohorts of at least 500 people."""
    return reports.mean_retention(_wh(spark, data_dir).cohort_retention)


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories in the A class of GMV, and all categories."""
    return reports.pareto_cutoff(_wh(spark, data_dir).category_pareto)


def worst_decile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the worst late decile of sellers and its share of seller-orders."""
    wh = _wh(spark, data_dir)
    return reports.worst_decile_share(wh.seller_scorecard, wh.sold_items, wh.fact_orders)


def late_vs_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order share, one-star rate and mean and median score, late against on time."""
    return reports.late_vs_on_time(_wh(spark, data_dir).fact_orders)


# profiles ----------------------------------------------------------------------------
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every raw column that has any, worst first."""
    return profiling.null_profile(_wh(spark, data_dir).raw_tables)


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per raw column and whether it is unique."""
    return profiling.distinct_profile(_wh(spark, data_dir).raw_tables)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts per raw column, for tables too large to count exactly."""
    return profiling.approx_distinct_profile(_wh(spark, data_dir).raw_tables)


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest value of each staged timestamp column."""
    wh = _wh(spark, data_dir)
    return profiling.date_ranges(wh.stg_orders, wh.stg_order_items, wh.stg_reviews)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase month, empty months filled, marked against the trend window."""
    return profiling.monthly_volume(_wh(spark, data_dir).stg_orders)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each order status, review score and payment type."""
    wh = _wh(spark, data_dir)
    return profiling.value_counts({
        "order_status": (wh.stg_orders, F.col("order_status")),
        "review_score": (wh.stg_reviews, F.col("review_score")),
        "payment_type": (wh.stg_payments, F.col("payment_type")),
    })


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day histogram of actual and promised delivery days, tail folded in."""
    return profiling.clipped_histogram(_wh(spark, data_dir).stg_orders)


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median durations, tail, maximum and late share of dated orders."""
    return profiling.duration_summary(_wh(spark, data_dir).stg_orders)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-day quantiles per customer state and overall."""
    wh = _wh(spark, data_dir)
    return profiling.approx_delivery_quantiles(wh.stg_orders, wh.stg_customers)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated review ids, review-order pairs and whole geolocation rows."""
    wh = _wh(spark, data_dir)
    return profiling.duplicate_profile(wh.raw["order_reviews"], wh.raw["geolocation"])


def childless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no item, no payment or no review."""
    wh = _wh(spark, data_dir)
    return profiling.childless_orders(wh.stg_orders, {
        "order_items": wh.stg_order_items, "order_payments": wh.stg_payments,
        "order_reviews": wh.stg_reviews,
    })


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several reviews or sellers, and the highest item number."""
    wh = _wh(spark, data_dir)
    return profiling.fanout_profile(wh.stg_reviews, wh.stg_order_items)


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories missing from the translation file."""
    wh = _wh(spark, data_dir)
    return profiling.unmapped_categories(wh.raw["products"], wh.raw["category_translation"])


def exploration_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty named anomaly counts of the raw extracts as (rule, count)."""
    return profiling.exploration_anomaly_report(_wh(spark, data_dir).raw_tables)


# further marts ---------------------------------------------------------------------
def kpi_monthly_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per customer region."""
    return marts.kpi_monthly_by_region(_wh(spark, data_dir).fact_orders)


def seller_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and lateness per lane from seller state to customer state."""
    wh = _wh(spark, data_dir)
    return marts.seller_state_flows(wh.sold_items, wh.fact_orders, wh.stg_sellers)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales per acquisition cohort and month since first order."""
    return marts.cohort_revenue(_wh(spark, data_dir).fact_orders)


SELLERS_BY_TIER = """
SELECT seller_region, tier, count(*) AS sellers, CAST(sum(gmv) AS decimal(20,2)) AS gmv,
       avg(late_rate) AS avg_late_rate
FROM seller_scorecard WHERE orders >= :min_orders GROUP BY seller_region, tier
"""


def mart_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers, sales and lateness by seller region and tier, asked of the stored marts in SQL."""
    return publish.ask_marts(spark, data_dir, SELLERS_BY_TIER, {"min_orders": 20}, _state_dir(spark, "marts", data_dir))


# dashboard and memo -------------------------------------------------------------------
def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every choice of month, customer region and category."""
    wh = _wh(spark, data_dir)
    return dashboard.dashboard_kpis(wh.sold_items, wh.fact_orders, wh.dim_product)


def seller_detail_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's months beside the marketplace, for the seller page."""
    wh = _wh(spark, data_dir)
    return dashboard.seller_detail_monthly(wh.sold_items, wh.fact_orders, wh.dim_product)


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where late and on-time orders spend their days, per customer region."""
    wh = _wh(spark, data_dir)
    return dashboard.delivery_stage_times(wh.fact_orders, wh.stg_order_items)


def memo_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and effect of the insight memo's four recommendations."""
    wh = _wh(spark, data_dir)
    wh.use_stored("fact_orders", stored_once(wh.fact_orders, "fact_orders"))
    scorecard = stored_once(wh.seller_scorecard, "seller_scorecard")
    return dashboard.memo_impact(wh.fact_orders, marts.seller_orders(wh.sold_items, wh.fact_orders), scorecard)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases of review comments beside one-star scores and late deliveries."""
    wh = _wh(spark, data_dir)
    return comments.review_terms(wh.fact_orders, wh.stg_reviews)


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each order's sellers when it was placed: deliveries, late rate and open orders."""
    wh = _wh(spark, data_dir)
    return history.seller_record_at_purchase(wh.sold_items, wh.fact_orders)


def zip_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A position for every customer's and seller's zip; zips without known points borrow their neighbour's."""
    return _wh(spark, data_dir).zip_positions


def seller_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where buyers are served from afar, and how much nearer a seller of the same category would be."""
    wh = _wh(spark, data_dir)
    positions = stored_once(wh.zip_positions, "zip_positions")
    return geography.seller_supply_gaps(wh.sold_items, wh.fact_orders, wh.dim_product, wh.home_zips, wh.stg_sellers, positions)


def kpi_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value and median delivery and promised days per region, with 95% intervals."""
    return intervals.kpi_intervals(_wh(spark, data_dir).fact_orders)


def promise_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to add to or cut from each customer state's promised delivery dates."""
    return reports.promise_review(_wh(spark, data_dir).fact_orders)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product categories the same people buy."""
    wh = _wh(spark, data_dir)
    return reports.category_affinity(wh.sold_items, wh.fact_orders, dashboard.product_categories(wh.dim_product))


def late_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery risk of newer orders, learnt from older ones.

    Scores and their average precision are stored in the shared folder; the precision is logged as well.
    """
    wh = _wh(spark, data_dir)
    homes = (wh.home_zips.join(wh.zip_centroids, "zip_prefix")
             .select("order_id", F.col("lat").alias("home_lat"), F.col("lng").alias("home_lng")))
    features = late_risk.purchase_features(wh.fact_orders, wh.sold_items, wh.dim_product, wh.dim_seller, homes)
    scores = stored_once(late_risk.late_risk_scores(stored_once(features, "late_risk_inputs")), "late_risk_scores")
    _LOG.info("late risk: %s", stored_once(late_risk.average_precision(scores), "late_risk_precision").first())
    return scores


# quality checks ------------------------------------------------------------------------
def dup_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids that occur on more than one review row, also stored as an audit table."""
    failing = quality.dup_review_ids(_wh(spark, data_dir).stg_reviews)
    return publish.audited(spark, "dup_review_ids", failing)


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required key and identity columns that are NULL after staging."""
    return quality.missing_required_values(_wh(spark, data_dir).raw_tables)


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged status, payment type, score and region values outside accepted lists."""
    wh = _wh(spark, data_dir)
    return quality.unexpected_values(wh.stg_orders, wh.stg_payments, wh.stg_reviews, wh.regions)


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, payment and review rows whose key has no parent row."""
    wh = _wh(spark, data_dir)
    return quality.orphan_items(wh.stg_order_items, wh.stg_payments, wh.stg_reviews,
                                wh.stg_orders, wh.stg_products, wh.stg_sellers)


def duplicate_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated composite keys of items, payments and reviews."""
    wh = _wh(spark, data_dir)
    return quality.duplicate_composite_keys(wh.stg_order_items, wh.stg_payments, wh.stg_reviews)


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative prices, freight or payments and review scores outside 1 to 5."""
    wh = _wh(spark, data_dir)
    return quality.negative_amounts(wh.stg_order_items, wh.stg_payments, wh.stg_reviews)


def mart_expression_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that break the marts' declared invariants."""
    wh = _wh(spark, data_dir)
    return quality.mart_expression_checks(wh.kpi_summary, wh.cohort_retention)


def delivered_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders whose delivery time is earlier than the purchase time."""
    return quality.delivered_before_purchase(_wh(spark, data_dir).fact_orders)


def payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from items plus freight by more than one unit."""
    return quality.payment_mismatch(_wh(spark, data_dir).fact_orders)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item against order GMV, latest reviews against reviewed orders, cohorts against people."""
    wh = _wh(spark, data_dir)
    return quality.reconcile_totals(wh.fact_order_items, wh.fact_orders, wh.latest_review,
                                    wh.cohort_retention)


# late-delivery study -------------------------------------------------------------------
def study_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated order: lateness, review, basket, payment, region and top category."""
    return _wh(spark, data_dir).study_frame


def lateness_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated order's lateness bucket from six right-closed bins."""
    return inference.lateness_buckets(_wh(spark, data_dir).study_frame)


def top_categories_or_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen most frequent top categories kept, the rest relabelled other."""
    return inference.top_categories_or_other(_wh(spark, data_dir).study_frame)


def late_rate_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate with a 95% Wilson interval, overall and per customer region."""
    return inference.late_rate_ci(_wh(spark, data_dir).fact_orders)


def late_one_star_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late by one-star counts of reviewed dated orders, with totals and rates."""
    return inference.late_one_star_crosstab(_wh(spark, data_dir).fact_orders)


def lateness_dose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-star rate and mean score per lateness bucket, empty buckets kept."""
    return inference.lateness_dose_response(_wh(spark, data_dir).study_frame)


def late_one_star_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion test of one-star rates, late against on time, per region and overall."""
    return inference.late_one_star_test(_wh(spark, data_dir).fact_orders)


def score_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of lateness against review score, with Cramér's V."""
    return inference.score_independence_test(_wh(spark, data_dir).fact_orders)


def score_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of late against on-time review scores."""
    return inference.score_rank_test(_wh(spark, data_dir).fact_orders)


def late_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-star comparison with lateness redefined as more than a day late."""
    return inference.late_threshold_sensitivity(_wh(spark, data_dir).fact_orders)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs per reviewed study order."""
    return Study(_wh(spark, data_dir)).design.frame


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the logistic model of one-star reviews."""
    return Study(_wh(spark, data_dir)).fit_summary()


def logit_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio, Wald interval and p-value per model term."""
    return Study(_wh(spark, data_dir)).odds_ratios()


def logit_marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average marginal effect per model term with a delta-method interval."""
    return Study(_wh(spark, data_dir)).marginal_effects()


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each design term, largest first."""
    return Study(_wh(spark, data_dir)).vif()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split holding out the same share of each label class."""
    return Study(_wh(spark, data_dir)).split


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC of the full and the lateness-only model."""
    return Study(_wh(spark, data_dir)).holdout_auc()


# A/B test design -----------------------------------------------------------------------
def eligible_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dated, late, late-reviewed and late one-star orders in the experiment window."""
    return experiments.eligible_traffic(_wh(spark, data_dir).fact_orders)


def experiment_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-star baseline of late reviewed orders and monthly traffic per region."""
    return experiments.experiment_baseline(_wh(spark, data_dir).fact_orders)


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per arm to detect a five-point drop in each region's baseline."""
    return experiments.sample_size(experiments.experiment_baseline(_wh(spark, data_dir).fact_orders))


def mde_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and months of traffic needed per region and candidate effect."""
    return experiments.mde_duration(experiments.experiment_baseline(_wh(spark, data_dir).fact_orders))


def ab_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, traffic and the smallest effect a test can detect within three months."""
    return experiments.ab_test_plan(_wh(spark, data_dir).fact_orders)


def aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive behaviour of the z-test over hashed A/A splits of real customers."""
    return experiments.aa_calibration(_wh(spark, data_dir).fact_orders)


def empirical_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power to detect a planted five-point drop over hashed splits of real customers."""
    return experiments.empirical_power(_wh(spark, data_dir).fact_orders)


def srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-ratio-mismatch test of hash-assigned customer experiments."""
    return experiments.srm_check(_wh(spark, data_dir).fact_orders)


def interim_looks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopping at the first significant of ten looks against testing once."""
    return experiments.interim_looks(_wh(spark, data_dir).fact_orders)


def sequential_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits for ten interim looks that keep the overall false-positive rate at 5%."""
    wh = _wh(spark, data_dir)
    return sequential.sequential_limits(stored_once(experiments.late_reviewed(wh.fact_orders), "late_reviewed"))


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control against treatment over the experiment window; the decision that follows is stored beside it."""
    readout = stored_once(sequential.ab_test_readout(_wh(spark, data_dir).fact_orders), "ab_test_readout")
    _LOG.info("test decision: %s", stored_once(sequential.ship_decision(readout), "ab_test_decision").first())
    return readout


def late_delivery_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's eighteen headline numbers from one population and one set of fits."""
    return Study(_wh(spark, data_dir)).headline()


# stored outputs ------------------------------------------------------------------------
def seed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-to-region and category patch lookups, typed and validated."""
    return publish.seed_lookups(spark, data_dir)


def raw_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land all eleven extracts as one published set; report their sizes."""
    return publish.raw_landing(spark, data_dir, root)


def row_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the extracts and compare each landed table's rows with the number expected."""
    return publish.row_counts(spark, data_dir, root)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract's columns beside the declared ones."""
    return schema_report(spark, {name: spark.read.parquet(table_path(data_dir, name)).schema for name in RAW_TABLES})


def warehouse_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the six core tables and seven marts as one published set."""
    return publish.warehouse_build(spark, data_dir, root)


def warehouse_tests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run, store and grade the ten data checks."""
    return publish.warehouse_tests(spark, data_dir, root)


def built_table_checks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse, then check its stored tables: keys, links, ranges and accepted values."""
    publish.warehouse_build(spark, data_dir, root)
    return publish.check_built(spark, root)


def mart_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export each mart as a CSV folder with a header; report rows written."""
    return publish.mart_export(spark, data_dir, root)


# incremental -----------------------------------------------------------------------------
def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Per-job, per-input folder for checkpoints and kept results in the shared store."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(default_root(spark), job, digest)


def orders_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, delivered and late orders from the raw orders read as a stream."""
    source = table_path(data_dir, "shop_orders") + "*"
    return incremental.orders_monthly_stream(
        spark, source, _state_dir(spark, "orders_stream_monthly", data_dir))


def reviews_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest review per order, kept current from the raw reviews read as a stream."""
    source = table_path(data_dir, "order_reviews") + "*"
    return incremental.reviews_latest_stream(
        spark, source, _state_dir(spark, "reviews_stream_latest", data_dir))


def purchase_occasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's purchase occasions, kept current from the raw orders read as a stream."""
    source = table_path(data_dir, "shop_orders") + "*"
    return incremental.occasions_stream(
        spark, source, _wh(spark, data_dir).stg_customers, _state_dir(spark, "purchase_occasions", data_dir))


def fact_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact kept current by month-by-month upserts instead of a rebuild."""
    wh = _wh(spark, data_dir)
    return incremental.merge_fact_orders(
        spark, wh.raw_tables, _state_dir(spark, "fact_orders_merge", data_dir))
