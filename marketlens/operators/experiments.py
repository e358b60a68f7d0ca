"""A/B test design on the one-star rate of late orders.

Planning (traffic, baseline, sample sizes, durations) is a handful of
aggregates over the order fact. The calibration studies re-run a test many
times over real customers: every split assigns each customer to arm A or B
by a seeded hash, so an assignment needs no state and repeats run to run.

Each order (or customer) row is expanded over the split numbers with
``explode(sequence(1, splits))`` and summed per split. The expansion is a
generator inside the scan's code-generated stage, and the per-split sums
combine partially inside each task, so the shuffle carries one row per split
per task, whatever the number of orders or the size of a customer's history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import attach_scalars, count_where, exact_ratio, month_start
from marketlens.functions.stats import (
    chi2_sf,
    cohen_n_per_arm,
    normal_p_two_sided,
    pooled_n_per_arm,
    safe_div,
)

# Experiment window: purchases from WINDOW_START up to WINDOW_END (exclusive).
WINDOW_START = dt.date(2018, 1, 1)
WINDOW_END = dt.date(2018, 9, 1)
# Smallest detectable drop (percentage points) used for sizing, and the candidates.
MDE_PP = 5
MDE_CANDIDATES = (3, 4, 5, 6, 7, 8, 10)
ARMS = 2
# Longest acceptable test, in months of eligible traffic.
MAX_MONTHS = 3
ALPHA = 0.05
SEED = 42
AA_SPLITS = 1000
INTERIM_SPLITS = 2000
LOOKS = 10
# Seeds of the stand-in experiments whose arm sizes the mismatch check tests.
SRM_SEEDS = tuple(range(1, 11))
SRM_ALPHA = 0.001
# Second hash stream, used to plant an effect independently of the arm assignment.
EFFECT_SALT = 7919
# Uniform draws from a hash: 2^31 equally likely values.
_UNIFORM_BITS = 2147483647
ALL = "ALL"


def _in_window(start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> Column:
    return (F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end))


def late_reviewed(facts: DataFrame) -> DataFrame:
    """Late orders with a review score: the test's eligible units of outcome."""
    return facts.filter(F.col("is_late") & F.col("review_score").isNotNull())


def eligible_traffic(facts: DataFrame, start: dt.date = WINDOW_START,
                     end: dt.date = WINDOW_END) -> DataFrame:
    """Per window month with a dated order: dated, late, late reviewed and late one-star orders."""
    dated = facts.filter(F.col("is_late").isNotNull() & _in_window(start, end))
    late = F.col("is_late")
    counts = dated.groupBy(month_start("purchased_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("dated"),
        count_where(late).alias("late"),
        count_where(late & F.col("review_score").isNotNull()).alias("late_reviewed"),
        count_where(late & (F.col("review_score") == 1)).alias("late_one_star"),
    )
    return counts.select(
        "month_start", "dated", "late", "late_reviewed", "late_one_star",
        exact_ratio("late", "dated").cast("double").alias("late_share"),
        exact_ratio("late_one_star", "late_reviewed").cast("double").alias("one_star_rate"),
    )


def experiment_baseline(facts: DataFrame, group: str = "customer_region",
                        start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One-star baseline of late reviewed orders and monthly traffic, per group and overall.

    The overall row is always there; without such orders its figures are NULL.
    """
    rows = late_reviewed(facts).select(
        F.col(group).alias("_g"), (F.col("review_score") == 1).alias("_one"),
        _in_window(start, end).alias("_in"), month_start("purchased_at").alias("_month"),
    )
    # A NULL group and the overall row must not merge, so tag the overall copy.
    both = rows.select(
        F.explode(F.array(
            F.struct(F.lit(False).alias("_all"), F.col("_g").alias(group)),
            F.struct(F.lit(True).alias("_all"), F.lit(ALL).alias(group)),
        )).alias("_k"), "_one", "_in", "_month",
    ).select("_k.*", "_one", "_in", "_month")
    overall = facts.sparkSession.range(1).select(F.lit(True).alias("_all"), F.lit(ALL).alias(group))
    both = both.unionByName(overall, allowMissingColumns=True)
    rates = both.groupBy("_all", group).agg(
        exact_ratio(count_where(F.col("_one")), F.count("_one")).cast("double").alias("rate_all"),
        exact_ratio(count_where(F.col("_one") & F.col("_in")), count_where(F.col("_in")))
        .cast("double").alias("rate_window"),
    )
    monthly = both.filter(F.col("_in")).groupBy("_all", group, "_month").agg(
        F.count(F.lit(1)).alias("_n")
    )
    traffic = monthly.groupBy("_all", group).agg(
        F.avg(F.col("_n").cast("double")).alias("monthly_mean"),
        F.min_by("_month", F.struct("_n", "_month")).alias("min_month"),
        F.min(F.struct("_n", "_month"))["_n"].alias("min_count"),
        F.min_by("_month", F.struct((-F.col("_n")).alias("_neg"), "_month")).alias("max_month"),
        F.max("_n").alias("max_count"),
    )
    # Null-safe: orders without a region are a group of their own.
    joined = rates.join(traffic.withColumnsRenamed({"_all": "_of_all", group: "_of"}),
                        (F.col("_all") == F.col("_of_all")) & F.col(group).eqNullSafe(F.col("_of")), "left")
    return joined.select(group, "rate_all", "rate_window", "monthly_mean", "min_month", "min_count",
                         "max_month", "max_count")


def sample_size(baseline: DataFrame, mde_pp: int = MDE_PP, group: str = "customer_region") -> DataFrame:
    """Units per arm to detect a ``mde_pp``-point drop from each group's window baseline."""
    p0 = F.col("rate_window")
    p1 = p0 - mde_pp / 100.0
    ok = p1 >= 0
    return baseline.select(
        group, p0.alias("p0"), F.when(ok, p1).alias("p1"),
        F.when(ok, cohen_n_per_arm(p0, p1)).alias("n_cohen"),
        F.when(ok, pooled_n_per_arm(p0, p1)).alias("n_pooled"),
    )


def mde_duration(baseline: DataFrame, effects: Sequence[int] = MDE_CANDIDATES, arms: int = ARMS,
                 group: str = "customer_region") -> DataFrame:
    """Per group and candidate drop: units per arm, total units and months of traffic."""
    rows = baseline.select(group, F.col("rate_window").alias("p0"), "monthly_mean",
                           F.explode(F.array(*[F.lit(e) for e in effects])).alias("mde_pp"))
    p1 = F.col("p0") - F.col("mde_pp") / 100.0
    ok = p1 >= 0
    n = cohen_n_per_arm(F.col("p0"), p1)
    sized = rows.select(
        group, F.col("mde_pp").cast("int").alias("mde_pp"), F.when(ok, p1).alias("p1"),
        F.when(ok, safe_div(F.col("p0") - p1, "p0")).alias("relative_effect"),
        F.when(ok, n).alias("n_per_arm"), "monthly_mean",
    )
    return sized.select(
        group, "mde_pp", "p1", "relative_effect", "n_per_arm",
        (F.col("n_per_arm") * arms).cast("bigint").alias("total_units"),
        safe_div(F.col("n_per_arm") * arms, "monthly_mean").alias("months"),
    )


def ab_test_plan(facts: DataFrame, effects: Sequence[int] = MDE_CANDIDATES,
                 max_months: float = MAX_MONTHS) -> DataFrame:
    """Baseline, traffic and the smallest candidate drop a test can detect within ``max_months``."""
    overall = experiment_baseline(facts).filter(F.col("customer_region") == ALL)
    table = mde_duration(overall, effects)
    feasible = table.filter(F.col("months") <= max_months)
    best = feasible.agg(F.min_by(F.struct("mde_pp", "n_per_arm", "months"), "mde_pp").alias("_b"))
    return attach_scalars(overall, best).select(
        F.col("rate_window").alias("baseline"), F.col("monthly_mean").alias("monthly_traffic"),
        F.col("_b.mde_pp").alias("mde_pp"), F.col("_b.n_per_arm").alias("n_per_arm"),
        F.col("_b.months").alias("months"),
    )


# hashed splits --------------------------------------------------------------------------
def hash_uniform(*cols: Column) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of ``cols``."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(_UNIFORM_BITS)).cast("double") / float(_UNIFORM_BITS + 1)


def arm_is_a(seed: int, split: Column, unit: Column) -> Column:
    """Arm A with probability one half, by a seeded hash of (seed, split, unit)."""
    return hash_uniform(F.lit(seed), split, unit) < 0.5


def _z_columns(x_a, n_a, x_b, n_b) -> list[Column]:
    """Pooled two-proportion z (0 when the standard error is 0) and its two-sided p-value."""
    xa, na, xb, nb = (F.col(c).cast("double") for c in (x_a, n_a, x_b, n_b))
    pbar = safe_div(xa + xb, na + nb)
    se = F.sqrt(pbar * (1 - pbar) * (safe_div(F.lit(1.0), na) + safe_div(F.lit(1.0), nb)))
    z = F.coalesce(F.when(se > 0, safe_div(safe_div(xa, na) - safe_div(xb, nb), se)), F.lit(0.0))
    return [z.alias("z"), normal_p_two_sided(z).alias("p_value")]


def unit_outcomes(facts: DataFrame) -> DataFrame:
    """Per customer with late reviewed orders: its orders and one-star orders."""
    return late_reviewed(facts).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("review_score") == 1).alias("one_star")
    )


def _spread(units: DataFrame) -> DataFrame:
    """Deal units over all cores before each becomes many rows; a set number keeps them from being merged again."""
    return units.repartition(units.sparkSession.sparkContext.defaultParallelism, "customer_key")


def _splits(n: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(n))).alias("split_no")


def aa_calibration(facts: DataFrame, splits: int = AA_SPLITS, seed: int = SEED,
                   alpha: float = ALPHA) -> DataFrame:
    """Repeated A/A splits of real customers: the z-test's false-positive behaviour."""
    units = unit_outcomes(facts)
    rows = _spread(units).select("customer_key", "orders", "one_star", _splits(splits))
    a = arm_is_a(seed, F.col("split_no"), F.col("customer_key"))
    per_split = rows.groupBy("split_no").agg(
        F.sum(F.when(a, F.col("orders")).otherwise(0)).alias("n_a"),
        F.sum(F.when(a, F.col("one_star")).otherwise(0)).alias("x_a"),
        F.sum(F.when(~a, F.col("orders")).otherwise(0)).alias("n_b"),
        F.sum(F.when(~a, F.col("one_star")).otherwise(0)).alias("x_b"),
    )
    tested = per_split.select("split_no", "n_a", "n_b", *_z_columns("x_a", "n_a", "x_b", "n_b"))
    return tested.select(
        F.col("split_no").cast("int").alias("split_no"), F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"), "z", "p_value",
        (F.col("p_value") < alpha).alias("significant"),
    )


def empirical_power(facts: DataFrame, baseline: float | Column | None = None,
                    effect_pp: int = MDE_PP, splits: int = AA_SPLITS, seed: int = SEED,
                    alpha: float = ALPHA) -> DataFrame:
    """Share of hashed splits that detect a planted drop of ``effect_pp`` points in arm B.

    Each one-star order in arm B is cleared with probability effect/baseline
    by a second hash of (seed, split, order), so the planted drop varies from
    split to split as a real effect would. ``baseline`` defaults to the window
    one-star rate of all late reviewed orders.
    """
    orders = late_reviewed(facts).select(
        "order_id", "customer_key", (F.col("review_score") == 1).alias("_one")
    )
    if baseline is None:
        window = late_reviewed(facts).filter(_in_window())
        base = window.agg(exact_ratio(count_where(F.col("review_score") == 1), F.count(F.lit(1)))
                          .cast("double").alias("_base"))
    else:
        base = facts.sparkSession.range(1).select(
            (baseline if isinstance(baseline, Column) else F.lit(float(baseline))).alias("_base"))
    clear_p = safe_div(F.lit(effect_pp / 100.0), F.col("_base"))
    rows = attach_scalars(_spread(orders), base.select(clear_p.alias("_clear"))).select(
        "order_id", "customer_key", "_one", "_clear", _splits(splits)
    )
    a = arm_is_a(seed, F.col("split_no"), F.col("customer_key"))
    cleared = hash_uniform(F.lit(seed + EFFECT_SALT), F.col("split_no"), F.col("order_id")) < F.col("_clear")
    one = F.col("_one") & (a | ~cleared)
    per_split = rows.groupBy("split_no").agg(
        count_where(a).alias("n_a"), count_where(a & one).alias("x_a"),
        count_where(~a).alias("n_b"), count_where(~a & one).alias("x_b"),
    )
    tested = per_split.select("*", *_z_columns("x_a", "n_a", "x_b", "n_b"))
    b_lower = safe_div("x_b", "n_b") < safe_div("x_a", "n_a")
    return tested.agg(
        F.count(F.lit(1)).alias("splits"),
        count_where((F.col("p_value") < alpha) & b_lower).alias("detected"),
    ).select("splits", "detected", safe_div("detected", "splits").alias("power"))


def srm_check(facts: DataFrame, seeds: Sequence[int] = SRM_SEEDS, alpha: float = SRM_ALPHA) -> DataFrame:
    """Chi-square sample-ratio test of md5-assigned arms for each stand-in experiment.

    A unit is in arm A when md5(seed:unit), read as a hexadecimal number, is
    even, which is decided by its last hex digit.
    """
    units = facts.select("customer_key").filter(F.col("customer_key").isNotNull()).distinct()
    rows = units.select("customer_key", F.explode(F.array(*[F.lit(s) for s in seeds])).alias("experiment"))
    digest = F.md5(F.concat(F.col("experiment").cast("string"), F.lit(":"), F.col("customer_key")))
    even = F.conv(F.substring(digest, 32, 1), 16, 10).cast("int") % 2 == 0
    counts = rows.groupBy("experiment").agg(count_where(even).alias("n_a"), count_where(~even).alias("n_b"))
    e = (F.col("n_a") + F.col("n_b")).cast("double") / 2
    chi = safe_div(F.pow(F.col("n_a") - e, 2), e) + safe_div(F.pow(F.col("n_b") - e, 2), e)
    tested = counts.select("experiment", "n_a", "n_b", chi.alias("chi_square"))
    tested = tested.select("*", chi2_sf("chi_square", F.lit(1)).alias("p_value"))
    return tested.select(F.col("experiment").cast("int").alias("experiment"), "n_a", "n_b", "chi_square",
                         "p_value", (F.col("p_value") < alpha).alias("mismatch"))


def tested_looks(orders: DataFrame, splits: int, looks: int, seed: int) -> DataFrame:
    """The z-test of every split at every look, over ``orders(customer_key, look, one_star)``.

    A look sees its own orders and all before it. Each customer carries its
    cumulative orders and one-star orders at each look, so a split needs one
    pass over customers.
    """
    cum = []
    for k in range(1, looks + 1):
        upto = F.col("look") <= k
        cum += [count_where(upto).alias(f"n{k}"), count_where(upto & F.col("one_star")).alias(f"x{k}")]
    rows = _spread(orders.groupBy("customer_key").agg(*cum)).select("*", _splits(splits))
    a = arm_is_a(seed, F.col("split_no"), F.col("customer_key"))
    sums = []
    for k in range(1, looks + 1):
        sums += [
            F.sum(F.when(a, F.col(f"n{k}")).otherwise(0)).alias(f"na{k}"),
            F.sum(F.when(a, F.col(f"x{k}")).otherwise(0)).alias(f"xa{k}"),
            F.sum(F.when(~a, F.col(f"n{k}")).otherwise(0)).alias(f"nb{k}"),
            F.sum(F.when(~a, F.col(f"x{k}")).otherwise(0)).alias(f"xb{k}"),
        ]
    per_look = rows.groupBy("split_no").agg(*sums).select("split_no", F.explode(F.array(*[
        F.struct(F.lit(k).alias("look"), F.col(f"na{k}").alias("n_a"), F.col(f"xa{k}").alias("x_a"),
                 F.col(f"nb{k}").alias("n_b"), F.col(f"xb{k}").alias("x_b"))
        for k in range(1, looks + 1)
    ])).alias("_l")).select("split_no", "_l.*")
    return per_look.select("split_no", "look", "n_a", "n_b", *_z_columns("x_a", "n_a", "x_b", "n_b"))


def interim_looks(facts: DataFrame, splits: int = INTERIM_SPLITS, looks: int = LOOKS, seed: int = SEED,
                  alpha: float = ALPHA, start: dt.date = WINDOW_START,
                  end: dt.date = WINDOW_END) -> DataFrame:
    """Peeking at ten interim looks against testing once, over hashed A/A splits.

    Window orders are cut into ``looks`` equal stretches of purchase time
    between the first and last window purchase; look k sees every order up
    to the end of stretch k.
    """
    window = late_reviewed(facts).filter(_in_window(start, end))
    secs = F.unix_timestamp(F.col("purchased_at").cast("timestamp"))
    bounds = window.agg(F.min(secs).alias("_lo"), F.max(secs).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")).cast("double") / looks
    look = F.when(width > 0, F.least(F.floor((secs - F.col("_lo")) / width) + 1, F.lit(looks))).otherwise(
        F.lit(1)).cast("int")
    staged = attach_scalars(window, bounds).select(
        "customer_key", look.alias("look"), (F.col("review_score") == 1).alias("one_star")
    )
    tested = tested_looks(staged, splits, looks, seed)
    sig = (F.col("p_value") < alpha).cast("int")
    so_far = Window.partitionBy("split_no").orderBy("look").rowsBetween(Window.unboundedPreceding, 0)
    flagged = tested.select("look", (F.col("n_a") + F.col("n_b")).alias("cum_orders"),
                            sig.alias("_sig"), F.max(sig).over(so_far).alias("_ever"))
    return flagged.groupBy("look").agg(
        F.max("cum_orders").cast("bigint").alias("cum_orders"),
        F.avg("_sig").alias("reject_rate"), F.avg("_ever").alias("ever_rejected_rate"),
    ).select(F.col("look").cast("int").alias("look"), "cum_orders", "reject_rate", "ever_rejected_rate")
