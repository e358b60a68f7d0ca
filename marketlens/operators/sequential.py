"""Reading an A/B test while it runs: limits for interim looks, and the final readout.

Looking often at the usual limit finds effects that aren't there. Alpha
spending gives each look a share of the allowed false positives, little at
first, and each look's limit follows from what the earlier looks let pass.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import count_where, ts_micros
from marketlens.functions.stats import chi2_sf, normal_p_two_sided, safe_div
from marketlens.operators.experiments import (ALPHA, INTERIM_SPLITS, LOOKS, SEED, SRM_ALPHA, WINDOW_END, WINDOW_START,
                                              late_reviewed, tested_looks)

Z_SPENDING = 2.241403  # normal quantile of 1 - 0.05 / 4
LEAST_GROWTH = 1e-6  # looks that may spend less have no limit
_STEP = 1 / 2048  # of the grid on which the limits are integrated


def alpha_spent(share: float) -> float:
    """False positives allowed once this share of all orders is in (O'Brien-Fleming spending)."""
    return 2 * math.erfc(Z_SPENDING / math.sqrt(2 * share)) if share > 0 else 0.0


def look_limits(shares: list[float]) -> list[float | None]:
    """The limit on |z| at each look, given the share of all orders that it sees.

    Without an effect, z times the root of the share moves like a random walk.
    Its density is carried from look to look on a grid: widened by the new
    orders, then cut off at the limit beyond which the look's allowance lies.
    """
    at = np.arange(-8, 8 + _STEP, _STEP)
    density = (at == 0).astype(float)
    limits: list[float | None] = []
    before = 0.0
    for share in shares:
        if share > before:
            kernel = np.exp(-at**2 / (2 * (share - before)))
            size = 2 * len(at)
            moved = np.fft.irfft(np.fft.rfft(density, size) * np.fft.rfft(kernel / kernel.sum(), size), size)
            density = np.maximum(moved[len(at) // 2:][:len(at)], 0)
        allowed = alpha_spent(share) - alpha_spent(before)
        before = max(before, share)
        if allowed < LEAST_GROWTH:
            limits.append(None)
            continue
        beyond = np.cumsum((density + density[::-1])[::-1])[:len(at) // 2]  # from the outermost point inwards
        cut = float(np.interp(allowed, beyond, at[::-1][:len(beyond)] - _STEP / 2))
        density[np.abs(at) > cut] = 0
        limits.append(cut / math.sqrt(share))
    return limits


def sequential_limits(facts: DataFrame, *, splits: int = INTERIM_SPLITS, looks: int = LOOKS, seed: int = SEED,
                      start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One row per look at the test: orders so far, alpha spent, limit on |z|, and how often splits without effect stop.

    The window is cut into slices of equal length, one per look. Only the
    slices' order counts reach the Spark driver.
    """
    since, length = (span // dt.timedelta(microseconds=1) for span in (start - dt.date(1970, 1, 1), end - start))
    passed = (ts_micros("purchased_at") - since) * looks / length
    orders = late_reviewed(facts).where((F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end))).select(
        "customer_key", (F.floor(passed) + 1).cast("int").alias("look"),
        (F.col("review_score") == 1).alias("one_star"))
    sizes = dict(orders.groupBy("look").count().collect())
    upto = np.cumsum([sizes.get(k, 0) for k in range(1, looks + 1)]).tolist()
    shares = [n / max(upto[-1], 1) for n in upto]
    limits = look_limits(shares)
    plan = facts.sparkSession.createDataFrame(
        [(k + 1, upto[k], round(alpha_spent(shares[k]), 6), limits[k]) for k in range(looks)],
        "look int, cum_orders bigint, alpha_spent double, z_limit double")
    so_far = Window.partitionBy("split_no").orderBy("look")
    stopped = (tested_looks(orders, splits, looks, seed).join(F.broadcast(plan), "look")
               .select("look", F.max(F.coalesce((F.abs("z") >= F.col("z_limit")).cast("int"), F.lit(0))).over(so_far).alias("ever"))
               .groupBy("look").agg(F.avg("ever").alias("rate")))
    return plan.join(stopped, "look", "left").select(
        "look", "cum_orders", "alpha_spent", "z_limit", F.coalesce("rate", F.lit(0.0)).alias("ever_stopped_rate"))


def is_treated(unit: Column, experiment: int = 1) -> Column:
    """The arm of a customer: treated if the MD5 of 'experiment:unit' ends in an odd digit."""
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), unit))
    return F.substring(digest, 32, 1).isin(*"13579bdf")


def ab_test_readout(facts: DataFrame, treated: Column | None = None, *, start: dt.date = WINDOW_START,
                    end: dt.date = WINDOW_END) -> DataFrame:
    """Control against treatment: arm balance, the one-star rate of late orders, secondary metrics and guardrails.

    One aggregate over the window's orders; always six rows. Shares are
    compared by a pooled z-test, mean scores by their standard errors. A
    comparison without any variation has the p-value 1, one that an empty arm
    leaves undefined has none.
    """
    arm = is_treated(F.col("customer_key")) if treated is None else treated
    late, scored, score = F.col("is_late"), F.col("review_score").isNotNull(), F.col("review_score").cast("long")
    everything = F.lit(True)
    # What each metric counts, and the value it averages over that.
    metrics = {
        "late_one_star": (late & scored, (score == 1).cast("long")),
        "late_score": (late & scored, score),
        "late_reviewed": (late, scored.cast("long")),
        "on_time_score": (~late & scored, score),
        "canceled": (everything, (F.col("order_status") == "canceled").cast("long")),
    }
    window = facts.where((F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end))).withColumn("treated", arm)
    sides = {"control": ~F.col("treated"), "treatment": F.col("treated")}
    sums = [F.count_distinct(F.when(side, F.col("customer_key"))).alias(f"assigned_n_{name}") for name, side in sides.items()]
    for metric, (counted, value) in metrics.items():
        for name, side in sides.items():
            there = side & counted
            sums += [count_where(there).alias(f"{metric}_n_{name}"), F.sum(F.when(there, value)).alias(f"{metric}_x_{name}"),
                     F.sum(F.when(there, value * value)).alias(f"{metric}_xx_{name}")]
    totals = window.agg(*sums)

    both = F.col("assigned_n_control") + F.col("assigned_n_treatment")
    rows = [F.struct(F.lit("assigned").alias("metric"), *[F.col(f"assigned_n_{s}").alias(f"n_{s}") for s in sides],
                     *[safe_div(f"assigned_n_{s}", both).alias(f"value_{s}") for s in sides],
                     F.lit(None).cast("double").alias("error"))]
    for metric in metrics:
        (n1, x1, xx1), (n2, x2, xx2) = ([F.col(f"{metric}_{part}_{s}") for part in ("n", "x", "xx")] for s in sides)
        if metric.endswith("_score"):
            spreads = [safe_div((xx - safe_div(x * x, n)), (n - 1) * n) for n, x, xx in ((n1, x1, xx1), (n2, x2, xx2))]
            error = F.sqrt(F.greatest(spreads[0] + spreads[1], F.lit(0.0)))
            error = F.when(spreads[0].isNotNull() & spreads[1].isNotNull(), error)
        else:
            share = safe_div(x1 + x2, n1 + n2)
            error = F.sqrt(share * (1 - share) * (safe_div(F.lit(1), n1) + safe_div(F.lit(1), n2)))
        rows.append(F.struct(F.lit(metric).alias("metric"), n1.alias("n_control"), n2.alias("n_treatment"),
                             safe_div(x1, n1).alias("value_control"), safe_div(x2, n2).alias("value_treatment"),
                             error.alias("error")))
    table = totals.select(F.explode(F.array(*rows)).alias("row")).select("row.*").withColumn(
        "difference", F.col("value_treatment") - F.col("value_control"))
    arms = F.col("n_control") + F.col("n_treatment")
    balance = chi2_sf(safe_div(F.pow(F.col("n_control") - F.col("n_treatment"), 2), arms), F.lit(1))
    z = F.when(F.col("error") == 0, 0.0).otherwise(safe_div("difference", "error"))
    return table.select("metric", "n_control", "n_treatment", "value_control", "value_treatment", "difference",
                        F.when(F.col("metric") == "assigned", balance).otherwise(normal_p_two_sided(z)).alias("p_value"))


def ship_decision(readout: DataFrame, alpha: float = ALPHA, balance_alpha: float = SRM_ALPHA) -> DataFrame:
    """One row: ship only if the arms are balanced, late one-star reviews fall and no guardrail worsens, each at its level."""
    def holds(metric: str, condition: Column) -> Column:
        return F.coalesce(F.bool_or((F.col("metric") == metric) & condition), F.lit(False))

    clear, change = F.col("p_value") < alpha, F.col("difference")
    return readout.agg(
        (~holds("assigned", F.col("p_value") < balance_alpha)).alias("balanced"),
        holds("late_one_star", clear & (change < 0)).alias("improved"),
        (holds("on_time_score", clear & (change < 0)) | holds("canceled", clear & (change > 0))).alias("guardrail_worse"),
    ).withColumn("ship", F.col("balanced") & F.col("improved") & ~F.col("guardrail_worse"))
