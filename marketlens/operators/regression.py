"""Logistic regression of one-star reviews on lateness with controls.

The model is fitted by Newton's method. Each iteration is one distributed
pass: ``mapInArrow`` turns every partition of the persisted design matrix
into partial sums of the gradient, the Hessian (XᵀWX) and the
log-likelihood. A few tasks add these up, and the Spark driver solves the
small k x k system. It therefore receives a few times k² numbers per step,
however many partitions there are. The inverse Hessian at the optimum is
the covariance used by the Wald intervals and the delta-method marginal
effects. Variance inflation factors come from one more pass of cross
products.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.stats import Z_975, chi2_sf, normal_p_two_sided
from marketlens.operators.inference import TOP_CATEGORIES, top_categories_or_other
from marketlens.operators.ranking import with_row_index, with_running_sum

# Worker-side helpers of this module travel by value, so executors run them
# without the package being installed on their hosts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks that add up the partial sums of all partitions.
ADDING_TASKS = 8
MAX_ITER = 200
TOLERANCE = 1e-8
# Base levels of the categorical terms.
BASE_PAYMENT = "credit_card"
BASE_REGION = "Southeast"
BASE_CATEGORY = "other"
TOP_PAYMENTS = 3
# Test share and seed of the stratified train/test split.
TEST_SHARE = 0.2
SPLIT_SEED = 42
# Mean p(1 - p) over a term's rows under which the term predicts the label perfectly (separation).
SEPARATED = 1e-6
# Condition number of the scaled Hessian from which on terms can't be told apart.
SINGULAR = 1e12

NUMERIC_TERMS = ["is_late", "log_items_value", "freight_ratio", "items_count", "promised_days",
                 "multi_seller"]
BINARY_TERMS = {"is_late", "multi_seller"}


def _slug(text: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", text.strip().lower()).strip("_")


def _top_values(df: DataFrame, column: str, n: int) -> list[str]:
    """The ``n`` most frequent non-NULL values (ties by value): a bounded list of labels."""
    rows = (
        df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(column).asc()).limit(n).collect()
    )
    return [r[column] for r in rows]


def _levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL values of a low-cardinality label column."""
    return sorted(r[column] for r in df.select(column).distinct().collect() if r[column] is not None)


@dataclass
class Design:
    """A design matrix frame with its term names and which terms are 0/1 dummies."""

    frame: DataFrame
    terms: list[str]
    binary: set[str] = field(default_factory=set)


def build_design(study: DataFrame, top_categories: int = TOP_CATEGORIES) -> Design:
    """Model inputs per reviewed study order.

    Label columns of the categorical terms (payment type, region, category
    group) are a few dozen values, read once to name the dummy columns.
    """
    reviewed = study.filter(F.col("review_score").isNotNull())
    groups = top_categories_or_other(reviewed, top_categories).select("order_id", "category_group")
    base = reviewed.join(groups, "order_id", "left")
    kept_pay = _top_values(base, "payment_type_primary", TOP_PAYMENTS)
    pay = F.when(F.col("payment_type_primary").isin(*kept_pay), F.col("payment_type_primary")).otherwise(
        F.lit("other")
    )
    base = base.withColumn("_pay", pay)
    pay_levels = [v for v in _levels(base, "_pay") if v != BASE_PAYMENT]
    region_levels = [v for v in _levels(base, "customer_region") if v != BASE_REGION]
    cat_levels = [v for v in _levels(base, "category_group") if v != BASE_CATEGORY]

    items = F.col("items_value").cast("double")
    freight = F.col("freight_value").cast("double")
    cols: list[Column] = [
        F.col("order_id"),
        F.col("is_one_star").cast("int").alias("label"),
        F.col("is_late").cast("int").alias("is_late"),
        F.log1p(items).alias("log_items_value"),
        F.when(items + freight != 0, freight / (items + freight)).alias("freight_ratio"),
        F.col("items_count"),
        F.col("promised_days").cast("double").alias("promised_days"),
        (F.col("sellers_count") > 1).cast("int").alias("multi_seller"),
    ]
    dummies: list[str] = []
    for v in pay_levels:
        name = f"pay_{_slug(v)}"
        cols.append(F.col("_pay").eqNullSafe(v).cast("int").alias(name))
        dummies.append(name)
    for v in region_levels:
        name = f"region_{_slug(v)}"
        cols.append(F.col("customer_region").eqNullSafe(v).cast("int").alias(name))
        dummies.append(name)
    for v in cat_levels:
        name = f"cat_{_slug(v)}"
        cols.append(F.col("category_group").eqNullSafe(v).cast("int").alias(name))
        dummies.append(name)
    terms = NUMERIC_TERMS + dummies
    return Design(base.select(*cols), terms, BINARY_TERMS | set(dummies))


def complete_rows(design: Design, terms: list[str] | None = None) -> DataFrame:
    terms = terms or design.terms
    cond = F.col("label").isNotNull()
    for t in terms:
        cond = cond & F.col(t).isNotNull()
    return design.frame.filter(cond)


def _matrix(batch: pa.RecordBatch, terms: list[str]) -> np.ndarray:
    cols = [np.ones(batch.num_rows)]
    for t in terms:
        cols.append(batch.column(t).to_numpy(zero_copy_only=False).astype("float64"))
    return np.column_stack(cols)


def _summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], tuple], *shapes: tuple[int, ...]) -> list[np.ndarray]:
    """Add up the arrays of the given shapes that ``of_batch`` returns for every batch of rows."""
    sizes = [math.prod(shape) for shape in shapes]

    def batch_sums(batches):
        total = np.zeros(sum(sizes))
        for b in batches:
            if b.num_rows:
                total += np.concatenate([np.ravel(values) for values in of_batch(b)])
        yield pa.RecordBatch.from_pydict({"sums": [total]})

    def partial_sums(batches):
        total = np.zeros(sum(sizes))
        for b in batches:
            total += b.column("sums").flatten().to_numpy().reshape(-1, len(total)).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"sums": [total]})

    per_partition = rows.mapInArrow(batch_sums, "sums array<double>")
    few = per_partition.repartition(ADDING_TASKS).mapInArrow(partial_sums, "sums array<double>").collect()
    total = np.sum([r["sums"] for r in few], axis=0)
    return [part.reshape(shape) for part, shape in zip(np.split(total, np.cumsum(sizes)[:-1]), shapes, strict=True)]


def _newton_sums(rows: DataFrame, terms: list[str], beta: np.ndarray):
    """Summed gradient, Hessian, log-likelihood and count at ``beta`` (one pass)."""
    k = len(terms) + 1

    def of_batch(b):
        x = _matrix(b, terms)
        y = b.column("label").to_numpy(zero_copy_only=False).astype("float64")
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        w = p * (1.0 - p)
        return x.T @ (y - p), x.T @ (x * w[:, None]), np.sum(y * eta - np.logaddexp(0.0, eta)), b.num_rows

    g, h, ll, n = _summed(rows.select("label", *terms), of_batch, (k,), (k, k), (), ())
    return g, h, float(ll), int(n)


@dataclass
class LogitModel:
    terms: list[str]
    binary: set[str]
    n: int
    converged: bool
    beta: np.ndarray | None = None
    cov: np.ndarray | None = None
    log_likelihood: float | None = None
    null_log_likelihood: float | None = None
    iterations: int = 0

    @property
    def names(self) -> list[str]:
        return ["intercept"] + self.terms


def fit_logit(rows: DataFrame, terms: list[str], binary: set[str] | None = None,
              max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> LogitModel:
    """Unpenalised logistic regression of ``label`` on an intercept and ``terms``.

    Converged means the log-likelihood changed by less than ``tol``. Terms that
    can't be told apart, a non-finite step or separation (fitted probabilities
    at 0 or 1 wherever some term isn't 0) end the fit unconverged.
    """
    rows = rows.select("label", *terms).persist()
    try:
        k = len(terms) + 1
        beta = np.zeros(k)
        prev = None
        converged, n, ll, h = False, 0, None, None
        it, squares = 0, None
        for it in range(1, max_iter + 1):
            g, h, ll, n = _newton_sums(rows, terms, beta)
            if n == 0:
                break
            squares = 4 * np.diag(h) if squares is None else squares  # at first every p(1 - p) is 1/4
            if np.any(np.diag(h) < SEPARATED * squares):
                break
            if prev is not None and abs(ll - prev) < tol:
                converged = True
                break
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                break
            if not np.all(np.isfinite(step)):
                break
            beta = beta + step
            prev = ll
        model = LogitModel(terms, set(binary or ()), n, False, iterations=it)
        if not converged or h is None:
            return model
        scale = np.sqrt(np.diag(h))
        if not np.linalg.cond(h / np.outer(scale, scale)) < SINGULAR:
            return model
        try:
            cov = np.linalg.inv(h)
        except np.linalg.LinAlgError:
            return model
        if not np.all(np.isfinite(cov)) or np.any(np.diag(cov) <= 0):
            return model
        ys = rows.agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("c")).first()
        ybar = ys["s"] / ys["c"]
        ll0 = ys["c"] * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if 0 < ybar < 1 else None
        model.converged, model.beta, model.cov = True, beta, cov
        model.log_likelihood, model.null_log_likelihood = ll, ll0
        return model
    finally:
        rows.unpersist()


def fit_summary(spark, model: LogitModel) -> DataFrame:
    """One row of fit statistics for a fitted model."""
    ok = model.converged and model.null_log_likelihood is not None
    ll, ll0 = model.log_likelihood, model.null_log_likelihood
    row = (
        model.n, len(model.terms) + 1, model.converged, ll if ok else None, ll0 if ok else None,
        (1 - ll / ll0) if ok else None, (2 * (ll - ll0)) if ok else None,
    )
    df = spark.createDataFrame(
        [row], "n bigint, terms int, converged boolean, log_likelihood double, "
               "null_log_likelihood double, mcfadden_r2 double, lr_stat double",
    )
    return df.select("*", chi2_sf("lr_stat", F.col("terms") - 1).alias("lr_p_value"))


def odds_ratios(spark, model: LogitModel, z: float = Z_975) -> DataFrame:
    """Odds ratio, Wald interval and p-value per non-intercept term, largest first."""
    schema = "term string, coef double, std_err double"
    if not model.converged:
        return spark.createDataFrame([], schema + ", odds_ratio double, or_low double, "
                                                  "or_high double, p_value double")
    se = np.sqrt(np.diag(model.cov))
    rows = [(t, float(model.beta[i + 1]), float(se[i + 1])) for i, t in enumerate(model.terms)]
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "term", "coef", "std_err", F.exp("coef").alias("odds_ratio"),
        F.exp(F.col("coef") - z * F.col("std_err")).alias("or_low"),
        F.exp(F.col("coef") + z * F.col("std_err")).alias("or_high"),
        normal_p_two_sided(F.col("coef") / F.col("std_err")).alias("p_value"),
    ).orderBy(F.col("odds_ratio").desc())


def marginal_effects(spark, rows: DataFrame, model: LogitModel, z: float = Z_975) -> DataFrame:
    """Average marginal effects with delta-method standard errors, in one pass over the rows.

    A 0/1 term's effect is the mean of p(x with the term 1) - p(x with it 0);
    any other term's is beta_j * mean(p(1 - p)). The pass sums the effects and
    their gradients in beta; the covariance then gives the variance g' Σ g.
    """
    schema = "term string, ame double, std_err double, ci_low double, ci_high double, p_value double"
    if not model.converged:
        return spark.createDataFrame([], schema)
    terms, beta = model.terms, model.beta
    k = len(terms) + 1
    is_bin = np.array([t in model.binary for t in terms])

    def of_batch(b):
        eff = np.zeros(k - 1)
        grad = np.zeros((k - 1, k))
        x = _matrix(b, terms)
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        w = p * (1.0 - p)
        dw = w * (1.0 - 2.0 * p)
        for j in range(1, k):
            if is_bin[j - 1]:
                eta1 = eta + beta[j] * (1.0 - x[:, j])
                eta0 = eta - beta[j] * x[:, j]
                p1, p0 = 1.0 / (1.0 + np.exp(-eta1)), 1.0 / (1.0 + np.exp(-eta0))
                eff[j - 1] = np.sum(p1 - p0)
                x1, x0 = x.copy(), x.copy()
                x1[:, j], x0[:, j] = 1.0, 0.0
                grad[j - 1] = x1.T @ (p1 * (1 - p1)) - x0.T @ (p0 * (1 - p0))
            else:
                eff[j - 1] = beta[j] * np.sum(w)
                grad[j - 1] = beta[j] * (x.T @ dw)
                grad[j - 1, j] += np.sum(w)
        return eff, grad, b.num_rows

    eff, grad, n = _summed(rows.select(*terms), of_batch, (k - 1,), (k - 1, k), ())
    eff, grad = eff / n, grad / n
    var = np.einsum("ij,jk,ik->i", grad, model.cov, grad)
    se = np.sqrt(np.maximum(var, 0.0))
    data = [(t, float(eff[i]), float(se[i])) for i, t in enumerate(terms)]
    df = spark.createDataFrame(data, "term string, ame double, std_err double")
    return df.select(
        "term", "ame", "std_err", (F.col("ame") - z * F.col("std_err")).alias("ci_low"),
        (F.col("ame") + z * F.col("std_err")).alias("ci_high"),
        normal_p_two_sided(F.when(F.col("std_err") > 0, F.col("ame") / F.col("std_err")))
        .alias("p_value"),
    )


def variance_inflation(spark, rows: DataFrame, terms: list[str]) -> DataFrame:
    """VIF per term: the diagonal of the inverse correlation matrix of the terms.

    Sums and cross products are accumulated in one pass; a constant term, or
    one that others determine exactly, gives NULL.
    """
    k = len(terms)

    def of_batch(b):
        x = _matrix(b, terms)[:, 1:]
        return x.sum(axis=0), x.T @ x, b.num_rows

    s, xx, n = _summed(rows.select(*terms), of_batch, (k,), (k, k), ())
    mean = s / n
    cov = xx / n - np.outer(mean, mean)
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    values: list[float | None] = [None] * k
    usable = sd > 1e-12
    idx = np.where(usable)[0]
    if len(idx):
        corr = cov[np.ix_(idx, idx)] / np.outer(sd[idx], sd[idx])
        # Directions without variance show which terms determine each other; the rest keep finite values.
        size, direction = np.linalg.eigh(corr)
        flat = size < 1e-10 * size.max()
        bound = (direction[:, flat] ** 2).sum(axis=1) > 1e-8
        inverse = (direction[:, ~flat] ** 2 / size[~flat]).sum(axis=1)
        for pos, i in enumerate(idx):
            values[i] = None if bound[pos] else float(inverse[pos])
    df = spark.createDataFrame([(t, values[i]) for i, t in enumerate(terms)], "term string, vif double")
    return df.orderBy(F.col("vif").desc_nulls_first())


def stratified_split(design: DataFrame, test: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Hold out round(test * m) rows of each label class (half up), chosen by a seeded hash.

    Rows are ordered within each class by xxhash64(seed, order_id) with one
    distributed global numbering; each class's start position and size (two
    rows) then decide membership, so no class is gathered into one task.
    """
    keyed = design.select("order_id", "label", F.xxhash64(F.lit(seed), "order_id").alias("_h"))
    order = [F.col("label").asc_nulls_first(), F.col("_h").asc(), F.col("order_id").asc()]
    idx = with_row_index(keyed, order, out="_r")
    classes = idx.groupBy("label").agg(F.min("_r").alias("_start"), F.count(F.lit(1)).alias("_m"))
    n_test = F.floor(F.col("_m").cast("double") * test + 0.5)
    joined = idx.join(F.broadcast(classes), idx["label"].eqNullSafe(classes["label"]), "inner").drop(
        classes["label"]
    )
    is_test = (F.col("_r") - F.col("_start")) < n_test
    return joined.select("order_id", "label", F.when(is_test, "test").otherwise("train").alias("split"))


def score_column(model: LogitModel) -> Column:
    """Fitted probability as a JVM column expression of the model terms."""
    eta = F.lit(float(model.beta[0]))
    for i, t in enumerate(model.terms):
        eta = eta + F.col(t).cast("double") * F.lit(float(model.beta[i + 1]))
    return 1 / (1 + F.exp(-eta))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """AUC = U / (positives x negatives), ties counting half, without collecting scores.

    Rows are reduced to (score, positives, negatives) per distinct score;
    a distributed running sum of negatives in score order gives each
    score's negatives below.
    """
    per_score = scored.groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("double").alias("_neg"),
    )
    run = with_running_sum(per_score, [F.col(score).asc()], "_neg", "_neg_upto")
    pairs = run.agg(
        F.sum(F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + F.col("_neg") / 2)).alias("_u"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    )
    return pairs.select(F.when(F.col("_p") * F.col("_n") > 0, F.col("_u") / (F.col("_p") * F.col("_n")))
                        .alias("auc"))
