"""Statistical column expressions: critical values, tails and intervals.

Tail probabilities need ``erfc``, which Spark SQL lacks. They are computed by
small Arrow-batched pandas UDFs over ``math.erfc``/``math.exp``; they are only
ever applied to aggregated rows (one per group, split or term), never to raw
data, so the Python work is a few rows per query. Everything else here is a
plain JVM column expression.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Worker-side helpers of this module travel by value, so executors run them
# without the package being installed on their hosts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard normal quantiles: two-sided 5% critical value and the 80%-power quantile.
Z_975 = 1.959964
Z_80 = 0.841621


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normal_two_sided(z: float) -> float:
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _chi2_upper(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution for whole degrees of freedom.

    Closed forms: even k gives exp(-x/2) * sum_{i<k/2} (x/2)^i / i!;
    odd k gives erfc(sqrt(x/2)) plus exp(-x/2) * sum of half-integer terms.
    """
    if x is None or dof is None or math.isnan(x) or math.isnan(dof):
        return float("nan")
    k = int(dof)
    if k <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    if k > 1:
        # terms (x/2)^(i-1/2) / Gamma(i+1/2), i = 1 .. (k-1)/2
        term = math.sqrt(half) / math.gamma(1.5)
        acc = term
        for i in range(2, (k - 1) // 2 + 1):
            term *= half / (i - 0.5)
            acc += term
        total += math.exp(-half) * acc
    return min(1.0, total)


@F.pandas_udf(DoubleType())
def _normal_p_udf(z: pd.Series) -> pd.Series:
    return z.astype("float64").map(_normal_two_sided)


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    xs = x.astype("float64").tolist()
    ks = dof.astype("float64").tolist()
    return pd.Series([_chi2_upper(a, b) for a, b in zip(xs, ks)], dtype="float64")


def normal_p_two_sided(z) -> Column:
    """Two-sided normal p-value 2(1 - Phi(|z|)) = erfc(|z|/sqrt 2); NULL for NULL z."""
    zc = _col(z).cast("double")
    return F.when(zc.isNotNull() & ~F.isnan(zc), _normal_p_udf(zc))


def chi2_sf(x, dof) -> Column:
    """Upper chi-square tail P(X >= x) on ``dof`` whole degrees of freedom."""
    xc, kc = _col(x).cast("double"), _col(dof).cast("double")
    return F.when(xc.isNotNull() & kc.isNotNull() & (kc > 0), _chi2_sf_udf(xc, kc))


def safe_div(num, den) -> Column:
    """num / den in doubles; NULL when den is zero or NULL."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def wilson_bounds(x, n, z: float = Z_975) -> tuple[Column, Column]:
    """Wilson score interval for x successes out of n; NULL bounds when n is 0."""
    xd, nd = _col(x).cast("double"), _col(n).cast("double")
    p = safe_div(xd, nd)
    z2 = z * z
    centre = p + safe_div(F.lit(z2), 2 * nd)
    spread = F.lit(z) * F.sqrt(safe_div(p * (1 - p), nd) + safe_div(F.lit(z2), 4 * nd * nd))
    den = 1 + safe_div(F.lit(z2), nd)
    ok = nd > 0
    return F.when(ok, safe_div(centre - spread, den)), F.when(ok, safe_div(centre + spread, den))


def pooled_z(x1, n1, x2, n2) -> Column:
    """Pooled two-proportion z statistic; NULL when the pooled variance is 0."""
    x1d, n1d, x2d, n2d = (_col(c).cast("double") for c in (x1, n1, x2, n2))
    p1, p2 = safe_div(x1d, n1d), safe_div(x2d, n2d)
    pbar = safe_div(x1d + x2d, n1d + n2d)
    se = F.sqrt(pbar * (1 - pbar) * (safe_div(F.lit(1.0), n1d) + safe_div(F.lit(1.0), n2d)))
    return F.when((n1d > 0) & (n2d > 0) & (se > 0), safe_div(p1 - p2, se))


def cohen_n_per_arm(p0, p1, z_alpha: float = Z_975, z_beta: float = Z_80) -> Column:
    """Units per arm by Cohen's h: ceil(2 (z_a + z_b)^2 / h^2); NULL when h is 0."""
    h = F.abs(2 * F.asin(F.sqrt(_col(p0))) - 2 * F.asin(F.sqrt(_col(p1))))
    k = 2 * (z_alpha + z_beta) ** 2
    return F.when(h > 0, F.ceil(F.lit(k) / (h * h))).cast("bigint")


def pooled_n_per_arm(p0, p1, z_alpha: float = Z_975, z_beta: float = Z_80) -> Column:
    """Units per arm by the pooled-variance formula for two proportions."""
    a, b = _col(p0), _col(p1)
    pbar = (a + b) / 2
    num = F.lit(z_alpha) * F.sqrt(2 * pbar * (1 - pbar)) + F.lit(z_beta) * F.sqrt(
        a * (1 - a) + b * (1 - b)
    )
    return F.when(a != b, F.ceil(F.pow(num / (a - b), 2))).cast("bigint")
