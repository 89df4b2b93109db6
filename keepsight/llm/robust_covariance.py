"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The estimate is the mean and covariance of the most concentrated subset of a group's vectors, which
makes it robust to outliers. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999),
starting from the coordinate-wise median: select the vectors closest to the current estimate, then refit.
Ridge regularization keeps the covariance invertible when most vectors are equal (Boudt et al., 2020).

To avoid sorting a group's rows, each step aggregates moments into narrow distance bins and combines the
bins in order of distance, giving the last one a partial weight. Each step therefore takes a single scan
and shuffles only aggregates.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile
from math import exp, lgamma, log
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    median,
    sqrt,
)

from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import sum_preceding

# Number of distance bins (shells) per unit of log(1 + squared distance).
_SHELLS = 32
_MEDIAN_DECIMALS = 3


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at a positive `value` for `dof` degrees of freedom."""
    half_value, shape = value / 2, dof / 2
    terms = (
        (n, exp((shape + n) * log(half_value) - half_value - lgamma(shape + n + 1)))
        for n in count()
    )
    return sum(
        term
        for _, term in takewhile(
            lambda item: item[0] < half_value or item[1] > 1e-17, terms
        )
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def fit_robust_covariance(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Estimate each group's `center` and the Cholesky `factor` and `log_det` of its covariance.

    `points` is a materialized DataFrame with `group` and `vector` columns. `support_fraction` is the
    fraction of each group used for the estimate; more than half of its rows are always used.
    The squares of `min_stddevs` are added to the variances. Iteration stops once every group's
    log-determinant changes by less than `tolerance`. `factor` is the lower triangle in row-major order.
    """
    dimensions = range(len(min_stddevs))
    # Rounding lowers the cardinality, so an exact median needs little memory regardless of group size.
    medians = array(
        *(median(F.round(col("vector")[i], _MEDIAN_DECIMALS)) for i in dimensions)
    )
    ridge = lit(
        [
            float(min_stddevs[i]) * (i == j)
            for i, j in _lower_triangle_indices(len(dimensions))
        ]
    )
    initial_estimates = points.groupBy("group").agg(
        medians.alias("center"), ridge.alias("factor")
    )
    estimates = materialize(initial_estimates.withColumn("log_det", lit(float("inf"))))
    for _ in range(max_steps):
        estimates = materialize(
            _run_concentration_step(points, estimates, min_stddevs, support_fraction)
        )
        if estimates.filter(F.abs("change") >= tolerance).isEmpty():
            break
    return estimates.select("group", "center", "factor", "log_det")


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of a row's `vector`, given its `center` and Cholesky `factor`."""
    factor = {
        entry: col("factor")[index]
        for index, entry in enumerate(_lower_triangle_indices(n_dims))
    }
    whitened = []
    for i in range(n_dims):
        conditional_mean = reduce(
            add, (factor[i, j] * whitened[j] for j in range(i)), col("center")[i]
        )
        whitened.append((col("vector")[i] - conditional_mean) / factor[i, i])
    return reduce(add, (F.pow(value, 2) for value in whitened))


def _lower_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one concentration step and return the updated estimates with the `change` in log-determinant."""
    n_dims = len(min_stddevs)
    deviations = [col("vector")[i] - col("center")[i] for i in range(n_dims)]
    moments = {f"mean_{i}": deviation for i, deviation in enumerate(deviations)}
    moments |= {
        f"mean_{i}_{j}": deviations[i] * deviations[j]
        for i, j in _lower_triangle_indices(n_dims)
    }

    distance_bin = floor(_SHELLS * log1p(squared_mahalanobis_distance(n_dims))).alias(
        "shell"
    )
    by_bin = lookup_join(points, estimates, "group").groupBy(
        "group", "center", "log_det", distance_bin
    )
    bin_moments = by_bin.agg(
        F.count("*").alias("rows"),
        *(avg(value).alias(name) for name, value in moments.items()),
    )

    group_window = Window.partitionBy("group")
    group_size = F.sum("rows").over(group_window)
    support_size = greatest(
        floor(support_fraction * group_size), floor(group_size / 2) + 1
    )
    selected_count = least(
        "rows", support_size - sum_preceding("rows", group_window.orderBy("shell"))
    )
    support_bins = bin_moments.withColumn(
        "weight", selected_count / support_size
    ).filter(col("weight") > 0)
    means = support_bins.groupBy("group", "center", "log_det").agg(
        *(F.sum(col("weight") * col(name)).alias(name) for name in moments)
    )

    # Correct for the variance lost by truncating a normal distribution to its central region.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    for i, j in _lower_triangle_indices(n_dims):
        covariance = consistency_factor * (
            col(f"mean_{i}_{j}") - col(f"mean_{i}") * col(f"mean_{j}")
        )
        residual = reduce(
            add,
            (-col(f"factor_{i}_{k}") * col(f"factor_{j}_{k}") for k in range(j)),
            covariance,
        )
        entry = (
            sqrt(residual + min_stddevs[i] ** 2)
            if i == j
            else residual / col(f"factor_{j}_{j}")
        )
        means = means.withColumn(f"factor_{i}_{j}", entry)

    log_det = 2 * reduce(add, (F.log(f"factor_{i}_{i}") for i in range(n_dims)))
    return means.select(
        "group",
        array(*(col("center")[i] + col(f"mean_{i}") for i in range(n_dims))).alias(
            "center"
        ),
        array(*(f"factor_{i}_{j}" for i, j in _lower_triangle_indices(n_dims))).alias(
            "factor"
        ),
        log_det.alias("log_det"),
        (log_det - col("log_det")).alias("change"),
    )
