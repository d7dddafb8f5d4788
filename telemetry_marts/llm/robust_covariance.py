"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of the most tightly clustered half of a group's points.
It is found by concentration steps (Rousseeuw and Van Driessen, 1999): refit on the half nearest to
the current estimate, which never increases the determinant. Two initial estimates, the classical
one and the coordinate-wise median, are refined in parallel, and the smaller determinant is chosen.

Each step is one pass over all points. Moments are pre-aggregated into narrow distance buckets
(``ring``), so a group of any size is reduced to a few hundred rows before they are combined. The
bucket at the half-sample boundary gets a fractional weight, which also resolves ties. Models stay
in a DataFrame regardless of the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import frees_its_steps, materialize, materialize_and_count
from telemetry_marts.operators.grouping import top_per_key
from telemetry_marts.operators.joins import lookup_join

# Buckets per factor of e in the squared distance: each bucket's width is 1.6% of its distance.
RINGS = 32
SUPPORT_FRACTION = 0.5
REWEIGHTED_SUPPORT_FRACTION = 0.975
MODELS_PER_FILE = 20_000


@frees_its_steps
def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    min_points: int,
    tolerance: float = 0.02,
    max_steps: int = 30,
) -> DataFrame:
    """Fit a reweighted MCD estimate for every ``group`` with at least ``min_points`` points.

    Args:
        points: A non-null ``group`` and a finite ``vector`` with a modest value range.
        floors: Per-dimension standard deviations whose squares are added to the variances (Boudt et
            al., 2020). Without this regularisation, a value shared by half of the points would put
            any other value at infinite distance.
        tolerance: A fit has converged once a step lowers its log-determinant by at most this much.

    Returns:
        ``group``, its point count ``n``, the ``centre``, and the inverse covariance as the
        flattened array ``precision``.
    """
    # Keep each group in few partitions, so that each task has few buckets to aggregate.
    salted = points.select("group", "vector", F.spark_partition_id().alias("origin"))
    points = materialize(salted.repartitionByRange(*salted.columns).drop("origin"))
    initial_models, n_models = materialize_and_count(
        _starts(points, floors, min_points)
    )
    n_files = n_models // MODELS_PER_FILE + 1

    size = len(floors)
    support_weight = (
        f"least(greatest(((n + {size + 1}) div 2 - closer) / points, 0), 1)"
    )
    # Initial models are not half-sample fits, so their determinants cannot measure the first gain.
    models = _refit(
        points,
        materialize(initial_models.coalesce(n_files)),
        floors,
        support_weight,
        SUPPORT_FRACTION,
    )
    models = materialize(models.withColumn("gain", F.lit(math.inf)).coalesce(n_files))
    is_improving = F.col("gain") > tolerance
    for _ in range(max_steps):
        if models.filter(is_improving).isEmpty():
            break
        refitted = _refit(
            points,
            models.filter(is_improving),
            floors,
            support_weight,
            SUPPORT_FRACTION,
        )
        models = materialize(
            refitted.union(models.filter(~is_improving)).coalesce(n_files)
        )

    best_models = top_per_key(models, ["group"], ["log_det", "start"], 1, "rank")
    inlier_weight = f"if(ring < {RINGS} * ln({chi_square_quantile(REWEIGHTED_SUPPORT_FRACTION, size)}), 1D, 0D)"
    reweighted = _refit(
        points,
        best_models,
        floors,
        f"greatest({inlier_weight}, {support_weight})",
        REWEIGHTED_SUPPORT_FRACTION,
    )
    return reweighted.select("group", "n", "centre", "precision").coalesce(n_files)


def squared_mahalanobis_distance(
    size: int, vector: str, centre: str, precision: str
) -> Column:
    """Build the squared Mahalanobis distance column from three SQL array expressions."""
    deviations = [f"({vector}[{i}] - {centre}[{i}])" for i in range(size)]
    terms = (
        f"{1 + (i != j)} * {precision}[{i * size + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        is_below = _chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x = value / 2
    shapes = (dof / 2 + k for k in range(int(value) + 50))
    return sum(
        math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) for shape in shapes
    )


def _moment_terms(size: int) -> dict[str, str]:
    """Map the name of each sufficient statistic to the SQL for one point's contribution."""
    pairs = combinations_with_replacement(range(size), 2)
    return (
        {"points": "1"}
        | {f"sum_{i}": f"vector[{i}]" for i in range(size)}
        | {f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs}
    )


def _moment_aggregates(size: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(size).items()
    ]


def _centre_sql(size: int) -> str:
    return f"array({', '.join(f'sum_{i} / points' for i in range(size))})"


def _covariance_sql(floors: Sequence[float], scale: float) -> str:
    def entry_sql(i: int, j: int) -> str:
        covariance = f"(sum_{i}_{j} - sum_{i} * sum_{j} / points) / points"
        return f"{scale}D * {covariance} + {floors[i] ** 2 if i == j else 0}D"

    entries = (
        entry_sql(*sorted(pair)) for pair in product(range(len(floors)), repeat=2)
    )
    return f"array({', '.join(entries)})"


def _starts(points: DataFrame, floors: Sequence[float], min_points: int) -> DataFrame:
    size = len(floors)
    # Rounding bounds the number of distinct values that the median aggregate holds in memory.
    medians = ", ".join(f"median(rint(vector[{i}] * 100) / 100)" for i in range(size))
    group_stats = points.groupBy("group").agg(
        *_moment_aggregates(size), F.expr(f"array({medians}) AS mid")
    )
    initial_models = group_stats.filter(F.col("points") >= min_points).selectExpr(
        "group",
        "points AS n",
        f"""stack(2, 'classical', {_centre_sql(size)}, {_covariance_sql(floors, 1)},
                     'median', mid, {_covariance_sql(floors, 0)}) AS (start, centre, covariance)""",
    )
    return _invert_covariance(initial_models, size)


def _refit(
    points: DataFrame,
    models: DataFrame,
    floors: Sequence[float],
    weight: str,
    support: float,
) -> DataFrame:
    """Refit each model on its nearest points.

    Args:
        weight: SQL for the weight of a distance bucket (``ring``), given its point count
            (``points``) and the number of points in nearer buckets (``closer``).
        support: Fraction of a normal distribution that these weights retain. The covariance is
            scaled up to correct for this truncation.
    """
    size = len(floors)
    model_keys = ["group", "start", "n", "log_det"]
    distance = squared_mahalanobis_distance(size, "vector", "centre", "precision")
    distance_bucket = F.floor(F.log(F.greatest(distance, F.lit(1e-4))) * RINGS).alias(
        "ring"
    )
    cumulative_count = (
        f"sum(points) OVER (PARTITION BY {', '.join(model_keys)} ORDER BY ring)"
    )
    moments = (
        lookup_join(points, models, ["group"], spread_by="vector")
        .groupBy(*model_keys, distance_bucket)
        .agg(*_moment_aggregates(size))
        .withColumn("closer", F.expr(f"{cumulative_count} - points"))
        .withColumn("weight", F.expr(weight))
        .groupBy(*model_keys)
        .agg(
            *(F.expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(size))
        )
    )
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, size), size + 2
    )
    estimates = moments.selectExpr(
        "group",
        "start",
        "n",
        "log_det AS log_det_before",
        f"{_centre_sql(size)} AS centre",
        f"{_covariance_sql(floors, consistency_factor)} AS covariance",
    )
    return _invert_covariance(estimates, size).withColumn(
        "gain", F.expr("log_det_before - log_det")
    )


def _invert_covariance(estimates: DataFrame, size: int) -> DataFrame:
    """Replace ``covariance`` with its inverse and ``log_det``, using Gauss-Jordan elimination."""
    row = f"(place div {size})"
    column = f"(place % {size})"
    pivot = f"m.precision[k * {size + 1}]"
    elimination = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('precision', covariance, 'log_det', 0D),
        (m, k) -> named_struct(
            'precision', transform(m.precision, (cell, place) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                WHEN {row} = k THEN cell / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - m.precision[{row} * {size} + k]
                    * m.precision[k * {size} + {column}] / {pivot}
                END),
            'log_det', m.log_det + ln({pivot})))"""
    solved = estimates.withColumn("solved", F.expr(elimination))
    return solved.select("*", "solved.*").drop("solved", "covariance")
