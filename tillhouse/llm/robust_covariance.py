"""Minimum covariance determinant estimates for any number of groups at once. Built-in functions only.

The estimate of a group is the mean and covariance of that part of its points whose covariance has the
least determinant (Rousseeuw and Van Driessen, 1999). A concentration step takes the points nearest to
the present estimate, which never raises the determinant. Steps start from the quartiles and from the
points on either side of each median, and go on from the best of these starts. A last step takes back all
points that fit. A floor under each variance keeps the covariance invertible where most points share a
value, as in the regularised estimator of Boudt and others (2020).

A step is one aggregate over all points. It sums them up in narrow rings of distance, so a large group is
neither sorted nor brought to one task, and the ring in which the part ends counts in proportion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Scratch

_BINS_PER_LOG_UNIT = 32
_NORMAL_IQR = 1.349
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chance that a chi-square variable is at most ``value``, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    scratch: Scratch,
    *,
    support: float = 0.6,
    tolerance: float = 0.01,
    steps: int = 30,
) -> DataFrame:
    """One stored row per ``cohort`` of the points ``x0``, ``x1``, ..., which have one of ``floors`` each.

    The row has the cohort's ``size``, the centre ``m0``, ``m1``, ..., the upper half ``p0_0``, ``p0_1``, ... of
    the inverse covariance, and the covariance's ``log_det``. A floor is a standard deviation whose square
    is added to the variance. ``support`` is the part of the points to rest on. Steps end when no
    cohort's ``log_det`` changes by more than ``tolerance``.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least one half, and below 1")
    dimensions = len(floors)
    with Scratch(points.sparkSession) as drafts:
        estimates = _starts(points, floors, drafts)
        for _ in range(steps):
            estimates = drafts.keep(
                _run_concentration_step(points, estimates, floors, support)
            )
            if estimates.filter(
                F.abs(col("log_det") - col("earlier_log_det")) > tolerance
            ).isEmpty():
                break
        fitting = _aggregate_moments(
            points,
            estimates,
            dimensions,
            f"distance <= {chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)}",
        )
        return scratch.keep(
            _estimate_from_moments(
                fitting.filter("ring").withColumn("taken", lit(1.0)),
                floors,
                _REWEIGHTING_QUANTILE,
            )
        )


def with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add the estimate of each point's cohort and the squared Mahalanobis ``distance``; nulls if it has none."""
    terms = (
        f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
        for i, j in _upper_triangle_indices(dimensions)
    )
    joined = lookup(points, estimates, "cohort", "left", spread_by=points.columns)
    return joined.withColumn("distance", expr(" + ".join(terms)))


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _starts(points: DataFrame, floors: Sequence[float], scratch: Scratch) -> DataFrame:
    """Several estimates per cohort, numbered by ``start``."""
    axes = range(len(floors))
    central = scratch.keep(_estimate_from_quartiles(points, floors))
    is_above = f"array({', '.join(f'x{i} > m{i}' for i in axes)})[start]"
    halves = _aggregate_moments(
        points,
        central.withColumn("start", explode(lit(list(axes)))),
        len(floors),
        is_above,
    )
    halves = halves.withColumns(
        {"start": expr("2 * start + int(ring)"), "taken": lit(1.0)}
    )
    one_sided = scratch.keep(
        _estimate_from_moments(halves, floors, _REWEIGHTING_QUANTILE).drop(
            "earlier_log_det"
        )
    )
    return one_sided.unionByName(central.withColumn("start", lit(-1)))


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """One step from each start, and of the results the one with the least determinant."""
    rings = _aggregate_moments(
        points,
        estimates,
        len(floors),
        f"floor(ln(1 + distance) * {_BINS_PER_LOG_UNIT})",
    )
    inside = "sum(n) OVER (PARTITION BY cohort, start ORDER BY ring) - n"
    nearest = rings.withColumn(
        "taken", expr(f"greatest(least(({support}D * size - ({inside})) / n, 1), 0)")
    )
    rank = expr(
        "row_number() OVER (PARTITION BY cohort ORDER BY round(log_det, 6), start)"
    )
    return (
        _estimate_from_moments(nearest, floors, support)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def _estimate_from_quartiles(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Values are put on a grid of a tenth of their floor, so that exact quartiles take little memory."""
    quartiles = (
        expr(
            f"percentile(rint(x{i} / {floor / 10}D) * {floor / 10}D, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i, floor in enumerate(floors)
    )
    variance = "pow((q{0}[2] - q{0}[0]) / {1}, 2) + {2}D"
    scatter = (
        f"{variance.format(i, _NORMAL_IQR, floors[i] ** 2) if i == j else '0D'} AS p{i}_{j}"
        for i, j in _upper_triangle_indices(len(floors))
    )
    centre = (f"q{i}[1] AS m{i}" for i in range(len(floors)))
    summary = points.groupBy("cohort").agg(count("*").alias("size"), *quartiles)
    return _invert_matrix(
        summary.selectExpr("cohort", "size", *centre, *scatter), len(floors)
    )


def _aggregate_moments(
    points: DataFrame, estimates: DataFrame, dimensions: int, ring: str
) -> DataFrame:
    """The count, sums and sums of products of each ring. Those of one cohort are few, and end up together."""
    return (
        with_mahalanobis_distance(points, estimates, dimensions)
        .groupBy(
            "cohort",
            "start",
            "size",
            col("log_det").alias("earlier_log_det"),
            expr(f"{ring} AS ring"),
        )
        .agg(
            count("*").alias("n"),
            *(expr(f"sum(x{i}) AS s{i}") for i in range(dimensions)),
            *(
                expr(f"sum(x{i} * x{j}) AS s{i}_{j}")
                for i, j in _upper_triangle_indices(dimensions)
            ),
        )
        .repartition("cohort")
    )


def _estimate_from_moments(
    rings: DataFrame, floors: Sequence[float], share: float
) -> DataFrame:
    """The estimate from the part ``taken`` of each ring, widened for being the inner ``share`` of a normal cloud."""
    dimensions = len(floors)
    widening = share / chi_square_cdf(
        chi_square_quantile(share, dimensions), dimensions + 2
    )
    moments = rings.groupBy("cohort", "start", "size", "earlier_log_det").agg(
        *(
            expr(f"sum(taken * s{i}) / sum(taken * n) AS m{i}")
            for i in range(dimensions)
        ),
        *(
            expr(f"sum(taken * s{i}_{j}) / sum(taken * n) AS p{i}_{j}")
            for i, j in _upper_triangle_indices(dimensions)
        ),
    )
    covariance = {
        f"p{i}_{j}": expr(
            f"{widening}D * (p{i}_{j} - m{i} * m{j}) + {floors[i] ** 2 if i == j else 0}D"
        )
        for i, j in _upper_triangle_indices(dimensions)
    }
    return _invert_matrix(moments.withColumns(covariance), dimensions)


def _invert_matrix(rows: DataFrame, dimensions: int) -> DataFrame:
    """Invert the symmetric matrix ``p`` of each row by sweeping every pivot, and add its ``log_det``."""

    def cell(i: int, j: int) -> str:
        return f"p{min(i, j)}_{max(i, j)}"

    def swept(i: int, j: int, k: int) -> str:
        if k in (i, j):
            return f"{'-1' if i == j else cell(i, j)} / {cell(k, k)}"
        return f"{cell(i, j)} - {cell(i, k)} * {cell(k, j)} / {cell(k, k)}"

    cells = _upper_triangle_indices(dimensions)
    others = [
        name for name in rows.columns if name not in {cell(i, j) for i, j in cells}
    ]
    rows = rows.withColumn("log_det", lit(0.0))
    for k in range(dimensions):
        matrix = (f"{swept(i, j, k)} AS {cell(i, j)}" for i, j in cells)
        rows = rows.selectExpr(
            *others, f"log_det + ln({cell(k, k)}) AS log_det", *matrix
        )
    return rows.selectExpr(
        *others, "log_det", *(f"-{cell(i, j)} AS {cell(i, j)}" for i, j in cells)
    )
