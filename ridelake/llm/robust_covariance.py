"""Per-group minimum covariance determinant estimation (Rousseeuw and Van Driessen, 1999) in Spark SQL.

A concentration step (C-step) refits each group on the fraction of rows closest to its current estimate, which lowers
the determinant. Each step aggregates the rows once, into narrow distance bins, and then sums the closest bins.
Points have the columns `x0`, `x1` and so on. An estimate has the means `m0`, `m1` and the
Cholesky factor of the covariance, `l0_0`, `l1_0`, `l1_1`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import top_per_group

_BINS_PER_OCTAVE = 8
_NORMAL_IQR = 1.349
_REWEIGHTING_QUANTILE = 0.975
_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at `value` using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(x + 10 * math.sqrt(x)) + 50)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at `probability` by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustCovariance:
    """Estimates each group's mean and covariance from the most concentrated `support` fraction of its points.

    The squares of `floors` are added to the variances as regularization. This prevents a near-constant feature, such
    as a count that is mostly zero, from making the matrix singular or turning every other value into an outlier.
    """

    def __init__(self, floors: Sequence[float], support: float = 0.75):
        self._floors, self._support = floors, support
        self._axes = range(len(floors))
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        self._sums = {f"s{i}": f"x{i}" for i in self._axes} | {
            f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells
        }
        self.columns = [
            *[f"m{i}" for i in self._axes],
            *[f"l{i}_{j}" for i, j in self._cells],
        ]

    def fit(self, points: DataFrame, min_points: int) -> DataFrame:
        """Fit an estimate for each `group` that has at least `min_points` points.

        Runs C-steps from two initializations, the medians and the means, until no log-determinant drops by more than
        0.01. The result with the lower determinant is then refitted on all of its inliers.
        """
        estimates = Lookup.of(self._starts(points, min_points))
        while not estimates.rows.where("moving").isEmpty():
            updated = self._concentrated(
                self._measured(points, estimates.where("moving"))
            )
            estimates = Lookup.of(
                updated.unionByName(estimates.rows.where("NOT moving"))
            )
        best = Lookup.of(
            top_per_group(estimates.rows, ["group"], ["log_det", "start"], 1, "rank")
        )
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inlier_sums = self._summed(
            self._measured(points, best).where(F.col("distance") <= cutoff)
        )
        return self._estimated(inlier_sums, _REWEIGHTING_QUANTILE).select(
            "group", *self.columns
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis `distance` to rows that contain both a point and an estimate."""
        whitened_exprs = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        return df.selectExpr(
            "*",
            *whitened_exprs,
            " + ".join(f"z{i} * z{i}" for i in self._axes) + " AS distance",
        )

    def _starts(self, points: DataFrame, min_points: int) -> DataFrame:
        """Build the initial estimates. Rounding to a fraction of the floor bounds memory use for exact quartiles."""
        agg_exprs = [F.count("*").alias("n")]
        for i, floor in enumerate(self._floors):
            rounded = F.rint(F.col(f"x{i}") * (4 / floor)) * (floor / 4)
            agg_exprs.append(F.percentile(rounded, [0.25, 0.5, 0.75]).alias(f"q{i}"))
            agg_exprs += [
                F.avg(f"x{i}").alias(f"mean{i}"),
                F.stddev_pop(f"x{i}").alias(f"spread{i}"),
            ]
        group_stats = (
            points.groupBy("group").agg(*agg_exprs).where(F.col("n") >= min_points)
        )
        mean_exprs = [f"if(start = 0, q{i}[1], mean{i}) AS m{i}" for i in self._axes]
        scale_exprs = [
            f"hypot(if(start = 0, (q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, spread{i}), {floor}d)"
            for i, floor in enumerate(self._floors)
        ]
        cholesky_exprs = [
            f"{scale_exprs[i] if i == j else '0d'} AS l{i}_{j}" for i, j in self._cells
        ]
        return group_stats.selectExpr("*", "explode(array(0, 1)) AS start").selectExpr(
            "group",
            "start",
            *mean_exprs,
            *cholesky_exprs,
            "double('inf') AS log_det",
            "true AS moving",
        )

    def _measured(self, points: DataFrame, estimates: Lookup) -> DataFrame:
        return self.with_distance(
            estimates.join_to(
                points, ["group"], spread_by=[f"x{i}" for i in self._axes]
            )
        )

    def _summed(self, df: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = [
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in {"n": "1d", **self._sums}.items()
        ]
        return df.groupBy("group", "start", "log_det", *keys).agg(*agg_exprs)

    def _concentrated(self, df: DataFrame) -> DataFrame:
        bins = self._summed(
            df.selectExpr(
                "*", f"floor({_BINS_PER_OCTAVE} * log2(distance + 1e-6)) AS bin"
            ),
            "bin",
        )
        window_spec = "PARTITION BY group, start"
        n_remaining = f"{self._support}d * sum(n) OVER ({window_spec}) - sum(n) OVER ({window_spec} ORDER BY bin) + n"
        weighted = bins.selectExpr(
            "*", f"greatest(0, least(1, ({n_remaining}) / n)) AS weight"
        )
        agg_exprs = [
            F.expr(f"sum(weight * {name}) AS {name}") for name in ("n", *self._sums)
        ]
        return self._estimated(
            weighted.groupBy("group", "start", "log_det").agg(*agg_exprs), self._support
        )

    def _estimated(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Compute estimates from sums, correcting the covariance bias of the closest `fraction` of a normal sample."""
        n_features = len(self._axes)
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_features), n_features + 2
        )
        estimate_exprs = [f"s{i} / n AS m{i}" for i in self._axes]
        for i, j in self._cells:
            cross_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            residual = (
                f"{consistency_factor}d * (s{i}_{j} / n - m{i} * m{j}){cross_terms}"
            )
            cholesky_expr = (
                f"sqrt({residual} + {self._floors[i] ** 2}d)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            estimate_exprs.append(f"{cholesky_expr} AS l{i}_{j}")
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return sums.selectExpr(
            "group", "start", "log_det AS before", *estimate_exprs
        ).selectExpr(
            "group",
            "start",
            *self.columns,
            f"{log_det} AS log_det",
            f"{log_det} < before - {_TOLERANCE} AS moving",
        )
