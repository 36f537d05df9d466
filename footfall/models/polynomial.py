"""Least-squares polynomial regression of attendance on population in millions."""

import math

from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, regr_syy

from footfall.models.features import X, Y
from footfall.operators.frames import summary_table
from footfall.scratch import cached

POPULATION_UNIT = 1_000_000


def fit_polynomials(features: DataFrame, max_degree: int = 3) -> DataFrame:
    """Fit one polynomial per degree and return a row for each, with coefficients ``c0``, ``c1`` and so on.

    Degrees with too few distinct populations are skipped. The normal equations in powers of x are
    ill-conditioned on skewed populations, so the fit uses polynomials that are orthogonal on the data
    (Forsythe, 1957). This takes one pass per degree over a table with one row per distinct population.
    """
    groups = features.groupBy(X).agg(
        count("*").alias("weight"),
        avg(Y).alias("mean"),
        regr_syy(Y, Y).alias("scatter"),
        F.min(Y).alias("low"),
        F.max(Y).alias("high"),
    )
    x = col(X) / POPULATION_UNIT
    weight = col("weight")
    coefs_by_degree = []
    with cached(groups):
        n_groups, n, ss_within, is_constant_y = groups.agg(
            count("*"), F.sum(weight), F.sum("scatter"), F.min("low") == F.max("high")
        ).first()
        # Track each basis polynomial both as a Column for evaluation and as a Polynomial for its coefficients.
        basis, prev_basis = lit(1.0), lit(0.0)
        basis_poly, prev_basis_poly = Polynomial(1.0), Polynomial(0.0)
        prev_norm, residual, fitted_poly, sse_history = (
            math.inf,
            col("mean"),
            Polynomial(0.0),
            [],
        )
        for degree in range(min(max_degree + 1, n_groups)):
            products = (
                basis * basis,
                x * basis * basis,
                residual * basis,
                residual * residual,
            )
            norm, moment, dot, ss_lack_of_fit = groups.agg(
                *(F.sum(weight * term) for term in products)
            ).first()
            sse_history.append(ss_within + ss_lack_of_fit)
            residual, fitted_poly = (
                residual - dot / norm * basis,
                fitted_poly + dot / norm * basis_poly,
            )
            coefs_by_degree.append([*fitted_poly.coef, *[0.0] * degree][: degree + 1])
            shift, scale, prev_norm = moment / norm, norm / prev_norm, norm
            basis, prev_basis = (x - shift) * basis - scale * prev_basis, basis
            basis_poly, prev_basis_poly = (
                Polynomial([-shift, 1]) * basis_poly - scale * prev_basis_poly,
                basis_poly,
            )
        if coefs_by_degree:
            sse_history.append(
                ss_within + groups.agg(F.sum(weight * residual * residual)).first()[0]
            )

    rows = []
    for degree in range(1, len(coefs_by_degree)):
        sst = sse_history[1]
        sse = 0.0 if is_constant_y else min(sse_history[1 : degree + 2])
        fit = {"degree": degree, "rmse": math.sqrt(sse / n), "r2": 1 - sse / (sst or 1)}
        rows.append(
            fit
            | {
                f"c{power}": value
                for power, value in enumerate(coefs_by_degree[degree])
            }
        )
    coef_schema = ", ".join(f"c{power} double" for power in range(max_degree + 1))
    return summary_table(
        features.sparkSession,
        rows,
        f"degree int, {coef_schema}, rmse double, r2 double",
    )
