"""Lines that extreme counts cannot dominate: Huber loss, quantile loss and repeated trimming.

The two losses are convex in intercept and slope, and are minimised by cutting planes. Each pass over the
features sums the loss and its gradient at a few trial lines. Each gradient rules out half of the plane,
and the polygon that remains yields both the next trials and a proven bound on the distance to the optimum.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, inline, least, when

from footfall.functions.columns import literal_array
from footfall.models.features import FEATURE_COLUMNS, X
from footfall.models.regression import MIN_POINTS, fit_summary, residual, squared_error
from footfall.operators.frames import summary_table
from footfall.scratch import cached

HUBER_DELTA = 1_000_000
PERCENTILES = (10, 50, 90)

# The search ends once the loss is provably within this share of the smallest possible.
# One that has not after so many passes fails, rather than return an unproven line.
TOLERANCE = 1e-9
MAX_PASSES = 300

# How far from the polygon's centre trials lie, relative to its size. About a dozen passes are typical with this.
_TRIAL_SPREAD = 0.3

_FIT_SCHEMA = "n bigint, intercept double, slope double, mean_loss double"


@dataclass(frozen=True)
class Loss:
    """A convex loss with one parameter.

    Attributes:
        derivative: Its slope at an error.
        value: Its value, given the error and that slope.
        error_bound: Given one line's mean absolute error, the most that a line with less loss can have.
    """

    derivative: Callable[[Column, Column], Column]
    value: Callable[[Column, Column], Column]
    error_bound: Callable[[float, float], float]


HUBER = Loss(
    derivative=lambda error, delta: least(greatest(error, -delta), delta),
    value=lambda error, slope: slope * (error - slope / 2),
    error_bound=lambda mean_error, delta: mean_error + delta / 2,
)
QUANTILE = Loss(
    derivative=lambda error, share: when(error > 0, share).otherwise(share - 1),
    value=lambda error, slope: slope * error,
    error_bound=lambda mean_error, share: mean_error / min(share, 1 - share),
)


def fit_huber_line(features: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """The line with the least loss that is quadratic up to an error of ``delta`` and linear beyond."""
    return summary_table(
        features.sparkSession, _minimize_loss(features, HUBER, [delta]), _FIT_SCHEMA
    )


def fit_quantile_lines(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """For each percentile, the line that has about that share of the counts below it."""
    fits = _minimize_loss(
        features, QUANTILE, [percentile / 100 for percentile in percentiles]
    )
    rows = [
        {"percentile": percentile, **fit} for percentile, fit in zip(percentiles, fits)
    ]
    return summary_table(features.sparkSession, rows, f"percentile int, {_FIT_SCHEMA}")


def fit_trimmed_lines(
    features: DataFrame, deviations: float = 3, max_fits: int = 10
) -> DataFrame:
    """Fit, drop the rows more than ``deviations`` RMSEs and one visitor off, and fit again until none are."""
    fits = []
    with cached(features.select(*FEATURE_COLUMNS)) as kept:
        fit = fit_summary(kept)
        while fit.n >= MIN_POINTS and len(fits) < max_fits:
            rmse = math.sqrt(squared_error(kept, fit) / fit.n)
            kept = kept.where(F.abs(residual(fit)) <= max(deviations * rmse, 1))
            refit = fit_summary(kept)
            fits.append(
                {
                    **fit.asDict(),
                    "round_no": len(fits) + 1,
                    "rmse": rmse,
                    "n_dropped": fit.n - refit.n,
                }
            )
            if refit.n == fit.n:
                break
            fit = refit
    schema = "round_no int, n bigint, intercept double, slope double, rmse double, n_dropped bigint"
    return summary_table(features.sparkSession, fits, schema)


def _minimize_loss(
    features: DataFrame, loss: Loss, parameters: Sequence[float]
) -> list[dict]:
    """The best line for each parameter of ``loss``. All searches share the passes over the data.

    A trial (shift, tilt) is the least-squares line plus ``shift + tilt * z``, with z the standardised x.
    """
    with cached(features.select(*FEATURE_COLUMNS)) as points:
        start = fit_summary(points)
        if start.n < MIN_POINTS:
            return []
        per_unit = (
            math.sqrt(start.n / start.sxx)
            if start.min_x < start.max_x and start.sxx
            else 0.0
        )
        z = (col(X) - start.mean_x) * per_unit
        points = points.select(z.alias("z"), residual(start).alias("residual"))

        # The optimum errs no more than the start, which bounds how far from it the optimum can lie.
        start_error = math.sqrt(start.syy / start.n)
        widest_z = max(1.0, (start.max_x - start.min_x) * per_unit)
        reaches = (
            start_error + loss.error_bound(start_error, parameter)
            for parameter in parameters
        )
        searches = [
            _CuttingPlaneSearch(parameter, reach, 2 * reach * widest_z)
            for parameter, reach in zip(parameters, reaches)
        ]
        for _ in range(MAX_PASSES):
            trials = [
                (search, trial) for search in searches for trial in search.next_trials()
            ]
            if not trials:
                break
            for (search, trial), result in zip(
                trials, _evaluate_loss(points, loss, trials)
            ):
                search.record(
                    trial, result.loss, np.array([result.by_shift, result.by_tilt])
                )
        else:
            raise ArithmeticError(
                f"The fit did not reach its tolerance in {MAX_PASSES} passes"
            )

    fits = []
    for search in searches:
        shift, tilt = search.best
        slope = start.slope + tilt * per_unit
        intercept = start.mean_y + shift - slope * start.mean_x
        fits.append(
            {
                "n": start.n,
                "intercept": intercept,
                "slope": slope,
                "mean_loss": search.best_loss,
            }
        )
    return fits


def _evaluate_loss(points: DataFrame, loss: Loss, trials: list) -> list[Row]:
    """The mean loss and its gradient at each trial. Trials are data, so every pass reuses the generated code."""
    table = literal_array(
        [
            {
                "trial": number,
                "parameter": search.parameter,
                "shift": shift,
                "tilt": tilt,
            }
            for number, (search, (shift, tilt)) in enumerate(trials)
        ],
        "struct<trial:int, parameter:double, shift:double, tilt:double>",
    )
    error = col("residual") - col("shift") - col("tilt") * col("z")
    slope = loss.derivative(error, col("parameter"))
    sums = (
        points.select("*", inline(table))
        .groupBy("trial")
        .agg(
            avg(loss.value(error, slope)).alias("loss"),
            avg(-slope).alias("by_shift"),
            avg(-slope * col("z")).alias("by_tilt"),
        )
    )
    return sorted(sums.collect())


class _CuttingPlaneSearch:
    """The convex polygon of (shift, tilt) that is known to hold an optimum."""

    def __init__(self, parameter: float, max_shift: float, max_tilt: float):
        self.parameter = parameter
        self.corners = np.array([(-1, -1), (1, -1), (1, 1), (-1, 1)]) * (
            max_shift,
            max_tilt,
        )
        self.best, self.best_loss = np.zeros(2), math.inf
        self.tangents = []

    def record(self, trial: np.ndarray, loss: float, gradient: np.ndarray) -> None:
        self.tangents.append((trial, loss, gradient))
        if loss < self.best_loss:
            self.best, self.best_loss = trial, loss

    def next_trials(self) -> list[np.ndarray]:
        """Cut the polygon down, and return its centre and two points along each main axis; nothing once done."""
        for tangent in self.tangents:
            self.corners = _clip_polygon(
                self.corners, self._at_corners(*tangent) - self.best_loss
            )
        if len(self.corners) < 3:
            return []
        least_possible = max(
            [0.0, *(self._at_corners(*tangent).min() for tangent in self.tangents)]
        )
        if least_possible >= self.best_loss * (1 - TOLERANCE):
            return []
        centre = self.corners.mean(axis=0)
        _, spread, axes = np.linalg.svd(
            (self.corners - centre) / math.sqrt(len(self.corners)), full_matrices=False
        )
        steps = _TRIAL_SPREAD * spread[:, None] * axes
        return [centre, *(centre + steps), *(centre - steps)]

    def _at_corners(
        self, trial: np.ndarray, loss: float, gradient: np.ndarray
    ) -> np.ndarray:
        """A tangent plane's values, which by convexity lie below the loss."""
        return loss + (self.corners - trial) @ gradient


def _clip_polygon(corners: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """The part of a convex polygon where a linear function, given at its corners, is at most zero."""
    kept = []
    for here in range(len(corners)):
        before = here - 1
        if (excess[before] <= 0) != (excess[here] <= 0):
            share = excess[before] / (excess[before] - excess[here])
            kept.append(corners[before] + share * (corners[here] - corners[before]))
        if excess[here] <= 0:
            kept.append(corners[here])
    return np.array(kept).reshape(-1, 2)
