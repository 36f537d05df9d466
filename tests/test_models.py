"""Test model fits that have no SQL equivalent against NumPy, MLlib and exhaustive search."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from footfall.config import Holdout
from footfall.jobs.evaluate import evaluate_model, publish_place_scores
from footfall.jobs.train import train_country_effects, train_forest, train_linear_model
from footfall.models import country_effects, diagnostics, plots, robust
from footfall.models.description import approximate_percentiles
from footfall.models.features import (
    lowest_share_cutoff,
    sample_by_country,
    split_features,
)
from footfall.models.polynomial import fit_polynomials
from footfall.models.regression import Line, fit_lines
from footfall.models.scoring import (
    SavedModel,
    grade,
    overall_metrics,
    rank_models,
    score,
)
from footfall.operators.frames import MissingColumnsError
from footfall.plans import evaluation, training
from footfall.plans.inputs import features, read_tables
from footfall.plans.inputs_sql import FEATURES
from footfall.sources.model_store import ModelStore
from footfall.sources.store import TableStore
from tests.awkward import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)

FIVE_POINTS = [
    (100_000, 10_000),
    (200_000, 19_000),
    (300_000, 31_000),
    (400_000, 42_000),
    (500_000, 48_000),
]


def points(spark, pairs):
    return make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "museum_id bigint, population bigint, visitors_count bigint",
    )


def make_museum_and_city_dfs(spark, pairs):
    museums_df = make_df(
        spark, [(i, "M", y, 2024, i) for i, (_, y) in enumerate(pairs)], "museums"
    )
    return museums_df, make_df(
        spark, [(i, f"C{i}", "K", x) for i, (x, _) in enumerate(pairs)], "cities"
    )


def least_squares(x, y):
    slope = np.cov(x, y, bias=True)[0, 1] / x.var() if np.ptp(x) else 0.0
    return float(y.mean() - slope * x.mean()), float(slope)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, data_root, tmp_path_factory):
    """Return a data directory, its features as a pandas DataFrame, and the population and visitor count arrays."""
    is_sample = request.param == "sample"
    data_dir = (
        str(data_root / "sf0.01")
        if is_sample
        else write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )
    features_pdf = run_sql(f"{FEATURES} ORDER BY museum_id", data_dir).to_pandas()
    return (
        data_dir,
        features_pdf,
        features_pdf.population.to_numpy(float),
        features_pdf.visitors_count.to_numpy(float),
    )


def test_linear_fit_matches_mllib(spark):
    assembled_df = VectorAssembler(
        inputCols=["population"], outputCol="features"
    ).transform(points(spark, FIVE_POINTS))
    model = LinearRegression(labelCol="visitors_count", solver="normal").fit(
        assembled_df
    )
    fit_df = fit_lines(points(spark, FIVE_POINTS))
    assert_same_rows(
        fit_df, [(5, model.intercept, float(model.coefficients[0]), model.summary.r2)]
    )
    assert_same_rows(fit_df, [(5, 300.0, 0.099, 0.99)])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(7, 1), (7, 2), (7, 6)], [(3, 3.0, 0.0, 0.0)]),
        ([(1, 5), (2, 5), (9, 5)], [(3, 5.0, 0.0, 1.0)]),
        ([(10**12 + k, 3 * k) for k in range(4)], [(4, -3e12, 3.0, 1.0)]),
        ([(1, 5)], []),
    ],
)
def test_linear_fit_handles_degenerate_inputs(spark, pairs, expected):
    assert_same_rows(fit_lines(points(spark, pairs)), expected)


def test_r2_grade_thresholds(spark):
    grades = {
        0.81: "Good",
        0.8: "Moderate",
        0.5: "Low",
        0.2: "Terrible",
        0.0: "Terrible",
    }
    grades |= dict.fromkeys([-0.01, None, math.nan], "CATASTROPHIC :(")
    graded_df = make_df(spark, [(r2,) for r2 in grades], "r2 double").select(
        grade(col("r2"))
    )
    assert [label for (label,) in collect_tuples(graded_df)] == list(grades.values())


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [([(1, 5)], None), ([(5, 5), (5, 5)], 1.0), ([(5, 5), (6, 5)], 0.0)],
)
def test_r2_with_constant_target(spark, pairs, r2):
    assert (
        overall_metrics(score(points(spark, pairs), SavedModel(1, Line(0.0, 1.0))))
        .first()
        .r2
        == r2
    )


def test_predictions_are_clamped_and_rounded_half_to_even(spark):
    scored_df = score(
        points(spark, [(0, 1), (7, 1), (9, 1)]), SavedModel(1, Line(-1.0, 0.5))
    )
    assert collect_tuples(
        plots.actual_vs_predicted(scored_df).select("predicted_visitors", "residual")
    ) == [(0, 1.0), (2, -1.5), (4, -2.5)]
    overflow_df = score(points(spark, [(0, 1)]), SavedModel(1, Line(2.0**63, 0.0)))
    assert plots.actual_vs_predicted(overflow_df).first().predicted_visitors is None


@pytest.mark.parametrize(
    ("pairs", "bins"),
    [
        ([(5, 5), (5, 5)], [(0, 0, 2)]),
        ([(0, -9), (5, -8), (10, -8)], [(8, 0, 1), (50, 0, 1), (91, 0, 1)]),
        (
            [(-(2**62), -5), (-1, 0), (0, 0), (2**62, 2**62)],
            [(8, 0, 1), (49, 0, 1), (50, 0, 1), (91, 90, 1)],
        ),
    ],
)
def test_grid_bins_are_exact_for_extreme_values(spark, pairs, bins):
    assert_same_rows(
        plots.density_grid(points(spark, pairs)).select("x_bin", "y_bin", "n"), bins
    )


def test_ranks_all_models_across_multiple_passes(spark):
    models_df = make_df(
        spark, [(i, at(0), 300.0 + 10 * i, 0.099) for i in range(40)], "saved_models"
    )
    ranked_df = rank_models(points(spark, FIVE_POINTS), models_df).select(
        "model_id", "model_rank"
    )
    assert_same_rows(ranked_df, [(i, i + 1) for i in range(40)])


def test_split_is_exact_uniform_and_independent_of_partitioning(spark, tables):
    data_dir, features_pdf, _, _ = tables
    split_df = training.train_test_split(spark, data_dir)
    is_test = split_df.orderBy("museum_id").toArrow()["split_name"].to_numpy() == "test"
    assert len(is_test) == len(features_pdf) and is_test.sum() == math.ceil(
        len(features_pdf) / 5
    )
    for subset in [
        *np.array_split(is_test, 10),
        *(
            is_test[features_pdf.visitors_year == year]
            for year in set(features_pdf.visitors_year)
        ),
    ]:
        assert abs(subset.mean() - 0.2) <= 2 / math.sqrt(len(subset))
    repartitioned_df = features(spark, data_dir, "museum_id").repartition(
        7, "visitors_count"
    )
    assert_same_rows(split_features(repartitioned_df), split_df)
    assert (
        not split_features(repartitioned_df, Holdout(seed=1))
        .exceptAll(split_df)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "share", [Fraction(1, 1000), Fraction(1, 5), Fraction(999, 1000)]
)
def test_cutoff_is_exact_when_input_exceeds_sort_limit(spark, share):
    draws = sorted(
        [-(2**63), 2**63 - 1, *range(-150, 150), *(k << 40 for k in range(1, 100))]
    )
    cutoff = lowest_share_cutoff(
        make_df(spark, list(zip(draws)), "draw bigint"), share, sort_limit=3
    )
    assert cutoff == draws[math.ceil(share * len(draws)) - 1]


def test_training_fits_on_train_split_and_scores_on_test_split(spark, tables):
    data_dir, _, x, y = tables
    is_test = (
        training.train_test_split(spark, data_dir)
        .orderBy("museum_id")
        .toArrow()["split_name"]
        .to_numpy()
        == "test"
    )
    intercept, slope = least_squares(x[~is_test], y[~is_test])
    r2 = float(
        1 - np.mean((y - intercept - slope * x)[is_test] ** 2) / y[is_test].var()
    )
    n_train = int((~is_test).sum())
    n_test = int(is_test.sum())
    assert_same_rows(
        training.train_visitor_model(spark, data_dir).drop("grade"),
        [(n_train, n_test, intercept, slope, r2)],
    )
    assert_same_rows(
        training.ols_fit(spark, data_dir).drop("r2"), [(n_train, intercept, slope)]
    )
    assert_same_rows(training.holdout_r2(spark, data_dir), [(n_test, r2)])
    assert_same_rows(
        training.model_roundtrip(spark, data_dir), [(1, intercept, slope, n_train)]
    )


def test_training_replaces_saved_model_unless_too_few_rows(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    assert (
        train_linear_model(*make_museum_and_city_dfs(spark, []), model_store) is None
        and model_store.saved_models().isEmpty()
    )
    assert (
        0.05
        < train_linear_model(
            *make_museum_and_city_dfs(spark, FIVE_POINTS), model_store
        ).slope
        < 0.15
    )
    result = train_linear_model(
        *make_museum_and_city_dfs(spark, FIVE_POINTS[:2]), model_store
    )
    assert (result.n_train, result.n_test, result.slope, result.r2, result.grade) == (
        1,
        1,
        0.0,
        None,
        "CATASTROPHIC :(",
    )
    assert (
        train_linear_model(
            *make_museum_and_city_dfs(spark, FIVE_POINTS[:1]), model_store
        )
        is None
    )
    assert collect_tuples(
        model_store.saved_models().select("model_id", "intercept")
    ) == [(2, result.intercept)]


def test_training_reports_save_error_and_still_returns_fit(spark, tmp_path):
    (tmp_path / "taken").write_text("not a folder")
    result = train_linear_model(
        *make_museum_and_city_dfs(spark, FIVE_POINTS),
        ModelStore(spark, f"{tmp_path}/taken"),
        Holdout(0.4),
    )
    assert result.save_error and result.n_test == 2 and 0.05 < result.slope < 0.15


def test_evaluation_writes_tables_or_reports_missing_inputs(spark, tmp_path):
    models_df = make_df(spark, [(1, at(0), 300.0, 0.099)], "saved_models")
    features_df = points(spark, FIVE_POINTS * 3)
    assert (
        "model"
        in evaluate_model(features_df, models_df.limit(0), str(tmp_path)).skipped
    )
    assert (
        "features"
        in evaluate_model(features_df.limit(0), models_df, str(tmp_path)).skipped
    )
    with pytest.raises(MissingColumnsError, match="population"):
        evaluate_model(features_df.drop("population"), models_df, str(tmp_path))
    assert not list(tmp_path.iterdir())

    result = evaluate_model(features_df, models_df, str(tmp_path))
    assert_same_rows(
        result.metrics, [(1, 15, 0, 0.99, 1240.0, 1_980_000.0, math.sqrt(1_980_000))]
    )
    assert [
        row.museum_id for row in result.first_features + result.first_predictions
    ] == [*range(5), *range(10)]
    row_counts = {
        table.name: spark.read.parquet(str(table)).count()
        for table in tmp_path.iterdir()
    }
    assert row_counts == {
        "metrics": 1,
        "feature_profile": 2,
        "predictions": 15,
        "fitted_line": 15,
        "axis_ranges": 1,
    }


def test_scoring_places_overwrites_only_the_scored_models_predictions(spark, tmp_path):
    for model_id, slope in ((1, 1.0), (2, 2.0), (2, 3.0)):
        models_df = make_df(spark, [(model_id, at(0), 0.0, slope)], "saved_models")
        publish_place_scores(
            make_df(spark, [(7, "Alba", "K", 10, 0.0, 0.0)], "gazetteer"),
            models_df,
            str(tmp_path),
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("model_id", "predicted_visitors"),
        [(1, 10), (2, 30)],
    )
    assert publish_place_scores(
        make_df(spark, [], "gazetteer"), models_df, str(tmp_path)
    ).isEmpty()
    assert collect_tuples(spark.read.parquet(str(tmp_path)).select("model_id")) == [
        (1,)
    ]


def test_polynomial_fits_match_numpy(spark, tables):
    data_dir, _, x, y = tables
    expected = []
    for degree in (1, 2, 3):
        curve = np.polynomial.Polynomial.fit(x / 1e6, y, degree)
        mse = float(np.mean((y - curve(x / 1e6)) ** 2))
        expected.append(
            (
                degree,
                *curve.convert().coef.tolist(),
                *[None] * (3 - degree),
                math.sqrt(mse),
                1 - mse / y.var(),
            )
        )
    assert_same_rows(training.polynomial_fit(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(5, 1), (5, 2)], []),
        (
            [(0, 1), (0, 3), (10**6, 6)],
            [(1, 2.0, 4.0, None, None, math.sqrt(2 / 3), 16 / 19)],
        ),
        (
            [(0, 4), (10**6, 4), (3 * 10**6, 4)],
            [(1, 4.0, 0.0, None, None, 0.0, 1.0), (2, 4.0, 0.0, 0.0, None, 0.0, 1.0)],
        ),
    ],
)
def test_polynomial_fits_require_enough_distinct_populations(spark, pairs, expected):
    assert_same_rows(fit_polynomials(points(spark, pairs)), expected)


def huber_loss(residuals, delta=1e6):
    return np.where(
        abs(residuals) <= delta, residuals**2 / 2, delta * (abs(residuals) - delta / 2)
    ).mean()


def quantile_loss(residuals, quantile):
    return np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()


def test_huber_loss_matches_iteratively_reweighted_least_squares(spark, tables):
    data_dir, _, x, y = tables
    residuals = np.zeros(len(x))
    for _ in range(500):
        residuals = y - np.polynomial.Polynomial.fit(
            x, y, 1, w=np.maximum(abs(residuals), 1e6) ** -0.5
        )(x)
    fit = training.huber_fit(spark, data_dir).first()
    assert fit.n == len(x)
    assert fit.mean_loss == pytest.approx(
        huber_loss(y - fit.intercept - fit.slope * x), rel=1e-11
    )
    assert fit.mean_loss == pytest.approx(huber_loss(residuals), rel=2e-9)


def test_quantile_regression_loss_matches_ternary_search(spark, tables):
    data_dir, _, x, y = tables
    fits = training.quantile_fit(spark, data_dir).collect()
    assert [fit.percentile for fit in fits] == [10, 50, 90]
    for fit in fits:
        quantile, low, high = fit.percentile / 100, -1e4, 1e4

        def compute_min_loss(slope, quantile=quantile):
            return quantile_loss(
                y
                - slope * x
                - np.quantile(y - slope * x, quantile, method="inverted_cdf"),
                quantile,
            )

        for _ in range(120):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right)
                if compute_min_loss(left) <= compute_min_loss(right)
                else (left, high)
            )
        assert fit.mean_loss == pytest.approx(
            quantile_loss(y - fit.intercept - fit.slope * x, quantile), rel=1e-11
        )
        assert fit.mean_loss == pytest.approx(compute_min_loss(low), rel=2e-9)


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 10), (3, 20)],
        [(5, 1), (5, 2), (5, 2), (5, 900)],
        [(0, 7), (10, 7), (99, 7)],
        [(0, 0), (0, 10), (10, 0), (10, 10)],
        [*FIVE_POINTS, (10**12, 3), (7, 10**13)],
    ],
)
def test_quantile_regression_matches_exhaustive_search_on_edge_cases(spark, pairs):
    x, y = np.array(pairs, float).T
    slopes = {
        0.0,
        *(
            (b[1] - a[1]) / (b[0] - a[0])
            for a, b in combinations(pairs, 2)
            if a[0] != b[0]
        ),
    }
    for fit in robust.fit_quantile_lines(points(spark, pairs)).collect():
        min_loss = min(
            quantile_loss(y - y0 - slope * (x - x0), fit.percentile / 100)
            for slope in slopes
            for x0, y0 in pairs
        )
        assert fit.mean_loss == pytest.approx(min_loss, rel=1e-8, abs=1e-9)


def test_trimmed_refits_match_numpy(spark, tables):
    data_dir, _, x, y = tables
    expected = []
    while len(expected) < 10 and (not expected or expected[-1][-1]):
        intercept, slope = least_squares(x, y)
        abs_residuals = abs(y - intercept - slope * x)
        rmse = math.sqrt(np.mean(abs_residuals**2))
        is_outlier = (abs_residuals > 3 * rmse) & (abs_residuals > 1)
        expected.append(
            (len(expected) + 1, len(x), intercept, slope, rmse, int(is_outlier.sum()))
        )
        x, y = x[~is_outlier], y[~is_outlier]
    assert_same_rows(training.trimmed_refit(spark, data_dir), expected)


def test_perfect_fit_has_no_error_outliers_or_influential_points(spark):
    linear_df = points(
        spark, [(x, 1_000_003 + x // 3) for x in range(0, 9_000_000, 300_003)]
    )
    assert_same_rows(
        robust.fit_trimmed_lines(linear_df), [(1, 30, 1_000_003.0, 1 / 3, 0.0, 0)]
    )
    assert diagnostics.influential_points(linear_df).isEmpty()


def test_point_with_unit_leverage_is_not_reported_as_influential(spark):
    pairs = [(9_000_001, 77), (13, 10_000), *[(13, y) for y in range(20)]]
    assert collect_tuples(
        diagnostics.influential_points(points(spark, pairs)).select("museum_id")
    ) == [(1,)]


def test_leave_one_city_out_is_unaffected_by_extreme_held_out_values(spark):
    def fit_without_city(city_id, held_out_point):
        pairs = [(7, 10), (8, 13), (9, 16)]
        pairs.insert(city_id, held_out_point)
        fits_df = diagnostics.leave_one_city_out(
            *make_museum_and_city_dfs(spark, pairs)
        )
        return collect_tuples(
            fits_df.where(col("city_id") == city_id).select("intercept", "slope")
        )

    for point in [(5, 5), (4 * 10**18, 10**18), (2**63 - 1, 2**63 - 1)]:
        assert_same_rows(
            fit_without_city(0, point) + fit_without_city(2, point),
            [(-11.0, 3.0)] * 2,
            tolerance=1e-12,
        )


def test_approximate_percentiles_preserve_bigint_precision(spark):
    rows = [(2024, 2**53 + 1, 2**60 + rank) for rank in range(1, 101)]
    estimates_df = approximate_percentiles(
        make_df(
            spark, rows, "visitors_year int, population bigint, visitors_count bigint"
        )
    )
    assert_same_rows(
        estimates_df,
        [
            (year, column, percentile, 100, value)
            for year in (2024, None)
            for percentile in (1, 25, 50, 75, 99)
            for column, value in (
                ("population", 2**53 + 1),
                ("visitors_count", 2**60 + percentile),
            )
        ],
    )


def test_robust_fit_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(robust, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="tolerance"):
        robust.fit_quantile_lines(points(spark, FIVE_POINTS))


def test_country_effects_match_ridge_regression_on_dummy_columns(
    spark, tables, tmp_path
):
    data_dir, features_pdf, x, y = tables
    countries = sorted(set(features_pdf.country))
    folds = features_pdf.city_id.to_numpy() % 5
    design = np.column_stack(
        [
            np.ones(len(x)),
            x / 1e6,
            *(features_pdf.country == country for country in countries),
        ]
    )

    def fit_ridge(is_train, penalty):
        regularizer = np.diag([0, 0, *[penalty * is_train.sum()] * len(countries)])
        return np.linalg.solve(
            design[is_train].T @ design[is_train] + regularizer,
            design[is_train].T @ y[is_train],
        )

    def compute_cv_rmse(penalty):
        residuals = [
            (y - design @ fit_ridge(folds != fold, penalty))[folds == fold]
            for fold in set(folds)
        ]
        return math.sqrt(np.mean(np.concatenate(residuals) ** 2))

    rmse_by_penalty = {
        penalty: compute_cv_rmse(penalty)
        for penalty in (0.00001, 0.0001, 0.001, 0.01, 0.1, 1.0)
    }
    best_penalty = min(rmse_by_penalty, key=rmse_by_penalty.get)
    scores_df = train_country_effects(
        *read_tables(spark, data_dir, "museums", "cities"), str(tmp_path)
    )
    assert_same_rows(
        scores_df,
        [
            (i, *score, score[0] == best_penalty)
            for i, score in enumerate(rmse_by_penalty.items(), start=1)
        ],
    )
    intercept, slope, *offsets = fit_ridge(folds >= 0, best_penalty).tolist()
    store = TableStore(spark, str(tmp_path), country_effects.MODEL_SCHEMAS)
    assert_same_rows(store.read("line"), [(best_penalty, intercept, slope / 1e6)])
    assert_same_rows(store.read("offsets"), zip(countries, offsets), tolerance=1e-6)
    places_df = make_df(
        spark,
        [(countries[0], 10**6), ("Unseen", 10**6)],
        "country string, population bigint",
    )
    assert_same_rows(
        country_effects.predict_with_offsets(
            places_df, store.read("line"), store.read("offsets")
        ).drop("population"),
        [
            (countries[0], max(0.0, intercept + slope + offsets[0])),
            ("Unseen", max(0.0, intercept + slope)),
        ],
    )


def test_country_effects_require_positive_penalties(spark):
    with pytest.raises(ValueError, match="positive"):
        country_effects.tune_country_effects(
            points(spark, FIVE_POINTS), penalties=[0.1, 0.0]
        )


def test_bootstrap_matches_sandwich_standard_error_and_is_deterministic(spark, tables):
    data_dir, _, x, y = tables
    intercept, slope = least_squares(x, y)
    x_centered = x - x.mean()
    sandwich_se = math.sqrt(
        np.sum((x_centered * (y - intercept - slope * x)) ** 2)
    ) / np.sum(x_centered**2)
    interval = training.bootstrap_slope_interval(spark, data_dir).first()
    assert (interval.n, interval.slope) == (len(x), pytest.approx(slope))
    assert interval.std_error == pytest.approx(sandwich_se, rel=0.25)
    assert all(
        sandwich_se < margin < 3.5 * sandwich_se
        for margin in (slope - interval.ci_low, interval.ci_high - slope)
    )
    assert_same_rows(
        diagnostics.slope_interval(
            features(spark, data_dir, "museum_id").repartition(5)
        ),
        [interval],
    )


def test_forest_outperforms_linear_baseline_without_target_leakage(
    spark, data_root, tmp_path
):
    museums_df, cities_df = read_tables(
        spark, str(data_root / "sf0.01"), "museums", "cities"
    )
    predictions_df = train_forest(museums_df, cities_df, str(tmp_path))
    linear_mae, forest_mae = predictions_df.agg(
        *(
            avg(F.abs(col("actual_visitors") - col(name)))
            for name in ("line_prediction", "prediction")
        )
    ).first()
    assert forest_mae < 0.7 * linear_mae
    altered_counts = when(col("visitors_year") == 2024, col("id")).otherwise(
        col("visitors_count")
    )
    retrained_df = train_forest(
        museums_df.withColumn("visitors_count", altered_counts).repartition(3),
        cities_df,
        str(tmp_path),
    )
    assert_same_rows(
        retrained_df.drop("actual_visitors"),
        predictions_df.drop("actual_visitors"),
        tolerance=1e-12,
    )


def test_forest_predicts_every_row_of_latest_year(spark, tables):
    data_dir, features_pdf, x, y = tables
    is_test = (
        features_pdf.visitors_year == features_pdf.visitors_year.max()
    ).to_numpy()
    intercept, slope = least_squares(x[~is_test], y[~is_test])
    baseline = np.maximum(0, intercept + slope * x[is_test]).tolist()
    predictions_df = training.tree_visitor_model(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("prediction"),
        zip(
            features_pdf.museum_id[is_test],
            features_pdf.visitors_count[is_test],
            baseline,
        ),
    )
    assert all(
        0 <= prediction < math.inf
        for (prediction,) in collect_tuples(predictions_df.select("prediction"))
    )


def test_forest_trained_on_two_identical_rows_handles_unseen_country(spark, tmp_path):
    museums_df = make_df(
        spark,
        [(1, "A", 9, 2020, 1), (2, "A", 9, 2020, 1), (3, "B", 5, 2024, 2)],
        "museums",
    )
    cities_df = make_df(
        spark, [(1, "Alba", "Avaria", 0), (2, "Brno", "Borduria", -1)], "cities"
    )
    assert_same_rows(
        train_forest(museums_df, cities_df, str(tmp_path)), [(3, 5, 9.0, 9.0)]
    )


def test_approximate_percentiles_are_within_rank_error_bounds(spark, tables):
    data_dir, features_pdf, _, _ = tables
    estimates = collect_tuples(evaluation.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == (features_pdf.visitors_year.nunique() + 1) * 10
    for year, column, percentile, n, estimate in estimates:
        values = (
            features_pdf[column]
            if year is None
            else features_pdf[column][features_pdf.visitors_year == year]
        )
        assert n == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_stratified_sample_is_capped_weighted_uniform_and_deterministic(spark, tables):
    data_dir, features_pdf, _, _ = tables
    sample_df = evaluation.scatter_sample(spark, data_dir)
    group_sizes = features_pdf.groupby("country").museum_id.transform("size")
    features_pdf = features_pdf.assign(
        n=group_sizes,
        position=(features_pdf.groupby("country").cumcount() + 0.5) / group_sizes,
    )
    sample_pdf = sample_df.toArrow().to_pandas().merge(features_pdf)
    assert sample_pdf.museum_id.is_unique and sample_pdf.groupby(
        "country"
    ).size().equals(features_pdf.groupby("country").size().clip(upper=100))
    assert np.allclose(sample_pdf.weight, sample_pdf.n / sample_pdf.n.clip(upper=100))
    assert abs(sample_pdf.position.mean() - 0.5) < 1.5 / math.sqrt(len(sample_pdf))
    assert_same_rows(
        sample_by_country(
            features(spark, data_dir, "museum_id", "country").repartition(7)
        ),
        sample_df,
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_test_split,
        training.train_visitor_model,
        training.polynomial_fit,
        training.huber_fit,
        training.quantile_fit,
        training.trimmed_refit,
        training.country_effects_tuning,
        training.tree_visitor_model,
        training.bootstrap_slope_interval,
        evaluation.approx_feature_quantiles,
        evaluation.scatter_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()
