"""SQL equivalents of the feature profiling and model evaluation queries."""

from footfall.plans.inputs_sql import FEATURES, LATEST_MODEL, VALID_MODELS, grade_r2_sql


def _profile_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, 'bigint' AS data_type, count(value) AS n, avg(value) AS mean_value,
           stddev_samp(value) AS std_dev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
           quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM (SELECT {column} AS value FROM ({FEATURES}))
    """


def _scored_sql(models_query: str) -> str:
    return f"""
    SELECT *, greatest(0, intercept + slope * population) AS prediction,
           intercept + slope * population < 0 AS clamped, visitors_count - prediction AS residual
    FROM ({FEATURES}), ({models_query})
    """


def _metrics_sql(models_query: str) -> str:
    return f"""
    SELECT model_id, count(*) AS n, count(*) FILTER (clamped) AS n_clamped,
           CASE WHEN n = 1 THEN NULL
                WHEN min(visitors_count) = max(visitors_count) THEN if(sum(residual ** 2) = 0, 1, 0)
                ELSE 1 - avg(residual ** 2) / var_pop(visitors_count) END AS r2,
           avg(abs(residual)) AS mae, avg(residual ** 2) AS mse, sqrt(mse) AS rmse
    FROM ({_scored_sql(models_query)}) GROUP BY model_id
    """


_SCORED = _scored_sql(LATEST_MODEL)

FEATURE_PROFILE = (
    f"{_profile_sql('population')} UNION ALL {_profile_sql('visitors_count')}"
)

FEATURE_INFO = f"SELECT column_name, data_type, n FROM ({FEATURE_PROFILE})"

FEATURE_DESCRIBE = f"""
SELECT statistic, max(value) FILTER (column_name = 'population') AS population,
       max(value) FILTER (column_name = 'visitors_count') AS visitors_count
FROM (SELECT column_name,
             unnest(['n', 'mean_value', 'std_dev', 'min_value', 'p25', 'p50', 'p75', 'max_value']) AS statistic,
             unnest([n, mean_value, std_dev, min_value, p25, p50, p75, max_value]) AS value
      FROM ({FEATURE_PROFILE}))
GROUP BY statistic
"""

POPULATION_CORRELATION = f"""
WITH ranked AS (
    SELECT visitors_year, x, y,
           rank() OVER (PARTITION BY visitors_year ORDER BY x)
               + (count(*) OVER (PARTITION BY visitors_year, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY visitors_year ORDER BY y)
               + (count(*) OVER (PARTITION BY visitors_year, y) - 1) / 2 AS y_rank
    FROM (SELECT visitors_year, population AS x, visitors_count AS y FROM ({FEATURES}) WHERE x > 0 AND y > 0)),
measures AS (
    SELECT visitors_year, corr(y, x) AS pearson, corr(ln(y), ln(x)) AS log_pearson,
           corr(y_rank, x_rank) AS spearman, regr_slope(ln(y), ln(x)) AS elasticity
    FROM ranked GROUP BY visitors_year HAVING min(x) < max(x) AND min(y) < max(y))
SELECT * FROM (SELECT visitors_year, count(*) AS n FROM ranked GROUP BY ALL) LEFT JOIN measures USING (visitors_year)
"""

# Scale the axis limits by 10 so they are integers.
_TENFOLD_LIMITS = f"""
SELECT 11 * min(x) - max(x) AS x0, 11 * max(x) - min(x) AS x1,
       greatest(11 * min(y) - max(y), 0) AS y0, 11 * max(y) - min(y) AS y1
FROM (SELECT population::HUGEINT AS x, visitors_count::HUGEINT AS y FROM ({FEATURES})) HAVING count(*) > 0
"""

_LIMITS = "x0 / 10 AS x_low, x1 / 10 AS x_high, y0 / 10 AS y_low, y1 / 10 AS y_high"

PADDED_RANGES = f"SELECT {_LIMITS} FROM ({_TENFOLD_LIMITS})"


def _bin_index_sql(value: str, low: str, high: str) -> str:
    bin_index = f"100 * (10 * {value}::HUGEINT - {low}) // ({high} - {low})"
    return f"if({high} > {low}, least(greatest({bin_index}, 0), 99), 0)::INTEGER"


SCATTER_DENSITY = f"""
SELECT {_bin_index_sql("population", "x0", "x1")} AS x_bin, {_bin_index_sql("visitors_count", "y0", "y1")} AS y_bin, count(*) AS n,
       {_LIMITS}
FROM ({FEATURES}), ({_TENFOLD_LIMITS}) GROUP BY ALL
"""

PREDICT_CLAMPED = f"SELECT museum_id, population, prediction, clamped FROM ({_SCORED})"

RESIDUALS = f"SELECT museum_id, prediction, residual FROM ({_SCORED})"

PREDICTION_TABLE = f"""
SELECT museum_id, population, visitors_count AS actual_visitors, prediction,
       try_cast(round_even(prediction, 0) AS BIGINT) AS predicted_visitors, residual
FROM ({_SCORED})
"""

FIT_LINE = f"SELECT row_number() OVER (ORDER BY population) AS point_no, population, prediction FROM ({_SCORED})"

RESIDUAL_BANDS = f"""
SELECT band::INTEGER AS band, count(*) AS n, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg(residual) AS mean_residual, stddev_samp(residual) AS residual_std, avg(abs(residual)) AS mae
FROM (SELECT *, 10 * (row_number() OVER (ORDER BY prediction, museum_id) - 1) // count(*) OVER () + 1 AS band
      FROM ({_SCORED}))
GROUP BY ALL
"""

REGRESSION_METRICS = _metrics_sql(LATEST_MODEL)

EVALUATE_SAVED_MODEL = REGRESSION_METRICS

MODEL_COMPARISON = f"""
SELECT model_id, mae, rmse, r2, {grade_r2_sql("r2")} AS grade,
       (row_number() OVER (ORDER BY rmse, model_id DESC))::INTEGER AS model_rank
FROM ({_metrics_sql(VALID_MODELS)})
"""

SCORE_PLACES = f"""
SELECT place_id, city, country, population, model_id,
       CASE WHEN population > 0 THEN try_cast(round_even(greatest(0, intercept + slope * population), 0) AS BIGINT)
       END AS predicted_visitors
FROM gazetteer, ({LATEST_MODEL})
"""
