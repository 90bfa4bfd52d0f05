"""DuckDB SQL equivalents of the evaluation jobs."""

from hazeline.plans.shared_sql import (
    READINGS,
    SPLIT,
    finite,
    round_half_even,
    try_parse_timestamp,
    summary_statistics,
)

_FAMILIES = "linear ridge lasso elastic_net random_forest extra_trees boosted_trees knn svr neural".split()


def _build_scores_cte(group_keys: str) -> str:
    """Build CTEs that compute train and test metrics per ``group_keys`` from the ``kept`` CTE."""
    return f"""
errors AS (
    SELECT {group_keys}, data_split, count(*) AS n, sqrt(avg((predicted - actual) ** 2)) AS rmse,
        CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN bool_and(predicted = actual)::INT
            ELSE 1 - sum((predicted - actual) ** 2) / regr_sxx(actual, actual) END AS r2
    FROM kept WHERE isfinite(actual) AND isfinite(predicted) GROUP BY {group_keys}, data_split
),
scores AS (
    SELECT {group_keys}, coalesce(a.n, 0) AS train_rows, coalesce(b.n, 0) AS test_rows,
        a.rmse AS train_rmse, b.rmse AS test_rmse, a.r2 AS train_r2, b.r2 AS test_r2,
        abs(a.rmse - b.rmse) AS rmse_gap, abs(a.r2 - b.r2) AS r2_gap,
        b.rmse + rmse_gap AS combined_score
    FROM (SELECT DISTINCT {group_keys} FROM kept) every_group
    LEFT JOIN (FROM errors WHERE data_split = 'train') a USING ({group_keys})
    LEFT JOIN (FROM errors WHERE data_split = 'test') b USING ({group_keys})
)"""


_DEDUPLICATED_PREDICTIONS = """
kept AS (
    FROM prediction_log
    QUALIFY row_number() OVER (
        PARTITION BY station_id, family, config_no, ts ORDER BY pred_id DESC) = 1
)"""

_SELECTED_CONFIGS = f"""{_DEDUPLICATED_PREDICTIONS}, {_build_scores_cte("station_id, family, config_no")},
picks AS (
    SELECT station_id, family, config_no,
        count(*) OVER (PARTITION BY station_id, family) AS n_configs, test_rmse, combined_score
    FROM scores WHERE combined_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, family ORDER BY round(combined_score, 6), config_no) = 1
)"""

CONFIGURATION_SCORES = f"WITH {_DEDUPLICATED_PREDICTIONS}, {_build_scores_cte('station_id, family, config_no')} FROM scores"

BEST_CONFIGURATIONS = f"""
WITH {_SELECTED_CONFIGS}
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY round(combined_score, 6), family) = 1
    AS is_station_best
FROM picks"""

PERSISTENCE_SCORES = f"""
WITH {SPLIT},
kept AS (
    SELECT station_id, data_split, aqi AS actual,
        lag(aqi) OVER (PARTITION BY station_id ORDER BY ts) AS predicted
    FROM split
), {_build_scores_cte("station_id")}
FROM scores"""

_FAMILY_COLUMNS = ", ".join(
    f"max({finite('predicted')}) FILTER (family = '{family}' AND n_configs > 0) AS pred_{family}"
    for family in _FAMILIES
)

PIVOTED_PREDICTIONS = f"""
WITH {_SELECTED_CONFIGS}
SELECT station_id, ts, arg_max_null({finite("actual")}, pred_id) AS actual, {_FAMILY_COLUMNS}
FROM kept LEFT JOIN picks USING (station_id, family, config_no) GROUP BY station_id, ts"""

_ROUNDED_STATISTICS = ", ".join(
    f"{round_half_even(name, 100)} AS {name}"
    for name in ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
)

PREDICTION_SPREAD = f"""
WITH {_DEDUPLICATED_PREDICTIONS}
SELECT family, config_no, n_predictions, n_failed, {_ROUNDED_STATISTICS}
FROM (
    SELECT family, config_no, count({finite("predicted")}) AS n_predictions,
        count(*) - n_predictions AS n_failed, {summary_statistics(finite("predicted"))}
    FROM kept GROUP BY family, config_no
)"""

FORECAST_ACCURACY = f"""
WITH {READINGS},
daily AS (SELECT station_id, ts::DATE AS date, round(avg(aqi), 6) AS aqi
          FROM readings GROUP BY ALL),
lines AS (
    SELECT *, ({try_parse_timestamp("forecast_date", fraction=True)})::DATE AS date FROM published_forecasts
    WHERE date IS NOT NULL AND day_name IS NOT NULL AND aqi_min IS NOT NULL AND aqi_max IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, issued_at, day_name ORDER BY line_id) = 1
)
SELECT station_id, day_name, count(*) AS n_forecasts, count(aqi) AS n_scored,
    count(*) FILTER (aqi BETWEEN aqi_min AND aqi_max) AS n_hits,
    sqrt(avg(((aqi_min::BIGINT + aqi_max) / 2 - aqi) ** 2)) AS rmse
FROM lines LEFT JOIN daily USING (station_id, date) GROUP BY ALL"""
