"""DuckDB reference SQL for the exact drift queries."""

from collections.abc import Sequence

from cartsignal.plans.serving_sql import SERVING_LOG
from cartsignal.plans.shared_sql import chi_square_p_value, clamp_p_value
from cartsignal.schemas import (
    BEHAVIOUR_FEATURES,
    CATEGORICAL_FEATURES,
    MONITORED_FEATURES,
)

_BASELINE = "(SELECT *, target AS converted FROM model_examples WHERE subset = 'train')"
_BASELINE_IS_LARGE = f"(SELECT count(*) > 1000 FROM {_BASELINE})"

_KS_P_VALUE = clamp_p_value(
    """CASE WHEN scaled_ks < 0.1 THEN 1
            ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * scaled_ks, 2)) FOR k IN range(1, 200)]) END"""
)


def _drift_statistics(
    columns: Sequence[str], group_by: str | None = None, log: str = "inference_log"
) -> str:
    """Build SQL for drift statistics per ``grp`` and ``column_name``, comparing each group with the full baseline."""

    def unpivot(table: str, is_baseline: str, group_expr: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {group_expr} AS grp, '{name}' AS column_name, {is_baseline} AS is_baseline, "
            + (
                f"{name} AS text, if({name} IS NULL, NULL, 0)::DOUBLE AS x"
                if name == "preferred_product_category"
                else f"'' AS text, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x"
            )
            + f" FROM {table}"
            for name in columns
        )

    all_groups = (
        f"unnest((SELECT list(DISTINCT {group_by}) FROM {log}))" if group_by else "0"
    )
    return f"""(
        WITH observations AS (
            {unpivot(_BASELINE, "true", all_groups)} UNION ALL {unpivot(log, "false", group_by or "0")}
        ), sizes AS (
            SELECT grp, column_name, count(*) FILTER (NOT is_baseline) AS n_rows,
                   count(x) FILTER (is_baseline) AS n_baseline, count(x) FILTER (NOT is_baseline) AS n_current,
                   count(DISTINCT (text, x)) FILTER (x IS NOT NULL) AS n_categories,
                   stddev_pop(x) FILTER (is_baseline) AS spread
            FROM observations GROUP BY ALL
        ), counts AS (
            SELECT grp, column_name, text, x,
                   count(*) FILTER (is_baseline) AS b, count(*) FILTER (NOT is_baseline) AS c
            FROM observations WHERE x IS NOT NULL GROUP BY ALL
        ), steps AS (
            SELECT *, b / n_baseline AS p, c / n_current AS q, lead(x) OVER upwards - x AS width,
                   abs(sum(b) OVER upwards / n_baseline - sum(c) OVER upwards / n_current) AS gap,
                   (b + c) * n_baseline / (n_baseline + n_current) AS expected_b,
                   (b + c) * n_current / (n_baseline + n_current) AS expected_c
            FROM counts JOIN sizes USING (grp, column_name) WHERE n_baseline > 0 AND n_current > 0
            WINDOW upwards AS (PARTITION BY grp, column_name ORDER BY x)
        ), distances AS (
            SELECT grp, column_name, max(gap) AS ks_statistic, coalesce(sum(gap * width), 0) AS wasserstein,
                   sum(pow(b - expected_b, 2) / expected_b + pow(c - expected_c, 2) / expected_c) AS chi_square,
                   sqrt(abs(sum(if(b = 0, 0, p * ln(2 * p / (p + q))) + if(c = 0, 0, q * ln(2 * q / (p + q))))) / 2)
                       AS js_distance
            FROM steps GROUP BY ALL
        )
        SELECT *, wasserstein / greatest(spread, 0.001) AS normalised_distance,
               {_KS_P_VALUE} AS ks_p_value, {chi_square_p_value("chi_square", "n_categories - 1")} AS p_value
        FROM (
            SELECT *, ks_statistic * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS scaled_ks
            FROM sizes LEFT JOIN distances USING (grp, column_name)
        )
    )"""


def _column_drift_results(
    columns: Sequence[str], group_by: str | None = None, log: str = "inference_log"
) -> str:
    return f"""(
        SELECT grp, n_rows, column_name, method,
               CASE method WHEN 'wasserstein' THEN normalised_distance WHEN 'jensen_shannon' THEN js_distance
                           WHEN 'ks' THEN ks_p_value ELSE p_value END AS score,
               if(method IN ('wasserstein', 'jensen_shannon'), score >= 0.1, score < 0.05) AS drifted
        FROM (
            SELECT *, CASE
                WHEN n_baseline = 0 OR n_current = 0 THEN NULL
                WHEN column_name <> 'preferred_product_category' AND n_categories > 5
                    THEN if({_BASELINE_IS_LARGE}, 'wasserstein', 'ks')
                WHEN {_BASELINE_IS_LARGE} THEN 'jensen_shannon'
                WHEN n_categories <= 2 THEN 'z' ELSE 'chi_square' END AS method
            FROM {_drift_statistics(columns, group_by, log)}
        )
    )"""


NUMERIC_DISTANCES = f"""
SELECT column_name, n_baseline, n_current, ks_statistic, ks_p_value, wasserstein, normalised_distance,
       if({_BASELINE_IS_LARGE}, normalised_distance >= 0.1, ks_p_value < 0.05) AS drifted
FROM {_drift_statistics(BEHAVIOUR_FEATURES)}
"""

CATEGORICAL_DISTANCES = f"""
SELECT column_name, n_baseline, n_current, n_categories, chi_square, p_value, js_distance,
       if({_BASELINE_IS_LARGE}, js_distance >= 0.1, p_value < 0.05) AS drifted
FROM {_drift_statistics(CATEGORICAL_FEATURES)}
"""

DAILY_CATEGORICAL_DISTANCES = f"""
SELECT grp AS log_date, column_name, n_current, js_distance, js_distance >= 0.1 AS drifted
FROM {_drift_statistics(CATEGORICAL_FEATURES, "logged_at::DATE")}
"""

DRIFT_REPORT = f"""
SELECT column_name, method, score, drifted,
       coalesce(avg(drifted::INT) FILTER (column_name NOT IN ('propensity', 'converted')) OVER () >= 0.5, false)
           AS dataset_drift
FROM {_column_drift_results([*MONITORED_FEATURES, "propensity", "converted"])}
"""

DRIFT_REPORTS_ON_NEW_LOGS = f"""
WITH log AS MATERIALIZED (
    SELECT *, 1 + (logged_at >= '2025-06-29')::INT + (logged_at >= '2025-06-30')::INT AS run FROM ({SERVING_LOG})
), reports AS (
    {" UNION ALL ".join(
        f"SELECT {run} AS run_number, * "
        f"FROM {_column_drift_results([*MONITORED_FEATURES, 'propensity'], log=f'(FROM log WHERE run = {run})')}"
        for run in (1, 2, 3)
    )}
)
SELECT run_number, column_name, n_rows, method, score, drifted,
       coalesce(avg(drifted::INT) FILTER (column_name <> 'propensity') OVER (PARTITION BY run_number) >= 0.5, false)
           AS dataset_drift
FROM reports
"""

DAILY_DRIFT_RESULTS = f"""
SELECT grp AS log_date, max(n_rows) AS n_rows, count(drifted)::INT AS n_tested,
       (count(*) FILTER (drifted))::INT AS n_drifted,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted), '') AS drifted_features,
       n_drifted >= 1 AND 2 * n_drifted >= n_tested AS dataset_drift
FROM {_column_drift_results(MONITORED_FEATURES, "logged_at::DATE")} GROUP BY grp
"""

LABEL_AND_SCORE_SHIFTS = f"""
WITH rates AS (
    SELECT coalesce(model_version, 'v0.0.0') AS grp,
           count(*) FILTER (converted IN (0, 1)) AS m, avg(converted) FILTER (converted IN (0, 1)) AS current_rate,
           (SELECT count(*) FROM {_BASELINE} WHERE converted IN (0, 1)) AS n,
           (SELECT avg(converted) FROM {_BASELINE} WHERE converted IN (0, 1)) AS baseline_rate
    FROM inference_log GROUP BY 1
), tests AS (
    SELECT *, (n * baseline_rate + m * current_rate) / (n + m) AS pooled,
           (current_rate - baseline_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)), 0) AS z_statistic
    FROM rates
)
SELECT grp AS model_version, baseline_rate, current_rate, z_statistic,
       {chi_square_p_value("z_statistic * z_statistic", "1")} AS p_value,
       ks_statistic AS propensity_ks, wasserstein AS propensity_wasserstein
FROM tests JOIN {_drift_statistics(["propensity"], "coalesce(model_version, 'v0.0.0')")} USING (grp)
"""
