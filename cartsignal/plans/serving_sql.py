"""DuckDB reference SQL for the scoring queries."""

from cartsignal.plans.shared_sql import (
    DEVICE_FLAGS,
    REQUESTS_WITH_POINT_IN_TIME_FEATURES,
    SESSION_FEATURES,
    USER_FEATURES,
    auc,
    scores,
    stable_fraction,
)

_SERVING_MODELS_CTE = """
serving AS (
    SELECT * FROM model_versions WHERE model_name = 'storefront' AND stage IN ('Production', 'Staging')
    QUALIFY version = max(version) OVER (PARTITION BY stage)
), champion AS (SELECT * FROM serving WHERE stage = 'Production')"""

_REQUESTS_CTE = f"""
requests AS (
    SELECT request_id, request_timestamp AS logged_at, user_id, session_id,
           {USER_FEATURES}, {SESSION_FEATURES}, {DEVICE_FLAGS}
    FROM prediction_requests
    LEFT JOIN (
        SELECT DISTINCT ON (user_id) * FROM user_feature_log ORDER BY event_timestamp DESC, created_timestamp DESC
    ) USING (user_id)
    LEFT JOIN (SELECT DISTINCT ON (session_id) * FROM session_feature_log ORDER BY batch_id DESC) USING (session_id)
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
)"""

SERVING_LOG = f"""
WITH {_SERVING_MODELS_CTE}, {_REQUESTS_CTE}
SELECT requests.*, score AS propensity
FROM requests JOIN {scores("requests", "request_id", "champion")} USING (request_id)
"""

RESPONSES = f"""
SELECT request_id, user_id, session_id, propensity, 'v0.0.0' AS model_version, 'unknown' AS variant_name
FROM ({SERVING_LOG})
"""

LABELLED_LOG_WITH_VARIANT_QUALITY = f"""
WITH {_SERVING_MODELS_CTE}, {_REQUESTS_CTE},
labelled AS (
    SELECT request_id AS prediction_id, logged_at, user_id, session_id,
           if(stage = 'Staging', 'challenger', 'champion') AS variant_name, run_id, score,
           EXISTS (
               FROM silver_events e
               WHERE event_type = 'purchase' AND e.session_id = requests.session_id
                 AND event_timestamp > logged_at AND event_timestamp <= logged_at + INTERVAL 24 HOUR
           )::INT AS label
    FROM requests JOIN {scores("requests", "request_id", "serving")} USING (request_id) JOIN serving USING (run_id)
    WHERE EXISTS (FROM champion)
      AND (stage = 'Staging')
          = ({stable_fraction("request_id", "variant")} < 0.1 AND EXISTS (FROM serving WHERE stage = 'Staging'))
)
SELECT labelled.* RENAME (score AS propensity, label AS converted),
       avg(label) OVER own AS variant_conversion_rate, auc AS variant_auc,
       avg(-ln(if(label = 1, score, 1 - score))) OVER own AS variant_log_loss
FROM labelled JOIN {auc("labelled", "variant_name")} USING (variant_name)
WINDOW own AS (PARTITION BY variant_name)
"""

POINT_IN_TIME_SCORES = f"""
WITH {_SERVING_MODELS_CTE}
SELECT request_id, run_id, score AS propensity
FROM {scores(REQUESTS_WITH_POINT_IN_TIME_FEATURES, "request_id", "champion")}
"""

SCORES_UNDER_TRAFFIC_SPLIT = f"""
WITH {_SERVING_MODELS_CTE}
SELECT prediction_id, if(stage = 'Staging', 'challenger', 'champion') AS variant_name, run_id, score AS propensity
FROM {scores("(SELECT DISTINCT * FROM inference_log)", "prediction_id", "serving")} JOIN serving USING (run_id)
WHERE EXISTS (FROM champion)
  AND (stage = 'Staging')
      = ({stable_fraction("prediction_id", "variant")} < 0.1 AND EXISTS (FROM serving WHERE stage = 'Staging'))
"""

PREDICTION_OUTCOMES = """
SELECT prediction_id, l.session_id, logged_at, min(event_timestamp) AS first_purchase_at,
       (first_purchase_at IS NOT NULL)::INT AS purchased
FROM inference_log l
LEFT JOIN (SELECT * FROM silver_events WHERE event_type = 'purchase') p
       ON p.session_id = l.session_id
      AND event_timestamp > logged_at AND event_timestamp <= logged_at + INTERVAL 24 HOUR
GROUP BY prediction_id, l.session_id, logged_at
"""
