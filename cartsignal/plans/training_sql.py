"""DuckDB reference SQL for the training data preparation queries."""

from cartsignal.plans.sessions_sql import RUNNING_SESSION_FEATURES
from cartsignal.plans.shared_sql import (
    REQUESTS_WITH_POINT_IN_TIME_FEATURES,
    SESSION_FEATURES,
    USER_FEATURES,
    stable_fraction,
)
from cartsignal.schemas import MODEL_INPUTS

LABELLED_EVENTS = """
SELECT *, (next_purchase_at IS NOT NULL)::INT AS target
FROM (
    SELECT event_id, session_id, user_id, event_timestamp,
           (SELECT min(p.event_timestamp) FROM silver_events p
            WHERE p.event_type = 'purchase' AND p.session_id = e.session_id
              AND p.event_timestamp > e.event_timestamp) AS next_purchase_at
    FROM silver_events e WHERE event_type <> 'purchase'
)
"""

LABELLED_REQUESTS_WITH_FEATURES = f"""
SELECT request_id, user_id, session_id, request_timestamp, {USER_FEATURES}, {SESSION_FEATURES},
       device_type_mobile, device_type_desktop, target
FROM {REQUESTS_WITH_POINT_IN_TIME_FEATURES} WHERE target IN (0, 1)
"""

EXAMPLES_FROM_EVENTS = f"""
WITH examples AS (
    SELECT m.*, nullif(count(p.user_id), 0) AS lifetime_purchase_count,
           avg(p.price) FILTER (p.event_timestamp >= m.event_timestamp - INTERVAL 90 DAY) AS avg_order_value_90d,
           min(m.event_timestamp::DATE - p.event_timestamp::DATE) AS days_since_last_purchase
    FROM (
        SELECT DISTINCT user_id, session_id, event_timestamp, target
        FROM ({LABELLED_EVENTS}) WHERE user_id IS NOT NULL
    ) m
    LEFT JOIN (SELECT * FROM silver_events WHERE event_type = 'purchase') p
           ON p.user_id = m.user_id AND p.event_timestamp <= m.event_timestamp
    GROUP BY ALL
)
SELECT user_id, session_id, event_timestamp, lifetime_purchase_count, avg_order_value_90d,
       days_since_last_purchase, {SESSION_FEATURES}, target
FROM examples JOIN ({RUNNING_SESSION_FEATURES}) USING (session_id, event_timestamp)
"""

RULE_VIOLATIONS_PER_SUBSET = """
WITH flagged AS (
    SELECT subset,
           count(*) OVER (PARTITION BY example_id) > 1 AS example_id_unique,
           target IS NULL AS target_not_null,
           target NOT IN (0, 1) AS target_binary,
           lifetime_purchase_count < 0 OR days_since_last_purchase < 0 OR session_duration_seconds < 0
               OR distinct_products_viewed_count < 0 OR add_to_cart_count < 0 AS counts_not_negative,
           avg_order_value_90d < 0 OR NOT isfinite(avg_order_value_90d) AS order_value_valid,
           device_type_mobile NOT IN (0, 1) OR device_type_desktop NOT IN (0, 1)
               OR device_type_mobile + device_type_desktop = 2 AS device_flags_valid
    FROM model_examples
)
SELECT subset, rule_name, count(*) AS n_rows, count(*) FILTER (broken) AS n_failed, n_failed = 0 AS passed
FROM flagged UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (
    example_id_unique, target_not_null, target_binary,
    counts_not_negative, order_value_valid, device_flags_valid))
GROUP BY subset, rule_name
"""

FEATURE_ARRAYS = f"""
SELECT example_id, [if(x IS NULL OR isnan(x), 0, x) FOR x IN inputs] AS features,
       [x IS NULL OR isnan(x) FOR x IN inputs] AS is_missing, target AS label
FROM (SELECT *, [{", ".join(MODEL_INPUTS)}]::DOUBLE[] AS inputs FROM model_examples)
"""

VALIDATION_FLAGS = f"""
SELECT example_id, target, {stable_fraction("example_id", "validation-42")} < 0.2 AS is_validation
FROM model_examples WHERE subset = 'train'
"""
