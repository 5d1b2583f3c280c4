"""DuckDB reference SQL for the feature history and online table queries."""

from cartsignal.plans.shared_sql import RUN_TIME, USER_FEATURES

ONLINE_USERS_AFTER_EACH_LOAD = f"""
SELECT run_end, user_id, {USER_FEATURES}, event_timestamp, created_timestamp
FROM (SELECT unnest(['2025-04-27', '2025-05-26', '2025-06-16'])::TIMESTAMPTZ AS run_end)
JOIN user_feature_log
  ON event_timestamp BETWEEN TIMESTAMPTZ '2025-04-27 00:00:00+00' - INTERVAL 90 DAY AND run_end
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_end, user_id ORDER BY event_timestamp DESC, created_timestamp DESC) = 1
"""

RULE_VIOLATIONS_PER_RUN = """
WITH flagged AS (
    SELECT event_timestamp, created_timestamp,
           user_id IS NULL AS user_id_not_null,
           count(user_id) OVER (PARTITION BY event_timestamp, created_timestamp, user_id) > 1 AS user_id_unique,
           coalesce(lifetime_purchase_count < 1, true) AS purchase_count_positive,
           coalesce(avg_order_value_90d < 0 OR NOT isfinite(avg_order_value_90d), false) AS order_value_valid,
           coalesce(days_since_last_purchase < 0, true) AS days_not_negative
    FROM user_feature_log
), counted AS (
    SELECT event_timestamp, created_timestamp, rule_name, count(*) AS n_rows,
           count(*) FILTER (broken) AS n_failed
    FROM flagged UNPIVOT (broken FOR rule_name IN (
        user_id_not_null, user_id_unique, purchase_count_positive, order_value_valid, days_not_negative))
    GROUP BY ALL
)
SELECT *, n_failed = 0 AS passed,
       bool_and(n_failed = 0) OVER (PARTITION BY event_timestamp, created_timestamp) AS run_passed
FROM counted
"""

ROWS_FROM_VALID_RUNS = f"""
SELECT *, event_timestamp::DATE AS snapshot_date
FROM user_feature_log
SEMI JOIN (SELECT * FROM ({RULE_VIOLATIONS_PER_RUN}) WHERE run_passed) USING (event_timestamp, created_timestamp)
"""

COMPACTED_USER_HISTORY = """
WITH revised AS (
    SELECT *, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS cutoff FROM user_feature_log WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY created_timestamp DESC) = 1
)
SELECT * EXCLUDE (cutoff) FROM revised
WHERE event_timestamp >= cutoff - INTERVAL 90 DAY
QUALIFY coalesce(lead(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) > cutoff, true)
"""

EVENTS_WITH_USER_FEATURES = f"""
SELECT e.event_id, e.user_id, e.event_timestamp, f.*
FROM silver_events e
LEFT JOIN LATERAL (
    SELECT l.event_timestamp AS feature_timestamp, {USER_FEATURES} FROM user_feature_log l
    WHERE l.user_id = e.user_id
      AND l.event_timestamp BETWEEN e.event_timestamp - INTERVAL 90 DAY AND e.event_timestamp
    ORDER BY l.event_timestamp DESC, l.created_timestamp DESC LIMIT 1
) f ON true
"""

ONLINE_FEATURES_OF_REQUESTS = f"""
SELECT request_id, u.user_id IS NOT NULL AS user_found, s.session_id IS NOT NULL AS session_found,
       lifetime_purchase_count, avg_order_value_90d, add_to_cart_count
FROM prediction_requests r
LEFT JOIN (
    SELECT * FROM user_feature_log WHERE event_timestamp BETWEEN {RUN_TIME} - INTERVAL 90 DAY AND {RUN_TIME}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, created_timestamp DESC) = 1
) u ON u.user_id = r.user_id
LEFT JOIN (
    SELECT * FROM session_feature_log WHERE event_timestamp BETWEEN {RUN_TIME} - INTERVAL 2 DAY AND {RUN_TIME}
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, batch_id DESC) = 1
) s ON s.session_id = r.session_id
"""

DAILY_FEATURE_COVERAGE = """
WITH found AS (
    SELECT request_timestamp, 'user' AS view_name, 90 * 86400 AS max_age,
           (SELECT max(event_timestamp) FROM user_feature_log
            WHERE user_id = r.user_id AND event_timestamp <= r.request_timestamp) AS held_since
    FROM prediction_requests r
    UNION ALL
    SELECT request_timestamp, 'session', 2 * 86400,
           (SELECT max(event_timestamp) FROM session_feature_log
            WHERE session_id = r.session_id AND event_timestamp <= r.request_timestamp)
    FROM prediction_requests r
)
SELECT request_timestamp::DATE AS request_date, view_name,
       count(*) FILTER (age <= max_age) AS n_fresh, count(*) FILTER (age > max_age) AS n_expired,
       count(*) FILTER (age IS NULL) AS n_missing, avg(age) FILTER (age <= max_age) AS mean_age_seconds
FROM (SELECT *, (epoch_us(request_timestamp) - epoch_us(held_since)) / 1e6 AS age FROM found)
GROUP BY ALL
"""
