"""DuckDB reference SQL for the user feature queries."""

from cartsignal.plans.shared_sql import RUN_TIME, USER_FEATURES


def _snapshots(start: str, end: str, condition: str = "true") -> str:
    return f"""(
        WITH purchases AS (
            SELECT t, user_id, price, event_timestamp, category,
                   count(category) OVER (PARTITION BY t, user_id, category) AS in_category
            FROM generate_series({start}, {end}, INTERVAL 1 DAY) times(t)
            JOIN silver_events ON event_timestamp <= t AND {condition}
            LEFT JOIN product_catalog USING (product_id)
            WHERE event_type = 'purchase' AND user_id IS NOT NULL
        )
        SELECT t, user_id, count(*) AS lifetime_purchase_count,
               avg(price) FILTER (event_timestamp >= t - INTERVAL 90 DAY) AS avg_order_value_90d,
               t::DATE - max(event_timestamp)::DATE AS days_since_last_purchase,
               first(category ORDER BY in_category DESC, category) AS preferred_product_category,
               max(in_category) AS preferred_purchases, count(category) AS categorised_purchases
        FROM purchases GROUP BY t, user_id
    )"""


PURCHASE_FEATURES = f"""
SELECT user_id, lifetime_purchase_count, avg_order_value_90d, days_since_last_purchase
FROM {_snapshots(RUN_TIME, RUN_TIME)}
"""

PREFERRED_CATEGORIES = f"""
SELECT user_id, preferred_product_category, preferred_purchases, categorised_purchases
FROM {_snapshots(RUN_TIME, RUN_TIME)}
"""

ONLINE_USERS_AFTER_DAILY_RUN = f"""
SELECT user_id, lifetime_purchase_count, avg_order_value_90d::FLOAT AS avg_order_value_90d,
       days_since_last_purchase, preferred_product_category, event_timestamp, created_timestamp
FROM (
    SELECT *, t AS event_timestamp, t AS created_timestamp FROM {_snapshots(RUN_TIME, RUN_TIME)}
    UNION ALL BY NAME
    SELECT * FROM user_feature_log WHERE user_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_timestamp DESC, created_timestamp DESC, t NULLS LAST) = 1
"""

JUNE_SNAPSHOTS = f"""
SELECT user_id, t AS event_timestamp, {USER_FEATURES}
FROM {_snapshots("TIMESTAMPTZ '2025-06-01 00:00:00+00'", "TIMESTAMPTZ '2025-06-30 00:00:00+00'")}
"""

SNAPSHOTS_OF_ARRIVED_EVENTS = f"""
SELECT t AS run_time, user_id, lifetime_purchase_count, avg_order_value_90d, days_since_last_purchase
FROM {_snapshots("TIMESTAMPTZ '2025-06-27 00:00:00+00'", RUN_TIME, "server_timestamp <= t")}
"""
