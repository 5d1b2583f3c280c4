"""DuckDB reference SQL for the session feature queries."""

from cartsignal.plans.shared_sql import (
    PARSED_EVENTS,
    VALIDATED_RECORDS,
    SESSION_FEATURES,
)

_SESSION_AGGREGATES = """
    (epoch_us(max(e.event_timestamp)) - epoch_us(min(e.event_timestamp))) // 1000000
        AS session_duration_seconds,
    count(DISTINCT nullif(e.product_id, '')) AS distinct_products_viewed_count,
    count(*) FILTER (e.event_type = 'add_to_cart') AS add_to_cart_count"""

_ACCEPTED_EVENTS = f"""(
    SELECT *, client_timestamp AS event_timestamp FROM {VALIDATED_RECORDS} WHERE reject_reason IS NULL
)"""


def _session_windows(events: str) -> str:
    return f"""(
        WITH pauses AS (
            SELECT session_id, event_timestamp, event_type, product_id,
                   epoch_us(event_timestamp)
                       - epoch_us(lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp))
                       AS pause
            FROM {events} WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
        ), numbered AS (
            SELECT *, count(*) FILTER (pause > 86400000000)
                          OVER (PARTITION BY session_id ORDER BY event_timestamp) AS stretch
            FROM pauses
        )
        SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
               {_SESSION_AGGREGATES}
        FROM numbered e GROUP BY session_id, stretch
    )"""


def latest_session_windows(events: str) -> str:
    """Build SQL that selects the features of the latest session window for each session ID."""
    return f"""
        SELECT session_id, {SESSION_FEATURES}, ended_at AS event_timestamp
        FROM {_session_windows(events)}
        QUALIFY ended_at = max(ended_at) OVER (PARTITION BY session_id)"""


FULL_SESSION_FEATURES = f"""
SELECT session_id, {_SESSION_AGGREGATES}, max(event_timestamp) AS event_timestamp
FROM silver_events e GROUP BY session_id
"""

RUNNING_SESSION_FEATURES = f"""
SELECT m.session_id, {_SESSION_AGGREGATES}, m.event_timestamp
FROM (SELECT DISTINCT session_id, event_timestamp FROM silver_events) m
JOIN silver_events e ON e.session_id = m.session_id AND e.event_timestamp <= m.event_timestamp
GROUP BY m.session_id, m.event_timestamp
"""

LATEST_WINDOWS_FROM_PROCESSED_EVENTS = f"""
SELECT *, 'session_id:' || session_id AS entity_key FROM ({latest_session_windows(PARSED_EVENTS)})
"""

LATEST_WINDOWS_FROM_RAW_EVENTS = latest_session_windows(_ACCEPTED_EVENTS)

EXPIRED_SESSION_WINDOWS = f"""
SELECT * FROM {_session_windows("silver_events")}
WHERE ended_at < (SELECT max(event_timestamp) FROM silver_events) - INTERVAL 24 HOUR
"""

DISTINCT_UPDATES = f"""
SELECT DISTINCT session_id, batch_id, {SESSION_FEATURES}, event_timestamp, event_timestamp::DATE AS event_date
FROM session_feature_log
"""

LATEST_UPDATES = f"""
SELECT session_id, 'session_id:' || session_id AS entity_key, {SESSION_FEATURES}, event_timestamp, batch_id
FROM session_feature_log
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY batch_id DESC) = 1
"""
