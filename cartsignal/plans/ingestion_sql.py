"""DuckDB reference SQL for the ingestion queries."""

from cartsignal.plans.shared_sql import PARSED_EVENTS, VALIDATED_RECORDS

ARCHIVED_RECORDS = f"""
SELECT sequence_number,
       if(body IS NULL, 'raw-events-errors', 'raw-events')
           || strftime(arrival_timestamp, '/year=%Y/month=%m/day=%d/hour=%H')
           || if(body IS NULL, '/bad_encoding', '') AS folder,
       arrival_timestamp, data
FROM {VALIDATED_RECORDS}
"""

VALID_EVENTS_BY_HOUR = f"""
SELECT sequence_number, date_trunc('hour', arrival_timestamp) AS archive_hour,
       event_id, event_type, product_id, user_id, session_id, client_timestamp
FROM {VALIDATED_RECORDS} WHERE reject_reason IS NULL
"""

REJECTED_RECORDS = f"""
SELECT sequence_number, arrival_timestamp, reject_reason, data
FROM {VALIDATED_RECORDS} WHERE reject_reason IS NOT NULL
"""

HOURLY_OUTCOMES = f"""
SELECT *, n_records / sum(n_records) OVER (PARTITION BY hour_start) AS share_of_hour
FROM (
    SELECT date_trunc('hour', arrival_timestamp) AS hour_start,
           coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_records
    FROM {VALIDATED_RECORDS} GROUP BY ALL
)
"""

PARSED_RECORDS = f"SELECT * FROM {PARSED_EVENTS}"

DISTINCT_EVENTS = f"""
SELECT DISTINCT event_id, session_id, event_timestamp, event_type, user_id, product_id, price
FROM {PARSED_EVENTS}
WHERE event_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
  AND event_timestamp IS NOT NULL
"""

MERGED_EVENTS = f"""
SELECT *, false AS inserted FROM silver_events
UNION ALL
SELECT event_id, event_type, user_id, session_id, product_id, price, device_type,
       event_timestamp, server_timestamp, true
FROM {PARSED_EVENTS} incoming ANTI JOIN silver_events USING (event_id, session_id, event_timestamp)
WHERE event_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
  AND event_timestamp IS NOT NULL AND server_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id, session_id, event_timestamp ORDER BY server_timestamp, sequence_number) = 1
"""

RECENT_PURCHASES = """
SELECT event_id, user_id, session_id, product_id, price, event_timestamp
FROM silver_events
WHERE event_type = 'purchase' AND event_timestamp >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
"""
