"""Shared DuckDB SQL fragments. All statements assume the UTC time zone.

They favour straightforward logic over speed, so that they serve as an independent reference for the Spark code.
"""

from cartsignal.schemas import MODEL_INPUTS

RUN_TIME = "TIMESTAMPTZ '2025-06-29 00:00:00+00'"

USER_FEATURES = "lifetime_purchase_count, avg_order_value_90d, days_since_last_purchase, preferred_product_category"
SESSION_FEATURES = (
    "session_duration_seconds, distinct_products_viewed_count, add_to_cart_count"
)

DEVICE_FLAGS = """
    (device_type IS NOT DISTINCT FROM 'mobile')::INT AS device_type_mobile,
    (device_type IS NOT DISTINCT FROM 'desktop')::INT AS device_type_desktop"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so detect them outside string literals.
_LAX_JSON = r"""regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')"""


def _json_timestamp(field: str) -> str:
    text = f"(doc ->> '{field}')"
    return f"CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN try_cast({text} AS TIMESTAMPTZ) END"


VALIDATED_RECORDS = f"""(
    WITH decoded AS (
        SELECT *, CASE WHEN length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*={{0,2}}')
                       THEN try(decode(from_base64(data))) END AS body
        FROM raw_records
    ), parsed AS (
        SELECT *, CASE WHEN json_valid(body) AND NOT {_LAX_JSON} THEN body END AS doc FROM decoded
    ), typed AS (
        SELECT *, doc ->> 'event_id' AS event_id, doc ->> 'event_type' AS event_type,
               doc ->> 'product_id' AS product_id, doc ->> 'user_id' AS user_id,
               doc ->> 'session_id' AS session_id,
               CASE WHEN json_type(doc, 'client_timestamp') = 'UBIGINT'
                         AND length(doc ->> 'client_timestamp') <= 10
                    THEN to_timestamp(try_cast(doc ->> 'client_timestamp' AS BIGINT))
                    ELSE {_json_timestamp("client_timestamp")} END AS client_timestamp
        FROM parsed
    )
    SELECT *, CASE
        WHEN body IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN event_id IS NULL OR event_type IS NULL OR session_id IS NULL
             OR (doc ->> 'client_timestamp') IS NULL THEN 'missing_field'
        WHEN list_has_any(json_type(doc, ['event_id', 'session_id', 'product_id', 'user_id']),
                          ['OBJECT', 'ARRAY', 'DOUBLE', 'BOOLEAN']) THEN 'bad_type'
        WHEN event_type NOT IN ('page_view', 'add_to_cart', 'purchase', 'search') THEN 'bad_event_type'
        WHEN client_timestamp IS NULL THEN 'bad_timestamp' END AS reject_reason
    FROM typed
)"""

PARSED_EVENTS = f"""(
    SELECT sequence_number, doc IS NOT NULL AS is_parsed,
           doc ->> 'event_id' AS event_id, doc ->> 'event_type' AS event_type, doc ->> 'user_id' AS user_id,
           doc ->> 'session_id' AS session_id, doc ->> 'product_id' AS product_id,
           CASE WHEN json_type(doc, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'price' AS DOUBLE) END AS price,
           doc ->> 'device_type' AS device_type, doc ->> 'processing_id' AS processing_id,
           {_json_timestamp("client_timestamp")} AS client_timestamp,
           {_json_timestamp("event_timestamp")} AS event_timestamp,
           {_json_timestamp("server_timestamp")} AS server_timestamp
    FROM (
        SELECT sequence_number,
               CASE WHEN try(json_type(decode(data))) = 'OBJECT' THEN try(decode(data)) END AS doc
        FROM processed_records
    )
)"""

REQUESTS_WITH_POINT_IN_TIME_FEATURES = f"""(
    SELECT r.*, u.*, s.*, {DEVICE_FLAGS}
    FROM prediction_requests r
    LEFT JOIN LATERAL (
        SELECT {USER_FEATURES} FROM user_feature_log
        WHERE user_id = r.user_id
          AND event_timestamp BETWEEN r.request_timestamp - INTERVAL 90 DAY AND r.request_timestamp
        ORDER BY event_timestamp DESC, created_timestamp DESC LIMIT 1
    ) u ON true
    LEFT JOIN LATERAL (
        SELECT {SESSION_FEATURES} FROM session_feature_log
        WHERE session_id = r.session_id
          AND event_timestamp BETWEEN r.request_timestamp - INTERVAL 2 DAY AND r.request_timestamp
        ORDER BY event_timestamp DESC, batch_id DESC LIMIT 1
    ) s ON true
)"""


def scores(relation: str, key: str, models: str) -> str:
    """Build SQL returning ``run_id``, the key and ``score`` for each model and input row."""
    return f"""(
        SELECT run_id, {key}, arg_max(score, tree) AS score
        FROM {scores_by_round(relation, key, models)} GROUP BY ALL
    )"""


def scores_by_round(relation: str, key: str, models: str) -> str:
    """Build SQL that traverses each tree, returning ``run_id``, the key, ``tree`` and the cumulative ``score``."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE"
        for name in (*MODEL_INPUTS, "session_uuid")
    )
    return f"""(
        WITH RECURSIVE all_nodes AS (
            SELECT run_id, base_score, unnest(nodes, recursive := true) FROM {models}
        ), inputs AS (
            SELECT * FROM {relation} UNION ALL BY NAME SELECT NULL::BIGINT AS session_uuid WHERE false
        ), walk AS (
            SELECT n.run_id, r.{key}, n.tree, n.node FROM inputs r JOIN all_nodes n ON n.node = 1
            UNION ALL
            SELECT run_id, {key}, tree,
                   2 * node + if(CASE WHEN x IS NULL OR isnan(x) THEN missing_left ELSE x <= threshold END, 0, 1)
            FROM (
                SELECT w.*, n.threshold, n.missing_left, CASE n.feature {feature_cases} END AS x
                FROM walk w JOIN all_nodes n USING (run_id, tree, node) JOIN inputs r USING ({key})
                WHERE n.feature IS NOT NULL
            )
        )
        SELECT run_id, {key}, tree,
               1 / (1 + exp(-base_score - list_sum(list(leaf_value) OVER so_far))) AS score
        FROM walk JOIN all_nodes USING (run_id, tree, node)
        WHERE feature IS NULL
        WINDOW so_far AS (PARTITION BY run_id, {key} ORDER BY tree)
    )"""


def auc(scored: str, group_by: str) -> str:
    """Build SQL returning ``n`` and ``auc`` per group from ``score`` and ``label``, using the sum of mid-ranks."""
    return f"""(
        SELECT {group_by}, count(*) AS n,
               (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                   / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {scored}
        )
        GROUP BY ALL
    )"""


def stable_fraction(key: str, salt: str) -> str:
    return f"(('0x' || left(md5('{salt}:' || {key}), 8))::BIGINT / 4294967296)"


def clamp_p_value(p_value: str) -> str:
    return f"list_transform([{p_value}], lambda p: CASE WHEN p < 1e-9 THEN 0 WHEN p > 1 THEN 1 ELSE p END)[1]"


def chi_square_p_value(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the p-value: one minus the power series of the regularized lower incomplete gamma function."""
    x = f"(({statistic}) / 2)"
    a = f"(({degrees_of_freedom}) / 2)"
    series = f"list_sum([exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1)) FOR k IN range(3000)])"
    return clamp_p_value(
        f"CASE WHEN {x} = 0 THEN 1 WHEN {x} > 1500 THEN 0 ELSE 1 - {series} END"
    )
