"""Table schemas and shared domain constants."""

EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "search")
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

CHAMPION = "champion"
CHALLENGER = "challenger"

# Defaults for deployments with no configured model version or variant.
DEFAULT_MODEL_VERSION = "v0.0.0"
DEFAULT_VARIANT = "unknown"

BEHAVIOUR_FEATURES = (
    "lifetime_purchase_count",
    "avg_order_value_90d",
    "days_since_last_purchase",
    "session_duration_seconds",
    "distinct_products_viewed_count",
    "add_to_cart_count",
)
DEVICE_FLAGS = ("device_type_mobile", "device_type_desktop")
MODEL_INPUTS = (*BEHAVIOUR_FEATURES, *DEVICE_FLAGS)
CATEGORICAL_FEATURES = ("preferred_product_category", *DEVICE_FLAGS)
MONITORED_FEATURES = (*BEHAVIOUR_FEATURES, *CATEGORICAL_FEATURES)

RAW_RECORDS_SCHEMA = "sequence_number bigint, partition_key string, arrival_timestamp timestamp, data string"

PROCESSED_RECORDS_SCHEMA = "sequence_number bigint, partition_key string, arrival_timestamp timestamp, data binary"

SILVER_EVENTS_SCHEMA = """
    event_id string, event_type string, user_id string, session_id string, product_id string,
    price double, device_type string, event_timestamp timestamp, server_timestamp timestamp"""

PRODUCT_CATALOG_SCHEMA = "product_id string, category string, list_price double"

USER_FEATURE_LOG_SCHEMA = """
    user_id string, lifetime_purchase_count bigint, avg_order_value_90d float,
    days_since_last_purchase bigint, preferred_product_category string,
    event_timestamp timestamp, created_timestamp timestamp"""

SESSION_FEATURE_LOG_SCHEMA = """
    session_id string, session_duration_seconds bigint, distinct_products_viewed_count bigint,
    add_to_cart_count bigint, event_timestamp timestamp, batch_id bigint"""

PREDICTION_REQUESTS_SCHEMA = """
    request_id bigint, user_id string, session_id string, device_type string,
    request_timestamp timestamp, target int"""

FEATURE_COLUMNS_DDL = """
    lifetime_purchase_count bigint, avg_order_value_90d double, days_since_last_purchase bigint,
    session_duration_seconds bigint, distinct_products_viewed_count bigint, add_to_cart_count bigint,
    device_type_mobile int, device_type_desktop int, preferred_product_category string"""

MODEL_EXAMPLES_SCHEMA = f"""
    example_id bigint, subset string, session_uuid bigint, {FEATURE_COLUMNS_DDL},
    propensity double, target int"""

INFERENCE_LOG_SCHEMA = f"""
    prediction_id bigint, logged_at timestamp, user_id string, session_id string, variant_name string,
    model_version string, {FEATURE_COLUMNS_DDL}, propensity double, converted int"""

TREE_NODES_TYPE = """array<struct<
    tree int, node int, feature string, threshold double, missing_left boolean, leaf_value double>>"""

MODEL_VERSIONS_SCHEMA = f"""
    run_id string, model_name string, version bigint, stage string, test_auc double,
    base_score double, nodes {TREE_NODES_TYPE}"""

EXPERIMENT_RESULTS_SCHEMA = """
    experiment_id string, user_id string, variant_name string, converted int, exposed_at timestamp"""

ENDPOINT_METRICS_SCHEMA = """
    endpoint_name string, variant_name string, metric_name string, ts timestamp, metric_value double"""

TABLE_SCHEMAS = {
    "raw_records": RAW_RECORDS_SCHEMA,
    "processed_records": PROCESSED_RECORDS_SCHEMA,
    "silver_events": SILVER_EVENTS_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "user_feature_log": USER_FEATURE_LOG_SCHEMA,
    "session_feature_log": SESSION_FEATURE_LOG_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
    "model_examples": MODEL_EXAMPLES_SCHEMA,
    "inference_log": INFERENCE_LOG_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "experiment_results": EXPERIMENT_RESULTS_SCHEMA,
    "endpoint_metrics": ENDPOINT_METRICS_SCHEMA,
}
