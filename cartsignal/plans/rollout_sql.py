"""DuckDB reference SQL for the experiment and canary queries."""

from cartsignal.plans.shared_sql import clamp_p_value, stable_fraction

# Integrate the Student's t density with Simpson's rule, after substituting t = sqrt(df) * tan(angle).
_T_TEST_P_VALUE = clamp_p_value(
    """1 - 2 * exp(lgamma((degrees_of_freedom + 1) / 2) - lgamma(degrees_of_freedom / 2)) / sqrt(pi())
           * angle / 4000 / 3 * list_sum([
               if(i % 4000 = 0, 1, 2 + 2 * (i % 2)) * pow(cos(angle * i / 4000), degrees_of_freedom - 1)
               FOR i IN range(4001)])"""
)

_METRIC_AVERAGES = """
    avg(metric_value) FILTER (isfinite(metric_value) AND variant_name = 'champion'
                              AND metric_name = 'ModelLatency') AS champion_latency,
    avg(metric_value) FILTER (isfinite(metric_value) AND variant_name = 'challenger'
                              AND metric_name = 'ModelLatency') AS challenger_latency,
    avg(metric_value) FILTER (isfinite(metric_value) AND variant_name = 'challenger'
                              AND metric_name = 'Invocation5XXErrors') AS challenger_errors"""

_THRESHOLD_BREACHED = (
    "(challenger_latency > 1.1e0 * champion_latency OR challenger_errors > 1e-2)"
)
_HAS_DATA = "champion_latency + challenger_latency + challenger_errors IS NOT NULL"


def _welch_tests(results_table: str, group_by: str) -> str:
    arm_aggregates = ", ".join(
        f"{agg_func}(converted) FILTER (variant_name = '{arm}' AND converted IN (0, 1)) AS {arm}_{suffix}"
        for agg_func, suffix in (
            ("count", "n"),
            ("avg", "rate"),
            ("var_samp", "variance"),
        )
        for arm in ("champion", "challenger")
    )
    return f"""(
        SELECT *, {_T_TEST_P_VALUE} AS p_value, coalesce(p_value < 0.05, false) AS significant
        FROM (
            SELECT *, (challenger_rate - champion_rate) / nullif(champion_rate, 0) AS lift,
                   champion_variance / champion_n AS a, challenger_variance / challenger_n AS b,
                   (challenger_rate - champion_rate) / sqrt(nullif(a + b, 0)) AS t_statistic,
                   pow(nullif(a + b, 0), 2) / (a * a / (champion_n - 1) + b * b / (challenger_n - 1))
                       AS degrees_of_freedom,
                   atan(abs(t_statistic) / sqrt(degrees_of_freedom)) AS angle
            FROM (SELECT {group_by}, {arm_aggregates} FROM {results_table} GROUP BY ALL)
        )
    )"""


def _health_checks(metrics_table: str) -> str:
    return f"""(
        SELECT *, NOT {_THRESHOLD_BREACHED} AS healthy
        FROM (
            SELECT * REPLACE (coalesce(champion_latency, 0) AS champion_latency,
                              coalesce(challenger_latency, 0) AS challenger_latency,
                              coalesce(challenger_errors, 0) AS challenger_errors)
            FROM (SELECT *, {_HAS_DATA} AS has_data FROM {metrics_table})
        )
    )"""


VARIANTS_PER_WEIGHT = f"""
SELECT *, if({stable_fraction("user_id", "variant")} * 100 < challenger_weight, 'challenger', 'champion')
              AS variant_name
FROM (
    SELECT user_id, unnest([0, 10, 50]) AS challenger_weight, count(*) AS n_requests
    FROM prediction_requests WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

FIRST_EXPOSURES = """
SELECT *, EXISTS (FROM silver_events e WHERE e.event_type = 'purchase' AND e.user_id = x.user_id
                                         AND e.event_timestamp > x.exposed_at)::INT AS converted
FROM (
    SELECT user_id, first(variant_name ORDER BY logged_at, prediction_id) AS variant_name,
           min(logged_at) AS exposed_at, count(DISTINCT variant_name) = 2 AS saw_both
    FROM inference_log WHERE variant_name IN ('champion', 'challenger') GROUP BY user_id
) x
"""

EXPERIMENT_TESTS = f"""
SELECT experiment_id, champion_n, challenger_n, champion_rate, challenger_rate, lift,
       t_statistic, degrees_of_freedom, p_value, significant,
       CASE WHEN significant THEN if(challenger_rate > champion_rate, 'challenger', 'champion') END AS winner
FROM {_welch_tests("experiment_results", "experiment_id")}
"""

CUMULATIVE_EXPERIMENT_TESTS = f"""
WITH counted AS (
    SELECT * FROM experiment_results WHERE variant_name IN ('champion', 'challenger') AND converted IN (0, 1)
), so_far AS (
    FROM (SELECT DISTINCT experiment_id, exposed_at::DATE AS through_date FROM counted)
    JOIN counted USING (experiment_id) WHERE exposed_at::DATE <= through_date
)
SELECT experiment_id, through_date, champion_n, challenger_n, lift, t_statistic, p_value, significant
FROM {_welch_tests("so_far", "experiment_id, through_date")}
"""

MINUTE_BUCKETS = """
SELECT *, bucket_start = max(bucket_start) OVER (PARTITION BY endpoint_name, variant_name, metric_name)
              AS is_latest
FROM (
    SELECT endpoint_name, variant_name, metric_name, date_trunc('minute', ts) AS bucket_start,
           count(*) AS n, avg(metric_value) AS mean_value
    FROM endpoint_metrics WHERE isfinite(metric_value) GROUP BY ALL
)
"""

HEALTH_AFTER_BAKING = f"""
WITH newest AS (
    SELECT * FROM endpoint_metrics
    WHERE isfinite(metric_value)
      AND ts >= TIMESTAMPTZ '2025-06-30 11:15:00+00' AND ts < TIMESTAMPTZ '2025-06-30 11:30:00+00'
    QUALIFY ts >= date_trunc('minute', max(ts) OVER (PARTITION BY endpoint_name, variant_name, metric_name))
), readings AS (
    SELECT endpoint_name, {_METRIC_AVERAGES}
    FROM (SELECT DISTINCT endpoint_name FROM endpoint_metrics) LEFT JOIN newest USING (endpoint_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (has_data), has_data FROM {_health_checks("readings")}
"""

HEALTH_PER_BAKE_PERIOD = f"""
WITH measured AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS period_start FROM endpoint_metrics)
SELECT *, CASE WHEN {_THRESHOLD_BREACHED} THEN 'unhealthy' WHEN {_HAS_DATA} THEN 'healthy' ELSE 'no_data' END AS status
FROM (SELECT endpoint_name, period_start, {_METRIC_AVERAGES} FROM measured GROUP BY ALL)
JOIN (
    SELECT endpoint_name, period_start, (count(*) FILTER ({_THRESHOLD_BREACHED}))::INT AS bad_minutes
    FROM (SELECT endpoint_name, period_start, date_trunc('minute', ts), {_METRIC_AVERAGES} FROM measured GROUP BY ALL)
    GROUP BY ALL
) USING (endpoint_name, period_start)
"""

TRAILING_HEALTH = f"""
WITH readings AS (
    SELECT endpoint_name, date_trunc('minute', ts) + to_minutes(ahead) AS window_end, {_METRIC_AVERAGES}
    FROM (SELECT *, unnest(range(1, 16)) AS ahead FROM endpoint_metrics) GROUP BY ALL
)
SELECT * FROM {_health_checks("readings")}
"""
