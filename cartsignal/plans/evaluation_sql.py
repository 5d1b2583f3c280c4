"""DuckDB SQL reference implementations of the model evaluation queries."""

from cartsignal.plans.shared_sql import auc, scores, scores_by_round

_LOG_LOSS = """avg(-ln(abs(1 - label - least(greatest(score, 1e-15), 1 - 1e-15))))"""

_INPUT_CTES = """
candidates AS (SELECT * FROM model_versions WHERE stage = 'Candidate'),
incumbents AS (
    SELECT model_name, run_id AS prod_run_id, test_auc AS stored_auc FROM model_versions
    WHERE stage = 'Production' QUALIFY version = max(version) OVER (PARTITION BY model_name)
),
test_rows AS (SELECT *, target AS label FROM model_examples WHERE subset = 'test'),
labelled AS (SELECT * FROM test_rows WHERE label IN (0, 1)),
probed AS (SELECT * REPLACE (12345 AS session_uuid) FROM test_rows),
raised AS (
    SELECT * REPLACE (add_to_cart_count + 1 AS add_to_cart_count)
    FROM (SELECT * FROM test_rows WHERE add_to_cart_count > 0)
)"""

_LABELLED_PREDICTIONS_CTE = """
settled AS (
    SELECT logged_at::DATE AS log_date, coalesce(model_version, 'v0.0.0') AS model_version,
           propensity AS score, converted AS label, device_type_mobile, device_type_desktop
    FROM inference_log WHERE converted IN (0, 1) AND isfinite(propensity)
)"""


def _slice_checks(scored_table: str, group_col: str, groups_table: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT {group_col}, '{device}_users' AS slice_name, coalesce(part.n, 0) AS n,
               part.auc AS slice_auc, whole.auc AS overall_auc,
               CASE WHEN part.auc IS NULL THEN 'skipped'
                    WHEN part.auc < 0.95 * whole.auc THEN 'failed' ELSE 'passed' END AS status
        FROM (SELECT DISTINCT {group_col} FROM {groups_table})
        LEFT JOIN {auc(scored_table, group_col)} whole USING ({group_col})
        LEFT JOIN {auc(f"(FROM {scored_table} WHERE device_type_{device} = 1)", group_col)} part USING ({group_col})"""
        for device in ("mobile", "desktop")
    )


CANDIDATES_AGAINST_STORED_AUC = f"""
WITH {_INPUT_CTES},
scored AS (FROM {scores("labelled", "example_id", "candidates")} JOIN labelled USING (example_id))
SELECT run_id, model_name, coalesce(n, 0) AS n_test, auc AS new_model_auc, prod_run_id,
       coalesce(stored_auc, -1) AS prod_model_auc, coalesce(auc > prod_model_auc + 0.005, false) AS is_better
FROM candidates LEFT JOIN {auc("scored", "run_id")} USING (run_id) LEFT JOIN incumbents USING (model_name)
"""

CANDIDATE_CHECKS = f"""
WITH {_INPUT_CTES},
scored AS (
    SELECT labelled.*, run_id, a.score, b.score AS probed_score, c.score AS raised_score
    FROM labelled
    JOIN {scores("labelled", "example_id", "candidates")} a USING (example_id)
    JOIN {scores("probed", "example_id", "candidates")} b USING (run_id, example_id)
    LEFT JOIN {scores("raised", "example_id", "candidates")} c USING (run_id, example_id)
), behaviour AS (
    SELECT run_id, count(*) FILTER (abs(score - probed_score) > 1e-8 + 1e-5 * probed_score) AS moved,
           avg(raised_score - score) AS change
    FROM candidates LEFT JOIN scored USING (run_id) GROUP BY run_id
), checks AS (
    SELECT run_id, slice_name AS check_name, slice_auc AS measure, status
    FROM ({_slice_checks("scored", "run_id", "candidates")})
    UNION ALL SELECT run_id, 'invariance', moved, if(moved = 0, 'passed', 'failed') FROM behaviour
    UNION ALL SELECT run_id, 'directional', change,
                     CASE WHEN change IS NULL THEN 'skipped' WHEN change > 0 THEN 'passed' ELSE 'failed' END
              FROM behaviour
)
SELECT *, bool_and(status <> 'failed') OVER (PARTITION BY run_id) AS model_passed FROM checks
"""

NEW_STAGES = f"""
WITH decided AS (
    SELECT v.*, is_better, CASE WHEN is_better THEN model_passed END AS tests_passed,
           is_better AND model_passed AS accepted,
           max(version) FILTER (is_better AND model_passed) OVER (PARTITION BY v.model_name) AS winner
    FROM model_versions v
    LEFT JOIN ({CANDIDATES_AGAINST_STORED_AUC}) USING (run_id)
    LEFT JOIN (SELECT DISTINCT run_id, model_passed FROM ({CANDIDATE_CHECKS})) USING (run_id)
)
SELECT run_id, model_name, version, is_better, tests_passed, accepted,
       CASE WHEN winner IS NULL THEN stage WHEN version = winner THEN 'Staging'
            WHEN accepted OR stage = 'Staging' THEN 'Archived' ELSE stage END AS new_stage
FROM decided
"""

CANDIDATES_AGAINST_PRODUCTION = f"""
WITH {_INPUT_CTES},
traffic AS (SELECT *, converted AS label FROM inference_log WHERE converted IN (0, 1)),
scored AS (
    FROM {scores("(SELECT DISTINCT * FROM traffic)", "prediction_id", "model_versions")}
    JOIN traffic USING (prediction_id)
), aucs AS (FROM {auc("scored", "run_id")})
SELECT c.run_id, prod_run_id, (SELECT count(*) FROM traffic) AS n, own.auc AS new_model_auc,
       if(prod_run_id IS NULL, -1, prod.auc) AS prod_model_auc,
       coalesce(own.auc > prod_model_auc + 0.005, false) AS is_better
FROM candidates c LEFT JOIN incumbents USING (model_name)
LEFT JOIN aucs own ON own.run_id = c.run_id LEFT JOIN aucs prod ON prod.run_id = prod_run_id
"""

LOSS_UNTIL_EARLY_STOP = f"""
WITH {_INPUT_CTES},
losses AS (
    SELECT run_id, tree AS round_number, {_LOG_LOSS} AS log_loss
    FROM {scores_by_round("labelled", "example_id", "candidates")} JOIN labelled USING (example_id)
    GROUP BY ALL
), tracked AS (
    SELECT *, (SELECT first(b.round_number ORDER BY b.log_loss, b.round_number) FROM losses b
               WHERE b.run_id = a.run_id AND b.round_number <= a.round_number) AS best
    FROM losses a
), replayed AS (
    SELECT * FROM tracked a
    WHERE NOT EXISTS (FROM tracked b WHERE b.run_id = a.run_id AND b.round_number < a.round_number
                                       AND b.round_number = b.best + 10)
)
SELECT run_id, round_number, log_loss, round_number = max(best) OVER (PARTITION BY run_id) AS is_best
FROM replayed
"""

ID_INVARIANCE_VIOLATIONS = f"""
WITH {_INPUT_CTES}
SELECT run_id, example_id, a.score, b.score AS probed_score
FROM {scores("test_rows", "example_id", "model_versions")} a
JOIN {scores("probed", "example_id", "model_versions")} b USING (run_id, example_id)
WHERE abs(a.score - b.score) > 1e-8 + 1e-5 * b.score
"""

CART_INCREMENT_EFFECTS = f"""
WITH {_INPUT_CTES}
SELECT run_id, add_to_cart_count, count(*) FILTER (b.score > a.score) AS n_raised,
       count(*) FILTER (b.score = a.score) AS n_unchanged, count(*) FILTER (b.score < a.score) AS n_lowered,
       avg(b.score - a.score) AS mean_change, mean_change > 0 AS passed
FROM test_rows
JOIN {scores("test_rows", "example_id", "candidates")} a USING (example_id)
JOIN {scores("raised", "example_id", "candidates")} b USING (run_id, example_id)
GROUP BY run_id, add_to_cart_count
"""

DAILY_LOG_LOSS = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT log_date, model_version, count(*) AS n, {_LOG_LOSS} AS log_loss,
       avg(score) AS mean_propensity, avg(label) AS conversion_rate
FROM settled GROUP BY ALL
"""

AUC_PER_VERSION = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT model_version, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM settled p JOIN settled n USING (model_version)
        WHERE p.model_version = s.model_version AND p.label = 1 AND n.label = 0) AS auc
FROM settled s GROUP BY model_version
"""

SLICED_AUC_PER_VERSION = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
{_slice_checks("settled", "model_version", "settled")}
"""
