"""Model promotion gates: AUC comparison, slice checks and behavioural tests.

The test data is read once and scored by all models in the same pass, up to ``MODELS_PER_PASS`` at a time. The
behavioural tests perturb every eligible row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.models import registry
from cartsignal.models.ensemble import TreeEnsemble, scores
from cartsignal.operators import metrics
from cartsignal.operators.metrics import FAILED, PASSED, SKIPPED
from cartsignal.sources.frames import create_small_df
from cartsignal.sources.scratch import materialize

# A new model must beat production by more than this much AUC; an absent production model scores -1.
MIN_AUC_GAIN = 0.005
NO_INCUMBENT_AUC = -1.0

# Two scores are considered equal if they differ by at most the absolute plus the relative tolerance.
_ABSOLUTE_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class ModelChecks:
    """Configuration for the slice AUC, invariance and directional expectation checks."""

    slices: metrics.Slices = field(default_factory=metrics.DEVICE_SLICES.copy)
    slice_ratio: float = metrics.MIN_SLICE_AUC_RATIO
    irrelevant_column: str = "session_uuid"
    irrelevant_value: float = 12345
    rising_column: str = "add_to_cart_count"
    increase: float = 1


DEFAULT_CHECKS = ModelChecks()

# Limits task memory by capping the number of models, and therefore the scores per row of a batch.
MODELS_PER_PASS = 200


def scores_by_model(
    df: DataFrame,
    models: Sequence[TreeEnsemble],
    keep_columns: Sequence[str | Column],
    perturbations: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Return one row per input row and model, with ``run_id``, ``score`` and a score column per perturbation."""
    if len(models) > MODELS_PER_PASS:
        dfs = [
            scores_by_model(df, batch, keep_columns, perturbations)
            for batch in batched(models, MODELS_PER_PASS)
        ]
        return reduce(DataFrame.union, dfs)
    run_ids = (
        F.lit([model.run_id for model in models]).cast("array<string>").alias("run_id")
    )
    columns = [
        scores(df, models, exprs).alias(name)
        for name, exprs in {"score": {}, **(perturbations or {})}.items()
    ]
    return df.select(*keep_columns, F.inline(F.arrays_zip(run_ids, *columns)))


def auc_by_model(
    df: DataFrame, label_col: str, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Compute each model's exact ``auc`` and the labelled row count ``n``."""
    aucs = metrics.roc_auc(
        scores_by_model(df, models, [F.col(label_col).alias("label")]), ["run_id"]
    )
    return aucs.select(
        "run_id", (F.col("n_positive") + F.col("n_negative")).alias("n"), "auc"
    )


def compare_to_stored_auc(
    candidates: DataFrame,
    versions: DataFrame,
    examples: DataFrame,
    min_gain: float = MIN_AUC_GAIN,
) -> DataFrame:
    """Compare each candidate's AUC on labelled examples with the stored AUC of its production model."""
    aucs = auc_by_model(examples, "target", registry.load_models(candidates))
    candidate_aucs = registry.with_production_version(candidates, versions).join(
        aucs, "run_id", "left"
    )
    return candidate_aucs.select(
        "run_id",
        "model_name",
        F.zeroifnull("n").alias("n_test"),
        F.col("auc").alias("new_model_auc"),
        "prod_run_id",
        *promotion_verdict(
            F.col("auc"), F.coalesce("prod_test_auc", F.lit(NO_INCUMBENT_AUC)), min_gain
        ),
    )


def compare_auc_on_same_rows(
    candidates: DataFrame,
    versions: DataFrame,
    df: DataFrame,
    label_col: str,
    min_gain: float = MIN_AUC_GAIN,
) -> DataFrame:
    """Compare the AUC of each candidate and its production model on the same labelled rows."""
    compared_runs = registry.with_production_version(candidates, versions).select(
        F.col("run_id").alias("contender"),
        "prod_run_id",
        F.explode(F.array("run_id", "prod_run_id")).alias("run_id"),
    )
    aucs = auc_by_model(
        df,
        label_col,
        registry.load_models(versions.join(compared_runs, "run_id", "left_semi")),
    )

    def get_auc(run_id_col: str) -> Column:
        return F.max(F.when(F.col("run_id") == F.col(run_id_col), F.col("auc")))

    prod_auc = F.when(F.col("prod_run_id").isNull(), NO_INCUMBENT_AUC).otherwise(
        get_auc("prod_run_id")
    )
    return (
        compared_runs.join(aucs, "run_id", "left")
        .groupBy("contender", "prod_run_id")
        .agg(
            F.zeroifnull(F.max("n")).alias("n"),
            get_auc("contender").alias("new_model_auc"),
            *promotion_verdict(get_auc("contender"), prod_auc, min_gain),
        )
        .withColumnRenamed("contender", "run_id")
    )


def promotion_verdict(
    new_auc: Column, prod_auc: Column, min_gain: float = MIN_AUC_GAIN
) -> list[Column]:
    """Build the ``prod_model_auc`` and ``is_better`` columns. ``is_better`` is false if either AUC is null."""
    return [
        prod_auc.alias("prod_model_auc"),
        (new_auc > prod_auc + min_gain).eqNullSafe(True).alias("is_better"),
    ]


def check_models(
    examples: DataFrame,
    models: Sequence[TreeEnsemble],
    checks: ModelChecks = DEFAULT_CHECKS,
) -> DataFrame:
    """Validate each model on labelled examples, returning its ``overall_auc``, ``checks`` and ``model_passed``.

    Each check has a name, a measure and a status. A check is skipped if the examples lack the data it needs.
    """
    has_irrelevant, has_rising = (
        name in examples.columns
        for name in (checks.irrelevant_column, checks.rising_column)
    )
    rising_feature = F.col(checks.rising_column) if has_rising else F.lit(None)
    scored = scores_by_model(
        examples,
        models,
        [
            F.col("target").alias("label"),
            metrics.slice_membership(checks.slices),
            (rising_feature > 0).alias("eligible"),
        ],
        {
            "probed_score": {checks.irrelevant_column: F.lit(checks.irrelevant_value)},
            "raised_score": {checks.rising_column: rising_feature + checks.increase},
        },
    )
    counts = scored.groupBy("run_id", "score", "in_slices").agg(
        *metrics.class_counts(),
        F.count_if(_score_changed()).alias("n_moved"),
        F.count_if("eligible").alias("n_eligible"),
        F.sum(F.when(F.col("eligible"), F.col("raised_score") - F.col("score"))).alias(
            "change"
        ),
    )
    counts = materialize(counts, "model-checks")
    behaviour_stats = counts.groupBy("run_id").agg(
        F.sum("n_moved").alias("n_moved"),
        F.try_divide(F.sum("change"), F.sum("n_eligible")).alias("mean_change"),
    )

    def build_check(
        name: str, measure: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        status = (
            F.when(measure.isNull(), SKIPPED)
            .when(predicate(measure), PASSED)
            .otherwise(FAILED)
        )
        return _build_check_result(F.lit(name), measure, status)

    results = F.concat(
        F.transform(
            metrics.evaluate_slices(list(checks.slices), checks.slice_ratio),
            lambda result: _build_check_result(
                result["slice_name"], result["slice_auc"], result["status"]
            ),
        ),
        F.array(
            build_check(
                "invariance",
                F.zeroifnull("n_moved") if has_irrelevant else F.lit(None),
                lambda n: n == 0,
            ),
            build_check("directional", F.col("mean_change"), lambda change: change > 0),
        ),
    )
    return (
        create_small_df(
            examples.sparkSession,
            [{"run_id": model.run_id} for model in models],
            "run_id string",
        )
        .join(
            metrics.summarise_slices(counts, ["run_id"], list(checks.slices)),
            "run_id",
            "left",
        )
        .join(behaviour_stats, "run_id", "left")
        .select("run_id", "overall_auc", results.alias("checks"))
        .withColumn("model_passed", ~F.array_contains("checks.status", FAILED))
    )


def evaluate_promotion_gates(
    candidates: DataFrame,
    versions: DataFrame,
    examples: DataFrame,
    checks: ModelChecks = DEFAULT_CHECKS,
    min_gain: float = MIN_AUC_GAIN,
) -> DataFrame:
    """Evaluate all gates. A candidate is ``accepted`` if it outperforms production and passes the checks."""
    check_results = check_models(examples, registry.load_models(candidates), checks)
    prod_auc = F.coalesce("prod_test_auc", F.lit(NO_INCUMBENT_AUC))
    return (
        registry.with_production_version(candidates, versions)
        .join(check_results, "run_id")
        .select(
            "run_id",
            F.col("overall_auc").alias("new_model_auc"),
            *promotion_verdict(F.col("overall_auc"), prod_auc, min_gain),
            "checks",
            F.col("model_passed").alias("tests_passed"),
        )
        .withColumn("tests_passed", F.when(F.col("is_better"), F.col("tests_passed")))
        .withColumn("accepted", F.col("tests_passed").eqNullSafe(True))
    )


def invariance_violations(
    examples: DataFrame,
    models: Sequence[TreeEnsemble],
    key: str,
    column: str = DEFAULT_CHECKS.irrelevant_column,
    value: float = DEFAULT_CHECKS.irrelevant_value,
) -> DataFrame:
    """Return the (model, example) pairs whose score changes when an irrelevant column is set to a constant."""
    affected_models = [model for model in models if column in model.features]
    scored = scores_by_model(
        examples, affected_models, [key], {"probed_score": {column: F.lit(value)}}
    )
    return scored.filter(_score_changed()).select(
        "run_id", key, "score", "probed_score"
    )


def directional_effects(
    examples: DataFrame,
    models: Sequence[TreeEnsemble],
    column: str = DEFAULT_CHECKS.rising_column,
    increase: float = DEFAULT_CHECKS.increase,
) -> DataFrame:
    """Summarise how scores change when ``column`` is increased, per model and positive value of that column."""
    eligible = examples.filter(F.col(column) > 0)
    change = F.col("raised_score") - F.col("score")
    return (
        scores_by_model(
            eligible,
            models,
            [column],
            {"raised_score": {column: F.col(column) + increase}},
        )
        .groupBy("run_id", column)
        .agg(
            F.count_if(change > 0).alias("n_raised"),
            F.count_if(change == 0).alias("n_unchanged"),
            F.count_if(change < 0).alias("n_lowered"),
            F.avg(change).alias("mean_change"),
            (F.avg(change) > 0).alias("passed"),
        )
    )


def _score_changed() -> Column:
    perturbed_score = F.col("probed_score")
    return (
        F.abs(F.col("score") - perturbed_score)
        > _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * perturbed_score
    )


def _build_check_result(name: Column, measure: Column, status: Column) -> Column:
    return F.struct(
        name.alias("check_name"),
        measure.cast("double").alias("measure"),
        status.alias("status"),
    )
